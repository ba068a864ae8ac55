from pyspark.sql import functions as F

from adrlens.llm.chat import format_preferences
from adrlens.llm.licenses import KNOWN_LICENSES, document_licenses, full_licenses, match_licenses

TURNS = "conv_id long, turn long, role string, text string, prompt string"


def written(pieces):
    return "".join(p.text for p in pieces), "".join(p.text for p in pieces if p.train)


def test_preferences_share_the_longest_prefix_and_mask_the_rest(spark):
    # Chat turns made up for this test.
    chosen = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello"), (1, 2, "user", "Why?"), (1, 3, "assistant", "So."), (1, 3, "assistant", "So.")]
    rejected = chosen[:3] + [(1, 3, "assistant", "No."), (1, 4, "user", "Oh")]
    chosen += [(2, 0, "user", "Same"), (3, 0, "user", "a"), (4, 0, None, None), (4, 1, "assistant", "x"), (5, 0, "user", "only here"), (None, 0, "user", "lost")]
    rejected += [(2, 0, "user", "Same"), (3, 0, "user", "b"), (4, 0, None, None)]
    both = [spark.createDataFrame([(*r, "x") for r in rows], TURNS) for rows in (chosen, rejected)]
    got = {r.conv_id: r for r in format_preferences(*both).collect()}
    assert sorted(got) == [1, 2, 3, 4]
    assert {i: r.n_prompt_turns for i, r in got.items()} == {1: 3, 2: 1, 3: 0, 4: 1}
    assert got[1].prompt == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user\nWhy?<|im_end|>\n"
    assert written(got[1].chosen) == ("<|im_start|>assistant\nSo.<|im_end|>\n", "So.<|im_end|>\n")
    assert written(got[1].rejected) == ("<|im_start|>assistant\nNo.<|im_end|>\n<|im_start|>user\nOh<|im_end|>\n", "No.<|im_end|>\n")
    assert got[2].chosen == got[2].rejected == got[4].rejected == [] and got[3].prompt == ""
    assert format_preferences(both[0].limit(0), both[1]).collect() == []


def test_licences_in_other_layout_and_spelling(spark):
    mit = dict(reversed(KNOWN_LICENSES[:1]))["MIT"]
    other = "© 2020 A. Nyone\nCopyright (c) 2021 Some Body\n" + mit.upper().replace(" ", "\n  ").replace("SUBLICENSE", "sub-licence")
    rows = [(1, mit), (2, other), (2, other), (3, mit + " And more."), (4, None), (5, ""), (6, "!?"), (7, "Prose.\nreleased under the MIT licence\nLicensed under CC BY-NC 4.0.\nProse."), (8, "x " * 500_000), (None, mit)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, digest string")
    got = {r.doc_id: (r.license, r.notices) for r in document_licenses(docs).collect()}
    assert got == {1: ("MIT", None), 2: ("MIT", None), 3: (None, None), 4: (None, None), 5: (None, None), 6: (None, None), 7: (None, ["CC-BY-NC-4.0", "MIT"]), 8: (None, None), None: ("MIT", None)}
    assert {r.doc_id for r in match_licenses(docs).where(F.col("digest").isNull()).collect()} == {4, 5, 6}
    assert document_licenses(docs.limit(0)).collect() == []


def test_full_texts_of_common_licences_are_recognised(spark):
    texts = full_licenses()
    docs = spark.createDataFrame([(i, "Copyright (c) 2020 Some Body\n" + text.replace("\n", "\n  ")) for i, (_, text) in enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.license for r in match_licenses(docs).collect()} == {i: name for i, (name, _) in enumerate(texts)}
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "CC0-1.0"} <= {name for name, _ in texts}
