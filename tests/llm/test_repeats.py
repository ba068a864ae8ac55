import random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from adrlens.llm.repeats import remove_repeats
from adrlens.llm.words import cut_words, grams


def by_hand(rows, window):
    """Brute force: every window of every text in a dictionary of its first document."""
    texts = [(i, (t or "").translate(str.maketrans("\t\n\v\f\r", " " * 5)).split(" ")) for i, t in rows]
    texts = [(i, [w for w in t if w]) for i, t in texts]
    first = {}
    for i, t in texts:
        for p in range(len(t) - window + 1):
            if i is not None:
                key = tuple(t[p : p + window])
                first[key] = min(first.get(key, i), i)
    out = []
    for i, t in texts:
        gone = set()
        for p in range(len(t) - window + 1):
            if i is not None and first[tuple(t[p : p + window])] < i:
                gone |= set(range(p, p + window))
        out.append((i, len(t), len(gone), " ".join(w for p, w in enumerate(t) if p not in gone)))
    return sorted(out, key=str)


def test_repeats_equal_brute_force_on_small_and_odd_rows(spark):
    draw = random.Random(3)
    rows = [(i, " ".join(draw.choice("abc") for _ in range(draw.randrange(0, 40)))) for i in range(60)]
    shared = "one two  three\tfour five\nsix seven é ñandú ten"
    rows += [(100, shared), (90, "x " + shared + " y"), (95, shared), (95, "other words " + shared), (95, shared)]
    rows += [(101, None), (102, ""), (103, " \n "), (None, shared), (104, " one two three"), (105, "z" * 3_000_000 + " " + shared)]
    docs = spark.createDataFrame([(i, t, i, "kept") for i, t in rows], "doc_id long, text string, n_words long, place string").repartition(5)
    for window in (2, 5, 6):
        got = [(r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in remove_repeats(docs, window).collect()]
        assert sorted(got, key=str) == by_hand(rows, window)
    assert remove_repeats(docs.limit(0)).collect() == []
    assert {r.place for r in remove_repeats(docs).select("place").collect()} == {"kept"}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" \t\n\v\f\r  abé\U0001f600", max_size=12)), max_size=6))
def test_words_are_cut_as_the_pattern_says(texts):
    import re

    words = cut_words(pa.array(["skipped", *texts], pa.string()).slice(1))
    data = words.data.tobytes()
    cut = [data[a:b].decode() for a, b in zip(words.starts, words.ends)]
    want = [re.findall("[^\x20\x09-\x0d]+", t or "") for t in texts]
    assert [cut[a:b] for a, b in zip(words.offsets, words.offsets[1:])] == want
    assert len(set(words.hashes.tolist())) == len(set(cut))
    for n in (1, 2, 3, 5):
        runs = [tuple(cut[p : p + n]) for p in range(len(cut) - n + 1)]
        assert len(set(zip(runs, grams(words.hashes, n).tolist()))) == len(set(runs)) == len(set(grams(words.hashes, n).tolist()))
