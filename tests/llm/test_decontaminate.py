import random

import pyarrow as pa

from adrlens.llm import decontaminate
from adrlens.llm.decontaminate import ItemIndex, benchmark_matches, drop_contaminated


def edited(draw, words, edits):
    out = list(words)
    for _ in range(edits):
        at = draw.randrange(len(out))
        out[at : at + draw.choice([0, 1, 1])] = draw.choice([[], ["new%d" % draw.randrange(99)], ["other"]])
        out = out or ["other"]
    return out


def some_words(draw, n):
    return [f"w{int(draw.random() ** 2 * 3000)}" for _ in range(n)]


def test_recall_at_the_similarity_asked_for():
    draw = random.Random(1)
    items = [some_words(draw, draw.randrange(14, 60)) for _ in range(200)]
    index = ItemIndex(list(range(200)), [" ".join(x) for x in items])
    texts = [" ".join(some_words(draw, 80) + edited(draw, x, int(0.2 * len(x))) + some_words(draw, 80)) for x in items for _ in range(3)]
    found = {(t, i) for t, i, _ in index.find(pa.array(texts))}
    assert sum((t, t // 3) in found for t in range(600)) >= 0.97 * 600
    clean = [" ".join(some_words(draw, 300)) for _ in range(500)]
    assert index.find(pa.array(clean)) == []


def test_matches_and_clean_documents_with_odd_rows(spark, monkeypatch):
    item = "The quick brown fox jumps over the lazy dog near the old river bank today"
    benchmark = spark.createDataFrame([(1, item), (1, item), (2, "Entirely other words, that stand in no document"), (3, None), (4, ""), (None, "x y z"), (5, "é")], "item_id long, text string")
    leak = "so " * 50 + item.upper().replace("FOX", "cat").replace("TODAY", "today.") + " and" * 50
    rows = [(10, leak), (10, leak), (11, item), (12, "The quick brown fox jumps over a sleeping cat far from here and then some"), (13, None), (14, ""), (None, item), (15, "word " * 200_000 + item), (16, "and É, too"), (17, "the")]
    docs = spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, lowered string").repartition(3)
    for chars in (decontaminate.BLOCK_CHARS, 30):
        monkeypatch.setattr(decontaminate, "BLOCK_CHARS", chars)
        got = {tuple(r) for r in benchmark_matches(docs, benchmark).collect()}
        assert got == {(10, 1, 1), (11, 1, 0), (None, 1, 0), (15, 1, 0), (16, 5, 0)}
        assert sorted(r.doc_id for r in drop_contaminated(docs, benchmark).collect()) == [12, 13, 14, 17]
    assert drop_contaminated(docs, benchmark).columns == docs.columns
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(rows)
    assert benchmark_matches(docs, benchmark.limit(0)).collect() == benchmark_matches(docs.limit(0), benchmark).collect() == []
