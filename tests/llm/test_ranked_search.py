import math
import re

import numpy as np
import pytest

import adrlens.llm.ranked_search as ranked
from adrlens.llm.ranked_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, score string"


def terms_of(text):
    return [t.translate(UPPER) for t in TERM.findall(text or "")]


def expected(docs, queries, most):
    """Every document scored for every query."""
    held = [(i, terms) for i, text, _ in docs if i is not None and (terms := terms_of(text))]
    n_docs, n_words = len(held), sum(len(t) for _, t in held)
    out = []
    for item, text in queries:
        scores = dict.fromkeys(range(len(held)), 0)
        for term in set(terms_of(text)):
            n = sum(term in t for _, t in held)
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
            for k, (_, t) in enumerate(held):
                times, length = t.count(term), 100 - 50 + (50 * len(t) * n_docs) // n_words
                scores[k] += weight * (1000000000 * times // (1000 * times + 20 * length))
        best = sorted((-s, held[k][0]) for k, s in scores.items() if s > 0)[:most]
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(out)


@pytest.mark.parametrize("indexed, splits, block", [(1 << 19, 256, 1 << 20), (300, 2, 40)])
def test_same_as_scoring_every_document(spark, monkeypatch, indexed, splits, block):
    monkeypatch.setattr(ranked, "INDEXED", indexed)
    monkeypatch.setattr(ranked, "SPLITS", splits)
    monkeypatch.setattr(ranked, "BLOCK_CHARS", block)
    draw = np.random.default_rng(8)
    words = np.array([f"w{i}" for i in range(80)] + ["Été", "été", "ÀB", "x", "X", "42"])
    texts = [" ".join(words[np.minimum(draw.geometric(0.04, n), 85)]) for n in draw.integers(1, 60, 400)]
    docs = [(i, t, "clash") for i, t in enumerate(texts)] + [(500 + i, texts[3], "copy") for i in range(60)]
    docs += [(700, None, ""), (701, "", ""), (702, "!? -_", ""), (None, texts[0], ""), (703, "w1 " * 5000, "long"), (7, texts[9], "same id")]
    queries = [(i, " ".join(words[draw.integers(0, 86, 7)]) + ", w1-w2") for i in range(12)] + [(90, texts[3]), (91, None), (92, "..."), (93, "nowhere"), (94, "w1 w1 W1")]
    found = search_documents(spark.createDataFrame(docs, SCHEMA).repartition(3), spark.createDataFrame(queries, "item_id int, text string"), most=9)
    assert sorted(map(tuple, found.collect())) == expected(docs, queries, 9)


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(1, "a b", "")], SCHEMA)
    queries = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(none, queries).count() == search_documents(one, queries.limit(0)).count() == 0
    assert [r.doc_id for r in search_documents(one, queries).collect()] == [1]
