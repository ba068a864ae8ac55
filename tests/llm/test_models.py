import random
import tracemalloc

import numpy as np
import pyarrow as pa

from adrlens.llm import quality
from adrlens.llm.masked_lm import fit_masked_lm, log_likelihoods, score_documents, word_log_likelihoods
from adrlens.llm.quality import fit_quality, score_quality
from adrlens.llm.toxicity import fit_toxicity, score_toxicity
from adrlens.llm.words import cut_words

DOCS = "doc_id long, text string, score string"
ODD = [(9001, None), (9002, ""), (9003, "x " * 300_000), (9004, "one"), (None, "words without an id")]


def prose(draw, n):
    return " ".join(f"word{int(draw.random() ** 2 * 400)}" + "." * (draw.random() < 0.1) for _ in range(n))


def test_toxic_words_are_learned_from_labels(spark):
    draw = random.Random(4)
    rows = [(i, prose(draw, 60) + (" badword" if i % 4 == 0 else "")) for i in range(1200)]
    docs = spark.createDataFrame([(*r, "x") for r in rows + ODD + rows[:1]], DOCS).repartition(3)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(1, None), (None, 1)], "doc_id long, toxic int")
    got = {r.doc_id: r.score for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    unseen = [(got[i] >= 0.5) == (i % 4 == 0) for i in range(600, 1200)]
    assert np.mean(unseen) > 0.97 and all(0 <= s <= 1 for s in got.values()) and len(got) == 1200 + len(ODD)
    assert got[9001] == got[9002] < 0.5
    blank = fit_toxicity(docs, labels.limit(0))
    assert {round(r.score, 6) for r in score_toxicity(docs, blank).collect()} == {0.25}
    assert score_toxicity(docs.limit(0), blank).collect() == []


def test_quality_tells_junk_from_prose_without_labels(spark):
    draw = random.Random(6)
    # Text deliberately corrupted for this test.
    junk = [lambda t: t.upper().replace(" ", "!! "), lambda t: t.replace(" ", "### "), lambda t: " ".join(w for x in t.split()[:9] for w in [x] * 9), lambda t: t.replace(" ", " | ")]
    rows = [(i, junk[i // 5 % 4](prose(draw, 80)) if i % 5 == 0 else prose(draw, 80)) for i in range(1000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows + ODD], DOCS).repartition(3)
    got = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs), "score").collect()}
    assert np.mean([(got[i] < 0.5) == (i % 5 == 0) for i, _ in rows]) > 0.99
    assert got[9001] == got[9002] > 0.5
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0)), "score").collect() == []


def test_likelihood_prefers_the_order_of_the_corpus(spark):
    draw = random.Random(8)
    follows = {i: [draw.randrange(40) for _ in range(2)] for i in range(40)}

    def text(n):
        at, out = draw.randrange(40), []
        for _ in range(n):
            out.append(f"t{at}")
            at = draw.choice(follows[at])
        return out

    docs = spark.createDataFrame([(i, " ".join(text(300)), "x") for i in range(600)] + [(*r, "x") for r in ODD], DOCS).repartition(3)
    net = fit_masked_lm(docs)
    held = [text(200) for _ in range(40)]
    _, real = log_likelihoods(net, pa.array([" ".join(t) for t in held]))
    _, mixed = log_likelihoods(net, pa.array([" ".join(draw.sample(t, len(t))) for t in held]))
    assert (real > mixed + 20).all()
    got = {r.doc_id: r for r in score_documents(docs, net).collect()}
    assert (got[9001].n_words, got[9001].log_likelihood, got[9001].mean_log_likelihood) == (0, 0.0, None) == tuple(got[9002])[1:]
    assert score_documents(docs.limit(0), fit_masked_lm(docs.limit(0))).collect() == []


def test_rare_words_are_expected_where_their_neighbours_are(spark):
    """3,000 words of equal frequency in 60 topics, so only the neighbours tell which is likely."""
    draw = random.Random(1)

    def text(n):
        topic = draw.randrange(60)
        return [f"t{topic}w{draw.randrange(50)}" for _ in range(n)]

    docs = spark.createDataFrame([(i, " ".join(text(300))) for i in range(2000)], "doc_id long, text string").repartition(2)
    net = fit_masked_lm(docs)
    assert len(net.hashes) == 3000
    held = [text(101) for _ in range(60)]
    strange = [[text(1)[0] if i % 10 == 5 else w for i, w in enumerate(t)] for t in held]
    own, other = (word_log_likelihoods(net, cut_words(pa.array([" ".join(t) for t in texts]))).reshape(60, 101)[:, 5::10] for texts in (held, strange))
    assert own.mean() > other.mean() + 1 and own.mean() > np.log(1 / 3000) + 1
    every_word = word_log_likelihoods(net, cut_words(pa.array([f"t1w1 t1w2 t{a}w{b} t1w3 t1w4" for a in range(60) for b in range(50)])))[2::5]
    assert abs(np.exp(every_word).sum() - 1) < 0.01


def test_fitting_holds_few_copies_of_the_network_in_memory(spark):
    docs = spark.range(600).selectExpr("concat_ws(' ', transform(sequence(1, 100), i -> concat('w', (id * 100 + i) % 10000))) AS text")
    tracemalloc.start()
    net = fit_masked_lm(docs)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(net.hashes) == 10000 and most < 10 * net.weights.nbytes


def test_a_text_on_a_third_of_all_rows_keeps_the_training_rows_bounded(spark, monkeypatch):
    prose = "The river runs past the old mill, and children play on its banks until the evening bell rings."
    rows = [(i, prose if i % 3 == 0 else f"{prose} Number {i} of the houses there is empty.") for i in range(3000)]
    rows += [(7, "one id and text on many rows")] * 1000
    seen = []
    monkeypatch.setattr(quality, "fit_linear", lambda examples, *a, **k: seen.append(examples.count()))
    quality.fit_quality(spark.createDataFrame(rows, "doc_id long, text string"), most_examples=300)
    assert 150 < seen[0] < 400
