import random
from collections import Counter

from adrlens.llm.mixing import mix_documents, plan_mixture, words_taken


def targets(sizes):
    """Share by weight; what exceeds three times a source goes to the others, again and again."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    out, rest, open_ = {}, float(sum(sizes.values())), set(names)
    while open_:
        share = rest / sum(weight[s] for s in open_)
        over = {s for s in open_ if share * weight[s] >= 3 * sizes[s]}
        if not over:
            return out | {s: share * weight[s] for s in open_}
        out |= {s: 3.0 * sizes[s] for s in over}
        rest -= sum(3.0 * sizes[s] for s in over)
        open_ -= over
    return out


def test_mixture_meets_its_targets_and_holds_the_texts(spark):
    draw = random.Random(9)
    sources = ["b", "a", "é", "Z", None, "tiny", "empty"]
    rows = [(i, " ".join(f"d{i}w{k}" for k in range(draw.randrange(1, 300))), draw.choice(sources[:5])) for i in range(400)]
    rows += [(900, "few words", "tiny"), (901, None, "empty"), (901, None, "empty"), (902, " \n", "a"), (None, "no id\there", "a"), (903, " ".join(f"long{k}" for k in range(20_000)), "Z")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, source string, size string")
    got = words_taken(*plan_mixture(docs, block_words=16)).collect()
    size = Counter()
    for _, t, s in rows:
        size[s] += len((t or "").split())
    want = targets(size)
    source = {i: s for i, _, s in rows}
    taken = Counter()
    for r in got:
        assert r.taken <= 3 * r.size and r.source_size == size[source[r.doc_id]] and abs(r.target - want[source[r.doc_id]]) < 1e-6
        taken[source[r.doc_id]] += r.taken
    assert len(got) == len(rows) and all(abs(taken[s] - want[s]) <= 16 for s in size)
    again = words_taken(*plan_mixture(docs.repartition(7), block_words=16)).collect()
    assert sorted((str(r.doc_id), r.size, r.taken) for r in again) == sorted((str(r.doc_id), r.size, r.taken) for r in got)

    text = {i: (t or "").split() for i, t, _ in rows}
    pieces = mix_documents(docs, block_words=16).collect()
    assert sum(len(p.text.split()) for p in pieces) == sum(taken.values())
    assert all(p.text.split() == text[p.doc_id][p.first_word :][: len(p.text.split())] for p in pieces)
    assert max(Counter((p.shard, p.slot) for p in pieces).values()) <= 16
    assert mix_documents(docs.limit(0)).collect() == []
