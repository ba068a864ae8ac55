import numpy as np

from adrlens.llm.vectors import similar_vectors


def by_hand(rows):
    unit = {}
    for i, v, label in rows:
        if v and label is not None and None not in v and np.isfinite(v).all() and np.any(v):
            scaled = np.array(v, float) / np.abs(v).max()
            unit[i] = (scaled / np.linalg.norm(scaled), label)
    linked = {i: {j for j in unit if j != i and i in unit and unit[i][1] == unit[j][1] and len(unit[i][0]) == len(unit[j][0]) and unit[i][0] @ unit[j][0] >= 0.98} for i, _, _ in rows}
    out = []
    for i in linked:
        seen, new = {i}, {i}
        while new:
            new = set().union(*(linked[x] for x in new)) - seen
            seen |= new
        out.append((i, len(linked[i]), min(seen)))
    return sorted(out)


def test_links_equal_all_pairs(spark):
    draw = np.random.default_rng(2)
    rows = []
    for group in range(40):
        centre = draw.standard_normal(24)
        for _ in range(draw.choice([1, 3, 12])):
            rows.append([(centre + draw.standard_normal(24) * draw.choice([0.01, 0.1, 0.16])).tolist(), group % 3])
    rows += [[rows[0][0], rows[0][1]], [rows[0][0], rows[0][1]], [rows[0][0], 7], [rows[0][0], None], [None, 1], [[], 1], [[0.0] * 24, 1]]
    rows += [[[None, 1.0], 1], [[float("nan"), 1.0], 1], [[float("inf"), 1.0], 1], [[0.0, 1.0], 1], [[-0.0, 1.0], 1], [[0.0, 3e-300], 1], [[0.0, 2.0, 0.0], 1]]
    order = draw.permutation(len(rows))
    rows = [(int(i), *rows[k]) for i, k in enumerate(order)]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label int, links string").repartition(3)
    for block in (2000, 5):
        got = sorted((r.vec_id, r.n_links, r.component_id) for r in similar_vectors(vectors, block=block).collect())
        assert got == by_hand(rows)
    assert similar_vectors(vectors.limit(0)).collect() == []
