"""Hard negatives: for an anchor and a similar row, rows of other labels that score nearly as high.

Scores are inner products of whole numbers. Most pairs are settled without
one: a vector is cut into segments, and of each segment only its mean and its
deviation (the length of what the mean leaves) are needed. The product of two
segments differs from the product of their means, times the segment's size, by
no more than the product of their deviations, so sums over segments bound the
score from both sides. Pairs that one segment for the whole vector leaves open
are bounded again by more and shorter segments, and what then remains is
scored exactly.

Anchors meet all rows block by block. Blocks have a fixed size, so no task
grows with the data or with a label.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrlens.session import stored

#: Numbers of segments, from coarse to fine.
LEVELS = (1, 4, 16)
ANCHOR_BLOCK = 1 << 12
ROW_BLOCK = 1 << 14
#: Pairs bounded at once.
PAIRS = 1 << 21


class Summaries:
    """Some vectors of one length, with the means and deviations of their segments on each level."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.levels = vectors, []
        exact = vectors.astype(float)
        for segments in LEVELS:
            cuts = np.unique(np.linspace(0, vectors.shape[1], segments + 1).astype(int))
            sizes = np.diff(cuts)
            means = np.add.reduceat(exact, cuts[:-1], axis=1) / sizes
            apart = exact - np.repeat(means, sizes, axis=1)
            self.levels.append((means * np.sqrt(sizes), np.sqrt(np.add.reduceat(apart * apart, cuts[:-1], axis=1))))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers; floating point has them faster as long as it has room."""
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**52:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    return a @ b.T


def open_scores(anchors: Summaries, rows: Summaries, wanted: np.ndarray, settle: Callable) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Exact scores of the pairs that no bound settles: numbers of the anchors and rows, and the scores.

    wanted: the pairs to look at, a line per anchor. settle(low, high, wanted)
    says which of them may count, given bounds of their scores. Rows that are
    settled for all anchors are left out from then on.
    """
    left = np.arange(wanted.shape[1])
    for (mean_a, off_a), (mean_b, off_b) in zip(anchors.levels, rows.levels):
        middle, reach = mean_a @ mean_b[left].T, off_a @ off_b[left].T
        reach += 1e-9 * (reach + np.linalg.norm(mean_a, axis=1)[:, None] * np.linalg.norm(mean_b[left], axis=1)) + 1e-6  # more than rounding can lose
        wanted = wanted & settle(middle - reach, middle + reach, wanted)
        some = wanted.any(axis=0)
        left, wanted = left[some], wanted[:, some]
    if not len(left):
        return left, left, left
    scores = _products(anchors.vectors, rows.vectors[left])
    a, b = np.nonzero(wanted & settle(scores, scores, wanted))
    return a, left[b], scores[a, b]


def _highest(values: np.ndarray, usable: np.ndarray, most: int) -> np.ndarray:
    """The ``most``-th highest usable value of each line, as a column; minus infinity where there are fewer."""
    if values.shape[1] < most:
        return np.full((len(values), 1), -np.inf)
    return -np.partition(np.where(usable, -values, np.inf), most - 1, axis=1)[:, most - 1 : most]


def _first(group: np.ndarray, ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """The places of each group's first pairs, by falling score and then rising id."""
    order = np.lexsort((ids, -scores, group))
    new = np.ones(len(order), bool)
    new[1:] = group[order][1:] != group[order][:-1]
    start = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
    return order[np.arange(len(order)) - start < most]


def _vectors(rows: pa.Table) -> np.ndarray:
    return np.stack(rows.column("vector").to_numpy())


def _anchor_parts(anchors: pa.Table, rows: pa.Table) -> list[pa.Table]:
    step = max(1, PAIRS // max(len(rows), 1))
    return [anchors.slice(i, step) for i in range(0, len(anchors) if len(rows) else 0, step)]


def _near_rows(anchors: pa.Table, rows: pa.Table, most: int) -> pa.Table:
    """The first ``most`` rows of this block for each anchor, leaving out the anchor itself."""
    out = [pa.table({c: pa.array([], pa.int64()) for c in ("anchor_id", "row_id", "score")})]
    parts = _anchor_parts(anchors, rows)
    summaries = Summaries(_vectors(rows)) if parts else None
    ids = rows.column("vec_id").to_numpy()
    for part in parts:
        own = part.column("vec_id").to_numpy()
        a, b, scores = open_scores(
            Summaries(_vectors(part)), summaries, own[:, None] != ids, lambda low, high, wanted: high >= _highest(low, wanted, most)
        )
        first = _first(a, ids[b], scores, most)
        out.append(pa.table([own[a[first]], ids[b[first]], scores[first]], out[0].column_names))
    return pa.concat_tables(out)


def _rows_between(anchors: pa.Table, rows: pa.Table, most: int, least_percent: int, most_percent: int) -> pa.Table:
    """The first ``most`` rows of this block, of another label than the anchor, for each of its positives.

    They score between two percentages of what the positive scores.
    """
    out = [pa.table({c: pa.array([], pa.int64()) for c in ("anchor_id", "positive_id", "positive_score", "negative_id", "negative_score")})]
    parts = _anchor_parts(anchors, rows)
    summaries = Summaries(_vectors(rows)) if parts else None
    ids, labels = rows.column("vec_id").to_numpy(), rows.column("label").to_numpy()
    for part in parts:
        positives = part.column("positives").to_pylist()
        anchor = np.repeat(np.arange(len(part)), [len(p) for p in positives])
        positive, score = np.array([(p["id"], p["score"]) for of_one in positives for p in of_one], np.int64).T
        least, highest = -(-score * least_percent // 100), score * most_percent // 100
        begin = np.flatnonzero(np.diff(anchor, prepend=-1))
        widest = np.minimum.reduceat(least, begin)[:, None], np.maximum.reduceat(highest, begin)[:, None]
        common = np.maximum.reduceat(least, begin)[:, None], np.minimum.reduceat(highest, begin)[:, None]

        def settle(low: np.ndarray, high: np.ndarray, wanted: np.ndarray, widest=widest, common=common) -> np.ndarray:
            sure = wanted & (low >= common[0]) & (high <= common[1])  # rows that count for every positive
            return (high >= widest[0]) & (low <= widest[1]) & (high >= _highest(low, sure, most))

        a, b, scores = open_scores(Summaries(_vectors(part)), summaries, part.column("label").to_numpy()[:, None] != labels, settle)
        # Each pair that is left, for each of the anchor's positives.
        n = np.bincount(anchor)[a]
        pair = np.repeat(np.arange(len(a)), n)
        p = begin[a][pair] + np.arange(len(pair)) - np.repeat(np.cumsum(n) - n, n)
        inside = (scores[pair] >= least[p]) & (scores[pair] <= highest[p])
        pair, p = pair[inside], p[inside]
        first = _first(p, ids[b[pair]], scores[pair], most)
        pair, p = pair[first], p[first]
        out.append(pa.table([part.column("vec_id").to_numpy()[a[pair]], positive[p], score[p], ids[b[pair]], scores[pair]], out[0].column_names))
    return pa.concat_tables(out)


def _meet(anchors: DataFrame, rows: DataFrame, same: list[str], compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Every block of anchors with every block of rows that agree in ``same``, each two in a task of their own."""

    def blocks(df: DataFrame, size: int, name: str) -> DataFrame:
        return df.groupBy(same).agg((1 + F.floor(F.count("*") / size)).alias(name))

    counts = blocks(anchors, ANCHOR_BLOCK, "of_anchors").join(blocks(rows, ROW_BLOCK, "of_rows"), same)

    def dealt(df: DataFrame, own: str, own_blocks: str, other: str, other_blocks: str) -> DataFrame:
        places = df.join(counts, same).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(own_blocks)))
        return places.withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other_blocks) - 1))).drop("of_anchors", "of_rows")

    rows = rows.select([F.col(c).alias(c) for c in rows.columns])  # columns of its own, also where the anchors come from the same table
    left, right = dealt(anchors, "i", "of_anchors", "j", "of_rows"), dealt(rows, "j", "of_rows", "i", "of_anchors")
    return left.groupBy(*same, "i", "j").cogroup(right.groupBy(*same, "i", "j")).applyInArrow(compare, schema)


def hard_negatives(
    vectors: DataFrame, anchors: Column, scale: float = 256, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95
) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows of other labels within a range of the positive's score.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` is a
    condition on these that picks the anchors. A component x counts as the
    whole number floor(``scale`` * x), and a score is the inner product of two
    such vectors. An anchor's positives are the ``positives`` highest-scoring
    other rows of its label; a negative has another label and between
    ``least_percent`` and ``most_percent`` of the positive's score. Equal scores
    are ordered by vec_id. Returns ``anchor_id``, ``positive_id``, ``rank`` (from
    1), ``negative_id``, ``positive_score`` and ``negative_score``; fewer rows
    where fewer exist.

    Rows without id, label or vector, and those with null or non-finite
    components, take no part. Vectors of different lengths are not compared.
    Of rows that repeat a vec_id, the one with the smallest label and vector counts.
    """
    known = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(embedding) > 0").where(
        "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))"
    )
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    one_each = known.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"), anchors.alias("anchor"))).alias("row"))
    rows = stored(one_each.select("vec_id", "row.*", F.size("row.vector").alias("size")), "vectors")
    chosen = rows.where("anchor")
    near = _meet(chosen, rows, ["size", "label"], lambda a, r: _near_rows(a, r, positives), "anchor_id long, row_id long, score long")
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "row_id")
    best = near.withColumn("place", F.row_number().over(by_score)).where(F.col("place") <= positives)
    of_anchor = best.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct(F.col("row_id").alias("id"), "score")).alias("positives"))
    found = _meet(
        stored(chosen.join(of_anchor, "vec_id"), "positives"),
        rows,
        ["size"],
        lambda a, r: _rows_between(a, r, negatives, least_percent, most_percent),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    by_score = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        found.withColumn("rank", F.row_number().over(by_score))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
