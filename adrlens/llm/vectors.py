"""Near-duplicate embeddings: Euclidean p-stable hashing, then exact cosines.

Vectors are scaled to length one. A table's key is the direction's position
along ``projections`` random lines, each cut into cells of ``cell`` length, so
vectors that lie close together often share all cells. At a cosine of 0.98 two
vectors share a given table's key with probability 0.26 (0.92 for each line),
and one of 32 keys with probability 0.9999; unrelated vectors share a key once
in a hundred thousand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrlens.llm.words import mix
from adrlens.operators.components import components
from adrlens.session import stored

TABLES = 32
PROJECTIONS = 16
CELL = 2.0
#: Vectors compared at once; a larger bucket is compared block by block.
BLOCK = 2000


def _table_keys(vectors: np.ndarray, labels: np.ndarray, tables: int, projections: int, cell: float) -> np.ndarray:
    """One key per vector and table; vectors of different labels or lengths never share one on purpose."""
    length = vectors.shape[1]
    draw = np.random.default_rng([length, tables, projections])
    lines = draw.standard_normal((length, tables * projections))
    cells = np.floor((vectors @ lines + draw.uniform(0, cell, tables * projections)) / cell).astype(np.int64)
    weights = draw.integers(1, 1 << 62, (tables, projections)).astype(np.uint64)
    sums = (cells.view(np.uint64).reshape(len(vectors), tables, projections) * weights).sum(axis=2, dtype=np.uint64)
    own = mix(labels.astype(np.int64).view(np.uint64) * np.uint64(1 << 20) + np.uint64(length))
    return mix(sums + own[:, None] + np.arange(tables, dtype=np.uint64)).view(np.int64)


def _keyed(batches: Iterator[pa.RecordBatch], tables: int, projections: int, cell: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        vectors, lengths = batch.column("vector"), pc.list_value_length(batch.column("vector")).to_numpy(zero_copy_only=False)
        for length in np.unique(lengths):
            part = batch.filter(pa.array(lengths == length))
            units = pc.list_flatten(part.column("vector")).to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)
            units = units / np.abs(units).max(axis=1, keepdims=True)
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            keys = _table_keys(units, part.column("label").to_numpy(zero_copy_only=False), tables, projections, cell)
            yield part.append_column("keys", pa.ListArray.from_arrays(np.arange(0, keys.size + 1, tables, dtype=np.int32), keys.ravel()))


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n items, the first item that the links a-b connect it to."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _compare(group: pa.Table, least: float) -> pa.Table:
    """Links between the two blocks of one group (or within its only block), as counts and one root per vector.

    A pair that shares several keys counts where it shares its first one.
    """
    group = group.sort_by("vec_id").combine_chunks()
    ids, copies, side = (group.column(c).to_numpy() for c in ("vec_id", "copies", "side"))
    keys = np.array(group.column("keys").to_pylist(), np.int64)
    units = np.array(group.column("vector").to_pylist(), float)
    units = units / np.abs(units).max(axis=1, keepdims=True)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    table = group.column("k")[0].as_py()
    same = group.column("i")[0].as_py() == group.column("j")[0].as_py()
    left = np.arange(len(ids)) if same else np.flatnonzero(side == 0)
    right = left if same else np.flatnonzero(side == 1)
    a, b = np.nonzero(units[left] @ units[right].T >= least)
    a, b = left[a], right[b]
    a, b = (a[a < b], b[a < b]) if same else (a, b)
    first = np.ones(len(a), bool)
    for t in range(table):
        first &= keys[a, t] != keys[b, t]
    links = np.zeros(len(ids), np.int64)
    np.add.at(links, a[first], copies[b[first]])
    np.add.at(links, b[first], copies[a[first]])
    root = ids[_roots(len(ids), a, b)]
    some = (links > 0) | (root != ids)
    return pa.table({"vec_id": ids[some], "links": links[some], "root": root[some]})


def similar_vectors(
    vectors: DataFrame, least: float = 0.98, tables: int = TABLES, projections: int = PROJECTIONS, cell: float = CELL, block: int = BLOCK
) -> DataFrame:
    """Per row of ``vectors`` (``vec_id``, ``embedding``, ``label``): its number of links and its component.

    Two vectors link when their labels are equal and not null and their
    cosine, in double precision, is ``least`` or more. Returns ``vec_id``,
    ``n_links`` (other vectors linked directly) and ``component_id`` (smallest
    vec_id reachable by links, itself included). Vectors that are null, empty
    or zero, or hold null or non-finite components, link with nothing, and
    vectors of different lengths are never compared. Rows that repeat a
    vec_id count as several vectors that share one component; a row without a
    vec_id takes no part and has none.

    Equal vectors are one from the start, with their number as a weight. Only
    vectors that share a key with another one are sent out to be compared.
    A bucket larger than ``block`` is dealt into blocks and every two blocks
    meet in a task of their own, so no task's size depends on the data. What
    a task returns is a row per vector, not per pair.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0").where(
        "forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(vector, x -> x <> 0)"
    )
    digest = F.unhex(F.md5(F.concat_ws(",", F.col("label").cast("string"), F.transform("vector", lambda x: (x + F.lit(0.0)).cast("string")))))
    member = stored(usable.select("vec_id", digest.alias("digest")), "vectors")
    classes = stored(member.groupBy("digest").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "copies")
    one_each = (
        usable.withColumn("digest", digest)
        .join(classes.withColumnRenamed("first", "vec_id"), ["digest", "vec_id"])
        .dropDuplicates(["digest"])
        .select("vec_id", "label", "copies", "vector")
    )
    keyed = stored(
        one_each.mapInArrow(lambda b: _keyed(b, tables, projections, cell), "vec_id long, label long, copies long, vector array<double>, keys array<long>"), "keys"
    )

    places = keyed.select("vec_id", F.posexplode("keys").alias("k", "key"))
    shared = places.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / block).cast("int"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    dealt = (
        places.join(shared, "key")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("vec_id", "k", "key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), (F.col("own") > F.col("other")).cast("int").alias("side"))
    )
    found = stored(
        dealt.join(keyed.drop("label"), "vec_id").groupBy("key", "i", "j").applyInArrow(lambda g: _compare(g, least), "vec_id long, links long, root long"), "links"
    )
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    of_copies = member.join(classes, "digest").join(links.withColumnRenamed("vec_id", "first"), "first", "left")
    joined = components(
        found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")).union(of_copies.select(F.col("vec_id").alias("a"), F.col("first").alias("b")))
    )
    counted = of_copies.groupBy("vec_id").agg(F.max(F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    return (
        rows.select("vec_id")
        .join(counted, "vec_id", "left")
        .join(joined.withColumnRenamed("id", "vec_id"), "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    )
