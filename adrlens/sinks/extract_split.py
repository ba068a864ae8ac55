"""A delivered CSV extract cut into smaller files as it is: same records, same order, fields as text.

Unlike ``csv_export``, which writes a typed table in key order, nothing is
parsed or sorted by value here, so short, long and ill-typed records survive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrlens.session import stored
from adrlens.sources.feed import assemble_records, record_fields

#: Lines of a part that are numbered in one task.
BLOCK_LINES = 1 << 16


def _written(record: Column) -> Column:
    """The record with exactly those fields quoted that hold a comma, quote or line break."""

    def quoted(f: Column) -> Column:
        return F.when(f.rlike('[,"\n\r]'), F.concat(F.lit('"'), F.replace(f, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(f)

    return F.array_join(F.transform(record_fields(record), quoted), ",")


def number_records(records: DataFrame, parts: DataFrame) -> DataFrame:
    """``records`` with ``row_index``, their place from 0 over all parts, in order of modification time, then file_id.

    Blocks of lines are numbered on their own; a block starts where the
    counts of those before it end. Only these counts, one row for up to 65,536
    lines, meet in one task.
    """
    placed = records.withColumn("_block", F.floor(F.col("line_no") / BLOCK_LINES))
    before = Window.orderBy("modified_at", "file_id", "_block").rowsBetween(Window.unboundedPreceding, -1)
    counts = placed.groupBy("file_id", "_block").agg(F.count("*").alias("_n")).join(parts.select("file_id", "modified_at"), "file_id")
    starts = counts.select("file_id", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy("file_id", "_block").orderBy("line_no"))
    return placed.join(starts, ["file_id", "_block"]).withColumn("row_index", F.col("_start") + own - 1).drop("_block", "_start")


def split_extract(parts: DataFrame, lines: DataFrame, path: str, chunk_size: int = 5000) -> DataFrame:
    """Write the records of all ``parts``, in order, as CSV files of ``chunk_size`` records under ``<path>/chunk=<k>/``.

    ``parts`` has ``file_id`` and ``modified_at``, ``lines`` the parts' landed
    lines. Each file opens with the first part's header; the last one holds the
    remainder, and without records there is none. Earlier chunks at ``path`` are
    replaced. Returns one row per chunk: ``chunk``, ``num_records``, and the
    file and line on which its first and its last record begin.
    """
    if chunk_size <= 0:
        raise ValueError(f"chunk_size must be positive, got {chunk_size}")
    first = lines.where("line_no = 1").join(parts, "file_id").orderBy("modified_at", "file_id").select(F.regexp_replace("line", r"\r\z", "").alias("line")).first()
    records = stored(assemble_records(lines).select("file_id", "line_no", _written(F.col("record")).alias("record")), "records")
    chunk = (F.floor(F.col("row_index") / chunk_size) + 1).cast("int")
    numbered = stored(number_records(records, parts).withColumn("chunk", chunk), "numbered")
    opens = F.col("row_index") % chunk_size == 0
    value = F.when(opens, F.concat(F.lit(f"{first.line}\n" if first else ""), F.col("record"))).otherwise(F.col("record"))
    in_order = numbered.repartition("chunk").sortWithinPartitions("chunk", "row_index")
    in_order.select(value.alias("value"), "chunk").write.mode("overwrite").partitionBy("chunk").text(path)
    ends = [F.min_by(F.struct("file_id", "line_no"), "row_index").alias("first"), F.max_by(F.struct("file_id", "line_no"), "row_index").alias("last")]
    return numbered.groupBy("chunk").agg(F.count("*").alias("num_records"), *ends).select(
        "chunk", "num_records", *[F.col(f"{end}.{c}").alias(f"{end}_{c}") for end in ("first", "last") for c in ("file_id", "line_no")]
    )
