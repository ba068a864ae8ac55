"""A table with the current version of every report, kept up to date file by file.

Delivered files are merged in order and numbered. A version of a report is
stored with the merge that brought it (``since``) and the one that replaced it
(``until``), so the table can be read as it was after any file, and all files
that wait are merged in one pass.

Reports are dealt to buckets by a hash of their number. A pass writes only the
buckets that its files touch, under ``data/merge=<number of its last file>``, and
then a log entry that names the files merged so far and where each bucket now
lies. The entry counts once it is complete, so a pass that broke off leaves the
table as it was and is done again, and files in the log are never merged twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adrlens.functions.dates import receive_day
from adrlens.session import stored
from adrlens.sources.feed import feed_records
from adrlens.sources.files import list_files

BUCKETS = 64
KEPT = ("serious", "is_fatal", "suspect_drug", "primary_reaction")
_SCHEMA = "report_id string, receive_day date, file_id bigint, serious string, is_fatal boolean, suspect_drug string, primary_reaction string, since bigint, until bigint, merge bigint, bucket int"
_LOG_SCHEMA = "bucket int, written bigint, file_id bigint, since bigint"


class ReportTable:
    """The table under ``path``; ``buckets`` is fixed when it is first loaded."""

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.path, self.buckets = spark, path, buckets

    def _merges(self) -> list[int]:
        """The number of the last file of every complete pass."""
        return sorted(int(p.split("merge=")[1].split("/")[0]) for p, _ in list_files(self.spark, f"{self.path}/log/merge=*/_SUCCESS"))

    def _log(self, merge: int | None) -> DataFrame:
        if merge is None:
            return self.spark.createDataFrame([], _LOG_SCHEMA)
        return self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.path}/log/merge={merge}")

    def _last_merge(self) -> int | None:
        return max(self._merges(), default=None)

    def merged_files(self) -> DataFrame:
        """``file_id`` of every file merged so far."""
        return self._log(self._last_merge()).where("file_id IS NOT NULL").select("file_id")

    def _places(self, merge: int | None) -> dict[int, int]:
        """For each bucket, the pass that wrote it last."""
        return {r.bucket: r.written for r in self._log(merge).where("bucket IS NOT NULL").collect()}  # a row per bucket

    def _read(self, places: dict[int, int]) -> DataFrame:
        if not places:
            return self.spark.createDataFrame([], _SCHEMA).drop("merge")
        folders = [f"{self.path}/data/merge={merge}/bucket={bucket}" for bucket, merge in places.items()]
        return self.spark.read.option("basePath", f"{self.path}/data").schema(_SCHEMA).parquet(*folders).drop("merge")

    def _merge(self, reports: DataFrame, files: DataFrame, merge: int) -> None:
        """Merge ``reports``, which carry the number of their file in ``since``; ``merge`` is the last of these."""
        last = self._last_merge()
        places = self._places(last)
        bucket = F.pmod(F.xxhash64("report_id"), F.lit(self.buckets)).cast("int")
        # In a file the latest day wins, no day being the earliest, and then the later record.
        version = F.max(F.struct(receive_day().alias("receive_day"), "line_no", "file_id", *KEPT)).alias("row")
        new = reports.where("report_id IS NOT NULL").groupBy(bucket.alias("bucket"), "report_id", "since").agg(version)
        new = stored(new.select("report_id", "row.*", "since", F.lit(None).cast("long").alias("until"), "bucket").drop("line_no"), "versions")
        touched = {r.bucket for r in new.select("bucket").distinct().collect()}  # at most ``buckets`` rows
        held = self._read({b: m for b, m in places.items() if b in touched}).where("until IS NULL")

        by_merge = Window.partitionBy("bucket", "report_id").orderBy("since")
        latest_before = F.max("receive_day").over(by_merge.rowsBetween(Window.unboundedPreceding, -1))
        versions = held.unionByName(new).repartition("bucket").withColumn("_before", latest_before)
        versions = versions.where("_before IS NULL OR receive_day >= _before").drop("_before").withColumn("until", F.lead("since").over(by_merge))
        versions.write.mode("overwrite").partitionBy("bucket").parquet(f"{self.path}/data/merge={merge}")

        buckets = self.spark.createDataFrame(list((places | dict.fromkeys(touched, merge)).items()), "bucket int, written long")
        merged = self._log(last).where("file_id IS NOT NULL").select("file_id", "since").union(files)
        buckets.unionByName(merged, allowMissingColumns=True).coalesce(1).write.mode("overwrite").parquet(f"{self.path}/log/merge={merge}")

    def load(self, reports: DataFrame) -> None:
        """Start the table with an extract; a table that has been started stays as it is."""
        if self._last_merge() is None:
            no_file = {"line_no": F.lit(None).cast("int"), "file_id": F.lit(None).cast("long"), "since": F.lit(0).cast("long")}
            self._merge(reports.withColumns(no_file), self.spark.createDataFrame([], "file_id long, since long"), 0)

    def merge_files(self, files: DataFrame, lines: DataFrame) -> None:
        """Merge every delivered file that is not in the log, oldest first, ties by file_id."""
        last = self._last_merge()
        number = F.row_number().over(Window.orderBy("modified_at", "file_id")) + F.lit(-1 if last is None else last)
        waiting = stored(files.join(self.merged_files(), "file_id", "left_anti").select("file_id", number.cast("long").alias("since")), "waiting")
        merge = waiting.agg(F.max("since")).first()[0]
        if merge is not None:
            records = feed_records(lines.join(waiting, "file_id", "left_semi"))
            self._merge(records.join(waiting, "file_id"), waiting, merge)

    def current(self, after: int | None = None) -> DataFrame:
        """One row per report: its current version, and the file it came from (NULL: the extract).

        With ``after``, the id of a merged file, the versions that were current once it was merged.
        """
        columns = ["report_id", "receive_day", "file_id", *KEPT]
        last = self._last_merge()
        if after is None:
            return self._read(self._places(last)).where("until IS NULL").select(columns)
        found = self._log(last).where(F.col("file_id") == after).first()
        if found is None:
            raise ValueError(f"file {after} has not been merged")
        then = self._read(self._places(min(m for m in self._merges() if m >= found.since)))
        return then.where((F.col("since") <= found.since) & (F.col("until").isNull() | (F.col("until") > found.since))).select(columns)
