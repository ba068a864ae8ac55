"""Running per-key indicators with large state, and windowed counts.

Keys with many values (every drug, every drug and reaction pair) use
update output mode: each micro-batch emits only the keys it changed, and
the callback appends those rows to a change log partitioned by batch id.
The current result is the newest row per key. Writing a batch's partition
with dynamic overwrite makes a replayed batch replace its own rows, so a
restart never double counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adrlens.functions.dates import receive_day
from adrlens.functions.labels import is_severe, report_month, seriousness_score, weighted_score
from adrlens.operators.aggregates import RISK_WEIGHTS, SIGNAL_WEIGHTS
from adrlens.operators.cleanup import clean_reports
from adrlens.sinks.results import ResultTarget
from adrlens.sources.files import read_folder
from adrlens.streaming.publish import SnapshotPublisher


def _start(
    stream: DataFrame,
    mode: str,
    callback,
    checkpoint: str,
    available_now: bool,
    trigger: str | None,
) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(callback)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger:
        writer = writer.trigger(processingTime=trigger)
    return writer.start()


class ChangeLogWriter:
    """``foreachBatch`` callback appending changed keys under ``batch_id=<n>``."""

    def __init__(self, path: str):
        self.path = path

    def __call__(self, changed: DataFrame, batch_id: int) -> None:
        (
            changed.withColumn("batch_id", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.path)
        )


def current_from_change_log(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest row per key of a change log of scored state."""
    columns = [*(f"{k} string" for k in keys), "num_reports bigint", "num_rows bigint", "score_sum double", "batch_id bigint"]
    log = read_folder(spark, path, ", ".join(columns))
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def _scored_state(raw_stream: DataFrame, keys: list[F.Column]) -> DataFrame:
    return raw_stream.groupBy(*keys).agg(
        F.count("report_id").alias("num_reports"),
        F.count(F.lit(1)).alias("num_rows"),
        F.sum(seriousness_score()).alias("score_sum"),
    )


def drug_risk_state(raw_stream: DataFrame) -> DataFrame:
    """Streaming per-drug report count, row count and score sum."""
    return _scored_state(raw_stream, [F.col("suspect_drug").alias("drug_name")])


def signal_state(raw_stream: DataFrame) -> DataFrame:
    """Streaming per drug and reaction pair report count, row count and score sum."""
    return _scored_state(
        raw_stream,
        [F.col("suspect_drug").alias("drug_name"), F.col("primary_reaction").alias("adverse_event")],
    )


def start_change_log(
    state: DataFrame, path: str, checkpoint: str, available_now: bool = False, trigger: str | None = "30 seconds"
) -> StreamingQuery:
    """Keep a change log of ``state``'s updated keys at ``path``."""
    return _start(state, "update", ChangeLogWriter(path), checkpoint, available_now, trigger)


def scored_view(current: DataFrame, keys: Sequence[str], score_name: str, weights) -> DataFrame:
    """Mean seriousness and weighted score from summed state columns."""
    return current.select(
        *keys,
        "num_reports",
        (F.col("score_sum") / F.col("num_rows")).alias("mean_severity"),
    ).withColumn(score_name, weighted_score("num_reports", "mean_severity", *weights))


def drug_risk_view(spark: SparkSession, path: str) -> DataFrame:
    """Current per-drug risk from the drug change log."""
    return scored_view(current_from_change_log(spark, path, ["drug_name"]), ["drug_name"], "risk_score", RISK_WEIGHTS)


def signal_view(spark: SparkSession, path: str) -> DataFrame:
    """Current per pair signal score from the pair change log."""
    keys = ["drug_name", "adverse_event"]
    return scored_view(current_from_change_log(spark, path, keys), keys, "signal_score", SIGNAL_WEIGHTS)


def monthly_state(raw_stream: DataFrame) -> DataFrame:
    """Streaming reports and severe reports per receipt month prefix."""
    return raw_stream.groupBy(report_month("receive_date").alias("report_month")).agg(
        F.count("report_id").alias("num_reports"),
        F.count(F.when(is_severe("serious"), F.col("report_id"))).alias("num_severe_reports"),
    )


def start_monthly_reports(
    raw_stream: DataFrame, target: ResultTarget, checkpoint: str, available_now: bool = False,
    trigger: str | None = "30 seconds",
) -> StreamingQuery:
    """Republish the complete monthly counts after each micro-batch."""
    publisher = SnapshotPublisher(target, lambda snap: {"stream_monthly_reports": snap})
    return _start(monthly_state(raw_stream), "complete", publisher, checkpoint, available_now, trigger)


def distinct_reports_state(raw_stream: DataFrame) -> DataFrame:
    """Streaming distinct report numbers per manufacturer.

    The seen (manufacturer, report number) pairs are kept as deduplication
    state across micro-batches and restarts, so repeats and follow-up rows
    count once; the count per manufacturer is then a running aggregate.
    """
    seen = raw_stream.where(F.col("report_id").isNotNull()).select("manufacturer", "report_id")
    return (
        seen.dropDuplicates(["manufacturer", "report_id"])
        .groupBy("manufacturer")
        .agg(F.count(F.lit(1)).alias("num_distinct_reports"))
    )


def start_distinct_reports(
    raw_stream: DataFrame, target: ResultTarget, checkpoint: str, available_now: bool = False,
    trigger: str | None = "30 seconds",
) -> StreamingQuery:
    publisher = SnapshotPublisher(target, lambda snap: {"stream_distinct_reports_by_manufacturer": snap})
    return _start(distinct_reports_state(raw_stream), "complete", publisher, checkpoint, available_now, trigger)


def weekly_reports_watermarked(
    raw_stream: DataFrame, lateness: str = "30 days", week_start_offset: str = "4 days"
) -> DataFrame:
    """Reports per drug per receipt week, closed after ``lateness``.

    The receipt day is the event time. A week is emitted once the
    watermark (latest receipt day seen minus ``lateness``) passes its end;
    reports for an already closed week are dropped, so state stays
    bounded by the open weeks. Weeks start on Monday (the epoch is a
    Thursday, hence the 4-day offset). Reports without a readable receipt
    day, or with one that is yet to come, have no event time and are left
    out; a mistyped year must not close every open week.
    """
    timed = raw_stream.select(
        F.col("suspect_drug").alias("drug_name"),
        F.col("report_id"),
        receive_day("receive_date").cast("timestamp").alias("event_time"),
    ).where(F.col("event_time") <= F.current_timestamp() + F.expr("INTERVAL 1 DAY"))
    weekly = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "7 days", "7 days", week_start_offset).alias("week"), "drug_name")
        .agg(F.count("report_id").alias("num_reports"))
    )
    return weekly.select(
        "drug_name",
        F.col("week.start").cast("date").alias("week_start"),
        F.col("week.end").cast("date").alias("week_end"),
        "num_reports",
    )


def start_weekly_reports(
    raw_stream: DataFrame, path: str, checkpoint: str, lateness: str = "30 days", available_now: bool = False,
    trigger: str | None = "30 seconds",
) -> StreamingQuery:
    """Append each closed week's counts to the change log at ``path``."""
    return _start(
        weekly_reports_watermarked(raw_stream, lateness), "append", ChangeLogWriter(path), checkpoint,
        available_now, trigger,
    )


SILENCES = "silent_manufacturers"


def manufacturer_days(raw_stream: DataFrame) -> DataFrame:
    """The days on which each manufacturer's reports were received, kept as state: no more rows than the calendar has days for each."""
    known = clean_reports(raw_stream).where("report_id IS NOT NULL AND manufacturer IS NOT NULL AND receive_day IS NOT NULL")
    return known.groupBy("manufacturer", "receive_day").agg(F.count("*").alias("num_rows"))


def silences(days: DataFrame, silence_days: int = 30) -> DataFrame:
    """Spells of more than ``silence_days`` days without a report of a manufacturer.

    One that still lasts has no ``next_day`` and runs to the latest day of any
    manufacturer.
    """
    latest = days.agg(F.max("receive_day")).first()[0]
    next_day = F.lead("receive_day").over(Window.partitionBy("manufacturer").orderBy("receive_day"))
    spells = days.select("manufacturer", F.col("receive_day").alias("last_day"), next_day.alias("next_day"))
    return spells.withColumn("silent_days", F.date_diff(F.coalesce("next_day", F.lit(latest).cast("date")), "last_day")).where(F.col("silent_days") > silence_days)


def start_silence_watch(
    raw_stream: DataFrame, target: ResultTarget, checkpoint: str, available_now: bool = False,
    trigger: str | None = "30 seconds", silence_days: int = 30,
) -> StreamingQuery:
    """Republish all silences after each micro-batch, those that still last included.

    A late report counts on the day it was received, so it may shorten, split
    or withdraw a silence. The days seen survive a restart in the checkpoint.
    """
    publisher = SnapshotPublisher(target, lambda days: {SILENCES: silences(days, silence_days)})
    return _start(manufacturer_days(raw_stream), "complete", publisher, checkpoint, available_now, trigger)
