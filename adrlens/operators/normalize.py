"""Projection of raw reports onto the normalised analysis columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrlens.functions.labels import (
    is_severe,
    outcome_label,
    seriousness_score,
    severity_label,
)
from adrlens.schema import NORMALIZED_COLUMNS


def normalize_reports(raw: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Select, rename and derive the 13 analysis columns; keep every row.

    Works unchanged on a batch or a streaming DataFrame. Text is passed
    through untrimmed and in its original case. Columns named in ``carry``
    (such as the source file of each record) are kept in front.
    """
    return raw.select(
        *[F.col(c) for c in carry],
        F.col("report_id"),
        F.col("receive_date").alias("report_date"),
        F.col("suspect_drug").alias("drug_name"),
        F.col("pharm_class").alias("drug_class"),
        F.col("primary_reaction").alias("adverse_event"),
        severity_label("serious").alias("severity"),
        outcome_label("patient_recovered").alias("outcome"),
        F.col("age_group"),
        F.col("country"),
        F.col("manufacturer"),
        F.col("is_fatal"),
        F.col("is_hospitalized"),
        seriousness_score().alias("seriousness_score"),
    )


def stream_columns(reports: DataFrame) -> DataFrame:
    """Narrow normalised reports to what the running indicators need."""
    return reports.select("report_id", "age_group", "manufacturer", "seriousness_score")


def severe_only(reports: DataFrame) -> DataFrame:
    """Keep normalised reports labelled severe."""
    return reports.where(F.col("severity") == F.lit("Severe"))


def raw_severe_only(raw: DataFrame) -> DataFrame:
    """Keep raw reports whose answer is exactly 'Yes'.

    Filtering on the raw column lets the predicate reach the Parquet scan.
    """
    return raw.where(is_severe("serious"))


assert len(NORMALIZED_COLUMNS) == 13
