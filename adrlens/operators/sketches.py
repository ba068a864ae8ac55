"""Approximate and bounded-memory summaries for very large extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.02
# Accuracy of the quantile sketches: rank error is 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_reports_by_drug(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct report numbers per drug (HyperLogLog++).

    Each task keeps a fixed-size register array per drug and the arrays
    merge after the shuffle, so a drug on a third of all rows costs the
    same as any other. Repeated rows never change the estimate.
    """
    return raw.groupBy(F.col("suspect_drug").alias("drug_name")).agg(
        F.approx_count_distinct("report_id", rsd).alias("approx_distinct_reports")
    )


def approx_age_quantiles_by_group(raw: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median and 90th percentile of patient age per age group."""
    aged = raw.where(F.col("patient_age_years").isNotNull())
    q = aged.groupBy("age_group").agg(
        F.count(F.lit(1)).alias("num_ages"),
        F.percentile_approx("patient_age_years", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select(
        "age_group", "num_ages", F.col("q")[0].alias("age_p50"), F.col("q")[1].alias("age_p90")
    )


def heavy_hitter_drugs(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Drugs on at least ``min_share`` of all report rows.

    Per-drug counts are combined in each task before the shuffle, so memory
    is bounded by the number of drugs per task and spills beyond it; the
    counts are exact, which is within any error allowance. The total row
    count needs no columns, so on Parquet it is answered from file footers.
    """
    counts = raw.groupBy(F.col("suspect_drug").alias("drug_name")).agg(
        F.count(F.lit(1)).alias("estimated_rows")
    )
    total = raw.select(F.count(F.lit(1))).scalar()
    return counts.where(
        F.col("drug_name").isNotNull() & (F.col("estimated_rows") >= total * F.lit(min_share))
    ).select("drug_name", "estimated_rows", (F.col("estimated_rows") / total).alias("share"))
