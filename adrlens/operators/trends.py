"""Month over month report trends per drug."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrlens.functions.dates import iso_day


def monthly_drug_trend(raw: DataFrame) -> DataFrame:
    """Per drug and calendar month: reports, the previous month's reports and the change.

    Only rows with a report number, a drug and an exact ``YYYY-MM-DD``
    receipt date count. After the monthly counts are aggregated, each
    drug's months are ordered and compared with the month before; a drug
    has at most one row per calendar month, so a window per drug is
    bounded by the calendar, not by the drug's number of reports. An
    absent previous month reads as 0.
    """
    day = iso_day("receive_date")
    dated = raw.where(F.col("report_id").isNotNull() & F.col("suspect_drug").isNotNull()).select(
        F.col("suspect_drug").alias("drug_name"), F.trunc(day, "month").alias("month_start")
    ).where(F.col("month_start").isNotNull())
    monthly = dated.groupBy("drug_name", "month_start").agg(F.count(F.lit(1)).alias("num_reports"))
    w = Window.partitionBy("drug_name").orderBy("month_start")
    prior_month = F.lag("month_start").over(w)
    prior_reports = F.lag("num_reports").over(w)
    adjacent = prior_month == F.add_months(F.col("month_start"), -1)
    prev = F.when(adjacent, prior_reports).otherwise(F.lit(0).cast("long"))
    with_prev = monthly.withColumn("prev_month_reports", prev)
    return with_prev.select(
        "drug_name",
        F.date_format("month_start", "yyyy-MM").alias("report_month"),
        "num_reports",
        "prev_month_reports",
        (F.col("num_reports") - F.col("prev_month_reports")).alias("change"),
    )
