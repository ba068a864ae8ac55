"""Summary tables of a manufacturer's periodic safety report."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrlens.operators.cleanup import clean_reports

LEVELS = ["manufacturer", "drug_name", "adverse_event"]


def periodic_safety_tables(raw: DataFrame, period_start: datetime.date | None = None, period_end: datetime.date | None = None) -> DataFrame:
    """New and total reports per manufacturer, drug and reaction, with subtotals (NULL in place of what they sum up).

    A report is new when it was first received in the period, both ends
    included; by default that is the calendar year of the latest report. Every
    line and subtotal counts different report numbers, so a report with several
    drugs or versions counts once in each. What came after the period is left out.
    """
    known = clean_reports(raw).where("report_id IS NOT NULL AND receive_day IS NOT NULL").dropna(subset=LEVELS)
    if period_start is None or period_end is None:
        latest = known.agg(F.max("receive_day")).first()[0] or datetime.date.today()
        period_start, period_end = period_start or datetime.date(latest.year, 1, 1), period_end or datetime.date(latest.year, 12, 31)
    sets = [[*LEVELS[:n], "report_id"] for n in range(len(LEVELS), -1, -1)]
    # First one row per report on each level, then their number; both are combined within each task first.
    reports = known.where(F.col("receive_day") <= F.lit(period_end)).groupingSets(sets, *LEVELS, "report_id").agg(
        F.min("receive_day").alias("first_day"), F.coalesce(F.bool_or("is_serious"), F.lit(False)).alias("serious")
    )
    new = F.col("first_day") >= F.lit(period_start)
    return reports.groupBy(*LEVELS).agg(
        F.count("*").alias("total_reports"),
        F.count_if("serious").alias("total_serious"),
        F.count_if(new).alias("new_reports"),
        F.count_if(new & F.col("serious")).alias("new_serious"),
    )
