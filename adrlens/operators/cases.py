"""Reports that belong together: one case under several numbers, and one number over several versions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrlens.functions.dates import receive_day
from adrlens.functions.labels import seriousness_score
from adrlens.operators.cleanup import clean_reports
from adrlens.operators.components import components
from adrlens.operators.quality import CASE_COLUMNS, suspected_duplicate_cases
from adrlens.session import stored


def duplicate_case_resolution(raw: DataFrame) -> DataFrame:
    """Each report number with its case: the smallest number that it is linked to.

    Two numbers are linked when they describe the same case (all of
    ``CASE_COLUMNS`` present and equal), also through a chain of others.
    ``num_report_ids`` counts the numbers of the case; one without links is a
    case of its own. Every number is linked to the smallest of its case
    description only, so a description shared by many numbers stays cheap.
    """
    reports = raw.where("report_id IS NOT NULL")
    shared = suspected_duplicate_cases(reports).select(*CASE_COLUMNS, F.col("min_report_id").alias("b"))
    links = reports.select(F.col("report_id").alias("a"), *CASE_COLUMNS).join(shared, CASE_COLUMNS).select("a", "b")
    cases = stored(components(links), "cases")
    sizes = cases.groupBy("component_id").agg(F.count("*").alias("num_report_ids"))
    linked = cases.join(sizes, "component_id").withColumnRenamed("id", "report_id")
    return reports.select("report_id").distinct().join(linked, "report_id", "left").select(
        "report_id",
        F.coalesce("component_id", "report_id").alias("case_id"),
        F.coalesce("num_report_ids", F.lit(1)).cast("long").alias("num_report_ids"),
    )


def followup_escalations(raw: DataFrame) -> DataFrame:
    """Report numbers whose latest day of receipt has a higher seriousness score than their first.

    A day counts with the highest score among its versions. ``became_fatal``
    tells deaths that were not yet reported on the first day. Versions without
    a readable receipt date are left out.
    """
    versions = raw.select("report_id", receive_day().alias("day"), seriousness_score().alias("score"), F.coalesce("is_fatal", F.lit(False)).alias("fatal"))
    days = versions.where("report_id IS NOT NULL AND day IS NOT NULL").groupBy("report_id", "day").agg(F.max("score").alias("score"), F.max("fatal").alias("fatal"))
    version = F.struct("day", "score", "fatal")
    ends = days.groupBy("report_id").agg(F.min(version).alias("first"), F.max(version).alias("last"))
    return ends.where("last.day > first.day AND last.score > first.score").select(
        "report_id",
        F.col("first.day").alias("first_day"),
        F.col("last.day").alias("last_day"),
        F.col("first.score").alias("first_score"),
        F.col("last.score").alias("last_score"),
        (F.col("last.fatal") & ~F.col("first.fatal")).alias("became_fatal"),
    )


CASE_FIELDS = ("drug_name", "adverse_event", "receive_day", "age_years", "patient_sex", "country")


def case_level_signals(raw: DataFrame, min_cases: int = 3) -> DataFrame:
    """Proportional reporting ratio per drug and reaction, with its lower 95% bound, on cleaned values and with every case counted once.

    Report numbers with a row each that agree in all of ``CASE_FIELDS`` are one
    case, also through a chain of others; a case has all drugs and reactions
    of its rows. Follow-ups, repeated rows and deliveries thus change nothing.
    A pair whose reaction no other drug has gets NULL ratios.
    """
    known = clean_reports(raw, carry=("patient_sex",)).where("report_id IS NOT NULL")
    rows = stored(known.select("report_id", *CASE_FIELDS).distinct(), "case-rows")
    described = rows.dropna(subset=list(CASE_FIELDS))
    # Only descriptions that different numbers share link anything.
    first = described.groupBy(*CASE_FIELDS).agg(F.min("report_id").alias("b"), F.max("report_id").alias("last")).where("b < last").drop("last")
    groups = components(described.join(first, list(CASE_FIELDS)).select(F.col("report_id").alias("a"), "b"))
    numbered = rows.join(groups.withColumnRenamed("id", "report_id"), "report_id", "left")
    # One row per case with its drugs and reactions, so that every count below is a single pass.
    cases = numbered.groupBy(F.coalesce("component_id", "report_id").alias("case_id")).agg(
        F.collect_set("drug_name").alias("drugs"), F.collect_set("adverse_event").alias("events")
    )
    cases = stored(cases.where("size(drugs) > 0 AND size(events) > 0").select("drugs", "events"), "cases")

    drugs, events = cases.select(F.explode("drugs").alias("drug_name"), "events"), cases.select(F.explode("events").alias("adverse_event"))
    pairs = drugs.select("drug_name", F.explode("events").alias("adverse_event"))
    total = cases.count()
    a, drug, event = F.col("num_cases"), F.col("of_drug"), F.col("of_event")
    others = event - a
    prr = F.when(others > 0, (a / drug) / F.try_divide(others, total - drug))
    error = F.sqrt(1 / a - 1 / drug + F.try_divide(F.lit(1), others) - F.try_divide(F.lit(1), total - drug))
    return (
        pairs.groupBy("drug_name", "adverse_event").agg(F.count("*").alias("num_cases")).where(a >= min_cases)
        .join(drugs.groupBy("drug_name").agg(F.count("*").alias("of_drug")), "drug_name")
        .join(events.groupBy("adverse_event").agg(F.count("*").alias("of_event")), "adverse_event")
        .select("drug_name", "adverse_event", "num_cases", prr.alias("prr"), (prr * F.exp(-1.96 * error)).alias("prr_lower"))
    )
