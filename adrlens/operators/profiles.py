"""Side-by-side indicator profiles and rankings over raw reports.

These take the raw 30-column reports. Every aggregate here is a count,
sum or average that Spark combines partially before the shuffle; the
rankings use window functions whose per-group limit Spark applies before
the exchange (``WindowGroupLimit``), so a drug with many reactions ships
at most its top rows per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrlens.functions.labels import (
    RECOVERED,
    is_severe,
    outcome_label,
    report_month,
    seriousness_score,
    weighted_score,
)
from adrlens.operators.aggregates import (
    MIN_REPORTS,
    RISK_WEIGHTS,
    SIGNAL_WEIGHTS,
    min_support,
    order_result,
    reports_count,
)


def _severe_reports() -> F.Column:
    return F.count(F.when(is_severe("serious"), F.col("report_id")))


def _rate(flag: str) -> F.Column:
    return F.avg(F.col(flag).cast("int"))


def scored_profile(
    raw: DataFrame, keys: list[str], score_name: str, weights=RISK_WEIGHTS
) -> DataFrame:
    """Per key: num_reports, mean_severity and a weighted score."""
    return (
        raw.groupBy(*keys)
        .agg(
            reports_count().alias("num_reports"),
            F.avg(seriousness_score()).alias("mean_severity"),
        )
        .withColumn(score_name, weighted_score("num_reports", "mean_severity", *weights))
    )


def drug_safety_profile(raw: DataFrame) -> DataFrame:
    """Every per-drug indicator side by side, for every drug."""
    return (
        raw.groupBy(F.col("suspect_drug").alias("drug_name"))
        .agg(
            F.count(F.lit(1)).alias("num_rows"),
            reports_count().alias("num_reports"),
            _severe_reports().alias("num_severe_reports"),
            F.avg(seriousness_score()).alias("mean_severity"),
            _rate("is_hospitalized").alias("hospitalization_rate"),
            _rate("is_fatal").alias("fatality_rate"),
        )
        .withColumn("risk_score", weighted_score("num_reports", "mean_severity", *RISK_WEIGHTS))
        .select(
            "drug_name",
            "num_rows",
            "num_reports",
            "num_severe_reports",
            "mean_severity",
            "risk_score",
            "hospitalization_rate",
            "fatality_rate",
        )
    )


def drug_monthly_reports(raw: DataFrame) -> DataFrame:
    """Reports and severe reports per drug and month of receipt."""
    return raw.groupBy(
        F.col("suspect_drug").alias("drug_name"),
        report_month("receive_date").alias("report_month"),
    ).agg(
        reports_count().alias("num_reports"),
        _severe_reports().alias("num_severe_reports"),
    )


def monthly_severity_trend(raw: DataFrame) -> DataFrame:
    """Per month of receipt: volume, severe volume, mean seriousness, fatality rate."""
    trend = raw.groupBy(report_month("receive_date").alias("report_month")).agg(
        F.count(F.lit(1)).alias("num_rows"),
        reports_count().alias("num_reports"),
        _severe_reports().alias("num_severe_reports"),
        F.avg(seriousness_score()).alias("mean_severity"),
        _rate("is_fatal").alias("fatality_rate"),
    )
    return order_result(trend, "report_month", descending=False)


def top_risk_drugs(raw: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` drugs with the highest risk score, ranked from 1.

    Order: risk_score descending, then drug_name ascending with NULL last.
    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by a
    single merge of at most ``k`` rows per task.
    """
    scored = scored_profile(raw, [F.col("suspect_drug").alias("drug_name")], "risk_score")
    order = [F.col("risk_score").desc_nulls_last(), F.col("drug_name").asc_nulls_last()]
    top = scored.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "drug_name",
        "num_reports",
        "mean_severity",
        "risk_score",
    )


def top_signals_per_drug(raw: DataFrame, k: int = 5) -> DataFrame:
    """For each drug, its ``k`` reactions with the highest signal score."""
    pairs = scored_profile(
        raw,
        [F.col("suspect_drug").alias("drug_name"), F.col("primary_reaction").alias("adverse_event")],
        "signal_score",
        SIGNAL_WEIGHTS,
    )
    w = Window.partitionBy("drug_name").orderBy(
        F.col("signal_score").desc_nulls_last(), F.col("adverse_event").asc_nulls_last()
    )
    ranked = pairs.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= k).select(
        "drug_name", "rank", "adverse_event", "num_reports", "mean_severity", "signal_score"
    )


def manufacturer_drug_risk(raw: DataFrame) -> DataFrame:
    """Risk score per manufacturer and drug."""
    return scored_profile(
        raw, [F.col("manufacturer"), F.col("suspect_drug").alias("drug_name")], "risk_score"
    )


def drug_class_risk(raw: DataFrame) -> DataFrame:
    """Risk score per pharmacologic class with its number of distinct drugs."""
    profile = (
        raw.groupBy(F.col("pharm_class").alias("drug_class"))
        .agg(
            reports_count().alias("num_reports"),
            F.avg(seriousness_score()).alias("mean_severity"),
            F.count_distinct(F.col("suspect_drug")).alias("num_drugs"),
        )
        .withColumn("risk_score", weighted_score("num_reports", "mean_severity", *RISK_WEIGHTS))
        .select("drug_class", "num_reports", "mean_severity", "risk_score", "num_drugs")
    )
    return order_result(profile, "risk_score", tie_keys=["drug_class"])


def recovery_rate_by_drug(raw: DataFrame, more_than: int = MIN_REPORTS) -> DataFrame:
    """Share of rows with a recovered outcome, drugs with more than ten reports."""
    recovered = F.count(F.when(outcome_label("patient_recovered") == F.lit(RECOVERED), F.lit(1)))
    rates = raw.groupBy(F.col("suspect_drug").alias("drug_name")).agg(
        reports_count().alias("num_reports"),
        recovered.alias("num_recovered"),
        (recovered / F.count(F.lit(1))).alias("recovery_rate"),
    )
    return order_result(min_support(rates, more_than), "recovery_rate", tie_keys=["drug_name"])


def country_report_summary(raw: DataFrame) -> DataFrame:
    """Reports, severe reports and fatality rate per reporter country."""
    return raw.groupBy("country").agg(
        reports_count().alias("num_reports"),
        _severe_reports().alias("num_severe_reports"),
        _rate("is_fatal").alias("fatality_rate"),
    )


def age_sex_severity(raw: DataFrame) -> DataFrame:
    """Reports and mean seriousness per age group and sex."""
    return raw.groupBy("age_group", "patient_sex").agg(
        reports_count().alias("num_reports"),
        F.avg(seriousness_score()).alias("mean_severity"),
    )


def seriousness_histogram(raw: DataFrame) -> DataFrame:
    """Rows per seriousness score and severity label."""
    from adrlens.functions.labels import severity_label

    hist = raw.groupBy(
        seriousness_score().alias("seriousness_score"), severity_label("serious").alias("severity")
    ).agg(F.count(F.lit(1)).alias("num_rows"))
    return hist.orderBy("seriousness_score", "severity")


def distinct_reports_by_drug(raw: DataFrame) -> DataFrame:
    """Report rows against distinct report numbers per drug.

    Spark plans the distinct count in two steps keyed first by
    (drug, report number), so one very common drug is spread over many
    tasks before its final count.
    """
    return raw.groupBy(F.col("suspect_drug").alias("drug_name")).agg(
        reports_count().alias("num_reports"),
        F.count_distinct(F.col("report_id")).alias("num_distinct_reports"),
    )
