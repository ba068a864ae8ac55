"""The batch safety indicators, as presets of the general operators.

Each function takes normalised reports (see ``normalize_reports``) and
returns the indicator with its published column names. Sorted indicators
break ties by their key so reruns publish identical tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrlens.functions.labels import report_month
from adrlens.operators.aggregates import (
    MIN_REPORTS,
    RISK_WEIGHTS,
    SIGNAL_WEIGHTS,
    count_by,
    flag_rate,
    order_result,
    severity_profile,
)
from adrlens.operators.normalize import severe_only


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``row_count``, all rows including repeats and NULL ids."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def top_drugs(reports: DataFrame) -> DataFrame:
    """Every drug ranked by its number of reports, most reported first."""
    return order_result(
        count_by(reports, "drug_name", "report_count"), "report_count", tie_keys=["drug_name"]
    )


def number_of_reports(reports: DataFrame) -> DataFrame:
    """Reports per drug, unordered."""
    return count_by(reports, "drug_name", "num_reports")


def severe_reports(reports: DataFrame) -> DataFrame:
    """Severe reports per drug; drugs without a severe row are absent."""
    return count_by(severe_only(reports), "drug_name", "num_severe_reports")


def adverse_events(reports: DataFrame) -> DataFrame:
    """Frequency of each primary reaction, most frequent first.

    Counts the reaction column itself, so rows with a NULL report number
    count and the NULL reaction has 0.
    """
    counted = count_by(reports, "adverse_event", "event_count", counted="adverse_event")
    return order_result(counted, "event_count", tie_keys=["adverse_event"])


def severe_adverse_events(reports: DataFrame) -> DataFrame:
    """Severe reports per primary reaction, most frequent first."""
    counted = count_by(severe_only(reports), "adverse_event", "num_severe_events")
    return order_result(counted, "num_severe_events", tie_keys=["adverse_event"])


def monthly_reports(reports: DataFrame) -> DataFrame:
    """Reports per month of receipt (a text prefix of the date), in month order."""
    monthly = count_by(
        reports.withColumn("report_month", report_month("report_date")),
        "report_month",
        "num_reports",
    )
    return order_result(monthly, "report_month", descending=False)


def severe_monthly_reports(reports: DataFrame) -> DataFrame:
    """Severe reports per month of receipt, in month order."""
    monthly = count_by(
        severe_only(reports).withColumn("report_month", report_month("report_date")),
        "report_month",
        "num_severe_reports",
    )
    return order_result(monthly, "report_month", descending=False)


def risk_score(reports: DataFrame, weights: tuple[float, float] = RISK_WEIGHTS) -> DataFrame:
    """Per drug ``num_reports * 0.4 + mean_severity * 0.6``, highest first."""
    scored = severity_profile(reports, "drug_name", "risk_score", weights)
    return order_result(scored, "risk_score", tie_keys=["drug_name"])


def signal_detection(
    reports: DataFrame, weights: tuple[float, float] = SIGNAL_WEIGHTS
) -> DataFrame:
    """Per observed drug and reaction pair ``num_reports * 0.3 + mean_severity * 0.7``.

    A weighted volume and seriousness score, not a disproportionality
    statistic; see ``disproportionality`` for PRR and ROR.
    """
    scored = severity_profile(reports, ["drug_name", "adverse_event"], "signal_score", weights)
    return order_result(scored, "signal_score", tie_keys=["drug_name", "adverse_event"])


def hospitalization_by_drug(reports: DataFrame, more_than: int = MIN_REPORTS) -> DataFrame:
    """Hospitalisation rate per drug with more than ten reports, highest first."""
    rates = flag_rate(reports, "drug_name", "is_hospitalized", "hospitalization_rate", more_than)
    return order_result(rates, "hospitalization_rate", tie_keys=["drug_name"])


def fatality_by_drug(reports: DataFrame, more_than: int = MIN_REPORTS) -> DataFrame:
    """Fatality rate per drug with more than ten reports, highest first."""
    rates = flag_rate(reports, "drug_name", "is_fatal", "fatality_rate", more_than)
    return order_result(rates, "fatality_rate", tie_keys=["drug_name"])


def population_at_risk(reports: DataFrame) -> DataFrame:
    """Reports per age group (no population denominator)."""
    return count_by(reports, "age_group", "num_reports")


def mean_severity_by_age(reports: DataFrame) -> DataFrame:
    """Mean seriousness score per age group over all its rows."""
    return reports.groupBy("age_group").agg(F.avg("seriousness_score").alias("mean_severity"))


def reports_by_manufacturer(reports: DataFrame) -> DataFrame:
    """Reports per manufacturer."""
    return count_by(reports, "manufacturer", "num_reports")


def risk_by_manufacturer(
    reports: DataFrame, weights: tuple[float, float] = RISK_WEIGHTS
) -> DataFrame:
    """Per manufacturer ``num_reports * 0.4 + mean_severity * 0.6``."""
    return severity_profile(reports, "manufacturer", "risk_score", weights)


# The eleven results the batch job publishes, by name.
BATCH_INDICATORS = {
    "top_drugs": top_drugs,
    "number_of_reports": number_of_reports,
    "severe_reports": severe_reports,
    "adverse_events": adverse_events,
    "severe_adverse_events": severe_adverse_events,
    "monthly_reports": monthly_reports,
    "severe_monthly_reports": severe_monthly_reports,
    "risk_score": risk_score,
    "signal_detection": signal_detection,
    "hospitalization_by_drug": hospitalization_by_drug,
    "fatality_by_drug": fatality_by_drug,
}

# The four running indicators of the report stream, by name.
STREAM_INDICATORS = {
    "population_at_risk": population_at_risk,
    "mean_severity_by_age": mean_severity_by_age,
    "reports_by_manufacturer": reports_by_manufacturer,
    "risk_by_manufacturer": risk_by_manufacturer,
}
