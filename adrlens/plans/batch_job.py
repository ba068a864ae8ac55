"""The batch job: read the report CSV folder once and publish the eleven
batch indicators.

Instead of grouping the reports eleven times, the job makes one pass that
aggregates the normalised reports to the (drug, reaction, month) grain,
carrying every partial count and sum the indicators need. That table is
written to the shared folder, and each indicator is a small rollup of it;
the eleven results are then written as concurrent jobs. The base keeps both the report count and the row count of severe
rows, so a drug, reaction or month whose severe rows all lack a report
number still appears with 0, as it does when grouped directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrlens.functions.labels import SEVERE, report_month, weighted_score
from adrlens.operators.aggregates import MIN_REPORTS, RISK_WEIGHTS, SIGNAL_WEIGHTS, order_result
from adrlens.operators.normalize import normalize_reports
from adrlens.session import new_run_folder
from adrlens.sinks.results import ResultTarget, publish_results, read_result
from adrlens.sources.csv_reports import read_reports_csv

# The count column of each published result, summed in the job's report.
COUNT_COLUMNS = {
    "top_drugs": "report_count",
    "number_of_reports": "num_reports",
    "severe_reports": "num_severe_reports",
    "adverse_events": "event_count",
    "severe_adverse_events": "num_severe_events",
    "monthly_reports": "num_reports",
    "severe_monthly_reports": "num_severe_reports",
    "risk_score": "num_reports",
    "signal_detection": "num_reports",
    "hospitalization_by_drug": "num_reports",
    "fatality_by_drug": "num_reports",
}

_PARTIALS = [
    "n",
    "rows",
    "n_severe",
    "severe_rows",
    "score_sum",
    "hosp_true",
    "hosp_known",
    "fatal_true",
    "fatal_known",
]


def indicator_base(reports: DataFrame) -> DataFrame:
    """Partial counts and sums per (drug_name, adverse_event, report_month)."""
    severe = F.col("severity") == F.lit(SEVERE)
    return reports.groupBy(
        "drug_name", "adverse_event", report_month("report_date").alias("report_month")
    ).agg(
        F.count("report_id").alias("n"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(severe, F.col("report_id"))).alias("n_severe"),
        F.count(F.when(severe, F.lit(1))).alias("severe_rows"),
        F.sum("seriousness_score").alias("score_sum"),
        F.count(F.when(F.col("is_hospitalized"), F.lit(1))).alias("hosp_true"),
        F.count("is_hospitalized").alias("hosp_known"),
        F.count(F.when(F.col("is_fatal"), F.lit(1))).alias("fatal_true"),
        F.count("is_fatal").alias("fatal_known"),
    )


def _rollup(base: DataFrame, keys: list[str]) -> DataFrame:
    return base.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in _PARTIALS])


def _ratio(num: str, den: str) -> F.Column:
    return F.try_divide(F.col(num).cast("double"), F.col(den).cast("double"))


def indicators_from_base(base: DataFrame, more_than: int = MIN_REPORTS) -> dict[str, DataFrame]:
    """The eleven batch indicators as rollups of ``indicator_base``."""
    drug = _rollup(base, ["drug_name"])
    event = _rollup(base, ["adverse_event"])
    month = _rollup(base, ["report_month"])
    pair = _rollup(base, ["drug_name", "adverse_event"])
    mean = _ratio("score_sum", "rows")

    risk = drug.select(
        "drug_name", F.col("n").alias("num_reports"), mean.alias("mean_severity")
    ).withColumn("risk_score", weighted_score("num_reports", "mean_severity", *RISK_WEIGHTS))
    signal = pair.select(
        "drug_name", "adverse_event", F.col("n").alias("num_reports"), mean.alias("mean_severity")
    ).withColumn("signal_score", weighted_score("num_reports", "mean_severity", *SIGNAL_WEIGHTS))
    supported = drug.where(F.col("n") > F.lit(more_than))
    return {
        "top_drugs": order_result(
            drug.select("drug_name", F.col("n").alias("report_count")), "report_count", tie_keys=["drug_name"]
        ),
        "number_of_reports": drug.select("drug_name", F.col("n").alias("num_reports")),
        "severe_reports": drug.where(F.col("severe_rows") > 0).select(
            "drug_name", F.col("n_severe").alias("num_severe_reports")
        ),
        "adverse_events": order_result(
            event.select(
                "adverse_event",
                F.when(F.col("adverse_event").isNotNull(), F.col("rows"))
                .otherwise(F.lit(0).cast("long"))
                .alias("event_count"),
            ),
            "event_count",
            tie_keys=["adverse_event"],
        ),
        "severe_adverse_events": order_result(
            event.where(F.col("severe_rows") > 0).select(
                "adverse_event", F.col("n_severe").alias("num_severe_events")
            ),
            "num_severe_events",
            tie_keys=["adverse_event"],
        ),
        "monthly_reports": order_result(
            month.select("report_month", F.col("n").alias("num_reports")), "report_month", descending=False
        ),
        "severe_monthly_reports": order_result(
            month.where(F.col("severe_rows") > 0).select(
                "report_month", F.col("n_severe").alias("num_severe_reports")
            ),
            "report_month",
            descending=False,
        ),
        "risk_score": order_result(risk, "risk_score", tie_keys=["drug_name"]),
        "signal_detection": order_result(signal, "signal_score", tie_keys=["drug_name", "adverse_event"]),
        "hospitalization_by_drug": order_result(
            supported.select(
                "drug_name",
                F.col("n").alias("num_reports"),
                _ratio("hosp_true", "hosp_known").alias("hospitalization_rate"),
            ),
            "hospitalization_rate",
            tie_keys=["drug_name"],
        ),
        "fatality_by_drug": order_result(
            supported.select(
                "drug_name",
                F.col("n").alias("num_reports"),
                _ratio("fatal_true", "fatal_known").alias("fatality_rate"),
            ),
            "fatality_rate",
            tie_keys=["drug_name"],
        ),
    }


SUMMARY_SCHEMA = "result_name string, num_rows bigint, total_count bigint"


def read_back_summary(spark: SparkSession, target: ResultTarget, name: str) -> tuple[str, int, int]:
    """A published result read back: its name, rows and summed count column."""
    row = read_result(spark, name, target).agg(
        F.count(F.lit(1)).alias("num_rows"),
        F.coalesce(F.sum(COUNT_COLUMNS[name]), F.lit(0)).cast("long").alias("total_count"),
    ).first()
    return name, int(row["num_rows"]), int(row["total_count"])


def run_batch_indicators(
    spark: SparkSession,
    input_path: str,
    target: ResultTarget,
    multi_line: bool = False,
    more_than: int = MIN_REPORTS,
) -> DataFrame:
    """Publish the eleven batch indicators from the CSV folder ``input_path``.

    The folder is parsed once; ``multi_line`` is for files whose quoted fields
    hold line breaks. With no input rows nothing is published
    (earlier results stay) and the returned summary is empty. Every write
    is attempted; failures are raised together afterwards.
    """
    reports = normalize_reports(read_reports_csv(spark, input_path, multi_line=multi_line))
    # The one pass over the input, written as a table in the shared folder:
    # the eleven rollups read it, and a lost executor re-reads it instead
    # of re-parsing the CSV.
    base_path = f"{new_run_folder(spark, 'indicator-base')}/base"
    indicator_base(reports).write.parquet(base_path)
    base = spark.read.parquet(base_path)
    total_rows = base.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    if total_rows == 0:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    summaries = publish_results(
        indicators_from_base(base, more_than),
        target,
        after_write=lambda name: read_back_summary(spark, target, name),
    )
    # Eleven summary rows, one per published result.
    rows = [summaries[name] for name in COUNT_COLUMNS if name in summaries]
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)
