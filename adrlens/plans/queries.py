"""Named queries over a data folder of report tables.

Every function takes a ``SparkSession`` and the folder holding the tables
(see ``adrlens.sources.tables``) and returns a lazy ``DataFrame``; nothing
runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adrlens.operators import cases as cs
from adrlens.operators import disproportionality as dp
from adrlens.operators import indicators as ind
from adrlens.operators import linkage as lk
from adrlens.operators import periodic as pe
from adrlens.operators import profiles as pf
from adrlens.operators import quality as qa
from adrlens.operators import sketches as sk
from adrlens.operators import terms as tm
from adrlens.operators import trends as tr
from adrlens.operators.normalize import normalize_reports as _normalize
from adrlens.session import new_run_folder
from adrlens.sources.tables import read_reports


def _reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return _normalize(read_reports(spark, data_dir))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of loaded report rows."""
    return ind.row_count(read_reports(spark, data_dir))


def normalize_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 analysis columns of every report row."""
    return _reports(spark, data_dir)


def top_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every drug by number of reports, most reported first."""
    return ind.top_drugs(_reports(spark, data_dir))


def number_of_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per drug."""
    return ind.number_of_reports(_reports(spark, data_dir))


def severe_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severe reports per drug."""
    return ind.severe_reports(_reports(spark, data_dir))


def adverse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of each primary reaction."""
    return ind.adverse_events(_reports(spark, data_dir))


def severe_adverse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severe reports per primary reaction."""
    return ind.severe_adverse_events(_reports(spark, data_dir))


def monthly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per month of receipt."""
    return ind.monthly_reports(_reports(spark, data_dir))


def severe_monthly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severe reports per month of receipt."""
    return ind.severe_monthly_reports(_reports(spark, data_dir))


def risk_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted risk score per drug."""
    return ind.risk_score(_reports(spark, data_dir))


def signal_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted signal score per drug and primary reaction."""
    return ind.signal_detection(_reports(spark, data_dir))


def hospitalization_by_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hospitalisation rate per drug with more than ten reports."""
    return ind.hospitalization_by_drug(_reports(spark, data_dir))


def fatality_by_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fatality rate per drug with more than ten reports."""
    return ind.fatality_by_drug(_reports(spark, data_dir))



def drug_safety_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every per-drug indicator side by side."""
    return pf.drug_safety_profile(read_reports(spark, data_dir))


def drug_monthly_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and severe reports per drug and month."""
    return pf.drug_monthly_reports(read_reports(spark, data_dir))


def monthly_severity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume, severe volume, mean seriousness and fatality rate."""
    return pf.monthly_severity_trend(read_reports(spark, data_dir))


def top_risk_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty drugs with the highest risk score."""
    return pf.top_risk_drugs(read_reports(spark, data_dir))


def top_signals_per_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each drug's five reactions with the highest signal score."""
    return pf.top_signals_per_drug(read_reports(spark, data_dir))


def manufacturer_drug_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk score per manufacturer and drug."""
    return pf.manufacturer_drug_risk(read_reports(spark, data_dir))


def drug_class_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Risk score and distinct drugs per pharmacologic class."""
    return pf.drug_class_risk(read_reports(spark, data_dir))


def recovery_rate_by_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recovered share per drug with more than ten reports."""
    return pf.recovery_rate_by_drug(read_reports(spark, data_dir))


def country_report_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports, severe reports and fatality rate per country."""
    return pf.country_report_summary(read_reports(spark, data_dir))


def age_sex_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports and mean seriousness per age group and sex."""
    return pf.age_sex_severity(read_reports(spark, data_dir))


def seriousness_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per seriousness score and severity label."""
    return pf.seriousness_histogram(read_reports(spark, data_dir))


def distinct_reports_by_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rows against distinct report numbers per drug."""
    return pf.distinct_reports_by_drug(read_reports(spark, data_dir))


def serious_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw seriousness answer with its rows and label."""
    return qa.serious_value_audit(read_reports(spark, data_dir))


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and distinct values per column."""
    return qa.column_null_profile(read_reports(spark, data_dir))


def duplicate_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report numbers on several rows, with versions and date range."""
    return qa.duplicate_report_audit(read_reports(spark, data_dir))


def deduplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct report row once."""
    return qa.deduplicate_rows(read_reports(spark, data_dir))


def followup_escalations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports that follow-up versions made more serious."""
    return cs.followup_escalations(read_reports(spark, data_dir))


def age_sex_adjusted_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting odds ratio per drug and reaction, adjusted for age group and sex."""
    return dp.age_sex_adjusted_signals(read_reports(spark, data_dir))


def drug_name_variant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drug names spelled several ways."""
    return qa.drug_name_variant_audit(read_reports(spark, data_dir))


def reaction_term_normalization_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reaction terms spelled several ways."""
    return qa.reaction_term_normalization_audit(read_reports(spark, data_dir))


def drug_quarterly_signal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """PRR per pair and receipt quarter, and when the pair became a signal."""
    return dp.drug_quarterly_signal_changes(read_reports(spark, data_dir))


def suspected_duplicate_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different report numbers describing the same case."""
    return qa.suspected_duplicate_cases(read_reports(spark, data_dir))


def flag_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seriousness answer against the criteria flags."""
    return qa.flag_consistency_audit(read_reports(spark, data_dir))


def age_group_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported age group against the age."""
    return qa.age_group_consistency(read_reports(spark, data_dir))


def reaction_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions and rows per listed reaction term."""
    return tm.reaction_term_frequency(read_reports(spark, data_dir))


def drug_reaction_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports per drug and listed reaction term."""
    return tm.drug_reaction_term_counts(read_reports(spark, data_dir))


def reaction_term_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows listing two reaction terms together."""
    return tm.reaction_term_pairs(read_reports(spark, data_dir))


def monthly_drug_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drug and month, reports against the previous month."""
    return tr.monthly_drug_trend(read_reports(spark, data_dir))


def disproportionality_prr_ror(spark: SparkSession, data_dir: str) -> DataFrame:
    """PRR and ROR per drug and reaction."""
    return dp.disproportionality_prr_ror(read_reports(spark, data_dir))


def ebgm_shrinkage_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empirical Bayes shrunk signal scores per drug and reaction."""
    return dp.ebgm_shrinkage_signals(read_reports(spark, data_dir))


def approx_distinct_reports_by_drug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct report numbers per drug."""
    return sk.approx_distinct_reports_by_drug(read_reports(spark, data_dir))


def approx_age_quantiles_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate age median and 90th percentile per age group."""
    return sk.approx_age_quantiles_by_group(read_reports(spark, data_dir))


def heavy_hitter_drugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drugs on at least one percent of all rows."""
    return sk.heavy_hitter_drugs(read_reports(spark, data_dir))


def reaction_syndromes(spark: SparkSession, data_dir: str, min_share: float = tm.SYNDROME_SHARE) -> DataFrame:
    """Sets of three or more reaction terms that are often listed together."""
    return tm.reaction_syndromes(read_reports(spark, data_dir), min_share)


def probable_duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of report numbers that agree in more than chance explains."""
    return lk.probable_duplicate_reports(read_reports(spark, data_dir))


def periodic_safety_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """New and total reports per manufacturer, drug and reaction, in one folder per manufacturer so that each can be handed over alone."""
    lines = pe.periodic_safety_tables(read_reports(spark, data_dir))
    folder = new_run_folder(spark, "periodic-tables")
    lines.repartition("manufacturer").write.partitionBy("manufacturer").parquet(folder)
    return spark.read.schema(lines.schema).parquet(folder).select(*lines.columns)


# ---- CSV publication and export --------------------------------------------


def read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Exported chunks read back, with their ``chunk`` number."""
    from pyspark.sql import functions as F

    from pyspark.sql.types import IntegerType, StructField, StructType

    from adrlens.schema import RAW_SCHEMA
    from adrlens.sources.csv_reports import CSV_READ_OPTIONS

    schema = StructType(RAW_SCHEMA.fields + [StructField("chunk", IntegerType(), True)])
    return (
        spark.read.options(**CSV_READ_OPTIONS)
        .option("multiLine", "true")
        .schema(schema)
        .csv(folder)
        .withColumn("chunk", F.col("chunk").cast("int"))
    )


# ---- delivered file feed, from landed lines -------------------------------


def csv_extract_split(spark: SparkSession, data_dir: str, chunk_size: int = 5000) -> DataFrame:
    """The delivered files, taken as one extract in parts, cut into CSV files of ``chunk_size`` records in file order."""
    from adrlens.session import new_run_folder
    from adrlens.sinks.extract_split import split_extract
    from adrlens.sources.tables import read_feed_files, read_feed_lines

    folder = new_run_folder(spark, "extract-chunks")
    return split_extract(read_feed_files(spark, data_dir), read_feed_lines(spark, data_dir), folder, chunk_size)


def report_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every report, from the extract and then each delivered file merged in turn."""
    from adrlens.session import new_run_folder
    from adrlens.sources.tables import read_feed_files, read_feed_lines
    from adrlens.streaming.report_table import ReportTable

    table = ReportTable(spark, new_run_folder(spark, "report-table"))
    table.load(read_reports(spark, data_dir))
    table.merge_files(read_feed_files(spark, data_dir), read_feed_lines(spark, data_dir))
    return table.current()


# ---- learned summaries --------------------------------------------------------


def fatality_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the fatality model on training rows, save it, score the held-out rows.

    The held-out area under the ROC curve is written next to the model.
    """
    from adrlens.operators import models
    from adrlens.session import new_run_folder

    work = new_run_folder(spark, "fatality-model")
    raw = read_reports(spark, data_dir)
    fitted = models.fit_fatality_model(raw, f"{work}/model")
    fitted.write_metrics(spark, f"{work}/metrics")
    return models.score_fatality(raw, fitted.path)


def severity_label_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the seriousness-answer model, save it, score unlabelled and held-out rows.

    The held-out accuracy is written next to the model.
    """
    from adrlens.operators import models
    from adrlens.session import new_run_folder

    work = new_run_folder(spark, "severity-model")
    raw = read_reports(spark, data_dir)
    fitted = models.fit_severity_model(raw, f"{work}/model")
    fitted.write_metrics(spark, f"{work}/metrics")
    return models.score_severity(raw, fitted.path)


def drug_reaction_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of drugs with similar reaction mixes."""
    from adrlens.operators import models

    return models.drug_reaction_profile_clusters(read_reports(spark, data_dir))


def prr_signal_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """PRR with 95% interval, chi-square and the screening flag per pair."""
    return dp.prr_signal_criteria(read_reports(spark, data_dir))


def manufacturer_name_variant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maker names spelled several ways, with the most common spelling."""
    return qa.manufacturer_name_variant_audit(read_reports(spark, data_dir))


def country_code_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporter country values that are not two-letter codes."""
    return qa.country_code_audit(read_reports(spark, data_dir))
