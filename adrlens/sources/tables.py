"""Report tables stored as Parquet in a data folder.

A data folder holds one Parquet dataset per table, named after the table
(``drug_event_reports.parquet``, ``report_files.parquet``,
``report_csv_lines.parquet``). Reading through ``spark.read.parquet`` keeps
column pruning and filter pushdown in the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adrlens.schema import RAW_COLUMNS

REPORTS = "drug_event_reports"
FEED_FILES = "report_files"
FEED_LINES = "report_csv_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw report extract, in the 30-column report layout."""
    return read_table(spark, data_dir, REPORTS).select(*RAW_COLUMNS)


def read_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The manifest of delivered files: file_id, file_name, modified_at."""
    return read_table(spark, data_dir, FEED_FILES).select("file_id", "file_name", "modified_at")


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed physical lines of delivered files: file_id, line_no, line."""
    return read_table(spark, data_dir, FEED_LINES).select("file_id", "line_no", "line")
