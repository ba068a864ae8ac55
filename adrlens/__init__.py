"""Adverse drug event analytics on Apache Spark.

The package turns adverse event report extracts (a 30-column report layout,
read from Parquet or CSV) into safety indicators: report volumes by drug,
reaction and month, weighted risk and signal scores, hospitalisation and
fatality rates, data quality audits, disproportionality statistics and
running indicators over a stream of delivered report files.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's
own expressions, so Catalyst prunes columns, pushes filters into the scan
and plans partial (map-side) aggregation before each shuffle.
"""

__version__ = "0.1.0"
