"""Report CSV files read with the fixed 30-column schema.

Columns bind by position and header names are ignored (the header line of
each file is skipped whatever it says); the schema is declared, never
inferred. Parsing is permissive: a value that does not parse as its
column's type reads as NULL, short rows are padded with NULL and extra
fields are dropped. Quotes inside quoted fields are doubled, so the quote
character is also the escape character.

Every line is a record, however its line ends, and Spark splits large files
across tasks. ``multi_line`` lets a quoted field hold a line break; each file
is then one read task and must keep to one kind of line ending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adrlens.schema import RAW_SCHEMA

CSV_READ_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "enforceSchema": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "encoding": "UTF-8",
}


def _options(multi_line: bool, strict_header: bool, overrides: dict) -> dict:
    opts = dict(CSV_READ_OPTIONS)
    opts["multiLine"] = "true" if multi_line else "false"
    if strict_header:
        # Check each file's header names against the schema instead of
        # binding by position regardless of the header.
        opts["enforceSchema"] = "false"
    opts.update({k: str(v) for k, v in overrides.items()})
    return opts


def read_reports_csv(
    spark: SparkSession,
    path: str,
    multi_line: bool = False,
    strict_header: bool = False,
    **overrides,
) -> DataFrame:
    """All CSV files under ``path`` as raw reports.

    An empty folder gives no rows and a missing folder raises.
    """
    return spark.read.options(**_options(multi_line, strict_header, overrides)).schema(RAW_SCHEMA).csv(path)


#: File streams skip files this much older than the newest one taken; a report that arrives late must count.
ANY_AGE = "36500d"


def stream_reports_csv(
    spark: SparkSession,
    path: str,
    files_per_trigger: int | None = 1,
    multi_line: bool = False,
    **overrides,
) -> DataFrame:
    """New CSV files arriving under ``path`` as a stream of raw reports.

    Files are taken oldest modification time first, at most
    ``files_per_trigger`` per micro-batch; a file already taken is never
    read again, even if rewritten.
    """
    opts = {"maxFileAge": ANY_AGE, **_options(multi_line, False, overrides)}
    if files_per_trigger is not None:
        opts["maxFilesPerTrigger"] = str(int(files_per_trigger))
    return spark.readStream.options(**opts).schema(RAW_SCHEMA).csv(path)
