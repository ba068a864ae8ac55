"""Command-line entry points, for ``spark-submit`` or ``python -m adrlens.cli``.

    batch   --input CSV_FOLDER --output FOLDER         publish the eleven batch indicators
    stream  --input WATCHED_FOLDER --output FOLDER --checkpoint FOLDER [--trigger "30 seconds"]
    export  --input PARQUET_FOLDER --output FOLDER [--chunk-size 5000]

``--mongo-uri`` and ``--database`` publish into MongoDB collections instead
of Parquet folders (the connector must be on the classpath).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from adrlens.sinks.results import ResultTarget, mongodb_target


def _target(args) -> ResultTarget:
    if args.mongo_uri:
        return mongodb_target(args.mongo_uri, args.database)
    return ResultTarget(path=args.output)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adrlens")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("batch", "stream"):
        p = sub.add_parser(name)
        p.add_argument("--input", required=True)
        p.add_argument("--output")
        p.add_argument("--mongo-uri")
        p.add_argument("--database", default="drug_safety")
        p.add_argument("--multi-line", action="store_true", help="quoted fields may hold line breaks; each file is read by one task")
    sub.choices["stream"].add_argument("--checkpoint", required=True)
    sub.choices["stream"].add_argument("--trigger", default="30 seconds")
    sub.choices["stream"].add_argument("--files-per-trigger", type=int, default=1)
    export = sub.add_parser("export")
    export.add_argument("--input", required=True)
    export.add_argument("--output", required=True)
    export.add_argument("--chunk-size", type=int, default=5000)
    export.add_argument("--order-by", default="report_id")
    export.add_argument("--csv", action="store_true", help="the input is a CSV file or folder, not a folder of tables")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"adrlens-{args.command}").getOrCreate()
    if args.command == "batch":
        from adrlens.plans.batch_job import run_batch_indicators

        summary = run_batch_indicators(spark, args.input, _target(args), multi_line=args.multi_line)
        summary.show(truncate=False)
    elif args.command == "stream":
        from adrlens.sources.csv_reports import stream_reports_csv
        from adrlens.streaming.indicators import start_running_indicators

        stream = stream_reports_csv(
            spark, args.input, files_per_trigger=args.files_per_trigger, multi_line=args.multi_line
        )
        query = start_running_indicators(stream, _target(args), args.checkpoint, trigger=args.trigger)
        query.awaitTermination()
    else:
        from adrlens.sinks.csv_export import export_csv_chunks
        from adrlens.sources.csv_reports import read_reports_csv
        from adrlens.sources.tables import read_reports

        reports = (read_reports_csv if args.csv else read_reports)(spark, args.input)
        export_csv_chunks(reports, args.output, args.order_by, args.chunk_size)
    return 0


if __name__ == "__main__":
    sys.exit(main())
