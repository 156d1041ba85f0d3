"""Run one job from the command line: ``python -m metermart <job> <folder> [options]``.

Examples::

    spark-submit --py-files metermart.zip metermart/__main__.py build_trip_mart_from_csv /data/trips
    python -m metermart kpi_summary /data/trips --start 2016-02-01 --end 2016-02-29 --show 20
    python -m metermart enrich_trips /data/trips --output /warehouse/exports/enriched
    python -m metermart load_csv_folder /uploads/csv --mode warn --show 20
    python -m metermart query_layers /data/trips --statement "select count(*) from stg_taxi" --show 1

The folder holds the trip tables as ``<name>.parquet``, for ``load_csv_folder`` CSV files. Written tables go under the
warehouse (``--warehouse`` or ``spark.checkpoint.dir``); ``--output`` also writes the
job's result as Parquet. Jobs that build a mart fail on a failed quality check unless
``--mode warn`` is given.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from metermart import jobs
from metermart.settings import apply_cluster_settings


#: Parameters of jobs that the command line can set.
OPTIONS = {"mode", "start", "end", "statement"}


def job_names() -> list[str]:
    """Every public job of ``metermart.jobs`` taking (spark, folder), perhaps options, and returning a DataFrame."""
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        sig = inspect.signature(fn)
        first, others = list(sig.parameters)[:2], set(list(sig.parameters)[2:])
        if first == ["spark", "folder"] and others <= OPTIONS and sig.return_annotation in ("DataFrame", DataFrame):
            names.append(name)
    return sorted(names)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="metermart", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=job_names())
    parser.add_argument("folder", help="folder holding <table>.parquet datasets, or CSV files")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--output", help="also write the result as Parquet to this new folder")
    parser.add_argument("--warehouse", help="folder for the tables jobs publish")
    parser.add_argument("--mode", choices=["strict", "warn"], default="strict",
                        help="whether a failed quality check fails a job that builds a mart")
    parser.add_argument("--start", type=date.fromisoformat, help="first date of a report's period")
    parser.add_argument("--end", type=date.fromisoformat, help="last date of a report's period")
    parser.add_argument("--statement", help="SQL query over the layers, for query_layers")
    parser.add_argument("--cluster-settings", action="store_true",
                        help="apply metermart.settings.CLUSTER_SQL_CONF to the session")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"metermart-{args.job}").getOrCreate()
    if args.cluster_settings:
        apply_cluster_settings(spark)
    if args.warehouse:
        spark.conf.set("metermart.warehouse", args.warehouse)
    job = getattr(jobs, args.job)
    given = {name: getattr(args, name) for name in OPTIONS & set(inspect.signature(job).parameters)}
    result = job(spark, args.folder, **{name: value for name, value in given.items() if value is not None})
    if args.output:
        result.write.parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.output and not args.show:
        print(f"{args.job}: {result.count()} rows")
    return 0


if __name__ == "__main__":
    sys.exit(main())
