"""Loads a folder of CSV files into the hourly mart: each file once, whenever it arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metermart.operators.quality import QualityGateError, enforce_gate, quality_gate
from metermart.operators.validity import all_valid, flag_trips
from metermart.plans.batch import Layout, mart_from_staged
from metermart.rules import DEFAULT_RULES, Rules
from metermart.schema import MART_COLUMNS, STAGED_COLUMNS
from metermart.sources import store
from metermart.sources.csv_lines import align_csv_lines, number_lines, stream_lines
from metermart.sources.text import checked_lines
from metermart.streaming.feed import date_filter, merge_mart_dates


def land_csv_files(spark: SparkSession, folder: str, layout: Layout) -> None:
    """Store the raw and the parsed lines of the files that are new since the last run.

    A file stream remembers in its checkpoint which files it has read, so a stopped run goes on
    where it was. Raw lines are stored first, which fixes their numbers.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        raw = store.new_attempt(f"{layout.bronze}/lines", f"batch_id={batch_id}")
        batch.withColumn("line_id", F.monotonically_increasing_id()).write.parquet(raw)
        lines = number_lines(batch.sparkSession.read.parquet(raw))
        checked_lines(align_csv_lines(lines)).write.parquet(
            store.new_attempt(f"{layout.bronze}/checked", f"batch_id={batch_id}"))

    (stream_lines(spark, folder).writeStream.option("checkpointLocation", f"{layout.root}/checkpoint")
     .foreachBatch(land).trigger(availableNow=True).start().awaitTermination())


def file_report(raw: DataFrame, checked: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per file: its lines after the header, those quarantined, those staged, and the staged ones that break a rule."""
    good = F.col("failed_column").isNull()
    counts = flag_trips(checked, rules).groupBy("file_name").agg(
        F.count_if(~good).alias("quarantined"), F.count_if(good).alias("staged"), F.count_if(good & ~all_valid()).alias("invalid"))
    files = raw.groupBy("file_name").agg((F.count("*") - 1).alias("lines"))
    return files.join(counts, "file_name", "left").select("file_name", "lines", *[
        F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("quarantined", "staged", "invalid")])


def load_csv_folder(spark: SparkSession, folder: str, layout: Layout, mode: str = "strict",
                    rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Bring the mart at ``layout.mart`` up to date with the folder's files; return the report of all files so far.

    Copies of a trip share their pickup time, so only the pickup dates of new files are worked out
    again, from all files. The result is the same however the files were spread over runs. Strict
    mode raises, and leaves the mart as it was, while any loaded file holds a quarantined line or
    staged rows fail a check. The CSV files are only read.
    """
    land_csv_files(spark, folder, layout)
    checked = store.read_attempts(spark, f"{layout.bronze}/checked")
    if checked is None:
        raise FileNotFoundError(f"no CSV files in {folder}")
    failed = checked.where("failed_column is not null").select("file_name", "line_no", "failed_column", "line")
    quarantined = spark.read.parquet(store.publish(failed, layout.quarantine, files=None)).count()
    if mode == "strict" and quarantined:
        raise QualityGateError(f"{quarantined} lines do not parse; see {layout.quarantine}")
    staged = checked.where("failed_column is null")
    enforce_gate(quality_gate(staged, rules), mode)

    merged = f"{layout.root}/merged_batch.txt"
    new = staged.where(F.col("batch_id") > int(store.read_text(spark, merged) or -1))
    dates = [r[0] for r in new.select(F.col("pickup_time").cast("date")).distinct().collect()]
    if dates or store.current_version(spark, layout.mart) is None:
        trips = staged.where(date_filter(F.col("pickup_time"), dates)).select(*STAGED_COLUMNS)
        merge_mart_dates(spark, layout.mart, mart_from_staged(trips, rules).select(*MART_COLUMNS), dates)
    store.write_text(spark, merged, str(checked.agg(F.max("batch_id")).first()[0] or 0))
    return file_report(store.read_attempts(spark, f"{layout.bronze}/lines"), checked, rules)
