"""CSV files as lines: each field goes to the column that its own file's header names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from metermart.schema import RAW_COLUMNS

#: One field with the comma before it: quoted (quotes inside are doubled), or plain and not starting with a quote.
_FIELD = r',("(?:[^"]++|"")*+"|[^",][^,]*+|)'


def _raw_fields(line: Column) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), F.lit(1))


def _well_formed(line: Column, fields: Column) -> Column:
    """Whether the fields, each with a comma, are the whole line: no quote is left open or followed by more text."""
    return F.aggregate(fields, F.lit(0), lambda n, f: n + F.char_length(f) + 1) == F.char_length(line) + 1


def _unquoted(fields: Column) -> Column:
    return F.transform(fields, lambda f: F.when(f.startswith('"'), F.replace(
        F.substring(f, F.lit(2), F.char_length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def align_csv_lines(lines: DataFrame) -> DataFrame:
    """The data lines of (line_id, file_name, line_no, line) with the raw trip columns as text.

    Line 1 of a file is its header, matched ignoring case; columns that a file lacks are null and
    others are dropped, whatever their names and however often they occur. ``complete`` is false,
    and every column null, for a line with more or fewer fields than its header, with a quote left
    open or text after a closed one, or in a file without a header.
    """
    split = lines.select("line_id", "file_name", "line_no", "line", _raw_fields(F.col("line")).alias("raw")).select(
        "line_id", "file_name", "line_no", "line", _unquoted(F.col("raw")).alias("fields"),
        _well_formed(F.col("line"), F.col("raw")).alias("well_formed"))
    names = F.transform("fields", lambda f: F.lower(F.btrim(F.replace(f, F.lit("﻿"), F.lit("")))))
    headers = split.where("line_no = 1").select("file_name", F.size("fields").alias("width"), names.alias("names")).select(
        "file_name", "width", *[F.array_position("names", c.lower()).cast("int").alias(f"_at_{c}") for c in RAW_COLUMNS])
    complete = F.coalesce(F.col("well_formed") & (F.size("fields") == F.col("width")), F.lit(False))
    named = split.where("line_no <> 1").join(headers, "file_name", "left").withColumn("complete", complete)
    return named.select("line_id", "file_name", "line_no", "line", "complete", *[
        F.when(F.col("complete"), F.get("fields", F.col(f"_at_{c}") - 1)).alias(c) for c in RAW_COLUMNS])


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of the files in ``folder`` as a stream, which reads each file once, however late it arrives."""
    lines = spark.readStream.option("lineSep", "\n").option("maxFileAge", "36500d").text(folder)
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))  # Spark gives it as in an address
    return lines.select(name.alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
                        F.regexp_replace("value", r"\r\z", "").alias("line"))


def number_lines(lines: DataFrame) -> DataFrame:
    """(line_id, file_name, line_no, line) from stored lines with file_name, block and line_id.

    Large files are read in blocks by several tasks, each of which numbers its lines in order, so a
    line's number is its place in the block after the lines of all blocks before.
    """
    blocks = lines.groupBy("file_name", "block").agg(F.min("line_id").alias("first"), F.count("*").alias("n"))
    so_far = F.sum("n").over(Window.partitionBy("file_name").orderBy("block"))
    starts = blocks.select("file_name", "block", (so_far - F.col("n") - F.col("first") + 1).alias("shift"))
    return lines.join(starts, ["file_name", "block"]).select(
        "line_id", "file_name", (F.col("line_id") + F.col("shift")).alias("line_no"), "line")
