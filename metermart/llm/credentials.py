"""Finds credentials in texts, linking parts that only together make a secret.

Plain secrets (assignments, access keys, long hexadecimal strings) are reported wherever they
stand. A bare high-entropy string is only a weak candidate: it is reported when an account name,
an access key or an endpoint address stands within the same scope, that is within ``reach``
characters. Everything runs as built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metermart.llm.common import text_of

ASSIGNMENT = (r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]+"
LONG_HEX = r"[0-9a-f]{24,}+"
#: Weak on its own: a run of 32 or more base64 characters with both cases and a digit.
OPAQUE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{32,}+"
ACCOUNT = r"""(?i)(?:user(?:name)?|login|account|client_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]+"""
ENDPOINT = r"""(?:https?|postgres(?:ql)?|mysql|mongodb|redis|amqp|ftp|s3)://[^\s"'<>]+"""

#: Kinds in the order that breaks ties between spans with one start.
KINDS = ["assign", "access", "hex", "linked"]


_PARTS = "array<struct<kind:string,gap:int,size:int,keep:boolean>>"


def _found(text: Column, pattern: str, kind: str, keep) -> Column:
    """All matches of ``pattern``, left to right, as (kind, gap, size, keep).

    ``gap`` is the number of characters since the match before, so running sums give positions.
    """
    pairs = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1), lambda match, gap: F.struct(
        F.lit(kind).alias("kind"), F.char_length(gap).alias("gap"), F.char_length(match).alias("size"), keep(match).alias("keep")))
    # The text after the last match has no match to go with.
    return F.when(text.rlike(pattern), F.filter(pairs, lambda p: p["size"].isNotNull())).otherwise(F.array().cast(_PARTS))


def scan_credentials(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = 200) -> DataFrame:
    """One row per row of ``docs``: id_col and ``spans``, an array of (start, rank, end, kind).

    Positions count characters (code points), ends exclusive; spans are ordered by start, then
    in the order of KINDS. A weak candidate that is part of an address, an account name or a plain
    secret is not reported. A null or empty text has no spans. Rows that repeat an identifier are
    scanned each for itself. Other columns of ``docs`` are not read.
    """
    text = F.col("text")
    always = lambda match: F.lit(True)
    mixed = lambda match: match.rlike("[a-z]") & match.rlike("[A-Z]") & match.rlike("[0-9]")
    parts = F.concat(
        _found(text, ASSIGNMENT, "assign", lambda m: F.char_length(F.regexp_extract(m, ASSIGNMENT, 2)) >= 6),
        _found(text, ACCESS_KEY, "access", lambda m: F.char_length(m) >= 20),
        _found(text, LONG_HEX, "hex", always),
        _found(text, OPAQUE, "opaque", mixed),
        _found(text, ACCOUNT, "account", always),
        _found(text, ENDPOINT, "endpoint", always))
    # One row per part; the row number keeps documents apart that share an identifier.
    found = (docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("text"))
             .select("doc_id", F.monotonically_increasing_id().alias("row"), parts.alias("parts"))
             .select("doc_id", "row", F.posexplode_outer("parts").alias("nr", "part"))
             .select("doc_id", "row", "nr", "part.*").repartition("row"))
    so_far = Window.partitionBy("row", "kind").orderBy("nr")
    placed = (found.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(so_far))
              .withColumn("start", F.col("end") - F.col("size"))
              .withColumn("kind", F.when(F.col("keep"), F.col("kind"))))

    # The interval join within a document: for each weak candidate the nearest complementary part on
    # either side, found in one sorted pass each way instead of by pairs.
    forwards = Window.partitionBy("row").orderBy("start", "end", "nr").rowsBetween(Window.unboundedPreceding, -1)
    backwards = (Window.partitionBy("row").orderBy(F.desc("start"), F.desc("end"), F.desc("nr"))
                 .rowsBetween(Window.unboundedPreceding, -1))
    plain = F.col("kind").isin("assign", "access", "hex")
    complement = F.col("kind").isin("account", "endpoint", "access")
    yes = lambda condition: F.coalesce(condition, F.lit(False))
    ended = lambda which: F.max(F.when(which, F.col("end"))).over(forwards)
    begins = lambda which: F.min(F.when(which, F.col("start"))).over(backwards)
    linked = placed.withColumns({
        "inside": yes(ended(plain | complement) > F.col("start")) | yes(begins(plain | complement) < F.col("end")),
        "together": yes(F.col("start") - ended(complement) <= reach) | yes(begins(complement) - F.col("end") <= reach)})
    kind = F.when(plain, F.col("kind")).when(
        (F.col("kind") == "opaque") & F.col("together") & ~F.col("inside"), F.lit("linked"))
    rank = F.array_position(F.array(*map(F.lit, KINDS)), kind).cast("int")
    span = F.when(kind.isNotNull(), F.struct(F.col("start").cast("int").alias("start"), rank.alias("rank"),
                                             F.col("end").cast("int").alias("end"), kind.alias("kind")))
    return (linked.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(span)).alias("spans"))
            .select(F.col("doc_id").alias(id_col), "spans"))


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
