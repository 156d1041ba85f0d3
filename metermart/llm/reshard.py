"""Moves the fewest bytes between shards so that their sizes fit new capacities.

The sizes of the old shards and the new capacities make a small transport network, one node per
shard. Its cheapest flow says how many bytes go from which shard to which. Spark then lays the
rows of each old shard end to end, file by file, and cuts that line at the flow's amounts: the
front stays, each following stretch goes to one receiver. So whole files move, and of the others
only those at a cut need rewriting.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metermart.llm.common import written

#: Rows that one task puts in order.
BLOCK_ROWS = 200_000


def equal_capacities(sizes: list[int]) -> list[int]:
    """The total of ``sizes`` in equal whole parts, the first ones a byte larger where it doesn't divide."""
    each, more = divmod(sum(sizes), len(sizes))
    return [each + (i < more) for i in range(len(sizes))]


def cheapest_transfers(sizes: list[int], capacities: list[int], cost=lambda a, b: 1) -> dict[tuple[int, int], int]:
    """Bytes to move from shard to shard, {(from, to): amount}, at the lowest total cost.

    ``cost(a, b)`` is the price of moving a byte. Sends flow along the cheapest path of the
    residual network until no shard exceeds its capacity. The capacities must hold everything.
    """
    if sum(capacities) < sum(sizes):
        raise ValueError("the new capacities are smaller than the data")
    shards = range(len(sizes))
    surplus = [max(0, s - c) for s, c in zip(sizes, capacities)]
    room = [max(0, c - s) for s, c in zip(sizes, capacities)]
    moved: dict[tuple[int, int], int] = {}
    while any(surplus):
        # Cheapest way from any shard with a surplus to each shard; going back over a transfer refunds it.
        price = [0 if surplus[i] else math.inf for i in shards]
        via: list[tuple[int, bool] | None] = [None] * len(sizes)
        for _ in shards:
            for a in shards:
                for b in shards:
                    if a != b and price[a] + cost(a, b) < price[b]:
                        price[b], via[b] = price[a] + cost(a, b), (a, True)
                    if moved.get((b, a)) and price[a] - cost(b, a) < price[b]:
                        price[b], via[b] = price[a] - cost(b, a), (a, False)
        end = min((i for i in shards if room[i]), key=lambda i: price[i])
        path, at = [], end
        while via[at] is not None:
            before, forward = via[at]
            path.append((before, at, forward))
            at = before
        amount = min([surplus[at], room[end], *(moved[b, a] for a, b, forward in path if not forward)])
        for a, b, forward in path:
            key = (a, b) if forward else (b, a)
            moved[key] = moved.get(key, 0) + (amount if forward else -amount)
        surplus[at] -= amount
        room[end] -= amount
    return {pair: amount for pair, amount in moved.items() if amount}


def reshard(rows: DataFrame, shards: int, capacities: list[int] | None = None, order_by: str = "doc_id",
            file_col: str | None = None) -> DataFrame:
    """Assigns every row a new shard, moving as few bytes as the capacities allow.

    ``rows`` has ``old_shard`` (0 to shards - 1) and ``size`` (bytes, at least 1); ``capacities``
    default to equal ones. Returns the rows with ``shard`` and ``slot``, which counts a shard's
    rows from 0 without gaps. A shard is within its capacity up to the rows at the cuts. With
    ``file_col``, which names each row's file, rows of a file move together; without it the largest
    rows stay. Rows that are alike in every column may swap places. An empty table gives an empty
    result. ``rows`` has no other columns named shard, slot, low, high or like the ones added here
    with an underscore.
    """
    # A block is a file, or a size class of one shard split by hash, from the largest rows on.
    if file_col:
        rows = rows.withColumns({"_class": F.col(file_col), "_part": F.lit(0)})
    else:
        parts = max(1, math.ceil(rows.count() / BLOCK_ROWS))
        rows = rows.withColumns({"_class": -F.floor(4 * F.log2("size")).cast("int"),
                                 "_part": F.pmod(F.xxhash64(order_by), F.lit(parts)).cast("int")})
    block = ["old_shard", "_class", "_part"]
    blocks = written(rows.groupBy(*block).agg(F.sum("size").alias("block_size")), "shard-blocks")

    sizes = [0] * shards
    for shard, size in blocks.groupBy("old_shard").agg(F.sum("block_size")).collect():
        sizes[shard] = size
    moves = cheapest_transfers(sizes, capacities or equal_capacities(sizes))
    cuts = []
    for shard in range(shards):
        at = sizes[shard] - sum(amount for (a, _), amount in moves.items() if a == shard)
        cuts.append((shard, 0, at, shard))
        for (a, b), amount in sorted(moves.items()):
            if a == shard:
                cuts.append((shard, at, at + amount, b))
                at += amount
    cuts = rows.sparkSession.createDataFrame(cuts, "old_shard int, low long, high long, shard int")

    along = Window.partitionBy("old_shard").orderBy("_class", "_part")
    offsets = blocks.select(*block, (F.sum("block_size").over(along) - F.col("block_size")).alias("block_start"))
    inside = Window.partitionBy(*block).orderBy(*([] if file_col else [F.desc("size")]), order_by).rowsBetween(Window.unboundedPreceding, 0)
    # A row goes where its middle byte falls, so a cut is off by half a row at most.
    middle = F.col("block_start") + F.sum("size").over(inside) - F.ceil(F.col("size") / 2)
    placed = (rows.join(offsets, block).withColumn("middle", middle)
              .join(F.broadcast(cuts.withColumnRenamed("old_shard", "of")),
                    (F.col("old_shard") == F.col("of")) & (F.col("middle") >= F.col("low"))
                    & (F.col("middle") < F.col("high"))))
    placed = written(placed.drop("of", "low", "high", "block_start"), "placed-rows")

    piece = ["shard", *block]
    in_shard = Window.partitionBy("shard").orderBy(*block)
    starts = placed.groupBy(*piece).agg(F.count("*").alias("piece_rows")).select(
        *piece, (F.sum("piece_rows").over(in_shard) - F.col("piece_rows")).alias("first_slot"))
    nr = F.row_number().over(Window.partitionBy(*piece).orderBy("middle", order_by))
    return placed.join(starts, piece).withColumn("slot", F.col("first_slot") + nr - 1).drop(
        "_class", "_part", "middle", "first_slot")


def rewrite_affected_files(table: DataFrame, plan: DataFrame, folder: str, key: str = "row") -> DataFrame:
    """Carries out a plan on a stored table: rewrites the files that hold moved rows, and only those.

    ``table`` is read from Parquet files and ``plan`` has ``key``, ``old_shard`` and ``shard``
    for each of its rows. ``key`` must be stored in the table, never null and different on each
    row, as a row number is; identifiers often aren't. The rewritten rows go to ``folder``, one subfolder per shard. Returns
    (file, rewritten) for every old file: the new state is the files not rewritten plus ``folder``.
    """
    source = table.withColumn("_file", F.col("_metadata.file_path"))
    located = written(source.select(key, "_file").join(plan.select(key, "old_shard", "shard"), key), "row-files")
    files = written(located.groupBy("_file").agg(F.max(F.col("shard") != F.col("old_shard")).alias("rewritten")),
                    "affected-files")
    # The plan grows with the table, so it is joined by a shuffle at any size.
    (source.join(files.where("rewritten"), "_file", "left_semi").drop("_file")
     .join(plan.select(key, "shard").hint("merge"), key)
     .write.partitionBy("shard").parquet(folder))
    return files.withColumnRenamed("_file", "file")


def table_after(table: DataFrame, files: DataFrame, folder: str) -> DataFrame:
    """The rows of ``table`` as ``rewrite_affected_files`` left them, each read from the file and ``shard`` it now lies in.

    ``table`` has ``old_shard``; ``files`` is what the rewrite returned and ``folder`` what it wrote.
    """
    stayed = table.withColumn("shard", F.col("old_shard")).withColumn("_file", F.col("_metadata.file_path"))
    stayed = stayed.join(files.where("not rewritten").withColumnRenamed("file", "_file"), "_file", "left_semi").drop("_file")
    return stayed.unionByName(table.sparkSession.read.schema(stayed.schema).parquet(folder))
