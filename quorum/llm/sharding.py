"""Shards of near equal size by longest-processing-time scheduling of groups that stay together."""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quorum.llm.stored import stored

BUNDLES_PER_SHARD = 256
PIECE_ROWS = 50_000


def least_loaded(sizes: list[tuple[int, tuple]], shards: int) -> dict[tuple, int]:
    """Shard of each (size, unit): the largest units first, each to the shard with the least load so far."""
    loads = [(0, shard) for shard in range(shards)]
    placed = {}
    for size, unit in sorted(sizes, key=lambda x: (-x[0], x[1])):
        load, shard = heapq.heappop(loads)
        placed[unit] = shard
        heapq.heappush(loads, (load + size, shard))
    return placed


def balanced_shards(rows: DataFrame, size: Column, group: Column, order: list[str], shards: int = 16) -> DataFrame:
    """`rows` with `size`, `shard` (0 to `shards` - 1) and `slot` (gapless from 0 within each shard).

    Rows of equal `group` (a bigint, such as a hash) get one shard, and the sums of `size`
    (null: 0) come as near to equal as that allows.  Groups above a `BUNDLES_PER_SHARD`th
    part of an even shard are scheduled one by one; there are `shards * BUNDLES_PER_SHARD` of
    them at most.  The others are scheduled in as many bundles, dealt by hash.  Rows of a
    shard are numbered in pieces of about `PIECE_ROWS`, in the order of the columns `order`
    within a piece; rows that repeat get numbers of their own.  An empty table gives an empty one.
    """
    spark, units = rows.sparkSession, shards * BUNDLES_PER_SHARD
    sized = stored(rows.withColumns({"size": F.coalesce(size.cast("bigint"), F.lit(0)), "_group": group}))
    total, n = sized.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count(F.lit(1))).first()
    bundle = F.pmod(F.xxhash64("_group"), F.lit(units)).cast("bigint")
    sizes = sized.groupBy("_group").agg(F.sum("size").alias("size")).withColumn("large", F.col("size") > total / units)
    loads = sizes.groupBy("large", F.when(F.col("large"), F.col("_group")).otherwise(bundle).alias("unit")).agg(F.sum("size").alias("size"))
    placed = least_loaded([(row["size"], (row["large"], row["unit"])) for row in loads.collect()], shards)
    table = lambda kind, name: F.broadcast(
        spark.createDataFrame([(unit, shard) for (large, unit), shard in placed.items() if large == kind], f"{name} bigint, {name}_shard int")
    )
    dealt = (
        sized.withColumn("_bundle", bundle)
        .join(table(True, "_group"), "_group", "left")
        .join(table(False, "_bundle"), "_bundle", "left")
        .withColumn("shard", F.coalesce("_group_shard", "_bundle_shard"))
        .withColumn("_piece", F.pmod(F.xxhash64("_group", *order), F.lit(n // PIECE_ROWS + 1)))
        .drop("_group_shard", "_bundle_shard", "_bundle")
    )
    pieces = dealt.groupBy("shard", "_piece").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("shard", "_piece", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("shard", "_piece").orderBy(*order, "_group"))
    return (
        dealt.withColumn("_within", within)
        .join(pieces, ["shard", "_piece"])
        .withColumn("slot", F.col("_before") + F.col("_within") - 1)
        .drop("_piece", "_before", "_within", "_group")
    )
