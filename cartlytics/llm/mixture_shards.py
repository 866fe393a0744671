"""Cut a corpus into shards that all hold the same mixture of sources.

The rows of each source are shuffled by a seeded hash and ranked. A row's rank as a share
of its source's rows is its place between 0 and 1, so the rows of every source lie evenly
over that range. Sorted by this place the sources interleave in proportion, and any
stretch of the order holds the mixture of the whole; the shards are such stretches of
equal length.

Ranks come from range partitions: each partition numbers its own rows, and small tables of
counts, one row per partition and source, say where its numbers start. No source and
no order is ever sorted in one task, and texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlytics.llm.common import materialise


def _numbered(rows: DataFrame, order: list[str], purpose: str) -> DataFrame:
    """The rows in ``order``, with their range ``part`` and a ``number`` that grows by one within it."""
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    numbered = materialise(ranges.withColumn("number", F.monotonically_increasing_id()), purpose)
    return numbered.withColumn("part", F.shiftright("number", 33))


def _starts(numbered: DataFrame, group: list[str]) -> DataFrame:
    """Per part and group: its first ``number``, how many rows of the group come ``before`` it, and ``all_rows`` of the group."""
    counts = numbered.groupBy("part", *group).agg(F.min("number").alias("first"), F.count("*").alias("n"))
    of_group = Window.partitionBy(*group)
    earlier = of_group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        "part", *group, "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.sum("n").over(of_group).alias("all_rows")
    )


def interleave(rows: DataFrame, stratum: Column, row_id: Column, n_shards: int, seed: int = 42) -> DataFrame:
    """``rows`` with ``shard`` (0 .. n_shards-1) and ``slot`` (from 0, without gaps in a shard).

    Shards differ by at most one row in size, and each holds every ``stratum`` in
    proportion. ``row_id`` and the seed decide the shuffle, so the result does not depend on
    how the rows are stored; rows that repeat an id are placed next to each other in a
    stratum's shuffle, in any order. A null stratum is one of its own. All columns
    of ``rows`` are carried through two shuffles: pass narrow rows and join what is wide
    afterwards. An empty table gives an empty result.
    """
    carried = F.struct(*rows.columns).alias("carried")
    hashed = rows.select(carried, stratum.alias("stratum"), F.xxhash64(F.lit(seed), row_id).alias("mark"))
    hashed = materialise(hashed.withColumn("row", F.monotonically_increasing_id()), "shuffled-rows")
    by_stratum = _numbered(hashed, ["stratum", "mark", "row"], "ranked-rows")
    starts = _starts(by_stratum, ["stratum"])
    same = (by_stratum["part"] == starts["part"]) & by_stratum["stratum"].eqNullSafe(starts["stratum"])
    rank = F.col("number") - F.col("first") + F.col("before")
    placed = by_stratum.join(starts, same).select("carried", "mark", "row", ((rank + 0.5) / F.col("all_rows")).alias("place"))
    in_order = _numbered(placed, ["place", "mark", "row"], "interleaved-rows")
    # One row for each partition: small at any size of the table.
    parts = F.broadcast(_starts(in_order.withColumn("whole", F.lit(0)), ["whole"]))
    position = F.col("number") - F.col("first") + F.col("before")
    return (
        in_order.join(parts, "part")
        .select("carried.*", position.alias("_position"), "all_rows")
        .withColumn("shard", F.expr(f"_position * {n_shards} div all_rows").cast("int"))
        .withColumn("slot", F.col("_position") - F.expr(f"(shard * all_rows + {n_shards - 1}) div {n_shards}"))
        .drop("_position", "all_rows")
    )


def write_shards(docs: DataFrame, path: str, n_shards: int, seed: int = 42) -> None:
    """Write ``docs`` (``doc_id``, ``source``, others) as ``n_shards`` folders ``shard=<i>`` under ``path``, in the order of their slots.

    A shard is spread over several files whose names sort in that order. Ids should be
    unique; rows that repeat an id go where the first of them goes.
    """
    places = interleave(docs.select("doc_id", "source"), F.col("source"), F.col("doc_id"), n_shards, seed)
    one_each = places.groupBy("doc_id").agg(F.min(F.struct("shard", "slot")).alias("_place"))
    joined = docs.join(one_each.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id")
    placed = joined.select(*docs.columns, F.col("_place.shard").alias("shard"), F.col("_place.slot").alias("slot"))
    in_order = placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    in_order.write.partitionBy("shard").parquet(path)
