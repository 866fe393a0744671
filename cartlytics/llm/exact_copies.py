"""Exact de-duplication by naming blocks of text with integers.

Texts count as equal when they are identical after every run of white space has
become one space; a null text counts as empty. Each text is cut into blocks of
fixed size. The distinct blocks are sorted and their places become integer names,
so two blocks share a name only if they are equal. Adjacent pairs of names are
then named in the same way until one name is left for each text: its identity,
free of collisions.

The first naming round takes the length and the first few characters. A text that
does not share both with another one has no copy, so only the others are cut up; a
filter of fixed size keeps most of the rest from being shuffled. All rounds name
distinct values, which are combined before each shuffle, so a text with any number
of copies costs one row per task there.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlytics.llm.common import apply_verdicts, filter_bit, filter_slot, materialise, set_bit

#: Runs of white space other than a single space.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"
BLOCK_CHARS = 4096
HEAD_CHARS = 64
#: Tasks that share the rows of one group in a join.
SPREAD = 32


def normalised(text: Column) -> Column:
    """The text with every run of white space replaced by one space; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " ")


def _row_key(doc_id: Column, text: Column) -> Column:
    """Finds a row again in another pass; rows that share it are repeats of one document."""
    return F.struct(doc_id.alias("id"), F.xxhash64(text).alias("mark"))


def _named(values: DataFrame, by: list[str]) -> DataFrame:
    """Every distinct value with its integer name, given in sorted order.

    Hashes come first in that order: Spark samples what it cuts ranges by, and values
    that begin alike would fill one range.
    """
    ranges = values.select(*by).distinct().withColumn("order", F.xxhash64(*by))
    ranges = ranges.repartitionByRange("order").sortWithinPartitions("order", *by)
    return ranges.select(*by, F.monotonically_increasing_id().alias("name"))


def _with_shared_heads(rows: DataFrame, shared: DataFrame) -> DataFrame:
    """The ``rows`` whose ``head_hash`` is in ``shared``, and a few others.

    The hashes set bits in 2**18 longs, so what is broadcast has the same size for any input.
    """
    hashed = F.col("head_hash")
    bits = shared.groupBy(filter_slot(hashed).alias("slot")).agg(F.bit_or(set_bit(hashed)).alias("bits"))
    near = rows.withColumn("slot", filter_slot(hashed)).join(F.broadcast(bits), "slot")
    return near.filter(F.getbit("bits", filter_bit(hashed)) == 1).drop("slot", "bits")


def _join_spread(rows: DataFrame, groups: DataFrame, by: str) -> DataFrame:
    """Join ``rows`` (with a ``row`` number) to one row per group, each group over ``SPREAD`` tasks.

    A third of all rows may belong to one group; its small side is repeated instead.
    """
    repeated = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    return rows.withColumn("part", (F.col("row") % SPREAD).cast("int")).join(repeated, [by, "part"]).drop("part")


def text_names(blocks: DataFrame, rounds: int) -> DataFrame:
    """One integer name per ``key`` from its blocks (``key``, ``place`` from 0, ``block``).

    ``rounds`` halvings must bring the longest text down to one block.
    """
    names = materialise(
        blocks.join(_named(blocks, ["block"]), "block").select("key", "place", "name"), "block-names"
    )
    for _ in range(rounds):
        side = F.col("place") % 2
        pairs = names.groupBy("key", F.floor(F.col("place") / 2).alias("place")).agg(
            F.max(F.when(side == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(side == 1, F.col("name"))), F.lit(-1)).alias("right"),
        )
        names = materialise(
            pairs.join(_named(pairs, ["left", "right"]), ["left", "right"]).select("key", "place", "name"),
            "block-names",
        )
    return names.select("key", "name")


def exact_copies(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``), telling which of equal texts stays.

    Returns ``doc_id``, ``keep_id`` (the smallest id among equal texts),
    ``group_size`` (rows with that text), ``kept``, ``text_sha256`` and ``mark``.
    Null ids sort last. Of rows that repeat the smallest id, one is kept. Other
    columns of ``docs`` are ignored; an empty table gives an empty result.
    """
    texts = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    head_hash = F.xxhash64(F.length("text"), F.substring("text", 1, HEAD_CHARS))
    rows = materialise(
        texts.select(
            _row_key(F.col("doc_id"), F.col("text")).alias("key"),
            F.length("text").alias("n_chars"),
            head_hash.alias("head_hash"),
            F.sha2("text", 256).alias("text_sha256"),
        ).withColumn("row", F.monotonically_increasing_id()),
        "text-rows",
    )
    shared = rows.groupBy("head_hash").agg(F.count("*").alias("n")).filter("n > 1").drop("n")
    suspects = materialise(
        _join_spread(_with_shared_heads(rows.drop("text_sha256"), shared), shared, "head_hash"), "shared-heads"
    )
    longest = suspects.agg(F.max("n_chars")).first()[0] or 0
    blocks = (
        _with_shared_heads(texts.withColumn("head_hash", head_hash), suspects.select("head_hash"))
        .withColumn("key", _row_key(F.col("doc_id"), F.col("text")))
        .join(suspects.select("key").distinct(), "key")
        .dropDuplicates(["key"])
        .select(
            "key",
            F.posexplode_outer(
                F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
            ).alias("place", "block"),
        )
        .select("key", F.coalesce("place", F.lit(0)).alias("place"), F.coalesce("block", F.lit("")).alias("block"))
    )
    rounds = math.ceil(math.log2(max(1, math.ceil(longest / block_chars))))
    named = suspects.join(text_names(materialise(blocks, "text-blocks"), rounds), "key").select("row", "name", "key")
    first = F.min(F.struct(F.col("key.id").isNull(), F.col("key.id").alias("id"), "row"))
    groups = named.groupBy("name").agg(first.alias("first"), F.count("*").alias("n")).filter("n > 1")
    verdicts = _join_spread(named, groups, "name").select("row", "first", "n")
    return rows.join(verdicts, "row", "left").select(
        F.col("key.id").alias("doc_id"),
        F.when(F.col("n").isNull(), F.col("key.id")).otherwise(F.col("first.id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("row") == F.col("first.row"), F.lit(True)).alias("kept"),
        "text_sha256",
        F.col("key.mark").alias("mark"),
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_copies` keeps, with all their columns."""
    key = F.struct(F.col("doc_id").alias("id"), "mark").alias("_row_key")
    verdicts = materialise(exact_copies(docs).select(key, "kept"), "copy-verdicts")
    keyed = docs.withColumn("_row_key", _row_key(F.col("doc_id"), normalised(F.col("text"))))
    clear, joined = apply_verdicts(keyed, "_row_key", verdicts)
    return clear.union(joined.dropDuplicates(["_row_key"])).drop("_row_key")
