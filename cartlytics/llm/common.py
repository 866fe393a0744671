"""Helpers shared by the text operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartlytics.session import work_dir


def materialise(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so losing an
    executor costs no more than the tasks it was running.
    """
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character as it is."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def fold(doc_id: Column, folds: int) -> Column:
    """The document's fold, 0 .. folds-1: crc32 of the id as text; a null id counts as empty text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def filter_slot(hashed: Column) -> Column:
    """Which of the 2**18 longs of a bit filter a 64-bit hash belongs to."""
    return F.shiftrightunsigned(hashed, 46)


def filter_bit(hashed: Column) -> Column:
    """Which bit of its long a 64-bit hash sets."""
    return hashed.bitwiseAND(F.lit(63)).cast("int")


def set_bit(hashed: Column) -> Column:
    """A long with only the bit of ``hashed`` set."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), filter_bit(hashed))


def apply_verdicts(rows: DataFrame, key: str, verdicts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` that stay by ``verdicts`` (``key``, ``kept``), in two parts.

    A key stays if any of its verdicts is to keep it. Two bit filters of fixed size, one
    of kept and one of dropped keys, decide most rows where they are read; these form the
    first part. Rows that both filters hold are shuffled and joined; these form the second
    part, and only they can repeat a key that was both kept and dropped. With far more
    than 2**24 dropped keys the filters fill up and the join decides most rows.
    """
    hashed = F.xxhash64(key)
    bits = verdicts.groupBy(filter_slot(hashed).alias("_slot")).agg(
        F.bit_or(F.when(F.col("kept"), set_bit(hashed))).alias("_kept_bits"),
        F.bit_or(F.when(~F.col("kept"), set_bit(hashed))).alias("_dropped_bits"),
    )
    marked = rows.withColumn("_slot", filter_slot(hashed)).join(F.broadcast(bits), "_slot", "left")
    holds = lambda name: F.coalesce(F.getbit(name, filter_bit(hashed)) == 1, F.lit(False))
    may_keep, may_drop = holds("_kept_bits"), holds("_dropped_bits")
    unclear = marked.filter(may_keep & may_drop).join(verdicts.filter("kept").select(key).hint("merge"), key, "left_semi")
    return marked.filter(~may_drop).select(*rows.columns), unclear.select(*rows.columns)
