"""Market-basket mining: product pairs, association rules, frequent itemsets.

A basket is the set of distinct products of one order id other than 0 (0
stands for a missing id). Repeated lines count once per basket.

Pair counting uses the Apriori bound: a pair cannot be in more baskets than
either of its products, so products below the threshold are dropped before
pairs are formed. Pairs are then formed by a self-join of the (basket,
product) table on the basket id; both sides share one shuffle, and adaptive
execution splits a basket partition that is far larger than the rest.

Frequent itemsets of any size are counted level by level (Apriori). Baskets are
first reduced to their frequent products, of which there are at most the mean
number of lines of a basket divided by ``min_support``, and packed into one bit
for each basket and product. Every partition counts the candidate sets in its own
baskets by bitwise "and", and Spark adds the counts up. Only candidates and counts
pass through the driver; how many there are depends on ``min_support``, not on
the number of baskets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Baskets times products that a task holds unpacked at once.
BLOCK_CELLS = 1 << 24


def basket_items(lines: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) of every real basket."""
    return lines.where(F.col("order_id") != 0).select("order_id", "product_id").distinct()


def basket_count(items: DataFrame) -> Column:
    """N, the number of baskets, as a scalar subquery."""
    return items.agg(F.count_distinct("order_id")).scalar()


def product_basket_counts(items: DataFrame) -> DataFrame:
    return items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n_baskets"))


def _pairs(items: DataFrame, min_baskets: int) -> DataFrame:
    frequent = product_basket_counts(items).where(F.col("n_baskets") >= min_baskets).select("product_id")
    kept = items.join(frequent, "product_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    return (
        a.join(b, "order_id")
        .where(F.col("product_a") < F.col("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count(F.lit(1)).alias("n_baskets"))
        .where(F.col("n_baskets") >= min_baskets)
    )


def product_pair_counts(lines: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Every product pair (a < b) held together by at least ``min_baskets`` baskets."""
    return _pairs(basket_items(lines), min_baskets).orderBy(F.col("n_baskets").desc(), "product_a", "product_b")


PRODUCT_PAIR_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_products WHERE order_id <> 0)
SELECT x.product_id AS product_a, y.product_id AS product_b, COUNT(*) AS n_baskets
FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 5
ORDER BY n_baskets DESC, product_a, product_b
"""


def association_rules(lines: DataFrame, min_baskets: int = 5, min_confidence: float = 0.1) -> DataFrame:
    """Rules antecedent -> consequent over pairs held by at least ``min_baskets``
    baskets, with support n(a,b)/N, confidence n(a,b)/n(a) at least
    ``min_confidence`` and lift confidence / (n(b)/N)."""
    items = basket_items(lines)
    n = basket_count(items)
    pairs = _pairs(items, min_baskets)
    both_ways = pairs.select(
        F.col("product_a").alias("antecedent"), F.col("product_b").alias("consequent"), "n_baskets"
    ).unionByName(
        pairs.select(F.col("product_b").alias("antecedent"), F.col("product_a").alias("consequent"), "n_baskets")
    )
    counts = product_basket_counts(items)
    ante = counts.select(F.col("product_id").alias("antecedent"), F.col("n_baskets").alias("n_ante"))
    cons = counts.select(F.col("product_id").alias("consequent"), F.col("n_baskets").alias("n_cons"))
    rules = both_ways.join(ante, "antecedent").join(cons, "consequent")
    confidence = F.col("n_baskets").cast("double") / F.col("n_ante")
    return (
        rules.select(
            "antecedent",
            "consequent",
            "n_baskets",
            (F.col("n_baskets").cast("double") / n).alias("support"),
            confidence.alias("confidence"),
            (confidence / (F.col("n_cons").cast("double") / n)).alias("lift"),
        )
        .where(F.col("confidence") >= min_confidence)
        .orderBy(F.col("lift").desc(), "antecedent", "consequent")
    )


ASSOCIATION_RULES_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_products WHERE order_id <> 0),
n AS (SELECT COUNT(DISTINCT order_id) AS n FROM b),
c AS (SELECT product_id, COUNT(*) AS k FROM b GROUP BY 1),
p AS (SELECT x.product_id AS a, y.product_id AS c, COUNT(*) AS n_ab
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id <> y.product_id
      GROUP BY 1, 2 HAVING COUNT(*) >= 5)
SELECT p.a AS antecedent, p.c AS consequent, p.n_ab AS n_baskets,
       CAST(p.n_ab AS DOUBLE) / (SELECT n FROM n) AS support,
       CAST(p.n_ab AS DOUBLE) / ca.k AS confidence,
       (CAST(p.n_ab AS DOUBLE) / ca.k) / (CAST(cc.k AS DOUBLE) / (SELECT n FROM n)) AS lift
FROM p JOIN c ca ON ca.product_id = p.a JOIN c cc ON cc.product_id = p.c
WHERE CAST(p.n_ab AS DOUBLE) / ca.k >= 0.1
ORDER BY lift DESC, antecedent, consequent
"""


def _basket_bits(items: DataFrame, products: np.ndarray) -> DataFrame:
    """Blocks of whole baskets: a row of ``bits`` for each of the sorted ``products``, one bit for each basket."""
    width = max(64, BLOCK_CELLS // max(1, len(products)) // 64 * 64)

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, last, basket = np.zeros((len(products), width), bool), None, -1

        def packed(n_baskets: int) -> pa.RecordBatch:
            bits = np.packbits(held[:, : -(-n_baskets // 64) * 64], axis=1)
            return pa.RecordBatch.from_arrays([pa.array([bits.tobytes()], pa.binary())], ["bits"])

        for batch in batches:
            if not len(batch):
                continue
            orders, ranks = batch["order_id"].to_numpy(), np.searchsorted(products, batch["product_id"].to_numpy())
            at = basket + np.cumsum(np.append(orders[0] != last, orders[1:] != orders[:-1]))
            while at[-1] >= width:
                fits = np.searchsorted(at, width)
                held[ranks[:fits], at[:fits]] = True
                yield packed(width)
                held[:] = False
                ranks, at = ranks[fits:], at[fits:] - width
            held[ranks, at] = True
            last, basket = orders[-1], at[-1]
        if basket >= 0:
            yield packed(basket + 1)

    return items.repartition("order_id").sortWithinPartitions("order_id").mapInArrow(of_partition, "bits binary")


def _count_sets(baskets: DataFrame, n_products: int, sets: list[tuple[int, ...]]) -> np.ndarray:
    """How many baskets hold each of the sorted ``sets`` of product ranks."""
    ranks = np.array(sets)
    starts = np.flatnonzero(np.append(True, (ranks[1:, :-1] != ranks[:-1, :-1]).any(axis=1)))

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ranks), np.int64)
        for batch in batches:
            for bits in batch["bits"]:
                held = np.frombuffer(bits.as_buffer(), np.uint64).reshape(n_products, -1)
                # Sets that differ in their last product only are counted together.
                for low, high in zip(starts, [*starts[1:], len(ranks)]):
                    both = held[ranks[low:high, -1]]
                    for rank in ranks[low, :-1]:
                        both &= held[rank]
                    total[low:high] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["at", "n"])

    counts = np.zeros(len(ranks), np.int64)
    for row in baskets.mapInArrow(of_partition, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        counts[row["at"]] = row["n"]
    return counts


def _larger_sets(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """The sets with one more product all of whose parts are among the sorted ``sets``."""
    known, larger = set(sets), []
    for _, group in groupby(sets, key=lambda s: s[:-1]):
        for a, b in combinations(list(group), 2):
            joined = (*a, b[-1])
            if all(joined[:i] + joined[i + 1 :] in known for i in range(len(joined) - 2)):
                larger.append(joined)
    return larger


def frequent_itemsets(lines: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Every product set, of any size, held by at least ``min_support`` of the
    baskets: its products ascending, its basket count and its support."""
    items = lines.where(F.col("order_id") != 0).select("order_id", "product_id")
    n = items.select("order_id").distinct().count()
    least = max(1, min_support * n)
    # Lines are at least as many as baskets, so no frequent product is missed here.
    often = items.where("product_id IS NOT NULL").groupBy("product_id").agg(F.count("*").alias("n_lines")).where(F.col("n_lines") >= least)
    products = np.array(sorted(row["product_id"] for row in often.collect()), np.int64)
    kept = items.join(F.broadcast(lines.sparkSession.createDataFrame([(int(p),) for p in products], "product_id long")), "product_id", "left_semi")
    baskets = _basket_bits(kept, products).persist(StorageLevel.MEMORY_AND_DISK)
    found = []
    try:
        sets = [(rank,) for rank in range(len(products))]
        while sets:
            counted = [(s, int(k)) for s, k in zip(sets, _count_sets(baskets, len(products), sets)) if k >= least]
            found += [(products[list(s)].tolist(), k, k / n) for s, k in counted]
            sets = _larger_sets([s for s, _ in counted])
    finally:
        baskets.unpersist()
    itemsets = lines.sparkSession.createDataFrame(found, "items array<bigint>, n_baskets bigint, support double")
    return itemsets.orderBy(F.col("n_baskets").desc(), "items")


def aisle_pair_counts(lines: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Every pair of aisle ids (a < b) bought together in at least ``min_baskets``
    baskets: a coarser, smaller co-occurrence map than product pairs. Aisles
    count once per basket; order 0 is not a basket."""
    items = (
        lines.where(F.col("order_id") != 0)
        .select("order_id", F.col("aisle_id").alias("product_id"))
        .distinct()
    )
    return (
        _pairs(items, min_baskets)
        .select(F.col("product_a").alias("aisle_a"), F.col("product_b").alias("aisle_b"), "n_baskets")
        .orderBy(F.col("n_baskets").desc(), "aisle_a", "aisle_b")
    )


AISLE_PAIR_COUNTS_SQL = """
WITH b AS (SELECT DISTINCT order_id, aisle_id FROM order_products WHERE order_id <> 0)
SELECT x.aisle_id AS aisle_a, y.aisle_id AS aisle_b, COUNT(*) AS n_baskets
FROM b x JOIN b y ON x.order_id = y.order_id AND x.aisle_id < y.aisle_id
GROUP BY 1, 2 HAVING COUNT(*) >= 5
ORDER BY n_baskets DESC, aisle_a, aisle_b
"""
