"""What shoppers' order histories teach about single products: repeats and replacements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlytics.operators.spread import spread_by


def consistent_orders(orders: DataFrame) -> DataFrame:
    """One row per order whose rows agree on user, number and split; ids 0 are missing ids."""
    known = F.struct("user_id", "order_number", "eval_set")
    agreed = orders.where("order_id <> 0").groupBy("order_id").agg(F.min(known).alias("row"), F.max(known).alias("other"))
    return agreed.where("row = other AND row.user_id <> 0").select("order_id", "row.*")


def next_basket_training_set(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Every product that a user bought before a train order, with history features and whether the order holds it.

    A target's history are the user's prior orders with a smaller number. Features use the
    history only; ``in_basket`` alone looks at the target.
    """
    real = consistent_orders(orders)
    earlier = Window.partitionBy("user_id").orderBy("order_number").rangeBetween(Window.unboundedPreceding, -1)
    numbered = real.withColumn("user_orders", F.coalesce(F.count(F.when(F.col("eval_set") == "prior", 1)).over(earlier), F.lit(0)))
    targets = numbered.where("eval_set = 'train'").select(F.col("order_id").alias("target"), "user_id", F.col("order_number").alias("number"), "user_orders")
    items = lines.where("order_id <> 0 AND product_id <> 0").select("order_id", "product_id").distinct()
    bought = items.join(real.where("eval_set = 'prior'").drop("eval_set"), "order_id")
    per_user = bought.groupBy("product_id", "user_id").agg(F.count(F.lit(1)).alias("n"))
    rates = per_user.groupBy("product_id").agg((F.count(F.when(F.col("n") >= 2, 1)) / F.count(F.lit(1))).alias("product_repeat_rate"))
    history = (
        targets.join(bought, "user_id")
        .where("order_number < number")
        .groupBy("target", "user_id", "user_orders", "number", "product_id")
        .agg(F.count(F.lit(1)).alias("times_bought"), F.max("order_number").alias("last"), F.min("order_number").alias("first"))
    )
    held = items.select(F.col("order_id").alias("target"), "product_id", F.lit(True).alias("held"))
    return history.join(rates, "product_id").join(held, ["target", "product_id"], "left").select(
        F.col("target").alias("order_id"),
        "user_id",
        "product_id",
        "user_orders",
        "times_bought",
        (F.col("number") - F.col("last")).alias("orders_since_last"),
        (F.col("number") - F.col("first")).alias("orders_since_first"),
        "product_repeat_rate",
        F.coalesce("held", F.lit(False)).alias("in_basket"),
    )


NEXT_BASKET_TRAINING_SET_SQL = """
WITH real AS (
  SELECT order_id, min(user_id) AS user_id, min(order_number) AS order_number, min(eval_set) AS eval_set
  FROM basket_orders WHERE order_id <> 0 GROUP BY order_id
  HAVING COUNT(DISTINCT (user_id, order_number, eval_set)) = 1 AND min(user_id) <> 0),
items AS (SELECT DISTINCT order_id, product_id FROM order_products WHERE product_id <> 0),
bought AS (SELECT r.*, i.product_id FROM real r JOIN items i USING (order_id) WHERE eval_set = 'prior'),
rates AS (
  SELECT product_id, COUNT(*) FILTER (n >= 2) / COUNT(*)::DOUBLE AS rate
  FROM (SELECT product_id, user_id, COUNT(*) AS n FROM bought GROUP BY ALL) GROUP BY product_id)
SELECT t.order_id, t.user_id, b.product_id,
       (SELECT COUNT(*) FROM real p WHERE p.user_id = t.user_id AND p.eval_set = 'prior' AND p.order_number < t.order_number) AS user_orders,
       COUNT(*) AS times_bought, t.order_number - max(b.order_number) AS orders_since_last,
       t.order_number - min(b.order_number) AS orders_since_first, any_value(r.rate) AS product_repeat_rate,
       EXISTS (SELECT 1 FROM items i WHERE i.order_id = t.order_id AND i.product_id = b.product_id) AS in_basket
FROM real t JOIN bought b ON b.user_id = t.user_id AND b.order_number < t.order_number JOIN rates r ON r.product_id = b.product_id
WHERE t.eval_set = 'train' GROUP BY t.order_id, t.user_id, t.order_number, b.product_id
"""


def product_substitutes(orders: DataFrame, lines: DataFrame, n: int = 5, min_switches: int = 2) -> DataFrame:
    """Up to ``n`` replacements for each product: ``product_id``, ``rank``, ``substitute_id``, ``n_switches``, ``score``.

    A switch is a pair of a user's orders in a row where a product of the first is gone from
    the second and another one of the same aisle, new since the first, stands there. Products bought side
    by side are no replacements and never count. The score weighs the number of switches
    by how much more frequent they are than the two products' turnover would give by
    chance; pairs below chance, or with fewer than ``min_switches``, are left out. Only
    pairs from two baskets of one user are formed, so their number grows with the lines.
    """
    in_turn = Window.partitionBy("user_id").orderBy("order_number", "order_id")
    real = consistent_orders(orders).select("order_id", F.lead("order_id").over(in_turn).alias("next_id"), F.lag("order_id").over(in_turn).alias("previous_id"))
    items = lines.where("order_id <> 0 AND product_id <> 0 AND aisle_id <> 0").select("order_id", "aisle_id", "product_id").distinct()
    placed = items.join(real, "order_id")

    def turn(neighbour: str, later: str, was_there: bool) -> DataFrame:
        """The items of one side of each pair of orders in a row, under the id of the later order."""
        return placed.where(F.col(neighbour).isNotNull()).select(F.col(later).alias("later_id"), "aisle_id", "product_id", F.lit(was_there).alias("before"))

    sides = turn("next_id", "next_id", True).unionByName(turn("previous_id", "order_id", False))
    both = Window.partitionBy("later_id", "product_id")
    # One shuffle brings both orders together; all that follows for a pair of orders stays in its task.
    changed = (
        spread_by(sides, "later_id")
        .withColumn("stayed", F.min("before").over(both) != F.max("before").over(both))
        .where("NOT stayed")
        .groupBy("later_id", "aisle_id")
        .agg(F.collect_list(F.when(F.col("before"), F.col("product_id"))).alias("gone"), F.collect_list(F.when(~F.col("before"), F.col("product_id"))).alias("new"))
    )
    switches = changed.select("aisle_id", "new", F.explode("gone").alias("product_id")).select("aisle_id", "product_id", F.explode("new").alias("substitute_id"))
    pairs = switches.groupBy("aisle_id", "product_id", "substitute_id").agg(F.count(F.lit(1)).alias("n_switches"))
    left = pairs.groupBy("aisle_id", "product_id").agg(F.sum("n_switches").alias("n_left"))
    came = pairs.groupBy("aisle_id", "substitute_id").agg(F.sum("n_switches").alias("n_came"))
    of_aisle = pairs.groupBy("aisle_id").agg(F.sum("n_switches").alias("n_all"))
    lift = F.col("n_switches") * F.col("n_all") / (F.col("n_left") * F.col("n_came"))
    scored = (
        pairs.where(F.col("n_switches") >= min_switches)
        .join(left, ["aisle_id", "product_id"])
        .join(came, ["aisle_id", "substitute_id"])
        .join(of_aisle, "aisle_id")
        .withColumn("score", F.col("n_switches") * F.log(lift))
        .where("score > 0")
    )
    # A product that is filed under several aisles keeps its best score for each replacement.
    best = scored.groupBy("product_id", "substitute_id").agg(F.sum("n_switches").alias("n_switches"), F.max("score").alias("score"))
    order = Window.partitionBy("product_id").orderBy(F.desc("score"), F.desc("n_switches"), "substitute_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    return ranked.select("product_id", "rank", "substitute_id", "n_switches", "score")
