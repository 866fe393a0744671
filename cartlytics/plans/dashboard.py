"""Dashboard questions over one served table.

Each question is a pure ``DataFrame -> DataFrame`` function over the served
``orders`` table (``basket_orders``) or the ``order_products`` table. Rows
count as stored: a twice-loaded order counts twice wherever rows are counted,
and once wherever distinct ids are counted.

Every grouping key has few values (weekdays, hours, departments, aisles) or is
an id, so Spark's partial aggregation collapses the data on the map side and
the shuffles stay small even when one key (user 0, product 24) holds a large
share of the rows. Top-k questions sort with the grouping keys as tie-breakers
and plan as ``TakeOrderedAndProject`` (a per-partition heap), never a full sort.

Questions that use :func:`~cartlytics.operators.merged_rows.row_count` and its
siblings also take merged rows, from which the snapshot answers many at once.

Next to each question, ``<NAME>_SQL`` states the same result in DuckDB SQL over
views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlytics.functions.features import local_weekday_label, order_type_label
from cartlytics.functions.rounding import rate_pct, round_half_even
from cartlytics.operators.merged_rows import row_count, row_mean, row_sum
from cartlytics.operators.spread import spread_by


def _n_rows():
    return F.count(F.lit(1))


def _top(df: DataFrame, measure: str, keys: list[str], k: int) -> DataFrame:
    """The ``k`` rows with the largest ``measure``; ties broken by ``keys`` ascending."""
    return df.orderBy(F.col(measure).desc(), *[F.col(c).asc() for c in keys]).limit(k)


# ----------------------------------------------------------------- orders table


def orders_per_day(orders: DataFrame) -> DataFrame:
    """Distinct orders per (weekday number, day name), in weekday order."""
    return (
        orders.groupBy("order_dow", "order_day_name")
        .agg(F.count_distinct("order_id").alias("total_orders"))
        .orderBy("order_dow", "order_day_name")
        .select(F.col("order_day_name").alias("day_name"), "total_orders")
    )


ORDERS_PER_DAY_SQL = """
SELECT order_day_name AS day_name, COUNT(DISTINCT order_id) AS total_orders
FROM basket_orders
GROUP BY order_dow, order_day_name
ORDER BY order_dow, order_day_name
"""


def first_vs_repeat(orders: DataFrame) -> DataFrame:
    """Order rows labelled first order (flag 1) or repeat order."""
    return (
        orders.groupBy("is_first_order")
        .agg(row_count(orders).alias("total"))
        .select(order_type_label(F.col("is_first_order")).alias("order_type"), "total")
    )


FIRST_VS_REPEAT_SQL = """
SELECT CASE WHEN is_first_order = 1 THEN 'First Order' ELSE 'Repeat Order' END AS order_type,
       COUNT(*) AS total
FROM basket_orders
GROUP BY is_first_order
"""


def _distinct_orders_by_day_hour(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_dow", "order_day_name", "order_hour_of_day").agg(
        F.count_distinct("order_id").alias("total_orders")
    )


def peak_hours_first_seven(orders: DataFrame, k: int = 7) -> DataFrame:
    """Distinct orders per weekday and hour, weekday ascending then count descending,
    cut to the first ``k`` rows. This is the literal dashboard query: it usually
    returns several hours of the first weekday; see :func:`peak_hour_per_day`."""
    grouped = _distinct_orders_by_day_hour(orders)
    return (
        grouped.orderBy(
            F.col("order_dow").asc(),
            F.col("total_orders").desc(),
            F.col("order_day_name").asc(),
            F.col("order_hour_of_day").asc(),
        )
        .limit(k)
        .select(
            F.col("order_day_name").alias("day_name"),
            F.col("order_hour_of_day").alias("peak_hour"),
            "total_orders",
        )
    )


PEAK_HOURS_FIRST_SEVEN_SQL = """
SELECT order_day_name AS day_name, order_hour_of_day AS peak_hour, COUNT(DISTINCT order_id) AS total_orders
FROM basket_orders
GROUP BY order_dow, order_day_name, order_hour_of_day
ORDER BY order_dow, total_orders DESC, order_day_name, order_hour_of_day
LIMIT 7
"""


def peak_hour_per_day(orders: DataFrame) -> DataFrame:
    """The busiest hour of each (weekday, day name) by distinct orders; the earliest
    hour wins ties. Picked with a max over (count, -hour) per day rather than a
    window, so each day is reduced by partial aggregation."""
    grouped = _distinct_orders_by_day_hour(orders)
    best = grouped.groupBy("order_dow", "order_day_name").agg(
        F.max(F.struct(F.col("total_orders"), (-F.col("order_hour_of_day")).alias("neg_hour"))).alias("best")
    )
    return best.orderBy("order_dow", "order_day_name").select(
        F.col("order_day_name").alias("day_name"),
        (-F.col("best.neg_hour")).cast("smallint").alias("peak_hour"),
        F.col("best.total_orders").alias("total_orders"),
    )


PEAK_HOUR_PER_DAY_SQL = """
WITH g AS (
  SELECT order_dow, order_day_name, order_hour_of_day, COUNT(DISTINCT order_id) AS total_orders
  FROM basket_orders GROUP BY ALL
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY order_dow, order_day_name
                               ORDER BY total_orders DESC, order_hour_of_day) AS rn
  FROM g
)
SELECT order_day_name AS day_name, order_hour_of_day AS peak_hour, total_orders
FROM ranked WHERE rn = 1
ORDER BY order_dow, order_day_name
"""


# Gap buckets: label and inclusive upper bound, first match wins; 0 alone is
# the first-order bucket and everything above 30 falls in the last one.
GAP_BUCKETS = [("1-7 hari", 7), ("8-14 hari", 14), ("15-30 hari", 30)]


def interval_bucket(gap):
    expr = F.when(gap == 0, F.lit("First order"))
    for label, upper in GAP_BUCKETS:
        expr = expr.when(gap <= upper, F.lit(label))
    return expr.otherwise(F.lit("30+ hari"))


def order_interval_buckets(orders: DataFrame) -> DataFrame:
    """Order rows per bucket of days since the prior order, sorted by each bucket's
    smallest gap."""
    gap = F.col("days_since_prior_order")
    return (
        orders.groupBy(interval_bucket(gap).alias("interval_bucket"))
        .agg(row_count(orders).alias("total_orders"), F.min(gap).alias("min_gap"))
        .orderBy("min_gap", "interval_bucket")
        .select("interval_bucket", "total_orders")
    )


ORDER_INTERVAL_BUCKETS_SQL = """
SELECT interval_bucket, COUNT(*) AS total_orders
FROM (
  SELECT days_since_prior_order AS gap,
         CASE WHEN days_since_prior_order = 0 THEN 'First order'
              WHEN days_since_prior_order <= 7 THEN '1-7 hari'
              WHEN days_since_prior_order <= 14 THEN '8-14 hari'
              WHEN days_since_prior_order <= 30 THEN '15-30 hari'
              ELSE '30+ hari' END AS interval_bucket
  FROM basket_orders
)
GROUP BY interval_bucket
ORDER BY MIN(gap), interval_bucket
"""


def overview_metrics(orders: DataFrame) -> DataFrame:
    """Headline numbers. ``total_products_ordered`` is the number of order rows, not
    of products, a name kept for dashboard compatibility; the mean is over order rows and is
    null on an empty table."""
    return orders.agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("user_id").alias("total_users"),
        _n_rows().alias("total_products_ordered"),
        round_half_even(F.avg("total_products"), 1).alias("avg_products_per_order"),
    )


OVERVIEW_METRICS_SQL = """
SELECT COUNT(DISTINCT order_id) AS total_orders,
       COUNT(DISTINCT user_id) AS total_users,
       COUNT(*) AS total_products_ordered,
       round_even(AVG(total_products) * 10, 0) / 10 AS avg_products_per_order
FROM basket_orders
"""


def orders_per_local_weekday(orders: DataFrame) -> DataFrame:
    """Order rows per weekday number with Indonesian labels (0 = Minggu); numbers
    outside 0-6 get a null label."""
    return (
        orders.groupBy("order_dow")
        .agg(row_count(orders).alias("jumlah_order"))
        .orderBy("order_dow")
        .select(local_weekday_label(F.col("order_dow")).alias("hari"), "order_dow", "jumlah_order")
    )


ORDERS_PER_LOCAL_WEEKDAY_SQL = """
SELECT CASE order_dow WHEN 0 THEN 'Minggu' WHEN 1 THEN 'Senin' WHEN 2 THEN 'Selasa'
                      WHEN 3 THEN 'Rabu' WHEN 4 THEN 'Kamis' WHEN 5 THEN 'Jumat'
                      WHEN 6 THEN 'Sabtu' END AS hari,
       order_dow, COUNT(*) AS jumlah_order
FROM basket_orders
GROUP BY order_dow
ORDER BY order_dow
"""


def orders_per_hour(orders: DataFrame) -> DataFrame:
    """Order rows per hour of day, in hour order."""
    return (
        orders.groupBy("order_hour_of_day")
        .agg(row_count(orders).alias("jumlah_order"))
        .orderBy("order_hour_of_day")
        .select(F.col("order_hour_of_day").alias("jam"), "jumlah_order")
    )


ORDERS_PER_HOUR_SQL = """
SELECT order_hour_of_day AS jam, COUNT(*) AS jumlah_order
FROM basket_orders GROUP BY order_hour_of_day ORDER BY jam
"""


def basket_size_histogram(orders: DataFrame) -> DataFrame:
    """Order rows per stored basket size, zero included, ascending."""
    return (
        orders.groupBy("total_products")
        .agg(row_count(orders).alias("jumlah_order"))
        .orderBy("total_products")
        .select(F.col("total_products").alias("jumlah_produk"), "jumlah_order")
    )


BASKET_SIZE_HISTOGRAM_SQL = """
SELECT total_products AS jumlah_produk, COUNT(*) AS jumlah_order
FROM basket_orders GROUP BY total_products ORDER BY jumlah_produk
"""


def _user_history(orders: DataFrame) -> DataFrame:
    return orders.groupBy("user_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        _n_rows().alias("n_rows"),
        F.max("order_number").alias("last_order_number"),
        round_half_even(F.avg("days_since_prior_order"), 1).alias("avg_days_between"),
        F.sum(F.when(F.col("is_first_order") == 1, 1).otherwise(0)).cast("bigint").alias("first_orders"),
        F.sum("total_products").cast("bigint").alias("products_bought"),
    )


def top_users(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` users with most distinct orders (user 0 included), with their last
    order number, mean gap (first orders' 0 included) and products bought."""
    users = orders.groupBy("user_id").agg(
        F.count_distinct("order_id").alias("total_order"),
        F.max("order_number").alias("order_terakhir_ke"),
        round_half_even(F.avg("days_since_prior_order"), 1).alias("rata_hari_antar_order"),
        F.sum("total_products").cast("bigint").alias("total_produk_dibeli"),
    )
    return _top(users, "total_order", ["user_id"], k)


TOP_USERS_SQL = """
SELECT user_id, COUNT(DISTINCT order_id) AS total_order, MAX(order_number) AS order_terakhir_ke,
       round_even(AVG(days_since_prior_order) * 10, 0) / 10 AS rata_hari_antar_order,
       CAST(SUM(total_products) AS BIGINT) AS total_produk_dibeli
FROM basket_orders
GROUP BY user_id
ORDER BY total_order DESC, user_id
LIMIT 10
"""


def user_order_summary(orders: DataFrame) -> DataFrame:
    """Order history of every user: distinct orders, rows, last order number, mean
    gap, first-order rows and products bought. No limit."""
    return _user_history(orders)


USER_ORDER_SUMMARY_SQL = """
SELECT user_id, COUNT(DISTINCT order_id) AS total_orders, COUNT(*) AS n_rows,
       MAX(order_number) AS last_order_number,
       round_even(AVG(days_since_prior_order) * 10, 0) / 10 AS avg_days_between,
       CAST(SUM(CASE WHEN is_first_order = 1 THEN 1 ELSE 0 END) AS BIGINT) AS first_orders,
       CAST(SUM(total_products) AS BIGINT) AS products_bought
FROM basket_orders GROUP BY user_id
"""


def busiest_days(orders: DataFrame) -> DataFrame:
    """Order rows per day name, largest first; every unknown weekday counts together."""
    return (
        orders.groupBy("order_day_name")
        .agg(row_count(orders).alias("total_orders"))
        .orderBy(F.col("total_orders").desc(), "order_day_name")
    )


BUSIEST_DAYS_SQL = """
SELECT order_day_name, COUNT(*) AS total_orders
FROM basket_orders GROUP BY order_day_name ORDER BY total_orders DESC, order_day_name
"""


def orders_per_time_category(orders: DataFrame) -> DataFrame:
    """Order rows per time category, largest first."""
    return (
        orders.groupBy("order_time_category")
        .agg(row_count(orders).alias("total_orders"))
        .orderBy(F.col("total_orders").desc(), "order_time_category")
    )


ORDERS_PER_TIME_CATEGORY_SQL = """
SELECT order_time_category, COUNT(*) AS total_orders
FROM basket_orders GROUP BY order_time_category ORDER BY total_orders DESC, order_time_category
"""


def hour_weekday_heatmap(orders: DataFrame) -> DataFrame:
    """Weekday by hour grid of distinct orders and order rows, present cells only."""
    return (
        orders.groupBy("order_dow", "order_hour_of_day")
        .agg(F.count_distinct("order_id").alias("total_orders"), _n_rows().alias("total_rows"))
        .orderBy("order_dow", "order_hour_of_day")
    )


HOUR_WEEKDAY_HEATMAP_SQL = """
SELECT order_dow, order_hour_of_day, COUNT(DISTINCT order_id) AS total_orders, COUNT(*) AS total_rows
FROM basket_orders GROUP BY order_dow, order_hour_of_day ORDER BY order_dow, order_hour_of_day
"""


def orders_by_eval_set(orders: DataFrame) -> DataFrame:
    """Size of each evaluation split: distinct orders, distinct users, mean basket size."""
    return (
        orders.groupBy("eval_set")
        .agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.count_distinct("user_id").alias("total_users"),
            round_half_even(F.avg("total_products"), 2).alias("avg_products"),
        )
        .orderBy("eval_set")
    )


ORDERS_BY_EVAL_SET_SQL = """
SELECT eval_set, COUNT(DISTINCT order_id) AS total_orders, COUNT(DISTINCT user_id) AS total_users,
       round_even(AVG(total_products) * 100, 0) / 100 AS avg_products
FROM basket_orders GROUP BY eval_set ORDER BY eval_set
"""


# ---------------------------------------------------------- order_products table


def top_products(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most ordered (product name, department) pairs, exact strings."""
    grouped = lines.groupBy("product_name", "department").agg(row_count(lines).alias("total_ordered"))
    return _top(grouped, "total_ordered", ["product_name", "department"], k)


TOP_PRODUCTS_SQL = """
SELECT product_name, department, COUNT(*) AS total_ordered
FROM order_products GROUP BY product_name, department
ORDER BY total_ordered DESC, product_name, department LIMIT 10
"""


def department_sales(lines: DataFrame) -> DataFrame:
    """Basket lines per department, largest first."""
    return (
        lines.groupBy("department")
        .agg(row_count(lines).alias("total_products_sold"))
        .orderBy(F.col("total_products_sold").desc(), "department")
    )


DEPARTMENT_SALES_SQL = """
SELECT department, COUNT(*) AS total_products_sold
FROM order_products GROUP BY department ORDER BY total_products_sold DESC, department
"""


def _department_reorders(lines: DataFrame, flag: str) -> DataFrame:
    return lines.groupBy("department").agg(
        row_count(lines).alias("n_lines"), row_sum(lines, flag).cast("bigint").alias("n_flagged")
    )


def department_reorder_rate(lines: DataFrame) -> DataFrame:
    """Share of lines flagged ``is_reordered`` per department, percent to 2 decimals."""
    d = _department_reorders(lines, "is_reordered")
    return d.select(
        F.col("department").alias("product_category"),
        F.col("n_lines").alias("total_items_purchased"),
        F.col("n_flagged").alias("total_reordered"),
        rate_pct(F.col("n_flagged"), F.col("n_lines"), 2).alias("reorder_rate_pct"),
    ).orderBy(F.col("reorder_rate_pct").desc(), "product_category")


DEPARTMENT_REORDER_RATE_SQL = """
SELECT department AS product_category, COUNT(*) AS total_items_purchased,
       CAST(SUM(is_reordered) AS BIGINT) AS total_reordered,
       round_even(CAST(SUM(is_reordered) AS DOUBLE) * 100 / COUNT(*) * 100, 0) / 100 AS reorder_rate_pct
FROM order_products GROUP BY department ORDER BY reorder_rate_pct DESC, product_category
"""


def department_reorder_summary(lines: DataFrame) -> DataFrame:
    """Lines, reordered lines and reorder rate per department, highest rate first."""
    d = _department_reorders(lines, "is_reordered")
    return d.select(
        "department",
        F.col("n_lines").alias("total_items"),
        F.col("n_flagged").alias("reordered_items"),
        rate_pct(F.col("n_flagged"), F.col("n_lines"), 2).alias("reorder_rate_pct"),
    ).orderBy(F.col("reorder_rate_pct").desc(), "department")


DEPARTMENT_REORDER_SUMMARY_SQL = """
SELECT department, COUNT(*) AS total_items, CAST(SUM(is_reordered) AS BIGINT) AS reordered_items,
       round_even(CAST(SUM(is_reordered) AS DOUBLE) * 100 / COUNT(*) * 100, 0) / 100 AS reorder_rate_pct
FROM order_products GROUP BY department ORDER BY reorder_rate_pct DESC, department
"""


def department_raw_reorder_rate(lines: DataFrame) -> DataFrame:
    """Rate of the raw ``reordered`` value per department, 1 decimal. A stored 2
    adds 2, so the rate can pass 100."""
    d = _department_reorders(lines, "reordered")
    return d.select(
        "department",
        F.col("n_lines").alias("total_ordered"),
        F.col("n_flagged").alias("total_reordered"),
        rate_pct(F.col("n_flagged"), F.col("n_lines"), 1).alias("reorder_rate_pct"),
    ).orderBy(F.col("reorder_rate_pct").desc(), "department")


DEPARTMENT_RAW_REORDER_RATE_SQL = """
SELECT department, COUNT(*) AS total_ordered, CAST(SUM(reordered) AS BIGINT) AS total_reordered,
       round_even(CAST(SUM(reordered) AS DOUBLE) * 100 / COUNT(*) * 10, 0) / 10 AS reorder_rate_pct
FROM order_products GROUP BY department ORDER BY reorder_rate_pct DESC, department
"""


def department_cart_position(lines: DataFrame) -> DataFrame:
    """Mean cart position per department (zeros included), 2 decimals, lowest first."""
    return (
        lines.groupBy("department")
        .agg(row_count(lines).alias("total_items"), round_half_even(row_mean(lines, "add_to_cart_order"), 2).alias("avg_cart_position"))
        .orderBy("avg_cart_position", "department")
    )


DEPARTMENT_CART_POSITION_SQL = """
SELECT department, COUNT(*) AS total_items,
       round_even(AVG(add_to_cart_order) * 100, 0) / 100 AS avg_cart_position
FROM order_products GROUP BY department ORDER BY avg_cart_position, department
"""


def first_in_cart_products(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (product name, department) pairs most often added to the cart first."""
    grouped = (
        lines.where(F.col("add_to_cart_order") == 1)
        .groupBy("product_name", "department")
        .agg(row_count(lines).alias("times_added_first"))
    )
    return _top(grouped, "times_added_first", ["product_name", "department"], k)


FIRST_IN_CART_PRODUCTS_SQL = """
SELECT product_name, department, COUNT(*) AS times_added_first
FROM order_products WHERE add_to_cart_order = 1
GROUP BY product_name, department
ORDER BY times_added_first DESC, product_name, department LIMIT 10
"""


def department_profile(lines: DataFrame) -> DataFrame:
    """Per department: rank by lines (ties by name), reorder rate at 1 decimal,
    distinct orders and distinct products. The rank is a window over the
    aggregated rows, one per department, so it never sees raw lines."""
    d = lines.groupBy("department").agg(
        _n_rows().alias("total_items"),
        F.sum("is_reordered").alias("n_reordered"),
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("product_id").alias("unique_products"),
    )
    rank = F.row_number().over(Window.orderBy(F.col("total_items").desc(), F.col("department").asc()))
    return d.select(
        rank.cast("bigint").alias("dept_rank"),
        "department",
        "total_items",
        rate_pct(F.col("n_reordered"), F.col("total_items"), 1).alias("reorder_rate_pct"),
        "total_orders",
        "unique_products",
    ).orderBy("dept_rank")


DEPARTMENT_PROFILE_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, department) AS BIGINT) AS dept_rank,
       department, COUNT(*) AS total_items,
       round_even(CAST(SUM(is_reordered) AS DOUBLE) * 100 / COUNT(*) * 10, 0) / 10 AS reorder_rate_pct,
       COUNT(DISTINCT order_id) AS total_orders, COUNT(DISTINCT product_id) AS unique_products
FROM order_products GROUP BY department ORDER BY dept_rank
"""


def top_departments(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` departments with most lines, with their distinct orders."""
    grouped = lines.groupBy("department").agg(
        row_count(lines).alias("total_items_ordered"), F.count_distinct("order_id").alias("jumlah_order")
    )
    return _top(grouped, "total_items_ordered", ["department"], k)


TOP_DEPARTMENTS_SQL = """
SELECT department, COUNT(*) AS total_items_ordered, COUNT(DISTINCT order_id) AS jumlah_order
FROM order_products GROUP BY department
ORDER BY total_items_ordered DESC, department LIMIT 10
"""


def top_products_with_reorders(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most ordered (name, department, aisle) triples with the summed raw
    ``reordered`` value."""
    grouped = lines.groupBy("product_name", "department", "aisle").agg(
        row_count(lines).alias("frekuensi_dipesan"), row_sum(lines, "reordered").cast("bigint").alias("total_reorder")
    )
    return _top(grouped, "frekuensi_dipesan", ["product_name", "department", "aisle"], k)


TOP_PRODUCTS_WITH_REORDERS_SQL = """
SELECT product_name, department, aisle, COUNT(*) AS frekuensi_dipesan,
       CAST(SUM(reordered) AS BIGINT) AS total_reorder
FROM order_products GROUP BY product_name, department, aisle
ORDER BY frekuensi_dipesan DESC, product_name, department, aisle LIMIT 10
"""


def top_aisles(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` (aisle, department) pairs with most lines."""
    grouped = lines.groupBy("aisle", "department").agg(row_count(lines).alias("total_items"))
    return _top(grouped, "total_items", ["aisle", "department"], k)


TOP_AISLES_SQL = """
SELECT aisle, department, COUNT(*) AS total_items
FROM order_products GROUP BY aisle, department
ORDER BY total_items DESC, aisle, department LIMIT 10
"""


def department_scorecard(lines: DataFrame) -> DataFrame:
    """One row per department: volume, reach (orders, users), variety (products),
    both reorder rates and mean cart position."""
    return (
        lines.groupBy("department")
        .agg(
            _n_rows().alias("n_lines"),
            F.count_distinct("order_id").alias("n_orders"),
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("product_id").alias("n_products"),
            F.sum("is_reordered").alias("flagged"),
            F.sum("reordered").alias("raw"),
            round_half_even(F.avg("add_to_cart_order"), 2).alias("avg_cart_position"),
        )
        .select(
            "department",
            "n_lines",
            "n_orders",
            "n_users",
            "n_products",
            rate_pct(F.col("flagged"), F.col("n_lines"), 2).alias("reorder_rate_pct"),
            rate_pct(F.col("raw"), F.col("n_lines"), 2).alias("raw_reorder_rate_pct"),
            "avg_cart_position",
        )
        .orderBy(F.col("n_lines").desc(), "department")
    )


DEPARTMENT_SCORECARD_SQL = """
SELECT department, COUNT(*) AS n_lines, COUNT(DISTINCT order_id) AS n_orders,
       COUNT(DISTINCT user_id) AS n_users, COUNT(DISTINCT product_id) AS n_products,
       round_even(CAST(SUM(is_reordered) AS DOUBLE) * 100 / COUNT(*) * 100, 0) / 100 AS reorder_rate_pct,
       round_even(CAST(SUM(reordered) AS DOUBLE) * 100 / COUNT(*) * 100, 0) / 100 AS raw_reorder_rate_pct,
       round_even(AVG(add_to_cart_order) * 100, 0) / 100 AS avg_cart_position
FROM order_products GROUP BY department ORDER BY n_lines DESC, department
"""


def product_reorder_rates(lines: DataFrame) -> DataFrame:
    """Per product id (0 included): lines, distinct orders and users, reordered lines
    and their share."""
    none = F.lit(0).cast("bigint")
    of_orders = spread_by(lines.select("product_id", "order_id", "is_reordered"), "product_id", "order_id")
    orders = of_orders.groupBy("product_id", "order_id").agg(_n_rows().alias("n_lines"), F.sum("is_reordered").alias("reordered_lines"))
    users = spread_by(lines.select("product_id", "user_id"), "product_id", "user_id").distinct()
    counts = orders.select("product_id", "n_lines", F.col("order_id").isNotNull().cast("bigint").alias("n_orders"), none.alias("n_users"), "reordered_lines").unionByName(
        users.select("product_id", none.alias("n_lines"), none.alias("n_orders"), F.col("user_id").isNotNull().cast("bigint").alias("n_users"), F.lit(None).cast("bigint").alias("reordered_lines"))
    )
    totals = [F.sum(c).alias(c) for c in ("n_lines", "n_orders", "n_users", "reordered_lines")]
    return counts.groupBy("product_id").agg(*totals).withColumn("reorder_rate_pct", rate_pct(F.col("reordered_lines"), F.col("n_lines"), 2))


PRODUCT_REORDER_RATES_SQL = """
SELECT product_id, COUNT(*) AS n_lines, COUNT(DISTINCT order_id) AS n_orders,
       COUNT(DISTINCT user_id) AS n_users, CAST(SUM(is_reordered) AS BIGINT) AS reordered_lines,
       round_even(CAST(SUM(is_reordered) AS DOUBLE) * 100 / COUNT(*) * 100, 0) / 100 AS reorder_rate_pct
FROM order_products GROUP BY product_id
"""


def aisle_reorder_rates(lines: DataFrame) -> DataFrame:
    """Per (aisle id, aisle, department): lines, distinct products, reorder share."""
    return lines.groupBy("aisle_id", "aisle", "department").agg(
        _n_rows().alias("n_lines"),
        F.count_distinct("product_id").alias("n_products"),
        F.sum("is_reordered").alias("flagged"),
    ).select(
        "aisle_id",
        "aisle",
        "department",
        "n_lines",
        "n_products",
        rate_pct(F.col("flagged"), F.col("n_lines"), 2).alias("reorder_rate_pct"),
    )


AISLE_REORDER_RATES_SQL = """
SELECT aisle_id, aisle, department, COUNT(*) AS n_lines, COUNT(DISTINCT product_id) AS n_products,
       round_even(CAST(SUM(is_reordered) AS DOUBLE) * 100 / COUNT(*) * 100, 0) / 100 AS reorder_rate_pct
FROM order_products GROUP BY aisle_id, aisle, department
"""


def user_product_history(lines: DataFrame) -> DataFrame:
    """For every (user, product): lines, distinct orders, reorders, mean cart position."""
    rows = lines.select("user_id", "product_id", "order_id", "is_reordered", "add_to_cart_order")
    return spread_by(rows, "user_id", "product_id").groupBy("user_id", "product_id").agg(
        _n_rows().alias("n_lines"),
        F.count_distinct("order_id").alias("n_orders"),
        F.sum("is_reordered").cast("bigint").alias("n_reordered"),
        round_half_even(F.avg("add_to_cart_order"), 2).alias("avg_cart_position"),
    )


USER_PRODUCT_HISTORY_SQL = """
SELECT user_id, product_id, COUNT(*) AS n_lines, COUNT(DISTINCT order_id) AS n_orders,
       CAST(SUM(is_reordered) AS BIGINT) AS n_reordered,
       round_even(AVG(add_to_cart_order) * 100, 0) / 100 AS avg_cart_position
FROM order_products GROUP BY user_id, product_id
"""


def user_retention_by_order_number(orders: DataFrame) -> DataFrame:
    """The retention curve by order number: users whose highest order number is at
    least n, and their share of all users (2 decimals), for every n that is some
    user's highest. In between the curve is flat. User 0 (missing id) is left out.

    Users are reduced to their highest order number and those to a histogram; the
    curve is a running sum over its rows."""
    last = orders.where(F.col("user_id") != 0).groupBy("user_id").agg(F.max("order_number").alias("last"))
    hist = last.where(F.col("last") >= 1).groupBy("last").agg(F.count(F.lit(1)).alias("n"))
    at_least = Window.orderBy(F.col("last").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = last.agg(F.count(F.lit(1))).scalar()
    return (
        hist.select(F.col("last").alias("order_number"), F.sum("n").over(at_least).cast("bigint").alias("users_retained"))
        .withColumn("retained_pct", rate_pct(F.col("users_retained"), total, 2))
        .orderBy("order_number")
    )


USER_RETENTION_BY_ORDER_NUMBER_SQL = """
WITH last AS (SELECT user_id, MAX(order_number) AS last FROM basket_orders WHERE user_id <> 0 GROUP BY 1),
n AS (SELECT DISTINCT last AS order_number FROM last WHERE last >= 1)
SELECT n.order_number,
       (SELECT COUNT(*) FROM last WHERE last >= n.order_number) AS users_retained,
       round_even(CAST((SELECT COUNT(*) FROM last WHERE last >= n.order_number) AS DOUBLE) * 100
                  / (SELECT COUNT(*) FROM last) * 100, 0) / 100 AS retained_pct
FROM n ORDER BY 1
"""


def early_cart_department_mix(lines: DataFrame, early_positions: int = 5) -> DataFrame:
    """Per department: its lines among the first ``early_positions`` cart
    positions and at later positions, and its share of each (percent, 2
    decimals): what shoppers reach for first. Position 0 (missing) counts as
    late. The shares are taken over the department rows, one per department."""
    pos = F.col("add_to_cart_order")
    early = (pos >= 1) & (pos <= early_positions)
    d = lines.groupBy("department").agg(
        F.count(F.when(early, 1)).alias("early_lines"), F.count(F.when(~early, 1)).alias("late_lines")
    )
    total = Window.partitionBy()
    return d.select(
        "department",
        "early_lines",
        rate_pct(F.col("early_lines"), F.sum("early_lines").over(total), 2).alias("early_share_pct"),
        "late_lines",
        rate_pct(F.col("late_lines"), F.sum("late_lines").over(total), 2).alias("late_share_pct"),
    ).orderBy(F.col("early_lines").desc(), "department")


EARLY_CART_DEPARTMENT_MIX_SQL = """
SELECT department, early_lines,
       round_even(CAST(early_lines AS DOUBLE) * 100 / SUM(early_lines) OVER () * 100, 0) / 100 AS early_share_pct,
       late_lines,
       round_even(CAST(late_lines AS DOUBLE) * 100 / SUM(late_lines) OVER () * 100, 0) / 100 AS late_share_pct
FROM (
  SELECT department,
         COUNT(*) FILTER (WHERE add_to_cart_order BETWEEN 1 AND 5) AS early_lines,
         COUNT(*) FILTER (WHERE NOT (add_to_cart_order BETWEEN 1 AND 5)) AS late_lines
  FROM order_products GROUP BY department
)
ORDER BY early_lines DESC, department
"""
