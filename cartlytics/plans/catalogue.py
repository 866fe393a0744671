"""Product, aisle and department tables rebuilt from denormalised basket lines.

Lines repeat the names of their product, aisle and department, not always the same way.
Each id gets its most frequent known value; of equally frequent ones, the smallest. A value
is unknown if it is blank, ``unknown`` or the id 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlytics.functions.text import DUCKDB_STRIP_CHARS, strip

UNKNOWN = "unknown"


def _is_known(value: str, is_text: bool) -> Column:
    return ~F.col(value).isin("", UNKNOWN) if is_text else F.col(value) != 0


def _most_frequent(counts: DataFrame, key: str, value: str, is_text: bool) -> DataFrame:
    """The most frequent known ``value`` of each ``key`` other than 0; null where none is known."""
    known = F.when(_is_known(value, is_text), F.col(value))
    votes = counts.where(F.col(key) != 0).groupBy(key, known.alias(value)).agg(F.sum("n").alias("n"))
    best = F.min(F.when(F.col(value).isNotNull(), F.struct((-F.col("n")).alias("votes"), F.col(value).alias("value"))))
    return votes.groupBy(key).agg(best["value"].alias(value))


def line_value_counts(lines: DataFrame) -> DataFrame:
    """How often each combination of product, aisle and department occurs, with stripped texts.

    A product in a tenth of all lines leaves each task as a few rows.
    """
    texts = [strip(F.col(c)).alias(c) for c in ("product_name", "aisle", "department")]
    values = lines.select("product_id", "aisle_id", "department_id", *texts)
    return values.groupBy(*values.columns).agg(F.count(F.lit(1)).alias("n"))


def name_table(counts: DataFrame, key: str, value: str) -> DataFrame:
    """One row per known id ``key`` with its name ``value``, ``unknown`` where no line has one."""
    named = _most_frequent(counts, key, value, is_text=True)
    return named.select(key, F.coalesce(value, F.lit(UNKNOWN)).alias(value))


def build_product_catalogue(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Write the tables ``products``, ``aisles`` and ``departments`` under ``path``; return the products.

    One row per product id other than 0. No column is null: unknown ids are 0 and unknown texts
    ``unknown``. An aisle or department id has the same name for every product.
    """
    line_value_counts(lines).write.parquet(f"{path}/line_values")
    counts = spark.read.parquet(f"{path}/line_values")
    name_table(counts, "aisle_id", "aisle").write.parquet(f"{path}/aisles")
    name_table(counts, "department_id", "department").write.parquet(f"{path}/departments")
    products = (
        _most_frequent(counts, "product_id", "product_name", is_text=True)
        .join(_most_frequent(counts, "product_id", "aisle_id", is_text=False), "product_id")
        .join(_most_frequent(counts, "product_id", "department_id", is_text=False), "product_id")
        .join(spark.read.parquet(f"{path}/aisles"), "aisle_id", "left")
        .join(spark.read.parquet(f"{path}/departments"), "department_id", "left")
    )
    text = lambda c: F.coalesce(c, F.lit(UNKNOWN)).alias(c)
    number = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    products.select(
        "product_id", text("product_name"), number("aisle_id"), text("aisle"), number("department_id"), text("department")
    ).write.parquet(f"{path}/products")
    return spark.read.parquet(f"{path}/products")


PRODUCT_CATALOGUE_SQL = f"""
WITH lines AS (
  SELECT product_id, aisle_id, department_id, trim(product_name, {DUCKDB_STRIP_CHARS}) AS product_name,
         trim(aisle, {DUCKDB_STRIP_CHARS}) AS aisle, trim(department, {DUCKDB_STRIP_CHARS}) AS department
  FROM order_products
),
votes AS (
  SELECT 'name' AS kind, product_id AS id, product_name AS text, 0 AS number, count(*) AS n
  FROM lines WHERE product_name NOT IN ('', 'unknown') GROUP BY ALL
  UNION ALL SELECT 'aisle_id', product_id, '', aisle_id, count(*) FROM lines WHERE aisle_id <> 0 GROUP BY ALL
  UNION ALL SELECT 'department_id', product_id, '', department_id, count(*) FROM lines WHERE department_id <> 0 GROUP BY ALL
  UNION ALL SELECT 'aisle', aisle_id, aisle, 0, count(*) FROM lines WHERE aisle NOT IN ('', 'unknown') AND aisle_id <> 0 GROUP BY ALL
  UNION ALL SELECT 'department', department_id, department, 0, count(*)
  FROM lines WHERE department NOT IN ('', 'unknown') AND department_id <> 0 GROUP BY ALL
),
best AS (SELECT * FROM votes QUALIFY row_number() OVER (PARTITION BY kind, id ORDER BY n DESC, text, number) = 1)
SELECT p.product_id, coalesce(n.text, 'unknown') AS product_name,
       coalesce(ai.number, 0)::BIGINT AS aisle_id, coalesce(a.text, 'unknown') AS aisle,
       coalesce(di.number, 0)::BIGINT AS department_id, coalesce(d.text, 'unknown') AS department
FROM (SELECT DISTINCT product_id FROM lines WHERE product_id <> 0) p
LEFT JOIN best n ON n.kind = 'name' AND n.id = p.product_id
LEFT JOIN best ai ON ai.kind = 'aisle_id' AND ai.id = p.product_id
LEFT JOIN best di ON di.kind = 'department_id' AND di.id = p.product_id
LEFT JOIN best a ON a.kind = 'aisle' AND a.id = ai.number
LEFT JOIN best d ON d.kind = 'department' AND d.id = di.number
"""
