"""The served warehouse: two tables that each load replaces together.

Readers use the views ``orders`` and ``order_products``. Behind each is a Parquet catalog
table with two slots. A load fills the slot that nobody reads, for both tables, and
then points the view ``current_load``, which both others go through, at it. That is one
change in the catalog, so a reader finds both tables of the old load or both of
the new one, and a load that breaks off changes nothing. A query that started
before the switch can finish on its slot, as only the load after next overwrites it.

A small changelog beside the tables records every load, so that a session whose catalog
starts empty finds the current slot again.

Each table is stored clustered on its sort key: rows are range-partitioned on
the key (with a row hash as the last component, so a single hot key such as
the missing id 0 still spreads over several writers) and sorted within each
file, which gives Parquet min/max statistics that skip row groups on key
filters.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlytics.schemas import ORDER_PRODUCTS_COLUMNS, ORDERS_COLUMNS
from cartlytics.sinks import changelog

ORDERS_DDL = """
  order_id BIGINT NOT NULL COMMENT 'Order id; 0 stands for a missing id',
  user_id BIGINT NOT NULL COMMENT 'User id; 0 stands for a missing id',
  order_number BIGINT NOT NULL COMMENT 'The user''s n-th order',
  order_dow SMALLINT NOT NULL COMMENT 'Weekday number, 0 = Saturday',
  order_hour_of_day SMALLINT NOT NULL COMMENT 'Hour of day, 0-23',
  days_since_prior_order FLOAT NOT NULL COMMENT 'Gap in days; 0 for a first order',
  eval_set STRING NOT NULL COMMENT 'prior, train or test',
  total_products BIGINT NOT NULL COMMENT 'Products kept after cleaning',
  order_day_name STRING NOT NULL COMMENT 'Day name, unknown outside 0-6',
  is_first_order SMALLINT NOT NULL COMMENT '1 when the gap is 0',
  order_time_category STRING NOT NULL COMMENT 'morning, afternoon, evening or night',
  ingested_at TIMESTAMP NOT NULL COMMENT 'Load time, shared by both tables'
"""

ORDER_PRODUCTS_DDL = """
  order_id BIGINT NOT NULL COMMENT 'Parent order id',
  user_id BIGINT NOT NULL COMMENT 'Parent user id',
  product_id BIGINT NOT NULL COMMENT 'Product id; 0 when missing',
  product_name STRING NOT NULL COMMENT 'Product name',
  aisle_id BIGINT NOT NULL COMMENT 'Aisle id; 0 when missing',
  aisle STRING NOT NULL COMMENT 'Aisle name; unknown when missing',
  department_id BIGINT NOT NULL COMMENT 'Department id; 0 when missing',
  department STRING NOT NULL COMMENT 'Department name; unknown when missing',
  add_to_cart_order BIGINT NOT NULL COMMENT 'Cart position, 1 = first item',
  reordered SMALLINT NOT NULL COMMENT 'Bought before, as received',
  is_reordered SMALLINT NOT NULL COMMENT '1 only when reordered is 1',
  ingested_at TIMESTAMP NOT NULL COMMENT 'Load time, shared by both tables'
"""

ORDERS_SORT_KEY = ["user_id", "order_id"]
ORDER_PRODUCTS_SORT_KEY = ["order_id", "product_id"]


#: ``tables`` is always the same key, so that a snapshot of the log keeps the last load only.
LOADS_SCHEMA = "tables string, load_number bigint, slot int, loaded_at timestamp"


@dataclass(frozen=True)
class Warehouse:
    """A database of the two served tables under one storage folder."""

    database: str
    location: str

    @property
    def orders(self) -> str:
        return f"{self.database}.orders"

    @property
    def order_products(self) -> str:
        return f"{self.database}.order_products"

    @property
    def current_load(self) -> str:
        """The view with the number, slot and time of the load that is served."""
        return f"{self.database}.current_load"

    @property
    def loads(self) -> str:
        """The changelog of all loads."""
        return f"{self.location}/loads"

    def stored(self, table: str) -> str:
        """The catalog table that holds both slots of a served table."""
        return f"{table}_slots"


def _pointer(load_number: int, slot: int | None, loaded_at: dt.datetime | None) -> str:
    """The statement behind ``current_load``."""
    time = f"TIMESTAMP '{loaded_at.isoformat(sep=' ')}'" if loaded_at else "CAST(NULL AS TIMESTAMP)"
    return f"SELECT {load_number}L AS load_number, CAST({'NULL' if slot is None else slot} AS INT) AS slot, {time} AS loaded_at"


def ensure_tables(spark: SparkSession, wh: Warehouse) -> None:
    """Create the database, both tables and their views if they do not exist yet."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {wh.database} LOCATION '{wh.location}'")
    if spark.catalog.tableExists(wh.order_products):
        return
    changelog.ensure_log(spark, wh.loads, LOADS_SCHEMA)
    last = changelog.latest(spark, wh.loads, ["tables"]).first()
    pointer = _pointer(last["load_number"], last["slot"], last["loaded_at"]) if last else _pointer(0, None, None)
    spark.sql(f"CREATE VIEW IF NOT EXISTS {wh.current_load} AS {pointer}")
    for table, ddl, columns, comment in (
        (wh.orders, ORDERS_DDL, ORDERS_COLUMNS, "Served orders, one row per loaded order"),
        (wh.order_products, ORDER_PRODUCTS_DDL, ORDER_PRODUCTS_COLUMNS, "Served basket lines, one row per product of a loaded order"),
    ):
        stored, folder = wh.stored(table), f"{wh.location}/{table.split('.')[-1]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {stored} ({ddl}, slot INT) USING parquet PARTITIONED BY (slot) "
            f"COMMENT '{comment}' LOCATION '{folder}'"
        )
        if last:
            spark.catalog.recoverPartitions(stored)
        spark.sql(
            f"CREATE VIEW IF NOT EXISTS {table} COMMENT '{comment}' AS SELECT {', '.join(columns)} "
            f"FROM {stored} WHERE slot = (SELECT slot FROM {wh.current_load})"
        )


def clustered(df: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """Range-partition on ``keys`` plus a row hash, and sort each partition by ``keys``."""
    spread = F.xxhash64(*[F.col(c) for c in df.columns])
    args = ([partitions] if partitions else []) + [F.col(k) for k in keys] + [spread]
    return df.repartitionByRange(*args).sortWithinPartitions(*keys)


def _fill_slot(spark: SparkSession, stored: str, slot: int, rows: DataFrame) -> None:
    """Replace one slot of a stored table."""
    # A streaming micro-batch has its own session, the only one that knows its rows; the
    # caller's file listings are dropped so that its readers see the new files.
    rows.sparkSession.sql(f"INSERT OVERWRITE TABLE {stored} PARTITION (slot = {slot}) SELECT * FROM {{rows}}", rows=rows)
    spark.catalog.refreshTable(stored)


def full_refresh(
    spark: SparkSession, wh: Warehouse, orders: DataFrame, lines: DataFrame, count_rows: bool = True
) -> dict[str, int]:
    """Replace both tables' contents at once; returns the rows written to each (empty
    when ``count_rows`` is off). The counts come from the footers of the new files.

    Both inputs should already be materialised (checkpointed) so that the two
    writes see one consistent batch. Columns are selected by name and inserted
    by position into the declared layout. Loads of one warehouse must not overlap.
    """
    ensure_tables(spark, wh)
    current = spark.table(wh.current_load).first()
    number, slot = current["load_number"] + 1, 1 - (current["slot"] or 0)
    _fill_slot(spark, wh.stored(wh.orders), slot, clustered(orders.select(*ORDERS_COLUMNS), ORDERS_SORT_KEY))
    _fill_slot(spark, wh.stored(wh.order_products), slot, clustered(lines.select(*ORDER_PRODUCTS_COLUMNS), ORDER_PRODUCTS_SORT_KEY))
    loaded_at = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    changelog.compact(spark, wh.loads, number, changelog.newest(["tables"]))
    changelog.write_epoch(spark.createDataFrame([("served", number, slot, loaded_at)], LOADS_SCHEMA), number, wh.loads)
    spark.sql(f"ALTER VIEW {wh.current_load} AS {_pointer(number, slot, loaded_at)}")
    if not count_rows:
        return {}
    return {"orders_written": spark.table(wh.orders).count(), "lines_written": spark.table(wh.order_products).count()}


def describe_tables(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The served tables' columns as rows (table_name, column, data_type,
    nullable, comment), from the catalog."""
    rows = []
    for table in (wh.order_products, wh.orders):
        for col in spark.catalog.listColumns(wh.stored(table)):
            if not col.isPartition:
                rows.append((table.split(".")[-1], col.name, col.dataType, bool(col.nullable), col.description))
    return spark.createDataFrame(
        rows, "table_name string, column string, data_type string, nullable boolean, comment string"
    )
