"""Parquet readers for a folder of tables, one ``<name>.parquet`` per table.

The served tables are ``basket_orders`` (the orders table) and
``order_products``; the inputs of the load jobs are ``order_feed``,
``api_responses`` and ``lake_files``. Readers are lazy: Catalyst prunes the
columns and pushes the filters of each job into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDERS_TABLE = "basket_orders"
ORDER_PRODUCTS_TABLE = "order_products"
ORDER_FEED_TABLE = "order_feed"
API_RESPONSES_TABLE = "api_responses"
LAKE_FILES_TABLE = "lake_files"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def read_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ORDERS_TABLE)


def read_order_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ORDER_PRODUCTS_TABLE)


def read_order_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, ORDER_FEED_TABLE)


def read_api_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, API_RESPONSES_TABLE)


def read_lake_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LAKE_FILES_TABLE)
