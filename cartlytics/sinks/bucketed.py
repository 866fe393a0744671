"""Store a table so that joins and groupings on its key need no shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame


def store_bucketed(rows: DataFrame, key: str, table: str, location: str, buckets: int | None = None) -> DataFrame:
    """Write ``rows`` to the new catalog table ``table`` at ``location``, one sorted file for each bucket of ``key``.

    Tables meant to be joined need the same number of buckets; it defaults to the session's
    shuffle partitions, which are sized for the data. All rows of one key share a bucket:
    merge what repeats (:mod:`cartlytics.operators.merged_rows`) before storing it.
    """
    spark = rows.sparkSession
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = rows.repartition(n, key)
    spread.write.format("parquet").bucketBy(n, key).sortBy(key).option("path", location).saveAsTable(table)
    return spark.table(table)
