"""Scheduled fetch runs, each with one retry, replayed from the API's recorded answers.

The answers follow each other in time. A run takes the next answer, and one more if that
one is a failure. So the answers after a good one alternate between first calls and
retries until the next good one, and an answer's place since the last good one tells
which it is. Places come from windows over single days and from one row per day that
carries counts on, so no window spans the whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartlytics.operators import payloads
from cartlytics.plans import ingest


def runs_of_answers(answers: DataFrame) -> DataFrame:
    """One row per run from ``answers`` (``response_id``, ``fetched_at``, ``outcome``, ``n_orders``).

    Returns ``run_number`` (from 1), ``first_response_id``, ``n_calls``,
    ``staged_response_id`` (its good answer, or null) and ``n_orders``.
    """
    good = F.col("outcome") == "ok"
    in_order = ["fetched_at", "response_id"]
    day = Window.partitionBy("day").orderBy(*in_order)
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # over one row per calendar day
    so_far = lambda column: F.coalesce(column.over(before), F.lit(0))

    dated = answers.withColumn("day", F.to_date("fetched_at")).withColumn("in_day", F.row_number().over(day))
    days = dated.groupBy("day").agg(F.count(F.lit(1)).alias("n"), F.max(F.when(good, F.col("in_day"))).alias("last_good"))
    days = days.withColumn("n_before", so_far(F.sum("n")))
    days = days.select("day", "n_before", so_far(F.max(F.col("n_before") + F.col("last_good"))).alias("good_before"))
    placed = dated.join(days, "day").withColumn("place", F.col("n_before") + F.col("in_day"))
    last_good = F.max(F.when(good, F.col("place"))).over(day.rowsBetween(Window.unboundedPreceding, -1))
    first_call = (F.col("place") - F.coalesce(last_good, F.col("good_before"))) % 2 == 1
    marked = placed.withColumn("first_call", first_call.cast("long"))
    started = marked.groupBy("day").agg(F.sum("first_call").alias("n")).select("day", so_far(F.sum("n")).alias("runs_before"))
    numbered = marked.join(started, "day").withColumn("run_number", F.col("runs_before") + F.sum("first_call").over(day))
    return numbered.groupBy("run_number").agg(
        F.min_by("response_id", "place").alias("first_response_id"),
        F.count(F.lit(1)).cast("int").alias("n_calls"),
        F.max(F.when(good, F.col("response_id"))).alias("staged_response_id"),
        F.coalesce(F.sum(F.when(good, F.col("n_orders"))), F.lit(0)).alias("n_orders"),
    )


def fetch_runs_with_retry(spark: SparkSession, responses: DataFrame, lake_dir: str) -> DataFrame:
    """Replay the recorded answers as runs with one retry each, and stage every good answer's orders under ``lake_dir``.

    Nothing waits in a replay; live calls wait between the first call and the retry, as set
    in :func:`cartlytics.sources.api.fetch_payloads`.
    """
    parsed = payloads.parse_api_responses(responses).checkpoint()
    ingest.stage_batches(spark, parsed, payloads.clean_api_orders(parsed), lake_dir)
    return runs_of_answers(parsed.select("response_id", "fetched_at", "outcome", "n_orders"))
