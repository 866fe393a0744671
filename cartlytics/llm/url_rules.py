"""Judge URLs by the longest allow or block rule that fits them.

A rule names a host and the start of a path; it fits its host and all subdomains.
Hosts are written with their labels reversed (``blog.example.org`` becomes
``org.example.blog.``), so a rule's host is a prefix of the hosts that it covers and
therefore an interval in sorted order. One sorted sweep over rules and URLs carries
the stack of rules whose intervals enclose the current place; the longest rule of
the stack that also fits the path decides.

The sweep runs separately for each top-level label and salt. Every salt gets all
rules and an equal share of the URLs, so no host, however common, fills one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlytics.llm.common import ascii_lower

#: After the first "://": the host, then the path up to a query or fragment.
URL_PARTS = r"^(?s:.*?)://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """The lower-cased host; empty for a null URL or one without ``://``."""
    return ascii_lower(F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit("")))


def url_path(url: Column) -> Column:
    """The path; empty for a null URL or one without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _interval_start(labels: Column) -> Column:
    return F.concat(F.array_join(labels, "."), F.lit("."))


def _rule_stacks(rules: DataFrame) -> DataFrame:
    """Per distinct rule host: the sorted place where its interval starts, and the rules active there."""
    rule = F.struct(
        _interval_start(_labels(F.col("host"))).alias("start"),
        "path",
        F.concat("host", "path").alias("rule"),
        "verdict",
    )
    active = rules.select(F.col("host").alias("enclosing"), rule.alias("active"))
    nested = rules.select("host").distinct().withColumn("labels", F.split("host", r"\."))
    enclosing = F.transform(
        F.sequence(F.lit(1), F.size("labels")),
        lambda n: F.array_join(F.slice("labels", n, F.size("labels")), "."),
    )
    return (
        nested.select("host", F.explode(enclosing).alias("enclosing"))
        .join(active, "enclosing")
        .groupBy("host")
        .agg(F.collect_list("active").alias("stack"))
        .select(_labels(F.col("host")).alias("labels"), "stack")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", salts: int | None = None) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` for its column ``url``.

    ``rules`` has ``host``, ``path`` and ``verdict``. Of the rules that fit, the one
    with the longest host and path wins; of two equally long ones with different
    verdicts, the greater verdict (``block``). URLs that no rule fits get a null rule
    and ``default``. Columns of ``pages`` with the names of results are replaced.
    Every row of ``pages`` travels through one shuffle: pass only needed columns.
    ``salts`` defaults to the session's number of shuffle partitions.
    """
    salts = salts or int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    results = ("host", "path", "rule", "verdict")
    own = [F.col(c) for c in pages.columns if c not in results]
    plain = [F.col(f.name) for f in pages.schema if f.dataType.typeName() in ("long", "integer", "string")]
    urls = pages.select(
        F.struct(*own).alias("page"),
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        F.pmod(F.xxhash64(*plain), F.lit(salts)).cast("int").alias("salt"),
    ).withColumn("labels", _labels(F.col("host")))
    starts = _rule_stacks(rules).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    events = urls.withColumn("is_url", F.lit(1)).unionByName(
        starts.withColumn("is_url", F.lit(0)), allowMissingColumns=True
    )
    events = events.withColumn("place", _interval_start(F.col("labels"))).withColumn("top", F.col("labels")[0])
    sweep = (
        Window.partitionBy("top", "salt")
        .orderBy("place", "is_url")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    fitting = F.filter(
        F.col("stack"),
        lambda r: F.startswith(F.col("place"), r["start"]) & F.startswith(F.col("path"), r["path"]),
    )
    longest = F.array_max(
        F.transform(fitting, lambda r: F.struct(F.length(r["rule"]).alias("n"), r["verdict"].alias("verdict"), r["rule"].alias("rule")))
    )
    return (
        events.drop("labels")
        .withColumn("stack", F.last("stack", ignorenulls=True).over(sweep))
        .filter("is_url = 1")
        .withColumn("best", longest)
        .select(
            "page.*",
            "host",
            "path",
            F.col("best.rule").alias("rule"),
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )
