"""cartlytics: grocery order ingestion and basket analytics on Apache Spark.

The library turns raw order payloads into two served tables (``orders`` and
``order_products``) and answers dashboard, quality, streaming and market-basket
questions over them. Every job is a DataFrame plan; nothing is collected to the
Spark driver except small load metrics.

Layout:

* ``functions``  - column expressions: cleaning rules, features, rounding.
* ``sources``    - readers for served tables, the raw feed, API payloads, lake files.
* ``sinks``      - warehouse tables, staging and idempotent streaming sinks.
* ``operators``  - reusable DataFrame operators (cleaning, flattening, joins, baskets).
* ``plans``      - the named reports and load jobs built from the operators.
* ``streaming``  - Structured Streaming versions of the refresh and feed reports.
* ``jobs``       - one ``(spark, tables_dir)`` entry point per named report.
"""

__version__ = "0.1.0"
