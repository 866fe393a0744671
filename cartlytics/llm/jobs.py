"""One job of ``(spark, tables_dir)`` per text operator, over whole tables.

``tables_dir`` holds ``documents.parquet``, ``pages.parquet`` and the other tables,
as read by :func:`cartlytics.sources.tables.read_table`.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlytics.llm import (
    benchmark_overlap,
    exact_copies,
    hard_negatives,
    hidden_markov,
    language_id,
    line_templates,
    mixture_shards,
    personal_data,
    piece_encoding,
    simhash,
    toxicity,
    url_rules,
    vector_codes,
)
from cartlytics.llm.common import fold, materialise
from cartlytics.sources.tables import read_table

#: Which language sections of which hosts a crawl may keep.
CRAWL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def mask_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document holds personal data or words that reveal it."""
    found = personal_data.sanitise(read_table(spark, tables_dir, "documents"))
    counts = [personal_data.count_kind(F.col("base_spans"), k).alias(f"n_{k}") for k in personal_data.BASE_KINDS]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal_data.span_list(F.col("base_spans")), 256).alias("base_sha256"),
        personal_data.span_list(F.col("spans")).alias("spans"),
    )


def judge_page_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the crawl rules allow or block each page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(CRAWL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")


def find_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_copies.exact_copies(read_table(spark, tables_dir, "documents")).drop("mark")


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), words_per_shingle=3, max_distance=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("mark"), 16, "0")).alias("fingerprint"), "component_id")


def encode_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """The piece ids of each document, and whether decoding them gives back the text.

    ``model_file`` defaults to ``piece_bpe_32k.model`` in the folder that the
    environment variable ``TOKENIZER_DIR`` names.
    """
    model = piece_encoding.load_pieces(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = docs.select("doc_id", piece_encoding.encode_and_verify(F.col("text"), model).alias("found"))
    return encoded.select("doc_id", "found.token_ids", F.size("found.token_ids").alias("n_tokens"), "found.restored")


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score per document, learned from four fifths of the documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = fold(F.col("doc_id"), 5) == 0
    model = toxicity.train(docs.filter(~held_out), read_table(spark, tables_dir, "labels"))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document, learned from two thirds of the documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = fold(F.col("doc_id"), 3) == 1
    model = language_id.train(docs.filter(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def find_benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document with the benchmark items that it contains."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = benchmark_overlap.benchmark_overlaps(docs, read_table(spark, tables_dir, "benchmark"))
    by_document = found.groupBy("doc_id").agg(
        F.array_sort(F.collect_list("item_id")).alias("item_ids"), F.max("coverage").alias("coverage")
    )
    return docs.select("doc_id").join(by_document, "doc_id", "left").select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array().cast("array<bigint>")).alias("item_ids"),
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
    )


def score_language_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The probability of each document under a model learned from nine tenths of the documents."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scores = hidden_markov.score_texts(docs, training=fold(F.col("doc_id"), 10) != 0)
    return scores.select("doc_id", (fold(F.col("doc_id"), 10) == 0).alias("held_out"), *scores.columns[1:])


def drop_template_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document without the lines that repeat a template of other documents."""
    return line_templates.drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))


def mine_hard_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every fiftieth vector and its best matches of the same label, the hardest vectors of other labels.

    Every seventh vector first moves to the next label, which stands for wrong labels.
    """
    vectors = read_table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(vectors.withColumn("label", label), is_anchor=F.col("vec_id") % 50 == 0)


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and place of every document when the corpus is cut into 24 shards of one mixture."""
    raw = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        "source",
        (F.octet_length(raw) + 8).cast("long").alias("size"),
        F.crc32(raw.cast("binary")).alias("text_crc32"),
    )
    placed = mixture_shards.interleave(docs, F.col("source"), F.col("doc_id"), n_shards=24)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source"
    )


def compress_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every whole vector as 16 bytes in hexadecimal, with its error and that of its label."""
    coded, codebooks = vector_codes.compress(read_table(spark, tables_dir, "embeddings"))
    digest = vector_codes.codebooks_digest(codebooks) if codebooks is not None else None
    code = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    rows = materialise(coded.select("vec_id", code.alias("code"), "error", "label"), "vector-codes")
    # Written first, so that the planner broadcasts the labels only if their files are small.
    labels = materialise(rows.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    return rows.join(labels, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
