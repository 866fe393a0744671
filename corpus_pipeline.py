"""Prepare a corpus for language-model training, stage by stage.

``run`` reads the table ``documents`` of a folder and applies every stage of ``STAGES``
to what the stage before it kept. Each stage takes ``(spark, docs, tables_dir)`` and its
result is written as Parquet under the session's checkpoint folder before the next one
starts, so a lost executor costs no finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlytics.llm import benchmark_overlap, exact_copies, piece_encoding, simhash, toxicity
from cartlytics.llm.common import materialise
from cartlytics.sources.tables import read_table

TOXIC_FROM = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that score below the threshold for toxicity."""
    model = toxicity.train(docs, read_table(spark, tables_dir, "labels"))
    return docs.filter(toxicity.toxicity(F.col("text"), model) < TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_copies.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, words_per_shingle=3, max_distance=2)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that contain no benchmark item."""
    return benchmark_overlap.drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write each text as piece ids; decoding them gives back the text.

    The model is ``piece_bpe_32k.model`` in the folder that ``TOKENIZER_DIR`` names.
    """
    model = piece_encoding.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = docs.withColumn("_found", piece_encoding.encode_and_verify(F.col("text"), model))
    return encoded.select("doc_id", "lang", "source", "_found.token_ids", "_found.restored")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_benchmark_texts),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoded documents of ``tables_dir`` that pass every stage."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
