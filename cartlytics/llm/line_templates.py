"""Drop lines that repeat across documents, also where only some fields differ.

Lines are filed in a tree of fixed depth: by their number of words, then by their first
words, where words with a digit count as one. In each leaf a word is constant at its place
if enough documents have it there (one with several different lines counts for each); any
other word is a variable field. The constant words and the fields make the line's template.

Enough is meant in two ways, and each gives a template of its own. By a share of the leaf's
documents, the values of a field stay a field however many documents there are. By a fixed
number, a template is also found in a leaf that is mostly other lines. A template that enough
documents share is boilerplate: its first line stays and the others are dropped. Sentences that
state different facts in the same words look alike too, so a template with fields that hold words
needs many more documents, unless nearly all of the line is constant. A long line
that recurs word for word is dropped from its second document on. Lines of one or two words
have no fields; they are dropped where the same line recurs.

Leaves that too few documents reach are left out early, by a filter of fixed size, so
most lines never leave the scan. A leaf is never gathered: its words, templates and
documents are counted by partial sums, and equal lines are parsed once. Lines and
templates are counted and joined by their hashes, so their text is seldom shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cartlytics.llm.common import materialise
from cartlytics.llm.hash_filter import build_filter, may_hold

MIN_DOCUMENTS = 3
#: Lines of at least so many words hardly recur by chance: two documents are enough.
LONG_WORDS = 50
LONG_MIN_DOCUMENTS = 2
LEADING_WORDS = 3
#: Shorter lines have no variable fields.
MIN_WORDS = 3
#: The share of a leaf's documents that makes a word constant.
COMMON_SHARE = 0.25
#: The share of a line's words that must be constant for its template to count.
MIN_CONSTANT = 0.6
#: Each field that holds words multiplies the documents a template needs by this, ...
DOCUMENTS_PER_FIELD = 4
#: ... unless such fields make up no more than this share of the line.
FEW_FIELDS = 0.1
FIELD = "<*>"
#: A field that holds a word with a digit, such as a date or a number.
NUMBER = "<#>"
_DIGIT = re.compile(rb"[0-9]")


def leaf_of(words: list[bytes], leading: int = LEADING_WORDS) -> int:
    """The leaf for a line's words: a hash of their number and the first ones."""
    fields = len(words) >= MIN_WORDS
    first = [FIELD.encode() if fields and _DIGIT.search(w) else w for w in words[:leading]]
    return xxh64_intdigest(b" ".join([b"%d" % len(words), *first]))


def _filed_lines(texts: DataFrame, min_documents: int, packed: np.ndarray | None = None) -> DataFrame:
    """``key``, ``line`` and ``leaf`` of each line, with its ``content`` once ``packed`` filters the leaves.

    ``least`` says how many documents must hold the same line for it to be boilerplate.
    """
    least_if_long = min(LONG_MIN_DOCUMENTS, min_documents)
    with_words = packed is not None

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lines, leaves, least, contents = [], [], [], [], []
            for row, text in enumerate(batch["text"].cast(pa.binary()).to_pylist()):
                for number, line in enumerate((text or b"").split(b"\n")):
                    split = line.split()
                    if split:
                        rows.append(row)
                        lines.append(number)
                        leaves.append(leaf_of(split))
                        least.append(least_if_long if len(split) >= LONG_WORDS else min_documents)
                        if with_words:
                            contents.append(b" ".join(split))
            marks = np.array(leaves, dtype=np.uint64)
            picked = np.flatnonzero(may_hold(packed, marks)) if with_words else np.arange(len(marks))
            columns = [
                batch["key"].take(pa.array(np.array(rows, dtype=np.int64)[picked])),
                pa.array(np.array(lines, dtype=np.int32)[picked]),
                pa.array(marks[picked].view(np.int64)),
                pa.array(np.array(least, dtype=np.int32)[picked]),
            ]
            if with_words:
                columns.append(pa.array([contents[i] for i in picked], pa.binary()).cast(pa.string()))
            yield pa.RecordBatch.from_arrays(columns, ["key", "line", "leaf", "least", "content"][: len(columns)])

    kind = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(of_batches, f"key {kind}, line int, leaf long, least int" + ", content string" * with_words)


def _shared(rows: DataFrame, by: str) -> DataFrame:
    """The values of ``by`` that at least ``least`` documents have."""
    documents = rows.select(by, "least", "key.id").distinct()
    return documents.groupBy(by, "least").agg(F.count("*").alias("n_docs")).filter("n_docs >= least")


def _templates(words: Column) -> Column:
    """The templates of a line's words: (place, word, common), with null for ``common`` where few documents have the word."""

    field = lambda word: F.when(F.regexp_like(word, F.lit("[0-9]")), NUMBER).otherwise(FIELD)

    def template(constant: Callable[[Column], Column]) -> Column:
        enough = F.size(F.filter(words, constant)) >= MIN_CONSTANT * F.size(words)
        return F.when(enough, F.array_join(F.transform(words, lambda w: F.when(constant(w), w["word"]).otherwise(field(w["word"]))), " "))

    found = F.array(template(lambda w: w["common"].isNotNull()), template(lambda w: F.coalesce(w["common"], F.lit(False))))
    return F.array_distinct(F.array_compact(found))


def _documents_needed(template: Column, min_documents: int) -> Column:
    """How many documents must share a template with fields for it to be boilerplate."""
    words = F.split(template, " ")
    n_fields = F.size(F.filter(words, lambda word: word == FIELD))
    factor = F.pow(F.lit(DOCUMENTS_PER_FIELD), F.least(n_fields, F.lit(12)))
    return F.when(n_fields <= FEW_FIELDS * F.size(words), min_documents).otherwise(factor * min_documents).cast("int")


def repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The lines of ``docs`` that repeat a template: ``key``, ``line`` (from 0) and ``template``.

    A line that repeats two templates is listed with each.
    ``key`` holds the document id and a hash of its text. The first line of each
    template, by document id and line, is not among them.
    """
    key = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("mark"))
    texts = docs.select(key.alias("key"), "text")
    leaves = _shared(_filed_lines(texts, min_documents), "leaf")
    filed = _filed_lines(texts, min_documents, build_filter(leaves, "leaf"))
    lines = materialise(filed.withColumn("hash", F.xxhash64("content")), "filed-lines")
    same = lines.select("leaf", "hash", "least", "key.id").distinct()
    held = same.groupBy("leaf", "hash", "least").agg(F.count("*").alias("n_docs"))
    contents = lines.groupBy("leaf", "hash", "least").agg(F.first("content").alias("content"))
    kinds = held.join(contents, ["leaf", "hash", "least"]).withColumn("kind", F.monotonically_increasing_id())
    kinds = materialise(kinds, "line-kinds")
    words = F.split("content", " ")
    placed = kinds.filter(F.size(words) >= MIN_WORDS).select("kind", "leaf", "n_docs", F.posexplode(words).alias("place", "word"))
    sizes = kinds.groupBy("leaf").agg(F.sum("n_docs").alias("leaf_docs"))
    constant = (
        placed.groupBy("leaf", "place", "word")
        .agg(F.sum("n_docs").alias("held"))
        .filter(F.col("held") >= min_documents)
        .join(sizes, "leaf")
        .select("leaf", "place", "word", (F.col("held") >= COMMON_SHARE * F.col("leaf_docs")).alias("common"))
    )
    patterns = (
        placed.join(constant, ["leaf", "place", "word"], "left")
        .groupBy("kind")
        .agg(F.array_sort(F.collect_list(F.struct("place", "word", "common"))).alias("words"))
        .select("kind", F.explode(_templates(F.col("words"))).alias("template"))
    )
    with_fields = kinds.join(patterns, "kind").filter("template != content").withColumn("least", _documents_needed(F.col("template"), min_documents))
    identical = kinds.filter("n_docs >= least").withColumn("template", F.col("content"))
    known = with_fields.select("leaf", "hash", "template", "least").union(identical.select("leaf", "hash", "template", "least"))
    shaped = known.withColumn("shape", F.struct(F.xxhash64("template").alias("long"), F.hash("template").alias("short")))
    found = lines.select("key", "line", "leaf", "hash").join(shaped, ["leaf", "hash"])
    templates = materialise(found.select("key", "line", "template", "shape", "least"), "line-templates")
    first = templates.groupBy("shape", "least").agg(F.min(F.struct("key", "line")).alias("first"))
    recurring = _shared(templates, "shape").join(first, ["shape", "least"])
    return (
        templates.join(recurring, ["shape", "least"])
        .filter(F.struct("key", "line") != F.col("first"))
        .dropDuplicates(["key", "line", "shape"])
        .select("key", "line", "template")
    )


def drop_repeated_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` without lines whose template at least ``min_documents`` documents share.

    Two documents are enough for a long line that recurs word for word; a template whose
    fields hold words rather than numbers needs more.
    ``text`` loses those lines, ``n_dropped`` counts them; all other columns and all rows
    stay, and a null text stays null. Blank lines are never dropped. Rows that repeat a
    document count as one document.
    """
    dropped = repeated_lines(docs, min_documents).groupBy("key").agg(F.collect_set("line").alias("_dropped"))
    key = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("mark"))
    rest = F.filter(F.split("text", "\n", -1), lambda line, at: ~F.array_contains("_dropped", at))
    found = docs.withColumn("_key", key).join(dropped.withColumnRenamed("key", "_key"), "_key", "left")
    return found.withColumns(
        {
            "text": F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n")),
            "n_dropped": F.coalesce(F.size("_dropped"), F.lit(0)),
        }
    ).drop("_key", "_dropped")
