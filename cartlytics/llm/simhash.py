"""Near-duplicates by SimHash fingerprints, found through multi-index hashing.

A fingerprint has 64 bits; a bit is set if it is set in more than half of the hashes
of the text's word shingles. Similar texts differ in few bits. Fingerprints are cut
into segments. Two fingerprints within the allowed distance must agree closely in at
least one segment, so each fingerprint looks up a small Hamming ball of values for
every segment and the complete distance of each match is verified.

Copies share a fingerprint, and only distinct fingerprints are compared. Every joined table
grows with the corpus, so all joins are merge joins: none is collected to be broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from cartlytics.llm.common import apply_verdicts, materialise
from cartlytics.llm.components import connected_components

BITS = 64
SEED = 42


def fingerprint(text: bytes | None, words_per_shingle: int) -> int:
    """The fingerprint of a UTF-8 text as an unsigned number; 0 without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    k = min(words_per_shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    hashes = b"".join([xxh64_digest(s, SEED) for s in shingles])
    bits = np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1)
    ones = bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(bits)).tobytes(), "big")


def fingerprints(text: Column, words_per_shingle: int) -> Column:
    """The fingerprint of each text as a signed long.

    A-Z is lower-cased, words are cut at ASCII white space and repeated shingles
    count each time. A text with fewer words than a shingle is one shingle.
    """

    @F.arrow_udf("long")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = [fingerprint(t, words_per_shingle) for t in batch.cast(pa.binary()).to_pylist()]
            yield pa.array(np.array(values, dtype=np.uint64).view(np.int64))

    return of_batches(text)


def _segments(max_distance: int) -> list[tuple[int, int, int]]:
    """(lowest bit, width, radius) of each segment.

    With two segments, a pair that differs in d bits differs in at most d // 2 bits in
    one of them; when the first exceeds its radius of d // 2, what is left for the
    second is at most d - d // 2 - 1.
    """
    half = BITS // 2
    return [(0, half, max_distance // 2), (half, half, max_distance - max_distance // 2 - 1)]


def _ball(width: int, radius: int) -> list[int]:
    """All values of ``width`` bits with at most ``radius`` ones."""
    return [sum(1 << b for b in ones) for n in range(radius + 1) for ones in combinations(range(width), n)]


def close_pairs(marks: DataFrame, max_distance: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct ``mark`` values that differ in at most ``max_distance`` bits."""
    looked_up, stored = [], []
    for place, (low, width, radius) in enumerate(_segments(max_distance)):
        if radius < 0:
            continue
        value = F.shiftrightunsigned("mark", low).bitwiseAND(F.lit((1 << width) - 1))
        part = marks.select("mark", value.alias("value"), F.lit(place).alias("segment"))
        stored.append(part.withColumnRenamed("mark", "b"))
        ball = F.array(*(F.lit(flip).cast("long") for flip in _ball(width, radius)))
        looked_up.append(
            part.withColumn("flip", F.explode(ball)).select(
                F.col("mark").alias("a"), F.col("value").bitwiseXOR(F.col("flip")).alias("value"), "segment"
            )
        )
    for parts in (looked_up, stored):
        while len(parts) > 1:
            parts.append(parts.pop().union(parts.pop()))
    return (
        looked_up[0]
        .join(stored[0].hint("merge"), ["segment", "value"])
        .filter(F.col("a") < F.col("b"))
        .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)
        .select("a", "b")
        .distinct()
    )


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """``doc_id``, ``mark`` (fingerprint as a signed long) and ``component_id`` per row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_distance``
    bits; the component id is the smallest document id that can be reached by links.
    Empty and null texts have fingerprint 0 and are linked like any other. Null ids are
    never the smallest unless a component has no other. Other columns are ignored.
    """
    marked = materialise(docs.select("doc_id", fingerprints(F.col("text"), words_per_shingle).alias("mark")), "fingerprints")
    distinct = marked.groupBy("mark").agg(F.min("doc_id").alias("smallest"))
    grouped = connected_components(close_pairs(distinct.select("mark"), max_distance)).hint("merge")
    groups = distinct.join(grouped, distinct["mark"] == grouped["node"], "left").select(
        "mark", "smallest", F.coalesce("component", "mark").alias("component")
    )
    reached = groups.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = groups.join(reached.hint("merge"), "component").select("mark", "component_id")
    return marked.join(named.hint("merge"), "mark").select(
        "doc_id", "mark", "component_id"
    )


def drop_near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """The documents of ``docs`` with the smallest id of their group, with all their columns.

    Rows that repeat that id all stay.
    """
    found = near_duplicates(docs, words_per_shingle, max_distance)
    kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
    verdicts = materialise(found.select(F.struct("doc_id").alias("_row_key"), kept.alias("kept")), "near-copy-verdicts")
    clear, joined = apply_verdicts(docs.withColumn("_row_key", F.struct("doc_id")), "_row_key", verdicts)
    return clear.union(joined).drop("_row_key")
