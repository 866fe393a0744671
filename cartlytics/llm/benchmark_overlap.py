"""Find documents that contain benchmark items, by greedy string tiling.

Text and item are compared as lower-cased words of letters and digits; in scripts that
put no spaces between words, every character is a word. Every run of five words is a seed
with a Karp-Rabin fingerprint. Documents and items are joined on equal seeds, and seeds
that follow each other in both become one run. For each pair the longest common run of
words that is still unmarked is marked in both, again and again, until none of five words
is left. An item counts as contained when the marked runs cover enough of it, in
whatever order they stand, so reordered passages are found as well. An item of three or
four words is one seed and must be found whole.

Only seeds that may occur in an item leave the scan of the documents. What is gathered
for a document and an item are runs, of which there are no more than their words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartlytics.llm.common import materialise
from cartlytics.llm.hash_filter import build_filter, may_hold

MIN_RUN = 5
MIN_COVERAGE = 0.8
#: Items with fewer words say too little: any text may hold them.
MIN_ITEM_WORDS = 3

#: Odd multiplier of the rolling fingerprint, and its inverse modulo 2**64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Everything in ASCII but letters and digits becomes a space.
_WORDS_ONLY = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
#: Characters of Thai, Lao, Burmese, Khmer, Japanese and Chinese, whose words are not set apart.
_UNSPACED = re.compile("[\u0e01-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
#: Punctuation and full-width signs that stand between them.
_WIDE_SIGNS = re.compile("[\u3000-\u303f\uff00-\uff0f\uff1a-\uff20]+")


class _Powers:
    """Powers of a number modulo 2**64, extended on demand."""

    def __init__(self, base: int) -> None:
        self.base, self.known = np.uint64(base), np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            size = max(n, 2 * len(self.known))
            factors = np.full(size, self.base, dtype=np.uint64)
            factors[0] = 1
            self.known = np.multiply.accumulate(factors)
        return self.known[:n]


_powers, _inverse_powers = _Powers(_BASE), _Powers(_INVERSE)


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text, in UTF-8."""
    plain = (text or "").lower()
    if not plain.isascii():
        plain = _UNSPACED.sub(r" \g<0> ", _WIDE_SIGNS.sub(" ", plain))
    return plain.encode().translate(_WORDS_ONLY).split()


def seeds(words: list[bytes], run: int = MIN_RUN) -> np.ndarray:
    """The fingerprint of every run of ``run`` words, in order."""
    if len(words) < run:
        return np.zeros(0, dtype=np.uint64)
    raw = np.frombuffer(b" ".join(words), dtype=np.uint8)
    ends = np.append(np.flatnonzero(raw == 32), len(raw))
    starts = np.append(0, ends[:-1] + 1)[: len(words) - run + 1]
    sums = np.append(np.uint64(0), np.cumsum(raw * _powers.upto(len(raw)), dtype=np.uint64))
    marks = (sums[ends[run - 1 :]] - sums[starts]) * _inverse_powers.upto(len(raw))[starts]
    marks ^= marks >> np.uint64(32)
    marks *= np.uint64(0xD6E8FEB86659FD93)
    return marks ^ (marks >> np.uint64(32))


def tile(common: list[tuple[int, int, int]], run: int = MIN_RUN) -> list[tuple[int, int, int]]:
    """Greedy tiles (place in document, place in item, words) from all common runs, given in the same form.

    The longest run goes first; of equally long ones, the earliest in the document. What
    is left of a run that touches marked words competes again with its new length.
    """
    runs = [(-length, i, j) for i, j, length in common]
    heapify(runs)
    in_document: set[int] = set()
    in_item: set[int] = set()
    tiles = []
    while runs:
        length, i, j = heappop(runs)
        free = [k for k in range(-length) if i + k not in in_document and j + k not in in_item]
        if len(free) == -length:
            in_document.update(range(i, i - length))
            in_item.update(range(j, j - length))
            tiles.append((i, j, -length))
            continue
        start = 0
        for at in range(1, len(free) + 1):
            if at == len(free) or free[at] != free[at - 1] + 1:
                if at - start >= run:
                    heappush(runs, (start - at, i + free[start], j + free[start]))
                start = at
    return tiles


def _seed_rows(texts: DataFrame, packed: np.ndarray | None, short_runs: list[int]) -> DataFrame:
    """``key``, ``n_words``, ``place`` and ``seed`` for ``key`` and ``text``.

    Without the filter ``packed`` the texts are items, each with seeds of one length. With
    it they are documents, with the seeds it may hold, of all lengths in use.
    """

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            picked, sizes, places, marks = [], [], [], []
            for row, text in enumerate(batch["text"]):
                words = words_of(text.as_py())
                for run in [min(MIN_RUN, max(MIN_ITEM_WORDS, len(words)))] if packed is None else [MIN_RUN, *short_runs]:
                    found = seeds(words, run)
                    at = np.arange(len(found)) if packed is None else np.flatnonzero(may_hold(packed, found))
                    if len(at):
                        picked.append(np.full(len(at), row))
                        sizes.append(np.full(len(at), len(words)))
                        places.append(at)
                        marks.append(found[at])
            if picked:
                columns = [np.concatenate(c) for c in (sizes, places, marks)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["key"].take(pa.array(np.concatenate(picked))),
                        pa.array(columns[0], pa.int32()),
                        pa.array(columns[1], pa.int32()),
                        pa.array(columns[2].view(np.int64)),
                    ],
                    ["key", "n_words", "place", "seed"],
                )

    kind = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(of_batches, f"key {kind}, n_words int, place int, seed long")


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and ``text``; other
    columns are ignored. Returns ``doc_id``, ``item_id``, ``coverage`` (share of the item's
    words in tiles) and ``n_tiles``, for coverages of at least ``min_coverage``. Null and
    empty texts contain nothing; items of fewer than three words are never found. Rows that
    repeat a document id are compared one by one and reported once for each item.
    """
    items = materialise(_seed_rows(benchmark.select(F.col("item_id").alias("key"), "text"), None, []), "benchmark-seeds")
    items = items.select(F.col("key").alias("item_id"), "n_words", F.col("place").alias("item_place"), "seed").distinct()
    short_runs = [r.n_words for r in items.filter(F.col("n_words") < MIN_RUN).select("n_words").distinct().collect()]
    packed = build_filter(items, "seed")
    key = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("mark"))
    found = _seed_rows(docs.select(key.alias("key"), "text"), packed, sorted(short_runs))
    pair = ["key", "item_id", "n_words"]
    shift = F.col("place") - F.col("item_place")
    in_turn = Window.partitionBy(*pair).orderBy("shift", "place")
    # Seeds that follow each other in both texts have one shift, and places that grow as fast as their rank.
    runs = (
        found.select("key", "place", "seed")
        .join(items, "seed")
        .withColumn("shift", shift)
        .withColumn("run", F.col("place") - F.dense_rank().over(in_turn))
        .groupBy(*pair, "shift", "run")
        .agg(F.min("place").alias("place"), (F.max("place") - F.min("place") + 1).alias("n_seeds"))
    )
    words = F.least("n_words", F.lit(MIN_RUN))
    common = F.struct("place", (F.col("place") - F.col("shift")).alias("item_place"), (F.col("n_seeds") + words - 1).alias("length"))
    pairs = (
        runs.groupBy(*pair)
        .agg(F.collect_list(common).alias("common"), F.sum("n_seeds").alias("n_seeds"))
        .filter(F.col("n_seeds") * MIN_RUN >= F.col("n_words") * min_coverage)
    )

    @F.arrow_udf("covered int, n_tiles int")
    def tiled(common: pa.Array, words: pa.Array) -> pa.Array:
        pairs = zip(common.to_pylist(), words.to_pylist())
        tiles = [tile([(r["place"], r["item_place"], r["length"]) for r in runs], run) for runs, run in pairs]
        covered = pa.array([sum(t[2] for t in row) for row in tiles], pa.int32())
        return pa.StructArray.from_arrays([covered, pa.array([len(row) for row in tiles], pa.int32())], ["covered", "n_tiles"])

    return (
        pairs.withColumn("tiled", tiled("common", words))
        .select(F.col("key.id").alias("doc_id"), "item_id", (F.col("tiled.covered") / F.col("n_words")).alias("coverage"), "tiled.n_tiles")
        .filter(F.col("coverage") >= min_coverage)
        .groupBy("doc_id", "item_id")
        .agg(F.max("coverage").alias("coverage"), F.max_by("n_tiles", "coverage").alias("n_tiles"))
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns."""
    found = benchmark_overlaps(docs, benchmark, min_coverage).select(F.col("doc_id").alias("_found")).distinct()
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("_found")), "left_anti")
