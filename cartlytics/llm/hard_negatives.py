"""Mine hard negatives: rows of another label that score nearly as high as a positive.

Scores are exact inner products of integer vectors, computed by the method of the
Four Russians. The dimensions are taken in groups of eight. For each group of an anchor
a table holds the sums of all 256 subsets of its components. A candidate's
components are cut into bit planes; eight bits of a plane form a byte that looks up the
sum for a group, and the planes are added up by shifting.

Every anchor meets every candidate. Anchors are taken in chunks of bounded size that
travel with the tasks; a task scores its share of the candidates and passes on
only the best few per anchor, so what is shuffled does not grow with the candidates of a
label. Each chunk's result is written before the next one starts.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartlytics.llm.common import materialise
from cartlytics.llm.vectors import to_matrix, whole_components
from cartlytics.session import work_dir

GROUP = 8
#: Anchors that travel with the tasks at once; their tables take 8 kB each at 64 dimensions.
ANCHORS_AT_ONCE = 4096
#: Anchors and candidates scored at once, so that tables and scores stay in the processor's cache.
TILE = 256
LOWEST = -np.iinfo(np.int64).max
LAST_ID = np.iinfo(np.int64).max


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For each group of eight dimensions and each byte, every anchor's sum over the byte's ones.

    The highest bit of a byte stands for the first dimension of its group.
    """
    padded = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % GROUP)))
    groups = padded.T.reshape(-1, GROUP, len(anchors))
    sums = np.zeros((len(groups), 1, len(anchors)), dtype=anchors.dtype)
    for dimension in reversed(range(GROUP)):
        sums = np.concatenate([sums, sums + groups[:, dimension : dimension + 1]], axis=1)
    return sums


def bit_planes(vectors: np.ndarray, n_planes: int) -> np.ndarray:
    """The vectors' bits as bytes by plane, group and vector; the last plane is the sign."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % GROUP)))
    planes = (padded >> np.arange(n_planes)[:, None, None]) & 1
    return np.packbits(planes.astype(np.uint8), axis=2).transpose(0, 2, 1)


def scores(planes: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Inner products of all vectors (rows) with all anchors (columns)."""
    total = np.zeros((planes.shape[2], sums.shape[2]), dtype=sums.dtype)
    found = np.empty_like(total)
    for plane in reversed(range(len(planes))):
        total <<= 1
        for group, table in enumerate(sums):
            np.take(table, planes[plane, group], axis=0, out=found, mode="clip")
            total += found
        if plane == len(planes) - 1:
            np.negative(total, out=total)
    return total


class Leaders:
    """The best rows of each slot so far: higher scores first, ties by smaller id."""

    def __init__(self, n_slots: int, width: int) -> None:
        self.scores = np.full((n_slots, width), LOWEST)
        self.ids = np.full((n_slots, width), LAST_ID)

    def offer(self, slots: np.ndarray, values: np.ndarray, ids: np.ndarray) -> None:
        """Let rows compete for their slots."""
        if not len(slots):
            return
        width = self.scores.shape[1]
        touched = np.unique(slots)
        slots = np.concatenate([slots, np.repeat(touched, width)])
        values = np.concatenate([values, self.scores[touched].ravel()])
        ids = np.concatenate([ids, self.ids[touched].ravel()])
        order = np.lexsort((ids, -values, slots))
        slots, values, ids = slots[order], values[order], ids[order]
        starts = np.flatnonzero(np.r_[True, slots[1:] != slots[:-1]])
        rank = np.arange(len(slots)) - np.repeat(starts, np.diff(np.r_[starts, len(slots)]))
        best = rank < width
        self.scores[slots[best], rank[best]] = values[best]
        self.ids[slots[best], rank[best]] = ids[best]


def _best_in_bands(
    rows: DataFrame, anchors: pa.Table, low: np.ndarray, high: np.ndarray, same_label: bool, width: int, largest: int
) -> DataFrame:
    """The ``width`` best ``rows`` of each anchor and band, as ``anchor_id``, ``band``, ``rank``, ``vec_id``, ``score``.

    A row fits a band if its score lies from ``low`` to ``high`` (one line per anchor, one
    column per band) and its label is the anchor's, or is not, by ``same_label``.
    ``largest`` is the greatest size of any component.
    """
    n_planes = largest.bit_length() + 1
    anchor_ids, anchor_labels = (anchors[name].to_numpy() for name in ("vec_id", "label"))
    vectors = to_matrix(anchors["components"].combine_chunks())
    narrow = max(1, vectors.shape[1]) * largest * (1 << n_planes) < 1 << 31
    vectors = vectors.astype(np.int32 if narrow else np.int64)
    n_bands = low.shape[1]

    def of_tile(leaders: Leaders, tile: slice, found: np.ndarray, ids: np.ndarray, fits: np.ndarray) -> None:
        limits = np.iinfo(found.dtype)
        as_found = lambda bound: np.clip(bound, limits.min, limits.max).astype(found.dtype)
        for band in range(n_bands):
            slots = np.arange(tile.start, tile.stop) * n_bands + band
            at_least, at_most = as_found(np.maximum(low[tile, band], leaders.scores[slots, -1])), as_found(high[tile, band])
            row, column = np.nonzero((found >= at_least) & (found <= at_most) & fits)
            leaders.offer(slots[column], found[row, column].astype(np.int64), ids[row])

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = [slice(a, min(a + TILE, len(vectors))) for a in range(0, len(vectors), TILE)]
        tables = [subset_sums(vectors[tile]) for tile in tiles]
        leaders = Leaders(len(vectors) * n_bands, width)
        for batch in batches:
            ids, labels = batch["vec_id"].to_numpy(), batch["label"].to_numpy()
            planes = bit_planes(to_matrix(batch["components"]), n_planes)
            for start in range(0, len(ids), TILE):
                part = slice(start, start + TILE)
                for tile, sums in zip(tiles, tables):
                    fits = (labels[part, None] == anchor_labels[tile]) == same_label
                    fits &= ids[part, None] != anchor_ids[tile]
                    if fits.any():
                        of_tile(leaders, tile, scores(planes[:, :, part], sums), ids[part], fits)
        slot, rank = np.nonzero(leaders.ids != LAST_ID)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(anchor_ids[slot // n_bands]),
                pa.array((slot % n_bands).astype(np.int32)),
                pa.array(leaders.ids[slot, rank]),
                pa.array(leaders.scores[slot, rank]),
            ],
            ["anchor_id", "band", "vec_id", "score"],
        )

    found = rows.mapInArrow(best, "anchor_id long, band int, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= width)


def _usable(vectors: DataFrame, scale: int) -> DataFrame:
    """Rows with an id, a label and a whole vector, one per id, dealt evenly over the cluster."""
    spark = vectors.sparkSession
    n_parts = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    whole = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        whole_components(F.col("embedding"), scale).alias("components"),
    ).dropna()
    one_each = whole.repartition(n_parts, "vec_id").groupBy("vec_id").agg(F.min(F.struct("label", "components")).alias("row"))
    return materialise(one_each.select("vec_id", "row.label", "row.components"), "vectors")


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 3,
    band_percent: tuple[int, int] = (50, 95),
    scale: int = 256,
    anchors_at_once: int = ANCHORS_AT_ONCE,
) -> DataFrame:
    """The hardest negatives of each anchor and positive among ``vectors`` (``vec_id``, ``label``, ``embedding``).

    Components become ``floor(scale * x)`` and a row's score is its inner product with the
    anchor; ties go to the smaller id. ``is_anchor`` is a condition on ``vec_id`` or
    ``label``. An anchor's positives are the best rows of its label other than itself. Its
    negatives for a positive are the best rows of other labels whose score lies in
    ``band_percent`` of the positive's score; a positive with a score below zero has none.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows with a null id or label, or with a
    vector that is null or holds a null or non-finite component, take no part. Of rows that
    share an id, the one with the smallest label, then components, counts. All vectors
    must have one length. Other columns are ignored; an empty table gives an empty result.
    """
    spark = vectors.sparkSession
    rows = _usable(vectors, scale)
    sizes = F.transform("components", F.abs)
    largest = max(1, rows.agg(F.max(F.array_max(sizes))).first()[0] or 0)
    anchors = rows.filter(is_anchor)
    n_chunks = max(1, ceil(anchors.count() / anchors_at_once))
    out = work_dir(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    for chunk in range(n_chunks):
        chosen = anchors.filter(F.pmod(F.xxhash64("vec_id"), F.lit(n_chunks)) == chunk).toArrow()
        everything = np.full((len(chosen), 1), LOWEST), np.full((len(chosen), 1), LAST_ID)
        positives = _best_in_bands(rows, chosen, *everything, same_label=True, width=n_positives, largest=largest).toArrow()
        line = {anchor: i for i, anchor in enumerate(chosen["vec_id"].to_pylist())}
        at = np.array([line[a] for a in positives["anchor_id"].to_pylist()], dtype=np.int64)
        place = positives["rank"].to_numpy() - 1
        score = positives["score"].to_numpy()
        low, high = np.ones((len(chosen), n_positives), dtype=np.int64), np.zeros((len(chosen), n_positives), dtype=np.int64)
        low[at, place], high[at, place] = -(-score * band_percent[0] // 100), score * band_percent[1] // 100
        negatives = _best_in_bands(rows, chosen, low, high, same_label=False, width=n_negatives, largest=largest)
        known = spark.createDataFrame(positives).select(
            "anchor_id", (F.col("rank") - 1).alias("band"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")
        )
        found = negatives.join(F.broadcast(known), ["anchor_id", "band"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
        found.write.mode("append").parquet(out)
    return spark.read.schema(schema).parquet(out)
