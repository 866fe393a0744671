"""Compress vectors to one byte per part, with codebooks learned by k-means.

Vectors are cut into equal parts and each part position has a codebook. Learning
alternates between assigning every part to its nearest entry and moving each entry to
the mean of its parts. All arithmetic is on integers, so the result is exact and does not
depend on how the rows are dealt over tasks.

Most distances are never computed, thanks to bounds in the manner of Drake and Hamerly.
Each part keeps its few closest entries in order, a lower bound on the distance to
each, and one outer bound on the distance to all others. When entries move, the bounds
shrink by how far they moved. A part stays where it is if its distance lies below
all bounds; otherwise the entries in doubt are compared by exact distance. How many entries
are kept follows from how many the last round needed.

Bounds are whole numbers of eighths, rounded so that they stay valid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlytics.llm.common import materialise
from cartlytics.llm.vectors import to_lists, to_matrix, whole_components

#: Bounds count in units of 1 / FINENESS.
FINENESS = 8
#: How many closest entries a part keeps at first, and at least.
FIRST_KEPT = 6
LEAST_KEPT = 2

STATE = "closest array<int>, bounds array<int>"


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all parts (rows) to all entries (columns)."""
    x, c = parts.astype(np.float64), entries.astype(np.float64)
    return ((x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)).astype(np.int64)


def _root_down(squared: np.ndarray) -> np.ndarray:
    """Distances in units of the bounds, rounded down."""
    return np.floor(np.sqrt(squared * float(FINENESS**2))).astype(np.int64)


@dataclass
class Neighbours:
    """What is known of the entries near each part of one position.

    ``closest`` holds entry indexes, the part's own entry first; ``bounds`` holds a
    lower bound for each of them, then the outer bound for all others.
    """

    closest: np.ndarray
    bounds: np.ndarray

    @classmethod
    def measured(cls, distances: np.ndarray, kept: int) -> Neighbours:
        """From the distances to all entries; ties go to the lower index."""
        n_entries = distances.shape[1]
        ranked = distances * n_entries + np.arange(n_entries)
        kept = min(kept, n_entries)
        if kept < n_entries:
            near = np.sort(np.partition(ranked, kept, axis=1)[:, : kept + 1], axis=1)
        else:
            near = np.pad(np.sort(ranked, axis=1), ((0, 0), (0, 1)), constant_values=np.iinfo(np.int64).max >> 8)
        return cls(near[:, :kept] % n_entries, _root_down(near // n_entries))

    def moved(self, drift: np.ndarray) -> Neighbours:
        """After each entry has moved by up to ``drift``."""
        shrink = np.column_stack([drift[self.closest], np.full(len(self.closest), drift.max())])
        return Neighbours(self.closest, np.maximum(0, self.bounds - shrink))

    def shortened(self, kept: int) -> Neighbours:
        """Keep fewer entries; the outer bound then covers those left out."""
        if kept >= self.closest.shape[1]:
            return self
        outer = self.bounds[:, kept:].min(axis=1)
        return Neighbours(self.closest[:, :kept], np.column_stack([self.bounds[:, :kept], outer]))


def reassign(parts: np.ndarray, entries: np.ndarray, known: Neighbours) -> tuple[Neighbours, np.ndarray, int]:
    """Find each part's nearest entry again after the entries moved.

    Returns the new neighbours, the squared distance to the nearest entry, and how many
    kept entries the part with the most doubt had to compare.
    """
    closest, bounds = known.closest.copy(), known.bounds.copy()
    gap = parts - entries[closest[:, 0]]
    error = (gap * gap).sum(axis=1)
    in_doubt = bounds**2 <= error[:, None] * FINENESS**2
    in_doubt[:, 0] = False
    far = np.flatnonzero(in_doubt[:, -1])
    near = np.flatnonzero(in_doubt.any(axis=1) & ~in_doubt[:, -1])
    if len(near):
        gap = parts[near, None] - entries[closest[near]]
        exact = (gap * gap).sum(axis=2)
        order = np.lexsort((closest[near], exact), axis=1)
        exact = np.take_along_axis(exact, order, axis=1)
        closest[near] = np.take_along_axis(closest[near], order, axis=1)
        bounds[near, :-1] = _root_down(exact)
        error[near] = exact[:, 0]
    if len(far):
        distances = squared_distances(parts[far], entries)
        again = Neighbours.measured(distances, closest.shape[1])
        closest[far], bounds[far] = again.closest, again.bounds
        error[far] = distances.min(axis=1)
    needed = int(in_doubt[near].sum(axis=1).max()) + 1 if len(near) else 1
    return Neighbours(closest, bounds), error, needed


def _first_codebooks(vectors: DataFrame, n_parts: int, n_entries: int) -> np.ndarray | None:
    """The parts of the vectors with the smallest ids, by part position and entry."""
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "components").limit(n_entries).select("components").collect()
    if not first:
        return None
    vectors_first = np.array([r.components for r in first], dtype=np.int64)
    if vectors_first.shape[1] % n_parts:
        raise ValueError(f"vectors of {vectors_first.shape[1]} components cannot be cut into {n_parts} equal parts")
    return vectors_first.reshape(len(first), n_parts, -1).swapaxes(0, 1)


def _assigned(state: DataFrame, codebooks: np.ndarray, drift: np.ndarray | None, kept: int) -> DataFrame:
    """The rows with every part's neighbours, their total ``error`` and the ``needed`` entries.

    Without ``drift`` nothing is known yet and all distances are computed.
    """
    n_parts = len(codebooks)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            parts = to_matrix(batch["components"]).astype(np.int64).reshape(len(batch), n_parts, -1)
            error, needed, found = np.zeros(len(batch), dtype=np.int64), 1, []
            if drift is not None:
                closest = to_matrix(batch["closest"]).reshape(len(batch), n_parts, -1)
                bounds = to_matrix(batch["bounds"]).astype(np.int64).reshape(len(batch), n_parts, -1)
            for p, entries in enumerate(codebooks):
                if drift is None:
                    distances = squared_distances(parts[:, p], entries)
                    near, part_error = Neighbours.measured(distances, kept), distances.min(axis=1)
                else:
                    known = Neighbours(closest[:, p], bounds[:, p]).moved(drift[p]).shortened(kept)
                    near, part_error, most = reassign(parts[:, p], entries, known)
                    needed = max(needed, most)
                error += part_error
                found.append(near)
            lists = [
                to_lists(np.stack([getattr(n, name) for n in found], axis=1).reshape(len(batch), -1).clip(max=2**31 - 1).astype(np.int32))
                for name in ("closest", "bounds")
            ]
            columns = [batch[name] for name in ("vec_id", "label", "components")]
            yield pa.RecordBatch.from_arrays(
                [*columns, *lists, pa.array(error), pa.array(np.full(len(batch), needed, dtype=np.int32))],
                ["vec_id", "label", "components", "closest", "bounds", "error", "needed"],
            )

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in state.select("vec_id", "label", "components").schema)
    return state.mapInArrow(assign, f"{fields}, {STATE}, error long, needed int")


def _moved_codebooks(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of its parts, rounded down; entries without parts stay."""
    n_parts, n_entries, width = codebooks.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts, width + 1, n_entries), dtype=np.int64)
        for batch in batches:
            if not len(batch):
                continue
            parts = to_matrix(batch["components"]).reshape(len(batch), n_parts, width)
            codes = to_matrix(batch["closest"]).reshape(len(batch), n_parts, -1)[:, :, 0]
            for p in range(n_parts):
                for i in range(width):
                    sums[p, i] += np.bincount(codes[:, p], weights=parts[:, p, i], minlength=n_entries).astype(np.int64)
                sums[p, width] += np.bincount(codes[:, p], minlength=n_entries)
        places = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(sums.ravel()[places])], ["place", "total"])

    totals = state.select("components", "closest").mapInArrow(add_up, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(n_parts * (width + 1) * n_entries, dtype=np.int64)
    sums[totals["place"].to_numpy()] = totals["total"].to_numpy()
    sums = sums.reshape(n_parts, width + 1, n_entries)
    counts = sums[:, width:].swapaxes(1, 2)
    return np.where(counts > 0, sums[:, :width].swapaxes(1, 2) // np.maximum(1, counts), codebooks)


def codebooks_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(
    vectors: DataFrame, n_parts: int = 16, n_entries: int = 64, rounds: int = 2, scale: int = 256
) -> tuple[DataFrame, np.ndarray | None]:
    """Codes of ``vectors`` (``vec_id``, ``label``, ``embedding``) and the codebooks that decode them.

    Components become ``floor(scale * x)``. Codebooks start as the parts of the vectors
    with the smallest ids and take ``rounds`` rounds of assignment and update. Returns rows
    of ``vec_id``, ``label``, ``codes`` (an entry index per part) and ``error`` (squared
    distance to the decoded vector), and the codebooks by part, entry and place.

    Vectors that are null or hold a null or non-finite component are left out. Repeated
    rows count each time. Null ids come last. With fewer vectors than ``n_entries`` there
    are as many entries as vectors. All vectors must have one length. Other columns are
    ignored; an empty table gives an empty result and no codebooks.
    """
    components = whole_components(F.col("embedding"), scale).alias("components")
    whole = vectors.select("vec_id", "label", components).filter("components IS NOT NULL")
    codebooks = _first_codebooks(whole, n_parts, n_entries)
    if codebooks is None:
        return whole.select("vec_id", "label", F.col("components").cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error")), None
    kept, drift, state = FIRST_KEPT, None, whole
    for _ in range(rounds):
        state = materialise(_assigned(state, codebooks, drift, kept), "vector-state")
        if drift is not None:
            kept = min(kept, max(LEAST_KEPT, state.agg(F.max("needed")).first()[0]))
        moved = _moved_codebooks(state, codebooks)
        gap = moved - codebooks
        drift = np.ceil(np.sqrt((gap * gap).sum(axis=2) * float(FINENESS**2))).astype(np.int64)
        codebooks = moved
    final = _assigned(state, codebooks, drift, kept)
    own = F.transform(F.sequence(F.lit(0), F.lit(n_parts - 1)), lambda p: F.get("closest", (p * F.size("closest") / n_parts).cast("int")))
    return final.select("vec_id", "label", own.alias("codes"), "error"), codebooks


def decode(codes: np.ndarray, codebooks: np.ndarray) -> np.ndarray:
    """The vectors, in whole components, that rows of codes stand for."""
    return codebooks[np.arange(len(codebooks)), codes].reshape(len(codes), -1)
