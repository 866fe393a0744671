"""Score texts with a hidden Markov language model.

Words are lower-cased A-Z and cut at ASCII white space; each text ends with an end
token. Hidden states emit symbols: one for each of the most frequent words, one for the
end, and one for each class of the remaining words, which share their last two bytes.
Within its class a word has its smoothed share of the class's tokens. The class model is
trained by Baum-Welch: every partition adds up its expected counts, Spark sums them, and
the new parameters go out to the next round.

The probability of a text is exact: scaled forward recursion over its symbols, times the
share of each remaining word in its class. Counts of all words stay in a table and are
joined to the texts; only the bounded set of frequent words travels to the tasks.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cartlytics.llm.common import materialise

STATES = 4
ROUNDS = 4
FREQUENT_WORDS = 20_000
CLASSES = 1024
SMOOTHING = 0.1
#: Tokens after which training starts a new sequence; scoring never cuts a text.
SEQUENCE_TOKENS = 1_000
#: Tokens that a training step holds in memory at once.
GROUP_TOKENS = 1 << 20
REMEMBERED_WORDS = 300_000
HASH_SEED = 42
_RECORD = np.dtype([("symbol", "<i4"), ("word", "<i8")])


@dataclass(frozen=True)
class Vocabulary:
    """What tasks need to know about the training words; its size is bounded."""

    words: tuple[str, ...]
    counts: tuple[int, ...]
    class_totals: tuple[float, ...]
    n_texts: int
    n_tokens: int
    n_distinct: int

    @property
    def n_symbols(self) -> int:
        return len(self.words) + 1 + CLASSES

    @cached_property
    def weights(self) -> np.ndarray:
        """Training tokens of each symbol: the words, the end, then the classes."""
        return np.array([*self.counts, self.n_texts, *self.class_totals], dtype=np.float64)


@dataclass(frozen=True)
class Chain:
    """Start, transition (state by state) and emission (symbol by state) probabilities."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def word_counts(texts: DataFrame) -> DataFrame:
    """``word`` and ``n`` over all texts."""

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

        seen = Counter()
        for batch in batches:
            for raw in batch["text"].cast(pa.binary()).to_pylist():
                seen.update((raw or b"").lower().split())
                if len(seen) >= REMEMBERED_WORDS:
                    yield counted()
                    seen.clear()
        yield counted()

    counts = texts.select("text").mapInArrow(of_partition, "word binary, n long")
    return counts.groupBy(F.col("word").cast("string").alias("word")).agg(F.sum("n").alias("n"))


def _class_of(word: Column) -> Column:
    return F.conv(F.hex(F.substring(word.cast("binary"), -2, 2)), 16, 10).cast("int") % CLASSES


def describe_vocabulary(counts: DataFrame, n_texts: int, frequent_words: int = FREQUENT_WORDS) -> Vocabulary:
    """Pick the frequent words and total the others by class."""
    frequent = counts.orderBy(F.desc("n"), "word").limit(frequent_words).collect()
    n_tokens, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    totals, distinct = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in counts.groupBy(_class_of(F.col("word")).alias("kind")).agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        totals[row.kind], distinct[row.kind] = row.n, row.words
    for row in frequent:
        kind = int.from_bytes(row.word.encode()[-2:], "big") % CLASSES
        totals[kind] -= row.n
        distinct[kind] -= 1
    totals += SMOOTHING * (distinct + 1)
    return Vocabulary(
        tuple(r.word for r in frequent), tuple(r.n for r in frequent), tuple(totals.tolist()),
        n_texts, n_tokens + n_texts, n_distinct + (n_texts > 0),
    )


class _Symbols(dict):
    """Maps a lower-cased word to its symbol and, for other than frequent words, its hash."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.first_class = len(vocabulary.words) + 1
        self.frequent = {w.encode(): np.array((i, 0), dtype=_RECORD).tobytes() for i, w in enumerate(vocabulary.words)}

    def __missing__(self, word: bytes) -> bytes:
        record = self.frequent.get(word)
        if record is None:
            symbol = self.first_class + int.from_bytes(word[-2:], "big") % CLASSES
            record = symbol.to_bytes(4, "little") + xxh64_intdigest(word, HASH_SEED).to_bytes(8, "little")
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = record
        return record


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(parts)))


def symbol_texts(text: Column, vocabulary: Vocabulary) -> Column:
    """``symbols`` of each text, its end included, and ``rare``: the hashes of its other words."""

    @F.arrow_udf("symbols array<int>, rare array<bigint>")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _Symbols(vocabulary)
        end = np.array([len(vocabulary.words)], dtype=np.int32)
        for batch in batches:
            symbols, rare = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
            for raw in batch.cast(pa.binary()).to_pylist():
                records = np.frombuffer(b"".join(map(known.__getitem__, (raw or b"").lower().split())), dtype=_RECORD)
                symbols.append(np.append(records["symbol"], end))
                rare.append(records["word"][records["symbol"] > end[0]])
            yield pa.StructArray.from_arrays([_lists(symbols[1:] or symbols), _lists(rare[1:] or rare)], ["symbols", "rare"]) if len(batch) else pa.array([], pa.struct({"symbols": pa.list_(pa.int32()), "rare": pa.list_(pa.int64())}))

    return of_batches(text)


def first_guess(vocabulary: Vocabulary, states: int = STATES) -> Chain:
    """States that stay put and differ slightly in the words that they prefer."""
    tilt = np.random.default_rng(0).uniform(0.5, 1.5, (vocabulary.n_symbols, states))
    emits = (vocabulary.weights[:, None] + SMOOTHING) * tilt
    moves = np.full((states, states), 0.1 / max(1, states - 1))
    np.fill_diagonal(moves, 0.9 if states > 1 else 1.0)
    return Chain(np.full(states, 1 / states), moves, emits / emits.sum(axis=0))


def _running(lengths: np.ndarray) -> np.ndarray:
    """How many sequences, longest first, are still running at each step."""
    return np.searchsorted(-lengths, -np.arange(lengths[0]), side="left") if len(lengths) else np.zeros(0, int)


def log_likelihood(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, chain: Chain) -> np.ndarray:
    """The natural log-probability of each sequence of symbols, by scaled forward recursion."""
    order = np.argsort(-lengths, kind="stable")
    starts, total = starts[order], np.zeros(len(order))
    forward = chain.start[None, :]
    for step, n in enumerate(_running(lengths[order])):
        forward = (forward[:n] @ chain.moves if step else forward) * chain.emits[flat[starts[:n] + step]]
        scale = forward.sum(axis=1)
        total[:n] += np.log(scale)
        forward = forward / scale[:, None]
    out = np.empty_like(total)
    out[order] = total
    return out


def expected_counts(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray, chain: Chain) -> Chain:
    """How often each state is expected to start, move and emit, over all sequences."""
    order = np.argsort(-lengths, kind="stable")
    starts, running = starts[order], _running(lengths[order])
    # The first symbols of all sequences, then the second ones, and so on: each step is one slice.
    edges, step = np.append(0, np.cumsum(running)), np.repeat(np.arange(len(running)), running)
    symbols = flat[starts[np.arange(edges[-1]) - edges[step]] + step]
    emits, ones = chain.emits[symbols], np.ones((len(chain.start), 1))
    forward, scale = np.empty_like(emits), np.empty((len(emits), 1))
    before = chain.start
    for low, high, after in zip(edges, edges[1:], [*running[1:], 0]):
        now = before * emits[low:high]
        np.matmul(now, ones, out=scale[low:high])
        np.divide(now, scale[low:high], out=forward[low:high])
        before = forward[low : low + after] @ chain.moves
    emits /= scale
    moves, backward = np.zeros_like(chain.moves), np.ones_like(emits)
    for at in range(len(running) - 1, 0, -1):
        low, high, previous = edges[at], edges[at + 1], edges[at - 1]
        later = emits[low:high] * backward[low:high]
        moves += forward[previous : previous + high - low].T @ later
        np.matmul(later, chain.moves.T, out=backward[previous : previous + high - low])
    forward *= backward
    emitted = np.stack([np.bincount(symbols, weights=held, minlength=len(chain.emits)) for held in forward.T], axis=1)
    return Chain(forward[: len(starts)].sum(axis=0), moves * chain.moves, emitted)


def _partition_counts(encoded: DataFrame, chain: Chain) -> DataFrame:
    """Expected counts of each partition: rows of ``kind``, ``at`` and one weight for each state."""
    states = len(chain.start)

    def of_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Chain(np.zeros(states), np.zeros((states, states)), np.zeros_like(chain.emits))
        for batch in batches:
            lists = batch["symbols"]
            flat, bounds = lists.values.to_numpy(), lists.offsets.to_numpy().astype(np.int64)
            cuts = np.unique(np.concatenate([bounds, *(np.arange(a, b, SEQUENCE_TOKENS) for a, b in zip(bounds, bounds[1:]))]))
            for low in range(0, len(cuts) - 1, GROUP_TOKENS // SEQUENCE_TOKENS):
                part = cuts[low : low + GROUP_TOKENS // SEQUENCE_TOKENS + 1]
                seen = expected_counts(flat[part[0] : part[-1]], part[:-1] - part[0], np.diff(part), chain)
                total = Chain(total.start + seen.start, total.moves + seen.moves, total.emits + seen.emits)
        used = np.flatnonzero(total.emits.any(axis=1))
        weights = np.concatenate([total.start[None, :], total.moves, total.emits[used]])
        kinds = np.repeat([0, 1, 2], [1, states, len(used)])
        at = np.concatenate([[0], np.arange(states), used])
        yield pa.RecordBatch.from_arrays(
            [pa.array(kinds, pa.int32()), pa.array(at, pa.int32()), *(pa.array(weights[:, k]) for k in range(states))],
            ["kind", "at", *(f"w{k}" for k in range(states))],
        )

    return encoded.select("symbols").mapInArrow(of_partition, "kind int, at int, " + ", ".join(f"w{k} double" for k in range(states)))


def baum_welch(encoded: DataFrame, vocabulary: Vocabulary, states: int = STATES, rounds: int = ROUNDS) -> Chain:
    """Train on the ``symbols`` of ``encoded``; an empty table leaves the first guess."""
    chain = first_guess(vocabulary, states)
    names = [f"w{k}" for k in range(states)]
    for _ in range(rounds):
        summed = _partition_counts(encoded, chain).groupBy("kind", "at").agg(*(F.sum(n).alias(n) for n in names)).toPandas()
        if not summed.shape[0]:
            break
        new = Chain(np.full(states, SMOOTHING), np.full((states, states), SMOOTHING), np.zeros_like(chain.emits))
        new.emits[:] = SMOOTHING * (vocabulary.weights / vocabulary.weights.sum())[:, None] + 1e-6
        for kind, target in enumerate((new.start[None, :], new.moves, new.emits)):
            rows = summed[summed["kind"] == kind]
            target[rows["at"].to_numpy()] += rows[names].to_numpy()
        chain = Chain(new.start / new.start.sum(), new.moves / new.moves.sum(axis=1, keepdims=True), new.emits / new.emits.sum(axis=0))
    return chain


def _known_parts(symbols: Column, vocabulary: Vocabulary, chain: Chain) -> Column:
    """What a text's symbols alone tell: natural log-probability and the sums over its frequent words."""
    n_frequent = len(vocabulary.words) + 1

    @F.arrow_udf("model double, counted double, shares double, n_rare int, n_tokens int")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        logs = np.log10(vocabulary.weights + SMOOTHING)
        logs[n_frequent:] = 0
        shares = np.zeros_like(logs)
        shares[n_frequent:] = np.log10(vocabulary.class_totals)
        for lists in batches:
            flat, bounds = lists.values.to_numpy(), lists.offsets.to_numpy().astype(np.int64)
            flat, bounds = flat[bounds[0] : bounds[-1]], bounds - bounds[0]
            likely = log_likelihood(flat, bounds[:-1], np.diff(bounds), chain)
            add = lambda values: np.add.reduceat(values, bounds[:-1]) if len(lists) else np.zeros(0)
            columns = [likely, add(logs[flat]), add(shares[flat])]
            counts = [add((flat >= n_frequent).astype(np.int32)), np.diff(bounds)]
            yield pa.StructArray.from_arrays(
                [*map(pa.array, columns), *(pa.array(c, pa.int32()) for c in counts)],
                ["model", "counted", "shares", "n_rare", "n_tokens"],
            )

    return of_batches(symbols)


def score_texts(docs: DataFrame, training: Column, states: int = STATES, rounds: int = ROUNDS, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Score every row of ``docs`` (``doc_id``, ``text``), learning from those where ``training`` is true.

    Returns ``doc_id``, ``n_tokens`` and ``n_known`` (tokens seen in training), both with
    the end token, ``train_tokens``, ``base_score`` and ``score``. The base score is the
    log10 probability of the tokens one by one with additive smoothing, the score that of
    the hidden Markov model. A null text counts as empty and consists of its end. Other
    columns are ignored. Without training texts every token is unknown.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(training, F.lit(False)).alias("training"))
    counts = materialise(word_counts(texts.filter("training")), "word-counts")
    vocabulary = describe_vocabulary(counts, texts.filter("training").count(), frequent_words)
    encoded = materialise(
        texts.select("doc_id", "training", symbol_texts(F.col("text"), vocabulary).alias("found"))
        .select("doc_id", "training", "found.*")
        .withColumn("row", F.monotonically_increasing_id()),
        "symbol-texts",
    )
    chain = baum_welch(encoded.filter("training"), vocabulary, states, rounds)
    rare = (
        encoded.select("row", F.explode("rare").alias("word"))
        .join(counts.select(F.xxhash64("word").alias("word"), F.log10(F.col("n") + SMOOTHING).alias("log_n")), "word")
        .groupBy("row")
        .agg(F.sum("log_n").alias("log_n"), F.count("*").alias("n_found"))
    )
    parts = encoded.select("row", "doc_id", _known_parts(F.col("symbols"), vocabulary, chain).alias("own")).select("row", "doc_id", "own.*")
    n_found = F.coalesce("n_found", F.lit(0))
    rare_logs = F.coalesce("log_n", F.lit(0.0)) + (F.col("n_rare") - n_found) * float(np.log10(SMOOTHING))
    all_tokens = float(np.log10(vocabulary.n_tokens + SMOOTHING * (vocabulary.n_distinct + 1)))
    end_known = int(vocabulary.n_texts > 0)
    return parts.join(rare, "row", "left").select(
        "doc_id",
        F.col("n_tokens").cast("long").alias("n_tokens"),
        (F.col("n_tokens") - F.col("n_rare") + n_found - (1 - end_known)).cast("long").alias("n_known"),
        F.lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        (F.col("counted") + rare_logs - F.col("n_tokens") * all_tokens).alias("base_score"),
        (F.col("model") / float(np.log(10)) + rare_logs - F.col("shares")).alias("score"),
    )
