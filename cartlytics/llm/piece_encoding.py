"""Encode text with the pieces of a SentencePiece model, and decode it exactly.

A text is cut into the pieces whose scores have the greatest sum. An Aho-Corasick
automaton over all pieces reads the text once; at each position it reports every
piece that ends there, and each report relaxes the best score of that position.

Spaces are written as U+2581 and one is put in front of the text. A character that no
piece holds is written as its UTF-8 bytes, and so is U+2581 itself, so decoding gives
back every text character for character. No piece reaches across the start of a word,
so the best path of a text is the best paths of its words, which are kept for reuse.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Words whose pieces a worker remembers before it starts afresh.
REMEMBERED_WORDS = 300_000
#: How much worse than the rarest piece a character without a piece is.
UNKNOWN_PENALTY = 10.0
#: Rank offset of the Zipf-Mandelbrot law that turns merge ranks into log-probabilities.
ZIPF_OFFSET = 2.7


@dataclass(frozen=True)
class PieceModel:
    """Pieces with log-probabilities; small enough to travel with every task."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    ids: tuple[int, ...]
    byte_ids: tuple[int, ...]
    size: int
    unknown_id: int = 0


def load_pieces(model_file: str) -> PieceModel:
    """Read a model file on the driver.

    Merge-based models store ranks in place of log-probabilities; their pieces get the
    log-probability that Zipf's law gives to their rank.
    """
    model = SentencePieceProcessor(model_file=model_file)
    special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)
    ids = [i for i in range(model.get_piece_size()) if not special(i)]
    pieces = [model.id_to_piece(i) for i in ids]
    if any(SPACE in p.lstrip(SPACE) or ("\n" in p and len(p) > 1) for p in pieces):
        raise ValueError("a piece reaches across words or lines")
    scores = [model.get_score(i) for i in ids]
    if all(s == int(s) for s in scores):
        spread = math.log(math.log(len(ids) + 1) + 1)
        scores = [-math.log(rank + ZIPF_OFFSET) - spread for rank in range(len(ids))]
    byte_ids = [i for i in range(model.get_piece_size()) if model.is_byte(i)]
    return PieceModel(tuple(pieces), tuple(scores), tuple(ids), tuple(byte_ids), model.get_piece_size(), max(0, model.unk_id()))


class _Encoder(dict):
    """Maps a word to its piece ids as 32-bit integers.

    A key starts with a newline or stands for the word with a space before it.
    """

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.automaton = ahocorasick.Automaton()
        for piece, score, number in zip(model.pieces, model.scores, model.ids):
            self.automaton.add_word(piece, (len(piece), score, number))
        self.automaton.make_automaton()
        self.singles = {p for p in model.pieces if len(p) == 1}
        self.unknown_score = min(model.scores) - UNKNOWN_PENALTY

    def __missing__(self, word: str) -> bytes:
        ids = np.array(self.best_path(word if word[:1] == "\n" else SPACE + word), dtype=np.int32).tobytes()
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def character(self, char: str) -> list[int]:
        """The byte pieces of a character, or the unknown piece if the model has no bytes."""
        known = self.model.byte_ids
        return [known[b] for b in char.encode()] if len(known) == 256 else [self.model.unknown_id]

    def best_path(self, chunk: str) -> list[int]:
        """The pieces of the chunk whose scores have the greatest sum."""
        best = [0.0] + [-math.inf] * len(chunk)
        last: list[tuple[int, float, int] | None] = [None] * (len(chunk) + 1)
        unknown = [i for i, char in enumerate(chunk) if char not in self.singles] if not self.singles.issuperset(chunk) else []
        passed = 0
        for final, piece in chain(self.automaton.iter(chunk), ((len(chunk), None),)):
            while passed < len(unknown) and unknown[passed] <= final:
                at, passed = unknown[passed], passed + 1
                best[at + 1] = best[at] + self.unknown_score
            if piece is None:
                break
            score = best[final + 1 - piece[0]] + piece[1]
            if score > best[final + 1]:
                best[final + 1], last[final + 1] = score, piece
        path: list[int] = []
        end = len(chunk)
        while end:
            piece = last[end]
            if piece is None:
                path.extend(reversed(self.character(chunk[end - 1])))
                end -= 1
            else:
                path.append(piece[2])
                end -= piece[0]
        return path[::-1]

    def encode(self, text: str) -> bytes:
        if not text:
            return b""
        if SPACE in text:
            first, *rest = text.split(SPACE)
            literal = np.array(self.character(SPACE), dtype=np.int32).tobytes()
            return self.encode_after(SPACE + first.replace(" ", SPACE)) + b"".join(
                literal + self.encode_after(part.replace(" ", SPACE)) for part in rest
            )
        if "  " in text:
            return self.encode_after(SPACE + text.replace(" ", SPACE))
        return b"".join(map(self.__getitem__, text.replace("\n", " \n").split(" ")))

    def encode_after(self, marked: str) -> bytes:
        """Encode text whose spaces are marked already."""
        chunks = re.findall(f"{SPACE}+[^{SPACE}\n]*|\n[^{SPACE}\n]*|[^{SPACE}\n]+", marked)
        keep = lambda chunk: self[chunk[1:]] if chunk[0] == SPACE and chunk[1:2] != "\n" else self[chunk] if chunk[0] == "\n" else None
        return b"".join(
            np.array(self.best_path(c), dtype=np.int32).tobytes() if (ids := keep(c)) is None else ids for c in chunks
        )


@cache
def _encoder(model: PieceModel) -> _Encoder:
    return _Encoder(model)


@dataclass(frozen=True)
class _Spelling:
    """The bytes that each piece id stands for."""

    table: list[bytes] = field(default_factory=list)

    def decode(self, ids: np.ndarray) -> str:
        raw = b"".join(map(self.table.__getitem__, ids.tolist()))
        return raw.decode("utf-8", errors="replace").removeprefix(" ")


@cache
def _spelling(model: PieceModel) -> _Spelling:
    table = [b""] * model.size
    for piece, number in zip(model.pieces, model.ids):
        table[number] = piece.replace(SPACE, " ").encode()
    for value, number in enumerate(model.byte_ids):
        table[number] = bytes([value])
    return _Spelling(table)


def encode_text(text: str, model: PieceModel) -> list[int]:
    """The piece ids of one text."""
    return np.frombuffer(_encoder(model).encode(text), dtype=np.int32).tolist()


def decode_ids(ids: list[int], model: PieceModel) -> str:
    """The text of a list of piece ids."""
    return _spelling(model).decode(np.array(ids, dtype=np.int64))


def encode(text: Column, model: PieceModel) -> Column:
    """Piece ids of each text, as an array of int; null stays null and an empty text has none."""

    @F.arrow_udf("array<int>")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(model)
        for batch in batches:
            parts = [encoder.encode(t.as_py() or "") for t in batch]
            offsets = np.cumsum([0, *map(len, parts)]) // 4
            values = pa.array(np.frombuffer(b"".join(parts), dtype=np.int32))
            yield pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), values, mask=batch.is_null())

    return of_batches(text)


def decode(ids: Column, model: PieceModel) -> Column:
    """The text of each array of piece ids; null stays null."""

    @F.arrow_udf("string")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spelling = _spelling(model)
        for batch in batches:
            values, starts = batch.values.to_numpy(zero_copy_only=False), batch.offsets.to_numpy()
            known = batch.is_valid().to_pylist()
            yield pa.array(
                [spelling.decode(values[a:b]) if ok else None for a, b, ok in zip(starts, starts[1:], known)], pa.string()
            )

    return of_batches(ids)


def encode_and_verify(text: Column, model: PieceModel) -> Column:
    """``token_ids`` of each text and whether they are ``restored`` to it, in one pass over the texts."""

    @F.arrow_udf("token_ids array<int>, restored boolean")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder, spelling = _encoder(model), _spelling(model)
        for batch in batches:
            parts, same = [], []
            for item in batch:
                given = item.as_py() or ""
                parts.append(encoder.encode(given))
                same.append(spelling.decode(np.frombuffer(parts[-1], dtype=np.int32)) == given)
            offsets = (np.cumsum([0, *map(len, parts)]) // 4).astype(np.int32)
            values = pa.array(np.frombuffer(b"".join(parts), dtype=np.int32))
            ids = pa.ListArray.from_arrays(pa.array(offsets), values, mask=batch.is_null())
            yield pa.StructArray.from_arrays([ids, pa.array(same, pa.bool_())], ["token_ids", "restored"])

    return of_batches(text)
