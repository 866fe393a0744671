"""Identify languages by cross-parsing.

For each language a suffix automaton holds labelled running text. A document is parsed from
left to right into the longest phrases that occur in that text, across words. A language
whose text gives long phrases describes the document well; the one that needs the fewest
phrases wins. All languages parse the same letters, so the counts compare as they are.
Many documents are parsed side by side, one character of each at a time.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate, chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
#: Characters of labelled text that each language's automaton holds, and at most from one document.
TEXT_PER_LANGUAGE = 100_000
TEXT_PER_DOCUMENT = 2_000
#: About how many labelled documents of each language are looked at for them.
SAMPLE_TEXTS = 1_000
#: Characters of text that are parsed side by side, and the fewest texts for which that pays.
CHARS_AT_ONCE = 4_000_000
TEXTS_AT_ONCE = 32
#: Most entries of an automaton's table of steps (4 bytes each). Texts with more letters keep steps in dictionaries.
MAX_TABLE = 1 << 24
_WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class LanguageModel:
    """Languages in alphabetical order, each with its text: lower-cased words with single spaces."""

    languages: tuple[str, ...]
    texts: tuple[str, ...]


class SuffixAutomaton:
    """Recognises every substring of a text."""

    def __init__(self, text: str) -> None:
        self.steps: list[dict[str, int]] = [{}]
        link, length, last = [-1], [0], 0
        for char in text:
            state = len(self.steps)
            self.steps.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and char not in self.steps[at]:
                self.steps[at][char] = state
                at = link[at]
            if at >= 0:
                target = self.steps[at][char]
                if length[target] != length[at] + 1:
                    copy = len(self.steps)
                    self.steps.append(dict(self.steps[target]))
                    length.append(length[at] + 1)
                    link.append(link[target])
                    while at >= 0 and self.steps[at].get(char) == target:
                        self.steps[at][char] = copy
                        at = link[at]
                    link[target] = copy
                    target = copy
                link[state] = target
            last = state
        self._fill_table(sorted(set(text)))
        if self.table is None:
            # Steps lead straight to the next state's own steps, so that reading takes one look-up a character.
            self.follow: list[dict[str, dict]] = [{} for _ in self.steps]
            for follow, steps in zip(self.follow, self.steps):
                follow.update((char, self.follow[state]) for char, state in steps.items())
        del self.steps

    def _fill_table(self, chars: list[str]) -> None:
        """Every step as a number: where the next state's row begins, doubled, plus 1 if a phrase begins."""
        n_states, self.width = len(self.steps), len(chars) + 1
        self.table = None
        if (n_states + 1) * self.width > MAX_TABLE:
            return
        self.codes = np.zeros(sys.maxunicode + 1, np.uint16)  # 0: not in the text
        self.codes[[ord(char) for char in chars]] = np.arange(1, self.width)
        taken = np.frombuffer("".join(chain.from_iterable(self.steps)).encode("utf-32-le"), np.uint32)
        states = np.repeat(np.arange(n_states), [len(steps) for steps in self.steps])
        to = np.fromiter(chain.from_iterable(steps.values() for steps in self.steps), np.int32, len(taken))
        anew = np.full(self.width, n_states, np.int32)
        anew[self.codes[[ord(char) for char in self.steps[0]]]] = list(self.steps[0].values())
        table = np.tile(anew * self.width * 2 + 1, (n_states + 1, 1))
        table[states, self.codes[taken]] = to * self.width * 2
        self.table = table.ravel()

    def _codes_of(self, text: str) -> np.ndarray:
        return self.codes[np.frombuffer(text.encode("utf-32-le"), np.uint32)]

    def phrases(self, text: str, at: int | None = None) -> int:
        """How many longest matches begin in ``text``; an unknown character is a phrase of its own.

        ``at`` is the table's row to go on from, the last one, of a new phrase, by default.
        """
        n = 0
        if self.table is not None:
            table = memoryview(self.table)
            at = len(table) - self.width if at is None else at
            for code in self._codes_of(text).tolist():
                step = table[at + code]
                n += step & 1
                at = step >> 1
            return n
        start, nowhere = self.follow[0], {}
        place = nowhere
        for char in text:
            place = place.get(char)
            if place is None:
                n += 1
                place = start.get(char, nowhere)
        return n

    def phrases_of_all(self, texts: list[str]) -> np.ndarray:
        """:meth:`phrases` of each of ``texts``, which come longest first.

        They are read side by side for as long as enough of them go on, then one by one.
        """
        lengths = np.array([len(text) for text in texts])
        n = np.zeros(len(texts), np.int64)
        if self.table is None or len(texts) < TEXTS_AT_ONCE:
            return n + [self.phrases(text) for text in texts]
        codes = self._codes_of("".join(texts))
        place = np.cumsum(lengths) - lengths
        at = np.full(len(texts), len(self.table) - self.width, np.int32)
        together = int(lengths[TEXTS_AT_ONCE - 1])
        for going in np.searchsorted(-lengths, -np.arange(together)).tolist():
            step = self.table[at[:going] + codes[place[:going]]]
            n[:going] += step & 1
            at[:going] = step >> 1
            place[:going] += 1
        for i in range(TEXTS_AT_ONCE - 1):
            n[i] += self.phrases(texts[i][together:], int(at[i]))
        return n


def count_phrases(automata: list[SuffixAutomaton], texts: list[str]) -> np.ndarray:
    """The phrases of each text, a row, by each automaton, a column."""
    counts = np.zeros((len(texts), len(automata)), np.int64)
    by_length = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    ends = accumulate(len(texts[i]) for i in by_length)
    for _, group in groupby(zip(by_length, ends), key=lambda pair: pair[1] // CHARS_AT_ONCE):
        rows = [i for i, _ in group]
        for column, automaton in enumerate(automata):
            counts[rows, column] = automaton.phrases_of_all([texts[i] for i in rows])
    return counts


def spelled(text: str | None) -> str:
    """The words of a text in lower case, with a space around each."""
    return f" {' '.join(_WORD.findall((text or '').lower()))} "


@lru_cache(maxsize=1)  # an earlier model's automata make room
def _automata(model: LanguageModel) -> list[SuffixAutomaton]:
    return [SuffixAutomaton(text) for text in model.texts]


def train(docs: DataFrame, sample_texts: int = SAMPLE_TEXTS, text_per_language: int = TEXT_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``docs`` with ``doc_id``, ``text`` and ``lang``; rows without a language are left out.

    Of about ``sample_texts`` documents of each language, taken by a hash of their id, as
    many are kept as ``text_per_language`` characters hold. Long ones give their beginning.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    mark = F.xxhash64("doc_id")
    share = F.shiftrightunsigned(mark, 1) / float(1 << 63)
    sample = (
        labelled.join(F.broadcast(sizes), "lang")
        .filter(share * F.col("n") < sample_texts)
        .select("lang", mark.alias("mark"), F.substring("text", 1, TEXT_PER_DOCUMENT).alias("text"))
    )
    in_turn = Window.partitionBy("lang").orderBy("mark", "text")
    kept = sample.withColumn("total", F.sum(F.length("text")).over(in_turn.rowsBetween(Window.unboundedPreceding, 0)))
    rows = kept.filter(F.col("total") <= text_per_language).orderBy("lang", "mark", "text").collect()
    languages = sorted({r.lang for r in rows})
    return LanguageModel(tuple(languages), tuple(spelled(" ".join(r.text for r in rows if r.lang == lang)) for lang in languages))


def identify(text: Column, model: LanguageModel) -> Column:
    """The language of each text and how clearly it wins, as a struct (``lang``, ``score``).

    The score is the share of phrases saved against the second language, 0 for a tie,
    which goes to the first in alphabetical order. A null text and one without a
    letter is ``und`` with score 0, and so is every text if the model knows no language.
    """

    @F.arrow_udf("lang string, score double")
    def of_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automata = _automata(model)
        for batch in batches:
            given = [item.as_py() or "" for item in batch]
            texts = [spelled(text) if any(map(str.isalpha, text)) else "" for text in given]
            langs, scores = [], []
            for text, phrases in zip(texts, count_phrases(automata, texts).tolist()):
                if not text or not phrases:
                    langs.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                langs.append(model.languages[phrases.index(min(phrases))])
                best, second = (sorted(phrases) + [0])[:2] if len(phrases) > 1 else (0, 1)
                scores.append(1 - best / second)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return of_batches(text)
