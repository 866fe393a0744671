"""The text operators on small invented rows, nulls, repeats and ties among them."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlytics.llm import (
    benchmark_overlap,
    exact_copies,
    hidden_markov,
    language_id,
    line_templates,
    personal_data,
    piece_encoding,
    simhash,
    toxicity,
    url_rules,
)
from cartlytics.llm.common import apply_verdicts
from cartlytics.llm.components import _smallest_neighbour, connected_components

DOCS = "doc_id bigint, text string, name string, row int"


def docs_of(spark, *texts):
    """Documents 0, 1, ... with columns that could clash with an operator's own."""
    return spark.createDataFrame([(i, t, "n", 7) for i, t in enumerate(texts)], DOCS)


def test_exact_copies(spark):
    long = "word " * 3000
    docs = docs_of(spark, "a  b", "a\tb", None, "", long, long + " ", long + "x", "a b").union(
        spark.createDataFrame([(0, "a  b", "n", 7), (None, "a b", "n", 7)], DOCS)
    )
    rows = exact_copies.exact_copies(docs, block_chars=1000).collect()
    assert len(rows) == 10
    by_id = {r.doc_id: r for r in rows if r.doc_id}
    assert [by_id[i].keep_id for i in range(1, 8)] == [0, 2, 2, 4, 4, 6, 0]
    assert {r.group_size for r in rows if r.keep_id == 0} == {5}
    assert sum(r.kept for r in rows) == 4
    kept = exact_copies.drop_exact_copies(docs).collect()
    assert sorted(r.doc_id for r in kept) == [0, 2, 4, 6] and kept[0].name == "n"
    assert exact_copies.exact_copies(docs.limit(0)).count() == 0


def test_verdicts_keep_a_key_that_any_row_keeps(spark):
    rows = spark.createDataFrame([(k, i) for i, k in enumerate([1, 1, 2, 3, 4, None])], "key long, other int")
    verdicts = spark.createDataFrame([(1, True), (1, False), (2, False), (3, True), (None, True)], "key long, kept boolean")
    clear, joined = apply_verdicts(rows, "key", verdicts)
    assert sorted(r.other for r in clear.collect()) == [3, 4, 5]
    assert sorted(r.other for r in joined.collect()) == [0, 1]


def test_unclear_verdicts_are_not_broadcast(spark):
    verdicts = spark.createDataFrame([(1, True), (1, False), (2, False)], "key long, kept boolean")
    _, joined = apply_verdicts(spark.createDataFrame([(1,), (2,), (3,)], "key long"), "key", verdicts)
    assert "SortMergeJoin" in _joins(joined)


def test_url_rules(spark):
    rules = spark.createDataFrame(
        [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/es/ok", "allow")],
        "host string, path string, verdict string",
    )
    urls = {
        "http://A.Example.ORG/es/1?q": ("block", "example.org/es/"),
        "http://example.org/es/ok/2": ("allow", "example.org/es/ok"),
        "http://badexample.org/es/1": ("allow", "org/"),
        "http://example.com/es/1": ("allow", None),
        "http://example.org": ("allow", None),
        "no url": ("allow", None),
        None: ("allow", None),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id int, url string, host string")
    rows = url_rules.judge_urls(pages.union(pages), rules).collect()
    assert len(rows) == 2 * len(urls)
    assert all((r.verdict, r.rule) == urls[r.url] for r in rows)


def test_personal_data_spans(spark):
    # Invented addresses and a test card number.
    text = "é mail jo@x.org, from 10.0.0.1 or 999.1.1.1; 4111 1111 1111 1111 and 4111 1111 1111 1112, +1 (736) 555-2678"
    row = personal_data.sanitise(docs_of(spark, text, None)).orderBy("doc_id").collect()
    assert [(s.kind, text[s.start : s.end]) for s in row[0].base_spans] == [
        ("email", "jo@x.org"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (736) 555-2678"),
    ]
    assert "jo@x.org" not in row[0].sanitised and "[EMAIL]" in row[0].sanitised
    assert row[1].spans == [] and row[1].sanitised == ""


def test_words_that_reveal_an_entity_are_masked(spark):
    # Invented people: the name stands only beside its address, in different contexts.
    other = [f"nothing of note happened on day {'abcdefghij'[i % 10] * 3}" for i in range(40)]
    texts = ["ask Zelda at z@x.org today", "letters for Zelda go to z@x.org please", *other]
    rows = personal_data.sanitise(docs_of(spark, *texts)).orderBy("doc_id").collect()
    assert all("Zelda" not in r.sanitised for r in rows[:2])
    assert all(r.sanitised == t for r, t in zip(rows[2:], other))


def test_revealing_words_are_masked_wherever_they_stand(spark):
    # Invented people: the name stands far from its address, and once without it.
    filler = "nothing of note happened on this day " * 5
    texts = [f"Zelda wrote. {filler} mail z@x.org", f"{filler} send it to z@x.org {filler} says Zelda", f"{filler} but Zelda slept"]
    rows = personal_data.sanitise(docs_of(spark, *texts, *[filler] * 40)).orderBy("doc_id").collect()
    assert all("Zelda" not in r.sanitised for r in rows[:3])
    assert all(r.sanitised == filler for r in rows[3:])


def test_simhash_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 62, 40)
    marks = {int(b) ^ (1 << int(i)) ^ (1 << int(j)) for b in base for i, j in rng.integers(0, 62, (4, 2))}
    df = spark.createDataFrame([(m,) for m in marks], "mark bigint")
    found = {(r.a, r.b) for r in simhash.close_pairs(df, 2).collect()}
    assert found == {(a, b) for a, b in itertools.combinations(sorted(marks), 2) if (a ^ b).bit_count() <= 2}


def test_near_duplicates(spark):
    docs = docs_of(spark, "one two", "ONE\ttwo", None, "", "three four five six")
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert [rows[i].component_id for i in range(5)] == [0, 0, 2, 2, 4]
    assert rows[2].mark == 0
    assert sorted(r.doc_id for r in simhash.drop_near_duplicates(docs).collect()) == [0, 2, 4]


def _joins(found) -> set[str]:
    """The kinds of joins that ran for ``found``."""
    found.collect()
    return set(re.findall(r"\w+Join(?= )", found._jdf.queryExecution().executedPlan().toString()))


def test_near_duplicates_collect_no_table_to_broadcast_it(spark):
    docs = spark.createDataFrame([(i, f"{i} short text about number {i % 7}") for i in range(40)], "doc_id long, text string")
    assert _joins(simhash.near_duplicates(docs)) == {"SortMergeJoin"}
    links = spark.createDataFrame([(i, i + 1) for i in range(20)], "a long, b long")
    assert _joins(_smallest_neighbour(links, upward=True)) == {"SortMergeJoin"}


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a bigint, b bigint")
    rows = {r.node: r.component for r in connected_components(links).collect()}
    assert rows == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_benchmark_overlap_finds_reordered_passages(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    turned = "zeta eta theta iota kappa -- Alpha, beta gamma delta epsilon!"
    half = "alpha beta gamma delta epsilon and then other words"
    bench = spark.createDataFrame([(5, item), (6, None), (7, "too short")], "item_id bigint, text string")
    docs = docs_of(spark, f"x {item} y", turned, half, None, "")
    rows = benchmark_overlap.benchmark_overlaps(docs, bench).orderBy("doc_id").collect()
    assert [(r.doc_id, r.item_id, r.coverage, r.n_tiles) for r in rows] == [(0, 5, 1.0, 1), (1, 5, 1.0, 2)]
    assert sorted(r.doc_id for r in benchmark_overlap.drop_contaminated(docs, bench).collect()) == [2, 3, 4]


def test_tiles_never_overlap():
    # The same word fourteen times in the document and seven times in the item: every shift is a common run.
    shifts = [(max(0, d), max(0, -d), min(14 - max(0, d), 7 - max(0, -d))) for d in range(-2, 10)]
    tiles = benchmark_overlap.tile(shifts)
    assert sum(n for _, _, n in tiles) <= 7 and tiles[0][2] == 7


def naive_coverage(document, item, run=5):
    """Greedy string tiling by full search."""
    free_d, free_i, covered = [True] * len(document), [True] * len(item), 0
    while True:
        best = (0, 0, 0)
        for i in range(len(document)):
            for j in range(len(item)):
                n = 0
                while i + n < len(document) and j + n < len(item) and free_d[i + n] and free_i[j + n] and document[i + n] == item[j + n]:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < run:
            return covered / len(item)
        free_d[i : i + n], free_i[j : j + n] = [False] * n, [False] * n
        covered += n


def test_benchmark_overlap_equals_a_full_search(spark):
    # Texts of two invented words, so that nearly everything matches somewhere.
    chance = random.Random(8)
    text = lambda n: [chance.choice(["ab", "c"]) for _ in range(n)]
    documents, items = [text(chance.randrange(40)) for _ in range(40)], [text(chance.randrange(5, 25)) for _ in range(10)]
    expected = {(d, i): naive_coverage(x, y) for d, x in enumerate(documents) for i, y in enumerate(items)}
    bench = spark.createDataFrame([(i, " ".join(y)) for i, y in enumerate(items)], "item_id bigint, text string")
    docs = docs_of(spark, *(" ".join(x) for x in documents))
    found = {(r.doc_id, r.item_id): r.coverage for r in benchmark_overlap.benchmark_overlaps(docs.union(docs), bench).collect()}
    assert found == {pair: share for pair, share in expected.items() if share >= 0.8}


def test_benchmark_items_that_are_short_or_unspaced(spark):
    chinese = "今天天气很好，我们去公园散步。"
    bench = spark.createDataFrame([(1, chinese), (2, "Name the four seasons"), (3, "too short")], "item_id bigint, text string")
    docs = docs_of(spark, f"他说：{chinese}然后回家", "please name the FOUR seasons now", "name the four cold seasons", "今天我们去别的地方", "too short")
    found = benchmark_overlap.benchmark_overlaps(docs, bench).collect()
    assert {(r.doc_id, r.item_id, r.coverage) for r in found} == {(0, 1, 1.0), (1, 2, 1.0)}


def test_benchmark_overlap_with_a_text_of_one_word_repeated(spark):
    bench = spark.createDataFrame([(1, "ha " * 50)], "item_id bigint, text string")
    found = benchmark_overlap.benchmark_overlaps(docs_of(spark, "ha " * 20_000), bench).collect()
    assert [(r.coverage, r.n_tiles) for r in found] == [(1.0, 1)]


def test_text_operators_on_empty_tables(spark):
    none = docs_of(spark, "x").limit(0)
    items = spark.createDataFrame([], "item_id bigint, text string")
    assert benchmark_overlap.benchmark_overlaps(none, items).count() == 0
    assert personal_data.sanitise(none).count() == 0
    assert line_templates.drop_repeated_lines(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    model = language_id.train(spark.createDataFrame([], "doc_id bigint, text string, lang string"))
    assert docs_of(spark, "some text").select(language_id.identify(F.col("text"), model)["lang"]).first()[0] == "und"


@pytest.fixture(scope="module")
def pieces():
    words = ["▁", "▁▁", "▁th", "▁the", "e", "t", "h", "he", "is", "i", "s"]
    scores = tuple(-float(n) / 2 for n in range(2, 2 + len(words)))
    return piece_encoding.PieceModel(tuple(words), scores, tuple(range(256, 256 + len(words))), tuple(range(256)), 300)


def test_encoding_is_exact_and_best(spark, pieces):
    texts = ["", " ", "the  this\n\n he", "a▁b ▁", "é 中\t𐍈", "this is the " * 500]
    docs = docs_of(spark, *texts, None)
    ids = docs.withColumn("ids", piece_encoding.encode(F.col("text"), pieces))
    rows = ids.withColumn("back", piece_encoding.decode(F.col("ids"), pieces)).orderBy("doc_id").collect()
    assert [r.back for r in rows] == [*texts, None]
    score = dict(zip(pieces.pieces, pieces.scores))
    chunk = "▁thishe"
    cuts = (itertools.combinations(range(1, len(chunk)), n) for n in range(len(chunk)))
    splits = ([chunk[a:b] for a, b in zip((0, *c), (*c, len(chunk)))] for c in itertools.chain(*cuts))
    best = max(sum(score[p] for p in s) for s in splits if all(p in score for p in s))
    by_id = dict(zip(pieces.ids, pieces.scores))
    assert math.isclose(sum(by_id[i] for i in piece_encoding.encode_text("thishe", pieces)), best)


def test_toxicity_learns_from_positive_examples(spark):
    # Invented texts: "vile" marks the toxic ones; half of those have no label.
    texts = [f"some plain words {'vile' if i % 4 == 0 else 'kind'} here" for i in range(200)]
    docs = docs_of(spark, *texts, None)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(100)], "doc_id bigint, toxic int")
    model = toxicity.train(docs, labels)
    rows = docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("score")).orderBy("doc_id").collect()
    assert all((r.score >= 0.5) == (r.doc_id % 4 == 0) for r in rows[:200]) and rows[200].score < 0.5
    assert toxicity.train(docs, labels.limit(0)).words == ()


def test_language(spark):
    english, german = "the cat and the other thing", "der hund und die andere sache"
    rows = [(i, (english, german)[i % 2], ("en", "de")[i % 2]) for i in range(20)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    docs = docs_of(spark, "The other cat", "andere Hunde", None, "12 -", "")
    found = docs.select("doc_id", language_id.identify(F.col("text"), model).alias("f")).orderBy("doc_id").collect()
    assert [r.f.lang for r in found] == ["en", "de", "und", "und", "und"]
    automaton = language_id.SuffixAutomaton("abcbc")
    assert [automaton.phrases(t) for t in ("abcbc", "bcbc", "cab", "x", "")] == [1, 1, 2, 1, 0]


@pytest.mark.parametrize("max_table", [language_id.MAX_TABLE, 0])
def test_texts_parsed_side_by_side_have_the_same_phrases(monkeypatch, max_table):
    monkeypatch.setattr(language_id, "MAX_TABLE", max_table)
    monkeypatch.setattr(language_id, "CHARS_AT_ONCE", 3000)
    chance = random.Random(3)
    texts = ["".join(chance.choices("abc é中x", k=chance.choice([0, 1, 20, 90]))) for _ in range(200)] + ["ab c" * 500]
    automata = [language_id.SuffixAutomaton("".join(chance.choices(letters, k=300))) for letters in ("abc ", "bé中 ")]
    expected = [[a.phrases(text) for a in automata] for text in texts]
    assert language_id.count_phrases(automata, texts).tolist() == expected


def test_markov_likelihood_sums_over_all_paths():
    rng = np.random.default_rng(0)
    norm = lambda a, axis: a / a.sum(axis=axis, keepdims=True)
    chain = hidden_markov.Chain(norm(rng.random(2), 0), norm(rng.random((2, 2)), 1), norm(rng.random((3, 2)), 0))
    flat = np.array([0, 2, 1, 1, 0])
    found = hidden_markov.log_likelihood(flat, np.array([0, 4]), np.array([4, 1]), chain)

    def brute(seq):
        return sum(
            chain.start[p[0]] * math.prod(chain.moves[a, b] for a, b in zip(p, p[1:])) * math.prod(chain.emits[s, k] for s, k in zip(seq, p))
            for p in itertools.product(range(2), repeat=len(seq))
        )

    assert np.allclose(np.exp(found), [brute(flat[:4]), brute(flat[4:])])
    counts = hidden_markov.expected_counts(flat, np.array([0, 4]), np.array([4, 1]), chain)
    assert np.isclose(counts.emits.sum(), 5) and np.isclose(counts.moves.sum(), 3) and np.isclose(counts.start.sum(), 2)


def test_word_counts_of_many_distinct_words(spark, monkeypatch):
    monkeypatch.setattr(hidden_markov, "REMEMBERED_WORDS", 2)
    docs = docs_of(spark, "A b\x0ba", "É é c\u00a0d", None, "", "b\n a").coalesce(1)
    assert {r.word: r.n for r in hidden_markov.word_counts(docs).collect()} == {"a": 3, "b": 2, "É": 1, "é": 1, "c\u00a0d": 1}


def test_markov_scores(spark):
    docs = docs_of(spark, "A b a", "a c", None, "d")
    rows = hidden_markov.score_texts(docs, F.col("doc_id") < 3, frequent_words=1).orderBy("doc_id").collect()
    # Training tokens: a 3, b 1, c 1 and three ends.
    unit = 8 + 0.1 * (4 + 1)
    logs = [2 * math.log10(3.1 / unit) + math.log10(1.1 / unit), math.log10(3.1 / unit) + math.log10(1.1 / unit), 0, math.log10(0.1 / unit)]
    assert np.allclose([r.base_score for r in rows], [x + math.log10(3.1 / unit) for x in logs])
    assert [(r.n_tokens, r.n_known, r.train_tokens) for r in rows] == [(4, 4, 8), (3, 3, 8), (1, 1, 8), (2, 1, 8)]
    assert all(r.score < 0 for r in rows)


def test_line_templates(spark):
    texts = [f"own text {c * 3} {c * 4} here\nOrder number {n} was sent by mail\nshort" for n, c in enumerate("abcd")]
    rows = line_templates.drop_repeated_lines(docs_of(spark, *texts, None, "")).orderBy("doc_id").collect()
    assert rows[0].text == texts[0]
    assert [r.text for r in rows[1:4]] == [t.split("\n")[0] for t in texts[1:]]
    assert [r.n_dropped for r in rows] == [0, 2, 2, 2, 0, 0] and rows[4].text is None and rows[5].text == ""


def test_repeated_documents_repeat_their_lines_once(spark):
    # Invented lines; every document comes twice.
    docs = docs_of(spark, *[f"own {c}\nOrder number {n} was sent by mail" for n, c in enumerate("abc")])
    rows = line_templates.repeated_lines(docs.union(docs)).collect()
    assert sorted((r.key.id, r.line, r.template) for r in rows) == [(n, 1, "Order number <#> was sent by mail") for n in (1, 2)]


def test_fields_stay_fields_in_many_documents(spark):
    # Invented lines of one template; each value of its fields stands in about eight documents.
    names = [a + b for a in "bdfgklm" for b in ("ana", "elo", "iru", "oti", "una", "yra", "ebi")]
    texts = [f"The parcel for {names[i % 49]} went to {names[i * i % 47]} on {names[i * 5 % 43]} by ordinary mail" for i in range(400)]
    rare = [f"The parcel for {n} came back from the wrong town without any stamp" for n in ("Xa", "Xe", "Xi")]
    rows = line_templates.drop_repeated_lines(docs_of(spark, *texts, *rare)).orderBy("doc_id").collect()
    assert [r.n_dropped for r in rows] == [0] + [1] * 399 + [0, 1, 1]


def test_sentences_that_state_different_facts_stay(spark):
    facts = {"France": "Paris", "Spain": "Madrid", "Italy": "Rome", "Greece": "Athens"}
    texts = [f"The capital of {land} is the city of {city} now" for land, city in facts.items()]
    rows = line_templates.drop_repeated_lines(docs_of(spark, *texts)).collect()
    assert sorted(r.text for r in rows) == sorted(texts)


def test_long_lines_go_from_the_second_document_on(spark):
    # Invented lines: the long one and the short one each stand in two documents.
    passage = " ".join(f"word{c}{d}" for c in "abcdefg" for d in "abcdefghij")
    short = "a few words that two documents share"
    rows = line_templates.drop_repeated_lines(docs_of(spark, *[f"{passage}\n{short}"] * 2, passage + " more")).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [f"{passage}\n{short}", short, passage + " more"]


def test_lines_of_one_or_two_words_go_when_they_recur(spark):
    texts = ["Read more\n\nPage 1\nAbove", "Read more\n\nPage 2\nBelow", " Read  more\n\nPage 3\nBelow"]
    rows = line_templates.drop_repeated_lines(docs_of(spark, *texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [texts[0], "\nPage 2\nBelow", "\nPage 3\nBelow"]


def test_pipeline_stages(spark):
    import corpus_pipeline

    small = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    result = corpus_pipeline.run(spark, small)
    assert 0 < result.count() < spark.read.parquet(f"{small}/documents.parquet").count()
    assert result.filter("not restored").count() == 0


def test_personal_data_equals_a_plain_search(spark):
    # Invented addresses and numbers, put together at random.
    parts = ["a@b.c", "x.y@q-1.org.", " ", "1", "22", "4111111111111111", "+1 (736) 555-2678", "10.0.0.1", "999.1.2.3", "é", "😀", "-", ".", "@", "\n", "+", "("]
    chance = random.Random(5)
    texts = ["".join(chance.choice(parts) for _ in range(chance.randrange(50))) for _ in range(2000)]
    texts.append("a ".join(chance.choice(parts) for _ in range(3000)))
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([ -]?[0-9])+",
        "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    }

    def luhn(digits):
        doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(digits))]
        return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0

    def holds(kind, value):
        digits = re.sub("[^0-9]", "", value)
        return {
            "email": True,
            "ip": kind == "ip" and all(int(part) <= 255 for part in value.split(".")),
            "card": 13 <= len(digits) <= 19 and luhn(digits),
            "phone": 9 <= len(digits) <= 15,
        }[kind]

    spans = personal_data.entity_spans(F.col("text"))
    rows = docs_of(spark, *texts).select("text", spans.alias("spans"), personal_data._sanitised(F.col("text"), spans).alias("masked"))
    for row in rows.collect():
        expected = [(k, m.start(), m.end()) for k, p in patterns.items() for m in re.finditer(p, row.text) if holds(k, m[0])]
        assert [(s.kind, s.start, s.end) for s in row.spans] == expected
        masked, at = "", 0
        for kind, start, end in sorted(expected, key=lambda s: (s[1], s[2], s[0])):
            masked += f"{row.text[at:start]}[{kind.upper()}]" if start >= at else ""
            at = max(at, end)
        assert row.masked == masked + row.text[at:]


def test_long_texts_take_time_in_proportion(spark):
    """A million numbers, or a million characters without a piece, take seconds; once they took hours."""
    began = time.monotonic()
    numbers = spark.range(1).select(F.lit(0).alias("doc_id"), F.repeat(F.lit("12 x "), 1_000_000).alias("text"))
    assert numbers.select(F.size(personal_data.entity_spans(F.col("text")))).first()[0] == 0
    model = piece_encoding.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    text = "ሴ" * 1_000_000
    assert piece_encoding.decode_ids(piece_encoding.encode_text(text, model), model) == text
    assert time.monotonic() - began < 120


def test_toxicity_sample_of_a_very_large_corpus(spark):
    ids = spark.range(200_000).withColumnRenamed("id", "doc_id")
    share = 200_000 * 20_000 / 50_000_000_000
    assert toxicity._sample(ids, 50_000_000_000, 20_000).count() < 10 + 10 * share
    found = toxicity._sample(ids, 50_000_000_000, 2_500_000_000).count()
    assert 9_000 < found < 11_000
    assert toxicity._sample(ids, 200_000, 300_000).count() == 200_000
    least = ids.select(F.min(F.xxhash64("doc_id"))).first()[0] + (1 << 63)
    enough = (least + 1) * 50_000_000_000 // (1 << 64) + 1
    assert enough < 1_000_000 and toxicity._sample(ids, 50_000_000_000, enough).count() >= 1


def test_toxicity_reads_letter_case_in_all_scripts_alike(spark):
    model = toxicity.ToxicityModel(("évil",), (4.0,), -2.0)
    scores = [r[0] for r in docs_of(spark, "ÉVIL", "évil", "Évil plan", "plan", None).select(toxicity.toxicity(F.col("text"), model)).collect()]
    assert scores[0] == scores[1] == scores[2] > 0.8 > 0.2 > scores[3] == scores[4]


def test_exact_copies_equal_a_plain_grouping(spark):
    """One text holds a third of all rows; others share its beginning, repeat or are odd."""
    start = "The same beginning of a text that runs well past the first sixty-four characters "
    texts = [start + "a"] * 150 + [start + c * 40 for c in "bcdeffgg"] * 5 + [None, "", " ", "\n", " ", "é", "é"] * 4
    texts += [f"own text {i % 200}" for i in range(230)]
    docs = docs_of(spark, *texts).repartition(5)
    plain = {}
    for i, text in enumerate(texts):
        plain.setdefault(re.sub("[ \t-\r]+", " ", text or ""), []).append(i)
    expected = {i: (ids[0], len(ids), i == ids[0], hashlib.sha256(t.encode()).hexdigest()) for t, ids in plain.items() for i in ids}
    found = exact_copies.exact_copies(docs, block_chars=32).collect()
    assert len(found) == len(texts)
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == expected
