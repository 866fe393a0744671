"""Hard negatives, vector codes and mixture shards against plain versions, on rows made up here."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartlytics.llm import hard_negatives, mixture_shards, vector_codes

VECTORS = "vec_id long, label int, embedding array<float>, rank int, error long"


def vectors_of(spark, n, width, seed=3):
    """Random vectors among odd rows: nulls, infinities, equal vectors and columns with clashing names."""
    random = np.random.default_rng(seed)
    rows = [(i, int(random.integers(3)), [float(x) for x in random.normal(0, 0.3, width)], 1, 2) for i in range(n)]
    rows[5] = (5, None, rows[5][2], 1, 2)
    rows[6] = (6, 1, None, 1, 2)
    rows[7] = (7, 1, [None] + [0.5] * (width - 1), 1, 2)
    rows[8] = (8, 1, [math.nan] + [0.5] * (width - 1), 1, 2)
    rows[9] = (9, 1, [-math.inf] + [0.5] * (width - 1), 1, 2)
    rows[11] = (11, 0, rows[10][2], 1, 2)
    rows[12] = (12, 2, [0.0] * width, 1, 2)
    whole = [(i, label, np.floor(256 * np.array(v)).astype(int)) for i, label, v, *_ in rows if i not in (6, 7, 8, 9)]
    return rows, whole


@pytest.mark.parametrize("anchors_at_once", [4096, 5])
def test_hard_negatives_equal_a_full_search(spark, anchors_at_once):
    rows, whole = vectors_of(spark, 90, width=12)
    labelled = [row for row in whole if row[1] is not None]
    expected = set()
    for anchor, label, vector in (row for row in labelled if row[0] % 5 == 0):
        ranked = sorted(((-int(x @ vector), i, other) for i, other, x in labelled if i != anchor))
        for score, positive, _ in [r for r in ranked if r[2] == label][:4]:
            fits = [r for r in ranked if r[2] != label and 50 * -score <= 100 * -r[0] <= 95 * -score]
            expected |= {(anchor, positive, k + 1, r[1], -score, -r[0]) for k, r in enumerate(fits[:3])}
    found = hard_negatives.hard_negatives(
        spark.createDataFrame(rows + rows[20:30], VECTORS), F.col("vec_id") % 5 == 0, n_positives=4, anchors_at_once=anchors_at_once
    ).collect()
    assert expected and len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_hard_negatives_of_nothing(spark):
    empty = spark.createDataFrame([], VECTORS)
    assert hard_negatives.hard_negatives(empty, F.lit(True)).count() == 0


@pytest.mark.parametrize("largest", [3, 200, 70_000])
def test_table_lookups_give_inner_products(largest):
    random = np.random.default_rng(largest)
    anchors, rows = random.integers(-largest, largest + 1, (5, 19)), random.integers(-largest, largest + 1, (8, 19))
    planes = hard_negatives.bit_planes(rows, largest.bit_length() + 1)
    assert (hard_negatives.scores(planes, hard_negatives.subset_sums(anchors)) == rows @ anchors.T).all()


def plain_codes(whole, n_parts, n_entries, rounds):
    parts = np.array([v for _, _, v in whole]).reshape(len(whole), n_parts, -1)
    books = parts[:n_entries].swapaxes(0, 1).copy()
    for last in [False] * rounds + [True]:
        distances = ((parts[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        for p in range(n_parts):
            for e in set(codes[:, p]) if not last else ():
                members = parts[codes[:, p] == e, p]
                books[p, e] = members.sum(axis=0) // len(members)
    return codes, distances.min(axis=2).sum(axis=1), books


@pytest.mark.parametrize("n_entries, rounds", [(8, 2), (8, 6), (3, 4), (500, 1)])
def test_vector_codes_equal_plain_k_means(spark, n_entries, rounds):
    rows, whole = vectors_of(spark, 150, width=8)
    rows, whole = rows + rows[20:40], sorted(whole + whole[16:36], key=lambda r: r[0])
    coded, books = vector_codes.compress(spark.createDataFrame(rows, VECTORS), n_parts=4, n_entries=n_entries, rounds=rounds)
    codes, errors, expected_books = plain_codes(whole, 4, n_entries, rounds)
    assert (books == expected_books).all()
    found = sorted((r.vec_id, r.codes, r.error) for r in coded.collect())
    assert found == sorted((i, c.tolist(), int(e)) for (i, _, _), c, e in zip(whole, codes, errors))
    decoded = vector_codes.decode(codes, books)
    assert (((decoded - np.array([v for _, _, v in whole])) ** 2).sum(axis=1) == errors).all()


def test_vector_codes_of_nothing_and_of_uneven_parts(spark):
    coded, books = vector_codes.compress(spark.createDataFrame([], VECTORS))
    assert coded.count() == 0 and books is None
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compress(spark.createDataFrame(vectors_of(spark, 20, width=9)[0], VECTORS), n_parts=4)


def test_shards_hold_the_mixture(spark):
    sources = ["big"] * 300 + ["small"] * 50 + [None] * 31 + ["single"]
    rows = [(i if i % 40 else None, source, 9, "x") for i, source in enumerate(sources)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, part int, stratum string").repartition(7)
    placed = mixture_shards.interleave(docs, F.col("source"), F.col("doc_id"), n_shards=5)
    found = placed.collect()
    assert placed.columns == [*docs.columns, "shard", "slot"]
    assert sorted(map(str, (r[:4] for r in found))) == sorted(map(str, rows))
    sizes = Counter(r.shard for r in found)
    assert sorted(sizes) == list(range(5)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r.shard, r.slot) for r in found) == [(s, k) for s in range(5) for k in range(sizes[s])]
    for source in set(sources):
        per_shard = [sum(r.shard == s and r.source == source for r in found) for s in range(5)]
        assert max(per_shard) - min(per_shard) <= 2
    again = mixture_shards.interleave(docs.repartition(2), F.col("source"), F.col("doc_id"), n_shards=5)
    key = lambda r: (r.shard, r.slot)
    assert [r.doc_id for r in sorted(again.collect(), key=key)] == [r.doc_id for r in sorted(found, key=key)]
    assert mixture_shards.interleave(docs.limit(0), F.col("source"), F.col("doc_id"), n_shards=5).count() == 0


def test_written_shards_are_in_slot_order(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"s{i % 3}", f"text {i}") for i in range(100)], "doc_id long, source string, text string")
    mixture_shards.write_shards(docs, str(tmp_path / "shards"), n_shards=4)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.select(docs.columns).exceptAll(docs).isEmpty() and back.count() == 100
    one = spark.read.parquet(str(tmp_path / "shards" / "shard=2")).collect()
    assert sorted(r.slot for r in one) == list(range(25))
