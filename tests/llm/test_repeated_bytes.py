"""Removal of repeated strings, and the sorting behind it, against plain versions."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from newssignal.llm import repeated_bytes
from newssignal.llm.repeated_bytes import drop_repeated_strings
from newssignal.llm.suffix_sort import common_prefix, deep_shallow_order, longest_shared

DOCS = "row string, doc_id long, text string, size int, starts string"


def few_letters(rng, longest):
    return bytes(rng.choice(b"ab") if rng.random() < 0.2 else 97 for _ in range(rng.randrange(longest)))


@pytest.mark.parametrize("shallow", [0, 4, 32])
def test_deep_shallow_order_is_the_order_of_bytes(shallow):
    rng = random.Random(1)
    for _ in range(300):
        texts = [b"same" + few_letters(rng, 70) for _ in range(rng.randrange(14))]
        order = deep_shallow_order(texts, 4, shallow)
        assert sorted(order) == list(range(len(texts)))
        assert [texts[i] for i in order] == sorted(texts)


@pytest.mark.parametrize("least", [5, 20, 60])
def test_longest_shared_equals_a_comparison_of_all_pairs(least):
    rng = random.Random(2)
    for _ in range(300):
        before, after = zip(*((few_letters(rng, 60), b"x" + few_letters(rng, 60)) for _ in range(rng.randrange(1, 14))), strict=True)
        expected = []
        for i in range(len(after)):
            pairs = [
                (common_prefix(before[i], before[j]), common_prefix(after[i], after[j])) for j in range(len(after)) if j != i
            ]
            near = [p for p in pairs if sum(p) >= least] or [(0, 0)]
            expected.append(tuple(map(max, zip(*near, strict=True))))
        assert longest_shared(before, after, least, 1) == expected


def texts_with_repeats():
    """Texts made up for the test: copies, edited copies, passages in texts of their own, runs of one letter, odd ones."""
    rng = random.Random(3)

    def words(n):
        return " ".join(rng.choice(["é", "news", "of", "the", "漢字", "market", "a", "🙂", str(rng.randrange(99))]) for _ in range(n))

    base = [words(rng.choice([2, 12, 40, 90])) for _ in range(30)]
    edited = [base[3][:at] + "!" + base[3][at + 1:] for at in range(0, len(base[3]), 17)]
    passage = words(14)
    shared = [f"{words(9)}{passage[rng.randrange(9):]}{words(9)}" for _ in range(25)]
    inner = words(30)
    odd = [None, None, "", "short", " " * 700, "ab" * 300, f"{inner}|{inner}", words(900), base[4], base[4], base[5]]
    return base + edited + shared + odd


@pytest.mark.parametrize(("crowd", "piece"), [(2000, 1 << 20), (3, 1 << 20), (2000, 600)])
def test_repeated_strings_go_to_the_byte(spark, crowd, piece):
    length, texts = 40, texts_with_repeats()
    rows = [("x", None if i % 9 == 0 else i % 60, t, 1, "y") for i, t in enumerate(texts)]
    rows.append(rows[20])
    found = Counter()
    whole = [(r[2] or "").encode() for r in rows]
    for text in whole:
        found.update(text[at: at + length] for at in range(len(text) - length + 1))
    expected = []
    for row, text in zip(rows, whole, strict=True):
        gone = [False] * len(text)
        for at in range(len(text) - length + 1):
            if found[text[at: at + length]] > 1:
                gone[at: at + length] = [True] * length
        runs = sum(g and not before for g, before in zip(gone, [False, *gone], strict=False))
        expected.append((str(row[1]), len(text), sum(gone), runs, bytes(b for b, g in zip(text, gone, strict=True) if not g)))
    docs = spark.createDataFrame(rows, DOCS).repartition(6)
    got = drop_repeated_strings(docs, length, 12, crowd, piece).collect()
    assert sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got) == sorted(expected)
    assert sum(e[2] for e in expected) > 3000


def test_no_documents_stay_none(spark):
    assert drop_repeated_strings(spark.createDataFrame([], DOCS)).collect() == []


def test_hashing_many_texts_takes_little_memory():
    rng = random.Random(6)
    docs = [{"doc_id": i, "text": rng.randbytes(2000)} for i in range(2500)]
    kind = pa.struct([("doc_id", pa.int64()), ("text", pa.binary())])
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(docs)), pa.int64()), pa.array(docs, kind)], ["row", "doc"])
    find = repeated_bytes._window_runs(repeated_bytes.LENGTH, repeated_bytes.GRAM, repeated_bytes.PIECE_BYTES)
    tracemalloc.start()
    runs = sum(rows.num_rows for rows in find(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert runs >= len(docs) and peak < 80 << 20
