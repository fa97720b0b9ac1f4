"""Identifiers that context gives away. All names, numbers and addresses are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import time

from newssignal.llm import personal_data
from newssignal.session import fresh_folder

DOCS = "row string, doc_id long, text string, found int"


def badge(rng):
    return f"{rng.choice('QXZK')}{rng.choice('ABC')}-{rng.randrange(10, 99)}-{rng.randrange(10_000, 99_999)}"


def planted(seed=1):
    """Texts around phone numbers, badges that stand in the same places, and badges in places of their own."""
    rng = random.Random(seed)

    def words(n):
        return " ".join(f"w{rng.choice('abcdefghij')}{rng.choice('klmnopqrst')}" for _ in range(n))

    badges = [badge(rng) for _ in range(24)]
    texts, hidden = [], {}
    for i in range(60):
        texts.append(f"{words(9)} you can reach me under +1 202 555 {1000 + i}, {words(5)}")
    for b in badges[:8]:  # in the place of a phone number, and with the word that badges have to themselves
        texts += [f"{words(4)} you can reach me under {b}, {words(5)}", f"{words(6)} signed badge holder {b} {words(3)}"]
    for b in badges[8:]:  # only there
        texts.append(f"{words(5)} signed badge holder {b} {words(8)}")
    for i, text in enumerate(texts):
        if found := re.search(r"[A-Z]{2}-\d\d-\d{5}", text):
            hidden[i] = found.span()
    clean = [f"{words(5)} order {badge(rng)} costs 12345678 {words(9)} under review" for _ in range(40)]
    return texts + clean + [None, "", " "], hidden


def test_new_identifiers_teach_new_patterns(spark):
    texts, hidden = planted()
    table = spark.createDataFrame([("x", i, t, 1) for i, t in enumerate(texts)] + [("x", None, texts[60], 1)] * 2, DOCS)
    found = personal_data.find_personal_data(table.repartition(4)).collect()
    added = {
        r.doc_id: [(s["start"], s["end"]) for s in r.spans if s not in r.base] for r in found if len(r.spans) > len(r.base)
    }
    assert len(found) == len(texts) + 2
    right = sum(spans == [hidden.get(i)] for i, spans in added.items() if i is not None)
    assert right / len([i for i in added if i is not None]) == 1.0
    assert right / len(hidden) == 1.0
    assert added[None] == [hidden[60]]


def test_a_text_full_of_contacts_takes_seconds():
    text = "\n".join(f"name{i}: name{i}@mail.example +1 202 555 {i:07d}"[:60] for i in range(100_000))
    start = time.monotonic()
    assert len(personal_data._findings(text)) > 190_000
    assert time.monotonic() - start < 30


def test_reported_columns_describe_the_spans(spark):
    texts = ["a.b@c.example 1.2.3.4 x", "call +1 202 555 0100", None, "4111 1111 1111 1111"]
    folder = fresh_folder(spark, "reported")
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    rows = {r.doc_id: tuple(r)[1:] for r in personal_data.run_personal_data(spark, folder).collect()}
    spans = ["email:0:13,ip:14:21", "phone:5:20", "", "card:0:19"]
    assert {i: r[:4] for i, r in rows.items()} == {0: (1, 1, 0, 0), 1: (0, 0, 0, 1), 2: (0, 0, 0, 0), 3: (0, 0, 1, 0)}
    assert [rows[i][4:] for i in range(4)] == [(hashlib.sha256(s.encode()).hexdigest(), s) for s in spans]
