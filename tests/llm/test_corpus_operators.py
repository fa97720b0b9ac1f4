"""Corpus operators against plain versions of what they compute, on rows made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from newssignal.llm import (
    chat_snapshots, jaccard_join, personal_data, quality_rules, repeated_passages, sentencepiece_codec,
    source_mixing, text_stats, token_files, trees, vector_search, weak_labels, word_hashes,
)
from newssignal.session import fresh_folder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "text string, doc_id long, source string, kept string, count int"


def text_of(rng, words, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    """Texts with copies, shared passages and odd ones: null, empty, white space, other scripts, one very long word."""
    rng = random.Random(5)
    base = [text_of(rng, rng.choice([3, 30, 80, 200])) for _ in range(40)]
    passage = text_of(rng, 60)
    near = base[5].split()
    copies = [" ".join([*near[:i], "changed", *near[i + 1:]]) for i in range(0, len(near), max(1, len(near) // 8))]
    shared = [f"{text_of(rng, 20)} {passage}\n{text_of(rng, 30)}" for _ in range(12)]
    odd = [None, "", " \n\t ", "x" * 50_000, "Ü 漢字 🙂 é \x1c \x85", "a b", "A B", base[7], base[7], text_of(rng, 9_000, 50)]
    return base + copies + shared + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with shuffled ids and extra columns whose names the operators use themselves."""
    ids = random.Random(6).sample(range(1000), len(texts))
    rows = [(t, i, "s", "x", 1) for t, i in zip(texts, ids, strict=True)]
    return spark.createDataFrame(rows, DOCS).repartition(5)


@pytest.fixture(scope="module")
def by_id(docs):
    return dict(sorted((r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()))


def test_repeated_passages_leave_the_first_copy(docs, by_id):
    seen, expected = {}, {}
    for doc_id, text in by_id.items():
        words = WORD.findall(text)
        gone = [False] * len(words)
        for at in range(len(words) - 49):
            if seen.setdefault(tuple(words[at:at + 50]), doc_id) < doc_id:
                gone[at:at + 50] = [True] * 50
        kept = " ".join(w for w, g in zip(words, gone, strict=True) if not g)
        expected[doc_id] = (len(words), sum(gone), kept.encode())
    got = repeated_passages.drop_repeated_passages(docs).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, bytes(r.kept)) for r in got} == expected
    assert sum(removed for _, removed, _ in expected.values()) > 500


@pytest.mark.parametrize(("n", "percent", "part_rows"), [(3, 90, 2000), (5, 80, 2000), (3, 80, 2)])
def test_near_duplicate_groups_equal_those_of_all_pairs(docs, by_id, n, percent, part_rows):
    def shingles(text):
        words = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()

    sets = {i: shingles(t) for i, t in by_id.items()}
    group = {i: i for i in sets}
    for a, b in itertools.combinations(sets, 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    got = jaccard_join.near_duplicate_groups(docs, n, percent, part_rows).collect()
    assert sorted(map(tuple, got)) == [(i, len(sets[i]), group[i]) for i in sorted(sets)]
    assert len(set(group.values())) < len(sets) - 3


def test_a_chain_of_edited_copies_is_one_group(spark):
    # Neighbours in the chain are linked, others not. While links are followed, the last five
    # documents of the chain grow into a larger group than the first one with its two copies.
    def version(place, edit=()):
        words = [f"w{i}" for i in range(5 * place, 5 * place + 102)]
        words[50:50 + len(edit)] = edit
        return " ".join(words)

    g0, i1, h2, h0, h1, k1, k0 = map(version, range(7))
    copies = [version(0, ("a", "b")), version(0, ("c", "d"))]
    table = spark.createDataFrame(list(enumerate([g0, h0, k0, *copies, i1, h1, h2, k1])), "doc_id long, text string")
    assert {r.component_id for r in jaccard_join.near_duplicate_groups(table).collect()} == {0}


def test_linked_sets_share_enough_range_names():
    rng = np.random.default_rng(2)
    linked = 0
    for percent, size in itertools.product((80, 90), (1, 2, 4, 7, 12, 30, 200, 900)):
        for _ in range(30):
            a = np.unique(rng.integers(0, 2**63, size).astype(np.uint64))
            new = rng.integers(0, 2**63, rng.integers(0, size // 5 + 2)).astype(np.uint64)
            b = np.unique(np.concatenate((rng.permutation(a)[rng.integers(0, size // 5 + 1):], new)))
            common = len(np.intersect1d(a, b))
            if 100 * common < percent * (len(a) + len(b) - common):
                continue
            linked += 1
            names = [{(level, x) for level, xs in jaccard_join.range_names(s, percent) for x in xs.tolist()} for s in (a, b)]
            both = [level for level, _ in names[0] & names[1]]
            assert any(both.count(x) >= (jaccard_join._limits(x, percent)[1] if x >= 0 else 1) for x in set(both))
    assert linked > 100


def test_range_names_travel_packed():
    rng = random.Random(4)
    texts = [text_of(rng, 200, 10**6) for _ in range(2000)]
    names = sum(len(xs) for t in texts for _, xs in jaccard_join.range_names(jaccard_join.shingle_hashes(t, 5), 80))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    size = sum(len(value or b"") for rows in jaccard_join._name_sets(5, 80)(iter([batch])) for c in ("names", "owners")
               for value in rows[c].to_pylist())
    assert names > 100_000 and size == 11 * names


def test_groups_of_one_part_equal_those_of_all_pairs():
    rng = np.random.default_rng(3)
    base = [rng.choice(400, 30, replace=False) for _ in range(3)]
    sets = [
        np.unique(np.concatenate((base[i % 3][rng.integers(0, 16):], rng.integers(0, 400, rng.integers(0, 16))))) for i in range(150)
    ]
    group = np.arange(len(sets))
    for a, b in itertools.combinations(range(len(sets)), 2):
        common = len(np.intersect1d(sets[a], sets[b]))
        if 100 * common >= 80 * (len(sets[a]) + len(sets[b]) - common):
            group[group == max(group[a], group[b])] = min(group[a], group[b])
    got = np.arange(len(sets))
    for a, b in jaccard_join._Groups(sets, 80).link():
        got[got == max(got[a], got[b])] = min(got[a], got[b])
    assert got.tolist() == group.tolist()
    assert jaccard_join._FAR_PIVOTS < len(set(group.tolist())) < len(sets)


def test_sentencepiece_ids_equal_the_library_and_spans_cover_the_text(docs, by_id):
    model = sentencepiece_codec.tokenizer_file(sentencepiece_codec.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for row in sentencepiece_codec.encode_documents(docs, model).collect():
        ids, starts, ends = (sentencepiece_codec.unpack_ids(x) for x in (row.ids, row.starts, row.ends))
        text = by_id[row.doc_id]
        assert ids.tolist() == library.encode(text, add_bos=True, add_eos=True)
        assert b"".join(text.encode()[a:b] for a, b in zip(starts, ends, strict=True)) == text.encode()
    for row in sentencepiece_codec.encoding_digests(docs, model).collect():
        ids = library.encode(by_id[row.doc_id], add_bos=True, add_eos=True)
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_compiled_character_map_takes_the_longest_prefix():
    # a trie for "a" -> "X" and "ab" -> "YZ", laid out by hand: unit = offset << 10 | leaf << 8 | label
    units = [0] * 512
    root = 1
    units[0] = root << 10
    a = root ^ ord("a")
    units[a] = (a ^ 256) << 10 | 1 << 8 | ord("a")
    units[256] = 1 << 31 | 0
    b = 256 ^ ord("b")
    units[b] = (b ^ 400) << 10 | 1 << 8 | ord("b")
    units[400] = 1 << 31 | 2
    compiled = (4 * len(units)).to_bytes(4, "little") + np.array(units, "<u4").tobytes() + b"X\0YZ\0"
    normal, source = sentencepiece_codec.CharacterMap(compiled).apply(b"cabac")
    assert normal.tobytes() == b"cYZXc"
    assert source.tolist() == [0, 1, 1, 3, 4]


def test_token_files_hold_all_documents_in_order(spark, docs, by_id):
    name = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    library = Tokenizer.from_file(name)
    path = fresh_folder(spark, "tokens")
    token_files.write_token_files(docs, path, token_files.tokenizer_file(token_files.TOKENIZER_FILE))
    read = token_files.read_token_files(spark, path).withColumn("crc", token_files.ids_crc32(F.col("ids")))
    expected, start = [], 0
    for doc_id, text in by_id.items():
        ids = [*library.encode(text, add_special_tokens=False).ids, token_files.END_ID]
        expected.append((doc_id, start, ids, zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert [tuple(r) for r in read.orderBy("doc_id").collect()] == expected


@pytest.mark.parametrize("text", [
    "one <|endoftext|> two", "<|endoftext|>", "a  <|endoftext|><|endoftext|>\n\n b <|endoftext|", "<|ENDOFTEXT|>",
    pytest.param("a" + " " * 1_000_000 + "b <|endoftext|>", id="a million spaces"),
])
def test_token_ids_equal_the_library(text):
    file = token_files.tokenizer_file(token_files.TOKENIZER_FILE)
    expected = Tokenizer.from_str(file.decode()).encode(text, add_special_tokens=False).ids
    assert token_files.TextEncoder(file).encode(text).tolist() == expected


@pytest.mark.parametrize("text", [
    "mail a@b.c.d, x@y and a@@b.co; ..@a.b", "1.2.3.4.5.6.7.8 999.1.1.1 00001.2.3.4", "a@b.c@d.e.f",
    "+1 (234) 555-678 90 4111 1111 1111 1111 +12", "4111111111111111 4111-1111-1111-1112", "",
])
def test_format_spans_equal_plain_patterns(text):
    patterns = {
        0: r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", 1: r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        2: r"[0-9]([\x20-]?[0-9])+", 3: r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        if kind == 1:
            return all(int(part) <= 255 for part in found.split("."))
        if kind == 2:
            return 16 <= len(digits) <= 19 and personal_data.passes_luhn(digits)
        return kind == 0 or 8 <= len(digits) <= 15

    expected = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if valid(k, m[0])]
    assert personal_data.base_spans(text) == expected


def test_context_finds_numbers_that_no_format_matches(spark):
    # invented phone numbers; the last ones have no country code
    known = [(i, f"Please call me at +1 202 555 {1000 + i} today") for i in range(20)]
    hidden = [(100, "Please call me at 202 555 7777 today"), (101, "Serial 202 555 8888 rev"), (102, None), (103, "")]
    table = spark.createDataFrame(known + hidden, "doc_id long, text string")
    found = personal_data.find_personal_data(table)
    added = {r.doc_id: len(r.spans) - len(r.base) for r in found.collect()}
    assert added == {i: int(i == 100) for i, _ in known + hidden}
    clean = table.join(found, "doc_id").select("doc_id", personal_data.redact(F.col("text"), F.col("spans")).alias("t"))
    redacted = {r.doc_id: r.t for r in clean.collect()}
    assert redacted[100] == redacted[3] == "Please call me at <phone> today"
    assert redacted[102] is None


def test_snapshots_of_longer_chats_are_dropped(spark):
    # made-up chats: 1 and 2 are snapshots of 3, 5 copies 4, 6 only shares a first turn
    chats = {3: "abcd", 1: "ab", 2: "abc", 4: "xy", 5: "xy", 6: "az", 7: "b"}
    rows = [(i, turn, "user", word, "n") for i, words in chats.items() for turn, word in enumerate(words)]
    odd = [rows[0], (None, 0, "user", "lost", "n"), (8, None, None, None, "n")]
    table = spark.createDataFrame(rows + odd, "conv_id long, turn long, role string, text string, mark string")
    got = {r.conv_id: (r.n_turns, r.n_logged, r.text) for r in chat_snapshots.collapse_snapshots(table).collect()}
    assert {i: x[:2] for i, x in got.items()} == {3: (4, 1), 4: (2, 2), 6: (2, 1), 7: (1, 1), 8: (1, 1)}
    assert got[4][2] == "<|user|>\nx\n<|end|>\n<|user|>\ny\n<|end|>\n"


def test_nearest_vectors_are_exact_with_ties(spark):
    rng = np.random.default_rng(4)
    vectors = {i: (rng.integers(-3, 4, 6) / 4).tolist() for i in range(300)}
    odd = {900: None, 950: [1.0, None] * 3, 1000: [float("nan")] * 6, 1050: [1.0, 2.0], 1100: []}
    table = spark.createDataFrame(list((vectors | odd).items()), "vec_id long, vector array<double>")
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in vectors.items()}
    expected = []
    for q in range(0, 300, 50):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    got = vector_search.nearest_vectors(table, table.where(F.col("vec_id") % 50 == 0))
    assert sorted(map(tuple, got.collect())) == expected


def test_repeated_vectors_count_once(spark):
    rows = [(i, [float(i), 1.0]) for i in range(8)]
    table = spark.createDataFrame([*rows, rows[7], rows[7], rows[0], rows[1]], "vec_id long, vector array<double>")
    found = vector_search.nearest_vectors(table, table.where("vec_id < 2"), 3).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in found) == [
        (0, 1, 1), (0, 2, 2), (0, 3, 3), (1, 1, 7), (1, 2, 6), (1, 3, 5),
    ]


def test_text_counts_equal_plain_ones(by_id):
    for text in [*by_id.values(), "a\na\n\n \nb a\na", "a b c a b c", "#a $ <b>"]:
        words = WORD.findall(text)
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)] if len(words) < 1000 else None
        lines = [line for line in text.split("\n") if WORD.search(line)]
        counts = text_stats.describe(text)[0]
        assert counts[:4] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines))
        ]
        if windows is not None:
            covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
            assert counts[4] == len(covered)


@pytest.mark.parametrize("length", [1, 2, 3, 5, 6, 7, 25, 50])
def test_fingerprints_tell_word_orders_apart(length):
    rng = np.random.default_rng(length)
    letters = rng.integers(0, 2**63, 3).astype(np.uint64)
    order = rng.integers(0, 3, 4000)
    prints = word_hashes.rolling(letters[order], length)
    runs = [tuple(order[i:i + length]) for i in range(len(order) - length + 1)]
    assert len(prints) == len(runs)
    assert len(set(zip(runs, prints.tolist(), strict=True))) == len(set(runs)) == len(set(prints.tolist()))


def test_trees_learn_and_respect_directions():
    rng = np.random.default_rng(3)
    x = rng.random((3000, 3))
    y = (x[:, 0] + 0.3 * np.sin(20 * x[:, 1]) + 0.2 * rng.random(3000) > 0.6).astype(float)
    model = trees.fit_trees(x[:2000], y[:2000], [0, -1, 0])
    assert ((model.score(x[2000:]) > 0.5) == y[2000:]).mean() > 0.75
    grid = np.repeat(rng.random((50, 1, 3)), 40, 1)
    grid[:, :, 1] = np.linspace(0, 1, 40)
    assert (np.diff(model.score(grid.reshape(-1, 3)).reshape(50, 40)) <= 1e-12).all()


@pytest.fixture(scope="module")
def corpus(spark, data_root):
    return {name: spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels")}


def test_quality_rules_agree_with_held_out_labels(spark, data_root):
    corpus = {name: spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels")}
    train = corpus["labels"].where("doc_id % 2 = 0")
    model = quality_rules.train_quality_trees(corpus["documents"], train)
    judged = quality_rules.with_quality(corpus["documents"], model).join(corpus["labels"].where("doc_id % 2 = 1"), "doc_id")
    right = judged.where("not report.base_failed").agg(F.avg((F.col("report.kept") == (F.col("quality") == 1)).cast("int")))
    assert right.first()[0] > 0.95


def test_weak_labels_keep_good_documents(corpus):
    ratios = weak_labels.learn_labellers(corpus["documents"])
    model = weak_labels.train_classifier(corpus["documents"], ratios, rows=300)
    scored = weak_labels.score_documents(corpus["documents"], ratios, model).join(corpus["labels"], "doc_id")
    kept = {r.quality: r.share for r in scored.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("share")).collect()}
    assert kept[1] > 0.97
    assert kept[0] < kept[1] - 0.3


def test_rates_bring_domains_to_their_targets(spark):
    shares = [([0.9, 0.1], 100), ([0.2, 0.8], 300), ([0.5, 0.5], 50), ([1.0, 0.0], 0)] * 20
    members = spark.createDataFrame([(i, n, s) for i, (s, n) in enumerate(shares)], "doc_id long, n_tokens long, shares array<double>")
    rated = source_mixing.mixing_rates(members, {"a": 0.7, "b": 0.3}).collect()
    total = sum(r.n_tokens for r in rated)
    reached = [sum(r.rate * r.n_tokens * r.shares[k] for r in rated) / total for k in range(2)]
    assert reached == pytest.approx([0.7, 0.3], abs=0.01)
    assert min(r.rate for r in rated) >= 0


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    model = sentencepiece_codec.tokenizer_file(sentencepiece_codec.MODEL_FILE)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality_rules.train_quality_trees(none, labels) is None
    results = [
        repeated_passages.drop_repeated_passages(none), jaccard_join.near_duplicate_groups(none),
        sentencepiece_codec.encoding_digests(none, model), personal_data.find_personal_data(none),
        quality_rules.with_quality(none, None),
        weak_labels.score_documents(none, ratios := weak_labels.learn_labellers(none), weak_labels.train_classifier(none, ratios)),
        source_mixing.mixing_rates(source_mixing.domain_members(none, source_mixing.train_domains(none, source_mixing.label_domains(labels), ["a", "b"])), {"a": 1.0, "b": 0.0}),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    chats = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat_snapshots.collapse_snapshots(chats).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, vector array<double>")
    assert vector_search.nearest_vectors(vectors, vectors).count() == 0
