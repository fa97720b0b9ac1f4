"""Personal data in texts: fixed formats first, then identifiers that only their context gives away.

Four kinds are found by format: email addresses, IP addresses, payment cards and
international phone numbers. These seeds teach patterns, the one or two words before them.
Patterns that mostly stand before identifiers propose whatever fills their slot elsewhere: a
number without a country code, an address in a form of its own. Patterns and fillers form a
graph that Spark scores in turns: a pattern is as reliable as its fillers, a filler as its
patterns. Fillers that reach ``MIN_SCORE`` are identifiers wherever they occur, and the words
before them there teach new patterns for the next round. The seeds' own spans always stay.

A text is read whole, once for its formats and then once for each question about all words,
which bitmaps of a fixed size answer: which words stand in a pattern's slot, and where a new
identifier occurs. Bitmaps let a few others through; joins on 64-bit hashes drop these. If no
pattern is reliable, which one count tells, that is the end.

Offsets are code points, ends exclusive. Null and empty texts have no spans. Very long texts
take time in proportion. Repeated rows get equal spans and count as one instance. Without
seeds, nothing is added.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from xxhash import xxh3_64_intdigest

from newssignal.llm.bitmaps import bitmap, marked
from newssignal.llm.tables import read_table, slices
from newssignal.llm.word_hashes import hash_words, mix
from newssignal.session import stored

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 2
TURNS = 3
# An added identifier needs this score, and a pattern so many different identifiers behind it,
# which fill at least this share of its slots.
MIN_SCORE = 0.9
MIN_SEEDS = 3
MIN_SHARE = 0.2
MIN_LENGTH = 5

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_OTHER_ADDRESS = re.compile(r"[^\x20\x09-\x0D@]{1,64}@[^\x20\x09-\x0D@]{1,255}")
_OTHER_NUMBER = re.compile(r"\(?[0-9](?:[\x20().-]{0,2}[0-9])++")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_CUT_WORD = re.compile(r"[^\x20\x09-\x0D]+\Z")

_FOUND = "kind int, start int, end int, instance long, cues array<long>"
_SLOTS = "row long, start int, end int, instance long, first long, cue long"

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit of a card number fits the others."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches around each @ that has a domain; the name in front reaches back as far as it can."""
    last = 0
    for domain in _DOMAIN.finditer(text) if "@" in text else ():
        start = domain.start()
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            last = domain.end()
            yield start, last


def base_spans(text: str) -> list[Span]:
    """(kind, start, end) of everything that the four formats match, by kind, then start."""
    spans = [(0, *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split(".")):
            spans.append((1, *m.span()))
    for m in _CARD.finditer(text):
        if len(m[0]) >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
            spans.append((2, *m.span()))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 8 <= len(_digits(m[0])) <= 15:
            spans.append((3, *m.span()))
    return spans


def _hash(text: str) -> int:
    return int(np.uint64(xxh3_64_intdigest(text.encode())).view(np.int64))


def _cues(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every place in a row of word hashes, the cues of the one and of the two words before it (0: none)."""
    one, two = np.zeros((2, len(words)), np.uint64)
    one[1:] = mix(words[:-1] + np.uint64(1))
    two[2:] = mix(mix(words[:-2]) + words[1:-1])
    return one.view(np.int64), two.view(np.int64)


def _hashed_words(text: str) -> np.ndarray:
    return hash_words(text.encode().lower().split())


def _hashed_bare_words(text: str) -> np.ndarray:
    return hash_words([word.strip(punctuation.encode()) for word in text.encode().lower().split()])


def _findings(text: str) -> list[dict]:
    """Seeds with the cues before them."""
    rows = []
    for kind, start, end in base_spans(text):
        # whole words before the seed; a few hundred characters hold two of them
        before = _CUT_WORD.sub("", text[max(0, start - 300): start])
        cues = _cues(np.append(_hashed_words(before)[-2:], np.uint64(0)))
        cues = [int(c[-1]) for c in cues if c[-1]]
        rows.append({"kind": kind, "start": start, "end": end, "instance": _hash(text[start:end]), "cues": cues})
    return rows


def find_seeds(text: Column) -> Column:
    """Array of everything that the formats match in a text, with the cues before it."""

    @F.pandas_udf(f"array<struct<{_FOUND.replace(' ', ': ').replace(',:', ',')}>>")
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([_findings(t or "") for t in texts], dtype=object)

    return find.asNondeterministic()(text)


def _filler(text: str, start: int, end: int, seeds: dict[int, int]) -> tuple[int, int] | None:
    """What stands at a word: a seed, else a run of numbers or an address, else the bare word.

    All but seeds need ``MIN_LENGTH`` characters, a digit or @ among them.
    """
    for at in range(start, min(end, start + 3)):
        if at in seeds:
            return at, seeds[at]
    found = _OTHER_ADDRESS.match(text, start) or _OTHER_NUMBER.match(text, start)
    if found:
        start, end = found.span()
    bare = text[start:end].lstrip(punctuation)
    start, bare = end - len(bare), bare.rstrip(punctuation)
    if len(bare) < MIN_LENGTH or not any(c.isdigit() or c == "@" for c in bare):
        return None
    return start, start + len(bare)


def _count_cues(marks: np.ndarray):
    """How often each marked cue stands before a word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            seen = [c[marked(marks, c) & (c != 0)] for t in batch["text"].to_pylist() if t for c in _cues(_hashed_words(t))]
            cues, times = np.unique(np.concatenate([np.zeros(0, np.int64), *seen]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cues), pa.array(times)], ["cue", "times"])

    return count


def _read_slots(cue_marks: np.ndarray | None, word_marks: np.ndarray | None):
    """What stands after a marked cue or begins with a marked word, once for each cue before it."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            out = []
            for row, text in zip(batch["row"].to_pylist(), batch["text"].to_pylist(), strict=True):
                words = _hashed_words(text) if text else np.zeros(0, np.uint64)
                cues = _cues(words)
                hits = np.zeros(len(words), bool)
                if text and cue_marks is not None:
                    hits |= marked(cue_marks, cues[0]) | marked(cue_marks, cues[1])
                if text and word_marks is not None:
                    hits |= marked(word_marks, _hashed_bare_words(text))
                if not hits.any():
                    continue
                seeds = {start: end for _, start, end in base_spans(text)}
                for i, word in enumerate(_WORD.finditer(text)):
                    if hits[i] and (span := _filler(text, *word.span(), seeds)):
                        filler = text[slice(*span)]
                        first = int(_hashed_bare_words(filler)[:1].view(np.int64)[0])
                        out += [(row, *span, _hash(filler), first, int(c[i])) for c in cues]
            types = pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64()
            columns = zip(*out, strict=True) if out else [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)], [f.split()[0] for f in _SLOTS.split(", ")]
            )

    return read


def reliable_patterns(texts: DataFrame, known: DataFrame) -> DataFrame:
    """(kind, cue) that stand before several of the ``known`` identifiers and not too often before other words.

    ``known`` has a row for each occurrence of an identifier and cue before it: kind, cue, instance.
    """
    backed = stored(known.groupBy("kind", "cue").agg(
        F.count_distinct("instance").alias("seeds"), F.count(F.lit(1)).alias("filled")
    ).where(F.col("seeds") >= MIN_SEEDS), "backed-patterns")
    if backed.isEmpty():
        return backed.select("kind", "cue")
    times = texts.mapInArrow(_count_cues(bitmap(backed.select("cue"))), "cue long, times long")
    times = times.groupBy("cue").agg(F.sum("times").alias("times"))
    return stored(
        backed.join(times, "cue").where(F.col("filled") >= MIN_SHARE * F.col("times")).select("kind", "cue"), "patterns"
    )


def score_instances(links: DataFrame, turns: int = TURNS) -> DataFrame:
    """(kind, instance) of the fillers that their patterns confirm.

    ``links`` holds each kind, cue, instance once, and ``known``. A pattern's reliability is the
    summed score of its fillers over their number plus one; a filler's score is the chance that
    not all of its patterns err.
    """
    scores = links.where(~F.col("known")).select("kind", "instance").distinct().withColumn("score", F.lit(0.0))
    for _ in range(turns):
        weighed = links.join(scores, ["kind", "instance"], "left").withColumn(
            "weight", F.when(F.col("known"), 1.0).otherwise(F.coalesce("score", F.lit(0.0)))
        )
        patterns = weighed.groupBy("kind", "cue").agg(
            (F.sum("weight") / (F.count(F.lit(1)) + 1)).alias("reliability")
        )
        scores = stored(
            links.where(~F.col("known")).join(patterns, ["kind", "cue"])
            .groupBy("kind", "instance")
            .agg((1 - F.exp(F.sum(F.log1p(-F.col("reliability"))))).alias("score")),
            "instance-scores",
        )
    return scores.where(F.col("score") >= MIN_SCORE).select("kind", "instance")


def learn_from_context(texts: DataFrame, seeds: DataFrame, rounds: int = ROUNDS) -> DataFrame | None:
    """(row, kind, start, end) of identifiers that only context gives away, or None.

    ``texts`` holds row and text, ``seeds`` the known identifiers like ``reliable_patterns`` takes them.
    """
    known, found = seeds.select("kind", "cue", "instance"), None
    for _ in range(rounds):
        patterns = reliable_patterns(texts, known)
        if patterns.isEmpty():
            break
        slots = stored(texts.mapInArrow(_read_slots(bitmap(patterns.select("cue")), None), _SLOTS), "slots")
        identified = known.select("kind", "instance").distinct().withColumn("known", F.lit(True))
        links = slots.join(patterns, "cue").select("kind", "cue", "instance").distinct().join(
            identified, ["kind", "instance"], "left"
        ).withColumn("known", F.coalesce("known", F.lit(False)))
        # what is known as one kind isn't taken for another
        other = identified.select("instance").distinct().withColumn("taken", F.lit(True))
        links = links.join(other, "instance", "left").where(F.col("known") | F.col("taken").isNull()).drop("taken")
        fresh = stored(score_instances(stored(links, "pattern-links")), "new-identifiers")
        if fresh.isEmpty():
            break
        # the words that the new identifiers begin with tell where else they occur
        first = slots.join(fresh, "instance").select("first").distinct()
        again = texts.mapInArrow(_read_slots(None, bitmap(first)), _SLOTS)
        everywhere = stored(again.join(fresh, "instance"), "occurrences")
        known = known.unionByName(everywhere.where("cue <> 0").select("kind", "cue", "instance"))
        spans = everywhere.select("row", "kind", "start", "end").distinct()
        found = spans if found is None else found.unionByName(spans)
    return found


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    text = F.transform(
        F.array_sort(spans), lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])
    )
    return F.array_join(text, ",")


def _count(kind: int) -> Column:
    return F.size(F.filter("base", lambda s: s["kind"] == kind))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """doc_id, ``base`` and ``spans``: arrays of (kind, start, end), the second with what context added.

    The result is stored, as it is read several times.
    """
    # ``row`` keeps documents apart that share an id
    row = F.xxhash64("doc_id", "text").alias("row")
    found = stored(docs.select("doc_id", row, find_seeds(F.col("text")).alias("found")), "identifiers")
    seeds = found.select(F.inline("found")).select("kind", "instance", F.explode("cues").alias("cue"))
    added = learn_from_context(docs.select(row, "text"), seeds)
    base = F.transform(
        "found", lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    )
    if added is None:
        return found.select("doc_id", base.alias("base"), base.alias("spans"))
    listed = added.groupBy("row").agg(F.collect_set(F.struct("kind", "start", "end")).alias("added"))
    return found.join(listed, "row", "left").select(
        "doc_id", base.alias("base"), F.array_union(base, F.coalesce("added", F.array())).alias("spans")
    )


def redact(text: Column, spans: Column) -> Column:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""

    @F.pandas_udf("string")
    def replace(texts: pd.Series, found: pd.Series) -> pd.Series:
        return pd.Series([_redacted(t, s) for t, s in zip(texts, found, strict=True)], dtype=object)

    return replace(text, spans)


def _redacted(text: str | None, spans) -> str | None:
    if text is None or spans is None or not len(spans):
        return text
    out, at = [], 0
    for start, end, kind in sorted((s["start"], s["end"], s["kind"]) for s in spans):
        if start >= at:
            out += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join(out) + text[at:]


def run_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and digest of the spans that the formats match, and all spans, for every document."""
    found = find_personal_data(read_table(spark, tables_dir, "documents"))
    counts = [_count(k).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(_joined(F.col("base")), 256).alias("base_sha256"),
        _joined(F.col("spans")).alias("spans"),
    )
