"""Exact counts and ratios that describe one text; words are runs between ASCII white space."""

from __future__ import annotations

import numpy as np

WHITE = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# What each feature measures, and the direction in which quality may change with it:
# -1 quality never rises as the feature grows, 0 free.
FEATURES = {
    "log_words": 0,
    "chars_per_word": 0,
    "symbols_per_word": -1,
    "duplicate_line_share": -1,
    "repeated_word_share": -1,
    "distinct_word_share": 0,
    "digit_share": 0,
    "words_per_line": 0,
    "capital_share": 0,
    "stops_per_word": 0,
}


def words_of(text: str) -> list[bytes]:
    """Words as UTF-8; ``bytes.split`` splits on exactly the six ASCII white-space characters."""
    return text.encode("utf-8").split()


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found at least twice in the text."""
    if len(words) < 4:
        return 0
    number = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(number.__getitem__, words), np.int64, len(words))
    pair = ids[:-1] * len(number) + ids[1:]
    if len(number) > 1_000_000:  # keep the product below within 64 bits
        pair = np.unique(pair, return_inverse=True)[1]
    window = pair[:-1] * len(number) + ids[2:]
    ordered = np.sort(window)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(window, twice))
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[starts + shift] = True
    return int(covered.sum())


def describe(text: str | None) -> tuple[list[int], list[float]]:
    """``COUNTS`` and ``FEATURES`` of a text; null counts as empty."""
    text = text or ""
    words = words_of(text)
    n = len(words)
    lines = [line for line in text.split("\n") if line.strip(WHITE)]
    counts = [
        n,
        len(text) - sum(map(text.count, WHITE)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    ]
    _, chars, symbols, dup_lines, repeats = counts
    per_word, per_char = 1 / max(n, 1), 1 / max(chars, 1)
    codes = np.frombuffer(text.encode("utf-8"), np.uint8)
    features = [
        float(np.log1p(n)),
        chars * per_word,
        symbols * per_word,
        dup_lines / max(len(lines), 1),
        repeats * per_word,
        len(set(words)) * per_word,
        int(((codes >= 48) & (codes <= 57)).sum()) * per_char,
        n / max(len(lines), 1),
        int(((codes >= 65) & (codes <= 90)).sum()) * per_char,
        text.count(".") * per_word,
    ]
    return counts, features
