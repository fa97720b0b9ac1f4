"""Text matching and tokenising expressions.

Regexes are built once on the driver from the parameters and applied with
``rlike`` / ``split`` / ``regexp_replace``, so matching stays in the JVM and each
pattern is compiled once per task.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default search phrases for stock-market news (the collector's keyword list).
DEFAULT_KEYWORDS = [
    "Stock market",
    "Financial markets",
    "Market trends",
    "Economic indicators",
    "Corporate earnings",
    "Investment opportunities",
    "Interest rates",
    "Monetary policy",
    "Inflation",
    "Central bank",
]

# A word character for keyword boundaries: any letter, decimal digit or underscore.
WORD_CHAR = r"\p{L}\p{Nd}_"
# Token separators: runs of space, tab, line feed, carriage return (not no-break space).
TOKEN_SPLIT = r"[ \t\n\r]+"
# ASCII punctuation stripped from both ends of a token.
_ASCII_PUNCT = r"[\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]"
EDGE_PUNCT = rf"^{_ASCII_PUNCT}+|{_ASCII_PUNCT}+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal(phrase: str) -> str:
    """Escape a phrase so every character matches itself."""
    return re.escape(phrase.lower())


def keyword_pattern(keywords: Sequence[str]) -> str:
    """One case-folded, whole-word regex matching any of the phrases."""
    if isinstance(keywords, str):
        keywords = [keywords]
    keywords = list(keywords or [])
    if not keywords:
        raise ValueError("keywords must not be empty")
    alternation = "|".join(_literal(k) for k in keywords)
    return rf"(^|[^{WORD_CHAR}])(?:{alternation})([^{WORD_CHAR}]|$)"


def matches_any(text, keywords: Sequence[str]) -> Column:
    """True when the lower-cased text holds any phrase as whole words; null text gives false."""
    t = F.lower(_col(text))
    return F.coalesce(t.rlike(keyword_pattern(keywords)), F.lit(False))


def matched_keywords(text, keywords: Sequence[str]) -> Column:
    """Array of the phrases (as given) that the text holds as whole words."""
    keywords = [keywords] if isinstance(keywords, str) else list(keywords or [])
    if not keywords:
        raise ValueError("keywords must not be empty")
    t = F.lower(_col(text))
    hits = [F.when(t.rlike(keyword_pattern([k])), F.lit(k)) for k in keywords]
    return F.filter(F.array(*hits), lambda x: x.isNotNull())


def tokens(text) -> Column:
    """Whitespace tokens, edge punctuation stripped, lower-cased, empties dropped."""
    parts = F.split(_col(text), TOKEN_SPLIT)
    cleaned = F.transform(parts, lambda p: F.lower(F.regexp_replace(p, EDGE_PUNCT, "")))
    return F.filter(cleaned, lambda p: p != "")


def normalize_title(text) -> Column:
    """Lower-case, trim edge white space, collapse inner space/tab/newline runs to one space."""
    t = F.lower(_col(text))
    t = F.regexp_replace(t, r"^[ \t\n\r]+|[ \t\n\r]+$", "")
    return F.regexp_replace(t, TOKEN_SPLIT, " ")
