"""Shared DuckDB SQL fragments for the reference queries that test the jobs.

Each job module keeps its own reference query as a top-level ``*_SQL`` constant,
built from these common table expressions over views named like the input
tables (articles, responses, bars_daily, bars_hourly, lexicon, modifiers).
"""

from __future__ import annotations

# NaN is tested through its text form: DuckDB may fold isnan() to false from
# Parquet column statistics that do not record NaN values.


def with_ctes(*parts: str) -> str:
    """Join CTE bodies ("name AS (...)") and a final SELECT into one statement."""
    *ctes, final = parts
    if not ctes:
        return final.strip() + "\n"
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n" + final.strip() + "\n"


# Articles with a strictly parsed seen time (null when malformed).
VALID_CTE = r"""
valid AS (
  SELECT *, CASE WHEN regexp_full_match(seendate, '[0-9]{8}T[0-9]{6}Z')
                 THEN try_strptime(seendate, '%Y%m%dT%H%M%SZ') END AS seen_ts
  FROM articles)
"""

ENGLISH_CTE = r"""
english AS (SELECT * FROM valid WHERE seen_ts IS NOT NULL AND language = 'English')
"""

# One row per exact title: earliest seen_ts, then domain, then url.
PREPARED_CTE = r"""
prepared AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY title
      ORDER BY seen_ts, domain, url, url_mobile NULLS FIRST, seendate NULLS FIRST,
               socialimage NULLS FIRST, language NULLS FIRST, sourcecountry NULLS FIRST,
               theme NULLS FIRST, fetched_at NULLS FIRST) AS rn
    FROM english) WHERE rn = 1)
"""


def score_ctes(source: str) -> list[str]:
    """CTEs ``titles``, ``toks``, ``sums``, ``scores`` over the distinct titles of ``source``."""
    punct = r"[\x21-\x2F\x3A-\x40\x5B-\x60\x7B-\x7E]"
    return [
        f"titles AS (SELECT DISTINCT title FROM {source})",
        rf"""toks AS (
  SELECT title, lower(regexp_replace(t, '^{punct}+|{punct}+$', '', 'g')) AS token
  FROM (SELECT title, unnest(regexp_split_to_array(title, '[ \t\n\r]+')) AS t
        FROM titles WHERE title IS NOT NULL) x)""",
        "sums AS (SELECT title, sum(valence) AS s FROM toks JOIN lexicon USING (token) GROUP BY title)",
        """scores AS (
  SELECT titles.title,
         CASE WHEN titles.title IS NOT NULL THEN
           CAST(round(coalesce(s, 0) / sqrt(coalesce(s, 0) * coalesce(s, 0) + 15), 4) AS DECIMAL(5,4))
         END AS sentiment
  FROM titles LEFT JOIN sums ON titles.title = sums.title)""",
    ]


SCORED_CTES = [
    VALID_CTE, ENGLISH_CTE, PREPARED_CTE, *score_ctes("prepared"),
    "scored AS (SELECT prepared.*, scores.sentiment FROM prepared LEFT JOIN scores ON prepared.title = scores.title)",
]

DAILY_BUCKETS_CTE = """
buckets AS (
  SELECT CAST(seen_ts AS DATE) AS date, domain, count(*) AS count,
         coalesce(sum(sentiment), 0) AS daily_sentiment
  FROM scored GROUP BY 1, 2)
"""

HOURLY_BUCKETS_CTE = """
hbuckets AS (
  SELECT date_trunc('hour', seen_ts) AS date, domain, count(*) AS count,
         coalesce(sum(sentiment), 0) AS daily_sentiment
  FROM scored GROUP BY 1, 2)
"""


def top_cte(name: str, buckets: str, k: int = 10, year: int = 2023) -> str:
    return f"""
{name} AS (
  SELECT domain, count, rank FROM (
    SELECT domain, count, CAST(row_number() OVER (ORDER BY count DESC, domain) AS INTEGER) AS rank
    FROM (SELECT domain, year(max(date)) AS max_year, count(*) AS count FROM {buckets} GROUP BY domain)
    WHERE max_year = {year}) WHERE rank <= {k})
"""


# Price features per symbol and trading day (rounded closes, row offsets).
PRICE_FEATURES_CTES = [
    """pf0 AS (
  SELECT symbol, price_date, round(CASE WHEN (lower(CAST(close AS VARCHAR)) = 'nan') THEN NULL ELSE close END * 100) / 100 AS close, volume
  FROM bars_daily)""",
    """pf1 AS (
  SELECT *, lead(close) OVER w AS lead_price, lag(close) OVER w AS prev
  FROM pf0 WINDOW w AS (PARTITION BY symbol ORDER BY price_date))""",
    """pf2 AS (
  SELECT symbol, price_date, close, volume, lead_price,
         (CASE WHEN prev <> 0 THEN close / prev END) - 1 > 0 AS up_down,
         (CASE WHEN close <> 0 THEN lead_price / close END) - 1 > 0 AS lead_up_down
  FROM pf1)""",
    """pf AS (
  SELECT *, CASE WHEN lead_up_down THEN 'green' ELSE 'red' END AS day_color FROM pf2
  WHERE close IS NOT NULL AND volume IS NOT NULL AND lead_price IS NOT NULL
    AND up_down IS NOT NULL AND lead_up_down IS NOT NULL)""",
]

# Daily bars with the unrounded close-to-close direction.
DAILY_DIRECTION_CTES = [
    """dd0 AS (
  SELECT symbol, price_date, CASE WHEN (lower(CAST(close AS VARCHAR)) = 'nan') THEN NULL ELSE close END AS close, volume FROM bars_daily)""",
    """dd AS (
  SELECT * FROM (
    SELECT symbol, price_date, close, volume,
           close > lag(close) OVER (PARTITION BY symbol ORDER BY price_date) AS up_down
    FROM dd0)
  WHERE close IS NOT NULL AND volume IS NOT NULL AND up_down IS NOT NULL)""",
]


def snapshot_cte(hour: int = 11) -> str:
    return f"""
snap AS (
  SELECT h.symbol, h.date, h.open_11am, dd.close, dd.up_down,
         CASE WHEN dd.up_down THEN 'green' ELSE 'red' END AS day_color
  FROM (SELECT DISTINCT symbol, CAST(open_time AS DATE) AS date,
               CASE WHEN (lower(CAST(open AS VARCHAR)) = 'nan') THEN NULL ELSE open END AS open_11am
        FROM bars_hourly WHERE hour(open_time) = {hour}) h
  JOIN dd ON dd.symbol = h.symbol AND dd.price_date = h.date
  WHERE h.open_11am IS NOT NULL)
"""


def confusion_select(keys: str, pred: str, truth: str, source: str) -> str:
    """Confusion counts and half-even 2-place accuracy per key."""
    return f"""
SELECT {keys}, tn, fp, fn, tp, round_even((tn + tp) * 100.0 / (tn + fp + fn + tp), 0) / 100 AS accuracy
FROM (
  SELECT {keys},
         count(*) FILTER (WHERE NOT ({pred}) AND NOT ({truth})) AS tn,
         count(*) FILTER (WHERE ({pred}) AND NOT ({truth})) AS fp,
         count(*) FILTER (WHERE NOT ({pred}) AND ({truth})) AS fn,
         count(*) FILTER (WHERE ({pred}) AND ({truth})) AS tp
  FROM {source} GROUP BY {keys})
"""
