"""Run a reference SQL query in DuckDB over the same Parquet tables and compare results."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["articles", "responses", "bars_daily", "bars_hourly", "lexicon", "modifiers"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, places: int):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, bool) or v is None:
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places)
    if isinstance(v, int):
        return float(v)
    return v


def normalised(rows, places: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=repr)


def run_sql(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(tables_dir)
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def assert_same(spark_df, tables_dir: str, sql: str, places: int = 9) -> int:
    """Spark and DuckDB give the same multiset of rows, at least one, under the same column names."""
    cols, expected = run_sql(tables_dir, sql)
    assert expected, "nothing to compare: the reference query has no rows here"
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalised([tuple(r) for r in spark_df.collect()], places)
    want = normalised(expected, places)
    if got != want:
        missing = [r for r in want if r not in set(got)][:5]
        extra = [r for r in got if r not in set(want)][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected\nmissing: {missing}\nextra: {extra}"
        )
    return len(got)
