"""Which response bodies count, and the tables made of them; all bodies are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from newssignal.plans.datasets import archive_union, slice_coverage_report
from newssignal.sources.responses import parsed_bodies
from newssignal.sources.tables import RESPONSES_SCHEMA
from tests import builders

GOOD = '{"articles":[{"title":"a"}]}'
BODIES = [
    GOOD, GOOD + " \n\t", " " + GOOD, "{}", '{"articles":[]}', '{"meta":{"articles":[]}}', '{"x":[{"articles":3}]}',
    '{"a":"\\"articles\\": 1"}', '{"articles":[{"title":"a\tb"}]}', '{"articles":[{"title":{"a":[1,2]}}]}', '{"x\t":1}',
    GOOD + ',"x":1', GOOD + "," + GOOD, GOOD + "],[{}", GOOD + ',"end":1}', GOOD + ']},{"bodies":[' + GOOD, GOOD + "x", GOOD + "}",
    GOOD + "/*c*/", GOOD[:-1], '{"articles":null}', '{"articles":5}', '{"articles":"[]"}', '{"articles":{"a":1}}',
    '{"articles":[null]}', '{"articles":[{}, 5]}', '{"articles":[[]]}', "[]", '[{"articles":[]}]', "5", '""', "", "null", None,
    "{'articles':[]}", '{"articles":[{"title":"\\q"}]}', '{"a":1,}', '{"articles":[],"b":NaN}', '{"a":01}', '{"a":1 "b":2}',
    '{"a":"\\u12"}', '<html>{"articles":[]}</html>',
]


def articles_of(body):
    """The article objects of a body by a strict reader, or None where it must be rejected."""
    def refuse(constant):
        raise ValueError(constant)

    try:
        document = json.loads(body or "", strict=False, parse_constant=refuse)
    except ValueError:
        return None
    if not isinstance(document, dict):
        return None
    articles = document.get("articles", [])
    return articles if isinstance(articles, list) and all(isinstance(a, dict) for a in articles) else None


def test_exactly_the_allowed_bodies_are_accepted(spark):
    rows = parsed_bodies(spark.createDataFrame(list(enumerate(BODIES)), "response_id long, body string")).collect()
    expected = {i: None if (found := articles_of(b)) is None else len(found) for i, b in enumerate(BODIES)}
    assert {r.response_id: r.n_articles for r in rows} == expected
    assert {r.response_id for r in rows if r.accepted} == {i for i, n in expected.items() if n is not None}


def responses(spark):
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    three = json.dumps({"articles": [{"title": t, "domain": "d.example"} for t in "xyz"]})
    rows = [
        (1, "a", 1, three), (2, "a", 2, GOOD), (3, "a", 3, "oops"), (4, "b", 1, GOOD + ',"x":1'), (5, "c", 1, "{}"),
        (6, "c", 1, three), (7, "d", 5, GOOD), (8, "d", 4, three),
    ]
    return spark.createDataFrame(
        [(i, start, "day", query, start + dt.timedelta(hours=h), body) for i, query, h, body in rows], RESPONSES_SCHEMA
    )


def test_slice_coverage_follows_the_latest_accepted_fetch(spark):
    report = slice_coverage_report(responses(spark), cap=3).drop("slice_unit", "slice_start")
    assert {r["query"]: tuple(r)[1:] for r in report.collect()} == {
        "a": (3, 2, 2, 1, False, False), "b": (1, 0, None, None, None, True), "c": (2, 2, 6, 3, True, True), "d": (2, 2, 7, 1, False, False),
    }


def test_archive_union_keeps_every_row(spark):
    archive = builders.articles(spark, [{"title": "x", "domain": "d.example"}] * 2)
    rows = archive_union(archive, responses(spark)).collect()
    found = sorted((r.source, r.title, r.domain or "", r.fetched_at.hour) for r in rows)
    assert found == sorted(
        [("archive", "x", "d.example", 0)] * 2 + [("response", t, "d.example", h) for h in (1, 1, 4) for t in "xyz"]
        + [("response", "a", "", 2), ("response", "a", "", 5)]
    )
    assert {r.theme for r in rows if r.source == "response"} == {None}
