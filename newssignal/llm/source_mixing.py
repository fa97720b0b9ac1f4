"""Rates at which documents enter a training mix so that its domains reach target shares.

Which domain a document belongs to is known only for a labelled few. A classifier
fitted on these gives every document a probability for each domain, so it counts for
each in part. The rates (expected copies, never negative) then solve a least-squares
problem: the expected tokens of each domain should equal its target, or as much of it
as the domain can fill.

Very many rates can come equally close, so a small weight on their distance from 1 picks
the most even ones. The best rates are then a single gradient step from 1, projected to the
allowed range: a document's rate follows from its probabilities and one number for each
domain. Every step of the search for these few numbers is one aggregation over all
documents, which tries several lengths of a Newton step at once; it ends when the gradient
is gone. The less weight on even rates, the closer the totals come to the targets and the
more documents are left out, clean ones with a little doubt about them included.

Null and empty texts have no tokens, keep the rate 1, and change no total. Documents are
rated one by one, so repeated rows get equal rates. Very long texts are classified whole.
Without labels every domain is equally likely. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newssignal.llm.linear_text_model import TRAINING_ROWS, TextModel, class_probabilities, fit_text_model
from newssignal.llm.tables import read_table, sample_ids
from newssignal.session import stored

# Tokens that each domain should have in the mix, relative to all tokens of the input.
TARGETS = {"good": 1.0, "poor": 0.03, "toxic": 0.0}
# No document, and no domain as a whole, is repeated more often.
MAX_RATE = 4.0
# Least weight of even rates, at which they don't keep the totals from their targets. At 1e-3 few documents are left out.
EVENNESS = 1e-8
LENGTHS = tuple(4.0**-k for k in range(10))
MOST_STEPS = 40
CLOSE_ENOUGH = 1e-6


def label_domains(labels: DataFrame) -> DataFrame:
    """doc_id and domain: toxic, else poor or good by the quality label; rows without labels are left out."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(
        F.col("quality") == 1, "good"
    )
    return labels.groupBy("doc_id").agg(F.min(domain).alias("domain")).where(F.col("domain").isNotNull())


def train_domains(docs: DataFrame, domains: DataFrame, names: list[str], rows: int = TRAINING_ROWS) -> TextModel:
    """Fit the domain classifier on at most ``rows`` labelled documents."""
    chosen = sample_ids(domains, "doc_id", rows).join(domains, "doc_id")
    target = F.array(*[(F.col("domain") == name).cast("double") for name in names])
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", target.alias("target"))
    return fit_text_model(sample.limit(rows), len(names))


def n_tokens(text: Column) -> Column:
    """Words between ASCII white space; null counts as empty."""
    words = F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+")
    return F.size(F.filter(words, lambda w: w != "")).cast("long")


def _slope(turn: Column, size: int) -> Column:
    """A document's share of each domain times that domain's number."""
    return sum((F.element_at("shares", i + 1) * F.element_at(turn, i + 1) for i in range(size)), F.lit(0.0))


def _rate(slope: Column) -> Column:
    """One gradient step from 1, within 0 and ``MAX_RATE``."""
    return F.least(F.lit(MAX_RATE), F.greatest(F.lit(0.0), 1 - slope))


def _numbers(values: np.ndarray) -> Column:
    return F.array(*[F.lit(float(v)) if np.ndim(v) == 0 else _numbers(v) for v in values])


def _try_out(members: DataFrame, turns: list[np.ndarray], total: float) -> list[tuple[np.ndarray, float, np.ndarray]]:
    """For each turn the tokens of each domain, the dual value and its curvature, relative to ``total``.

    The turns enter as rows, not as constants of the expressions, so all steps share one compiled plan.
    """
    size = len(turns[0])
    tried = members.select("n_tokens", "shares", F.posexplode(_numbers(np.array(turns))).alias("trial", "turn"))
    tried = tried.select("trial", "shares", (F.col("n_tokens") / total).alias("weight"), _slope(F.col("turn"), size).alias("slope"))
    slope, weight = F.col("slope"), F.col("weight")
    share = [F.element_at("shares", i + 1) for i in range(size)]
    free = F.when((slope < 1) & (slope > 1 - MAX_RATE), weight).otherwise(0.0)
    # the integral of the rate over the slope
    value = F.when(slope >= 1, 0.5).when(slope <= 1 - MAX_RATE, MAX_RATE * slope + (MAX_RATE - 1) ** 2 / 2).otherwise(slope - slope**2 / 2)
    sums = [F.sum(_rate(slope) * weight * s) for s in share] + [F.sum(weight * value)] + [F.sum(free * a * b) for a in share for b in share]
    rows = [np.array(row[1:], float) for row in sorted(tried.groupBy("trial").agg(*sums).collect())]
    return [(row[:size], float(row[size]), row[size + 1:].reshape(size, size)) for row in rows]


def fit_rates(members: DataFrame, targets: list[float], evenness: float = EVENNESS) -> tuple[np.ndarray, np.ndarray, float]:
    """The number of each domain, the expected tokens reached, and their distance from the targets.

    ``members`` holds n_tokens and ``shares``. Totals and distance are relative to all tokens.
    The weight on even rates falls step by step to ``evenness``, as each solution is a good
    start for the next.
    """
    size = len(targets)
    held = members.agg(F.sum("n_tokens"), *[F.sum(F.col("n_tokens") * F.element_at("shares", i + 1)) for i in range(size)]).first()
    total, turn = float(held[0] or 0), np.zeros(size)
    if not total:
        return turn, np.zeros(size), 0.0
    wanted = np.minimum(np.array(targets), MAX_RATE * np.array(held[1:], float) / total)

    reached, value, curvature = _try_out(members, [turn], total)[0]
    weight, before = max(0.1, evenness), np.inf

    def height(turn: np.ndarray, value: float) -> float:
        """What the rates maximise, by the dual of the least-squares problem."""
        return value - wanted @ turn - weight * (turn @ turn) / 2

    while True:
        for _ in range(MOST_STEPS):
            gradient = reached - wanted - weight * turn
            if np.abs(gradient).max() <= CLOSE_ENOUGH:
                break
            step = np.linalg.solve(curvature + weight * np.eye(size), gradient)
            turns = [turn + length * step for length in LENGTHS]
            trials = _try_out(members, turns, total)
            heights = [height(t, trial[1]) for t, trial in zip(turns, trials, strict=True)]
            if max(heights) <= height(turn, value):
                break
            best = int(np.argmax(heights))
            turn, (reached, value, curvature) = turns[best], trials[best]
        distance = float(np.linalg.norm(reached - wanted))
        if weight <= evenness or (weight <= 1e-6 and distance > 0.99 * before):
            return turn, reached, distance
        weight, before = max(weight / 10, evenness), distance


def domain_members(docs: DataFrame, model: TextModel) -> DataFrame:
    """``docs`` with n_tokens and ``shares``, the probability of each domain, in place of other columns."""
    return docs.select(
        "doc_id", n_tokens(F.col("text")).alias("n_tokens"), class_probabilities(F.col("text"), model).alias("shares")
    )


def mixing_rates(members: DataFrame, targets: dict[str, float] | None = None, evenness: float = EVENNESS) -> DataFrame:
    """``members`` with the ``rate`` of each document, and ``distance``, how far the mix stays from its targets."""
    turn, _, distance = fit_rates(members, list((targets or TARGETS).values()), evenness)
    rate = F.when(F.col("n_tokens") > 0, _rate(_slope(_numbers(turn), len(turn)))).otherwise(1.0)
    return members.withColumn("rate", rate).withColumn("distance", F.lit(distance))


def copies(rate: Column, key: Column) -> Column:
    """Whole number of copies with the rate as its mean, drawn by a hash of ``key``."""
    draw = F.pmod(F.xxhash64(key, F.lit("copies")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return F.floor(rate + draw).cast("int")


def run_source_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens, domain probabilities and mixing rate of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_domains(docs, label_domains(read_table(spark, tables_dir, "labels")), list(TARGETS))
    rated = mixing_rates(stored(domain_members(docs, model), "domain-members"))
    named = [F.element_at("shares", i + 1).alias(f"share_{name}") for i, name in enumerate(TARGETS)]
    return rated.select("doc_id", "n_tokens", *named, "rate", "distance")
