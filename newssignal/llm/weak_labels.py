"""A quality classifier that needs no labelled documents.

Seven simple labellers each call a document good, bad or neither. They overlap and
err, so expectation-maximisation estimates from their votes alone how accurate each
is. It sees the vote patterns of all documents with their counts, at most 3^7 rows.
The posteriors are the labels that a linear text classifier learns from, on a bounded
sample. Its score and the posterior together decide whether a document is kept.

Null and empty texts have no words and get bad votes. Documents are judged one by
one, so repeated rows get equal results. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newssignal.llm.linear_text_model import TRAINING_ROWS, TextModel, fit_text_model
from newssignal.llm.tables import read_table, sample_ids
from newssignal.llm.text_stats import describe

# statistic, (at least, at most) for a bad vote, (at least, at most) for a good vote
_FREE = float("inf")
LABELLERS = {
    "length": ("n_words", (0, 20), (50, _FREE)),
    "symbols": ("symbols", (0.1, _FREE), (0, 0.02)),
    "marks": ("marks", (0.1, _FREE), (0, 0.07)),
    "repeats": ("repeats", (0.5, _FREE), (0, 0.2)),
    "duplicate_lines": ("lines", (0.3, _FREE), (0, 0.05)),
    "word_length": ("chars", (14, _FREE), (3, 10)),
    "variety": ("distinct", (0, 0.15), (0.3, 1)),
}
MIN_KEEP = 0.3
EM_STEPS = 100


def mark_share(text: str, chars: int) -> float:
    """Share of a text's visible characters that are ASCII digits, punctuation or symbols."""
    codes = np.frombuffer(text.encode(), np.uint8)
    marks = (codes > 32) & (codes < 127) & ((codes | 32) - 97 > 25)
    return int(marks.sum()) / max(chars, 1)


def votes_of(text: str | None) -> list[int]:
    """-1 bad, 0 no opinion or 1 good from each labeller."""
    counts, features = describe(text)
    seen = {
        "n_words": counts[0], "chars": features[1], "symbols": features[2], "lines": features[3],
        "repeats": features[4], "distinct": features[5], "marks": mark_share(text or "", counts[1]),
    }
    return [
        -1 if bad[0] <= seen[name] <= bad[1] else int(good[0] <= seen[name] <= good[1])
        for name, bad, good in LABELLERS.values()
    ]


def heuristic_votes(text: Column) -> Column:
    """The votes on a text as an array."""

    @F.pandas_udf("array<int>")
    def vote(texts: pd.Series) -> pd.Series:
        return pd.Series([votes_of(t) for t in texts], dtype=object)

    return vote.asNondeterministic()(text)


def estimate_accuracies(patterns: np.ndarray, counts: np.ndarray, steps: int = EM_STEPS) -> np.ndarray:
    """Log-likelihood ratios good : bad, one row for each labeller and one column for each vote -1, 0, 1.

    The last row holds the log odds of a good document. Expectation-maximisation
    starts from the majority of the votes and smooths every share by one document.
    """
    width = patterns.shape[1]
    good = 1 / (1 + np.exp(-patterns.sum(1).astype(float)))
    for _ in range(steps):
        ratios = np.zeros((width + 1, 3))
        for j in range(width):
            for vote in (-1, 0, 1):
                match = patterns[:, j] == vote
                up = (counts * good)[match].sum() + 1
                down = (counts * (1 - good))[match].sum() + 1
                ratios[j, vote + 1] = np.log(up / ((counts * good).sum() + 3)) - np.log(
                    down / ((counts * (1 - good)).sum() + 3)
                )
        ratios[width] = np.log(((counts * good).sum() + 1) / ((counts * (1 - good)).sum() + 1))
        good = posteriors(patterns, ratios)
    return ratios


def posteriors(votes: np.ndarray, ratios: np.ndarray) -> np.ndarray:
    """Probability that a document with each row of votes is good."""
    odds = ratios[-1, 0] + ratios[np.arange(votes.shape[1]), votes + 1].sum(1)
    return 1 / (1 + np.exp(-odds))


def learn_labellers(docs: DataFrame) -> np.ndarray:
    """Estimate the labellers' accuracies from the votes on all documents."""
    seen = docs.select(heuristic_votes(F.col("text")).alias("votes")).groupBy("votes").count().collect()
    if not seen:
        return np.zeros((len(LABELLERS) + 1, 3))
    return estimate_accuracies(np.array([r["votes"] for r in seen]), np.array([r["count"] for r in seen], float))


def train_classifier(docs: DataFrame, ratios: np.ndarray, rows: int = TRAINING_ROWS) -> TextModel:
    """Fit the text classifier on at most ``rows`` documents with their posteriors as targets."""

    @F.pandas_udf("array<double>")
    def targets(texts: pd.Series) -> pd.Series:
        good = posteriors(np.array([votes_of(t) for t in texts]).reshape(-1, len(LABELLERS)), ratios)
        return pd.Series([[1 - g, g] for g in good], dtype=object)

    chosen = F.broadcast(sample_ids(docs, "doc_id", rows))
    sample = docs.select("doc_id", "text").join(chosen, "doc_id").select("text").limit(rows)
    return fit_text_model(sample.withColumn("target", targets(F.col("text"))), 2)


def score_documents(docs: DataFrame, ratios: np.ndarray, model: TextModel, min_keep: float = MIN_KEEP) -> DataFrame:
    """doc_id, ``posterior`` of the votes, ``score`` of the classifier and ``kept``, by their mean."""

    @F.pandas_udf("posterior double, score double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            votes = np.array([votes_of(t) for t in texts]).reshape(-1, len(LABELLERS))
            yield pd.DataFrame({
                "posterior": posteriors(votes, ratios), "score": [float(model.probabilities(t)[1]) for t in texts],
            })

    judged = docs.select("doc_id", judge.asNondeterministic()(F.col("text")).alias("j")).select("doc_id", "j.*")
    return judged.withColumn("kept", (F.col("posterior") + F.col("score")) / 2 >= min_keep)


def run_weak_label_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Posterior, classifier score and verdict for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ratios = learn_labellers(docs)
    return score_documents(docs, ratios, train_classifier(docs, ratios))
