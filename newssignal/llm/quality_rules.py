"""Quality rules: exact counts of each text and a boosted-tree verdict learned from labelled documents.

Two fixed rules reject a document outright: fewer than 50 words, or more than half
of its words inside three-word windows that repeat. The rest is judged by
gradient-boosted trees over ten statistics of the whole text, trained on a bounded
sample of labelled documents. Quality can't rise with symbols per word, repeated
lines or repeated words. Scoring happens beside the text in one scan, without a
shuffle or a join.

Null and empty texts have no words and are rejected. Documents are judged one by
one, so repeated rows get equal verdicts, and other columns pass through unread.
Without labelled documents of both kinds only the fixed rules decide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newssignal.llm.tables import read_table, sample_ids
from newssignal.llm.text_stats import COUNTS, FEATURES, describe
from newssignal.llm.trees import Trees, fit_trees

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Labelled documents that the trees are fitted on.
TRAINING_ROWS = 10_000
# Documents with a smaller probability of being good are rejected.
MIN_QUALITY = 0.3

_REPORT = ", ".join(f"{name} long" for name in COUNTS) + ", quality double, base_failed boolean, kept boolean"


def text_features(text: Column) -> Column:
    """The model's statistics of a text as an array of doubles."""

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([describe(t)[1] for t in texts])

    return features(text)


def train_quality_trees(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Trees | None:
    """Fit the trees on at most ``rows`` labelled documents; None when one kind of label is missing."""
    known = labels.where(F.col("quality").isNotNull())
    chosen = sample_ids(known, "doc_id", rows).join(known.select("doc_id", "quality"), "doc_id")
    sample = docs.select("doc_id", "text").join(
        F.broadcast(chosen.groupBy("doc_id").agg(F.min("quality").alias("quality"))), "doc_id"
    ).select("quality", text_features(F.col("text")).alias("x"))
    found = sample.limit(rows).toPandas()
    if found["quality"].nunique() < 2:
        return None
    return fit_trees(np.stack(found["x"]), found["quality"].to_numpy(float), list(FEATURES.values()))


def quality_report(text: Column, model: Trees | None, min_quality: float = MIN_QUALITY) -> Column:
    """Struct of the counts, the model's probability, ``base_failed`` and ``kept``."""

    @F.pandas_udf(_REPORT)
    def report(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            found = [describe(t) for t in texts]
            out = pd.DataFrame([c for c, _ in found], columns=list(COUNTS), dtype=np.int64)
            x = np.array([f for _, f in found]).reshape(-1, len(FEATURES))
            out["quality"] = model.score(x) if model else 1.0
            out["base_failed"] = (out["n_words"] < MIN_WORDS) | (
                100 * out["n_repeat_words"] > MAX_REPEATED_PERCENT * out["n_words"]
            )
            out["kept"] = ~out["base_failed"] & (out["quality"] >= min_quality)
            yield out

    # counted as expensive: a later filter must not run it a second time
    return report.asNondeterministic()(text)


def with_quality(docs: DataFrame, model: Trees | None, name: str = "report",
                 min_quality: float = MIN_QUALITY) -> DataFrame:
    """``docs`` with the quality report of each text in the struct column ``name``."""
    return docs.withColumn(name, quality_report(F.col("text"), model, min_quality))


def run_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, fixed-rule result and final verdict for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_quality_trees(docs, read_table(spark, tables_dir, "labels"))
    return with_quality(docs, model).select("doc_id", "report.*")
