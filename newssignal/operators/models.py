"""Per-symbol direction classifiers with a chronological train/test split.

Training is the one step that needs an iterative solver: each symbol's training
rows (one per trading day, so bounded by the calendar) are fitted with an
L2-regularised logistic regression by Newton's method inside ``applyInPandas``.
The fitted coefficients form a small table that is stored, and the held-out
rows are scored in the JVM with an array dot product, so Python never touches
the test rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MIN_ROWS = 10
TRAIN_SHARE = 0.8
L2 = 1.0
NEWTON_STEPS = 50

MODEL_SCHEMA = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("weights", T.ArrayType(T.DoubleType())),
    T.StructField("train_rows", T.LongType()),
])


def chronological_split(rows: DataFrame, order: str, share: float = TRAIN_SHARE,
                        min_rows: int = MIN_ROWS) -> DataFrame:
    """Add ``is_train``: the first floor(share x n) rows of each symbol; symbols under min_rows dropped."""
    w = Window.partitionBy("symbol").orderBy(order)
    n = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    df = rows.withColumn("_rn", F.row_number().over(w)).withColumn("_n", n)
    df = df.where(F.col("_n") >= min_rows)
    return df.withColumn("is_train", F.col("_rn") <= F.floor(F.col("_n") * share)).drop("_rn", "_n")


def fit_logistic(x: np.ndarray, y: np.ndarray, l2: float = L2, steps: int = NEWTON_STEPS) -> tuple[float, np.ndarray]:
    """Newton's method for L2-regularised logistic regression (intercept not penalised).

    When all labels agree the intercept is set so the model predicts that label
    with certainty 1 - 1e-6, whatever the features.
    """
    n, k = x.shape
    if y.min() == y.max():
        p = 1 - 1e-6 if y[0] == 1 else 1e-6
        return float(np.log(p / (1 - p))), np.zeros(k)
    xb = np.hstack([np.ones((n, 1)), x])
    beta = np.zeros(k + 1)
    penalty = np.eye(k + 1) * l2
    penalty[0, 0] = 0.0
    for _ in range(steps):
        p = 1.0 / (1.0 + np.exp(-(xb @ beta)))
        grad = xb.T @ (p - y) + penalty @ beta
        hess = (xb.T * (p * (1 - p))) @ xb + penalty + np.eye(k + 1) * 1e-9
        step = np.linalg.solve(hess, grad)
        beta -= step
        if np.max(np.abs(step)) < 1e-10:
            break
    return float(beta[0]), beta[1:]


def _fitter(features: Sequence[str], label: str):
    cols = list(features)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_order")
        x = pdf[cols].to_numpy(dtype=float) if cols else np.zeros((len(pdf), 0))
        y = pdf[label].astype(float).to_numpy()
        intercept, weights = fit_logistic(x, y)
        return pd.DataFrame({
            "symbol": [pdf["symbol"].iloc[0]], "intercept": [intercept],
            "weights": [weights.tolist()], "train_rows": [len(pdf)],
        })

    return fit


def train_models(rows: DataFrame, features: Sequence[str], label: str, order: str) -> DataFrame:
    """One fitted model per symbol from its training rows."""
    # Features get positional names: outlet names contain dots.
    names = [f"f{i}" for i in range(len(features))]
    train = rows.where(F.col("is_train")).select(
        "symbol", F.col(order).alias("_order"),
        *[F.col(f"`{c}`").cast("double").alias(n) for c, n in zip(features, names)],
        F.col(label).cast("int").alias(label),
    )
    return train.groupBy("symbol").applyInPandas(_fitter(names, label), MODEL_SCHEMA)


def score(rows: DataFrame, models: DataFrame, features: Sequence[str], label: str, order: str) -> DataFrame:
    """(symbol, date, label, probability, prediction) for each held-out row."""
    test = rows.where(~F.col("is_train"))
    x = F.array(*[F.col(f"`{c}`").cast("double") for c in features]) if features else F.array().cast("array<double>")
    dot = F.aggregate(F.zip_with("weights", x, lambda w, v: w * v), F.lit(0.0), lambda acc, v: acc + v)
    prob = 1 / (1 + F.exp(-(F.col("intercept") + dot)))
    return test.join(models, "symbol", "inner").select(
        "symbol", F.col(order).alias("date"), F.col(label).alias("label"),
        prob.alias("probability"), (prob >= 0.5).alias("prediction"),
    )


def direction_model(rows: DataFrame, features: Sequence[str], label: str, order: str,
                    model_path: str | None = None) -> DataFrame:
    """Split, train per symbol, optionally store the models, and score the held-out rows."""
    split = chronological_split(rows.where(F.col(label).isNotNull()), order)
    models = train_models(split, features, label, order)
    if model_path is not None:
        models.write.mode("overwrite").parquet(model_path)
        models = rows.sparkSession.read.parquet(model_path)
    return score(split, models, features, label, order)
