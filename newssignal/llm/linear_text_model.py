"""A linear classifier over hashed byte n-grams of whole texts.

The features of a text are the shares of its n-grams in 2^18 hash slots, so a model
has a fixed size and long and short texts weigh the same. It is fitted in one task
on a bounded sample; scoring is a table look-up for each n-gram.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 18
GRAM = 5
# Rows that a model is fitted on, at most.
TRAINING_ROWS = 3_000
STEPS = 60


def gram_slots(text: str | None) -> np.ndarray:
    """Hash slot of each run of five bytes, case ignored; a shorter text is padded."""
    raw = np.frombuffer((text or "").lower().encode().ljust(GRAM, b" "), np.uint8).astype(np.uint64)
    code = raw[: len(raw) - GRAM + 1].copy()
    for shift in range(1, GRAM):
        code |= raw[shift: len(raw) - GRAM + 1 + shift] << np.uint64(8 * shift)
    return ((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


@dataclass(frozen=True)
class TextModel:
    weights: np.ndarray  # (slots, classes)
    bias: np.ndarray  # (classes,)

    def probabilities(self, text: str | None) -> np.ndarray:
        """Probability of each class for a text; null counts as empty."""
        margin = self.weights[gram_slots(text)].mean(0) + self.bias
        grown = np.exp(margin - margin.max())
        return grown / grown.sum()


def _fit(texts: list[str], targets: np.ndarray) -> TextModel:
    """Softmax regression by full-batch steps with per-slot scaling (Adam)."""
    rows, slots, shares = [], [], []
    for i, text in enumerate(texts):
        slot, count = np.unique(gram_slots(text), return_counts=True)
        rows.append(np.full(len(slot), i, np.int32))
        slots.append(slot.astype(np.int32))
        shares.append((count / count.sum()).astype(np.float32))
    row, slot, share = map(np.concatenate, (rows, slots, shares))
    used, place = np.unique(slot, return_inverse=True)
    n, classes = targets.shape
    bias = np.log((targets.sum(0) + 0.5) / (n + 0.5 * classes))
    w = np.zeros((len(used), classes))
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        margin = np.stack([np.bincount(row, share * w[place, k], n) for k in range(classes)], 1) + bias
        grown = np.exp(margin - margin.max(1, keepdims=True))
        error = grown / grown.sum(1, keepdims=True) - targets
        grad = np.stack([np.bincount(place, share * error[row, k], len(used)) for k in range(classes)], 1) / n
        first, second = 0.9 * first + 0.1 * grad, 0.99 * second + 0.01 * grad**2
        w -= 2.0 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-6)
    weights = np.zeros((1 << SLOT_BITS, classes), np.float32)
    weights[used] = w
    return TextModel(weights, bias)


def fit_text_model(sample: DataFrame, classes: int) -> TextModel:
    """Fit on ``sample``: text and ``target``, an array with the probability of each class.

    The sample must be bounded, as one task holds it. Without rows, all classes are equally likely.
    """
    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*batches, pd.DataFrame({"text": [], "target": []})])
        if len(rows):
            model = _fit(rows["text"].tolist(), np.stack(rows["target"]))
            yield pd.DataFrame({"weights": [model.weights.tobytes()], "bias": [model.bias.tobytes()]})

    fitted = sample.select("text", "target").repartition(1).mapInPandas(fit, "weights binary, bias binary").collect()
    if not fitted:
        return TextModel(np.zeros((1 << SLOT_BITS, classes), np.float32), np.zeros(classes))
    return TextModel(np.frombuffer(fitted[0]["weights"], np.float32).reshape(-1, classes),
                     np.frombuffer(fitted[0]["bias"]))


def class_probabilities(text, model: TextModel):
    """Array column with the probability of each class of a text column."""

    @F.pandas_udf("array<double>")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.probabilities(t) for t in texts], dtype=object)

    return score.asNondeterministic()(text)
