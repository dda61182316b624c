"""Document quality by ordinal regression on graded ratings.

One set of weights over hashed character trigrams is shared by all grades;
ordered thresholds cut the resulting value into grades (a cumulative-link, or
proportional-odds, model). That gives an expected grade and the probability of
reaching each grade, which is what a selection needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .samples import in_fold, labelled

BUCKETS = 1 << 14
# Besides trigrams: share of words repeating the one before, words per character, text length.
EXTRA = 4


def _trigrams(text: bytes) -> np.ndarray:
    """The bucket of each character trigram (of bytes) of a text."""
    b = np.frombuffer(text, np.uint8).astype(np.uint32)
    return ((b[:-2] * 961 + b[1:-1] * 31 + b[2:]) * np.uint32(2654435761)) >> np.uint32(18) if len(b) > 2 else b[:0]


def _extra(text: bytes) -> np.ndarray:
    words = text.split()
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    return np.array([1.0, repeats / (len(words) + 1), 5 * len(words) / (len(text) + 1), np.log1p(len(text)) / 10])


@dataclass(frozen=True)
class OrdinalModel:
    """``weights`` over trigram buckets and extra features, and rising ``thresholds`` between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def value(self, text: str | None) -> float:
        raw = (text or "").encode()
        grams = _trigrams(raw)
        total = float(self.weights[grams].sum()) / max(1, len(grams))
        return total + float(self.weights[BUCKETS:] @ _extra(raw))

    def tails(self, texts) -> np.ndarray:
        """For each text, the probability of reaching grade 1, 2, ... (each at most the one before)."""
        values = np.array([self.value(t) for t in texts], dtype="float64").reshape(-1, 1)
        return 1 / (1 + np.exp(-np.clip(values - self.thresholds, -30, 30)))


def _thresholds(cuts: np.ndarray) -> np.ndarray:
    """Rising thresholds from the first one and the logarithms of the gaps after it."""
    return np.cumsum(np.concatenate([cuts[:1], np.exp(cuts[1:])]))


def likelihood(value: np.ndarray, thresholds: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The log probability of each row's grade, and its derivatives by the row's value and by each threshold.

    A grade's probability is that of reaching it less that of reaching the next one.
    """
    n, rows = len(value), np.arange(len(value))
    tails = 1 / (1 + np.exp(-np.clip(value[:, None] - thresholds, -30, 30)))
    tails = np.concatenate([np.ones((n, 1)), tails, np.zeros((n, 1))], 1)
    low, high = tails[rows, label], tails[rows, label + 1]
    chance = np.maximum(low - high, 1e-12)
    push = np.zeros((n, len(thresholds) + 2))
    push[rows, label] -= low * (1 - low) / chance
    push[rows, label + 1] += high * (1 - high) / chance
    return np.log(chance), 1 - low - high, push[:, 1:-1]


def fit(sample: DataFrame, grades: int, rounds: int = 300, rate: float = 0.05, penalty: float = 1e-6) -> OrdinalModel:
    """Fit on ``text, label`` rows with labels from 0 to ``grades - 1``.

    ``sample`` must be of bounded size: it is brought to the driver as hashed
    counts and fitted there by gradient steps with adaptive rates. Without any
    rows, all texts get the same middling grade.
    """

    @F.pandas_udf("buckets array<int>, shares array<float>, extra array<float>")
    def features(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            raw = t.encode()
            buckets, counts = np.unique(_trigrams(raw), return_counts=True)
            rows.append((buckets.astype("int32"), (counts / max(1, counts.sum())).astype("float32"), _extra(raw).astype("float32")))
        return pd.DataFrame(rows, columns=["buckets", "shares", "extra"])

    got = sample.select("label", features("text").alias("f")).select("label", "f.*").toArrow()
    n, thresholds = got.num_rows, np.linspace(-0.5, 0.5, grades - 1) if grades > 2 else np.zeros(1)
    weights = np.zeros(BUCKETS + EXTRA)
    if not n:
        return OrdinalModel(weights, thresholds)
    label = got["label"].to_numpy()
    columns = got["buckets"].combine_chunks()
    row = np.repeat(np.arange(n), np.diff(columns.offsets.to_numpy()))
    bucket, share = columns.flatten().to_numpy(), got["shares"].combine_chunks().flatten().to_numpy()
    extra = got["extra"].combine_chunks().flatten().to_numpy().reshape(n, EXTRA)
    state = np.concatenate([weights, thresholds[:1], np.log(np.diff(thresholds))])  # gaps stay positive
    mean, spread = np.zeros_like(state), np.zeros_like(state)
    for step in range(1, rounds + 1):
        weights, cuts = state[: BUCKETS + EXTRA], state[BUCKETS + EXTRA :]
        value = np.bincount(row, share * weights[bucket], n) + extra @ weights[BUCKETS:]
        _, pull, push = likelihood(value, _thresholds(cuts), label)
        # A gap moves every threshold above it.
        later = np.cumsum(push.sum(0)[::-1])[::-1] * np.concatenate([[1.0], np.exp(cuts[1:])])
        slope = -np.concatenate([np.bincount(bucket, share * pull[row], BUCKETS), pull @ extra, later]) / n
        slope += penalty * state
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        state = state - rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
    return OrdinalModel(state[: BUCKETS + EXTRA], _thresholds(state[BUCKETS + EXTRA :]))


def grade(docs: DataFrame, model: OrdinalModel) -> DataFrame:
    """``docs`` with ``tails`` (probability of reaching each grade from 1 up) and ``expected_grade``, their sum.

    Null and empty texts are graded like a text without any trigram. Existing
    columns of these names are replaced.
    """

    @F.pandas_udf("array<double>")
    def tails(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(model.tails(batch)))

    total = F.aggregate("tails", F.lit(0.0), lambda a, x: a + x)
    return docs.withColumn("tails", tails("text")).withColumn("expected_grade", total)


def rating() -> Column:
    """A document's grade from its labels: 0 poor, 1 good but toxic, 2 good and clean."""
    return F.col("quality") * (2 - F.coalesce("toxic", F.lit(0)))


def document_quality(spark: SparkSession, tables_dir: str, max_rows: int = 8_000) -> DataFrame:
    """Expected grade of every document, and whether it is selected for training.

    Fitted on at most about ``max_rows`` labelled documents outside the held-out
    fifth of ids. Returns ``doc_id, held_out, expected_grade, p_good, p_best,
    selected``; a document is selected when it is more likely good than poor.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    training = read_table(spark, tables_dir, "labels").where(~in_fold("doc_id", 5, 0))
    model = fit(labelled(docs, training, rating(), max_rows), grades=3)
    return grade(docs, model).select(
        "doc_id", in_fold("doc_id", 5, 0).alias("held_out"), "expected_grade",
        F.col("tails")[0].alias("p_good"), F.col("tails")[1].alias("p_best"), (F.col("tails")[0] >= 0.5).alias("selected"),
    )
