"""Quality classifier: kernel ridge regression over document statistics.

Every text becomes about twenty statistics of its bytes, words and lines. Random Fourier
features approximate a Gaussian kernel on them; each partition sums its part of the normal
equations, a ridge solution gives raw scores, and isotonic regression turns those into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trellis.llm.texts import id_fold
from trellis.llm.workspace import Workspace

STATISTICS = 20


def statistics(text: str | None) -> np.ndarray:
    """Statistics of one whole text; a null text counts as empty."""
    data = (text or "").encode()
    out = np.zeros(STATISTICS)
    if not data:
        return out
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    size = len(data)
    share = count / size
    upper, lower = count[65:91].sum(), count[97:123].sum()
    tokens = data.split()
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens)) if tokens else np.zeros(1, np.int64)
    distinct = len(set(tokens))
    lines = data.split(b"\n")
    seen = share[share > 0]
    out[:] = (
        np.log1p(size),
        upper / (upper + lower + 1),
        share[33],
        share[124],
        share[48:58].sum(),
        share[[9, 32]].sum(),
        share[10],
        share[[44, 46, 59, 58, 63]].sum(),
        share[[35, 36, 37, 38, 42, 43, 60, 61, 62, 64, 92, 94, 95, 96, 123, 125, 126]].sum(),
        share[[47, 40, 41, 91, 93, 34, 39, 45]].sum(),
        share[128:].sum(),
        -(seen * np.log2(seen)).sum(),
        np.log1p(len(tokens)),
        lengths.mean(),
        lengths.std(),
        np.log1p(lengths.max()),
        distinct / max(1, len(tokens)),
        len(set(lines)) / len(lines),
        np.log1p(size / len(lines)),
        share[:9].sum() + share[14:32].sum() + share[127],
    )
    return out


def statistics_column(text: Column) -> Column:
    """``statistics`` of every text, as an array column."""

    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(x) for x in texts], dtype=object)

    return measured(text)


@dataclass(frozen=True)
class QualityModel:
    """Fitted classifier: standardisation, random features, ridge weights, calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def features(self, values: np.ndarray) -> np.ndarray:
        z = np.clip((values - self.mean) / self.scale, -8, 8)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(z), 1))])

    def raw(self, values: np.ndarray) -> np.ndarray:
        return self.features(values) @ self.weights

    def score(self, values: np.ndarray) -> np.ndarray:
        """Probability that the label is 1."""
        return np.interp(self.raw(values), self.knots, self.levels)


def isotonic(scores: np.ndarray, positives: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Non-decreasing rates closest to ``positives / totals``, by pooling adjacent violators."""
    order = np.argsort(scores, kind="stable")
    pools: list[list[float]] = []
    for i in order:
        pools.append([positives[i], totals[i], 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            top = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], top, strict=True)]
    out = np.empty(len(scores))
    out[order] = np.repeat([a / b for a, b, _ in pools], [int(n) for _, _, n in pools])
    return out


def _stacked(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy())


def fit(
    labelled: DataFrame,
    features: int = 256,
    width: float = 6.0,
    ridge: float = 1e-4,
    bins: int = 512,
    seed: int = 7,
) -> QualityModel:
    """Fit on rows of ``statistics`` (array) and ``label`` (0 or 1; null rows are left out).

    ``width`` is the kernel's width in standard deviations of the statistics. Everything
    that reaches the driver has a fixed size: the means, at most 16 partial sums of the
    normal equations and ``bins`` calibration counts. Without labelled rows every score
    is 1, so nothing is rejected.
    """
    labelled = labelled.where(F.col("label").isNotNull()).select("statistics", F.col("label").cast("double").alias("label"))
    each = [F.col("statistics")[i] for i in range(STATISTICS)]
    row = labelled.agg(F.count("*"), *[F.avg(x) for x in each], *[F.stddev_pop(x) for x in each]).first()
    rng = np.random.default_rng(seed)
    directions = rng.normal(size=(STATISTICS, features)) / width
    phases = rng.uniform(0, 2 * np.pi, features)
    if not row[0]:
        nothing = np.zeros(STATISTICS)
        return QualityModel(nothing, nothing + 1, directions, phases, np.zeros(features + 1), np.zeros(1), np.ones(1))
    mean, scale = np.array(row[1 : STATISTICS + 1]), np.array(row[STATISTICS + 1 :])
    scale = np.where(scale > 1e-9, scale, 1.0)
    blank = QualityModel(mean, scale, directions, phases, np.zeros(features + 1), np.zeros(1), np.zeros(1))

    def equations(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((features + 1, features + 2))
        for frame in frames:
            if len(frame):
                x = blank.features(_stacked(frame["statistics"]))
                total += x.T @ np.column_stack([x, frame["label"].to_numpy()])
        yield pd.DataFrame({"part": [TaskContext.get().partitionId() % 16], "sums": [total.tobytes()]})

    def added(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((features + 1) * (features + 2))
        for frame in frames:
            for part in frame["sums"]:
                total += np.frombuffer(part)
        yield pd.DataFrame({"sums": [total.tobytes()]})

    parts = labelled.mapInPandas(equations, "part int, sums binary").repartition(16, "part").mapInPandas(added, "sums binary")
    total = sum(np.frombuffer(r.sums) for r in parts.toLocalIterator()).reshape(features + 1, features + 2)
    penalty = ridge * row[0] * np.eye(features + 1)
    penalty[-1, -1] = 0
    weights = np.linalg.solve(total[:, :-1] + penalty + 1e-9 * np.eye(features + 1), total[:, -1])
    ridge_model = QualityModel(mean, scale, directions, phases, weights, np.zeros(1), np.zeros(1))

    def binned(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                raw = ridge_model.raw(_stacked(frame["statistics"]))
                place = np.clip(np.floor((raw + 0.5) / 2 * bins), 0, bins - 1).astype(np.int32)
                yield pd.DataFrame({"bin": place, "label": frame["label"]})

    counts = labelled.mapInPandas(binned, "bin int, label double").groupBy("bin").agg(F.sum("label"), F.count("*")).collect()
    place, positives, totals = (np.array(x, dtype=float) for x in zip(*counts, strict=True))
    knots = (place + 0.5) / bins * 2 - 0.5
    levels = isotonic(knots, positives, totals)
    order = np.argsort(knots)
    return QualityModel(mean, scale, directions, phases, weights, knots[order], levels[order])


def score_column(text: Column, model: QualityModel) -> Column:
    """The model's probability that a text is good; empty and null texts get one too."""

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack([statistics(x) for x in texts])) if len(texts) else [], dtype=float)

    return scored(text)


def learn(docs: DataFrame, labels: DataFrame, workspace: Workspace, label: str = "quality", folds: int = 5) -> QualityModel:
    """Fit on every labelled document (joined on ``doc_id``) outside fold 0 of ``folds``.

    Rows without an id or a label teach nothing. Fold 0 stays unseen, for measuring.
    """
    known = labels.select(F.col("doc_id").alias("__id"), F.col(label).alias("__label")).where(F.col("__label").isNotNull())
    measured = docs.select("doc_id", statistics_column(F.col("text")).alias("statistics"))
    rows = measured.where(id_fold(F.col("doc_id"), folds) != 0).join(known, F.col("doc_id") == F.col("__id"))
    saved = workspace.save(rows.select("statistics", F.col("__label").alias("label")), "labelled")
    model = fit(saved)
    workspace.drop("labelled")
    return model
