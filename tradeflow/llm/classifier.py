"""Document quality scores: a kernel ridge model over text statistics, calibrated.

Random Fourier features approximate a Gaussian kernel, so that the ridge fit
needs only sums over rows (the normal equations), which each partition adds up
on its own. Isotonic regression turns its scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled documents used for the fit at most; beyond that, a random share of them.
MAX_TRAINING_ROWS = 200_000
#: Partitions of the training rows, each of which sums up its own.
SUM_PARTITIONS = 32
FOLDS = 5
FEATURES = 192
#: Of the Gaussian kernel, in standard deviations of the statistics.
KERNEL_WIDTH = 4.0
RIDGE = 1e-3
CALIBRATION_BINS = 1000
MARKS = "#*$%&|<>{}=_"


def text_statistics(text: str | None) -> tuple[float, ...]:
    """Numbers that describe a whole text, whatever its language.

    A null text counts as empty; an empty text gives zeros.
    """
    text = text or ""
    words = text.split()
    n, chars = max(len(words), 1), max(len(text), 1)
    lines = [x for x in text.split("\n") if x.strip()]
    marks = [text.count(c) for c in MARKS]
    return (
        float(np.log1p(len(words))),
        len(text) / n if words else 0.0,
        len(set(words)) / n,
        len(set(zip(words, words[1:]))) / n,
        sum(a == b for a, b in zip(words, words[1:])) / n,
        len(set(lines)) / max(len(lines), 1),
        float(np.log1p(len(words) / max(len(lines), 1))),
        sum(marks) / n,
        max(marks) / n,
        text.count("!") / n,
        (text.count(".") + text.count(",")) / n,
        sum(map(text.count, "0123456789")) / chars,
        sum(w.isupper() for w in words) / n,
        sum(w[:1].isupper() for w in words) / n,
    )


@dataclass(frozen=True)
class QualityModel:
    """A fitted model; ``score`` gives probabilities of good quality, 0 to 1."""

    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    knots: np.ndarray
    levels: np.ndarray

    def score(self, texts: pd.Series) -> np.ndarray:
        if not len(texts):
            return np.zeros(0)
        raw = self.features(np.array([text_statistics(t) for t in texts])) @ self.weights
        return np.interp(raw, self.knots, self.levels)

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features, and a one for the intercept."""
        z = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.cos(z @ self.directions + self.offsets) * np.sqrt(2 / len(self.offsets))
        return np.hstack([waves, np.ones((len(z), 1))])


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, seed: int = 7) -> QualityModel:
    """Fits on the documents that ``labels`` marks (``doc_id``, ``quality`` 1 or 0).

    Reads ``doc_id`` and ``text`` of ``docs``. At most about ``max_rows`` labels,
    chosen by a hash of their ids, are sent to every executor. Null labels and ids are ignored.
    Each fold is scored by a model fitted without it, and those scores calibrate
    the final model. Without any labels every document scores 0.5; with labels
    of one kind only, every document gets that kind's score.
    """
    marked = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("double").alias("y"))
    share = min(1.0, max_rows / max(marked.count(), 1))
    chosen = marked.where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_000)) < int(share * 1_000_000))
    statistics = F.pandas_udf(lambda texts: pd.Series([list(text_statistics(t)) for t in texts]), "array<double>")
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select(statistics("text").alias("x"), "y", F.pmod(F.xxhash64("doc_id"), F.lit(FOLDS)).alias("fold"))
        .repartition(SUM_PARTITIONS)
        .persist()
    )
    try:
        return _fit(rows, seed)
    finally:
        rows.unpersist()


def _fit(rows: DataFrame, seed: int) -> QualityModel:
    width = len(text_statistics(""))
    at = [F.col("x")[i] for i in range(width)]
    moments = rows.agg(F.count("*"), *[F.avg(c) for c in at], *[F.stddev_pop(c) for c in at]).first()
    flat = np.zeros(1)
    mean = np.array(moments[1 : width + 1] if moments[0] else np.zeros(width), dtype=float)
    scale = np.array(moments[width + 1 :] if moments[0] else np.ones(width), dtype=float)
    draw = np.random.default_rng(seed)
    model = QualityModel(
        mean,
        np.where(scale > 1e-9, scale, 1.0),
        draw.normal(size=(width, FEATURES)) / KERNEL_WIDTH,
        draw.uniform(0, 2 * np.pi, FEATURES),
        np.zeros(FEATURES + 1),
        flat,
        flat + 0.5,
    )
    if not moments[0]:
        return model
    sums = {k: np.zeros((FEATURES + 1, FEATURES + 2)) for k in range(FOLDS)}
    summed = rows.mapInPandas(_normal_equations(model), "fold int, sums binary").groupBy("fold")
    for part in summed.applyInPandas(_added_up, "fold int, sums binary").collect():
        sums[part.fold] += np.frombuffer(part.sums).reshape(FEATURES + 1, -1)
    total = sum(sums.values())
    without = np.array([_solve(total - sums[k]) for k in range(FOLDS)])
    binned = rows.mapInPandas(_held_out_scores(model, without), "bin long, y double, n long")
    bins = binned.groupBy("bin").agg(F.sum("y").alias("y"), F.sum("n").alias("n")).orderBy("bin").toPandas()
    knots, levels = isotonic(bins["bin"].to_numpy() / CALIBRATION_BINS, bins["y"].to_numpy(), bins["n"].to_numpy())
    return QualityModel(model.mean, model.scale, model.directions, model.offsets, _solve(total), knots, levels)


def _normal_equations(model: QualityModel) -> Callable:
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = {}
        for part in parts:
            for fold, rows in part.groupby("fold"):
                f = model.features(np.array(rows["x"].tolist()))
                sums[fold] = sums.get(fold, 0) + f.T @ np.hstack([f, rows[["y"]].to_numpy()])
        yield pd.DataFrame({"fold": list(sums), "sums": [s.tobytes() for s in sums.values()]})

    return run


def _added_up(parts: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(s) for s in parts["sums"])
    return pd.DataFrame({"fold": parts["fold"][:1], "sums": [total.tobytes()]})


def _held_out_scores(model: QualityModel, without: np.ndarray) -> Callable:
    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                f = model.features(np.array(part["x"].tolist()))
                raw = (f * without[part["fold"].to_numpy()]).sum(axis=1)
                bins = np.rint(np.clip(raw, -1, 2) * CALIBRATION_BINS).astype("int64")
                yield pd.DataFrame({"bin": bins, "y": part["y"], "n": 1}).groupby("bin", as_index=False).sum()

    return run


def _solve(sums: np.ndarray) -> np.ndarray:
    size = len(sums)
    penalty = RIDGE * np.eye(size) * max(sums[-1, -2], 1.0)
    penalty[-1, -1] = 1e-9
    return np.linalg.solve(sums[:, :size] + penalty, sums[:, size])


def isotonic(x: np.ndarray, total: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Knots and levels of the rising step curve nearest to ``total / count`` at rising ``x``.

    Neighbours that fall are pooled; each pool gives a knot at its mean ``x``,
    and values between knots are to be interpolated.
    """
    pools: list[list[float]] = []
    for a, b, n in zip(x * count, total, count):
        pools.append([a, b, n])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [p + q for p, q in zip(pools[-1], last)]
    pooled = np.array(pools)
    return pooled[:, 0] / pooled[:, 2], pooled[:, 1] / pooled[:, 2]


def quality_scores(docs: DataFrame, model: QualityModel, cutoff: float = 0.3) -> DataFrame:
    """``doc_id``, ``score`` and ``predicted`` (1 from ``cutoff`` on) of every document."""
    score = F.pandas_udf(lambda texts: pd.Series(model.score(texts)), "double")
    scored = docs.select("doc_id", score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= cutoff).cast("int"))


def keep_good(docs: DataFrame, model: QualityModel, cutoff: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores ``cutoff`` or more, all columns kept."""
    good = F.pandas_udf(lambda texts: pd.Series(model.score(texts) >= cutoff), "boolean")
    return docs.where(good("text"))
