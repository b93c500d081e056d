"""Document quality learned from pairs of preferred and rejected documents.

A Bradley-Terry model: the chance that one document is better than another is
the logistic function of the difference of their scores.  Scores are linear in
measures of the text (letter case, symbols, repetition, line shapes), bent at a
few quantiles of each measure.  The boundary between good and poor documents is
the quantile of the scores that separates the labelled sample best.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tablewright.llm.words import span_hashes, text_bytes, word_spans

#: Labelled documents used to fit the model, chosen by a hash of their ids; bounds what reaches the driver.
SAMPLE = 20_000
#: Preference pairs drawn from the sample.
PAIRS = 60_000
#: A document at the boundary has this score.
BOUNDARY = 0.7
_BENDS = np.linspace(0.02, 0.98, 9)

_KINDS = np.zeros((256, 10))
for _k, _chars in enumerate([range(65, 91), range(97, 123), range(48, 58), b" \t\r", b"\n", b".,;:'\"-()", b"!?", b"#$%&*@^~+=<>\\/_", b"|{}[]", range(128, 256)]):
    _KINDS[list(_chars), _k] = 1
#: Number of measures of a text.
MEASURES = 10 + 9


def measure(texts: pa.Array) -> np.ndarray:
    """One row of measures for each text (null: empty)."""
    out = np.zeros((len(texts), MEASURES))
    data, rows = text_bytes(texts)
    starts, ends, at = word_spans(data, rows)
    words = span_hashes(data, starts, ends)
    lengths = ends - starts
    last = data[ends - 1] if len(ends) else data
    for i in range(len(texts)):
        a, b = at[i], at[i + 1]
        if a == b:
            continue
        part = data[rows[i] : rows[i + 1]]
        kinds = np.bincount(part, minlength=256) @ _KINDS
        w, size = words[a:b], lengths[a:b]
        _, copies = np.unique(w, return_counts=True)
        n = b - a
        out[i, :10] = kinds / len(part)
        out[i, 10:] = [
            np.log(n),
            size.mean(),
            size.std(),
            len(copies) / n,
            copies.max() / n,
            (w[1:] == w[:-1]).mean() if n > 1 else 0,
            np.log1p(kinds[4]),
            np.log(n / (kinds[4] + 1)),
            _KINDS[last[a:b], 6:9].sum() / n,
        ]
    return out


@dataclass
class QualityModel:
    """A fitted model; ``scores`` maps texts to numbers from 0 to 1."""

    bends: np.ndarray
    weights: np.ndarray
    boundary: float

    @staticmethod
    def bent(measures: np.ndarray, bends: np.ndarray) -> np.ndarray:
        low, high = bends[0], bends[-1]
        width = np.where(high > low, high - low, 1)
        scaled, knots = np.clip((measures - low) / width, -1, 2), (bends - low) / width
        return np.concatenate([scaled, *(np.maximum(scaled - k, 0) for k in knots[:-1])], axis=1)

    def scores(self, texts: pa.Array) -> np.ndarray:
        margin = self.bent(measure(texts), self.bends) @ self.weights - self.boundary
        return 1 / (1 + np.exp(-np.clip(margin + np.log(BOUNDARY / (1 - BOUNDARY)), -30, 30)))


def fit_pairs(measures: np.ndarray, good: np.ndarray, penalty: float = 1.0) -> QualityModel:
    """Fit the scores to preferences of good over poor documents, and the boundary between them.

    Without documents of both kinds nothing can be compared; every document
    then has the boundary's score.
    """
    if good.all() or not good.any():
        return QualityModel(np.zeros((len(_BENDS), measures.shape[1])), np.zeros(measures.shape[1] * len(_BENDS)), 0.0)
    bends = np.quantile(measures, _BENDS, axis=0)
    x = QualityModel.bent(measures, bends)
    draw = np.random.default_rng(7)
    better, worse = draw.choice(np.flatnonzero(good), PAIRS), draw.choice(np.flatnonzero(~good), PAIRS)
    weights = np.zeros(x.shape[1])
    for _ in range(12):  # Newton steps on the logistic loss of score differences
        slope, bend = penalty * weights, penalty * np.eye(len(weights))
        for k in range(0, PAIRS, 10_000):
            gap = x[better[k : k + 10_000]] - x[worse[k : k + 10_000]]
            p = 1 / (1 + np.exp(np.clip(gap @ weights, -30, 30)))
            slope -= gap.T @ p
            bend += (gap * (p * (1 - p))[:, None]).T @ gap
        step = np.linalg.solve(bend, slope)
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    scores = x @ weights
    cuts = np.quantile(scores, np.linspace(0, 1, 1001))
    # Balanced accuracy of each quantile; the middle of the best ones.
    right = np.searchsorted(np.sort(scores[~good]), cuts) / (~good).sum() - np.searchsorted(np.sort(scores[good]), cuts) / good.sum()
    return QualityModel(bends, weights, float(np.median(cuts[right >= right.max() - 1e-9])))


def fit_quality(docs: DataFrame, labels: DataFrame, trains: Column | None = None) -> QualityModel:
    """Learn from labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 poor; others are
    ignored).  ``trains`` limits the labels to learn from.  At most ``SAMPLE``
    labels are used, those with the lowest hash of ``doc_id``.
    """
    usable = labels.filter(F.col("quality").isin(0, 1) & (F.lit(True) if trains is None else trains))
    sample = usable.select("doc_id", "quality").orderBy(F.xxhash64("doc_id", F.lit("sample")), "quality").limit(SAMPLE)

    def measures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = measure(batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(list(values), pa.list_(pa.float64()))], names=["quality", "measures"])

    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("quality", "text")  # SAMPLE rows of two numbers
    rows = chosen.mapInArrow(measures, "quality int, measures array<double>").toPandas()
    values = np.array(rows["measures"].tolist()).reshape(-1, MEASURES)
    return fit_pairs(values, rows["quality"].to_numpy() == 1)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score`` to all columns of ``docs``: 0 to 1, ``BOUNDARY`` between poor and good.

    Only ``text`` is looked at; null and empty texts have a score as well.
    """
    kept = [c for c in docs.columns if c != "score"]
    types = docs.select(*kept)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for k in range(0, whole.num_rows, 1000):
                batch = whole.slice(k, 1000)
                values = pa.array(model.scores(batch.column(kept.index("text"))))
                yield pa.RecordBatch.from_arrays([*batch.columns, values], names=[*kept, "score"])

    return types.mapInArrow(score, StructType([*types.schema.fields, StructField("score", DoubleType())]))
