"""Document quality by regularised quadratic discriminant analysis of text statistics.

Both classes are modelled as Gaussians over transformed statistics of a text.
Their covariances shrink towards the pooled one, and a document's score comes
from the difference of its two Mahalanobis log-densities, for which each
covariance's Cholesky factor is computed once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from loanbook.llm.arrow_text import map_texts, split_words

#: Characters whose shares of a text are counted.
CLASSES = {
    "upper": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "stops": ".,;:?'\"()-",
    "shouts": "!",
    "bars": "|",
    "symbols": "#$%&*<>[\\]^`{}~",
    "breaks": "\n",
}
STATISTICS = ("words", "word_length", "repeats", "same_start", "variety", *CLASSES)
#: Part of a class covariance that is replaced by the pooled one.
SHRINKAGE = 0.1


class QualityModel(NamedTuple):
    means: np.ndarray  # by class
    inverse_factors: np.ndarray  # inverses of the Cholesky factors
    offsets: np.ndarray  # log prior less half the log determinant


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and ``features``: transformed statistics of each whole text (null: empty)."""

    def make():
        tables = np.zeros((len(CLASSES), 256), dtype=np.uint8)
        for row, characters in zip(tables, CLASSES.values()):
            row[list(characters.encode())] = 1

        def statistics(part: pa.RecordBatch) -> pa.RecordBatch:
            texts, rows = part.column("text"), part.num_rows
            words = split_words(texts)
            many = np.diff(words.offsets)
            doc = np.repeat(np.arange(rows), many)
            n = np.maximum(many, 1)
            bounds = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + rows + 1].astype(np.int64)
            data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[bounds[0] : bounds[-1]]
            bounds, size = bounds - bounds[0], np.maximum(np.diff(bounds), 1)
            again = np.zeros(len(doc), dtype=bool)
            again[1:] = (words.codes[1:] == words.codes[:-1]) & (doc[1:] == doc[:-1])
            pairs = np.sort(doc * max(1, len(words.distinct)) + words.codes)
            new = np.diff(pairs, prepend=-1) != 0
            variety = np.bincount(pairs[new] // max(1, len(words.distinct)), minlength=rows)
            shares, full = [], np.diff(bounds) > 0
            for table in tables:
                found = np.zeros(rows, dtype=np.int64)
                if full.any():
                    found[full] = np.add.reduceat(table[data], bounds[:-1][full], dtype=np.int64)
                shares.append(np.log(found / size + 1e-3))
            lines = np.exp(shares[-1]) * size
            columns = [
                np.log1p(many),
                np.log(size / n),
                np.log(np.bincount(doc, weights=again, minlength=rows) / n + 1e-3),
                np.log(n / (lines + 1)),
                np.log((variety + 1) / (n + 1) ** 0.9),
                *shares,
            ]
            flat = pa.array(np.stack(columns, axis=1).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * len(columns), pa.int32()), flat)
            return pa.RecordBatch.from_arrays([part.column("doc_id"), lists], names=["doc_id", "features"])

        return statistics

    return map_texts(docs, ["doc_id", "text"], "doc_id long, features array<double>", make)


def train_quality_model(features: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit both classes on all labelled rows.

    ``features``: doc_id, features; ``labels``: doc_id, quality (0 or 1; other
    values and null are ignored). Only sums leave the executors. With fewer
    than two rows of a class, that class takes the pooled distribution.
    """
    rows = features.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    size = len(STATISTICS)
    sums = rows.groupBy("quality").agg(
        F.count("*").alias("n"),
        *(F.sum(F.col("features")[i]).alias(f"s{i}") for i in range(size)),
        *(F.sum(F.col("features")[i] * F.col("features")[j]).alias(f"p{i}_{j}") for i in range(size) for j in range(i, size)),
    )
    counts, means, scatters = np.zeros(2), np.zeros((2, size)), np.zeros((2, size, size))
    for r in sums.collect():  # one row for each class
        k = int(r.quality)
        counts[k], means[k] = r.n, np.array([r[f"s{i}"] for i in range(size)]) / r.n
        for i in range(size):
            for j in range(i, size):
                scatters[k, i, j] = scatters[k, j, i] = r[f"p{i}_{j}"] - r.n * means[k, i] * means[k, j]
    pooled = scatters.sum(axis=0) / max(1, counts.sum()) + 1e-4 * np.eye(size)
    overall = counts @ means / max(1, counts.sum())
    factors, offsets = [], []
    for k in (0, 1):
        enough = counts[k] >= 2
        means[k] = means[k] if enough else overall
        own = scatters[k] / counts[k] if enough else pooled
        factor = np.linalg.cholesky((1 - SHRINKAGE) * own + SHRINKAGE * pooled)
        factors.append(np.linalg.inv(factor))
        offsets.append(np.log((counts[k] + 1) / (counts.sum() + 2)) - np.log(np.diag(factor)).sum())
    return QualityModel(means, np.array(factors), np.array(offsets))


def score_quality(features: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score, from 0 to 1: how likely the document is of class 1."""

    @F.pandas_udf(DoubleType())
    def score(found):
        import pandas as pd

        x = np.stack(found.to_numpy())
        density = [
            offset - 0.5 * (((x - mean) @ factor.T) ** 2).sum(axis=1)
            for mean, factor, offset in zip(model.means, model.inverse_factors, model.offsets)
        ]
        return pd.Series(1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700))))

    return features.select("doc_id", score("features").alias("score"))
