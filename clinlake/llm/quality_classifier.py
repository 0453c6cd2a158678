"""Document quality by regularised quadratic discriminant analysis.

A text becomes a short vector of transformed statistics. Each class is a normal
distribution with a mean and covariance of its own; covariances are shrunk
towards their average and towards a diagonal, which keeps them invertible with
few labels. A document's score follows from the difference of the two log
densities: Mahalanobis distances through Cholesky factors that are computed once.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinlake.llm.common import checkpointed, map_batches, texts, with_columns

FEATURES = (
    "length", "symbols", "capitals", "digits", "marks", "points", "other", "word_length", "line_length", "echoes", "distinct",
)


def statistics(text: bytes) -> list[float]:
    """The text's statistics in the order of ``FEATURES``: logarithms of sizes and of smoothed rates."""
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256).tolist()
    words = text.split()
    n, size = len(words), len(text)
    letters = sum(counts[65:91]) + sum(counts[97:123])
    rates = (
        (sum(counts[c] for c in b"#*$%&|<>"), n),
        (sum(counts[65:91]), letters),
        (sum(counts[48:58]), size),
        (counts[33] + counts[63], n),
        (counts[46] + counts[44], n),
        (sum(counts[c] for c in b"@_=+~^{}[]\\/;:()-"), n),
    )
    echoes, distinct = sum(map(eq, words, words[1:])), len(set(words))
    return [
        np.log1p(n), *(np.log((part + 0.5) / (whole + 10)) for part, whole in rates),
        np.log((size - n + 1) / (n + 1)), np.log((n + 1) / (counts[10] + 1)),
        np.log((echoes + 0.5) / (n + 10)), np.log((distinct + 5) / (n + 5)),
    ]


def document_statistics(documents: DataFrame) -> DataFrame:
    """All columns but ``text``, and the array ``features`` for every whole text."""
    kept = documents.drop("text")
    names = kept.columns

    def work(batch: pa.RecordBatch) -> dict:
        return {name: batch.column(name) for name in names} | {"features": [statistics(t) for t in texts(batch)]}

    return map_batches(documents, work, with_columns(kept, features=T.ArrayType(T.DoubleType())))


@dataclass
class Discriminant:
    """Per class (0 and 1): mean, Cholesky factor of the shrunk covariance, its log determinant and log prior."""

    means: np.ndarray
    factors: np.ndarray
    offsets: np.ndarray

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        density = []
        for mean, factor, offset in zip(self.means, self.factors, self.offsets):
            white = np.linalg.solve(factor, (features - mean).T)
            density.append(offset - 0.5 * (white**2).sum(axis=0))
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -700, 700)))


def fit(counts: np.ndarray, sums: np.ndarray, products: np.ndarray, pooled: float = 0.1, diagonal: float = 0.05) -> Discriminant:
    """Fit from each class's number of rows, sum of features and sum of their outer products.

    A class without rows takes the other's place with an equal chance, so a
    model without examples of both scores everything alike.
    """
    size = sums.shape[1]
    held = np.maximum(counts, 1)
    means = sums / held[:, None]
    scatter = products - counts[:, None, None] * means[:, :, None] * means[:, None, :]
    average = scatter.sum(axis=0) / max(counts.sum(), 1) + 1e-6 * np.eye(size)
    own = scatter / held[:, None, None]
    shrunk = (1 - pooled) * own + pooled * average
    shrunk = (1 - diagonal) * shrunk + diagonal * np.eye(size) * np.diag(average)
    factors = np.linalg.cholesky(shrunk + 1e-9 * np.eye(size))
    offsets = np.log((counts + 1) / (counts.sum() + 2)) - np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
    if not counts.all():
        have = int(counts[1] > 0)
        means[1 - have], factors[1 - have], offsets[:] = means[have], factors[have], 0
    return Discriminant(means, factors, offsets)


def train(features: DataFrame, labels: DataFrame) -> Discriminant:
    """Fit on all documents that ``labels`` (``doc_id``, ``quality``) marks 0 or 1.

    Sums are formed where the rows are; the driver gets one small matrix per
    class. A document with labels of both kinds teaches neither.
    """
    known = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("other")
    )
    taught = features.join(known.where("quality = other").drop("other"), "doc_id").select("quality", "features")
    size = len(FEATURES)

    def work(batch: pa.RecordBatch) -> dict:
        x = np.array(batch.column("features").to_pylist(), float)
        y = batch.column("quality").to_numpy(zero_copy_only=False)
        x = np.concatenate([np.ones((len(x), 1)), x], axis=1)
        sums = [(x[y == k].T @ x[y == k]).ravel() for k in (0, 1)]
        return {"cell": np.arange(2 * (size + 1) ** 2), "value": np.concatenate(sums)}

    schema = T.StructType([T.StructField("cell", T.LongType()), T.StructField("value", T.DoubleType())])
    cells = map_batches(taught, work, schema).groupBy("cell").agg(F.sum("value").alias("value")).collect()
    moments = np.zeros(2 * (size + 1) ** 2)
    for cell in cells:
        moments[cell["cell"]] = cell["value"]
    moments = moments.reshape(2, size + 1, size + 1)
    return fit(moments[:, 0, 0], moments[:, 0, 1:], moments[:, 1:, 1:])


def held_out() -> Column:
    """Whether a document is kept from training: a fixed third, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """All columns but ``text``, and the ``score`` of every text."""
    features = checkpointed(document_statistics(documents))
    model = train(features, labels.where(~held_out()))
    kept = documents.drop("text")
    names = kept.columns

    def work(batch: pa.RecordBatch) -> dict:
        x = np.array(batch.column("features").to_pylist(), float)
        return {name: batch.column(name) for name in names} | {"score": model.score(x)}

    return map_batches(features, work, with_columns(kept, score=T.DoubleType()))


def classify_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document's quality from its text.

    Trained on the labels of two thirds of the documents. Returns one row per
    row of ``documents``: ``doc_id``, ``held_out`` (true for the other third),
    ``score`` (0 to 1, the probability of label 1) and ``predicted`` (1 from a
    score of a half).

    Null texts are scored as empty ones. A null ``doc_id`` has no label and is
    not held out. Without labels of both classes all scores are a half.
    """
    scored = _scores(documents.select("doc_id", "text"), labels)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def remove_bad(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, all columns kept, whose own text :func:`classify_quality` doesn't score as bad.

    Texts that share a ``doc_id``, or have none, are judged one by one.
    """
    marked = documents.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("mark"))
    bad = _scores(marked, labels).where("score < 0.5").select(F.col("doc_id").alias("_id"), F.col("mark").alias("_mark")).distinct()
    same = documents["doc_id"].eqNullSafe(bad["_id"]) & (F.xxhash64(documents["doc_id"], documents["text"]) == bad["_mark"])
    return documents.join(bad, same, "left_anti")
