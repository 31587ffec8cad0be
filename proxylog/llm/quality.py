"""Text quality by regularised quadratic discriminant analysis.

Each document becomes a short vector of statistics, transformed so that they
are roughly normal.  Good and bad documents each get a mean and a covariance,
the latter shrunk towards the pooled covariance and its diagonal, because some
statistics hardly vary within a class.  A document's raw score is the
difference of the two log densities, computed from Mahalanobis distances with
Cholesky factors that are worked out once.  As such densities are
overconfident, the raw score is finally mapped to a probability by a monotone
curve fitted on the training labels.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from proxylog.llm.curves import Curve
from proxylog.llm.labels import is_held_out, labelled_texts
from proxylog.llm.text_blocks import (
    BLANK_BYTES, LETTERS, Block, byte_table, find_words, run_hashes, sums_by_row, text_blocks,
)
from proxylog.sources.storage import stage

STATISTICS = (
    "length", "word_length", "word_spread", "upper_share", "symbol_share", "digit_share",
    "distinct_words", "repeated_neighbours", "symbol_words", "stop_share", "line_length", "distinct_lines",
)
UPPER = byte_table(LETTERS[:26])
DIGITS = byte_table("0123456789")
SYMBOLS = byte_table("#$%&*+<=>@[]\\^_`{|}~!/")
STOPS = byte_table(".,;:?")
NOT_BLANK = ~BLANK_BYTES
NOT_NEWLINE = ~byte_table("\n")


def _distinct_share(hashes: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
    order = np.lexsort((hashes, rows))
    h, r = hashes[order], rows[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (r[1:] != r[:-1])
    return np.bincount(r[new], minlength=len(counts)) / np.maximum(counts, 1)


def text_statistics(block: Block) -> np.ndarray:
    """One row of :data:`STATISTICS` per text, transformed; an empty text gets finite values too."""
    n = len(block)
    size = np.diff(block.offsets).astype(float)
    words, lines = find_words(block, NOT_BLANK), find_words(block, NOT_NEWLINE)
    count = np.bincount(words.rows, minlength=n).astype(float)
    some = np.maximum(count, 1)
    lengths = (words.ends - words.starts).astype(float)
    mean = np.bincount(words.rows, lengths, n) / some
    spread = np.sqrt(np.maximum(np.bincount(words.rows, lengths**2, n) / some - mean**2, 0))
    hashes = run_hashes(block.data, words.starts, words.ends)
    again = (hashes[1:] == hashes[:-1]) & (words.rows[1:] == words.rows[:-1])
    marked = SYMBOLS[block.data[words.ends - 1]] | SYMBOLS[block.data[words.starts]]
    line_count = np.bincount(lines.rows, minlength=n).astype(float)
    share = lambda table: sums_by_row(table[block.data], block.offsets) / np.maximum(size, 1)
    line_hashes = run_hashes(block.data, lines.starts, lines.ends)
    return np.column_stack([
        np.log1p(size),
        np.log1p(mean),
        np.log1p(spread),
        np.sqrt(share(UPPER)),
        np.sqrt(share(SYMBOLS)),
        np.sqrt(share(DIGITS)),
        _distinct_share(hashes, words.rows, count) * np.log1p(count),
        np.sqrt(np.bincount(words.rows[1:][again], minlength=n) / some),
        np.sqrt(np.bincount(words.rows[marked], minlength=n) / some),
        np.sqrt(share(STOPS)),
        np.log1p(size / np.maximum(line_count, 1)),
        _distinct_share(line_hashes, lines.rows, line_count),
    ])


@F.arrow_udf(T.ArrayType(T.DoubleType()))
def document_statistics(texts: pa.Array) -> pa.Array:
    """:data:`STATISTICS` of each text, over all of it."""
    stats = np.concatenate([text_statistics(block) for block in text_blocks(texts)])
    return pa.FixedSizeListArray.from_arrays(pa.array(stats.ravel()), stats.shape[1]).cast(pa.list_(pa.float64()))


@dataclass(frozen=True)
class Discriminant:
    """Two normal densities: ``whiten[c]`` is the inverse Cholesky factor of class c's covariance."""

    means: np.ndarray
    whiten: np.ndarray
    log_norms: np.ndarray

    @classmethod
    def fit(cls, counts, sums, products, shrink: float = 0.1, ridge: float = 0.05) -> Discriminant:
        """From per-class counts, sums and sums of outer products.

        ``shrink`` is the weight of the pooled covariance in each class's, and
        ``ridge`` the weight of the pooled variances' diagonal after that.
        """
        means = sums / counts[:, None]
        own = products / counts[:, None, None] - means[:, :, None] * means[:, None, :]
        pooled = np.tensordot(counts / counts.sum(), own, 1)
        diagonal = np.diag(np.maximum(np.diag(pooled), 1e-6))
        shrunk = (1 - ridge) * ((1 - shrink) * own + shrink * pooled) + ridge * diagonal
        factors = np.linalg.cholesky(shrunk)
        log_norms = -np.log(np.diagonal(factors, axis1=1, axis2=2)).sum(axis=1)
        return cls(means, np.linalg.inv(factors), log_norms)

    def difference(self, stats: np.ndarray) -> np.ndarray:
        """Log density as class 1 less that as class 0."""
        logs = [
            norm - 0.5 * np.square((stats - mean) @ whiten.T).sum(axis=1)
            for mean, whiten, norm in zip(self.means, self.whiten, self.log_norms)
        ]
        return logs[1] - logs[0]


def class_moments(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Counts, sums and sums of products of ``stats`` for labels 0 and 1, over all rows.

    Raises if either label is missing, as nothing can be learnt then.
    """
    width = len(STATISTICS)
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    stat = lambda i: F.get("stats", F.lit(i))
    rows = labelled.groupBy("label").agg(
        F.count(F.lit(1)).alias("n"), F.array(*(F.sum(stat(i)) for i in range(width))).alias("sums"),
        F.array(*(F.sum(stat(i) * stat(j)) for i, j in pairs)).alias("products"),
    ).orderBy("label").collect()
    if len(rows) != 2:
        raise ValueError("both labels must occur among the training documents")
    products = np.zeros((2, width, width))
    for row in rows:
        for (i, j), value in zip(pairs, row.products):
            products[row.label, i, j] = products[row.label, j, i] = value
    return np.array([r.n for r in rows], float), np.array([r.sums for r in rows]), products


@dataclass(frozen=True)
class QualityModel:
    """A discriminant and the curve from its differences to probabilities."""

    discriminant: Discriminant
    curve: Curve

    @classmethod
    def fit(cls, labelled: DataFrame) -> QualityModel:
        """From ``stats`` and ``label`` of the training documents."""
        discriminant = Discriminant.fit(*class_moments(labelled))
        raw = F.arrow_udf(lambda stats: pa.array(discriminant.difference(_matrix(stats))), "double")
        return cls(discriminant, Curve.fit(labelled.select(raw("stats").alias("raw"), "label")))

    def score(self, stats: Column) -> Column:
        """The probability that a document with these ``stats`` is good."""
        return F.arrow_udf(lambda s: pa.array(self.curve(self.discriminant.difference(_matrix(s)))), "double")(stats)


def _matrix(stats: pa.Array) -> np.ndarray:
    return stats.flatten().to_numpy(zero_copy_only=False).reshape(len(stats), -1) if len(stats) else np.zeros((0, len(STATISTICS)))


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model from the documents drawn by :func:`proxylog.llm.labels.labelled_texts`."""
    known = labelled_texts(docs, labels, "quality")
    return QualityModel.fit(stage(known.select(document_statistics("text").alias("stats"), "label"), "statistics"))


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """How likely each document is of good quality.

    ``labels`` has ``doc_id`` and ``quality`` (0, 1 or null).  Returns ``doc_id``,
    ``held_out`` (its label was not learnt from), ``score`` (0 to 1) and
    ``predicted`` (1 from ``threshold`` on).  Null texts count as empty and are
    scored too; repeated rows are scored each.  Only statistics of the text enter
    the score.  Without documents the result is empty; documents without both
    labels are an error.
    """
    score = F.lit(0.0) if docs.isEmpty() else fit_quality(docs, labels).score(document_statistics("text"))
    return docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """``docs`` without those that :func:`score_quality` would predict as 0.

    All columns stay, whatever their names.  Null texts count as empty, repeated
    rows are judged each, and an empty table stays empty.
    """
    if docs.isEmpty():
        return docs
    return docs.filter(fit_quality(docs, labels).score(document_statistics("text")) >= threshold)
