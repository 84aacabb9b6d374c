"""Text quality scores from a regularised quadratic discriminant.

Every document is described by a dozen statistics of its characters, words
and lines. Each class of labelled documents, good and poor, is modelled as a
Gaussian over the transformed statistics, with its covariance shrunk towards
the pooled variances. A document's score follows the difference of its two
log-densities, which one cached Cholesky factor per class makes cheap.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.frames import batch_columns, map_text
from courtside.llm.text_arrays import TextChunk, find_words, lower_ascii, span_hashes

_LOWER, _UPPER, _DIGIT, _SPACE, _STOP, _MARK, _SIGN, _OTHER = range(8)
_CLASS = np.full(256, _OTHER, np.uint8)
for _code, _chars in ((_LOWER, b"abcdefghijklmnopqrstuvwxyz"), (_UPPER, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
                      (_DIGIT, b"0123456789"), (_SPACE, b" \t\n\r\x0b\x0c"), (_STOP, b".,;:'\"()-"),
                      (_MARK, b"!?"), (_SIGN, b"#*$%&|<>{}[]=+/\\@^_~`")):
    _CLASS[list(_chars)] = _code

STATISTICS = ("uppercase", "digits", "stops", "marks", "signs", "spaces", "word_length",
              "repeated_words", "same_as_previous", "longest_word", "words_per_line", "size")


def text_statistics(chunk: TextChunk) -> np.ndarray:
    """One row of ``STATISTICS`` per text: shares as arcsines of their square
    roots, sizes as logarithms, so that both are near to Gaussian."""
    rows = chunk.rows
    sizes = np.maximum(np.diff(chunk.offsets), 1)
    owner = np.repeat(np.arange(rows), np.diff(chunk.offsets))
    kinds = np.bincount(owner * 8 + _CLASS[chunk.data], minlength=rows * 8).reshape(rows, 8) / sizes[:, None]
    lines = np.bincount(owner[chunk.data == ord("\n")], minlength=rows) + 1
    words = find_words(chunk)
    counts, of = words.counts, words.rows
    hashes = span_hashes(lower_ascii(chunk.data), words.starts, words.ends)
    order = np.lexsort((hashes, of))
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[order][1:] == hashes[order][:-1]) & (of[order][1:] == of[order][:-1])
    previous = np.zeros(len(hashes), bool)
    previous[1:] = (hashes[1:] == hashes[:-1]) & (of[1:] == of[:-1])
    lengths = words.ends - words.starts
    longest = np.zeros(rows)
    np.maximum.at(longest, of, lengths)
    n = np.maximum(counts, 1)
    share = lambda x: np.arcsin(np.sqrt(np.clip(x, 0, 1)))
    return np.column_stack([
        *(share(kinds[:, k]) for k in (_UPPER, _DIGIT, _STOP, _MARK, _SIGN, _SPACE)),
        np.log1p(np.bincount(of, lengths, rows) / n),
        share(np.bincount(of[order][again], minlength=rows) / n),
        share(np.bincount(of[previous], minlength=rows) / n),
        np.log1p(longest), np.log1p(counts / lines), np.log1p(counts)])


def with_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and ``stats`` (array of ``STATISTICS``) of every whole text."""
    def compute(chunk: TextChunk) -> dict[str, pa.Array]:
        stats = text_statistics(chunk)
        ends = np.arange(chunk.rows + 1, dtype=np.int32) * stats.shape[1]
        return {"stats": pa.ListArray.from_arrays(pa.array(ends), pa.array(stats.ravel()))}

    return map_text(docs, key, text, "stats array<double>", compute)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


@dataclass
class Discriminant:
    """Means and inverse Cholesky factors of the poor (0) and the good (1)
    class, and the line that turns a density difference into log-odds."""

    means: np.ndarray
    whiten: np.ndarray
    offsets: np.ndarray
    slope: float = 1.0
    intercept: float = 0.0

    def difference(self, stats: np.ndarray) -> np.ndarray:
        """Log-density as a good document minus that as a poor one."""
        poor, good = (self.offsets[c] - 0.5 * (((stats - self.means[c]) @ self.whiten[c].T) ** 2).sum(1)
                      for c in (0, 1))
        return good - poor

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability that the document is good."""
        odds = self.slope * squash(self.difference(stats)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def squash(difference: np.ndarray) -> np.ndarray:
    """Density differences on a scale on which far outliers do not outweigh
    all other documents when the log-odds are fitted."""
    return np.sign(difference) * np.log1p(np.abs(difference))


def _moments(labelled: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Count, mean and covariance of each class over all labelled rows."""
    size = len(STATISTICS) + 1

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, size, size))
        for batch in batches:
            stats, label = _matrix(batch.column(0)), batch.column(1).to_numpy()
            stats = np.column_stack([np.ones(len(stats)), stats])
            for c in (0, 1):
                sums[c] += stats[label == c].T @ stats[label == c]
        yield batch_columns({"place": np.arange(sums.size, dtype=np.int32), "total": sums.ravel()})

    rows = (labelled.select("stats", "label").mapInArrow(add_up, "place int, total double")
            .groupBy("place").agg(F.sum("total").alias("total")).collect())
    sums = np.zeros(2 * size * size)
    for row in rows:
        sums[row.place] = row.total
    out = {}
    for c, both in enumerate(sums.reshape(2, size, size)):
        n = max(both[0, 0], 1.0)
        mean = both[0, 1:] / n
        out[c] = both[0, 0], mean, both[1:, 1:] / n - np.outer(mean, mean)
    return out


def fit_quality(labelled: DataFrame, shrinkage: float = 0.1, floor: float = 1e-4,
                calibration_rows: int = 20_000) -> Discriminant | None:
    """Fit the discriminant on rows of ``key``, ``stats`` and ``label`` (0 or
    1; others are left out).

    Class moments come from all labelled rows. Only the two numbers that turn
    density differences into probabilities are fitted on a bounded sample,
    the ``calibration_rows`` rows with the smallest hash of their key.
    ``shrinkage`` is the weight of the pooled variances in each covariance,
    ``floor`` the least variance. None if a class has no rows.
    """
    labelled = labelled.where("label IN (0, 1)")
    moments = _moments(labelled)
    counts = np.array([moments[c][0] for c in (0, 1)])
    if not counts.all():
        return None
    pooled = sum(counts[c] * np.diag(moments[c][2]) for c in (0, 1)) / counts.sum()
    means, whiten, offsets = [], [], []
    for c in (0, 1):
        covariance = (1 - shrinkage) * moments[c][2] + np.diag(shrinkage * pooled + floor)
        factor = np.linalg.cholesky(covariance)
        means.append(moments[c][1])
        whiten.append(np.linalg.inv(factor))
        offsets.append(-np.log(np.diag(factor)).sum())
    model = Discriminant(np.array(means), np.array(whiten), np.array(offsets))
    sample = (labelled.select("stats", "label", F.xxhash64("key").alias("h"))
              .orderBy("h").limit(calibration_rows).select("stats", F.col("label").cast("double")).toArrow())
    x = squash(model.difference(_matrix(sample["stats"].combine_chunks())))
    model.slope, model.intercept = _logistic_line(x, sample["label"].to_numpy())
    return model


def _logistic_line(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> tuple[float, float]:
    """Slope and intercept of a logistic fit, by damped Newton steps."""
    design = np.column_stack([x, np.ones(len(x))])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -500, 500)))
        slope = design.T @ (y - p) - ridge * beta
        step = np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + np.eye(2) * (ridge + 1e-9), slope)
        beta += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-8:
            break
    return max(float(beta[0]), 0.0), float(beta[1])


def score_quality(stats: DataFrame, model: Discriminant | None, key: str = "doc_id") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher for better text) of every row of
    ``with_statistics``. Without a model all scores are 0.5. A null or empty
    text is scored as a text of no words; repeated rows score alike."""
    if model is None:
        return stats.select(key, F.lit(0.5).alias("score"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield batch_columns({"key": batch.column(0), "score": model.score(_matrix(batch.column(1)))})

    key_type = stats.schema[key].dataType.simpleString()
    return (stats.select(key, "stats").mapInArrow(run, f"key {key_type}, score double")
            .withColumnRenamed("key", key))
