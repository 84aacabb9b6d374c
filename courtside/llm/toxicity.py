"""Toxicity scores learned from confirmed toxic texts and unlabelled text.

Most text nobody has judged is harmless, but some of it is toxic. Training a
classifier against it as if it were all clean would teach it to forgive. The
classifier here is trained on a risk estimate that subtracts the toxic share
(the class prior) from the unlabelled risk and never lets the result fall
below zero, which keeps flexible models from fitting noise.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.frames import map_text, stored
from courtside.llm.text_arrays import TextChunk, mix, span_hashes

FEATURE_BITS = 20
# Lengths in bytes of the word beginnings that count as features beside the
# whole word; they carry over to inflected and compounded forms.
STEM_BYTES = (4, 5, 6)
# Lengths of the character runs that count in scripts written without blanks
RUN_CHARACTERS = (2, 3, 4)
# Those scripts, by the first two bytes of their characters in UTF-8: Thai, Lao
# and Tibetan; Burmese; Khmer; kana and Han; their
# compatibility forms; rare Han
_UNSPACED = np.zeros(1 << 16, bool)
for _low, _high in ((0xE0B8, 0xE0BF), (0xE180, 0xE182), (0xE19E, 0xE19F), (0xE381, 0xE9BF),
                    (0xEFA4, 0xEFAB), (0xEFBD, 0xEFBE), (0xF0A0, 0xF0BF)):
    _UNSPACED[_low:_high + 1] = True
_LETTERS = np.full(256, 0x20, np.uint8)
_LETTERS[0x80:] = np.arange(0x80, 0x100)
_LETTERS[0x41:0x5B] = _LETTERS[0x61:0x7B] = np.arange(0x61, 0x7B)


def _character_runs(chunk: TextChunk) -> list[tuple[np.ndarray, np.ndarray]]:
    """Text and hash of every run of ``RUN_CHARACTERS`` characters in scripts
    written without blanks, where a word may begin anywhere."""
    if not len(chunk.data) or chunk.data.max() < 0xE0:
        return []
    starts = np.flatnonzero((chunk.data & 0xC0) != 0x80)
    ends = np.append(starts[1:], len(chunk.data))
    held = _UNSPACED[(chunk.data[starts].astype(np.int64) << 8) | chunk.data[np.minimum(starts + 1, ends[-1] - 1)]]
    starts, ends = starts[held], ends[held]
    if not len(starts):
        return []
    of = np.searchsorted(chunk.offsets, starts, side="right") - 1
    # characters in a row, within one text, share a stretch
    stretch = np.concatenate([[0], np.cumsum((starts[1:] != ends[:-1]) | (of[1:] != of[:-1]))])
    characters = span_hashes(chunk.data, starts, ends)
    found, run = [], characters
    for size in range(2, max(RUN_CHARACTERS) + 1):
        n = max(len(characters) - size + 1, 0)
        run = mix(run[:n] + characters[size - 1:] * np.uint64(2 * size + 1))
        whole = stretch[:n] == stretch[size - 1:]
        if size in RUN_CHARACTERS:
            found.append((of[:n][whole], run[whole]))
    return found


def word_features(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text: hashes of its words (runs of
    letters in lower case), of their beginnings, and of runs of characters in
    scripts written without blanks. Returns the features and the place of each
    text's first, plus their number."""
    letters = _LETTERS[chunk.data]
    border = np.zeros(len(letters) + 1, bool)
    border[chunk.offsets] = border[0] = border[-1] = True
    inside = np.zeros(len(letters) + 2, bool)
    inside[1:-1] = letters != 0x20
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | border[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | border[1:])) + 1
    of = np.searchsorted(chunk.offsets, starts, side="right") - 1
    padded = np.concatenate([letters, np.zeros(max(STEM_BYTES), np.uint8)])
    rolling = np.zeros(len(starts), np.uint64)
    found = [(of, span_hashes(letters, starts, ends)), *_character_runs(chunk)]
    for k in range(max(STEM_BYTES)):
        held = starts + k < ends
        byte = np.where(held, padded[starts + k], 0).astype(np.uint64)
        rolling = rolling * np.uint64(0x100000001B3) + byte
        if k + 1 in STEM_BYTES:
            found.append((of[held], mix(rolling[held] + np.uint64(k + 1))))
    rows = np.concatenate([a for a, _ in found]).astype(np.uint64)
    code = np.concatenate([b for _, b in found]) >> np.uint64(64 - FEATURE_BITS)
    both = np.unique((rows << np.uint64(FEATURE_BITS)) | code)
    ends = np.searchsorted(both, np.arange(chunk.rows + 1, dtype=np.uint64) << np.uint64(FEATURE_BITS))
    return (both & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int32), ends


@dataclass
class ToxicityModel:
    """Weight per feature and a bias; the same size for every corpus."""

    weights: np.ndarray
    bias: float

    def score(self, features: np.ndarray, ends: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0.0], np.cumsum(self.weights[features], dtype=np.float64)])
        return 1 / (1 + np.exp(-np.clip(total[ends[1:]] - total[ends[:-1]] + self.bias, -500, 500)))


def _likelihood_ratio(a: np.ndarray, b: np.ndarray, n_a: int, n_b: int) -> np.ndarray:
    """How clearly the shares ``a / n_a`` and ``b / n_b`` differ, as twice the
    log-likelihood ratio; it stays sound for features seen a few times."""
    total = np.zeros(len(a))
    for seen, n in ((a, n_a), (b, n_b)):
        for count, expected in ((seen, n * (a + b) / (n_a + n_b)), (n - seen, n * (1 - (a + b) / (n_a + n_b)))):
            total += 2 * count * np.log(np.maximum(count, 1e-12) / np.maximum(expected, 1e-12))
    return total


def typical_features(in_toxic: np.ndarray, in_others: np.ndarray, n_toxic: int, n_others: int,
                     max_features: int = 4096, least_strength: float = 10.0) -> np.ndarray:
    """The features most typical of toxic texts, by how many texts of either
    kind have them. The many harmless words of a long text, or of one with many
    copies, thereby neither add up to a verdict nor outweigh it."""
    n_toxic, n_others = max(n_toxic, 1), max(n_others, 1)
    strength = np.where(in_toxic * n_others > in_others * n_toxic,
                        _likelihood_ratio(in_toxic, in_others, n_toxic, n_others), 0)
    chosen = np.argsort(-strength, kind="stable")[:max_features]
    return chosen[strength[chosen] > least_strength]


def train_non_negative(chosen: np.ndarray, features: np.ndarray, ends: np.ndarray, toxic: np.ndarray, prior: float,
                       rounds: int = 400, rate: float = 0.05, decay: float = 1e-4) -> ToxicityModel:
    """Fit a linear classifier on confirmed toxic texts (``toxic``) and
    unlabelled ones with the non-negative risk

        prior * R+(toxic) + max(0, R-(unlabelled) - prior * R-(toxic))

    and sigmoid loss. Only the ``chosen`` features take part, all others may be
    left out of ``features``; weights stay at or above zero. When the second
    term falls below zero, its gradient is followed backwards, as the estimator
    prescribes.
    """
    n_toxic, n_open = max(toxic.sum(), 1), max((~toxic).sum(), 1)
    place = np.full(1 << FEATURE_BITS, -1)
    place[chosen] = np.arange(len(chosen))
    held = place[features] >= 0
    rows, columns = np.repeat(np.arange(len(toxic)), np.diff(ends))[held], place[features[held]]
    weights, bias = np.zeros(len(chosen)), -1.0
    moments = np.zeros((2, len(chosen) + 1))
    for step in range(1, rounds + 1):
        margin = np.bincount(rows, weights[columns], len(toxic)) + bias
        p = 1 / (1 + np.exp(-np.clip(margin, -500, 500)))
        rest = p[~toxic].mean() - prior * p[toxic].mean() if toxic.any() else p.mean()
        slope = p * (1 - p)
        # d risk / d margin: the loss of calling a text clean is p, of calling it toxic 1 - p
        clean = np.where(toxic, -prior / n_toxic, 1 / n_open) * slope
        pull = clean + np.where(toxic, -prior / n_toxic, 0) * slope if rest >= 0 else -clean
        gradient = np.append(np.bincount(columns, pull[rows], len(chosen)) + decay * prior * weights, pull.sum())
        moments[0] = 0.9 * moments[0] + 0.1 * gradient
        moments[1] = 0.99 * moments[1] + 0.01 * gradient ** 2
        change = rate * (moments[0] / (1 - 0.9 ** step)) / (np.sqrt(moments[1] / (1 - 0.99 ** step)) + 1e-9)
        weights = np.maximum(weights - change[:-1], 0)
        bias -= change[-1]
    full = np.zeros(1 << FEATURE_BITS, np.float32)
    full[chosen] = weights
    return ToxicityModel(full, float(bias))


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                 label: str = "toxic", toxic_rows: int = 6_000, unlabelled_rows: int = 14_000) -> ToxicityModel:
    """Train on a bounded sample of ``docs``: the ``toxic_rows`` confirmed
    toxic texts and ``unlabelled_rows`` other texts, taken whatever their
    label, each with the smallest hashes of their key. The class prior is the
    toxic share of all labelled rows, read from every one of them.

    ``docs`` and ``labels`` should hold only the rows that may be learned
    from. Without a confirmed toxic text the model calls every text clean.
    """
    judged = labels.where(F.col(label).isin(0, 1))
    prior = judged.agg(F.avg(label)).first()[0] or 0.0
    order = F.xxhash64(F.col(key), F.lit("toxicity sample"))
    confirmed = (judged.where(F.col(label) == 1).select(key, F.lit(True).alias("toxic"))
                 .orderBy(order, key).limit(toxic_rows))
    others = docs.select(key, F.lit(False).alias("toxic")).orderBy(order, key).limit(unlabelled_rows)
    chosen = confirmed.unionByName(others)
    sample = docs.select(key, text).join(F.broadcast(chosen), key)

    def compute(chunk: TextChunk) -> dict[str, pa.Array]:
        features, ends = word_features(chunk)
        return {"features": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(features))}

    found = stored(map_text(sample, "toxic", text, "features array<int>", compute), "toxicity-features")
    n = {row.toxic: row["count"] for row in found.groupBy("toxic").count().collect()}
    if not n or not prior:
        return ToxicityModel(np.zeros(1 << FEATURE_BITS, np.float32), -10.0)
    # one number per feature and kind of text, and later the few chosen features
    # of each text, come to the driver, however long the texts are
    counts = (found.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
              .agg(F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("others")).toArrow())
    seen = np.zeros((2, 1 << FEATURE_BITS), np.int64)
    seen[:, counts["feature"].to_numpy()] = counts["toxic"].to_numpy(), counts["others"].to_numpy()
    chosen = typical_features(*seen, n.get(True, 0), n.get(False, 0))
    few = F.array_intersect("features", F.lit(chosen.tolist()).cast("array<int>"))
    rows = found.select("toxic", few.alias("features")).toArrow()
    lists = rows["features"].combine_chunks()
    return train_non_negative(chosen, lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(
        lists.value_lengths().to_numpy())]), rows["toxic"].to_numpy(), float(prior))


def score_toxicity(docs: DataFrame, model: ToxicityModel, key: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """``key`` and ``score`` (0 to 1, higher for more toxic) of every whole
    text. A null or empty text has no features and gets the score of the
    bias alone; repeated rows score alike."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(chunk: TextChunk) -> dict[str, np.ndarray]:
        return {"score": shared.value.score(*word_features(chunk))}

    return map_text(docs, key, text, "score double", compute)
