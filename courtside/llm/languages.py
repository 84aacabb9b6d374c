"""Languages of a document as a mixture, inferred from letter n-grams.

Each language is a distribution over letter trigrams, learned from documents
whose language is known. A document's words are taken as draws from a mixture
of languages: expectation-maximisation finds the proportions, and a penalised
likelihood decides how many languages the document really holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.frames import batch_columns, map_text, text_batches
from courtside.llm.text_arrays import TextChunk, text_chunks

UNDETERMINED = "und"
TRIGRAM_BINS = 1 << 13
# ASCII letters in lower case, bytes of other letters as they are, and all
# other ASCII as a blank
_LETTERS = np.full(256, 0x20, np.uint8)
_LETTERS[0x80:] = np.arange(0x80, 0x100)
_LETTERS[0x41:0x5B] = _LETTERS[0x61:0x7B] = np.arange(0x61, 0x7B)
_BLANK = 0x20
# Values of a table of letters by languages that are held at once
TABLE_VALUES = 1 << 22
# Languages among which a document's proportions are inferred: those that
# explain most of its words best
CANDIDATES = 8


def _trigrams(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """The letters of the chunk (blank elsewhere) and the trigram bin around
    each byte. Trigrams reach over at most one blank or text border."""
    letters = _LETTERS[chunk.data]
    padded = np.full(len(letters) + 2, _BLANK, np.uint32)
    padded[1:-1] = letters
    code = padded[:-2] | (padded[1:-1] << np.uint32(8)) | (padded[2:] << np.uint32(16))
    return letters, ((code * np.uint32(0x9E3779B1)) >> np.uint32(19)).astype(np.uint16)


@dataclass
class LanguageModel:
    """``log_probs[i, b]``: log-probability of trigram bin ``b`` in
    ``languages[i]``. Its size depends on the number of languages only."""

    languages: list[str]
    log_probs: np.ndarray


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang",
                  smoothing: float = 0.5) -> LanguageModel:
    """Count the trigrams of every document with a known language.

    Tasks add up dense counts per language before anything is shuffled, so a
    language that most documents share costs no more than any other. Rows
    with a null text or language are left out.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            names = batch.column(1).to_numpy(zero_copy_only=False)
            for chunk in text_chunks(batch.column(0)):
                letters, bins = _trigrams(chunk)
                own = names[chunk.first:chunk.first + chunk.rows]
                sizes = np.diff(chunk.offsets)
                for name in set(own):
                    held = np.repeat(own == name, sizes) & (letters != _BLANK)
                    counts = np.bincount(bins[held], minlength=TRIGRAM_BINS)
                    totals[name] = totals.get(name, 0) + counts
        for name, counts in totals.items():
            kept = np.flatnonzero(counts)
            yield batch_columns({"lang": pa.array([name] * len(kept), pa.string()),
                                 "bin": kept.astype(np.int32), "n": counts[kept].astype(np.int64)})

    known = docs.select(F.col(text).cast("string").alias("text"), F.col(lang).alias("lang"))
    with text_batches(docs.sparkSession):
        counts = (known.where("text IS NOT NULL AND lang IS NOT NULL")
                  .mapInArrow(count, "lang string, bin int, n long")
                  .groupBy("lang", "bin").agg(F.sum("n").alias("n")).toArrow())
    names = sorted(set(counts["lang"].to_pylist()))
    place = {name: i for i, name in enumerate(names)}
    table = np.full((len(names), TRIGRAM_BINS), smoothing)
    if names:
        rows = np.array([place[x] for x in counts["lang"].to_pylist()])
        table[rows, counts["bin"].to_numpy()] += counts["n"].to_numpy()
        table = np.log(table / table.sum(1, keepdims=True))
    return LanguageModel(names, table.astype(np.float32))


def _segment_sums(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of consecutive rows of ``values``; ``ends`` as in ``Words``."""
    out = np.zeros((len(ends) - 1, values.shape[1]))
    full = np.flatnonzero(np.diff(ends))
    if len(full):
        out[full] = np.add.reduceat(values, ends[full], axis=0)
    return out


def _proportions(odds: np.ndarray, ends: np.ndarray, allowed: np.ndarray,
                 rounds: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expectation-maximisation for all documents at once: proportions over
    the ``allowed`` languages, the log-likelihood they reach, and the most
    that further rounds could add to it. ``odds`` has the scaled likelihood of
    each word under each language."""
    counts = np.diff(ends)
    shares = allowed / np.maximum(allowed.sum(1, keepdims=True), 1)
    for _ in range(rounds):
        weights = odds * np.repeat(shares, counts, axis=0)
        weights /= np.einsum("ij->i", weights)[:, None]
        shares = _segment_sums(weights, ends) / np.maximum(counts, 1)[:, None]
    mixed = np.einsum("ij,ij->i", odds, np.repeat(shares, counts, axis=0))[:, None]
    pull = (_segment_sums(odds / mixed, ends) * (allowed > 0)).max(1) / np.maximum(counts, 1)
    return shares, _segment_sums(np.log(mixed), ends)[:, 0], counts * np.log(np.maximum(pull, 1.0))


def _slices(starts: np.ndarray, size: int, most: int) -> Iterator[tuple[int, int, slice]]:
    """Runs of words of about ``most`` bytes, one word at least: the first
    word, the one after the last, and their bytes."""
    borders = np.append(starts, size)
    a = 0
    while a < len(starts):
        b = max(int(np.searchsorted(borders, borders[a] + most, side="right")) - 1, a + 1)
        yield a, b, slice(borders[a], borders[b])
        a = b


def _candidates(model: LanguageModel, bins: np.ndarray, inside: np.ndarray, starts: np.ndarray,
                owner: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The languages that come into question for each text (-1: none), the
    log-likelihood of each word under each of them, and under its best
    language of all. What is held does not grow with the number of languages.
    """
    n = len(model.languages)
    table = np.ascontiguousarray(model.log_probs.T)
    best, top = np.empty(len(starts), np.float32), np.empty(len(starts), np.int64)
    few = n <= CANDIDATES
    scores = np.full((len(starts), min(n, CANDIDATES)), -np.inf, np.float32)
    for a, b, part in _slices(starts, len(bins), TABLE_VALUES // n):
        # the blanks after a word count for nothing
        found = np.add.reduceat(table[bins[part]] * inside[part, None], starts[a:b] - starts[a], axis=0)
        best[a:b], top[a:b] = found.max(1), found.argmax(1)
        if few:
            scores[a:b] = found
    if few:
        return np.tile(np.arange(n), (rows, 1)), scores, best
    pairs, words = np.unique(owner * n + top, return_counts=True)
    order = np.lexsort((pairs, -words, pairs // n))
    text, language = np.divmod(pairs[order], n)
    place = np.arange(len(text)) - np.searchsorted(text, text)
    held = place < CANDIDATES
    chosen = np.full((rows, CANDIDATES), -1)
    chosen[text[held], place[held]] = language[held]
    for a, b, part in _slices(starts, len(bins), TABLE_VALUES // CANDIDATES):
        sizes = np.diff(np.append(starts[a:b], part.stop))
        for k in range(CANDIDATES):
            own = chosen[owner[a:b], k]
            values = table[bins[part], np.repeat(own, sizes)] * inside[part]
            scores[a:b, k] = np.where(own >= 0, np.add.reduceat(values, starts[a:b] - starts[a]), -np.inf)
    return chosen, scores, best


def _worth_a_search(most: np.ndarray, reached: np.ndarray, price: np.ndarray) -> np.ndarray:
    """Documents for which a further language can pay off: no set of languages
    fits better than ``most``."""
    return np.flatnonzero(most - reached > price)


def mixture(chunk: TextChunk, model: LanguageModel, max_languages: int, penalty: float,
            rounds: int = 12) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Candidate languages of each text of the chunk and their proportions
    (all 0 without words), its number of letters in bytes, and its fit: the
    log-likelihood of a letter if every word is in the language that explains
    it best, above that of trigrams drawn at random."""
    letters, bins = _trigrams(chunk)
    inside = np.zeros(len(letters) + 2, bool)
    inside[1:-1] = letters != _BLANK
    border = np.zeros(len(letters) + 1, bool)
    border[chunk.offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | border[:-1]))
    ends = np.searchsorted(starts, chunk.offsets)
    words = np.diff(ends)
    held = np.concatenate([[0], np.cumsum(inside[1:-1])])
    sizes = np.diff(held[chunk.offsets])
    if not len(starts) or not model.languages:
        return np.zeros((chunk.rows, 1), np.int64), np.zeros((chunk.rows, 1)), sizes, np.zeros(chunk.rows)
    chosen, scores, best = _candidates(model, bins, inside[1:-1], starts, np.repeat(np.arange(chunk.rows), words),
                                       chunk.rows)
    fit = _segment_sums(best[:, None], ends)[:, 0] / np.maximum(sizes, 1) + np.log(TRIGRAM_BINS) * (sizes > 0)
    there = chosen >= 0
    odds = np.exp(np.maximum(scores - best[:, None], -60.0)).astype(np.float64)
    full, most, further = _proportions(odds, ends, there.astype(float), rounds)
    order = np.argsort(np.argsort(-np.where(there, full, -1.0), axis=1, kind="stable"), axis=1)
    price = penalty * np.log(np.maximum(words, 2))
    single = order == 0
    shares = np.zeros(chosen.shape)
    shares[single & (words > 0)[:, None]] = 1
    reached = (_segment_sums(np.log(odds), ends) * single).sum(1)
    open_rows = _worth_a_search(most + further, reached, price)
    if not len(open_rows):
        return chosen, shares, sizes, fit
    odds = odds[np.isin(np.repeat(np.arange(chunk.rows), words), open_rows)]
    ends = np.concatenate([[0], np.cumsum(words[open_rows])])
    reached, order, price, there = reached[open_rows], order[open_rows], price[open_rows], there[open_rows]
    for size in range(2, min(max_languages, chosen.shape[1]) + 1):
        fitted, likelihood, _ = _proportions(odds, ends, ((order < size) & there).astype(float), rounds)
        value = likelihood - price * (size - 1)
        better = value > reached
        shares[open_rows[better]], reached[better] = fitted[better], value[better]
    return chosen, shares, sizes, fit


def identify_languages(docs: DataFrame, model: LanguageModel, key: str = "doc_id",
                       text: str = "text", max_languages: int = CANDIDATES,
                       penalty: float = 2.0) -> DataFrame:
    """The languages of every document.

    Returns ``key``, ``languages`` (array of ``lang`` and ``share``, largest
    share first), ``lang_pred`` (the first of them), ``score`` (its share),
    ``letters`` (their bytes) and ``fit``: how much likelier than random
    trigrams a letter is, as a logarithm, if each word is in the language that
    explains it best. Shares only compare languages with each other; ``fit``
    is low for text in none of them.
    ``max_languages`` bounds the languages of one document, which are sought
    among the few that explain most of its words best; a further language
    must raise the log-likelihood by ``penalty`` times the log of the word
    count. A text that is null or has no letter is ``und`` with score 0 and no
    languages, as is every text if the model knows no language. Repeated rows
    give repeated results; other columns are ignored.
    """
    names = np.array(model.languages, dtype=object)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(chunk: TextChunk) -> dict[str, np.ndarray | pa.Array]:
        chosen, shares, letters, fit = mixture(chunk, shared.value, max_languages, penalty)
        order = np.argsort(-shares, axis=1, kind="stable")[:, :max_languages]
        sizes = np.minimum((shares > 0).sum(1), max_languages)
        held = np.arange(order.shape[1])[None] < sizes[:, None]
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32))
        picked = pa.StructArray.from_arrays(
            [pa.array(names[np.take_along_axis(chosen, order, 1)[held]], pa.string()),
             pa.array(np.take_along_axis(shares, order, 1)[held], pa.float64())], ["lang", "share"])
        return {"languages": pa.ListArray.from_arrays(offsets, picked), "letters": letters.astype(np.int64), "fit": fit}

    lettered = docs.withColumn(text, F.when(F.col(text).rlike(r"\p{L}"), F.col(text)))
    found = map_text(lettered, key, text,
                     "languages array<struct<lang:string,share:double>>, letters long, fit double", compute)
    top = F.try_element_at("languages", F.lit(1))
    return found.select(key, "languages", F.coalesce(top["lang"], F.lit(UNDETERMINED)).alias("lang_pred"),
                        F.when(top.isNull(), 0.0).otherwise(F.least(top["share"], F.lit(1.0))).alias("score"),
                        "letters", "fit")


def least_fits(found: DataFrame, lang: str = "lang", loss: float = 0.001) -> DataFrame:
    """The least ``fit`` of text in each language (``lang_pred, least_fit``).

    ``found`` has the columns of ``identify_languages`` and the known language
    of each document, or null. At most the share ``loss`` of the documents
    known to be in a language lie below its cutoff, which is never less than
    0, the fit of random trigrams.
    """
    counts: dict[str, dict[int, int]] = {}
    known = found.where(F.col(lang) == F.col("lang_pred"))
    for row in known.groupBy("lang_pred", F.floor(F.col("fit") * 100).alias("step")).count().collect():
        counts.setdefault(row.lang_pred, {})[row.step] = row["count"]
    cutoffs = []
    for name, steps in sorted(counts.items()):
        below, most = 0, loss * sum(steps.values())
        for step in sorted(steps):
            below += steps[step]
            if below > most:
                cutoffs.append((name, max(step / 100, 0.0)))
                break
    return found.sparkSession.createDataFrame(cutoffs, "lang_pred string, least_fit double")
