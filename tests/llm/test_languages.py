"""Mixtures of languages: the search is only skipped where it finds nothing,
and many languages change neither the results nor the memory."""

import random

import numpy as np
import pyarrow as pa
import pytest

from courtside.llm import languages
from courtside.llm.languages import LanguageModel, _trigrams, mixture
from courtside.llm.text_arrays import text_chunks
from tests.llm.documents import ODD_TEXTS, SYLLABLES, prose


def model_of(texts):
    """A model of made-up languages, each given by a text."""
    counts = np.full((len(texts), languages.TRIGRAM_BINS), 0.5)
    for row, text in zip(counts, texts.values()):
        (chunk,) = text_chunks(pa.array([text]))
        letters, bins = _trigrams(chunk)
        row += np.bincount(bins[letters != 0x20], minlength=languages.TRIGRAM_BINS)
    return LanguageModel(list(texts), np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32))


def similar_languages(rng, n):
    """Languages that share most of their syllables."""
    common = [s for own in SYLLABLES.values() for s in own]
    return {f"l{i}": " ".join("".join(rng.choices(own, k=3)) for _ in range(4000))
            for i, own in enumerate(rng.sample(common, 14) for _ in range(n))}


def found(model, texts):
    rows = []
    with np.errstate(over="ignore"):
        for chunk in text_chunks(pa.array(texts)):
            chosen, shares, *_ = mixture(chunk, model, 8, 2.0)
            rows += [{model.languages[j]: round(s, 9) for j, s in zip(*row) if s > 0}
                     for row in zip(chosen.tolist(), shares.tolist())]
    return rows


@pytest.mark.parametrize("n", [3, 8, 20])
def test_a_skipped_search_changes_no_languages(monkeypatch, n):
    rng = random.Random(n)
    texts = similar_languages(rng, n)
    model = model_of(texts)
    docs = [" ".join(w for own in rng.sample(list(texts.values()), rng.randint(1, 3))
                     for w in rng.sample(own.split(), rng.randint(5, 150))) for _ in range(150)] + ODD_TEXTS
    quick = found(model, docs)
    monkeypatch.setattr(languages, "_worth_a_search", lambda most, reached, price: np.arange(len(most)))
    assert found(model, docs) == quick
    assert any(len(row) > 1 for row in quick) and any(len(row) == 1 for row in quick)


def test_slices_of_words_change_nothing(monkeypatch):
    rng = random.Random(4)
    texts = similar_languages(rng, 12)
    docs = [" ".join(rng.sample(own.split(), 80)) for own in texts.values()] + ODD_TEXTS
    model = model_of(texts)
    whole = found(model, docs)
    assert [max(row, key=row.get) for row in whole[:12]] == list(texts)
    monkeypatch.setattr(languages, "TABLE_VALUES", 600)
    assert found(model, docs) == whole
