"""Language, quality and toxicity: held-out accuracy on made-up text, and odd
rows."""

import random

import numpy as np
import pyarrow as pa
import pytest

from courtside.llm.frames import fold
from courtside.llm.languages import fit_languages, identify_languages
from courtside.llm.quality import fit_quality, score_quality, with_statistics
from courtside.llm.text_arrays import text_chunks
from courtside.llm.toxicity import fit_toxicity, score_toxicity, word_features
from tests.llm.documents import ODD_TEXTS, SYLLABLES, frame, prose


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, lang, rng.randint(5, 200)), lang, "s")
            for i, lang in enumerate(rng.choices(list(SYLLABLES), k=300))]
    return frame(spark, rows).cache()


def by_id(df):
    return {row.doc_id: row for row in df.collect()}


def test_languages_of_held_out_documents(corpus):
    found = by_id(identify_languages(corpus, fit_languages(corpus.where(fold("doc_id", 3) != 1))))
    held = corpus.where(fold("doc_id", 3) == 1).collect()
    assert held and sum(found[r.doc_id].lang_pred == r.lang for r in held) >= 0.98 * len(held)
    assert all(0 <= row.score <= 1 for row in found.values())


def test_a_mixed_document_has_both_languages(spark, corpus):
    rng = random.Random(4)
    mixed = prose(rng, "aa", 120) + " " + prose(rng, "bb", 60)
    (row,) = identify_languages(frame(spark, [(1, mixed, None, None)]), fit_languages(corpus)).collect()
    assert [part.lang for part in row.languages] == ["aa", "bb"]
    assert row.score == pytest.approx(2 / 3, abs=0.1)


def test_languages_of_odd_rows(spark, corpus):
    odd = frame(spark, [(i, t, None, None) for i, t in enumerate(ODD_TEXTS)] + [(3, "one", None, None)])
    rows = identify_languages(odd, fit_languages(corpus)).collect()
    assert len(rows) == len(ODD_TEXTS) + 1
    for row in rows:
        lettered = any(c.isalpha() for c in ODD_TEXTS[row.doc_id] or "")
        assert (row.lang_pred == "und") == (not lettered), row.doc_id
    nothing = identify_languages(corpus, fit_languages(corpus.limit(0)))
    assert {(r.lang_pred, r.score) for r in nothing.collect()} == {("und", 0.0)}


# Made-up junk: signs after every word, or one word over and over
def junk(rng):
    if rng.random() < 0.5:
        return " ".join(w + rng.choice(["%%%", "$$$"]) for w in prose(rng, "aa", 80).split())
    return "Ding " * rng.randint(50, 200)


def test_quality_of_held_out_documents(spark):
    rng = random.Random(8)
    rows = [(i, junk(rng) if i % 5 == 0 else prose(rng, "aa", rng.randint(20, 300)), None, None) for i in range(400)]
    docs = frame(spark, rows)
    stats = with_statistics(docs).cache()
    labelled = stats.selectExpr("doc_id AS key", "stats", "CAST(doc_id % 5 <> 0 AS int) AS label")
    model = fit_quality(labelled.where("key < 250"))
    scores = by_id(score_quality(stats, model))
    assert all((scores[i].score >= 0.7) == (i % 5 != 0) for i in range(250, 400))


def test_quality_of_odd_rows(spark):
    odd = with_statistics(frame(spark, [(i, t, None, None) for i, t in enumerate(ODD_TEXTS)]))
    assert fit_quality(odd.selectExpr("doc_id AS key", "stats", "1 AS label")) is None
    assert {r.score for r in score_quality(odd, None).collect()} == {0.5}
    model = fit_quality(odd.selectExpr("doc_id AS key", "stats", "CAST(doc_id % 2 AS int) AS label"))
    rows = score_quality(odd, model).collect()
    assert len(rows) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in rows)
    assert score_quality(odd.limit(0), model).collect() == []


def test_toxicity_finds_unlabelled_toxic_texts(spark):
    rng = random.Random(9)
    insults = ["blorgface", "blorghead", "snivelrat"]  # made up for the test
    rows = []
    for i in range(600):
        words = prose(rng, "aa", rng.randint(20, 150)).split()
        if i % 6 == 0:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(insults))
        rows.append((i, " ".join(words), None, None))
    docs = frame(spark, rows)
    labels = docs.where("doc_id < 300").selectExpr("doc_id", "CAST(doc_id % 6 = 0 AS int) AS toxic")
    scores = by_id(score_toxicity(docs, fit_toxicity(docs.where("doc_id < 450"), labels)))
    right = [(scores[i].score >= 0.5) == (i % 6 == 0) for i in range(300, 600)]
    assert sum(right) >= 0.98 * len(right)


def test_toxicity_of_odd_rows(spark, corpus):
    odd = frame(spark, [(i, t, None, None) for i, t in enumerate(ODD_TEXTS)])
    labels = odd.selectExpr("doc_id", "CAST(NULL AS int) AS toxic")
    rows = score_toxicity(odd, fit_toxicity(odd, labels)).collect()
    assert len(rows) == len(ODD_TEXTS) and all(r.score < 0.5 for r in rows)
    assert score_toxicity(odd.limit(0), fit_toxicity(odd.limit(0), labels)).collect() == []


def test_toxic_wording_is_seen_in_text_without_blanks(spark):
    rng = random.Random(10)
    # characters drawn at random; the insult is made up for the test
    characters, insult = [chr(c) for c in range(0x4E00, 0x4F00)], "\u9F98\u9F49\u7228"
    rows = []
    for i in range(600):
        text = "".join(rng.choices(characters, k=rng.randint(40, 120)))
        rows.append((i, text[:30] + insult + text[30:] if i % 6 == 0 else text, None, None))
    docs = frame(spark, rows)
    labels = docs.where("doc_id < 300").selectExpr("doc_id", "CAST(doc_id % 6 = 0 AS int) AS toxic")
    scores = by_id(score_toxicity(docs, fit_toxicity(docs.where("doc_id < 450"), labels)))
    right = [(scores[i].score >= 0.5) == (i % 6 == 0) for i in range(300, 600)]
    assert sum(right) >= 0.98 * len(right)


def test_long_words_count_whole():
    texts = pa.array(["donaudampfschifffahrt", "donaudampfschifffahrx"])
    with np.errstate(over="ignore"):
        (features, ends), = (word_features(chunk) for chunk in text_chunks(texts))
    first, second = (set(features[a:b].tolist()) for a, b in zip(ends[:-1], ends[1:]))
    assert len(first - second) == len(second - first) == 1
