"""The corpus jobs against plain versions of what they promise, over tables
that are made up here, odd rows included. The licence scan has no plain version;
its own tests hold worked cases."""

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import pytest
from tokenizers import Tokenizer

from courtside.llm import jobs
from tests.llm import (test_fingerprints, test_near_duplicates, test_nearest, test_ranking, test_resampling,
                       test_rules)
from tests.llm.documents import ODD_TEXTS, SYLLABLES, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")
INSULTS = ["blorgface", "blorghead", "snivelrat"]  # made up for the test
URLS = [None, "", "no address", "http://", "HTTP://EXAMPLE.ORG/es/1?q=/de/", "http://example.org/en/12",
        "http://example.org/en/2", "http://a.example.org/es/", "http://badexample.org/es/x", "http://example.org",
        "http://shop.com/de/x#y", "http://shop.com/fr/x", "http://shop.com?x=/de/", "http://com/de/", "x://y.net/es/a://b.com/de/",
        "http://É.org/\n/x", "http://example.org/ES/1"]


def remainder(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


def written(spark, folder, docs, labels):
    """The folder, with the tables of ``docs`` and ``labels`` in it."""
    for name, rows, schema in [
            ("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
            ("labels", labels, "doc_id long, quality int, toxic int")]:
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Prose of three languages, a fifth of it junk and a sixth insulting,
    some of it copied with edits, and two folders: in the second one, the
    labels of held-out documents are wrong."""
    rng = random.Random(31)
    texts, labels = [], []
    for i in range(600):
        words = prose(rng, rng.choice(list(SYLLABLES)), rng.randint(20, 150)).split()
        junk, toxic = rng.random() < 0.2, rng.random() < 0.17
        if toxic:
            for _ in range(3):
                words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts.append(" ".join(w + rng.choice(["%%%", "$$$"]) if junk else w for w in words))
        labels.append((i, int(not junk), int(toxic)))
    for _ in range(60):
        words = rng.choice(texts[:600]).split()
        words[rng.randrange(len(words))] = "other"
        texts.append(" ".join(words))
    texts += ODD_TEXTS
    docs = [(i, t, min(SYLLABLES, key=lambda s: -sum((t or "").count(x) for x in SYLLABLES[s])) if i % 9 else None,
             rng.choice(["news", "web", "Web", "éa", None] + ["books"] * 6), 0) for i, t in enumerate(texts)]
    folder = written(spark, tmp_path_factory.mktemp("corpus"), docs, labels)
    wrong = written(
        spark, tmp_path_factory.mktemp("wrong"),
        [(i, t, "wrong" if remainder(i, 3) == 1 else lang, *rest) for i, t, lang, *rest in docs],
        [(i, 1 - q if remainder(i, 4) == 2 else q, 1 - t if remainder(i, 5) == 0 else t) for i, q, t in labels])
    items = [(i, prose(rng, "aa", 30)) for i in range(8)] + [(8, None), (9, texts[3])]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    vectors = [(i, [rng.gauss(0, 1) for _ in range(8)]) for i in range(300)] + [(300, None), (320, [0.0] * 8)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
    pages = [(i, url, "") for i, url in enumerate(URLS * 3)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return SimpleNamespace(folder=folder, wrong=wrong, docs={d[0]: d for d in docs}, texts=dict(enumerate(texts)),
                           labels={i: row for i, *row in labels}, items=items, vectors=vectors, pages=pages)


def result(df, columns):
    """Rows by their first column, once the leading columns are as promised."""
    assert ", ".join(f"{n} {t}" for n, t in df.dtypes).startswith(columns)
    rows = df.collect()
    found = {r[0]: r for r in rows}
    assert len(found) == len(rows)
    return found


SCORED = "doc_id bigint, held_out boolean, score double, predicted int"


@pytest.mark.parametrize("job, folds, held, label, cutoff", [
    (jobs.document_quality, 4, 2, 0, 0.7), (jobs.document_toxicity, 5, 0, 1, 0.5)])
def test_scores_learn_nothing_from_held_out_labels(spark, corpus, job, folds, held, label, cutoff):
    found = result(job(spark, corpus.folder), SCORED)
    assert found.keys() == corpus.texts.keys()
    for i, r in found.items():
        assert r.held_out == (remainder(i, folds) == held)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= cutoff)
    unseen = [i for i in corpus.labels if found[i].held_out]
    assert sum(found[i].predicted == corpus.labels[i][label] for i in unseen) >= 0.9 * len(unseen)
    again = result(job(spark, corpus.wrong), SCORED)
    assert all(again[i].score == pytest.approx(r.score, abs=1e-6) for i, r in found.items())


def test_languages_learn_nothing_from_held_out_documents(spark, corpus):
    columns = "doc_id bigint, held_out boolean, lang_pred string, score double"
    found, again = (result(jobs.document_languages(spark, folder), columns) for folder in (corpus.folder, corpus.wrong))
    assert found.keys() == corpus.texts.keys()
    for i, r in found.items():
        assert r.held_out == (remainder(i, 3) == 1) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in corpus.texts[i] or ""))
        assert r.lang_pred in {"und", *SYLLABLES}
        assert again[i].lang_pred == r.lang_pred and again[i].score == pytest.approx(r.score, abs=1e-6)
    unseen = [i for i in corpus.labels if found[i].held_out and corpus.docs[i][2]]
    assert sum(found[i].lang_pred == corpus.docs[i][2] for i in unseen) >= 0.95 * len(unseen)


def test_source_mix(spark, corpus):
    columns = "doc_id bigint, size bigint, source_size bigint, target double, taken bigint"
    found = result(jobs.source_mix(spark, corpus.folder), columns)
    sizes, taken = Counter(), Counter()
    for i, r in found.items():
        source = corpus.docs[i][3]
        assert r.size == len(WORD.findall(corpus.texts[i] or "")) and 0 <= r.taken <= 3 * r.size
        sizes[source] += r.size
        taken[source] += r.taken
    assert found.keys() == corpus.texts.keys()
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[n % 3] for n, s in enumerate(order)}
    capped = set()
    while True:
        unit = ((sum(sizes.values()) - sum(3 * sizes[s] for s in capped))
                / sum(w for s, w in weights.items() if s not in capped))
        above = {s for s in order if s not in capped and weights[s] * unit > 3 * sizes[s]}
        if not above:
            break
        capped |= above
    assert capped and len(capped) < len(order)
    for i, r in found.items():
        source = corpus.docs[i][3]
        assert r.source_size == sizes[source]
        assert r.target == pytest.approx(3 * sizes[source] if source in capped else weights[source] * unit)
        assert taken[source] == pytest.approx(r.target, rel=0.05)
    assert result(jobs.source_mix(spark, corpus.folder), columns) == found


def test_packing(spark, corpus):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = Tokenizer.from_str(file.read())
    df = jobs.packed_documents(spark, corpus.folder)
    assert df.dtypes == [("doc_id", "bigint"), ("piece", "int"), ("start", "bigint"), ("length", "bigint"),
                         ("ids_crc32", "bigint"), ("sequence_id", "bigint"), ("offset", "bigint")]
    rows, want, sequences = df.collect(), set(), defaultdict(list)
    for i, text in corpus.texts.items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for piece, start in enumerate(range(0, len(ids), 2048)):
            own = ids[start:start + 2048]
            want.add((i, piece, start, len(own), zlib.crc32(b"".join(n.to_bytes(4, "little") for n in own))))
    assert len(rows) == len(want) and {tuple(r[:5]) for r in rows} == want
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(sequences) <= sum(r.length for r in rows) / 2048 + 2


def test_page_verdicts(spark, corpus):
    found = result(jobs.page_verdicts(spark, corpus.folder),
                   "page_id bigint, host string, path string, rule string, verdict string")
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
    assert found.keys() == {i for i, *_ in corpus.pages}
    for i, url, _ in corpus.pages:
        address = (url or "").partition("://")[2]
        host = re.split("[/?#]", address)[0]
        path = re.split("[?#]", address[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [name for name in rules if f".{host}".endswith("." + name.partition("/")[0])
                and path.startswith("/" + name.partition("/")[2])]
        rule = max(fits, key=len, default=None)
        assert found[i][1:4] == (host, path, rule), url
        assert found[i].verdict == rules[rule] if rule else found[i].verdict in ("allow", "block")


def test_document_rules(spark, corpus):
    found = result(jobs.document_rules(spark, corpus.folder),
                   "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                   "n_repeat_words bigint, base_failed boolean, kept boolean")
    assert found.keys() == corpus.texts.keys()
    for i, r in found.items():
        words, chars, symbols, _, _, dup_lines, repeated = test_rules.brute_force(corpus.texts[i])
        failed = words < 50 or 100 * repeated > 50 * words
        assert r[1:7] == (words, chars, symbols, dup_lines, repeated, failed)
        assert not (failed and r.kept)


def test_groups_of_documents(spark, corpus):
    rows = result(jobs.near_duplicate_documents(spark, corpus.folder),
                  "doc_id bigint, n_shingles bigint, component_id bigint, kept boolean")
    want = test_near_duplicates.groups(corpus.texts.items())
    assert {i: r.component_id for i, r in rows.items()} == want and len(set(want.values())) < len(want)
    for i, r in rows.items():
        assert r.n_shingles == len(test_near_duplicates.shingles(corpus.texts[i])) and r.kept == (i == want[i])
    rows = result(jobs.fingerprint_duplicates(spark, corpus.folder),
                  "doc_id bigint, fingerprint string, component_id bigint")
    codes = {i: test_fingerprints.fingerprint(t) for i, t in corpus.texts.items()}
    least = test_fingerprints.groups(codes)
    assert {i: tuple(r[1:3]) for i, r in rows.items()} == {i: (f"{c:016x}", least[i]) for i, c in codes.items()}


def test_nearest_embeddings(spark, corpus):
    df = jobs.nearest_embeddings(spark, corpus.folder)
    assert df.dtypes[:4] == [("query_id", "bigint"), ("rank", "int"), ("vec_id", "bigint"), ("score", "double")]
    nearest = test_nearest.brute_force(corpus.vectors, 20)
    want = {(q, n): best for q, found in nearest.items() if q % 20 == 0 for n, best in enumerate(found, 1)}
    got = {(r.query_id, r["rank"]): r for r in df.collect()}
    assert got.keys() == want.keys() and len(want) == 15 * 20
    for at, (score, i) in want.items():
        assert got[at].vec_id == i and got[at].score == pytest.approx(-score, abs=1e-12)


def test_benchmark_jobs(spark, corpus):
    found = result(jobs.benchmark_like_documents(spark, corpus.folder),
                   "doc_id bigint, n_features bigint, weight bigint, score bigint, rank bigint")
    want = test_resampling.plain(list(corpus.texts.items()), [t for _, t in corpus.items], 1, 10)
    assert {i: tuple(r[1:5]) for i, r in found.items()} == want
    df = jobs.benchmark_search(spark, corpus.folder)
    assert df.dtypes == [("item_id", "bigint"), ("rank", "int"), ("doc_id", "bigint"), ("score", "bigint")]
    assert sorted(map(tuple, df.collect())) == test_ranking.plain(corpus.items, list(corpus.texts.items()), 10)
