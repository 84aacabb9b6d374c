"""The pipeline over a small made-up corpus: what each stage has to drop goes,
and everything else reaches the packed sequences."""

import os
import random

import pytest

import corpus_pipeline
from tests.llm.documents import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rng = random.Random(12)
    rows = []
    for i in range(300):
        text = prose(rng, rng.choice(["aa", "bb"]), rng.randint(60, 200))
        lang = "aa" if "th" in text or "ing" in text else "bb"
        if i % 10 == 3:  # junk
            text = " ".join(w + "$$$" for w in text.split())
        rows.append((i, text, lang, f"s{i % 3}", len(text)))
    rows += [(1000 + i, rows[i][1] + " Tail.", *rows[i][2:]) for i in range(20)]  # near copies
    rows += [(2000, None, None, None, None), (2001, " ", "aa", "s1", 1), (2002, "123 456", "bb", None, 7)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    docs.selectExpr("doc_id", "CAST(doc_id % 10 <> 3 AS int) AS quality", "0 AS toxic").write.parquet(
        os.path.join(folder, "labels.parquet"))
    return folder


def test_stages_keep_the_documents_columns_and_drop_what_they_should(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet"))
    columns, left = docs.columns, []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, data_dir).cache()
        assert docs.columns == columns, name
        left.append([r.doc_id for r in docs.select("doc_id").collect()])
    everything = set(range(300)) | set(range(1000, 1020))
    assert set(left[0]) == everything
    good = {i for i in everything if i % 10 != 3}
    assert set(left[1]) == good
    assert set(left[2]) == {i for i in good if i < 1000}
    assert set(left[3]) <= set(left[2]) and max(map(left[3].count, left[3])) <= 3


def test_all_stages_give_packed_sequences(spark, data_dir):
    packed = corpus_pipeline.run(spark, data_dir)
    assert packed.columns == ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    sizes = packed.groupBy("sequence_id").sum("length").collect()
    assert sizes and max(r[1] for r in sizes) <= 2048


def test_empty_corpus(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "documents.parquet")).limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, data_dir)
        assert docs.collect() == []


def test_text_in_no_learned_language_is_dropped(spark):
    rng = random.Random(5)
    rows = [(i, prose(rng, "aa" if i % 2 else "bb", 80), "aa" if i % 2 else "bb", "s", 1) for i in range(100)]
    rows += [(200 + i, prose(rng, "cc", 80), None, "s", 1) for i in range(5)]
    # made-up gibberish: letters drawn at random
    rows += [(300 + i, " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(60)),
              None, "s", 1) for i in range(5)]
    rows += [(400, prose(rng, "aa", 80), None, "s", 1), (401, prose(rng, "aa", 60) + prose(rng, "bb", 60), None, "s", 1)]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = {r.doc_id for r in corpus_pipeline.keep_languages(spark, docs, "").collect()}
    assert kept == {*range(100), 400, 401}


def test_a_corpus_without_known_languages_stays_whole(spark):
    rng = random.Random(6)
    docs = spark.createDataFrame([(i, prose(rng, "aa", 50), None, "s", 1) for i in range(10)], SCHEMA)
    assert corpus_pipeline.keep_languages(spark, docs, "").count() == 10


def test_rows_without_an_id_or_with_a_repeated_one(spark, data_dir):
    rng = random.Random(7)
    rows = [(i, prose(rng, "aa", 80), "aa", "s", 1) for i in range(60)]
    unnamed = [(None, prose(rng, "aa", 80), "aa", "s", 1) for _ in range(5)]
    empty = [(None, "12 34", "aa", "s", 1)]
    docs = spark.createDataFrame(rows + unnamed + empty + rows[:1] * 4, SCHEMA)
    spoken = corpus_pipeline.keep_languages(spark, docs, data_dir)
    assert sorted(r.text for r in spoken.collect()) == sorted(r[1] for r in rows + unnamed + rows[:1] * 4)
    single = corpus_pipeline.drop_near_duplicates(spark, spoken, data_dir)
    assert sorted(r.text for r in single.collect()) == sorted(r[1] for r in rows + unnamed)
    # one source is taken whole, once: also where rows are repeated
    mixed = corpus_pipeline.mix_to_weights(spark, spoken, data_dir)
    assert sorted(r.text for r in mixed.collect()) == sorted(r.text for r in spoken.collect())
