"""The corpus jobs: one function of (spark, data_dir) per question.

Each job reads its tables whole from ``data_dir`` and applies one operator
with production parameters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.fingerprints import fingerprint_groups
from courtside.llm.frames import fold, stored
from courtside.llm.languages import fit_languages, identify_languages
from courtside.llm.licences import ordinary_paragraphs, scan_licences, train_licences
from courtside.llm.mixing import mix_sources
from courtside.llm.near_duplicates import near_duplicates
from courtside.llm.nearest import nearest_vectors
from courtside.llm.packing import pack_documents
from courtside.llm.quality import fit_quality, score_quality, with_statistics
from courtside.llm.ranking import rank_documents
from courtside.llm.resampling import resample
from courtside.llm.rules import judge, text_counts
from courtside.llm.toxicity import fit_toxicity, score_toxicity
from courtside.llm.url_filters import ALLOW, BLOCK, UrlRule, filter_urls
from courtside.sources.tables import read_table

URL_RULES = [UrlRule(ALLOW, "org", "/"), UrlRule(BLOCK, "example.org", "/es/"),
             UrlRule(BLOCK, "example.org", "/en/1"), UrlRule(ALLOW, "com", "/fr/"), UrlRule(BLOCK, "com", "/de/")]
WORD = r"[^\x20\x09-\x0D]+"


def packing_tokenizer() -> str:
    """The packing tokenizer, from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main language of every document, learned from the documents with a
    known language outside the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_languages(docs.where(fold("doc_id", 3) != 1))
    found = identify_languages(docs, model)
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score",
                        "languages")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document, learned from the labels outside
    the held-out quarter. Documents of 0.7 and more are predicted good."""
    stats = stored(with_statistics(read_table(spark, data_dir, "documents")), "quality-stats")
    labels = (read_table(spark, data_dir, "labels").where(fold("doc_id", 4) != 2)
              .select("doc_id", F.col("quality").alias("label")))
    model = fit_quality(stats.join(labels, "doc_id").withColumnRenamed("doc_id", "key"))
    return score_quality(stats, model).select(
        "doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document, learned from the labels outside
    the held-out fifth. Documents of 0.5 and more are predicted toxic."""
    docs, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    model = fit_toxicity(docs.where(fold("doc_id", 5) != 0), labels.where(fold("doc_id", 5) != 0))
    return score_toxicity(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_vectors(vectors.where(F.col("vec_id") % 20 == 0), vectors, k=20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, by word
    count and source weights 5, 2 and 1 in turn."""
    docs = read_table(spark, data_dir, "documents")
    sized = docs.select("doc_id", F.array("source").alias("sources"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("size"))
    return mix_sources(sized).select("doc_id", F.col("size").cast("long").alias("size"), "source_size",
                                     "target", "taken", "copies")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 2048 tokens."""
    packed = pack_documents(read_table(spark, data_dir, "documents"), packing_tokenizer(), with_ids=False)
    return packed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, five-word shingles
    overlapping by three quarters or more; one of each group is kept."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality rules' verdict on every document, with cutoffs certified
    against the documents labelled good."""
    counts = stored(text_counts(read_table(spark, data_dir, "documents")), "text-counts")
    return judge(counts, read_table(spark, data_dir, "labels")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_exclamations", "n_lines")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, by the listed rules and
    what they teach about other URLs."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    docs = read_table(spark, data_dir, "documents")
    return scan_licences(docs, train_licences(ordinary_paragraphs(docs)))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are spread like
    those of the benchmark texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def fingerprint_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document, and its group of documents whose
    fingerprints differ in two bits or fewer."""
    return fingerprint_groups(read_table(spark, data_dir, "documents"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for each benchmark text."""
    return rank_documents(read_table(spark, data_dir, "benchmark"), read_table(spark, data_dir, "documents"))
