"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, sf_dir)`` with the columns of the documents
table and returns the documents it keeps; the last one returns the pieces of
the packed sequences. Stages decide on texts or rows, not on ids: a row without
a ``doc_id``, or with that of another row, is a document like any other. Null and
empty texts go in the first stage; the later ones treat null as empty, and the
mix never takes a text without words. ``run`` applies the stages in order and
stores what each returns, so that the next starts from a table on shared storage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.frames import fold, stored
from courtside.llm.jobs import WORD, packing_tokenizer
from courtside.llm.languages import UNDETERMINED, fit_languages, identify_languages, least_fits
from courtside.llm.mixing import mix_sources
from courtside.llm.near_duplicates import near_duplicates
from courtside.llm.packing import pack_documents
from courtside.llm.quality import fit_quality, score_quality, with_statistics
from courtside.operators.lookups import computed_lookup
from courtside.sources.tables import read_table

# Number of a row within a stage, or what a stage knows of it
ROW = "stage_row"
# Checksum by which stages that judge a text by itself find it again, so that
# they need not store all documents with numbers
DIGEST = "text_digest"
# Rows of documents that a stage may broadcast; beyond it, documents are
# shuffled to the decisions about them
MAX_IDS = 1_000_000
# A document goes if it is so much less likely, as a logarithm, than text that
# just reaches its language's least fit; a few odd letters are no evidence
LANGUAGE_EVIDENCE = 7.0
LEAST_QUALITY = 0.7


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for every row. The table is stored, since the
    numbers would change if the rows were computed again in another order."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered")


def without(rows: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents of ``rows`` whose number is not in ``rejected``. As long
    as these are few, the texts stay where they are."""
    return rows.join(computed_lookup(rejected.select(ROW), MAX_IDS), ROW, "left_anti").drop(ROW)


def digest() -> Column:
    """128 bits that tell a text from all others; null counts as empty."""
    return F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary"))).alias(DIGEST)


def without_texts(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """The documents whose text is not among the ``rejected`` digests. As long
    as these are few, the texts stay where they are."""
    lookup = computed_lookup(rejected.select(DIGEST).distinct(), MAX_IDS)
    return docs.withColumn(DIGEST, digest()).join(lookup, DIGEST, "left_anti").drop(DIGEST)


def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a language: those without letters, and those
    that no language of the corpus explains about as well as it explains the
    documents known to be in it. Without any known language all stay."""
    model = fit_languages(docs)
    if not model.languages:
        return docs
    rows = docs.select("text", F.struct(digest(), "lang").alias(ROW))
    found = stored(identify_languages(rows, model, ROW).select(f"{ROW}.*", "lang_pred", "letters", "fit"), "languages")
    short = F.coalesce("least_fit", F.lit(0.0)) - F.col("fit")
    return without_texts(docs, found.join(F.broadcast(least_fits(found)), "lang_pred", "left").where(
        (F.col("lang_pred") == UNDETERMINED) | (F.col("letters") * short > LANGUAGE_EVIDENCE)))


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are probably of poor quality, as learned from the
    labels outside the held-out quarter."""
    rows = docs.select("text", F.struct(digest(), F.col("doc_id").alias("key")).alias(ROW))
    stats = stored(with_statistics(rows, ROW).select(f"{ROW}.*", "stats"), "quality-stats")
    labels = (read_table(spark, sf_dir, "labels").where(fold("doc_id", 4) != 2)
              .select(F.col("doc_id").alias("key"), F.col("quality").alias("label")))
    model = fit_quality(stats.join(labels, "key"))
    if model is None:
        return docs
    return without_texts(docs, score_quality(stats, model, DIGEST).where(F.col("score") < LEAST_QUALITY))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the
    smallest ``doc_id``. Rows that repeat a document form such a group."""
    rows = numbered(docs)
    groups = stored(near_duplicates(rows, ROW).select(ROW, "component_id"), "groups")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    kept = (groups.join(rows.select(ROW, "doc_id"), ROW).groupBy("component_id")
            .agg(F.min(order)[ROW].alias(ROW)).select(ROW))
    return without(rows, groups.join(kept, ROW, "left_anti"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as the source weights ask: some not at all,
    some up to three times, each time as a row of its own."""
    rows = numbered(docs)
    sized = rows.select(ROW, F.array("source").alias("sources"), F.xxhash64("doc_id", "text").alias("order"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).alias("size"))
    copies = mix_sources(sized, key=ROW, order="order").where("copies > 0").select(ROW, "copies")
    return (rows.join(computed_lookup(copies, MAX_IDS), ROW)
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(*docs.columns))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into sequences of 2048 tokens."""
    return pack_documents(docs, packing_tokenizer(), with_ids=False).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


STAGES = [
    ("languages", keep_languages),
    ("quality", keep_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_to_weights),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
