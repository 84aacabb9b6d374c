"""Small Spark helpers shared by the text operators."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.text_arrays import TextChunk, text_chunks
from courtside.session import new_run_folder

BATCH_ROWS = 1000


def fold(key: str, folds: int) -> Column:
    """Fold number of a row, from 0, fixed by the CRC-32 of its key as text.
    A null key falls in no fold (null)."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def batch_columns(columns: dict[str, np.ndarray | pa.Array]) -> pa.RecordBatch:
    """An Arrow batch from named arrays."""
    return pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c
                                       for c in columns.values()], names=list(columns))


def release_memory() -> None:
    """Give memory that a worker has freed back to the system. Workers live on
    from job to job, and would otherwise hold the most that any of them took."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def map_text(docs: DataFrame, key: str, text: str, schema: str,
             compute: Callable[[TextChunk], dict[str, np.ndarray | pa.Array]]) -> DataFrame:
    """One output row per input row: its ``key`` and what ``compute`` returns
    for its text, a chunk of whole texts at a time.

    ``schema`` declares the computed columns. Only ``key`` and ``text`` are
    sent to the Python workers, so other columns may have any names.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        np.seterr(over="ignore")
        for batch in batches:
            for chunk in text_chunks(batch.column(1)):
                yield batch_columns({"key": batch.column(0).slice(chunk.first, chunk.rows),
                                     **compute(chunk)})
            release_memory()

    key_type = docs.schema[key].dataType.simpleString()
    return (docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
            .mapInArrow(run, f"key {key_type}, {schema}").withColumnRenamed("key", key))


@contextmanager
def text_batches(spark: SparkSession) -> Iterator[None]:
    """Send texts to Python workers a thousand rows at a time meanwhile. With
    Spark's default of ten thousand, a batch of texts takes tens of megabytes
    several times over, in the executor and in its workers."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, min(int(before), BATCH_ROWS) if int(before) > 0 else BATCH_ROWS)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the cluster's shared storage and read
    it back: later steps start from the written table, also when executors
    are lost, and do not compute it again. Texts take much less room with zstd
    than with Parquet's default."""
    path = new_run_folder(df.sparkSession, label)
    with text_batches(df.sparkSession):
        df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
