"""Header CSV files: typed reads that fail on bad values, and writes that
round-trip NULL and empty text.

Conventions (standard CSV): double-quote quoting with embedded quotes
doubled; an unquoted empty field is NULL and a quoted empty field ``""`` is
empty text; columns match the declared schema by position, not by header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spark maps fields equal to ``nullValue`` to NULL. A value that never occurs
# leaves only truly empty (unquoted) fields NULL and keeps ``""`` as text.
_NO_NULL_TOKEN = "\u0000\u0001null\u0001\u0000"


def _typed(text: Column, name: str, data_type: T.DataType) -> Column:
    """``text`` cast to ``data_type``; a non-NULL value that does not fit
    fails the query with the column name and the value."""
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        # whole-valued decimals such as 18729.0 are accepted for integers
        value = F.regexp_replace(text, r"\.0*\s*$", "").try_cast(data_type)
    else:
        value = text.try_cast(data_type)
    message = F.concat(F.lit(f"CSV load failed: column {name} cannot hold "), text)
    return F.coalesce(value, F.when(text.isNotNull(), F.raise_error(message)).cast(data_type))


def has_line_breaks(spark: SparkSession, path: str) -> bool:
    """Whether any quoted field in these CSV files runs over a line break: one
    of its lines then has an odd number of quotes. Files are read in splits."""
    return bool(spark.read.text(path).where(F.regexp_count("value", F.lit('"')) % 2 == 1).head(1))


def read_table_csv(spark: SparkSession, path: str, schema: T.StructType,
                   multi_line: bool = False, line_order: str | None = None) -> DataFrame:
    """Load header CSV files with a declared schema.

    Fields are read as text and cast column by column inside the scan's
    stage, so the load stays one lazy pass; the first value that breaks its
    type stops the query with an error naming the column. ``multi_line``
    allows line breaks inside quoted fields, at the cost of reading each file
    in a single task; leave it off for large files without them.

    ``line_order`` adds a column of that name by which rows sort in the order
    of their lines: by file path, then by the place of the split in its file,
    then by the row in the split. However files are split, the order is the
    same.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema])
    raw = spark.read.csv(path, schema=text_schema, header=True, enforceSchema=True,
                         quote='"', escape='"', multiLine=multi_line, mode="FAILFAST",
                         nullValue=_NO_NULL_TOKEN, ignoreLeadingWhiteSpace=False,
                         ignoreTrailingWhiteSpace=False)
    columns = [_typed(F.col(f.name), f.name, f.dataType).alias(f.name) for f in schema]
    if line_order:
        columns.append(F.struct("_metadata.file_path", "_metadata.file_block_start",
                                F.monotonically_increasing_id().alias("row")).alias(line_order))
    return raw.select(*columns)


def write_table_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write ``df`` as header CSV files (NULL as an unquoted empty field,
    empty text as ``""``, other text as it is, with its edge spaces). The
    path must not exist yet. Compressed files (``gzip``) are each read by one
    task, so large tables need several."""
    (df.write.mode("errorifexists")
     .csv(path, header=True, compression=compression, quote='"', escape='"', nullValue="", emptyValue='""',
          ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False))
