"""Whole-table cleaning and checks, for any table and any columns.

These re-express line-by-line text clean-ups as column expressions over a
whole DataFrame, so each runs as one narrow stage (or one shuffle for the
keyed steps) on the cluster.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions import duration_seconds, numeric_text, strip_name_comma


def strip_embedded_commas(df: DataFrame, cols: Iterable[str], mode: str = "name") -> DataFrame:
    """Remove commas inside text fields.

    ``name`` mode turns ``A, B`` into ``A B`` (word order kept); ``all`` mode
    turns every comma into a space, so a comma followed by a space leaves
    two spaces.
    """
    if mode not in ("name", "all"):
        raise ValueError("mode is 'name' or 'all'")
    fix = strip_name_comma if mode == "name" else (lambda c: F.translate(F.col(c), ",", " "))
    return df.withColumns({c: fix(c) for c in cols})


def normalize_durations(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """``M:S`` text columns as whole seconds (neither part bounded; other
    text NULL)."""
    return df.withColumns({c: duration_seconds(c) for c in cols})


def coerce_numeric(df: DataFrame, cols: Iterable[str], precision: int = 22,
                   scale: int = 4) -> DataFrame:
    """Text columns to decimals, keeping only digits, ``.`` and ``-``;
    leftovers that are not a plain number become NULL. Columns that are
    already numeric are left alone."""
    types = dict(df.dtypes)
    return df.withColumns({c: numeric_text(c, precision, scale) for c in cols
                           if types[c] == "string"})


def dedupe_by_key(df: DataFrame, keys: Iterable[str], order_by: Iterable[str | Column],
                  keep: str = "last") -> DataFrame:
    """One row per key: the last (or first) by ``order_by``.

    One shuffle on the key; the top-1 filter lets Spark keep one row per key
    in each map task before the shuffle, so a key with very many rows is
    thinned out early. Unlike ``dropDuplicates`` it chooses the survivor.
    """
    if keep not in ("last", "first"):
        raise ValueError("keep is 'last' or 'first'")
    cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    order = [c.desc_nulls_last() if keep == "last" else c.asc_nulls_last() for c in cols]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_keep", F.row_number().over(w)).where("_keep = 1").drop("_keep")


def retype_columns(df: DataFrame, types: dict[str, str], reset: Iterable[str] = ()) -> DataFrame:
    """Change column types, keeping values (a value that does not fit becomes
    NULL) or, for columns in ``reset``, setting every value to NULL."""
    reset = set(reset)
    return df.withColumns({
        c: (F.lit(None).cast(t) if c in reset else F.col(c).try_cast(t)) for c, t in types.items()})


def duplicate_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Keys that occur on more than one row, with ``count``."""
    return df.groupBy(*keys).count().where(F.col("count") > 1)


def non_null_sample(df: DataFrame, col: str, order_by: Iterable[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order_by`` whose ``col`` is not NULL."""
    return df.where(F.col(col).isNotNull()).orderBy(*order_by).limit(n)


def _fits(text: Column, data_type: T.DataType) -> Column:
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        whole = F.regexp_replace(F.trim(text), r"\.0*$", "")
        return F.trim(text).rlike(r"^[+-]?[0-9]+(\.0*)?$") & whole.try_cast(data_type).isNotNull()
    return F.trim(text).try_cast(data_type).isNotNull()


def schema_violations(raw: DataFrame, schema: T.StructType, key: Iterable[str] = ()) -> DataFrame:
    """Count, per column and rule, the raw text values a typed load would
    reject: ``wrong_type`` (does not cast), ``too_long`` (longer than a
    ``max_length`` given in the field's metadata) and ``null_key`` (NULL in a
    key column). One aggregate over the table, then unpivoted to rows
    ``column_name, rule, violations``.
    """
    checks = []
    for f in schema:
        text = F.col(f.name).cast("string")
        if not isinstance(f.dataType, T.StringType):
            checks.append((f.name, "wrong_type", text.isNotNull() & ~_fits(text, f.dataType)))
        if "max_length" in f.metadata:
            checks.append((f.name, "too_long", F.length(text) > int(f.metadata["max_length"])))
    checks += [(k, "null_key", F.col(k).isNull()) for k in key]
    counts = raw.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"c{i}")
                       for i, (_, _, cond) in enumerate(checks)])
    stack = ", ".join(f"'{c}', '{r}', c{i}" for i, (c, r, _) in enumerate(checks))
    return counts.selectExpr(f"stack({len(checks)}, {stack}) as (column_name, rule, violations)")
