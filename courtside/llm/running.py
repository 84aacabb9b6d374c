"""Running totals that no single task has to add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, keys: list[str], order: str, tie: str, value: str,
                  total: str, buckets: int = 1024) -> DataFrame:
    """Add ``total``: the sum of ``value`` over the rows of the same ``keys``
    up to and including each row, in order of ``order``, then ``tie``.

    ``order`` must be an evenly spread 64-bit hash. Its range is cut into
    ``buckets``; sums per bucket are aggregated first, and only the rows of
    one bucket are ordered together. A key that holds a third of all rows is
    thereby dealt over as many tasks as there are buckets. ``df`` is read
    twice, so it should be a stored table. Keys must not be null.
    """
    parted = df.withColumn("_bucket", F.floor((F.col(order) / 2.0 ** 64 + 0.5) * buckets).cast("int"))
    place = [*keys, "_bucket"]
    sums = parted.groupBy(*place).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*place, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = (Window.partitionBy(*place).orderBy(order, tie)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (parted.join(before, place)
            .withColumn(total, F.col("_before") + F.sum(value).over(within))
            .drop("_before", "_bucket"))
