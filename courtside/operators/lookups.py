"""Broadcasting lookup sides only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import ensure_checkpoint_dir

# Rows a lookup side (franchise cities, name rules, franchise codes) may have
# and still be copied to every executor: a few megabytes of short strings.
MAX_BROADCAST_ROWS = 100_000


def broadcast_lookup(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` hinted for broadcast when it has at most ``max_rows`` rows.

    The check counts at most ``max_rows + 1`` rows of the lookup side, which
    is small by design. A larger side gets no hint and is left to the
    planner: an equi-join then shuffles both sides, and a join on a substring
    or an inequality runs as a nested loop over partitions. The result is
    the same either way; only the plan changes.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def computed_lookup(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """A lookup derived from a large table (means per team, states per team
    name): computed once, kept in the shared folder and broadcast if its size
    allows. Joining it as a plain frame would let the planner, which cannot
    know how few groups there are, shuffle the large side on the group key."""
    ensure_checkpoint_dir(df.sparkSession)
    return broadcast_lookup(df.checkpoint(), max_rows)
