"""Columnar league tables, one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The nine league tables, in load order.
LEAGUE_TABLES = (
    "game", "game_officials", "game_inactive_players", "player",
    "player_attributes", "player_salary", "draft", "team_attributes",
    "team_history",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder. Filters and column selections applied
    later reach the Parquet scan, so only the needed columns are read."""
    return spark.read.parquet(table_path(data_dir, name))


def read_league(spark: SparkSession, data_dir: str,
                names: tuple[str, ...] = LEAGUE_TABLES) -> dict[str, DataFrame]:
    """Lazy DataFrames for the named tables of a data folder."""
    return {name: read_table(spark, data_dir, name) for name in names}
