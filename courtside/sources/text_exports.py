"""Text-file jobs: the game-file cleaning job and the player-name export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions import duration_seconds, strip_name_comma
from courtside.sources.csv_files import read_table_csv, write_table_csv
from courtside.sources.schemas import league_schema


def clean_game_csv(spark: SparkSession, source_path: str, out_path: str,
                   multi_line: bool = False) -> None:
    """Raw game CSV to cleaned CSV: one line per game, the game's last line
    (greatest ``file_row``), with ``game_time`` rewritten as whole seconds
    (empty when it is not ``digits:digits``). Every other field is kept as
    text exactly as read; fields with commas stay quoted. ``multi_line`` allows
    line breaks inside fields (see ``read_table_csv``).
    """
    names = [f.name for f in league_schema("game")]
    text = T.StructType([T.StructField(n, T.StringType()) for n in names])
    raw = read_table_csv(spark, source_path, text, multi_line)
    order = F.col("file_row").cast("bigint")
    last = (raw.withColumn("_order", order)
            .groupBy("game_id").agg(F.max_by(F.struct(*names), "_order").alias("r"))
            .select("r.*"))
    cleaned = last.withColumn("game_time", duration_seconds("game_time").cast("string"))
    write_table_csv(cleaned.select(*names), out_path)


def read_clean_game_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read the cleaning job's output: ``game_id, file_row, game_time_seconds``."""
    names = [f.name for f in league_schema("game")]
    schema = T.StructType([T.StructField(n, T.LongType() if n in ("game_id", "file_row", "game_time")
                                         else T.StringType()) for n in names])
    return read_table_csv(spark, path, schema, multi_line).select(
        "game_id", "file_row", F.col("game_time").alias("game_time_seconds"))


def export_player_names(attrs: DataFrame, out_path: str) -> None:
    """Write player snapshots as header CSV with the comma of
    ``Last, First`` names removed (``Last First``)."""
    fixed = attrs.withColumn("display_last_comma_first",
                             strip_name_comma("display_last_comma_first"))
    write_table_csv(fixed, out_path)


def read_player_names(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read an export back: ``id, display_first_last, display_last_comma_first``."""
    return read_table_csv(spark, path, league_schema("player_attributes"), multi_line).select(
        "id", "display_first_last", "display_last_comma_first")
