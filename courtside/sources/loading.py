"""The league load: clean and type the raw tables, keep one report per game,
store every table as Parquet and register it for SQL."""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.functions import duration_seconds, game_date, result_code, season_start
from courtside.operators.games import latest_reports, mark_final
from courtside.operators.lookups import computed_lookup
from courtside.sources.current import commit_folder, current_folder
from courtside.sources.csv_files import has_line_breaks, read_table_csv
from courtside.sources.schemas import league_schema


def _typed_reports(game: DataFrame) -> DataFrame:
    return game.withColumns({
        "season_start": season_start(),
        "game_date": game_date(),
        "game_time": duration_seconds("game_time"),
        "wl_home": result_code("wl_home"),
        "wl_away": result_code("wl_away"),
    })


def clean_game_table(game: DataFrame) -> DataFrame:
    """Every raw game column of each game's final report, with typed
    ``season_start`` (int), ``game_date`` (date), ``game_time`` (whole
    seconds) and trimmed, upper-cased results. Dirty values become NULL; no
    game is dropped."""
    return mark_final(_typed_reports(latest_reports(game)))


def _dealt_by_season(games: DataFrame, files_per_season: int) -> DataFrame:
    """A season's games in at most ``files_per_season`` tasks, by a hash
    ``_part`` of ``game_id``."""
    return (games.withColumn("_part", F.pmod(F.xxhash64("game_id"), F.lit(files_per_season)))
            .repartition("season_start", "_part"))


def clean_games_by_season(game: DataFrame, files_per_season: int = 16) -> DataFrame:
    """The rows of ``clean_game_table``, dealt to tasks as they are stored by
    season. All columns are thereby shuffled once, not first by game and then
    by season.

    That finds the last report of each game and season. The few games whose
    reports name several seasons are looked up to keep only the last of all.
    """
    season = season_start()
    moved = (game.select("game_id", "file_row", season.alias("season")).groupBy("game_id")
             .agg(F.max_by(F.struct("season"), "file_row")["season"].alias("_last_season"),
                  F.min(F.coalesce("season", F.lit(-1))).alias("least"), F.max(F.coalesce("season", F.lit(-1))).alias("most"))
             .where("least <> most").select(F.col("game_id").alias("_moved"), "_last_season"))
    last = Window.partitionBy("season_start", "_part", "game_id").orderBy(F.col("file_row").desc())
    reports = _typed_reports(game)
    found = (_dealt_by_season(reports, files_per_season).withColumn("_rank", F.row_number().over(last)).where("_rank = 1")
             .join(computed_lookup(moved), F.col("game_id") == F.col("_moved"), "left")
             .where(F.col("_moved").isNull() | F.col("season_start").eqNullSafe(F.col("_last_season"))))
    return mark_final(found.select(*reports.columns))


def _write_by_season(games: DataFrame, path: str, max_records_per_file: int = 5_000_000) -> None:
    (games.write.partitionBy("season_start").option("maxRecordsPerFile", max_records_per_file)
     .option("compression", "zstd").mode("errorifexists").parquet(path))


def store_by_season(games: DataFrame, path: str, files_per_season: int = 16,
                    max_records_per_file: int = 5_000_000) -> DataFrame:
    """Write games partitioned by ``season_start`` and read them back.

    A season's games are dealt to at most ``files_per_season`` tasks by a hash
    of ``game_id``, so the number of files does not grow with the number of
    tasks, and a season with most of the games is not written by one of them.
    """
    _write_by_season(_dealt_by_season(games, files_per_season).drop("_part"), path, max_records_per_file)
    return games.sparkSession.read.schema(games.schema).parquet(path).select(*games.columns)


def load_league(spark: SparkSession, raw: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write each raw table, cleaned, below a new folder of ``out_dir`` and
    make it the current load.

    ``game`` keeps one row per game and is partitioned by ``season_start``, so
    queries on a season read only its folder. Other tables keep their distinct
    rows. The load is committed when all tables are written: from then on
    ``open_league`` finds it, in any session, in place of the earlier one.
    Readers never see a half-written load.

    Returns one row per table: ``table_name, rows_read, rows_written``.
    """
    load_dir = f"{out_dir.rstrip('/')}/load-{uuid.uuid4().hex[:12]}"
    for name, df in raw.items():
        if name == "game":
            _write_by_season(clean_games_by_season(df), f"{load_dir}/{name}")
        else:
            df.dropDuplicates().write.option("compression", "zstd").mode("errorifexists").parquet(f"{load_dir}/{name}")
    commit_folder(spark, out_dir, time.time_ns(), load_dir)
    stored = open_league(spark, out_dir, tuple(raw))
    counts = []
    for name, df in raw.items():
        read = df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_read"))
        written = stored[name].agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows_written"))
        counts.append(read.join(written, "table_name"))
    return reduce(DataFrame.unionByName, counts)


def read_league_files(spark: SparkSession, folder: str, names: tuple[str, ...],
                      multi_line: bool | None = None) -> dict[str, DataFrame]:
    """The raw league tables from CSV files, one file or folder per table
    below ``folder``.

    Game files have no column for the order of their lines, which decides what
    report of a game is final; it is taken from the files and returned as
    ``file_row``. Text may hold line breaks (``multi_line``), and a table's
    files are then read by a task each; without any, large files are read in
    several splits. By default the files are searched for them first. A value
    that does not fit its type fails the load.
    """
    tables = {}
    for name in names:
        schema = league_schema(name)
        if name == "game":
            schema = T.StructType([f for f in schema if f.name != "file_row"])
        path = f"{folder.rstrip('/')}/{name}"
        broken = has_line_breaks(spark, path) if multi_line is None else multi_line
        tables[name] = read_table_csv(spark, path, schema, broken,
                                      line_order="file_row" if name == "game" else None)
    return tables


def open_league(spark: SparkSession, out_dir: str, names: tuple[str, ...]) -> dict[str, DataFrame]:
    """The tables of the current load below ``out_dir``, also registered as
    temporary views under their own names."""
    load_dir = current_folder(spark, out_dir)
    if load_dir is None:
        raise ValueError(f"no league has been loaded below {out_dir}")
    tables = {name: spark.read.parquet(f"{load_dir}/{name}") for name in names}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return tables
