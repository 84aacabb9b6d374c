"""Game reports as they arrive: current games, standings, scores per day and
officials' away losses.

Reports of one game can arrive in any order, in any batch, and repeatedly; the
report with the greatest ``file_row`` always wins. Each job writes what it
learns to a plain Parquet table through Spark's file sink, whose log makes a
restarted or repeated batch count once, and the answer is an aggregate of that
table.

Counts follow corrections: the latest report of each game is kept as state, and
when it changes, what the game counted before is stored with a negative number
next to what it counts now. Games are kept in groups by a hash of ``game_id``; a
batch costs as much as the groups that it touches.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from courtside.functions import game_date, result_code
from courtside.sources.schemas import league_schema

# Streams keep their state in at most this many partitions. Every batch opens and
# stores each of them, however little arrives, and writes a file for each.
STATE_PARTITIONS = 32

REPORT_COLS = ("game_id", "file_row", "pts_home", "pts_away", "wl_home", "wl_away",
               "game_status_text")


def read_game_stream(spark: SparkSession, source_path: str,
                     max_files_per_trigger: int = 1) -> DataFrame:
    """Game reports arriving as Parquet files in ``source_path``."""
    return (spark.readStream.schema(league_schema("game"))
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_path))


def _append(stream: DataFrame, path: str, checkpoint_path: str, trigger: dict | None) -> DataFrame:
    """Append ``stream`` to the Parquet table at ``path``, each batch exactly
    once, and return the table. The default trigger takes what has arrived and
    ends."""
    writer = (stream.writeStream.format("parquet").outputMode("append").option("path", path)
              .option("checkpointLocation", checkpoint_path).trigger(**(trigger or {"availableNow": True})))
    conf, setting = stream.sparkSession.conf, "spark.sql.shuffle.partitions"
    partitions = conf.get(setting)
    # a query takes the settings that hold when it starts
    conf.set(setting, min(int(partitions), STATE_PARTITIONS))
    try:
        query = writer.start()
    finally:
        conf.set(setting, partitions)
    query.awaitTermination()
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def merge_game_reports(spark: SparkSession, source_path: str, target_path: str,
                       checkpoint_path: str, max_files_per_trigger: int = 1,
                       trigger: dict | None = None) -> DataFrame:
    """Add arriving reports to the table at ``target_path`` and return the
    current games, one row per game.

    A batch only appends its own reports; which of a game's reports is current
    is decided when the table is read.
    """
    reports = read_game_stream(spark, source_path, max_files_per_trigger).select(*REPORT_COLS)
    return current_games(_append(reports, target_path, checkpoint_path, trigger))


def current_games(reports: DataFrame) -> DataFrame:
    """Each game's report with the greatest ``file_row``. Reports are thinned
    out before they are shuffled, and repeated ones change nothing."""
    return (reports.groupBy("game_id").agg(F.max_by(F.struct(*REPORT_COLS[1:]), "file_row").alias("r"))
            .select("game_id", "r.*"))


# --- counts that follow the latest state of each game ---------------------------

# Games are followed in this many groups. One call per group and batch handles
# all its games at once, where a call per game would take most of the time.
GAME_GROUPS = 256


def _changes(events: DataFrame, keys: list[str], counted: Callable[[pd.DataFrame], pd.DataFrame],
             columns: str) -> DataFrame:
    """What arriving events change: rows of ``columns`` with their number
    ``n``, negative where games no longer count them.

    Of the events with equal ``keys``, among them ``game_id``, the one with the
    greatest ``file_row`` is kept, and ``counted`` gives the rows that the kept
    events count. Events with an event time and a watermark are counted as
    ``late`` if they are older than it; they are processed like all others.
    """
    names = [c.split()[0] for c in columns.split(", ")]
    timed = "event_time" in events.columns

    def follow(key: tuple, batches: Iterator[pd.DataFrame], kept: GroupState) -> Iterator[pd.DataFrame]:
        arrived, late = pd.concat(batches, ignore_index=True).drop(columns="game_group"), 0
        if timed:
            late = int((arrived.pop("event_time") < pd.Timestamp(kept.getCurrentWatermarkMs(), unit="ms")).sum())
        before = pd.read_parquet(io.BytesIO(kept.get[0])) if kept.exists else arrived.head(0)
        # of equal file rows the one that came first stays
        after = (pd.concat([before, arrived] if len(before) else [arrived], ignore_index=True)
                 .sort_values("file_row", ascending=False, kind="stable").drop_duplicates(keys))
        kept.update((after.to_parquet(index=False, compression="zstd"),))
        rows = pd.concat([counted(after).assign(n=1), counted(before).assign(n=-1)] if len(before)
                         else [counted(after).assign(n=1)])
        change = rows.groupby(names, dropna=False, as_index=False)["n"].sum()
        yield change[change["n"] != 0].assign(late=0)
        if late:
            yield pd.DataFrame([(*[None] * len(names), 0, late)], columns=[*names, "n", "late"])

    group = F.pmod(F.xxhash64("game_id"), F.lit(GAME_GROUPS)).alias("game_group")
    changes = events.select("*", group).groupBy("game_group").applyInPandasWithState(
        follow, f"{columns}, n long, late long", "events binary", "append", GroupStateTimeout.NoTimeout)
    # a restarted stream keeps the state partitions of its checkpoint, which can be many more
    return changes.coalesce(STATE_PARTITIONS)


def live_standings_stream(spark: SparkSession, source_path: str, standings_path: str,
                          checkpoint_path: str, max_files_per_trigger: int = 1,
                          trigger: dict | None = None) -> DataFrame:
    """Keep ``team_id, games, wins, losses`` current while reports arrive.

    Only games with both scores count; a side wins when its score is greater.
    When a newer report replaces a game's latest one, the old result is
    withdrawn and the new one added.
    """
    reports = read_game_stream(spark, source_path, max_files_per_trigger).select(
        "game_id", "file_row", "team_id_home", "team_id_away", "pts_home", "pts_away")

    def results(latest: pd.DataFrame) -> pd.DataFrame:
        played = latest.dropna(subset=["pts_home", "pts_away"])
        margin = played["pts_home"] - played["pts_away"]
        return pd.concat([pd.DataFrame({"team_id": played["team_id_home"], "won": margin > 0}),
                          pd.DataFrame({"team_id": played["team_id_away"], "won": margin < 0})])

    changes = _changes(reports, ["game_id"], results, "team_id long, won boolean")
    table = _append(changes, standings_path, checkpoint_path, trigger)
    return (table.groupBy("team_id")
            .agg(F.sum("n").alias("games"), F.coalesce(F.sum(F.when(F.col("won"), F.col("n"))), F.lit(0)).alias("wins"))
            .where("games > 0").withColumn("losses", F.col("games") - F.col("wins")))


def daily_scores_stream(spark: SparkSession, source_path: str, scores_path: str, checkpoint_path: str,
                        max_files_per_trigger: int = 1, trigger: dict | None = None,
                        late_after: str = "2 days") -> tuple[DataFrame, DataFrame]:
    """Keep a scoreboard per day current while reports arrive.

    Returns ``game_date, games, home_wins, points, top_score`` for every day
    with games that have both scores, a NULL day for those without a date, and
    one row with ``late_reports``: how many reports arrived when games more
    than ``late_after`` newer had been seen in an earlier batch. They count for
    their day all the same. A report that changes a game's score or date
    corrects all days concerned.
    """
    reports = read_game_stream(spark, source_path, max_files_per_trigger).select(
        "game_id", "file_row", game_date().alias("game_date"), "pts_home", "pts_away")
    timed = reports.withColumn("event_time", F.col("game_date").cast("timestamp")).withWatermark("event_time", late_after)

    def scores(latest: pd.DataFrame) -> pd.DataFrame:
        played = latest.dropna(subset=["pts_home", "pts_away"])
        home, away = played["pts_home"], played["pts_away"]
        return pd.DataFrame({"game_date": played["game_date"], "home_won": home > away, "points": home + away,
                             "top_score": home.where(home > away, away)})

    changes = _changes(timed, ["game_id"], scores, "game_date date, home_won boolean, points long, top_score int")
    table = _append(changes, scores_path, checkpoint_path, trigger)
    n = F.col("n")
    # games with equal scores are counted together first: a top score stands as long as one game has it
    days = (table.where("n <> 0").groupBy("game_date", "home_won", "points", "top_score").agg(F.sum("n").alias("n"))
            .where("n > 0").groupBy("game_date")
            .agg(F.sum("n").alias("games"), F.coalesce(F.sum(F.when(F.col("home_won"), n)), F.lit(0)).alias("home_wins"),
                 F.sum(F.col("points") * n).alias("points"), F.max("top_score").alias("top_score")))
    return days, table.agg(F.coalesce(F.sum("late"), F.lit(0)).alias("late_reports"))


def officials_stream_away_losses(spark: SparkSession, game_source: str, officials_source: str,
                                 out_path: str, checkpoint_path: str,
                                 max_files_per_trigger: int = 1,
                                 trigger: dict | None = None) -> DataFrame:
    """Keep each official's count of distinct away-loss games current while
    reports and assignments stream in.

    Both streams are merged into one stream of events. Of each game the latest
    away result and every official are kept, so repeated assignments count once
    and a later report that turns a loss into a win withdraws it.
    """
    reports = read_game_stream(spark, game_source, max_files_per_trigger).select(
        "game_id", "file_row", F.lit(True).alias("is_report"), F.lit(0).cast("long").alias("official_id"),
        F.coalesce(result_code("wl_away") == "L", F.lit(False)).alias("loss"))
    assignments = (spark.readStream.schema(league_schema("game_officials"))
                   .option("maxFilesPerTrigger", max_files_per_trigger).parquet(officials_source)
                   .select("game_id", F.lit(0).cast("long").alias("file_row"), F.lit(False).alias("is_report"),
                           "official_id", F.lit(False).alias("loss")))

    def losses(kept: pd.DataFrame) -> pd.DataFrame:
        crews = kept.loc[~kept["is_report"], ["game_id", "official_id"]]
        return crews[crews["game_id"].isin(kept.loc[kept["loss"], "game_id"])][["official_id"]]

    changes = _changes(reports.unionByName(assignments), ["game_id", "is_report", "official_id"], losses,
                       "official_id long")
    table = _append(changes, out_path, checkpoint_path, trigger)
    return table.groupBy("official_id").agg(F.sum("n").alias("away_losses")).where("away_losses > 0")
