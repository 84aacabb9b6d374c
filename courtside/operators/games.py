"""Game reports: one final report per game, the per-side game log and the
season choice that most analyses start from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions import (
    duration_seconds, game_date, result_code, season_start,
)

SIDES = ("home", "away")


# Mark on ``game_id`` of tables that hold one final row per game. It is kept
# with the column when the table is written and read back.
ONE_ROW_PER_GAME = {"one_row_per_game": True}


def mark_final(game: DataFrame) -> DataFrame:
    """Mark ``game`` as a table of final games: one row per game, with a typed
    ``season_start``. Analyses then do not search it for final reports."""
    return game.withMetadata("game_id", ONE_ROW_PER_GAME)


def is_loaded(game: DataFrame) -> bool:
    """Whether ``game`` is marked as a table of final games. Raw reports are
    not, whatever columns they have."""
    return game.schema["game_id"].metadata.items() >= ONE_ROW_PER_GAME.items()


def latest_reports(game: DataFrame) -> DataFrame:
    """Each game's report with the greatest ``file_row``.

    A later report of a game replaces every earlier one, even when it has
    fewer values. One shuffle on ``game_id``; Spark applies the top-1 limit
    inside each map task before the shuffle (window group limit), so repeated
    reports are thinned out early. Rows equal in ``file_row`` are copies. A
    loaded table is returned as it is.
    """
    if is_loaded(game):
        return game
    w = Window.partitionBy("game_id").orderBy(F.col("file_row").desc())
    return (game.withColumn("_report_rank", F.row_number().over(w))
            .where(F.col("_report_rank") == 1)
            .drop("_report_rank"))


def season_of(game: DataFrame) -> Column:
    """The season start year of each row of ``game``, from the stored column
    if there is one, so that filters on it choose partitions."""
    return F.col("season_start") if is_loaded(game) else season_start()


def _side_struct(side: str, other: str, available: set[str]) -> Column:
    """The side's fields built from the per-side columns present for both
    sides: ``team_id``, ``team_abbr``, ``team_name`` from their columns,
    ``pts_for, pts_against, diff`` from the scores and ``win`` from the
    results. A caller selects only the columns it needs, so nothing else is
    read from the scan or carried through a shuffle."""
    def has(prefix: str) -> bool:
        return f"{prefix}_{side}" in available and f"{prefix}_{other}" in available

    fields = [F.lit(side).alias("side")]
    for prefix, name in (("team_id", "team_id"), ("team_abbreviation", "team_abbr"),
                         ("team_name", "team_name")):
        if has(prefix):
            fields.append(F.col(f"{prefix}_{side}").alias(name))
    if has("pts"):
        pts_for = F.col(f"pts_{side}")
        pts_against = F.col(f"pts_{other}")
        fields += [pts_for.alias("pts_for"), pts_against.alias("pts_against"),
                   (pts_for - pts_against).alias("diff")]
    if has("wl"):
        fields.append(F.when(result_code(F.col(f"wl_{side}")) == "W", 1).otherwise(0)
                      .alias("win"))
    return F.struct(*fields)


def split_sides(games: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per game, one per side, in a single pass over ``games``.

    The side fields are those whose columns ``games`` has (see
    ``_side_struct``). ``keep`` lists game-level columns carried to both
    rows; they stay outside the generated structs so filters on them still
    reach the scan.
    """
    available = set(games.columns)
    sides = F.array(_side_struct("home", "away", available),
                    _side_struct("away", "home", available))
    return games.select("game_id", *keep, F.inline(sides))


def team_games(game: DataFrame) -> DataFrame:
    """The shared team game log: two rows per final game report.

    Columns ``game_id, side, season, season_start, game_date, team_id,
    team_abbr, team_name, pts_for, pts_against, diff, win``. ``win`` is 1 when
    the side's trimmed, upper-cased result is ``W`` and 0 otherwise (NULL
    included). No game is dropped.
    """
    games = latest_reports(game).select(
        "game_id", "season", season_of(game).alias("season_start"),
        game_date().alias("game_date"),
        *[f"{p}_{s}" for s in SIDES for p in
          ("team_id", "team_abbreviation", "team_name", "pts", "wl")])
    log = split_sides(games, keep=("season", "season_start", "game_date"))
    return log.select("game_id", "side", "season", "season_start", "game_date",
                      "team_id", "team_abbr", "team_name", "pts_for",
                      "pts_against", "diff", "win")


def dated_games(game: DataFrame, fields: tuple[str, ...] = ("team_id",)) -> DataFrame:
    """The games with a known season and date: ``game_id, season_start,
    game_date`` and the per-side columns that start with ``fields``."""
    return (latest_reports(game)
            .select("game_id", season_of(game).alias("season_start"), game_date().alias("game_date"),
                    *[f"{p}_{s}" for s in SIDES for p in fields])
            .where(F.col("season_start").isNotNull() & F.col("game_date").isNotNull()))


def team_schedule(game: DataFrame) -> DataFrame:
    """Each team's games with a known season and date: ``game_id,
    season_start, game_date, team_id``."""
    return split_sides(dated_games(game), keep=("season_start", "game_date")).drop("side").distinct()


def season_of_games(game: DataFrame) -> DataFrame:
    """One row per game: ``game_id, season_id, season, season_start``."""
    return latest_reports(game).select(
        "game_id", "season_id", "season", season_of(game).alias("season_start"))


def dates_of_games(game: DataFrame) -> DataFrame:
    """One row per game with its calendar date."""
    return latest_reports(game).select("game_id", game_date().alias("game_date"))


def target_season(game: DataFrame, preferred: int = 2021) -> DataFrame:
    """One row, ``target``: the preferred season start year if any game's
    final report has it, else the greatest non-NULL one; NULL when no game
    has a season.

    From raw reports, each game's latest season comes from a ``max_by`` hash
    aggregate over three narrow columns (partial aggregation thins repeated
    reports before the shuffle), then one global aggregate. A loaded table
    only needs its partition column.
    """
    per_game = game.select("season_start") if is_loaded(game) else (
        game.groupBy("game_id").agg(F.max_by(season_start(), "file_row").alias("season_start")))
    s = F.col("season_start")
    return per_game.agg(
        F.coalesce(F.max(F.when(s == preferred, s)), F.max(s)).alias("target"))


def in_season(games: DataFrame, game: DataFrame, preferred: int = 2021) -> DataFrame:
    """Keep the rows of ``games`` (one per game, with ``season_start``) whose
    season is the chosen one of the raw reports ``game`` (see
    ``target_season``).

    The target is a scalar subquery, so the filter runs inside each task, and
    on a loaded table it chooses the partitions to read.
    """
    return games.where(F.col("season_start") == target_season(game, preferred).scalar())


def select_season(game: DataFrame, preferred: int = 2021) -> DataFrame:
    """The ``game_id, season_start`` of every game of the chosen season."""
    games = season_of_games(game).select("game_id", "season_start")
    return in_season(games, game, preferred)


def season_team_games(game: DataFrame, preferred: int = 2021,
                      extra: tuple[str, ...] = (),
                      fields: tuple[str, ...] = ("team_name", "pts", "wl")) -> DataFrame:
    """The per-side game log of the chosen season.

    Columns ``game_id, team, side, pts_for, pts_against, diff, win`` plus any
    ``extra`` game-level columns (such as ``game_date``); ``team`` is the
    side's full team name. ``fields`` names the per-side column prefixes to
    read (add ``team_id`` or ``team_abbreviation`` for those fields).
    """
    cols = ["game_id", season_of(game).alias("season_start"),
            *[f"{p}_{s}" for s in SIDES for p in fields]]
    extras = {"game_date": game_date().alias("game_date")}
    cols += [extras.get(e, F.col(e)) for e in extra]
    games = in_season(latest_reports(game).select(*cols), game, preferred)
    log = split_sides(games, keep=extra)
    return log.withColumnRenamed("team_name", "team")


def team_directory(game: DataFrame) -> DataFrame:
    """Distinct ``team_abbr, team_name`` pairs of either side over all rows,
    both non-NULL, compared exactly."""
    pairs = F.array(
        F.struct(F.col("team_abbreviation_home").alias("team_abbr"),
                 F.col("team_name_home").alias("team_name")),
        F.struct(F.col("team_abbreviation_away").alias("team_abbr"),
                 F.col("team_name_away").alias("team_name")))
    return (game.select(F.inline(pairs))
            .where(F.col("team_abbr").isNotNull() & F.col("team_name").isNotNull())
            .distinct())


def clean_games(game: DataFrame) -> DataFrame:
    """One typed, final row per game, ready to store partitioned by season."""
    return mark_final(latest_reports(game).select(
        "game_id", "file_row",
        season_of(game).alias("season_start"),
        game_date().alias("game_date"),
        "team_id_home", "team_abbreviation_home", "team_name_home",
        "team_id_away", "team_abbreviation_away", "team_name_away",
        "pts_home", "pts_away",
        result_code("wl_home").alias("wl_home"),
        result_code("wl_away").alias("wl_away"),
        duration_seconds("game_time").alias("game_seconds"),
        F.col("game_status_text").alias("status")))


def reset_game_durations(game: DataFrame, reset: bool = False) -> DataFrame:
    """Final reports with the duration retyped to seconds, or, with ``reset``,
    every duration set to NULL."""
    seconds = (F.lit(None).cast("bigint") if reset
               else duration_seconds("game_time"))
    return latest_reports(game).select(
        "game_id", "game_time", seconds.alias("game_seconds"))
