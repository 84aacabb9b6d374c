"""Streaming jobs on hand-made reports arriving in several files and runs:
late and replayed reports, a live report replaced by the final one, and a
restart between arrivals."""

import tempfile

from pyspark.sql import functions as F

from courtside.sources.schemas import league_schema
from courtside.streaming import reports

# Made-up reports: (game_id, file_row, home id, away id, pts_home, pts_away, wl_home, wl_away, status)
FIRST = [
    (1, 5, 100, 200, 50, 40, None, None, "Q3 7:45"),   # live report, replaced later
    (2, 7, 300, 400, 100, 90, "W", "l", "Final"),      # lower-case result
    (4, 2, 100, 300, 90, 99, "L", "L", "Final"),       # away 'L', corrected later
]
SECOND = [
    (1, 9, 100, 200, 101, 99, "W", "L", "Final"),
    (2, 3, 300, 400, 20, 30, None, None, "Q2 3:10"),   # late, older than the stored one
    (2, 7, 300, 400, 100, 90, "W", "l", "Final"),      # replayed
    (4, 8, 100, 300, 90, 99, "L", "W", "Final"),
    (3, 11, 200, 400, 88, None, None, None, "Final"),  # away score missing
]


def _games(spark, rows):
    small = spark.createDataFrame(rows, "game_id bigint, file_row bigint, team_id_home bigint, "
                                        "team_id_away bigint, pts_home int, pts_away int, "
                                        "wl_home string, wl_away string, game_status_text string")
    schema = league_schema("game")
    return small.select(*[(F.col(f.name) if f.name in small.columns else F.lit(None))
                          .cast(f.dataType).alias(f.name) for f in schema])


def _arrive(spark, rows, folder, files):
    _games(spark, rows).repartition(files).write.mode("append").parquet(folder)


def test_merge_game_reports(spark):
    root = tempfile.mkdtemp(prefix="merge-")
    args = (f"{root}/src", f"{root}/target", f"{root}/ckpt")
    _arrive(spark, FIRST, args[0], 2)
    first = {r.game_id: r.file_row for r in reports.merge_game_reports(spark, *args).collect()}
    assert first == {1: 5, 2: 7, 4: 2}
    _arrive(spark, SECOND, args[0], 3)
    out = {r.game_id: r for r in reports.merge_game_reports(spark, *args).collect()}
    assert {g: r.file_row for g, r in out.items()} == {1: 9, 2: 7, 3: 11, 4: 8}
    assert out[2].wl_away == "l" and out[3].pts_away is None
    # a run without new files changes nothing, and no report is stored twice
    again = reports.merge_game_reports(spark, *args).collect()
    assert sorted(tuple(r) for r in again) == sorted(tuple(r) for r in out.values())
    assert spark.read.parquet(args[1]).count() == len(FIRST) + len(SECOND)


def test_current_games_keep_the_newest_report(spark):
    schema = ("game_id bigint, file_row bigint, pts_home int, pts_away int, wl_home string, wl_away string, "
              "game_status_text string")
    # a stale report of game 1, a newer one of game 2, a repeated one, and a new game 5
    stored = spark.createDataFrame([(1, 9, 1, 2, "W", "L", "Final"), (2, 4, 3, 4, "L", "W", "Final"),
                                    (1, 3, 0, 0, None, None, "Q1"), (2, 6, 5, 4, "W", "L", "Final"),
                                    (1, 9, 1, 2, "W", "L", "Final"), (5, 1, None, None, None, None, "Q1")], schema)
    assert {r.game_id: r.file_row for r in reports.current_games(stored).collect()} == {1: 9, 2: 6, 5: 1}


def test_live_standings(spark):
    root = tempfile.mkdtemp(prefix="standings-")
    args = (f"{root}/src", f"{root}/standings", f"{root}/ckpt")
    _arrive(spark, FIRST, args[0], 2)
    first = {r.team_id: (r.games, r.wins, r.losses) for r in
             reports.live_standings_stream(spark, *args).collect()}
    assert first[100] == (2, 1, 1)  # live 50-40 win and game 4 loss
    _arrive(spark, SECOND, args[0], 3)
    got = {r.team_id: (r.games, r.wins, r.losses) for r in
           reports.live_standings_stream(spark, *args).collect()}
    assert got == {100: (2, 1, 1), 200: (1, 0, 1), 300: (2, 2, 0), 400: (1, 0, 1)}


def test_officials_away_losses(spark):
    root = tempfile.mkdtemp(prefix="officials-")
    games, officials = f"{root}/games", f"{root}/officials"
    args = (games, officials, f"{root}/out", f"{root}/ckpt")
    schema = "official_id bigint, first_name string, last_name string, jersey_num int, game_id bigint"
    # made-up assignments; official 11 is listed twice for game 2
    spark.createDataFrame([(10, "A", "B", 1, 1), (10, "A", "B", 1, 2), (11, "C", "D", 2, 2),
                           (11, "C", "D", 2, 2), (13, "E", "F", 3, 4)], schema) \
        .write.parquet(officials)
    _arrive(spark, FIRST, games, 1)
    reports.officials_stream_away_losses(spark, *args)
    spark.createDataFrame([(12, "G", "H", 4, 1)], schema).write.mode("append").parquet(officials)
    _arrive(spark, SECOND, games, 2)
    got = {r.official_id: r.away_losses for r in reports.officials_stream_away_losses(spark, *args).collect()}
    assert got == {10: 2, 11: 1, 12: 1}


def _dated(spark, rows, folder):
    """Made-up reports (game_id, file_row, day or None, pts_home, pts_away) in
    one file."""
    schema = league_schema("game")
    full = [{"game_id": g, "file_row": n, "game_date": day and f"2022-01-{day:02}", "pts_home": h, "pts_away": a}
            for g, n, day, h, a in rows]
    spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in full], schema).coalesce(1).write.mode(
        "append").parquet(folder)


def test_daily_scores_count_late_reports(spark):
    root = tempfile.mkdtemp(prefix="daily-")
    args = (f"{root}/src", f"{root}/scores", f"{root}/ckpt")
    _dated(spark, [(1, 1, 3, 90, 80), (2, 2, 3, 70, 99), (3, 3, 20, 50, None), (4, 4, None, 60, 61)], args[0])
    days, late = reports.daily_scores_stream(spark, *args)
    found = {r.game_date and r.game_date.day: tuple(r[1:]) for r in days.collect()}
    assert found == {3: (2, 1, 339, 99), None: (1, 0, 121, 61)} and late.first().late_reports == 0
    # game 2 moves to another day and loses its top score; games 3 and 5 arrive, the latter long after its day
    _dated(spark, [(2, 9, 21, 70, 71), (3, 8, 20, 50, 40), (5, 7, 3, 10, 9), (1, 1, 3, 90, 80)], args[0])
    days, late = reports.daily_scores_stream(spark, *args)
    found = {r.game_date and r.game_date.day: tuple(r[1:]) for r in days.collect()}
    assert found == {3: (2, 2, 189, 90), 20: (1, 1, 90, 50), 21: (1, 0, 141, 71), None: (1, 0, 121, 61)}
    assert late.first().late_reports == 2
    # the only game of a day moves away: the day has no row
    _dated(spark, [(3, 12, 21, 50, 40)], args[0])
    days, _ = reports.daily_scores_stream(spark, *args)
    assert {r.game_date and r.game_date.day for r in days.collect()} == {3, 21, None}


def _many_games(spark, root):
    """A thousand made-up games, and how many states a job keeps for them."""
    _games(spark, [(i, i, 100, 200, 90, 80, "W", "L", "Final") for i in range(1000)]).coalesce(1).write.parquet(f"{root}/src")
    return lambda: spark.read.format("statestore").load(f"{root}/ckpt").count()


def test_daily_scores_follow_games_in_groups(spark):
    root = tempfile.mkdtemp(prefix="daily-many-")
    states = _many_games(spark, root)
    days, _ = reports.daily_scores_stream(spark, f"{root}/src", f"{root}/scores", f"{root}/ckpt")
    assert [tuple(r) for r in days.collect()] == [(None, 1000, 1000, 170_000, 90)]
    assert states() <= reports.GAME_GROUPS


def test_standings_follow_games_in_groups(spark):
    root = tempfile.mkdtemp(prefix="standings-many-")
    states = _many_games(spark, root)
    table = reports.live_standings_stream(spark, f"{root}/src", f"{root}/standings", f"{root}/ckpt")
    assert sorted(tuple(r) for r in table.collect()) == [(100, 1000, 1000, 0), (200, 1000, 0, 1000)]
    assert states() <= reports.GAME_GROUPS


def test_away_losses_follow_games_in_groups(spark):
    root = tempfile.mkdtemp(prefix="officials-many-")
    states = _many_games(spark, root)
    spark.range(1000).selectExpr("7L AS official_id", "'A' AS first_name", "'B' AS last_name", "1 AS jersey_num",
                                 "id AS game_id").write.parquet(f"{root}/officials")
    table = reports.officials_stream_away_losses(spark, f"{root}/src", f"{root}/officials", f"{root}/out", f"{root}/ckpt")
    assert [tuple(r) for r in table.collect()] == [(7, 1000)]
    assert states() <= reports.GAME_GROUPS


def test_streams_keep_state_in_few_partitions(spark):
    root = tempfile.mkdtemp(prefix="standings-partitions-")
    _many_games(spark, root)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        table = reports.live_standings_stream(spark, f"{root}/src", f"{root}/standings", f"{root}/ckpt")
        assert spark.conf.get("spark.sql.shuffle.partitions") == "100"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(tuple(r) for r in table.collect()) == [(100, 1000, 1000, 0), (200, 1000, 0, 1000)]
    stores = spark.read.format("state-metadata").load(f"{root}/ckpt").collect()
    assert [s.numPartitions for s in stores] == [reports.STATE_PARTITIONS]


def test_streams_with_many_state_partitions_write_few_files(spark, monkeypatch):
    root = tempfile.mkdtemp(prefix="standings-files-")
    args = (f"{root}/src", f"{root}/standings", f"{root}/ckpt")
    _many_games(spark, root)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        with monkeypatch.context() as patch:
            patch.setattr(reports, "STATE_PARTITIONS", 60)
            reports.live_standings_stream(spark, *args)
        files = set(spark.read.parquet(args[1]).inputFiles())
        # the same games again, each with the other result
        _games(spark, [(i, i + 1000, 100, 200, 80, 90, "L", "W", "Final") for i in range(1000)]).coalesce(1).write.mode(
            "append").parquet(args[0])
        table = reports.live_standings_stream(spark, *args)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(tuple(r) for r in table.collect()) == [(100, 1000, 0, 1000), (200, 1000, 1000, 0)]
    assert [s.numPartitions for s in spark.read.format("state-metadata").load(args[2]).collect()] == [60]
    assert len(set(spark.read.parquet(args[1]).inputFiles()) - files) <= reports.STATE_PARTITIONS
