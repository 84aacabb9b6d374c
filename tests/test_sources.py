"""Sources and sinks: typed CSV, the game-file cleaning job, the name export,
JDBC, the league load and the audits' quarantine."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from courtside.operators import quality
from courtside.plans import jobs
from courtside.sources import loading, text_exports
from courtside.sources.csv_files import read_table_csv, write_table_csv
from courtside.sources.schemas import league_schema
from courtside.sources.tables import LEAGUE_TABLES, read_league, read_table
from tests.compare import assert_same_rows


def _new_dir(prefix):
    return tempfile.mkdtemp(prefix=prefix)


def test_typed_csv_quoting_nulls_and_whole_decimals(spark):
    folder = _new_dir("csv-")
    with open(os.path.join(folder, "part.csv"), "w") as f:
        f.write('id,name,weight\n1,,200\n2,"",18729.0\n"3","say ""hi"", ok",\n')
    schema = T.StructType.fromDDL("id bigint, name string, weight int")
    rows = read_table_csv(spark, folder, schema).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, None, 200), (2, "", 18729), (3, 'say "hi", ok', None)]


def test_typed_csv_fails_on_bad_value(spark):
    folder = _new_dir("csv-")
    with open(os.path.join(folder, "part.csv"), "w") as f:
        f.write("id,name,weight\n1,a,200\n2,b,6-7\n")
    schema = T.StructType.fromDDL("id bigint, name string, weight int")
    with pytest.raises(Exception, match="weight"):
        read_table_csv(spark, folder, schema).collect()


def test_csv_round_trip_gives_the_table_back(spark, odd_dir):
    attrs = read_table(spark, odd_dir, "player_attributes")
    folder = os.path.join(_new_dir("csv-"), "attrs")
    write_table_csv(attrs, folder)
    back = read_table_csv(spark, folder, league_schema("player_attributes"))
    assert_same_rows(back.collect(), attrs.collect())


def test_clean_game_csv_keeps_last_line_and_converts_durations(spark):
    cols = [f.name for f in league_schema("game")]
    game = read_table(spark, os.environ["TEST_DATA_DIR"] + "/sf0.001", "game")
    # made-up reports: a game reported twice, a team name with a comma
    extra = (game.limit(1).withColumn("file_row", F.lit(10_000_000).cast("bigint"))
             .withColumn("game_time", F.lit("208:71"))
             .withColumn("team_name_home", F.lit("Harbor, North")))
    raw = game.unionByName(extra).select(*cols)
    src, out = os.path.join(_new_dir("g-"), "src"), os.path.join(_new_dir("g-"), "out")
    write_table_csv(raw, src)
    text_exports.clean_game_csv(spark, src, out)
    cleaned = text_exports.read_clean_game_csv(spark, out)
    assert cleaned.count() == game.select("game_id").distinct().count()
    first_id = extra.first()["game_id"]
    row = cleaned.where(F.col("game_id") == first_id).first()
    assert (row.file_row, row.game_time_seconds) == (10_000_000, 12551)
    names = read_table_csv(spark, out, T.StructType([T.StructField(c, T.StringType()) for c in cols]))
    assert names.where(F.col("game_id") == str(first_id)).first()["team_name_home"] == "Harbor, North"


def test_export_player_names(spark, sf_dir):
    out = os.path.join(_new_dir("names-"), "out")
    rows = jobs.export_player_names_csv(spark, sf_dir, out).collect()
    src = {r.id: r for r in read_table(spark, sf_dir, "player_attributes").collect()}
    assert len(rows) == len(src)
    for r in rows:
        s = src[r.id].display_last_comma_first
        if s is not None and ", " in s and "," not in s.split(", ", 1)[0]:
            last, first = s.split(", ", 1)
            assert r.display_last_comma_first == (f"{last} {first}" if first else s)
        else:
            assert r.display_last_comma_first == s


def test_load_league(spark, odd_dir):
    out = _new_dir("load-")
    counts = {r.table_name: r for r in
              loading.load_league(spark, read_league(spark, odd_dir, LEAGUE_TABLES), out).collect()}
    raw = read_league(spark, odd_dir, LEAGUE_TABLES)
    assert counts["game"].rows_written == raw["game"].select("game_id").distinct().count()
    for name in LEAGUE_TABLES:
        assert counts[name].rows_read == raw[name].count()
        if name != "game":
            assert counts[name].rows_written == raw[name].distinct().count()
    stored = spark.table("game")
    assert {"season_start", "game_date", "game_time"} <= set(stored.columns)
    assert dict(stored.dtypes)["game_date"] == "date"
    assert dict(stored.dtypes)["game_time"] == "bigint"
    plan = stored.where("season_start = 2019")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(season_start" in plan


def test_a_rerun_replaces_the_load_for_every_session(spark, odd_dir):
    out = _new_dir("load-")
    raw = read_league(spark, odd_dir, LEAGUE_TABLES)
    loading.load_league(spark, raw, out)
    fewer = {**raw, "game": raw["game"].where("game_id % 2 = 0").repartition(50)}
    loading.load_league(spark, fewer, out)
    other = spark.newSession()
    stored = loading.open_league(other, out, LEAGUE_TABLES)["game"]
    want = fewer["game"].select("game_id").distinct().count()
    assert stored.count() == other.table("game").count() == want
    # files per season are bounded, however many tasks write
    per_season = stored.select("season_start", F.input_file_name().alias("f")).distinct().groupBy("season_start").count()
    assert per_season.agg(F.max("count")).first()[0] <= 16


def test_text_survives_a_csv_round_trip(spark):
    texts = ["  80 in ", "", None, 'say "hi"', "a,b", "two\nlines", "\ttab", '""', " "]
    df = spark.createDataFrame(list(enumerate(texts)), "id long, name string")
    folder = os.path.join(_new_dir("csv-"), "t")
    write_table_csv(df, folder)
    back = read_table_csv(spark, folder, df.schema, multi_line=True)
    assert [r.name for r in back.orderBy("id").collect()] == texts


@pytest.mark.parametrize("split_bytes", ["20k", "128m"])
def test_line_order_of_raw_files_decides_the_final_report(spark, odd_dir, split_bytes):
    folder = _new_dir("league-")
    raw = read_league(spark, odd_dir, LEAGUE_TABLES)
    # one file in file order; the test data has no line breaks in it
    write_table_csv(raw["game"].orderBy("file_row").drop("file_row").coalesce(1), f"{folder}/game")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        tables = loading.read_league_files(spark, folder, ("game",), multi_line=False)
        assert (tables["game"].rdd.getNumPartitions() > 3) == (split_bytes == "20k")
        loading.load_league(spark, tables, f"{folder}/out")
        got = loading.open_league(spark, f"{folder}/out", ("game",))["game"].drop("file_row").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = loading.clean_game_table(raw["game"]).drop("file_row")
    assert_same_rows(got, want.select(*got[0].__fields__).collect())


def test_files_are_split_unless_a_field_has_line_breaks(spark, odd_dir):
    folder = _new_dir("league-")
    people = read_table(spark, odd_dir, "player")
    # made-up names with quotes and commas, then one with a line break
    quoted = people.withColumn("last_name", F.concat(F.lit('"a", '), "last_name"))
    broken = people.withColumn("last_name", F.when(F.col("id") % 50 == 0, "two\nlines").otherwise(F.col("last_name")))
    write_table_csv(quoted.coalesce(1), f"{folder}/split/player")
    write_table_csv(broken.coalesce(1), f"{folder}/whole/player")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    try:
        for kind, want in (("split", quoted), ("whole", broken)):
            found = loading.read_league_files(spark, f"{folder}/{kind}", ("player",))["player"]
            assert (found.rdd.getNumPartitions() > 1) == (kind == "split")
            assert_same_rows(found.collect(), want.collect())
            both_ways = loading.read_league_files(spark, f"{folder}/{kind}", ("player",), multi_line=True)["player"]
            assert_same_rows(both_ways.collect(), want.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_game_audit_quarantine_matches_counts(spark, odd_dir):
    counts, flagged = quality.validate_game_reports(read_table(spark, odd_dir, "game"))
    got = {(r.column_name, r.rule): r.violations for r in counts.collect()}
    assert len(got) == 8
    per_rule = {(r.column_name, r.rule): r["count"] for r in
                flagged.groupBy("column_name", "rule").count().collect()}
    for key, n in got.items():
        if key[1] != "repeated_key":
            assert per_rule.get(key, 0) == n


def test_player_audit_quarantine_matches_counts(spark, odd_dir):
    counts, flagged = quality.validate_player_attributes(read_table(spark, odd_dir, "player_attributes"))
    got = {(r.column_name, r.rule): r.violations for r in counts.collect()}
    assert len(got) == 5
    per_rule = {(r.column_name, r.rule): r["count"] for r in
                flagged.groupBy("column_name", "rule").count().collect()}
    assert all(per_rule.get(k, 0) == n for k, n in got.items())


def _reports(spark, rows):
    """Made-up reports (game_id, file_row, season_id)."""
    small = spark.createDataFrame(rows, "game_id long, file_row long, season_id long")
    return small.select(*[(F.col(f.name) if f.name in small.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                          for f in league_schema("game")])


def test_a_games_last_report_is_kept_across_seasons(spark):
    reports = _reports(spark, [(1, 1, 22019), (1, 5, 22020), (1, 3, 22019), (2, 2, 22019), (2, 4, 22019), (3, 6, None),
                               (4, 7, 22020), (4, 8, None), (5, 9, None), (5, 10, 22021)])
    kept = loading.clean_games_by_season(reports)
    assert sorted((r.game_id, r.file_row, r.season_start) for r in kept.collect()) == [
        (1, 5, 2020), (2, 4, 2019), (3, 6, None), (4, 8, None), (5, 10, 2021)]


def test_the_load_shuffles_whole_reports_once(spark, tmp_path, monkeypatch):
    plans = []
    write = loading._write_by_season
    monkeypatch.setattr(loading, "_write_by_season", lambda games, *args: (
        plans.append(games._jdf.queryExecution().executedPlan().toString()), write(games, *args)))
    loading.load_league(spark, {"game": _reports(spark, [(1, 1, 22019), (1, 2, 22019)])}, str(tmp_path))
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1]
