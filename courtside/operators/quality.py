"""Data-quality audits: row counts, repeated keys, spot checks and rule
violations, with the offending rows set aside."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions import DURATION_PATTERN, PLAIN_DECIMAL_PATTERN, duration_seconds
from courtside.operators.games import latest_reports


def post_load_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name, rows`` (repeated rows included)."""
    counts = [df.agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table_name"), "rows")
              for name, df in tables.items()]
    return reduce(DataFrame.unionByName, counts)


def duplicate_game_ids(game: DataFrame) -> DataFrame:
    """Game ids found on two or more raw reports, with the number of reports."""
    return (game.groupBy("game_id").agg(F.count(F.lit(1)).alias("reports"))
            .where(F.col("reports") > 1))


def duration_spot_check(game: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` final reports with the smallest game ids whose duration
    converts, to eyeball the text-to-seconds conversion."""
    return (latest_reports(game)
            .select("game_id", "game_time", duration_seconds("game_time").alias("game_seconds"))
            .where(F.col("game_seconds").isNotNull())
            .orderBy("game_id").limit(n))


def hosting_teams_known(game: DataFrame, team_attributes: DataFrame) -> DataFrame:
    """Every franchise id that hosted a game, and whether the franchise table
    has it."""
    known = (team_attributes.select(F.col("id").alias("team_id"))
             .distinct().withColumn("_known", F.lit(True)))
    hosts = game.select(F.col("team_id_home").alias("team_id")).distinct()
    return (hosts.join(known, "team_id", "left")
            .select("team_id", F.coalesce("_known", F.lit(False)).alias("known")))


def _rule_audit(df: DataFrame, rules: list[tuple[str, str, Column]]):
    """Counts per rule (one pass, one aggregate) and the rows breaking any
    rule, one row per row and broken rule."""
    counts = df.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(f"{c}|{r}")
                      for c, r, cond in rules])
    stack = ", ".join(f"'{c}', '{r}', `{c}|{r}`" for c, r, _ in rules)
    counts = counts.selectExpr(
        f"stack({len(rules)}, {stack}) as (column_name, rule, violations)")
    broken = F.filter(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)),
               F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule")))
        for c, r, cond in rules]), lambda x: x.isNotNull())
    flagged = (df.withColumn("_broken", broken).where(F.size("_broken") > 0)
               .select("*", F.explode("_broken").alias("_rule"))
               .select(*df.columns, "_rule.column_name", "_rule.rule"))
    return counts, flagged


def _present(c: str) -> Column:
    return F.col(c).isNotNull() & (F.trim(F.col(c)) != "")


def game_report_rules() -> list[tuple[str, str, Column]]:
    """The value rules a typed load of raw game reports enforces."""
    date_ok = F.try_to_date(F.regexp_extract("game_date", r"^([0-9]{4}-[0-9]{2}-[0-9]{2})", 1),
                            "yyyy-MM-dd").isNotNull()
    final = F.col("game_status_text").startswith("Final")

    def bad_result(c: str) -> Column:
        code = F.upper(F.trim(F.col(c)))
        return F.col(c).isNotNull() & ~code.isin("W", "L")

    return [
        ("game_date", "bad_date", _present("game_date") & ~date_ok),
        ("game_time", "bad_duration", F.col("game_time").isNotNull()
         & (F.col("game_time") != "") & ~F.col("game_time").rlike(DURATION_PATTERN)),
        ("season", "no_season", F.col("season_id").isNull()
         & ~F.coalesce(F.col("season").rlike("[0-9]{4}"), F.lit(False))),
        ("wl_home", "bad_result", bad_result("wl_home")),
        ("wl_away", "bad_result", bad_result("wl_away")),
        ("pts_home", "missing_final_score", final & F.col("pts_home").isNull()),
        ("pts_away", "missing_final_score", final & F.col("pts_away").isNull()),
    ]


def validate_game_reports(game: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Audit raw game reports.

    Returns ``(violations, quarantine)``: violations has one row per
    ``(column_name, rule)``, always all eight, with the number of offending
    rows; quarantine holds every raw row breaking a value rule, once per
    broken rule. ``repeated_key`` counts rows whose ``game_id`` is on more
    than one row; such rows are normal (live reports) and are not set aside.
    """
    counts, flagged = _rule_audit(game, game_report_rules())
    repeated = (duplicate_game_ids(game)
                .agg(F.coalesce(F.sum("reports"), F.lit(0)).cast("bigint").alias("violations"))
                .select(F.lit("game_id").alias("column_name"),
                        F.lit("repeated_key").alias("rule"), "violations"))
    return counts.unionByName(repeated), flagged


def player_attribute_rules() -> list[tuple[str, str, Column]]:
    """The value rules a typed load of player snapshots enforces."""
    kept = F.regexp_replace(F.col("height"), r"[^0-9.\-]", "")
    year_ok = (F.col("draft_year").rlike("^[0-9]{4}$")
               | (F.col("draft_year") == "Undrafted"))
    return [
        ("height", "not_numeric", F.col("height").isNotNull()
         & ~F.coalesce(kept.rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))),
        ("height", "missing", F.col("height").isNull()),
        ("draft_year", "bad_year", ~F.coalesce(year_ok, F.lit(False))),
        ("draft_number", "undrafted_with_pick", (F.col("draft_year") == "Undrafted")
         & F.col("draft_number").isNotNull()),
        ("pie", "missing", F.col("pie").isNull()),
    ]


def validate_player_attributes(attrs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Audit player snapshots: ``(violations, quarantine)`` as in
    ``validate_game_reports``, with five rules."""
    return _rule_audit(attrs, player_attribute_rules())


# Every id by which one league table refers to another: table, column, and
# the table and column that must hold the value.
LEAGUE_REFERENCES = (
    ("game", "team_id_home", "team_attributes", "id"),
    ("game", "team_id_away", "team_attributes", "id"),
    ("game_inactive_players", "team_id", "team_attributes", "id"),
    ("player_attributes", "team_id", "team_attributes", "id"),
    ("draft", "id_team", "team_attributes", "id"),
    ("team_history", "id", "team_attributes", "id"),
    ("game_officials", "game_id", "game", "game_id"),
    ("game_inactive_players", "game_id", "game", "game_id"),
    ("game_inactive_players", "player_id", "player", "id"),
    ("player_attributes", "id", "player", "id"),
    ("draft", "id_player", "player", "id"),
)


def check_references(tables: dict[str, DataFrame],
                     references=LEAGUE_REFERENCES) -> tuple[DataFrame, dict[tuple[str, str], DataFrame]]:
    """Count, per reference, the rows whose id leads nowhere, and the rows
    themselves.

    Returns ``table_name, column_name, parent_table, rows_checked,
    orphan_rows, orphan_ids`` for every reference, and by table and column the
    orphan rows with the reference they break. NULL refers to nothing and is
    never an orphan. Rows are counted per id before ids meet their parents,
    so an id with very many rows costs no more than another.
    """
    counts, orphans = [], {}
    for table, column, parent, parent_column in references:
        known = tables[parent].select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull()).distinct()
        ids = tables[table].where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
        lost = F.col("_known").isNull()
        counts.append(ids.join(known.withColumn("_known", F.lit(True)), column, "left").agg(
            F.coalesce(F.sum("_n"), F.lit(0)).alias("rows_checked"),
            F.coalesce(F.sum(F.when(lost, F.col("_n"))), F.lit(0)).alias("orphan_rows"),
            F.count_if(lost).alias("orphan_ids")).select(
                F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                F.lit(parent).alias("parent_table"), "rows_checked", "orphan_rows", "orphan_ids"))
        orphans[table, column] = (tables[table].where(F.col(column).isNotNull()).join(known, column, "left_anti")
                                  .withColumn("broken_reference", F.lit(f"{column} -> {parent}.{parent_column}")))
    return reduce(DataFrame.unionByName, counts), orphans


def box_score_rules(side: str, other: str) -> list[tuple[str, tuple[str, ...], Column]]:
    """What one side's numbers must satisfy: the rule, the columns that it
    reads, and whether they hold."""
    own = {c: f"{c}_{side}" for c in ("pts", "fgm", "fga", "fg3m", "fg3a", "ftm", "fta", "oreb", "dreb", "reb",
                                      "plus_minus", "wl")}
    opponent = f"pts_{other}"
    c = {name: F.col(column) for name, column in own.items()}
    result = F.upper(F.trim(c["wl"]))
    rules = [
        ("points", ("pts", "fgm", "fg3m", "ftm"), c["pts"] == 2 * c["fgm"] + c["fg3m"] + c["ftm"]),
        ("rebounds", ("reb", "oreb", "dreb"), c["reb"] == c["oreb"] + c["dreb"]),
        ("shots", ("fgm", "fga", "fg3m", "fg3a", "ftm", "fta"),
         (c["fgm"] <= c["fga"]) & (c["fg3m"] <= c["fg3a"]) & (c["ftm"] <= c["fta"])),
        ("plus_minus", ("plus_minus", "pts"), c["plus_minus"] == c["pts"] - F.col(opponent)),
        ("result", ("wl", "pts"), ((result == "W") & (c["pts"] > F.col(opponent)))
         | ((result == "L") & (c["pts"] < F.col(opponent)))),
    ]
    return [(rule, (*(own[r] for r in reads), *((opponent,) if rule in ("plus_minus", "result") else ())), holds)
            for rule, reads, holds in rules]


def reconcile_box_scores(game: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find reports whose numbers contradict each other, as when a stray comma
    shifts the columns of a line.

    Returns ``rule, side, reports_checked, violations`` for every rule and
    side, and the reports that break a rule, once per ``side`` and ``rule``. A
    report is checked if no value that the rule reads is NULL. All reports
    count, earlier ones too, and are read once.
    """
    checks = [(rule, side, reduce(Column.__and__, (F.col(c).isNotNull() for c in reads)), holds)
              for side, other in (("home", "away"), ("away", "home"))
              for rule, reads, holds in box_score_rules(side, other)]
    counts = game.agg(F.array(*(
        F.struct(F.lit(rule).alias("rule"), F.lit(side).alias("side"), F.count_if(known).alias("reports_checked"),
                 F.count_if(known & ~holds).alias("violations")) for rule, side, known, holds in checks)).alias("r"))
    broken = F.filter(F.array(*(F.when(known & ~holds, F.struct(F.lit(side).alias("side"), F.lit(rule).alias("rule")))
                                for rule, side, known, holds in checks)), lambda x: x.isNotNull())
    return counts.select(F.inline("r")), game.select("*", F.inline(broken))


def load_differences(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """The rows that two loads of a table do not share, with the ``load`` they
    come from (``earlier`` or ``later``) and their number (``copies``).

    Rows equal in every column cancel out one for one, NULL being equal to
    NULL, so the table needs no ids and may repeat rows. Equal rows are
    counted before they are shuffled.
    """
    sign = F.lit(1).cast("long")
    both = later.select("*", sign.alias("_n")).unionByName(earlier.select("*", (-sign).alias("_n")))
    return (both.groupBy(*later.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
            .withColumn("load", F.when(F.col("_n") > 0, "later").otherwise("earlier"))
            .withColumn("copies", F.abs("_n")).drop("_n"))


def count_changes(differences: DataFrame, key: tuple[str, ...]) -> DataFrame:
    """How many rows were added, removed and changed per ``key``, from what
    ``load_differences`` gives: a row removed and one added under the same key
    are one changed row."""
    of = {load: F.coalesce(F.sum(F.when(F.col("load") == load, F.col("copies"))), F.lit(0)) for load in ("earlier", "later")}
    changed = F.least("_earlier", "_later")
    return (differences.groupBy(*key).agg(of["earlier"].alias("_earlier"), of["later"].alias("_later"))
            .select(*key, (F.col("_later") - changed).alias("added"), (F.col("_earlier") - changed).alias("removed"),
                    changed.alias("changed")))
