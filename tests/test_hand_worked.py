"""Analyses on a few made-up games, players and contracts whose results are
worked out by hand, with the order and the types of the answers."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from courtside.operators import (
    games, officials, players, prediction, scoring, seasons, standings, states, team_names,
)
from courtside.sources.tables import read_table
from courtside.sources.schemas import league_schema


def game_table(spark, rows):
    """Full game reports from (game_id, home, away, pts_home, pts_away) and
    further columns by name; a team ``X`` is named ``X City`` and has the id
    of its letter."""
    schema = league_schema("game")
    out = []
    for n, (game_id, home, away, pts_home, pts_away, *more) in enumerate(rows):
        wl = (None, None) if pts_home is None or pts_away is None else ("W", "L") if pts_home > pts_away else ("L", "W")
        row = {"game_id": game_id, "file_row": n, "season_id": 22021, "season": "2021-22",
               "game_date": "2022-01-01 00:00:00", "pts_home": pts_home, "pts_away": pts_away,
               "wl_home": wl[0], "wl_away": wl[1], "game_status_text": "Final"}
        for side, team in (("home", home), ("away", away)):
            row |= {f"team_id_{side}": ord(team), f"team_abbreviation_{side}": team, f"team_name_{side}": f"{team} City"}
        row |= more[0] if more else {}
        out.append(tuple(row.get(f.name) for f in schema))
    return spark.createDataFrame(out, schema)


def salaries(spark, rows):
    schema = league_schema("player_salary")
    full = [{"slug_season": slug, "name_team": team, "name_player": name, "is_on_roster": held,
             "value": None if value is None else Decimal(value)} for slug, team, name, held, value in rows]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in full], schema)


def table(spark, name, *people):
    """A league table of rows given as dicts, other columns NULL."""
    schema = league_schema(name)
    return spark.createDataFrame([tuple(p.get(f.name) for f in schema) for p in people], schema)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_later_reports_replace_earlier_ones(spark):
    game = game_table(spark, [(1, "A", "B", 99, 98), (1, "A", "B", None, 98, {"wl_away": " w "})])
    log = {r.side: r for r in games.team_games(game).collect()}
    assert (log["home"].pts_for, log["home"].win, log["away"].win, log["away"].diff) == (None, 0, 1, None)


@pytest.mark.parametrize("season_id,season,start", [(22019, "x", 2019), (7, "2018-19", 2018), (None, "2018-19", 2018),
                                                    (None, None, None)])
def test_season_start(spark, season_id, season, start):
    game = game_table(spark, [(1, "A", "B", 1, 2, {"season_id": season_id, "season": season})])
    assert games.season_of_games(game).first().season_start == start


@pytest.mark.parametrize("years,chosen", [((2021, 2022), 2021), ((2019, 2020), 2020), ((None,), None)])
def test_season_choice(spark, years, chosen):
    game = game_table(spark, [(i, "A", "B", 1, 2, {"season_id": y and 20000 + y, "season": None})
                              for i, y in enumerate(years)])
    assert {r.season_start for r in games.select_season(game).collect()} == ({chosen} - {None})


def test_scores_count_alone_by_name_and_together_by_franchise(spark):
    game = game_table(spark, [(1, "A", "B", 100, None), (2, "A", "B", 90, 80)])
    by_name = {r.team_abbr: r.avg_pts_for for r in scoring.season_scoring_by_name(game).collect()}
    assert by_name == {"A": 95.0, "B": 80.0}
    teams = spark.createDataFrame([(65, "Aces"), (66, "Bees")], "id long, nickname string")
    assert sorted(float(r[-2]) for r in rows(scoring.season_scoring_by_franchise(game, teams))) == [80.0, 90.0]


def test_officials_by_name_and_by_id(spark):
    game = game_table(spark, [(i, "A", "B", 2, 1) for i in range(99)])
    names = spark.createDataFrame([(1 if i < 49 else 2, "Ann", "Roe", None, i) for i in range(99)],
                                  league_schema("game_officials"))
    assert 99 in rows(officials.officials_by_away_losses(names, game))[0]
    assert len(rows(officials.officials_by_away_loss_rate(names, game))) == 1


def test_win_model_features(spark):
    game = game_table(spark, [(1, "A", "B", 10, 10), (2, "A", "B", 20, 10)])
    profile = {r.team: r for r in prediction.team_scoring_profile(game).collect()}
    assert (profile["A"].home_avg, profile["A"].visitor_avg, profile["B"].visitor_avg) == (15.0, 0.0, 10.0)
    assert {r.game_id: r.home_win for r in prediction.scoring_features(game).collect()} == {1: 0, 2: 1}


def test_roster_features(spark):
    schema = league_schema("player_attributes")
    people = [{"id": 1, "first_name": "Ann", "last_name": "Roe", "team_abbreviation": "A", "pts": 4.0, "ast": 1.0,
               "reb": 1.0, "pie": 0.1},
              {"id": 2, "first_name": "Bea", "last_name": "Poe", "team_abbreviation": "B", "pts": 6.0, "ast": 1.0,
               "reb": 1.0, "pie": None}]
    attrs = spark.createDataFrame([tuple(p.get(f.name) for f in schema) for p in people], schema)
    game = game_table(spark, [(1, "A", "B", 2, 1), (2, "A", "C", 2, 1)])
    # the whole roster of A is out; C has no roster, so its game is dropped
    out = spark.createDataFrame([(1, " ann", "ROE ", None, 65, "A", "Aces", "A", 1)],
                                league_schema("game_inactive_players"))
    got = sorted(rows(prediction.roster_features(game, attrs, out)))
    assert got == [(1, "away", 6.0, 1.0, 1.0, 0.0), (1, "home", 0.0, 0.0, 0.0, 0.0)]


def test_absence_spells(spark):
    day = lambda d: {"game_date": f"2022-01-{d:02d}"}
    game = game_table(spark, [(i, "A", "B", 2, 1, day(10 - i)) for i in range(1, 6)])  # played in the order 5 to 1
    missed = [(7, "f", "l", None, 65, "A", "Aces", "A", i) for i in (5, 4, 4, 2, 1)]
    got = standings.absence_spells(game, spark.createDataFrame(missed, league_schema("game_inactive_players")))
    assert sorted((r.first_game_id, r.first_date.day, r.last_date.day, r.games_missed) for r in got.collect()) == [
        (2, 8, 9, 2), (5, 5, 6, 2)]


def test_team_ratings_solve_their_equations(spark):
    game = game_table(spark, [(1, "A", "B", 12, 2), (2, "B", "C", 5, 1), (3, "A", "B", 1, 5), (4, "X", "Y", 3, 1)])
    got = {chr(r.team_id): r for r in standings.season_team_ratings(game).collect()}
    rating = {t: r.rating for t, r in got.items()}
    assert rating["A"] == pytest.approx(3 + rating["B"]) and rating["C"] == pytest.approx(-4 + rating["B"])
    assert rating["A"] + rating["B"] + rating["C"] == pytest.approx(0)
    assert (rating["X"], rating["Y"]) == (pytest.approx(1), pytest.approx(-1))
    assert all(r.rating == pytest.approx(r.avg_margin + r.schedule_strength) for r in got.values())


def test_player_profiles(spark):
    people = spark.createDataFrame([(1, "Ann Roe", "Ann", "Roe", True), (2, "B. Poe", "B", "Poe", True),
                                    (3, "b poe", "b", "poe", False), (4, "Cy", None, "Cy", None)], league_schema("player"))
    schema = league_schema("draft")
    picks = [{"id_player": 1, "year_draft": 2019, "number_pick_overall": 3},
             {"id_player": 1, "year_draft": 2018, "number_pick_overall": 9}]
    draft = spark.createDataFrame([tuple(p.get(f.name) for f in schema) for p in picks], schema)
    pay = salaries(spark, [("2020-21", "A", "ANN ROE", True, 5), ("2020-21", "A", "ANN ROE", True, 5),
                           ("2021-22", "A", "Ann. Roe", True, None), ("2020-21", "B", "B Poe", True, 7),
                           ("2020-21", "B", "Nobody", True, 1)])
    attrs = spark.createDataFrame([], league_schema("player_attributes"))
    profiles, aside = players.player_profiles(people, attrs, draft, pay)
    got = {r.player_id: tuple(r)[4:] for r in profiles.collect()}
    assert got == {1: (2018, 9, "matched", 2, Decimal("5.00")), 2: (None, None, "shared", 0, None),
                   3: (None, None, "shared", 0, None), 4: (None, None, "none", 0, None)}
    reasons = {r.name_player: r.reason for r in aside.collect()}
    assert reasons == {"B Poe": "several players", "Nobody": "no player"}


def test_team_spellings(spark):
    teams = [{"id": 1, "abbreviation": "OWL", "city": "Ash", "nickname": "Owls"},
             {"id": 2, "abbreviation": "NOW", "city": "Elm", "nickname": "Night Owls"}]
    tables = {"game": game_table(spark, [(1, "A", "B", 1, 2)]), "team_attributes": table(spark, "team_attributes", *teams),
              "team_history": table(spark, "team_history", {"id": 3, "city": "Ash", "nickname": "Elks"},
                                    {"id": 4, "city": "Oak", "nickname": "Elks"}),
              "player_salary": salaries(spark, [("2020-21", t, "x", True, 1) for t in (
                  "Old Night Owls", "Owls of Ash", "Howls", "The Elks", "A City", None)]),
              **{name: table(spark, name) for name in ("game_inactive_players", "player_attributes", "draft")}}
    got = {r.spelling: (r.team_id, r["match"]) for r in team_names.resolve_team_names(tables).collect()}
    assert got == {"A": (65, "exact"), "B": (66, "exact"), "A City": (65, "exact"), "B City": (66, "exact"),
                   "OWL": (1, "exact"), "NOW": (2, "exact"), "Owls": (1, "exact"), "Night Owls": (2, "exact"),
                   "Ash Owls": (1, "exact"), "Elm Night Owls": (2, "exact"), "Elks": (None, "shared"),
                   "Ash Elks": (3, "exact"), "Oak Elks": (4, "exact"), "Old Night Owls": (2, "nickname"),
                   "Owls of Ash": (1, "nickname"), "Howls": (None, "none"), "The Elks": (None, "shared")}


def test_backtest_equals_a_fit_on_the_earlier_games(spark, sf_dir):
    game = read_table(spark, sf_dir, "game")
    final = games.latest_reports(game).withColumn("start", games.season_start())
    got = {r.season_start: r for r in prediction.backtest_win_model(game).collect()}
    year = sorted(got)[4]
    past = final.where(F.col("start") < year).drop("start")
    model = prediction.fit_win_model(prediction.scoring_features(past))
    own = (final.where(F.col("start") == year).where("pts_home IS NOT NULL AND pts_away IS NOT NULL")
           .selectExpr("team_abbreviation_home AS home_team", "team_abbreviation_away AS visitor_team",
                       "CAST(pts_home > pts_away AS int) AS won"))
    profile = prediction.team_scoring_profile(past)
    rows_of = (own.join(profile.selectExpr("team AS home_team", "home_avg"), "home_team", "left")
               .join(profile.selectExpr("team AS visitor_team", "visitor_avg"), "visitor_team", "left").fillna(0.0))
    scored = prediction.home_win_probability(model, rows_of).collect()
    assert (got[year].games, got[year].home_wins) == (len(scored), sum(r.won for r in scored))
    assert got[year].brier == pytest.approx(sum((r.home_win_prob - r.won) ** 2 for r in scored) / len(scored), abs=1e-6)
    assert got[year].accuracy == pytest.approx(sum((r.home_win_prob > 0.5) == r.won for r in scored) / len(scored))


def test_season_calendar_order(spark):
    game = game_table(spark, [(1, "A", "B", 1, 2, {"season": "x"}), (2, "B", "A", 1, 2), (3, "A", "B", 1, 2)])
    assert [r.total_games for r in seasons.season_calendar(game).collect()] == [2, 1]


def test_heights_of_active_players(spark):
    people = table(spark, "player", *({"id": i, "full_name": name, "is_active": name != "Cy"}
                                      for i, name in enumerate(("Ann", "Bea", "Cy", "Di"), 1)))
    attrs = table(spark, "player_attributes", {"id": 1, "height": "80.0"}, {"id": 2, "height": "80.0"},
                  {"id": 3, "height": "99.0"}, {"id": 4, "height": "6-7"})
    assert rows(players.tallest_active_player(people, attrs)) == [("Ann", 80.0)]
    assert rows(players.shortest_active_player(people, attrs)) == [("Ann", 80.0)]
    assert sorted((r.id, r.height_in) for r in players.height_inches(attrs).collect())[-1] == (4, None)


def test_player_value_of_teams(spark):
    active = lambda i, team, pie, status="Active": {"id": i, "team_name": team, "rosterstatus": status, "pie": pie}
    attrs = table(spark, "player_attributes", active(1, "Owls", 0.1), active(2, "Owls", 0.125), active(3, "Elks", 0.2),
                  active(4, "Elks", 0.9, "Inactive"), active(5, "Bats", 0.0))
    assert rows(players.team_player_value(attrs)) == [
        ("Owls", 0.113, 0.225, 2), ("Elks", 0.2, 0.2, 1), ("Bats", 0.0, 0.0, 1)]
    teams = table(spark, "team_attributes", *({"id": i, "city": "Ash", "nickname": n}
                                              for i, n in enumerate(("Owls", "Elks", "Bats"))))
    pay = salaries(spark, [("2021-22", f"Ash {n}", "x", True, 9) for n in ("Owls", "Elks", "Bats")])
    assert [tuple(r)[::3] for r in players.salary_to_value(pay, attrs, teams).collect()] == [
        ("Ash Elks", 45.0), ("Ash Owls", 80.0), ("Ash Bats", None)]


def test_draft_classes(spark):
    pick = lambda name, number, i, rnd=1: {"year_draft": 2018, "name_player": name, "number_round": rnd, "id_player": i,
                                           "number_pick_overall": number}
    draft = table(spark, "draft", pick("Ann Roe", 1, 1), pick("bea", 2, 2), pick("Cy", 31, 3, rnd=2), pick("..", 4, 4))
    pay = salaries(spark, [("2020-21", "A", "ANN ROE", True, 9), ("2021-22", "A", "Ann. Roe", True, 3),
                           ("2021-22", "B", "Bea", True, 5), ("2021-22", "B", "Cy", True, 99),
                           ("2021-22", "B", "!!", True, 99)])
    assert rows(players.draft_class_by_salary(draft, pay)) == [("bea", "2021-22", Decimal("5.00"))]
    attrs = table(spark, "player_attributes", {"id": 1, "pie": 0.1}, {"id": 2, "pie": None}, {"id": 3, "pie": 0.2})
    assert [r.name_player for r in players.draft_class_by_impact(draft, attrs).collect()] == ["Cy", "Ann Roe"]


def test_best_margins_of_a_season(spark):
    season = {"season": "2017", "season_id": 22017}
    game = game_table(spark, [(1, "A", "B", 10, 7, season), (2, "C", "B", 12, 10, season), (3, "C", "A", 99, 1)])
    assert [tuple(r)[1:] for r in scoring.best_differential_by_name(game, (2017,)).collect()] == [("A", "A City", 3.0)]
    assert rows(scoring.best_differential_by_franchise(game)) == [("2017", 65, "A City", 3.0, 1)]


def test_busiest_and_longest_season(spark):
    day = lambda season, d: {"season": season, "game_date": f"{d} 00:00:00"}
    game = game_table(spark, [(1, "A", "B", 1, 2, day("x", "2020-01-01")), (2, "A", "B", 1, 2, day("x", "2020-01-04")),
                              (3, "B", "A", 1, 2, day("x", "2020-01-02")), (4, "A", "B", 1, 2, day("y", "2021-01-01")),
                              (5, "A", "B", 1, 2, day("y", "2021-02-01"))])
    busiest, longest = seasons.busiest_season(game).first(), seasons.longest_season(game).first()
    assert (busiest.season, busiest.total_games, busiest.unique_teams) == ("x", 3, 2)
    assert (longest.season, longest.duration_days) == ("y", 31)


def test_salaries_per_state(spark):
    # Ash has two franchises; "Elm Ash Kites" contains two cities
    teams = table(spark, "team_attributes", {"id": 1, "city": "Ash"}, {"id": 2, "city": "Ash"}, {"id": 3, "city": "Elm"})
    pay = salaries(spark, [("2020-21", "Ash Owls", "x", True, 5), ("2021-22", "Elm Ash Kites", "y", True, 4),
                           ("2021-22", "Hornets", "z", True, 3), ("2019-20", "Ash Owls", "x", True, 50),
                           ("2021-22", "Elm Nets", "z", False, 7)])
    assert [tuple(r)[:3] for r in states.state_payroll_by_city(pay, teams, [("Elm", "EL")]).collect()] == [
        ("Ash", Decimal(9), 2), ("EL", Decimal(4), 1)]
    assert rows(states.state_payroll_by_rules(pay, [("Nets", "N"), ("Ash", "A"), ("Elm", "E")])) == [("A", Decimal(9))]
    assert rows(states.state_payroll_by_lookup(pay, [("Elm Nets", "N"), ("Ash Owls", "A")])) == [
        ("N", Decimal("7.00")), ("A", Decimal("5.00"))]


def test_league_tables(spark):
    game = game_table(spark, [(1, "A", "B", 9, 1), (2, "B", "A", 3, 5), (3, "C", "B", 1, 2), (4, "A", "C", None, 2)])
    assert [tuple(r)[1:5] + (r.season_rank,) for r in standings.season_standings(game).collect()] == [
        ("A City", 2, 2, 0, 1), ("B City", 3, 1, 2, 2), ("C City", 1, 0, 1, 3)]
    assert rows(standings.head_to_head(game)) == [("A City", "B City", 2, 2, 0, 5.0), ("B City", "C City", 1, 1, 0, 1.0)]
    assert rows(standings.home_advantage_by_season(game)) == [(2021, 3, 1, 0.3333, 1.67)]


def test_stars_out_and_officials(spark):
    game = game_table(spark, [(1, "A", "B", 9, 1), (2, "A", "B", 3, 5)])
    stars = table(spark, "player_attributes", {"id": 1, "pie": 0.5}, {"id": 2, "pie": 0.1})
    listed = table(spark, "game_inactive_players", {"game_id": 2, "team_id": 65, "player_id": 1},
                   {"game_id": 1, "team_id": 65, "player_id": 2})
    impact = {r.team_id: r for r in standings.inactive_impact(game, listed, stars, k=1).collect()}
    assert tuple(impact[65])[1:3] == (1, 0) and tuple(impact[65])[4:6] == (1, 1)
    calls = table(spark, "game_officials", {"official_id": 7, "game_id": 1}, {"official_id": 7, "game_id": 1},
                  {"official_id": 8, "game_id": 1}, {"official_id": 8, "game_id": 2})
    assert rows(officials.official_home_bias(calls, game, min_games=1)) == [
        (7, 1, 1, 1.0, 0.5, 0.5), (8, 2, 1, 0.5, 0.5, 0.0)]
