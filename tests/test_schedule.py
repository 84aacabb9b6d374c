"""Schedules, crews, totals and load differences on a few made-up rows worked
out by hand, and the laws that hold on any games."""

from decimal import Decimal

from pyspark.sql import functions as F

from courtside.operators import officials, players, prediction, quality, schedule, team_names, totals
from courtside.plans import jobs
from courtside.sources.tables import read_table
from tests.test_hand_worked import game_table, rows, salaries, table


def on(day, **more):
    return {"game_date": f"2022-01-{day:02} 00:00:00", **more}


def test_rest_before_a_game(spark):
    game = game_table(spark, [(1, "A", "B", 90, 80, on(1)), (2, "A", "C", 70, 80, on(2)), (3, "B", "A", 75, 80, on(2)),
                              (4, "A", "B", 99, 90, on(6)), (5, "A", "A", 9, 8, on(9)), (6, "A", "B", None, 90, on(9))])
    found = {(chr(r.team_id), r.rest_days): (r.games, r.win_rate, r.avg_margin) for r in schedule.rest_and_results(game).collect()}
    assert found == {("A", None): (1, 1.0, 10.0), ("A", 0): (2, 0.5, -2.5), ("A", 3): (1, 1.0, 9.0),
                     ("B", None): (1, 0.0, -10.0), ("B", 0): (1, 0.0, -5.0), ("B", 3): (1, 0.0, -9.0),
                     ("C", None): (1, 1.0, 10.0)}


def test_form_never_counts_the_game_itself(spark):
    games = [(n, "A", "B", 100 + n, 100, {"game_date": f"2022-{1 + n // 9:02}-{1 + n % 9 * 3:02}"}) for n in range(1, 25)]
    found = {r.game_id: r for r in schedule.form_before_game(game_table(spark, games), 5).collect() if r.side == "home"}
    for n in range(1, 25):
        before = list(range(max(1, n - 5), n))
        assert (found[n].games_before, found[n].wins_before) == (len(before), len(before))
        assert found[n].avg_margin_before == (sum(before) / len(before) if before else None)


def test_cost_of_absences(spark):
    game = game_table(spark, [(n, "A", "B", 90, 80, on(n)) for n in range(1, 5)])
    listed = table(spark, "game_inactive_players", *(
        {"player_id": p, "team_id": ord("A"), "game_id": g} for p, g in [(1, 1), (1, 1), (1, 2), (2, 3), (3, 1), (9, 4)]))
    people = table(spark, "player", *({"id": i, "full_name": name} for i, name in enumerate(
        ["-", "Ann Lee", "Bo  Ray", "Cy Fox", "Cy Fox"])))
    pay = salaries(spark, [("2020-21", "X", "ann lee", True, "100"), ("2021-22", "X", "Ann. Lee", False, "300"),
                           ("2021-22", "Y", "Ann Lee", True, "100"), ("2021-22", "Y", "Ann Lee", True, "100"),
                           ("2022-23", "X", "Ann Lee", True, "999"), ("2022-23", "X", "Bo Ray", True, "50"),
                           ("2021-22", "X", "Cy Fox", True, "70")])
    found = {r.player_id: (r.games_missed, r.salary, r.absence_cost) for r in schedule.absence_cost(game, listed, people, pay).collect()}
    # player 2 has later contracts only, and two players are called Cy Fox
    assert found == {1: (2, Decimal(400), 200.0), 2: (1, None, None), 3: (1, None, None), 9: (1, None, None)}


def test_names_in_overlapping_and_open_eras(spark):
    history = table(spark, "team_history", *({"id": 1, "city": c, "nickname": "Owls", "yearfounded": a, "yearactivetill": b}
                                             for c, a, b in [("Old", 1990, 2005), ("New", 2003, 2100)]))
    picks = table(spark, "draft", *({"year_draft": y, "id_team": i, "name_team": name} for y, i, name in [
        (2004, 1, "Old Owls"), (2004, 1, "New Owls"), (2006, 1, "Old Owls"), (2101, 1, "New Owls"), (2004, 2, "Old Owls"),
        (2004, 1, "old Owls"), (2004, 1, "Old Owls")]))
    found = {tuple(r[1:4]): tuple(r[4:]) for r in team_names.team_names_by_era(game_table(spark, []), picks, history).collect()}
    assert found == {(2004, 1, "Old Owls"): (2, "right"), (2004, 1, "New Owls"): (1, "right"), (2006, 1, "Old Owls"): (1, "other_era"),
                     (2101, 1, "New Owls"): (1, "right"), (2004, 2, "Old Owls"): (1, "unknown"), (2004, 1, "old Owls"): (1, "unknown")}


def test_crews_count_repeated_assignments_once(spark):
    game = game_table(spark, [(1, "A", "B", 90, 80, {"pf_home": 10, "pf_away": 20}), (2, "A", "B", 70, 80), (3, "A", "B", 1, None)])
    assigned = table(spark, "game_officials", *({"official_id": o, "game_id": g} for o, g in [
        (5, 1), (5, 1), (3, 1), (4, 1), (3, 2), (5, 2), (3, 3), (4, 3), (7, 2)]))
    found = {tuple(r[:2]): tuple(r[2:]) for r in officials.official_crews(assigned, game).collect()}
    assert set(found) == {(3, 4), (3, 5), (4, 5), (3, 7), (5, 7)}
    assert found[3, 5] == (2, 0.5, 160.0, 30.0, 0.0, 0.0, 0.0)
    assert found[3, 7] == (1, 0.0, 150.0, None, -0.5, -10.0, None)


def test_an_unknown_season_is_no_subtotal(spark):
    lost = {"season_id": None, "season": None}
    game = game_table(spark, [(1, "A", "B", 90, 80), (2, "A", "B", 70, 80, lost), (3, "A", "A", 5, 4)])
    found = {tuple(r[:4]): tuple(r[4:]) for r in totals.league_totals(game).collect()}
    assert found["league", None, None, None] == (3, 3, 329)
    assert found["season", None, None, None] == (1, 1, 150) and found["season", 2021, None, None] == (2, 2, 179)
    assert found["team", None, ord("A"), None] == (3, 2, 169)  # game 3 counts once
    assert found["season+team+side", 2021, ord("A"), "away"] == (1, 0, 4)
    assert totals.league_totals(game.limit(0)).collect() == []


def test_every_level_adds_up_to_the_league(spark, odd_dir):
    points = jobs.league_totals(spark, odd_dir).groupBy("level").agg(F.sum("points").alias("p")).collect()
    assert len(points) == 8 and len({r.p for r in points}) == 1


def test_differences_between_loads(spark):
    schema = "k string, v int"
    before = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), ("b", None), ("c", 1), ("d", 5)], schema)
    after = spark.createDataFrame([("a", 1), ("a", 3), ("a", 4), ("b", None), ("c", 1), ("c", 1)], schema)
    changes = quality.count_changes(quality.load_differences(before, after), ("k",))
    assert sorted(rows(changes)) == [("a", 0, 0, 2), ("c", 1, 0, 0), ("d", 0, 1, 0)]
    back = quality.count_changes(quality.load_differences(after, before), ("k",))
    assert sorted((k, removed, added, n) for k, added, removed, n in rows(back)) == sorted(rows(changes))


def test_contradicting_reports_are_set_aside(spark):
    good = {f"{c}_{s}": v for s in ("home", "away") for c, v in {
        "fgm": 30, "fg3m": 10, "ftm": 10, "fga": 60, "fg3a": 20, "fta": 10, "oreb": 5, "dreb": 30, "reb": 35}.items()}
    game = game_table(spark, [(1, "A", "B", 80, 80, good), (2, "A", "B", 81, 80, good | {"reb_away": 5, "plus_minus_home": 1})])
    counts, broken = quality.reconcile_box_scores(game)
    assert {tuple(r[:2]): tuple(r[2:]) for r in counts.collect()} == {
        ("points", "home"): (2, 1), ("points", "away"): (2, 0), ("rebounds", "home"): (2, 0), ("rebounds", "away"): (2, 1),
        ("shots", "home"): (2, 0), ("shots", "away"): (2, 0), ("plus_minus", "home"): (1, 0), ("plus_minus", "away"): (0, 0),
        ("result", "home"): (2, 1), ("result", "away"): (2, 1)}
    assert sorted(rows(broken.select("game_id", "side", "rule"))) == [
        (1, "away", "result"), (1, "home", "result"), (2, "away", "rebounds"), (2, "home", "points")]


def test_roster_players_of_any_seasons(spark, sf_dir):
    pay = read_table(spark, sf_dir, "player_salary")
    key = F.regexp_replace(F.lower("name_player"), "[^a-z0-9]", "")
    held = [(r.slug_season, r.k) for r in pay.where("is_on_roster").select("slug_season", key.alias("k")).distinct().collect()]
    seasons = sorted({s for s, _ in held})
    found = {tuple(r[:2]): r.players for r in jobs.roster_players_by_seasons(spark, sf_dir).collect()}
    assert set(found) == {(a, b) for a in seasons for b in seasons if a <= b}
    for (a, b), estimate in found.items():
        exact = len({k for s, k in held if a <= s <= b and k})
        assert abs(estimate - exact) <= max(1, 0.05 * exact)


def test_projected_wins(spark, sf_dir):
    game = read_table(spark, sf_dir, "game")
    model = prediction.fit_win_model(prediction.scoring_features(game))
    found = prediction.project_standings(model, game).collect()
    final = {r.game_id: r for r in game.orderBy("file_row").collect()}
    profile = {r.team: r for r in prediction.team_scoring_profile(game).collect()}
    b, (h, v) = model.stages[-1].intercept, model.stages[-1].coefficients
    want = {}
    for r in final.values():
        year = int(str(r.season_id)[-4:]) if r.season_id else int(r.season[:4]) if r.season else None
        if year is None:
            continue
        home, away = (want.setdefault((year, t), [0, 0, 0, 0.0]) for t in (r.team_id_home, r.team_id_away))
        if r.pts_home is None or r.pts_away is None:
            at = [getattr(profile.get(t), c, 0.0) for t, c in ((r.team_abbreviation_home, "home_avg"),
                                                             (r.team_abbreviation_away, "visitor_avg"))]
            p = 1 / (1 + 2.718281828459045 ** -(b + h * at[0] + v * at[1]))
            for side, chance in ((home, p), (away, 1 - p)):
                side[2] += 1
                side[3] += chance
        else:
            home[0 if r.pts_home > r.pts_away else 1] += 1
            away[0 if r.pts_away > r.pts_home else 1] += 1
    assert len(found) == len(want) and any(r.open_games for r in found)
    for r in found:
        wins, losses, open_games, expected = want[r.season_start, r.team_id]
        assert (r.wins, r.losses, r.open_games) == (wins, losses, open_games)
        assert abs(r.expected_wins - expected) < 1e-6 and abs(r.projected_wins - wins - expected) < 1e-6


def test_players_of_a_season_are_told_apart_by_key(spark):
    pay = salaries(spark, [("2020-21", "X", "Ann Lee", True, "1"), ("2020-21", "X", "ANN. LEE", True, None),
                           ("2021-22", "X", "Bo Ray", True, "1"), ("2021-22", "X", "Cy Fox", False, "1"), ("2022-23", "X", "..", True, "1")])
    found = players.roster_players_by_seasons(players.roster_sketches(pay)).collect()
    assert sorted(tuple(r) for r in found) == [("2020-21", "2020-21", 1), ("2020-21", "2021-22", 2), ("2021-22", "2021-22", 1)]
