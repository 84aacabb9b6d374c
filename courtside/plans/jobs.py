"""One job per league question, over the Parquet tables of a data folder.

Every job reads whole tables and returns a lazy DataFrame; nothing is
collected. Parameters take the defaults of the analyses; call the operator
functions directly for other values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.operators import (
    form, games, officials, payroll, prediction, players, quality, schedule, scoring, seasons, standings,
    states, team_names, team_rating, totals,
)
from courtside.session import ensure_checkpoint_dir, new_run_folder, shared_folder
from courtside.sources import loading, text_exports
from courtside.sources.tables import LEAGUE_TABLES, read_league, read_table


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# --- game log and seasons ------------------------------------------------

def team_games(spark, data_dir):
    """Two rows per final game report: the shared team game log."""
    return games.team_games(_t(spark, data_dir, "game"))


def clean_games(spark, data_dir, out_path: str | None = None):
    """One typed, final row per game, written to ``out_path`` (default: a new
    folder below the shared folder) as a table partitioned by season."""
    return loading.store_by_season(games.clean_games(_t(spark, data_dir, "game")),
                                   out_path or new_run_folder(spark, "clean-games"))


def season_start(spark, data_dir):
    """Each game's season start year."""
    return games.season_of_games(_t(spark, data_dir, "game"))


def game_dates(spark, data_dir):
    """Each game's calendar date."""
    return games.dates_of_games(_t(spark, data_dir, "game"))


def select_season(spark, data_dir):
    """The games of the 2021 season, or of the latest one."""
    return games.select_season(_t(spark, data_dir, "game"))


def team_directory(spark, data_dir):
    """Distinct team abbreviation and name pairs."""
    return games.team_directory(_t(spark, data_dir, "game"))


def reset_game_durations(spark, data_dir):
    """Final reports with durations converted to seconds."""
    return games.reset_game_durations(_t(spark, data_dir, "game"))


def busiest_season(spark, data_dir):
    return seasons.busiest_season(_t(spark, data_dir, "game"))


def longest_season(spark, data_dir):
    return seasons.longest_season(_t(spark, data_dir, "game"))


def season_calendar(spark, data_dir):
    return seasons.season_calendar(_t(spark, data_dir, "game"))


# --- scoring -------------------------------------------------------------

def season_scoring_by_name(spark, data_dir):
    return scoring.season_scoring_by_name(_t(spark, data_dir, "game"))


def season_scoring_by_franchise(spark, data_dir):
    return scoring.season_scoring_by_franchise(
        _t(spark, data_dir, "game"), _t(spark, data_dir, "team_attributes"))


def best_differential_by_name(spark, data_dir):
    return scoring.best_differential_by_name(_t(spark, data_dir, "game"))


def best_differential_by_franchise(spark, data_dir):
    return scoring.best_differential_by_franchise(_t(spark, data_dir, "game"))


# --- season form ---------------------------------------------------------

def home_away_split(spark, data_dir):
    return form.home_away_split(_t(spark, data_dir, "game"))


def close_game_record(spark, data_dir):
    return form.close_game_record(_t(spark, data_dir, "game"))


def blowout_share(spark, data_dir):
    return form.blowout_share(_t(spark, data_dir, "game"))


def offense_defense_rank(spark, data_dir):
    return form.offense_defense_rank(_t(spark, data_dir, "game"))


def home_away_consistency(spark, data_dir):
    return form.home_away_consistency(_t(spark, data_dir, "game"))


def recent_form(spark, data_dir):
    return form.recent_form(_t(spark, data_dir, "game"))


# --- officials -----------------------------------------------------------

def officials_by_away_losses(spark, data_dir):
    return officials.officials_by_away_losses(
        _t(spark, data_dir, "game_officials"), _t(spark, data_dir, "game"))


def officials_by_away_loss_rate(spark, data_dir):
    return officials.officials_by_away_loss_rate(
        _t(spark, data_dir, "game_officials"), _t(spark, data_dir, "game"))


# --- payroll and players -------------------------------------------------

def season_salaries(spark, data_dir):
    return payroll.season_salaries(_t(spark, data_dir, "player_salary")).select(
        "slug_season", "name_team", "name_player", "is_on_roster", "value")


def top_payroll(spark, data_dir):
    return payroll.top_payroll(_t(spark, data_dir, "player_salary"))


def top_paid_players(spark, data_dir):
    return payroll.top_paid_players(_t(spark, data_dir, "player_salary"))


def payroll_vs_top_paid(spark, data_dir):
    return payroll.payroll_vs_top_paid(_t(spark, data_dir, "player_salary"))


def roster_payroll(spark, data_dir):
    return payroll.roster_payroll(_t(spark, data_dir, "player_salary"))


def team_player_value(spark, data_dir):
    return players.team_player_value(_t(spark, data_dir, "player_attributes"))


def salary_to_value(spark, data_dir):
    return players.salary_to_value(
        _t(spark, data_dir, "player_salary"), _t(spark, data_dir, "player_attributes"),
        _t(spark, data_dir, "team_attributes"))


def payroll_by_season(spark, data_dir):
    """Payroll figures of every team in every contract season."""
    return payroll.payroll_by_season(_t(spark, data_dir, "player_salary"))


def player_profiles(spark, data_dir, quarantine_path: str | None = None):
    """Each player with team, draft pick and contracts; contracts that fit no
    player or several are written to ``quarantine_path``."""
    profiles, aside = players.player_profiles(*(_t(spark, data_dir, name) for name in (
        "player", "player_attributes", "draft", "player_salary")))
    aside.write.mode("errorifexists").parquet(quarantine_path or new_run_folder(spark, "contracts-aside"))
    return profiles


def height_inches(spark, data_dir):
    return players.height_inches(_t(spark, data_dir, "player_attributes"))


def tallest_active_player(spark, data_dir):
    return players.tallest_active_player(
        _t(spark, data_dir, "player"), _t(spark, data_dir, "player_attributes"))


def shortest_active_player(spark, data_dir):
    return players.shortest_active_player(
        _t(spark, data_dir, "player"), _t(spark, data_dir, "player_attributes"))


def player_name_keys(spark, data_dir):
    return players.player_name_keys(
        _t(spark, data_dir, "player_salary"), _t(spark, data_dir, "draft"))


def latest_salary_per_player(spark, data_dir):
    return players.latest_salary_per_player(_t(spark, data_dir, "player_salary"))


def draft_class_by_salary(spark, data_dir):
    return players.draft_class_by_salary(
        _t(spark, data_dir, "draft"), _t(spark, data_dir, "player_salary"))


def draft_class_by_impact(spark, data_dir):
    return players.draft_class_by_impact(
        _t(spark, data_dir, "draft"), _t(spark, data_dir, "player_attributes"))


def state_payroll_by_city(spark, data_dir):
    return states.state_payroll_by_city(
        _t(spark, data_dir, "player_salary"), _t(spark, data_dir, "team_attributes"))


def state_players_approx(spark, data_dir):
    return states.state_players_approx(
        _t(spark, data_dir, "player_salary"), _t(spark, data_dir, "team_attributes"))


# --- team ratings --------------------------------------------------------

def payroll_efficiency(spark, data_dir):
    return team_rating.payroll_efficiency(
        _t(spark, data_dir, "game"), _t(spark, data_dir, "player_salary"))


def inactives_per_game(spark, data_dir):
    return team_rating.inactives_per_game(
        _t(spark, data_dir, "game"), _t(spark, data_dir, "game_inactive_players"))


def standardize_team_stats(spark, data_dir):
    return team_rating.standardize_team_stats(_t(spark, data_dir, "game"))


def composite_team_score(spark, data_dir):
    return team_rating.composite_team_score(
        _t(spark, data_dir, "game"), _t(spark, data_dir, "player_salary"),
        _t(spark, data_dir, "game_inactive_players"))


def resolve_team_names(spark, data_dir):
    """The franchise that each team spelling of the league means."""
    return team_names.resolve_team_names(read_league(spark, data_dir, (
        *team_names.SPELLINGS, "player_salary")))


# --- quality -------------------------------------------------------------

def post_load_row_counts(spark, data_dir):
    return quality.post_load_row_counts(read_league(spark, data_dir, LEAGUE_TABLES))


def duplicate_game_ids(spark, data_dir):
    return quality.duplicate_game_ids(_t(spark, data_dir, "game"))


def duration_spot_check(spark, data_dir):
    return quality.duration_spot_check(_t(spark, data_dir, "game"))


def hosting_teams_known(spark, data_dir):
    return quality.hosting_teams_known(
        _t(spark, data_dir, "game"), _t(spark, data_dir, "team_attributes"))


def validate_game_reports(spark, data_dir, quarantine_path: str | None = None):
    """Rule violations of raw game reports; the offending rows are written to
    ``quarantine_path`` (default: a new folder below the shared folder)."""
    counts, flagged = quality.validate_game_reports(_t(spark, data_dir, "game"))
    flagged.write.mode("errorifexists").parquet(
        quarantine_path or new_run_folder(spark, "game-quarantine"))
    return counts


def validate_player_attributes(spark, data_dir, quarantine_path: str | None = None):
    """Rule violations of player snapshots; offending rows set aside as in
    ``validate_game_reports``."""
    counts, flagged = quality.validate_player_attributes(
        _t(spark, data_dir, "player_attributes"))
    flagged.write.mode("errorifexists").parquet(
        quarantine_path or new_run_folder(spark, "player-quarantine"))
    return counts


def check_league_references(spark, data_dir, quarantine_path: str | None = None):
    """How many rows of each table refer to ids that do not exist; the rows
    are set aside below ``quarantine_path``, a folder per reference."""
    counts, orphans = quality.check_references(read_league(spark, data_dir, LEAGUE_TABLES))
    folder = quarantine_path or new_run_folder(spark, "orphans")
    for (table, column), rows in orphans.items():
        rows.write.mode("errorifexists").parquet(f"{folder}/{table}-{column}")
    return counts


def reconcile_box_scores(spark, data_dir, quarantine_path: str | None = None):
    """How many game reports contradict themselves, per rule and side; the
    reports are written to ``quarantine_path`` with the rule they break."""
    counts, broken = quality.reconcile_box_scores(_t(spark, data_dir, "game"))
    broken.write.mode("errorifexists").parquet(quarantine_path or new_run_folder(spark, "box-score-quarantine"))
    return counts


def compare_contract_loads(spark, earlier, later, out_path: str | None = None):
    """Contracts added, removed and changed between two loads, per season,
    team and player; the differing rows are stored at ``out_path``."""
    out_path = out_path or new_run_folder(spark, "contract-differences")
    quality.load_differences(earlier, later).write.mode("errorifexists").parquet(out_path)
    return quality.count_changes(spark.read.parquet(out_path), ("slug_season", "name_team", "name_player"))


# --- prediction ----------------------------------------------------------

def team_scoring_profile(spark, data_dir):
    return prediction.team_scoring_profile(_t(spark, data_dir, "game"))


def scoring_features(spark, data_dir):
    return prediction.scoring_features(_t(spark, data_dir, "game"))


def fit_win_model(spark, data_dir):
    """Coefficients of the home-win model fitted on the whole game table."""
    features = prediction.scoring_features(_t(spark, data_dir, "game"))
    model = prediction.fit_win_model(features)
    return prediction.coefficients(spark, model, prediction.SCORING_FEATURES)


def load_or_fit_win_model(spark, data_dir, path: str | None = None, refit: bool = False):
    """Coefficients of the saved home-win model at ``path`` (default: a new
    folder below the shared folder), fitting and saving it when needed."""
    path = path or new_run_folder(spark, "win-model")
    model = prediction.load_or_fit_win_model(
        spark, prediction.scoring_features(_t(spark, data_dir, "game")), path, refit)
    return prediction.coefficients(spark, model, prediction.SCORING_FEATURES)


def predict_matchups(spark, data_dir):
    """Every ordered pair of franchises scored with the home-win model."""
    game = _t(spark, data_dir, "game")
    model = prediction.fit_win_model(prediction.scoring_features(game))
    pairs = prediction.franchise_matchups(_t(spark, data_dir, "team_attributes"))
    return prediction.predict_matchups(model, pairs, prediction.team_scoring_profile(game))


def predict_home_winner(spark, data_dir, home: str, visitor: str, path: str | None = None):
    """Load or fit the home-win model, then name the probable winner of one
    home game between two abbreviations."""
    game = _t(spark, data_dir, "game")
    path = path or new_run_folder(spark, "win-model")
    model = prediction.load_or_fit_win_model(spark, prediction.scoring_features(game), path)
    return prediction.predict_home_winner(model, game, home, visitor)


def backtest_win_model(spark, data_dir):
    """How well the home-win model predicts each season from earlier ones."""
    return prediction.backtest_win_model(_t(spark, data_dir, "game"))


def project_standings(spark, data_dir):
    """Final standings of every season: wins so far and expected ones."""
    game = _t(spark, data_dir, "game")
    return prediction.project_standings(prediction.fit_win_model(prediction.scoring_features(game)), game)


def roster_features(spark, data_dir):
    return prediction.roster_features(
        _t(spark, data_dir, "game"), _t(spark, data_dir, "player_attributes"),
        _t(spark, data_dir, "game_inactive_players"))


def fit_roster_model(spark, data_dir):
    model = prediction.fit_roster_model(
        _t(spark, data_dir, "game"), _t(spark, data_dir, "player_attributes"),
        _t(spark, data_dir, "game_inactive_players"))
    return prediction.coefficients(spark, model, prediction.ROSTER_FEATURES)


def score_roster_model(spark, data_dir):
    """Fit the roster model and score every game with it. The per-game
    feature rows feed both steps, so they are computed once and
    checkpointed to the shared folder (which also cuts their lineage)."""
    ensure_checkpoint_dir(spark)
    rows = prediction.roster_training_rows(
        _t(spark, data_dir, "game"), _t(spark, data_dir, "player_attributes"),
        _t(spark, data_dir, "game_inactive_players"), with_label=False,
        keep_label=True).checkpoint()
    model = prediction.fit_win_model(rows.where(F.col("home_win").isNotNull()),
                                     prediction.ROSTER_FEATURES)
    return prediction.scored_games(model, rows)


def impact_estimate(spark, data_dir):
    return prediction.impact_estimate(_t(spark, data_dir, "game"))


# --- loading and exports -------------------------------------------------

def load_league(spark, data_dir, out_dir: str | None = None):
    """Clean, type and store the nine league tables below ``out_dir``
    (default: ``league`` in the shared folder), in place of the earlier load,
    and register them as views; returns the rows read and written per
    table."""
    raw = read_league(spark, data_dir, LEAGUE_TABLES)
    return loading.load_league(spark, raw, out_dir or f"{shared_folder(spark)}/league")


def load_league_files(spark, csv_dir, out_dir: str | None = None):
    """Load the league from raw CSV files, one folder per table below
    ``csv_dir``, as ``load_league`` does from columnar tables; returns the
    stored games."""
    out_dir = out_dir or f"{shared_folder(spark)}/league-files"
    loading.load_league(spark, loading.read_league_files(spark, csv_dir, LEAGUE_TABLES), out_dir)
    stored = loading.open_league(spark, out_dir, LEAGUE_TABLES)["game"]
    return stored.select("game_id", "pts_home", "pts_away", "season_start", "game_date",
                         F.col("game_time").alias("game_seconds"), F.col("game_status_text").alias("status"))


def load_draft_combine(spark, csv_dir, out_dir: str | None = None):
    """Load the draft combine files in ``csv_dir/draft_combine`` like a league
    table: typed, without repeated lines, stored and registered as a view."""
    out_dir = out_dir or f"{shared_folder(spark)}/draft-combine"
    names = ("draft_combine",)
    loading.load_league(spark, loading.read_league_files(spark, csv_dir, names), out_dir)
    return loading.open_league(spark, out_dir, names)["draft_combine"]


def export_player_names_csv(spark, data_dir, out_path: str | None = None):
    """Write player snapshots as CSV with name commas removed; returns the
    rows read back from the written files."""
    out_path = out_path or new_run_folder(spark, "player-names-csv")
    text_exports.export_player_names(_t(spark, data_dir, "player_attributes"), out_path)
    return text_exports.read_player_names(spark, out_path)


# --- league tables ---------------------------------------------------------

def season_standings(spark, data_dir):
    return standings.season_standings(_t(spark, data_dir, "game"))


def head_to_head(spark, data_dir):
    return standings.head_to_head(_t(spark, data_dir, "game"))


def team_payroll_history(spark, data_dir):
    return team_rating.team_payroll_history(
        _t(spark, data_dir, "game"), _t(spark, data_dir, "player_salary"))


def official_home_bias(spark, data_dir):
    return officials.official_home_bias(
        _t(spark, data_dir, "game_officials"), _t(spark, data_dir, "game"))


def inactive_impact(spark, data_dir):
    return standings.inactive_impact(
        _t(spark, data_dir, "game"), _t(spark, data_dir, "game_inactive_players"),
        _t(spark, data_dir, "player_attributes"))


def home_advantage_by_season(spark, data_dir):
    return standings.home_advantage_by_season(_t(spark, data_dir, "game"))


def absence_spells(spark, data_dir):
    """How many games in a row each player missed for a team, and when."""
    return standings.absence_spells(
        _t(spark, data_dir, "game"), _t(spark, data_dir, "game_inactive_players"))


def season_team_ratings(spark, data_dir):
    """Every season's teams rated by margin and strength of schedule."""
    return standings.season_team_ratings(_t(spark, data_dir, "game"))


def league_totals(spark, data_dir):
    """League totals by season, team and side with every subtotal."""
    return totals.league_totals(_t(spark, data_dir, "game"))


# --- schedules ---------------------------------------------------------------

def rest_and_results(spark, data_dir):
    """Each team's results by days of rest before the game."""
    return schedule.rest_and_results(_t(spark, data_dir, "game"))


def form_before_game(spark, data_dir):
    """Both teams' form over the ten games before every game."""
    return schedule.form_before_game(_t(spark, data_dir, "game"))


def absence_cost(spark, data_dir):
    """What each team paid a player for the games missed in a season."""
    return schedule.absence_cost(*(_t(spark, data_dir, name) for name in (
        "game", "game_inactive_players", "player", "player_salary")))


def official_crews(spark, data_dir):
    """Which officials work together, and how their games differ."""
    return officials.official_crews(_t(spark, data_dir, "game_officials"), _t(spark, data_dir, "game"))


def team_names_by_era(spark, data_dir):
    """Whether teams bore the names that games and drafts give them."""
    return team_names.team_names_by_era(*(_t(spark, data_dir, name) for name in ("game", "draft", "team_history")))


def draft_return_by_team(spark, data_dir):
    """Which franchises draft better than their positions let expect."""
    return totals.draft_return_by_team(_t(spark, data_dir, "draft"), _t(spark, data_dir, "player_attributes"))


def roster_players_by_seasons(spark, data_dir, sketch_path: str | None = None):
    """Different players on a roster in every range of contract seasons; the
    seasons' summaries are stored at ``sketch_path``, and later questions can
    be answered from them."""
    sketch_path = sketch_path or new_run_folder(spark, "roster-sketches")
    players.roster_sketches(_t(spark, data_dir, "player_salary")).write.mode("errorifexists").parquet(sketch_path)
    return players.roster_players_by_seasons(spark.read.parquet(sketch_path))
