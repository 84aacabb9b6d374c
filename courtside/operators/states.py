"""Salary paid per state, three ways: an exact team lookup, franchise cities
found inside team names, and ordered name rules."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions import round_ratio
from courtside.operators.lookups import broadcast_lookup, computed_lookup

DEFAULT_SLUGS = ("2020-21", "2021-22")

# Default team-to-state lookup: full team name and two-letter state or
# province code, one pair per team of the 30-team league.
TEAM_STATES = (
    ("Atlanta Hawks", "GA"), ("Boston Celtics", "MA"), ("Brooklyn Nets", "NY"),
    ("Charlotte Hornets", "NC"), ("Chicago Bulls", "IL"), ("Cleveland Cavaliers", "OH"),
    ("Dallas Mavericks", "TX"), ("Denver Nuggets", "CO"), ("Detroit Pistons", "MI"),
    ("Golden State Warriors", "CA"), ("Houston Rockets", "TX"), ("Indiana Pacers", "IN"),
    ("LA Clippers", "CA"), ("Los Angeles Lakers", "CA"), ("Memphis Grizzlies", "TN"),
    ("Miami Heat", "FL"), ("Milwaukee Bucks", "WI"), ("Minnesota Timberwolves", "MN"),
    ("New Orleans Pelicans", "LA"), ("New York Knicks", "NY"),
    ("Oklahoma City Thunder", "OK"), ("Orlando Magic", "FL"),
    ("Philadelphia 76ers", "PA"), ("Phoenix Suns", "AZ"),
    ("Portland Trail Blazers", "OR"), ("Sacramento Kings", "CA"),
    ("San Antonio Spurs", "TX"), ("Toronto Raptors", "ON"), ("Utah Jazz", "UT"),
    ("Washington Wizards", "DC"),
)

# Default franchise-city-to-state names. A city missing here is its own state.
CITY_STATES = (
    ("Los Angeles", "California"), ("Golden State", "California"),
    ("Sacramento", "California"), ("San Antonio", "Texas"), ("Dallas", "Texas"),
    ("Houston", "Texas"), ("Miami", "Florida"), ("Orlando", "Florida"),
    ("New York", "New York"), ("Brooklyn", "New York"), ("Chicago", "Illinois"),
    ("Boston", "Massachusetts"), ("Philadelphia", "Pennsylvania"),
    ("Detroit", "Michigan"), ("Atlanta", "Georgia"), ("Washington", "D.C."),
    ("Charlotte", "North Carolina"), ("Milwaukee", "Wisconsin"),
    ("Indiana", "Indiana"), ("Cleveland", "Ohio"), ("Toronto", "Ontario"),
    ("Denver", "Colorado"), ("Utah", "Utah"), ("Oklahoma City", "Oklahoma"),
    ("Portland", "Oregon"), ("Seattle", "Washington"), ("Minnesota", "Minnesota"),
    ("New Orleans", "Louisiana"), ("Memphis", "Tennessee"), ("Phoenix", "Arizona"),
)

# Default ordered name rules: the first substring found in a team name gives
# its state; names matching none are left out.
STATE_RULES = (
    ("Lakers", "California"), ("Clippers", "California"), ("Warriors", "California"),
    ("Kings", "California"), ("Spurs", "Texas"), ("Mavericks", "Texas"),
    ("Rockets", "Texas"), ("Heat", "Florida"), ("Magic", "Florida"),
    ("Knicks", "New York"), ("Nets", "New York"), ("Bulls", "Illinois"),
    ("Celtics", "Massachusetts"),
)


def _pairs(spark, pairs, schema: str) -> DataFrame:
    if isinstance(pairs, DataFrame):
        return pairs
    return spark.createDataFrame([tuple(p) for p in pairs], schema)


def _salary_rows(salary: DataFrame, slugs: Iterable[str], on_roster: bool) -> DataFrame:
    rows = salary.where(F.col("slug_season").isin(list(slugs)))
    if on_roster:
        rows = rows.where((F.col("is_on_roster") == F.lit(True)) & F.col("value").isNotNull())
    return rows.select("name_team", "name_player", "value")


def state_payroll_by_lookup(salary: DataFrame, team_states=TEAM_STATES,
                            slugs: Iterable[str] = DEFAULT_SLUGS, k: int = 5) -> DataFrame:
    """The ``k`` states paid the most through an exact team-name lookup
    (any roster status); teams missing from the lookup drop out."""
    lookup = _pairs(salary.sparkSession, team_states, "team string, state string")
    lookup = lookup.select(F.col("team").alias("name_team"), "state").dropDuplicates(["name_team"])
    return (_salary_rows(salary, slugs, on_roster=False).join(lookup, "name_team")
            .groupBy("state").agg(F.sum("value").cast("decimal(22,2)").alias("total_salary"))
            .orderBy(F.desc_nulls_last("total_salary"), F.asc_nulls_last("state"))
            .limit(k))


def team_states_by_city(salary_teams: DataFrame, team_attributes: DataFrame,
                        city_states=CITY_STATES) -> DataFrame:
    """``name_team, state`` for every (team name, city) where a distinct
    franchise city occurs inside the team name (case-sensitive); a name can
    contain several cities.

    Only the distinct team names meet the distinct franchise cities (one per
    franchise), so the substring test runs as a small broadcast nested loop
    with the city list broadcast once its size is checked; the salary rows
    then join back on the exact name.
    """
    spark = team_attributes.sparkSession
    states = _pairs(spark, city_states, "city string, state string").dropDuplicates(["city"])
    cities = (team_attributes.select("city").distinct()
              .join(states, "city", "left")
              .select("city", F.coalesce("state", "city").alias("state")).distinct())
    return (salary_teams.join(broadcast_lookup(cities), F.col("name_team").contains(F.col("city")))
            .select("name_team", "city", "state"))


def _rows_by_city(salary, team_attributes, city_states, slugs) -> DataFrame:
    rows = _salary_rows(salary, slugs, on_roster=True)
    mapping = team_states_by_city(rows.select("name_team").distinct(),
                                  team_attributes, city_states)
    return rows.join(computed_lookup(mapping), "name_team")


def state_payroll_by_city(salary: DataFrame, team_attributes: DataFrame,
                          city_states=CITY_STATES, slugs: Iterable[str] = DEFAULT_SLUGS,
                          k: int = 5) -> DataFrame:
    """The ``k`` states paying the most on-roster salary, a salary row
    counting once for each franchise city inside its team name."""
    per_state = (_rows_by_city(salary, team_attributes, city_states, slugs)
                 .groupBy("state")
                 .agg(F.sum("value").alias("_sum"), F.count(F.lit(1)).alias("_rows"),
                      F.count_distinct("name_player").alias("total_players")))
    return (per_state.orderBy(F.desc_nulls_last("_sum"), F.asc_nulls_last("state"))
            .limit(k)
            .select("state",
                    F.round("_sum", 0).cast("decimal(23,0)").alias("total_salary_paid"),
                    "total_players",
                    round_ratio(F.col("_sum"), F.col("_rows"), 0).cast("decimal(11,0)")
                    .alias("avg_salary_per_player")))


def state_players_approx(salary: DataFrame, team_attributes: DataFrame,
                         city_states=CITY_STATES, slugs: Iterable[str] = DEFAULT_SLUGS,
                         rsd: float = 0.02) -> DataFrame:
    """Approximate distinct on-roster players per state (HyperLogLog++ with
    relative standard deviation ``rsd``). Sketches merge map-side, so the
    count needs no shuffle of player names."""
    return (_rows_by_city(salary, team_attributes, city_states, slugs)
            .groupBy("state")
            .agg(F.approx_count_distinct("name_player", rsd).alias("players")))


def team_states_by_rules(salary_teams: DataFrame, rules=STATE_RULES) -> DataFrame:
    """``name_team, state``: each team name takes the state of the first rule
    (in list order, or by ascending ``priority`` for a rule frame with
    ``priority, substring, state``) whose substring it contains.

    Distinct team names meet the rule list in a nested loop, broadcast when
    the list's size is checked to be small; the winning rule per name is a
    top-1 aggregate.
    """
    spark = salary_teams.sparkSession
    if not isinstance(rules, DataFrame):
        rules = spark.createDataFrame(
            [(i, sub, state) for i, (sub, state) in enumerate(rules)],
            "priority int, substring string, state string")
    matches = salary_teams.join(broadcast_lookup(rules),
                                F.col("name_team").contains(F.col("substring")))
    return (matches.groupBy("name_team")
            .agg(F.min_by("state", "priority").alias("state")))


def state_payroll_by_rules(salary: DataFrame, rules=STATE_RULES,
                           slugs: Iterable[str] = DEFAULT_SLUGS, k: int = 5) -> DataFrame:
    """The ``k`` states paying the most on-roster salary, each team name
    taking the state of the first rule whose substring it contains; names
    matching no rule are left out."""
    rows = _salary_rows(salary, slugs, on_roster=True)
    mapping = team_states_by_rules(rows.select("name_team").distinct(), rules)
    return (rows.join(computed_lookup(mapping), "name_team")
            .groupBy("state").agg(F.sum("value").alias("_sum"))
            .orderBy(F.desc_nulls_last("_sum"), F.asc_nulls_last("state"))
            .limit(k)
            .select("state", F.round("_sum", 0).cast("decimal(23,0)").alias("total_salary_paid")))
