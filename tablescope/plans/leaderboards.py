"""Player and team leaderboards from season statistics sheets.

Sheets repeat some rows verbatim; a repeated row is one player season, so
candidates are the distinct rows. Ties are broken by player, team and season
so every board is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.text import last_word
from tablescope.plans.common import numbered_top

# Batting boards sort descending by any of these metrics.
BATTING_METRICS = ("runs", "avg", "sr", "sixes")
# Bowling boards: wickets sort descending, the rest ascending.
BOWLING_ASCENDING = ("eco", "avg", "sr")
BOWLING_METRICS = ("wkt",) + BOWLING_ASCENDING
KEYS = ("player", "team", "season")


def _key_order() -> list[Column]:
    return [F.col(k).asc() for k in KEYS]


def batting_order(metric: str = "runs") -> list[Column]:
    if metric not in BATTING_METRICS:
        raise ValueError(f"batting metric must be one of {BATTING_METRICS}")
    return [F.col(metric).desc_nulls_last()] + _key_order()


def bowling_order(metric: str = "eco") -> list[Column]:
    if metric not in BOWLING_METRICS:
        raise ValueError(f"bowling metric must be one of {BOWLING_METRICS}")
    if metric == "wkt":
        return [F.col("wkt").desc_nulls_last()] + _key_order()
    return [F.col(metric).asc_nulls_last(), F.col("wkt").desc_nulls_last()] + _key_order()


def batting_leaderboard(batting: DataFrame, metric: str = "runs", k: int = 10) -> DataFrame:
    """Top k distinct batting seasons by ``metric`` with percent of the leader."""
    top = numbered_top(batting.distinct(), batting_order(metric), k)
    leader = F.first(metric).over(Window.orderBy("position"))
    return top.select("position", *KEYS, metric,
                      (F.lit(100.0) * F.try_divide(F.col(metric).cast("double"), leader)).alias("pct_of_leader"))


def bowling_leaderboard(bowling: DataFrame, metric: str = "eco", k: int = 10) -> DataFrame:
    """Top k distinct bowling seasons by ``metric`` (economy lowest first)."""
    top = numbered_top(bowling.distinct(), bowling_order(metric), k)
    cols = [metric] if metric == "wkt" else [metric, "wkt"]
    return top.select("position", *KEYS, *cols)


def _award(df: DataFrame, name: str, metric: str, highest: bool, qualifies: Column | None) -> DataFrame:
    cand = df if qualifies is None else df.filter(qualifies)
    cand = cand.filter(F.col(metric).isNotNull())
    order = [F.col(metric).desc() if highest else F.col(metric).asc()] + _key_order()
    return cand.orderBy(*order).limit(1).select(
        F.lit(name).alias("award"), *KEYS, F.col(metric).cast("double").alias("value"))


def qualified_leaders(batting: DataFrame, bowling: DataFrame, min_runs: int = 200,
                      min_wickets: int = 15) -> DataFrame:
    """Season awards; ties go to the smallest player, team, season."""
    bat, bowl = batting.distinct(), bowling.distinct()
    return (_award(bat, "most_runs", "runs", True, None)
            .unionByName(_award(bat, "best_strike_rate", "sr", True, F.col("runs") >= min_runs))
            .unionByName(_award(bowl, "most_wickets", "wkt", True, None))
            .unionByName(_award(bowl, "best_economy", "eco", False, F.col("wkt") >= min_wickets)))


def team_totals(teams: DataFrame, batting: DataFrame, bowling: DataFrame) -> DataFrame:
    """Runs and wickets per listed team, zero where a team has no rows.

    Both sides are aggregated to one row per team before the join; teams not
    in the team list (such as placeholders) drop out of the left join.
    """
    runs = batting.distinct().groupBy("team").agg(F.sum("runs").alias("runs"))
    wkts = bowling.distinct().groupBy("team").agg(F.sum("wkt").alias("wickets"))
    listed = teams.select("team")
    return (listed.join(runs, "team", "left").join(wkts, "team", "left")
            .select("team", F.coalesce("runs", F.lit(0)).cast("bigint").alias("runs"),
                    F.coalesce("wickets", F.lit(0)).cast("bigint").alias("wickets")))


def boundary_breakdown(batting: DataFrame, k: int = 15) -> DataFrame:
    """Fours and sixes of the top k run scorers, labelled by last name."""
    top = numbered_top(batting.distinct(), batting_order("runs"), k)
    kinds = F.array(
        F.struct(F.lit("fours").alias("kind"), F.col("fours").cast("int").alias("count")),
        F.struct(F.lit("sixes").alias("kind"), F.col("sixes").cast("int").alias("count")),
    )
    return top.select("position", last_word(F.col("player")).alias("last_name"),
                      F.explode(kinds).alias("s")).select("position", "last_name", "s.kind", "s.count")


def player_metric_pairs(batting: DataFrame, bowling: DataFrame, k: int = 15) -> DataFrame:
    """(average, strike rate) of the top k batters; (economy, strike rate) of the top k bowlers."""
    bat = numbered_top(batting.distinct(), batting_order("runs"), k).select(
        F.lit("batting").alias("chart"), "position", "player",
        F.col("avg").cast("double").alias("x"), F.col("sr").cast("double").alias("y"))
    bowl = numbered_top(bowling.distinct(), bowling_order("wkt"), k).select(
        F.lit("bowling").alias("chart"), "position", "player",
        F.col("eco").cast("double").alias("x"), F.col("sr").cast("double").alias("y"))
    return bat.unionByName(bowl)


# Reference SQL for the boards above, over views ``batting``, ``bowling`` and ``teams``.
TOP_TEN_RUN_SEASONS_SQL = """
WITH b AS (SELECT DISTINCT * FROM batting),
r AS (SELECT row_number() OVER (ORDER BY runs DESC NULLS LAST, player, team, season)::INT AS position,
             player, team, season, runs FROM b)
SELECT position, player, team, season, runs,
       (100.0 * runs / (SELECT runs FROM r WHERE position = 1))::DOUBLE AS pct_of_leader
FROM r WHERE position <= 10
"""

TOP_TEN_ECONOMY_SEASONS_SQL = """
WITH b AS (SELECT DISTINCT * FROM bowling)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY eco ASC NULLS LAST, wkt DESC NULLS LAST, player, team, season)::INT AS position,
         player, team, season, eco, wkt FROM b) WHERE position <= 10
"""

SEASON_AWARDS_SQL = """
WITH bat AS (SELECT DISTINCT * FROM batting), bowl AS (SELECT DISTINCT * FROM bowling)
(SELECT 'most_runs' AS award, player, team, season, runs::DOUBLE AS value FROM bat WHERE runs IS NOT NULL
 ORDER BY runs DESC, player, team, season LIMIT 1)
UNION ALL
(SELECT 'best_strike_rate', player, team, season, sr::DOUBLE FROM bat WHERE runs >= 200 AND sr IS NOT NULL
 ORDER BY sr DESC, player, team, season LIMIT 1)
UNION ALL
(SELECT 'most_wickets', player, team, season, wkt::DOUBLE FROM bowl WHERE wkt IS NOT NULL
 ORDER BY wkt DESC, player, team, season LIMIT 1)
UNION ALL
(SELECT 'best_economy', player, team, season, eco::DOUBLE FROM bowl WHERE wkt >= 15 AND eco IS NOT NULL
 ORDER BY eco ASC, player, team, season LIMIT 1)
"""

TEAM_RUNS_AND_WICKETS_SQL = """
WITH r AS (SELECT team, sum(runs) AS runs FROM (SELECT DISTINCT * FROM batting) GROUP BY team),
w AS (SELECT team, sum(wkt) AS wickets FROM (SELECT DISTINCT * FROM bowling) GROUP BY team)
SELECT t.team, coalesce(r.runs, 0)::BIGINT AS runs, coalesce(w.wickets, 0)::BIGINT AS wickets
FROM teams t LEFT JOIN r USING (team) LEFT JOIN w USING (team)
"""

BOUNDARIES_OF_TOP_SCORERS_SQL = """
WITH b AS (SELECT DISTINCT * FROM batting),
r AS (SELECT row_number() OVER (ORDER BY runs DESC NULLS LAST, player, team, season)::INT AS position, * FROM b)
SELECT position, CASE WHEN strpos(player, ' ') > 0 THEN split_part(player, ' ', -1) ELSE player END AS last_name,
       'fours' AS kind, fours::INT AS count FROM r WHERE position <= 15
UNION ALL
SELECT position, CASE WHEN strpos(player, ' ') > 0 THEN split_part(player, ' ', -1) ELSE player END,
       'sixes', sixes::INT FROM r WHERE position <= 15
"""

SCATTER_PAIRS_SQL = """
WITH bat AS (SELECT row_number() OVER (ORDER BY runs DESC NULLS LAST, player, team, season)::INT AS position, *
             FROM (SELECT DISTINCT * FROM batting)),
bowl AS (SELECT row_number() OVER (ORDER BY wkt DESC NULLS LAST, player, team, season)::INT AS position, *
         FROM (SELECT DISTINCT * FROM bowling))
SELECT 'batting' AS chart, position, player, avg::DOUBLE AS x, sr::DOUBLE AS y FROM bat WHERE position <= 15
UNION ALL
SELECT 'bowling', position, player, eco::DOUBLE, sr::DOUBLE FROM bowl WHERE position <= 15
"""
