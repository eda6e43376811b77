"""Careers: people of the catalogue, and players over all their seasons."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pairs of people that one task counts, about.
TASK_PAIRS = 1_000_000


def _names(column: str) -> Column:
    """Distinct names of a comma-separated list, without outer spaces and empty entries."""
    names = F.transform(F.split(F.coalesce(column, F.lit("")), ","), lambda name: F.trim(name))
    return F.array_distinct(F.filter(names, lambda name: name != ""))


def catalog_people(titles: DataFrame) -> DataFrame:
    """Titles, active years and most frequent partner of everyone who directs or acts.

    A title has as many pairs as the square of its people, so titles are dealt
    to tasks by the number of their pairs, not by their size.
    """
    credited = lambda rows: (rows.select("release_year", _names("director").alias("directors"), _names("cast").alias("actors"))
                             .withColumn("people", F.array_union("directors", "actors")))
    size = F.size("people").cast("long")
    pairs = credited(titles).agg(F.sum(size * size)).first()[0] or 0
    credits = credited(titles.distinct())
    if pairs > TASK_PAIRS:
        credits = credits.repartition(math.ceil(pairs / TASK_PAIRS))
    named = credits.withColumn("person", F.explode("people"))
    count_in = lambda side: F.sum(F.array_contains(side, F.col("person")).cast("long"))
    profiles = named.groupBy("person").agg(
        F.count("*").alias("titles"), count_in("directors").alias("directed"), count_in("actors").alias("acted"),
        F.min("release_year").alias("first_year"), F.max("release_year").alias("last_year"))
    together = (named.select("person", F.explode("people").alias("partner")).where("person != partner")
                .groupBy("person", "partner").agg(F.count("*").alias("shared")))
    best = together.groupBy("person").agg(F.min(F.struct(-F.col("shared"), "partner")).alias("best"))
    return (profiles.join(best, "person", "left")
            .select(*profiles.columns, F.col("best.partner").alias("partner"),
                    F.coalesce(-F.col("best.col1"), F.lit(0)).alias("shared_titles")))


def _ratio(over: Column, under: Column) -> Column:
    return F.when(under != 0, over / under)


def player_careers(batting: DataFrame, bowling: DataFrame) -> DataFrame:
    """Batting and bowling figures per player and team over all seasons; ratios come from the sums."""
    overs = F.floor("ovr")
    bbi = F.split("bbi", "/")
    figures = F.struct((-bbi[0].cast("int")).alias("wickets"), bbi[1].cast("int").alias("runs"), "bbi")
    bats = batting.distinct().select(
        "player", "team", "season", "runs", "bf", (F.col("inns") - F.col("not_outs")).alias("outs"),
        F.regexp_extract("hs", r"\d+", 0).try_cast("int").alias("high"))
    bowls = bowling.distinct().select(
        "player", "team", "season", F.col("wkt").alias("wickets"), F.col("runs").alias("conceded"),
        (overs * 6 + F.round((F.col("ovr") - overs) * 10)).cast("long").alias("balls"),
        F.when(F.col("bbi").rlike(r"^\d+/\d+$"), figures).alias("best"))
    total = F.sum
    return (bats.unionByName(bowls, allowMissingColumns=True).groupBy("player", "team")
            .agg(F.countDistinct("season").alias("seasons"), total("runs").alias("runs"),
                 _ratio(total("runs"), total("outs")).alias("batting_avg"),
                 _ratio(100.0 * total("runs"), total("bf")).alias("strike_rate"), F.max("high").alias("high_score"),
                 total("wickets").alias("wickets"), total("balls").alias("balls"),
                 _ratio(6.0 * total("conceded"), total("balls")).alias("economy"), F.min("best")["bbi"].alias("best_bowling")))


# Reference SQL over views named ``titles``, ``batting`` and ``bowling``.
PEOPLE_PROFILES_SQL = """
WITH t AS (SELECT row_number() OVER () AS id, * FROM (SELECT DISTINCT * FROM titles)),
n AS (SELECT id, release_year AS y, trim(unnest(string_split(director, ',')), ' ') AS p, 1 AS d, 0 AS a FROM t UNION ALL
      SELECT id, release_year, trim(unnest(string_split("cast", ',')), ' '), 0, 1 FROM t),
k AS (SELECT id, p, any_value(y) AS y, max(d) AS d, max(a) AS a FROM n WHERE p <> '' GROUP BY 1, 2),
s AS (SELECT x.p, z.p AS q, count(*) AS c FROM k x JOIN k z ON x.id = z.id AND x.p <> z.p GROUP BY 1, 2),
b AS (SELECT p, q, c FROM s QUALIFY row_number() OVER (PARTITION BY p ORDER BY c DESC, q) = 1)
SELECT p AS person, count(*) AS titles, sum(d)::BIGINT AS directed, sum(a)::BIGINT AS acted, min(y) AS first_year,
       max(y) AS last_year, any_value(q) AS partner, coalesce(any_value(c), 0) AS shared_titles
FROM k LEFT JOIN b USING (p) GROUP BY p
"""
CAREER_FIGURES_SQL = r"""
WITH a AS (SELECT DISTINCT * FROM batting), o AS (SELECT DISTINCT * FROM bowling),
s AS (SELECT player, team, count(DISTINCT season) AS seasons
      FROM (SELECT player, team, season FROM a UNION SELECT player, team, season FROM o) GROUP BY 1, 2),
b AS (SELECT player, team, sum(runs)::BIGINT AS runs, sum(runs) / nullif(sum(inns - not_outs), 0) AS batting_avg,
             100.0 * sum(runs) / nullif(sum(bf), 0) AS strike_rate,
             max(try_cast(regexp_extract(hs, '\d+') AS INT)) AS high_score FROM a GROUP BY 1, 2),
w AS (SELECT player, team, sum(wkt)::BIGINT AS wickets, sum(floor(ovr) * 6 + round((ovr - floor(ovr)) * 10))::BIGINT AS balls,
             6.0 * sum(runs) / nullif(sum(floor(ovr) * 6 + round((ovr - floor(ovr)) * 10)), 0) AS economy FROM o GROUP BY 1, 2),
g AS (SELECT player, team, bbi AS best_bowling FROM o WHERE regexp_full_match(bbi, '\d+/\d+')
      QUALIFY row_number() OVER (PARTITION BY player, team ORDER BY split_part(bbi, '/', 1)::INT DESC,
                                 split_part(bbi, '/', 2)::INT) = 1)
SELECT s.player, s.team, seasons, runs, batting_avg, strike_rate, high_score, wickets, balls, economy, best_bowling
FROM s LEFT JOIN b ON s.player IS NOT DISTINCT FROM b.player AND s.team IS NOT DISTINCT FROM b.team
LEFT JOIN w ON s.player IS NOT DISTINCT FROM w.player AND s.team IS NOT DISTINCT FROM w.team
LEFT JOIN g ON s.player IS NOT DISTINCT FROM g.player AND s.team IS NOT DISTINCT FROM g.team
"""
