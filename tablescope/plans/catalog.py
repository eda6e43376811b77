"""Content-catalogue analytics over a raw title export.

The export keeps lists in text: several countries and genres per title, and a
duration that reads ``N min`` for movies or ``N Season(s)`` for shows.
``with_catalog_fields`` derives the first country, the first genre, the
runtime and the season count once, as column expressions, and every report
builds on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.numbers import round_half_up
from tablescope.functions.text import first_entry, leading_int
from tablescope.plans.common import numbered_top

MOVIE = "Movie"
SHOW = "TV Show"
# Release eras of the filter: label -> (first year, last year), inclusive.
ERAS = {"pre2010": (None, 2009), "2010s": (2010, 2017), "recent": (2018, None)}
# Right-closed release-year buckets: (bucket, label, last year of the bucket).
YEAR_BUCKETS = [(0, "<=1990", 1990), (1, "1991-2000", 2000), (2, "2001-2010", 2010),
                (3, "2011-2015", 2015), (4, "2016-2018", 2018), (5, "2019+", None)]
DATE_ADDED_FORMAT = "MMMM d, yyyy"


def with_catalog_fields(titles: DataFrame) -> DataFrame:
    """Adds ``country1``, ``genre``, ``runtime`` and ``seasons``."""
    duration = F.col("duration")
    return titles.select(
        "*",
        first_entry(F.col("country")).alias("country1"),
        first_entry(F.col("listed_in")).alias("genre"),
        F.when(F.col("type") == MOVIE, leading_int(duration, r" min")).alias("runtime"),
        F.when(F.col("type") == SHOW, leading_int(duration, r" Season")).alias("seasons"),
    )


def catalog_filter(titles: DataFrame, type_: str | None = None, rating: str | None = None,
                   country: str | None = None, era: str | None = None) -> DataFrame:
    """Titles matching every set condition (exact, case-sensitive)."""
    t = with_catalog_fields(titles)
    cond = F.lit(True)
    if type_ is not None:
        cond &= F.col("type") == type_
    if rating is not None:
        cond &= F.col("rating") == rating
    if country is not None:
        cond &= F.col("country1") == country
    if era is not None:
        first, last = ERAS[era]
        if first is not None:
            cond &= F.col("release_year") >= first
        if last is not None:
            cond &= F.col("release_year") <= last
    return t.filter(cond).select(
        "show_id", "type", "title", "rating", F.col("country1").alias("country"), "genre",
        "release_year", "runtime", "seasons",
    )


def catalog_kpis(titles: DataFrame) -> DataFrame:
    """One row: titles, movies, shows, whole percents and movie runtime figures."""
    t = with_catalog_fields(titles)
    n = F.count(F.lit(1))
    movies = F.count_if(F.col("type") == MOVIE)
    shows = F.count_if(F.col("type") == SHOW)

    def whole_pct(part):
        return F.coalesce(round_half_up(F.try_divide(F.lit(100.0) * part, n)), F.lit(0)).cast("int")

    return t.agg(
        n.cast("bigint").alias("titles"),
        movies.cast("bigint").alias("movies"),
        shows.cast("bigint").alias("shows"),
        whole_pct(movies).alias("movie_pct"),
        whole_pct(shows).alias("show_pct"),
        F.coalesce(round_half_up(F.avg("runtime")), F.lit(0)).cast("int").alias("mean_runtime"),
        F.coalesce(F.min("runtime"), F.lit(0)).cast("int").alias("min_runtime"),
        F.coalesce(F.max("runtime"), F.lit(0)).cast("int").alias("max_runtime"),
    )


def _ranked_counts(df: DataFrame, key: str, out: str, k: int | None) -> DataFrame:
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).cast("bigint").alias("titles"))
    top = numbered_top(counts, [F.col("titles").desc(), F.col(key).asc()], k)
    return top.select("position", F.col(key).alias(out), "titles")


def catalog_top_genres(titles: DataFrame, k: int = 7) -> DataFrame:
    """The k most common first genres, numbered."""
    return _ranked_counts(with_catalog_fields(titles), "genre", "genre", k)


def catalog_ratings(titles: DataFrame) -> DataFrame:
    """Titles per non-null rating text, most common first."""
    return _ranked_counts(titles, "rating", "rating", None)


def catalog_countries(titles: DataFrame) -> DataFrame:
    """Titles per first listed country, most common first."""
    return _ranked_counts(with_catalog_fields(titles), "country1", "country", None)


def catalog_seasons(titles: DataFrame) -> DataFrame:
    """Shows per season count, labelled '1 Season' or 'N Seasons', ascending."""
    t = with_catalog_fields(titles).filter((F.col("type") == SHOW) & F.col("seasons").isNotNull())
    counts = t.groupBy("seasons").agg(F.count(F.lit(1)).cast("bigint").alias("shows"))
    label = F.when(F.col("seasons") == 1, F.lit("1 Season")).otherwise(
        F.concat(F.col("seasons").cast("string"), F.lit(" Seasons")))
    return counts.select(F.col("seasons").cast("int"), label.alias("label"), "shows").orderBy("seasons")


def catalog_year_buckets(titles: DataFrame) -> DataFrame:
    """Titles per right-closed release-year bucket, zero-filled, with shares."""
    spark = titles.sparkSession
    year = F.col("release_year")
    bucket = None
    for b, _, last in YEAR_BUCKETS:
        if last is None:
            bucket = bucket.otherwise(F.lit(b))
        else:
            bucket = F.when(year <= last, F.lit(b)) if bucket is None else bucket.when(year <= last, F.lit(b))
    counts = titles.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("titles"))
    spine = spark.createDataFrame([(b, label) for b, label, _ in YEAR_BUCKETS], "bucket int, label string")
    joined = spine.join(F.broadcast(counts), "bucket", "left").select(
        "bucket", "label", F.coalesce("titles", F.lit(0)).cast("bigint").alias("titles"))
    total = F.sum("titles").over(Window.partitionBy())
    return joined.select(
        "bucket", "label", "titles",
        F.coalesce(F.try_divide(F.lit(100.0) * F.col("titles"), total), F.lit(0.0)).alias("pct"),
    ).orderBy("bucket")


def catalog_daily_additions(titles: DataFrame) -> DataFrame:
    """Titles added per day (days with none are not listed) and the peak day.

    The peak is found with one ``max_by`` over the per-day counts, evaluated as
    a scalar subquery, so no window gathers all days into one task.
    """
    day = F.try_to_date(F.trim(F.col("date_added")), DATE_ADDED_FORMAT)
    daily = (titles.select(day.alias("day")).filter(F.col("day").isNotNull())
             .groupBy("day").agg(F.count(F.lit(1)).cast("bigint").alias("titles")))
    # Most titles first, then the earliest day.
    peak = daily.agg(F.max_by("day", F.struct(F.col("titles"), -F.unix_date(F.col("day"))))).scalar()
    return daily.select("day", "titles", (F.col("day") == peak).alias("is_peak"))


_DERIVED_SQL = """
WITH t AS (
  SELECT *, trim(split_part(country, ',', 1)) AS country1, trim(split_part(listed_in, ',', 1)) AS genre,
         CASE WHEN type = 'Movie' AND regexp_matches(duration, '^\\s*[0-9]+ min')
              THEN regexp_extract(duration, '^\\s*([0-9]+) min', 1)::INT END AS runtime,
         CASE WHEN type = 'TV Show' AND regexp_matches(duration, '^\\s*[0-9]+ Season')
              THEN regexp_extract(duration, '^\\s*([0-9]+) Season', 1)::INT END AS seasons
  FROM titles)
"""

# Reference SQL for the reports above, over a view named ``titles``.
FILTERED_INDIAN_TVMA_MOVIES_2010S_SQL = _DERIVED_SQL + """
SELECT show_id, type, title, rating, country1 AS country, genre, release_year, runtime, seasons FROM t
WHERE type = 'Movie' AND rating = 'TV-MA' AND country1 = 'India' AND release_year BETWEEN 2010 AND 2017
"""

HEADLINE_FIGURES_SQL = _DERIVED_SQL + """
SELECT count(*)::BIGINT AS titles,
       count(*) FILTER (WHERE type = 'Movie')::BIGINT AS movies,
       count(*) FILTER (WHERE type = 'TV Show')::BIGINT AS shows,
       coalesce(floor(100.0 * count(*) FILTER (WHERE type = 'Movie') / nullif(count(*), 0) + 0.5), 0)::INT AS movie_pct,
       coalesce(floor(100.0 * count(*) FILTER (WHERE type = 'TV Show') / nullif(count(*), 0) + 0.5), 0)::INT AS show_pct,
       coalesce(floor(avg(runtime) + 0.5), 0)::INT AS mean_runtime,
       coalesce(min(runtime), 0)::INT AS min_runtime,
       coalesce(max(runtime), 0)::INT AS max_runtime
FROM t
"""

TOP_SEVEN_GENRES_SQL = _DERIVED_SQL + """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, genre ASC)::INT AS position, genre, count(*)::BIGINT AS titles
  FROM t WHERE genre IS NOT NULL GROUP BY genre) WHERE position <= 7
"""

TITLES_PER_RATING_SQL = """
SELECT row_number() OVER (ORDER BY count(*) DESC, rating ASC)::INT AS position, rating, count(*)::BIGINT AS titles
FROM titles WHERE rating IS NOT NULL GROUP BY rating
"""

TITLES_PER_COUNTRY_SQL = _DERIVED_SQL + """
SELECT row_number() OVER (ORDER BY count(*) DESC, country1 ASC)::INT AS position, country1 AS country,
       count(*)::BIGINT AS titles
FROM t WHERE country1 IS NOT NULL GROUP BY country1
"""

SHOWS_PER_SEASON_COUNT_SQL = _DERIVED_SQL + """
SELECT seasons::INT AS seasons, CASE WHEN seasons = 1 THEN '1 Season' ELSE seasons || ' Seasons' END AS label,
       count(*)::BIGINT AS shows
FROM t WHERE type = 'TV Show' AND seasons IS NOT NULL GROUP BY seasons
"""

RELEASE_YEAR_BUCKETS_SQL = """
WITH b AS (SELECT * FROM (VALUES (0, '<=1990'), (1, '1991-2000'), (2, '2001-2010'), (3, '2011-2015'),
                                 (4, '2016-2018'), (5, '2019+')) v(bucket, label)),
c AS (
  SELECT CASE WHEN release_year <= 1990 THEN 0 WHEN release_year <= 2000 THEN 1 WHEN release_year <= 2010 THEN 2
              WHEN release_year <= 2015 THEN 3 WHEN release_year <= 2018 THEN 4 ELSE 5 END AS bucket,
         count(*) AS titles
  FROM titles GROUP BY 1)
SELECT b.bucket::INT AS bucket, b.label, coalesce(c.titles, 0)::BIGINT AS titles,
       coalesce(100.0 * coalesce(c.titles, 0) / nullif((SELECT count(*) FROM titles), 0), 0)::DOUBLE AS pct
FROM b LEFT JOIN c USING (bucket)
"""

DAILY_ADDITIONS_SQL = """
WITH d AS (
  SELECT try_strptime(trim(date_added), '%B %-d, %Y')::DATE AS day FROM titles
), c AS (SELECT day, count(*)::BIGINT AS titles FROM d WHERE day IS NOT NULL GROUP BY day)
SELECT day, titles, day = (SELECT day FROM c ORDER BY titles DESC, day ASC LIMIT 1) AS is_peak FROM c
"""
