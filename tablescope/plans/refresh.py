"""Dashboard refresh: recompute every chart table of a dashboard and publish them together.

Each refresh writes all chart tables into a new version folder
``<out_dir>/version=<id>/<chart>``. Only when every table is written does it
add the version to ``<out_dir>/_published``, whose latest entry counts, so readers
switch from the previous refresh to the new one as a whole, with no gap between. Earlier
version folders are left in place for the owner's retention policy.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.plans import catalog, leaderboards, retail, rides, transactions
from tablescope.session import shared_root


def publish_refresh(spark: SparkSession, charts: Mapping[str, DataFrame], out_dir: str) -> DataFrame:
    """Write every chart, publish the version, return (chart, rows) of the written tables."""
    out_dir = out_dir.rstrip("/")
    version = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    base = f"{out_dir}/version={version}"
    counts = []
    for name, df in charts.items():
        path = f"{base}/{name}"
        df.write.mode("errorifexists").parquet(path)
        counts.append((name, spark.read.parquet(path).count()))
    (spark.createDataFrame([(version,)], "value string").coalesce(1)
     .write.mode("append").text(f"{out_dir}/_published"))
    return spark.createDataFrame(counts, "chart string, rows bigint")


def current_refresh(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The chart tables of the published refresh, by chart name."""
    out_dir = out_dir.rstrip("/")
    version = spark.read.text(f"{out_dir}/_published").agg(F.max("value")).first()[0]
    base = f"{out_dir}/version={version}"
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(base)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in fs.listStatus(jvm_path) if s.isDirectory()]
    return {n: spark.read.parquet(f"{base}/{n}") for n in sorted(names)}


def _shared(df: DataFrame) -> DataFrame:
    """A small aggregate several charts read: written once to the checkpoint folder.

    Checkpointing (rather than caching) keeps the refresh correct when an
    executor is lost, and cuts the lineage back to the fact table.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def transaction_charts(txn: DataFrame) -> dict[str, DataFrame]:
    """All flagged-transaction charts from one flag cube plus the record list."""
    cube = _shared(transactions.flag_cube(transactions.txn_filter(txn)))
    flagged = cube.agg(F.coalesce(F.sum(F.when(F.col("is_anomaly") == 1, F.col("rows"))), F.lit(0))
                       .cast("bigint")).scalar()
    return {
        "txn_kpis": transactions.kpis_from_cube(cube),
        "txn_by_hour": transactions.hours_from_cube(cube),
        "txn_amount_histogram": transactions.histogram_from_cube(cube),
        "txn_by_age_band": transactions.bands_from_cube(cube),
        "txn_by_day": transactions.days_from_cube(cube),
        "txn_records": transactions.txn_records(transactions.txn_filter(txn, flag=1), total=flagged),
    }


def catalog_charts(titles: DataFrame) -> dict[str, DataFrame]:
    return {
        "catalog_kpis": catalog.catalog_kpis(titles),
        "catalog_top_genres": catalog.catalog_top_genres(titles),
        "catalog_ratings": catalog.catalog_ratings(titles),
        "catalog_countries": catalog.catalog_countries(titles),
        "catalog_seasons": catalog.catalog_seasons(titles),
        "catalog_year_buckets": catalog.catalog_year_buckets(titles),
        "catalog_daily_additions": catalog.catalog_daily_additions(titles),
    }


def retail_charts(lines: DataFrame, month_from: str = "2022-03", month_to: str = "2022-11") -> dict[str, DataFrame]:
    """Monthly and country charts from one (month, country) cube; KPIs, products and customers scan the lines."""
    cube = _shared(retail.month_country_cube(lines))
    return {
        "retail_kpis": retail.retail_kpis(lines, month_from, month_to),
        "retail_monthly_revenue": retail.retail_monthly_revenue(lines, cube),
        "retail_mom_growth": retail.retail_mom_growth(lines, cube),
        "retail_country_revenue": retail.retail_country_revenue(lines, cube=cube),
        "retail_top_products": retail.retail_top_products(lines),
        "retail_country_mix": retail.retail_country_mix(lines, cube=cube),
        "retail_peak_trough": retail.retail_peak_trough(lines, cube=cube),
        "retail_customer_spend": retail.retail_customer_spend(lines, cube),
    }


def ride_charts(bookings: DataFrame) -> dict[str, DataFrame]:
    """Every ride chart but the pickup ranking from one (vehicle, month, hour, payment) cube."""
    cube = _shared(rides.ride_cube(bookings))
    return {
        "ride_kpis": rides.kpis_from_cube(cube),
        "ride_monthly_revenue": rides.monthly_from_cube(cube),
        "ride_by_hour": rides.hours_from_cube(cube),
        "ride_vehicle_share": rides.share_from_cube(cube),
        "ride_payment_mix": rides.payments_from_cube(cube),
        "ride_value_by_vehicle": rides.values_from_cube(cube),
        "ride_top_pickups": rides.ride_top_pickups(bookings),
    }


def leaderboard_charts(teams: DataFrame, batting: DataFrame, bowling: DataFrame) -> dict[str, DataFrame]:
    return {
        "batting_leaderboard": leaderboards.batting_leaderboard(batting),
        "bowling_leaderboard": leaderboards.bowling_leaderboard(bowling),
        "qualified_leaders": leaderboards.qualified_leaders(batting, bowling),
        "team_totals": leaderboards.team_totals(teams, batting, bowling),
        "boundary_breakdown": leaderboards.boundary_breakdown(batting),
        "player_metric_pairs": leaderboards.player_metric_pairs(batting, bowling),
    }


def chart_row_counts(charts: Mapping[str, DataFrame]) -> DataFrame:
    """(chart, rows) computed directly, for comparing with a published refresh."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(n).alias("chart"), "rows")
             for n, df in charts.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _count_sql(charts: Mapping[str, str]) -> str:
    return " UNION ALL ".join(f"SELECT '{name}' AS chart, (SELECT count(*) FROM ({sql}))::BIGINT AS rows"
                              for name, sql in charts.items())


# Reference SQL: the row count of every chart of each refresh.
TRANSACTION_CHART_ROWS_SQL = _count_sql({
    "txn_kpis": transactions.HEADLINE_FIGURES_SQL, "txn_by_hour": transactions.COUNTS_BY_HOUR_SQL,
    "txn_amount_histogram": transactions.AMOUNT_BIN_COUNTS_SQL, "txn_by_age_band": transactions.AGE_BAND_COUNTS_SQL,
    "txn_by_day": transactions.COUNTS_BY_DAY_SQL, "txn_records": transactions.FIRST_FLAGGED_RECORDS_SQL})

CATALOG_CHART_ROWS_SQL = _count_sql({
    "catalog_kpis": catalog.HEADLINE_FIGURES_SQL, "catalog_top_genres": catalog.TOP_SEVEN_GENRES_SQL,
    "catalog_ratings": catalog.TITLES_PER_RATING_SQL, "catalog_countries": catalog.TITLES_PER_COUNTRY_SQL,
    "catalog_seasons": catalog.SHOWS_PER_SEASON_COUNT_SQL, "catalog_year_buckets": catalog.RELEASE_YEAR_BUCKETS_SQL,
    "catalog_daily_additions": catalog.DAILY_ADDITIONS_SQL})

RETAIL_CHART_ROWS_SQL = _count_sql({
    "retail_kpis": retail.HEADLINE_FIGURES_MAR_NOV_2022_SQL, "retail_monthly_revenue": retail.MONTHLY_REVENUE_SQL,
    "retail_mom_growth": retail.MONTH_OVER_MONTH_GROWTH_SQL,
    "retail_country_revenue": retail.LEADING_COUNTRY_REVENUE_SQL,
    "retail_top_products": retail.TOP_TEN_PRODUCTS_SQL, "retail_country_mix": retail.COUNTRY_MIX_SQL,
    "retail_peak_trough": retail.PEAK_AND_TROUGH_MONTHS_SQL, "retail_customer_spend": retail.CUSTOMER_SPEND_SQL})

RIDE_CHART_ROWS_SQL = _count_sql({
    "ride_kpis": rides.FIGURES_PER_VEHICLE_AND_ALL_SQL, "ride_monthly_revenue": rides.MONTHLY_REVENUE_SQL,
    "ride_by_hour": rides.BOOKINGS_BY_HOUR_SQL, "ride_vehicle_share": rides.VEHICLE_SHARE_SQL,
    "ride_payment_mix": rides.PAYMENT_MIX_SQL, "ride_value_by_vehicle": rides.MEAN_VALUE_PER_VEHICLE_SQL,
    "ride_top_pickups": rides.BUSIEST_PICKUPS_SQL})

LEADERBOARD_CHART_ROWS_SQL = _count_sql({
    "batting_leaderboard": leaderboards.TOP_TEN_RUN_SEASONS_SQL,
    "bowling_leaderboard": leaderboards.TOP_TEN_ECONOMY_SEASONS_SQL,
    "qualified_leaders": leaderboards.SEASON_AWARDS_SQL, "team_totals": leaderboards.TEAM_RUNS_AND_WICKETS_SQL,
    "boundary_breakdown": leaderboards.BOUNDARIES_OF_TOP_SCORERS_SQL,
    "player_metric_pairs": leaderboards.SCATTER_PAIRS_SQL})
