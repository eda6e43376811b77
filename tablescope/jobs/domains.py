"""Jobs for the dashboard reports of the five data domains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescope.plans import (bookings, catalog, leaderboards, people, retail, rides, shoppers, splits,
                              transactions)
from tablescope.session import scratch_path
from tablescope.sources.tables import read_table


# Flagged transactions -------------------------------------------------------

def txn_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions of day code 3, ages 31-45 and amounts 20..200."""
    t = read_table(spark, data_dir, "transactions")
    return transactions.txn_filter(t, day=3, age_band="31-45", amount_min=20, amount_max=200)


def _txn_default(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.txn_filter(read_table(spark, data_dir, "transactions"))


def txn_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.txn_kpis(_txn_default(spark, data_dir))


def txn_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.txn_by_hour(_txn_default(spark, data_dir))


def txn_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.txn_amount_histogram(_txn_default(spark, data_dir))


def txn_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.txn_by_age_band(_txn_default(spark, data_dir))


def txn_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.txn_by_day(_txn_default(spark, data_dir))


def txn_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return transactions.flagged_records(read_table(spark, data_dir, "transactions"))


# Catalogue -------------------------------------------------------------------

def _titles(spark, data_dir):
    return read_table(spark, data_dir, "titles")


def catalog_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indian TV-MA movies released 2010..2017."""
    return catalog.catalog_filter(_titles(spark, data_dir), type_="Movie", rating="TV-MA", country="India",
                                  era="2010s")


def catalog_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_kpis(_titles(spark, data_dir))


def catalog_top_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_top_genres(_titles(spark, data_dir))


def catalog_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_ratings(_titles(spark, data_dir))


def catalog_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_countries(_titles(spark, data_dir))


def catalog_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_seasons(_titles(spark, data_dir))


def catalog_year_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_year_buckets(_titles(spark, data_dir))


def catalog_daily_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog.catalog_daily_additions(_titles(spark, data_dir))


# Retail ----------------------------------------------------------------------

def _lines(spark, data_dir):
    return read_table(spark, data_dir, "invoice_lines")


def retail_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures for March to November 2022, all countries."""
    return retail.retail_kpis(_lines(spark, data_dir), "2022-03", "2022-11")


def retail_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.retail_monthly_revenue(_lines(spark, data_dir))


def retail_mom_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.retail_mom_growth(_lines(spark, data_dir))


def retail_country_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.retail_country_revenue(_lines(spark, data_dir))


def retail_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.retail_top_products(_lines(spark, data_dir))


def retail_country_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.retail_country_mix(_lines(spark, data_dir))


def retail_peak_trough(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.retail_peak_trough(_lines(spark, data_dir))


def retail_customer_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return retail.retail_customer_spend(_lines(spark, data_dir))


# Rides -----------------------------------------------------------------------

def _rides(spark, data_dir):
    return read_table(spark, data_dir, "rides")


def ride_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides.ride_kpis(_rides(spark, data_dir))


def ride_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides.ride_monthly_revenue(_rides(spark, data_dir))


def ride_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides.ride_by_hour(_rides(spark, data_dir))


def ride_vehicle_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides.ride_vehicle_share(_rides(spark, data_dir))


def ride_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides.ride_payment_mix(_rides(spark, data_dir))


def ride_value_by_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides.ride_value_by_vehicle(_rides(spark, data_dir))


def ride_top_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return rides.ride_top_pickups(_rides(spark, data_dir))


# Leaderboards ----------------------------------------------------------------

def batting_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaderboards.batting_leaderboard(read_table(spark, data_dir, "batting"))


def bowling_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaderboards.bowling_leaderboard(read_table(spark, data_dir, "bowling"))


def qualified_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaderboards.qualified_leaders(read_table(spark, data_dir, "batting"),
                                          read_table(spark, data_dir, "bowling"))


def team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaderboards.team_totals(read_table(spark, data_dir, "teams"), read_table(spark, data_dir, "batting"),
                                    read_table(spark, data_dir, "bowling"))


def boundary_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaderboards.boundary_breakdown(read_table(spark, data_dir, "batting"))


def player_metric_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return leaderboards.player_metric_pairs(read_table(spark, data_dir, "batting"),
                                            read_table(spark, data_dir, "bowling"))


# Dashboard refreshes -----------------------------------------------------------

def _refresh(spark: SparkSession, charts, label: str) -> DataFrame:
    from tablescope.plans.refresh import publish_refresh
    from tablescope.session import shared_root

    return publish_refresh(spark, charts, f"{shared_root(spark)}/dashboards/{label}")


def txn_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    from tablescope.plans.refresh import transaction_charts

    return _refresh(spark, transaction_charts(read_table(spark, data_dir, "transactions")), "transactions")


def catalog_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    from tablescope.plans.refresh import catalog_charts

    return _refresh(spark, catalog_charts(_titles(spark, data_dir)), "catalog")


def retail_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    from tablescope.plans.refresh import retail_charts

    return _refresh(spark, retail_charts(_lines(spark, data_dir)), "retail")


def ride_dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    from tablescope.plans.refresh import ride_charts

    return _refresh(spark, ride_charts(_rides(spark, data_dir)), "rides")


def leaderboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    from tablescope.plans.refresh import leaderboard_charts

    return _refresh(spark, leaderboard_charts(read_table(spark, data_dir, "teams"),
                                              read_table(spark, data_dir, "batting"),
                                              read_table(spark, data_dir, "bowling")), "leaderboards")


# Chart queries -----------------------------------------------------------------

def top_n_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten stock codes on most invoice lines, ties at the cut kept."""
    from tablescope.plans.rollups import top_n_by_metric as top

    return top(_lines(spark, data_dir), "stockcode", n=10, metric="count", out="lines")


def stacked_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue by year for the five countries with the most revenue."""
    from pyspark.sql import functions as F

    from tablescope.plans.rollups import stacked_breakdown as stacked

    lines = _lines(spark, data_dir).withColumn("__revenue", retail.revenue())
    out = stacked(lines, "country", F.year("invoice_ts"), "year", n=5, metric="sum", value="__revenue",
                  out="revenue")
    return out.select("country", F.col("year").cast("int"), F.col("revenue").cast("double"))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle type's share of all booking value."""
    from tablescope.plans.rollups import category_share as share

    return share(_rides(spark, data_dir), "vehicle_type", "booking_value")


def chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 2000 bookings in time order as (distance, value) points."""
    from tablescope.plans.rollups import chart_points as points

    return points(_rides(spark, data_dir), "ride_distance", "booking_value",
                  ["booking_date", "booking_time", "booking_id"])


# Market quotes -----------------------------------------------------------------

def quote_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per instrument: span, last close, returns, volatility, drawdown, volume."""
    from tablescope.plans.market import quote_summary as summary

    return summary(read_table(spark, data_dir, "quotes"))


def quote_split_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a close drops overnight as after a share split."""
    return splits.split_candidates(read_table(spark, data_dir, "quotes"))


def market_monthly_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the split-adjusted daily series and report every instrument's monthly returns from it."""
    path = scratch_path(spark, "adjusted-quotes")
    splits.adjusted_series(read_table(spark, data_dir, "quotes")).write.parquet(path)
    return splits.monthly_returns(spark.read.parquet(path))


# Customers, people and bookings ------------------------------------------------

def retail_customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return shoppers.customer_retention(read_table(spark, data_dir, "invoice_lines"))


def retail_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return shoppers.bought_together(read_table(spark, data_dir, "invoice_lines"))


def retail_country_focus(spark: SparkSession, data_dir: str) -> DataFrame:
    return shoppers.country_focus(read_table(spark, data_dir, "invoice_lines"))


def catalog_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.catalog_people(_titles(spark, data_dir))


def player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    return people.player_careers(read_table(spark, data_dir, "batting"), read_table(spark, data_dir, "bowling"))


def clean_bookings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean bookings and, beside them, the rows set aside with the reason; return the clean ones."""
    folder = scratch_path(spark, "bookings")
    clean, aside = bookings.clean_bookings(read_table(spark, data_dir, "rides"))
    clean.write.parquet(f"{folder}/clean")
    aside.write.parquet(f"{folder}/set-aside")
    return spark.read.parquet(f"{folder}/clean")


def ride_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return bookings.fare_outliers(read_table(spark, data_dir, "rides"))
