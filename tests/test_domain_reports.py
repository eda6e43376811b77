"""Dashboard reports against their reference SQL, on small and odd tables."""

import pytest

import oracle
from tablescope.jobs import domains as J
from tablescope.plans import bookings as B
from tablescope.plans import catalog as C
from tablescope.plans import leaderboards as L
from tablescope.plans import market as MK
from tablescope.plans import people as P
from tablescope.plans import retail as R
from tablescope.plans import rides as RI
from tablescope.plans import shoppers as SH
from tablescope.plans import splits as SP
from tablescope.plans import transactions as T

CASES = [
    (J.txn_filter, T.FILTERED_DAY3_AGE31_45_SQL),
    (J.txn_kpis, T.HEADLINE_FIGURES_SQL),
    (J.txn_by_hour, T.COUNTS_BY_HOUR_SQL),
    (J.txn_by_day, T.COUNTS_BY_DAY_SQL),
    (J.txn_amount_histogram, T.AMOUNT_BIN_COUNTS_SQL),
    (J.txn_by_age_band, T.AGE_BAND_COUNTS_SQL),
    (J.txn_records, T.FIRST_FLAGGED_RECORDS_SQL),
    (J.catalog_filter, C.FILTERED_INDIAN_TVMA_MOVIES_2010S_SQL),
    (J.catalog_kpis, C.HEADLINE_FIGURES_SQL),
    (J.catalog_top_genres, C.TOP_SEVEN_GENRES_SQL),
    (J.catalog_ratings, C.TITLES_PER_RATING_SQL),
    (J.catalog_countries, C.TITLES_PER_COUNTRY_SQL),
    (J.catalog_seasons, C.SHOWS_PER_SEASON_COUNT_SQL),
    (J.catalog_year_buckets, C.RELEASE_YEAR_BUCKETS_SQL),
    (J.catalog_daily_additions, C.DAILY_ADDITIONS_SQL),
    (J.retail_kpis, R.HEADLINE_FIGURES_MAR_NOV_2022_SQL),
    (J.retail_monthly_revenue, R.MONTHLY_REVENUE_SQL),
    (J.retail_mom_growth, R.MONTH_OVER_MONTH_GROWTH_SQL),
    (J.retail_country_revenue, R.LEADING_COUNTRY_REVENUE_SQL),
    (J.retail_top_products, R.TOP_TEN_PRODUCTS_SQL),
    (J.retail_country_mix, R.COUNTRY_MIX_SQL),
    (J.retail_peak_trough, R.PEAK_AND_TROUGH_MONTHS_SQL),
    (J.retail_customer_spend, R.CUSTOMER_SPEND_SQL),
    (J.ride_kpis, RI.FIGURES_PER_VEHICLE_AND_ALL_SQL),
    (J.ride_monthly_revenue, RI.MONTHLY_REVENUE_SQL),
    (J.ride_by_hour, RI.BOOKINGS_BY_HOUR_SQL),
    (J.ride_vehicle_share, RI.VEHICLE_SHARE_SQL),
    (J.ride_payment_mix, RI.PAYMENT_MIX_SQL),
    (J.ride_value_by_vehicle, RI.MEAN_VALUE_PER_VEHICLE_SQL),
    (J.ride_top_pickups, RI.BUSIEST_PICKUPS_SQL),
    (J.batting_leaderboard, L.TOP_TEN_RUN_SEASONS_SQL),
    (J.bowling_leaderboard, L.TOP_TEN_ECONOMY_SEASONS_SQL),
    (J.qualified_leaders, L.SEASON_AWARDS_SQL),
    (J.team_totals, L.TEAM_RUNS_AND_WICKETS_SQL),
    (J.boundary_breakdown, L.BOUNDARIES_OF_TOP_SCORERS_SQL),
    (J.player_metric_pairs, L.SCATTER_PAIRS_SQL),
    (J.quote_summary, MK.INSTRUMENT_SUMMARY_SQL),
    (J.quote_split_candidates, SP.SPLIT_DAYS_SQL),
    (J.market_monthly_returns, SP.MONTHLY_RETURNS_SQL),
    (J.retail_customer_retention, SH.COHORT_RETENTION_SQL),
    (J.retail_bought_together, SH.PRODUCT_PAIRS_SQL),
    (J.retail_country_focus, SH.COUNTRIES_AGAINST_THE_REST_SQL),
    (J.catalog_people, P.PEOPLE_PROFILES_SQL),
    (J.player_careers, P.CAREER_FIGURES_SQL),
    (J.clean_bookings_table, B.CLEAN_BOOKINGS_SQL),
    (J.ride_fare_outliers, B.FARES_OUTSIDE_FENCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, data_dir, duck_for, job, sql):
    problems = oracle.compare(job(spark, data_dir), duck_for(data_dir), sql)
    assert not problems, problems
