"""Every report runs on empty tables and returns its fixed shape."""

import os
import tempfile

import pytest

from tablescope.jobs import analysis, domains, profiling, series

TABLES = ["invoice_lines", "transactions", "rides", "titles", "quotes", "batting", "bowling", "teams"]


@pytest.fixture(scope="module")
def empty_dir(spark, data_root):
    out = tempfile.mkdtemp(prefix="empty-tables-")
    for t in TABLES:
        spark.read.parquet(os.path.join(data_root, "sf0.001", f"{t}.parquet")).limit(0) \
            .write.parquet(os.path.join(out, f"{t}.parquet"))
    return out


JOBS = [
    domains.txn_kpis, domains.txn_by_hour, domains.txn_amount_histogram, domains.txn_by_age_band,
    domains.txn_by_day, domains.txn_records, domains.catalog_kpis, domains.catalog_top_genres,
    domains.catalog_year_buckets, domains.catalog_daily_additions, domains.retail_kpis,
    domains.retail_monthly_revenue, domains.retail_mom_growth, domains.retail_country_mix,
    domains.retail_peak_trough, domains.retail_customer_spend, domains.ride_kpis, domains.ride_by_hour,
    domains.ride_payment_mix, domains.batting_leaderboard, domains.qualified_leaders, domains.team_totals,
    domains.top_n_by_metric, domains.category_share, domains.quote_summary,
    profiling.dataset_summary, profiling.quality_score, profiling.duplicate_rows, profiling.missing_by_column,
    profiling.describe_numeric, profiling.distribution_stats, profiling.iqr_outlier_summary,
    profiling.correlation_matrix, profiling.value_counts, profiling.column_profile, profiling.impute_median,
    profiling.impute_mode, profiling.cap_outliers_iqr, profiling.sample_rows, profiling.preview_rows,
    analysis.engine_findings, analysis.analyzer_findings, analysis.eda_report,
    series.time_series_extract, series.index_series, series.moving_average, series.stride_downsample,
    series.daily_resample_ffill,
]

# Reports whose shape is fixed even without data: (job, rows expected).
FIXED = {"txn_kpis": 1, "txn_by_hour": 20, "txn_amount_histogram": 9, "txn_by_age_band": 3, "txn_by_day": 9,
         "catalog_kpis": 1, "catalog_year_buckets": 6, "retail_kpis": 1, "ride_kpis": 1, "ride_by_hour": 24,
         "team_totals": 0, "dataset_summary": 1, "quality_score": 1, "duplicate_rows": 1,
         "retail_country_mix": 1}


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_runs_on_empty_tables(spark, empty_dir, job):
    rows = job(spark, empty_dir).collect()
    if job.__name__ in FIXED:
        assert len(rows) == FIXED[job.__name__]
