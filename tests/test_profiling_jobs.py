"""Profiling, quality, statistics and cleaning jobs against reference SQL."""

import pytest

import oracle
from tablescope.jobs import analysis as A
from tablescope.jobs import profiling as P
from tablescope.jobs import sources as SRC

CASES = [
    (P.dataset_summary, P.INVOICE_SUMMARY_SQL),
    (P.duplicate_rows, P.INVOICE_DUPLICATES_SQL),
    (P.quality_score, P.RIDES_QUALITY_SCORE_SQL),
    (P.missing_by_column, P.RIDES_MISSING_PER_COLUMN_SQL),
    (P.top_missing_columns, P.RIDES_TOP_MISSING_COLUMNS_SQL),
    (P.non_finite_counts, P.QUOTES_NON_FINITE_SQL),
    (P.distinct_counts, P.INVOICE_DISTINCT_VALUES_SQL),
    (P.describe_numeric, P.TRANSACTIONS_DESCRIBE_SQL),
    (P.distribution_stats, P.TRANSACTIONS_DISTRIBUTION_SQL),
    (P.advanced_stats, P.RIDES_ADVANCED_STATS_SQL),
    (P.iqr_outlier_summary, P.TRANSACTIONS_IQR_OUTLIERS_SQL),
    (P.correlation_matrix, P.QUOTES_CORRELATIONS_SQL),
    (P.high_correlations, P.QUOTES_HIGH_CORRELATIONS_SQL),
    (P.strongest_correlation, P.RIDES_STRONGEST_CORRELATION_SQL),
    (P.value_counts, P.RIDES_VALUE_COUNTS_SQL),
    (P.select_by_role, P.RIDES_NUMERIC_COLUMNS_SQL),
    (P.detect_categoricals, P.RIDES_CATEGORICAL_COLUMNS_SQL),
    (P.narrow_types, P.NARROWED_INTEGER_TYPES_SQL),
    (P.impute_median, P.RIDES_MEDIAN_FILLED_SQL),
    (P.impute_mode, P.RIDES_MODE_FILLED_SQL),
    (P.cap_outliers_iqr, P.TRANSACTIONS_CAPPED_SQL),
]

MORE = [
    (A.auto_clean, P.RIDES_AUTO_CLEANED_SQL),
    (SRC.multi_dataset_load, SRC.LOADED_DATASETS_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_writing_job_matches_sql(spark, data_dir, duck_for, job, sql):
    problems = oracle.compare(job(spark, data_dir), duck_for(data_dir), sql, rel=1e-7)
    assert not problems, problems


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_dir, duck_for, job, sql):
    problems = oracle.compare(job(spark, data_dir), duck_for(data_dir), sql, rel=1e-7)
    assert not problems, problems
