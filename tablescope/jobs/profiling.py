"""Jobs for profiling, quality, statistics and cleaning of the standard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescope.operators import clean, quality, stats
from tablescope.sources.tables import read_table


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dataset_summary(_t(spark, data_dir, "invoice_lines"))


def missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.missing_by_column(_t(spark, data_dir, "rides")).drop("ordinal")


def top_missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.top_missing_columns(_t(spark, data_dir, "rides"))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_rows(_t(spark, data_dir, "invoice_lines"))


def non_finite_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.non_finite_counts(_t(spark, data_dir, "quotes"))


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_score(_t(spark, data_dir, "rides"))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.distinct_counts(_t(spark, data_dir, "invoice_lines"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.approx_distinct_counts(_t(spark, data_dir, "invoice_lines"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.describe_numeric(_t(spark, data_dir, "transactions"))


def distribution_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.distribution_stats(_t(spark, data_dir, "transactions"))


def advanced_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.advanced_stats(_t(spark, data_dir, "rides"))


def iqr_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.iqr_outlier_summary(_t(spark, data_dir, "transactions"))


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.approx_quantiles(_t(spark, data_dir, "invoice_lines"), ["quantity", "price"])


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.correlation_matrix(_t(spark, data_dir, "quotes")).drop("i", "j")


def high_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.high_correlations(stats.correlation_matrix(_t(spark, data_dir, "quotes")))


def strongest_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.strongest_correlation(stats.correlation_matrix(_t(spark, data_dir, "rides")))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.value_counts(_t(spark, data_dir, "rides"))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return stats.column_profile(_t(spark, data_dir, "rides"))


def select_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.select_by_role(_t(spark, data_dir, "rides"), "numeric")


def detect_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.detect_categoricals(_t(spark, data_dir, "rides"))


def narrow_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.narrow_types(_t(spark, data_dir, "transactions"), "transactions").unionByName(
        clean.narrow_types(_t(spark, data_dir, "quotes"), "quotes"))


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.impute_median(_t(spark, data_dir, "rides"))


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.impute_mode(_t(spark, data_dir, "rides"))


def cap_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.cap_outliers_iqr(_t(spark, data_dir, "transactions"))


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.sample_rows(_t(spark, data_dir, "invoice_lines"), n=10_000, seed=42)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.preview_rows(_t(spark, data_dir, "rides"), ["booking_id"], k=10)


# Reference SQL for the jobs above, over views named after the tables.
_INVOICE_COLUMNS = ["invoice", "stockcode", "description", "quantity", "invoice_ts", "price", "customer_id",
                    "country"]
_RIDES_COLUMNS = ["booking_id", "booking_date", "booking_time", "booking_status", "customer_id", "vehicle_type",
                  "pickup_location", "drop_location", "avg_vtat", "avg_ctat", "booking_value", "ride_distance",
                  "driver_rating", "customer_rating", "payment_method", "cancel_reason"]
_RIDES_FLOATS = ["avg_vtat", "avg_ctat", "booking_value", "ride_distance", "driver_rating", "customer_rating"]
_RIDES_TEXT = ["booking_id", "booking_time", "booking_status", "customer_id", "vehicle_type", "pickup_location",
               "drop_location", "payment_method", "cancel_reason"]
_TXN_NUMERIC = ["amount", "hour", "day", "age", "balance", "is_anomaly"]


def _missing(c: str, floats: list[str]) -> str:
    return f"({c} IS NULL OR isnan({c}))" if c in floats else f"{c} IS NULL"


def _health_sql(table: str, columns: list[str], floats: list[str], numeric: list[str]) -> str:
    miss = " + ".join(f"count(*) FILTER (WHERE {_missing(c, floats)})" for c in columns)
    issues = " + ".join(
        f"(count(*) FILTER (WHERE {_missing(c, floats)}{f' OR isinf({c})' if c in floats else ''}) > 0)::INT"
        for c in numeric)
    per_col = ", ".join(f"count(*) FILTER (WHERE {_missing(c, floats)}) AS {c}" for c in columns)
    return f"""
WITH g AS (SELECT {', '.join(columns)}, count(*) AS c FROM {table} GROUP BY ALL),
h AS (SELECT count(*)::BIGINT AS n_rows, ({miss})::BIGINT AS missing_cells, ({issues})::INT AS issue_columns
      FROM {table}),
d AS (SELECT coalesce(sum(c - 1), 0)::BIGINT AS duplicate_rows, count(*) FILTER (WHERE c > 1)::BIGINT AS groups FROM g),
m AS (UNPIVOT (SELECT {per_col} FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE missing),
s AS (SELECT h.*, d.duplicate_rows, d.groups,
             least(greatest(50 * (1 - h.missing_cells / greatest(h.n_rows * {len(columns)}, 1))
                            + CASE WHEN h.n_rows = 0 THEN 30 ELSE 30 * (1 - d.duplicate_rows / h.n_rows) END
                            + 20 * (1 - h.issue_columns / {len(columns)}), 0), 100)::DOUBLE AS quality_score
      FROM h, d)
"""


_INVOICE_HEALTH = _health_sql("invoice_lines", _INVOICE_COLUMNS, ["price"], ["quantity", "price", "customer_id"])
_RIDES_HEALTH = _health_sql("rides", _RIDES_COLUMNS, _RIDES_FLOATS, _RIDES_FLOATS)

INVOICE_SUMMARY_SQL = _INVOICE_HEALTH + """
SELECT n_rows, 8 AS n_columns, 3 AS numeric_columns, 4 AS categorical_columns, missing_cells, duplicate_rows,
       quality_score,
       coalesce((SELECT list(column_name ORDER BY missing DESC, column_name) FILTER (WHERE missing > 0) FROM m)[1:3],
                []::VARCHAR[]) AS top_missing
FROM s
"""

INVOICE_DUPLICATES_SQL = _INVOICE_HEALTH + """
SELECT n_rows, duplicate_rows, coalesce(100.0 * duplicate_rows / nullif(n_rows, 0), 0)::DOUBLE AS duplicate_pct,
       groups AS duplicate_groups FROM s
"""

RIDES_QUALITY_SCORE_SQL = _RIDES_HEALTH + """
SELECT n_rows, missing_cells, (100.0 * (1 - missing_cells / greatest(n_rows * 16, 1)))::DOUBLE AS completeness,
       duplicate_rows, issue_columns, quality_score FROM s
"""

RIDES_MISSING_PER_COLUMN_SQL = _RIDES_HEALTH + """
SELECT column_name, missing::BIGINT AS missing,
       coalesce(100.0 * missing / nullif((SELECT n_rows FROM h), 0), 0)::DOUBLE AS missing_pct FROM m
"""

RIDES_TOP_MISSING_COLUMNS_SQL = _RIDES_HEALTH + """
SELECT * FROM (SELECT row_number() OVER (ORDER BY missing DESC, column_name)::INT AS position, column_name,
                      missing::BIGINT AS missing FROM m WHERE missing > 0) WHERE position <= 3
"""

QUOTES_NON_FINITE_SQL = """
SELECT * FROM (UNPIVOT (
  SELECT count(*) FILTER (WHERE open IS NULL OR isnan(open) OR isinf(open))::BIGINT AS open,
         count(*) FILTER (WHERE high IS NULL OR isnan(high) OR isinf(high))::BIGINT AS high,
         count(*) FILTER (WHERE low IS NULL OR isnan(low) OR isinf(low))::BIGINT AS low,
         count(*) FILTER (WHERE close IS NULL OR isnan(close) OR isinf(close))::BIGINT AS close,
         count(*) FILTER (WHERE volume IS NULL)::BIGINT AS volume
  FROM quotes) ON COLUMNS(*) INTO NAME column_name VALUE bad_cells) WHERE bad_cells > 0
"""

INVOICE_DISTINCT_VALUES_SQL = "UNPIVOT (SELECT " + ", ".join(
    f"count(DISTINCT {c})::BIGINT AS {c}" for c in _INVOICE_COLUMNS) + \
    " FROM invoice_lines) ON COLUMNS(*) INTO NAME column_name VALUE distinct_values"

TRANSACTIONS_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c})::BIGINT AS count, avg({c})::DOUBLE AS mean, "
    f"stddev_samp({c})::DOUBLE AS std, min({c})::DOUBLE AS min, quantile_cont({c}, 0.25)::DOUBLE AS p25, "
    f"quantile_cont({c}, 0.5)::DOUBLE AS p50, quantile_cont({c}, 0.75)::DOUBLE AS p75, max({c})::DOUBLE AS max "
    f"FROM transactions" for c in _TXN_NUMERIC)


def _moments_select(c: str, table: str) -> str:
    return (f"SELECT '{c}' AS column_name, count({c})::BIGINT AS n, avg({c})::DOUBLE AS mean, "
            f"quantile_cont({c}, 0.5)::DOUBLE AS median, stddev_samp({c})::DOUBLE AS std, "
            f"CASE WHEN count({c}) < 3 THEN NULL WHEN var_pop({c}) = 0 THEN 0 ELSE skewness({c}) END::DOUBLE "
            f"AS skewness, "
            f"CASE WHEN count({c}) < 4 THEN NULL WHEN var_pop({c}) = 0 THEN 0 ELSE kurtosis({c}) END::DOUBLE "
            f"AS kurtosis, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max "
            f"FROM (SELECT CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS {c} FROM {table})")


TRANSACTIONS_DISTRIBUTION_SQL = " UNION ALL ".join(_moments_select(c, "transactions") for c in _TXN_NUMERIC)

RIDES_ADVANCED_STATS_SQL = ("SELECT column_name, skewness, kurtosis, min, max, median FROM ("
                            + " UNION ALL ".join(_moments_select(c, "rides") for c in _RIDES_FLOATS)
                            + ") WHERE n >= 5")

TRANSACTIONS_IQR_OUTLIERS_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper, "
    f"(SELECT count(*) FROM transactions WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1))::BIGINT "
    f"AS outliers, 100.0 * (SELECT count(*) FROM transactions WHERE {c} < q1 - 1.5 * (q3 - q1) "
    f"OR {c} > q3 + 1.5 * (q3 - q1)) / (SELECT count({c}) FROM transactions) AS outlier_pct "
    f"FROM (SELECT quantile_cont({c}, 0.25)::DOUBLE AS q1, quantile_cont({c}, 0.75)::DOUBLE AS q3 FROM transactions)"
    for c in _TXN_NUMERIC) + ") WHERE q3 - q1 <> 0"

_QUOTES_NUMERIC = ["open", "high", "low", "close", "volume"]


def _corr_sql(table: str, columns: list[str]) -> str:
    clean = ", ".join(f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END AS {c}" for c in columns)
    parts = []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            parts.append(
                f"SELECT '{a}' AS var1, '{b}' AS var2, {i} AS i, {j} AS j, "
                f"CASE WHEN regr_count({a}, {b}) >= 2 AND regr_sxx({a}, {b}) > 0 AND regr_syy({a}, {b}) > 0 "
                f"THEN regr_sxy({a}, {b}) / sqrt(regr_sxx({a}, {b}) * regr_syy({a}, {b})) END::DOUBLE AS correlation, "
                f"regr_count({a}, {b})::BIGINT AS n_pairs FROM c")
    return f"WITH c AS (SELECT {clean} FROM {table}), r AS (" + " UNION ALL ".join(parts) + ")"


QUOTES_CORRELATIONS_SQL = _corr_sql("quotes", _QUOTES_NUMERIC) + \
    " SELECT var1, var2, correlation, n_pairs FROM r"

QUOTES_HIGH_CORRELATIONS_SQL = _corr_sql("quotes", _QUOTES_NUMERIC) + """
SELECT row_number() OVER (ORDER BY i, j)::INT AS position, var1, var2, correlation FROM r
WHERE i < j AND abs(correlation) > 0.7
"""

RIDES_STRONGEST_CORRELATION_SQL = _corr_sql("rides", _RIDES_FLOATS) + """
SELECT var1, var2, correlation FROM r WHERE i < j AND correlation IS NOT NULL
ORDER BY abs(correlation) DESC, i, j LIMIT 1
"""

RIDES_VALUE_COUNTS_SQL = """
WITH u AS (SELECT * FROM (SELECT """ + ", ".join(_RIDES_TEXT) + """ FROM rides)
           UNPIVOT INCLUDE NULLS (value FOR column_name IN (""" + ", ".join(_RIDES_TEXT) + """))),
c AS (SELECT column_name, value, count(*)::BIGINT AS count FROM u GROUP BY ALL)
SELECT column_name, rank, value, count FROM (
  SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY count DESC, value ASC NULLS FIRST)::INT
         AS rank, value, count FROM c) WHERE rank <= 20
"""

RIDES_NUMERIC_COLUMNS_SQL = "SELECT " + ", ".join(_RIDES_FLOATS) + " FROM rides"

RIDES_CATEGORICAL_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {c})::BIGINT AS distinct_values, count(*)::BIGINT AS n_rows, "
    f"count(DISTINCT {c}) / nullif(count(*), 0)::DOUBLE AS ratio, "
    f"coalesce(count(DISTINCT {c}) / nullif(count(*), 0) < 0.5, false) AS is_categorical FROM rides"
    for c in _RIDES_TEXT)


def _narrow_sql(table: str, columns: list[tuple[str, str]]) -> str:
    parts = []
    for c, cur in columns:
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, '{cur}' AS current_type, "
            f"CASE WHEN min({c}) IS NULL THEN '{cur}' WHEN min({c}) >= -128 AND max({c}) <= 127 THEN 'TINYINT' "
            f"WHEN min({c}) >= -32768 AND max({c}) <= 32767 THEN 'SMALLINT' "
            f"WHEN min({c}) >= -2147483648 AND max({c}) <= 2147483647 THEN 'INT' ELSE 'BIGINT' END AS narrowed_type, "
            f"min({c})::BIGINT AS min_value, max({c})::BIGINT AS max_value FROM {table}")
    return " UNION ALL ".join(parts)


NARROWED_INTEGER_TYPES_SQL = _narrow_sql("transactions", [("hour", "INT"), ("day", "INT"), ("age", "INT"),
                                                          ("is_anomaly", "INT")]) + " UNION ALL " + \
    _narrow_sql("quotes", [("volume", "BIGINT")])

RIDES_MEDIAN_FILLED_SQL = "SELECT " + ", ".join(
    f"coalesce(CASE WHEN isnan({c}) THEN NULL ELSE {c} END, (SELECT quantile_cont({c}, 0.5) FROM rides "
    f"WHERE NOT isnan({c})))::DOUBLE AS {c}" if c in _RIDES_FLOATS else c for c in _RIDES_COLUMNS) + " FROM rides"


def _mode(c: str, table: str) -> str:
    return (f"(SELECT {c} FROM {table} WHERE {c} IS NOT NULL GROUP BY {c} "
            f"ORDER BY count(*) DESC, {c} ASC LIMIT 1)")


RIDES_MODE_FILLED_SQL = "SELECT " + ", ".join(
    c if c in _RIDES_FLOATS else f"coalesce({c}, {_mode(c, 'rides')}) AS {c}" for c in _RIDES_COLUMNS) + " FROM rides"

_TXN_COLUMNS = ["txn_id"] + _TXN_NUMERIC

TRANSACTIONS_CAPPED_SQL = "WITH q AS (SELECT " + ", ".join(
    f"quantile_cont({c}, 0.25) AS {c}_q1, quantile_cont({c}, 0.75) AS {c}_q3" for c in _TXN_NUMERIC) + \
    " FROM transactions) SELECT txn_id, " + ", ".join(
    f"CASE WHEN {c} < {c}_q1 - 1.5 * ({c}_q3 - {c}_q1) THEN {c}_q1 - 1.5 * ({c}_q3 - {c}_q1) "
    f"WHEN {c} > {c}_q3 + 1.5 * ({c}_q3 - {c}_q1) THEN {c}_q3 + 1.5 * ({c}_q3 - {c}_q1) ELSE {c} END::DOUBLE AS {c}"
    for c in _TXN_NUMERIC) + " FROM transactions, q"


def _auto_clean_sql() -> str:
    filled = ", ".join(
        (f"coalesce(CASE WHEN isnan({c}) THEN NULL ELSE {c} END, (SELECT quantile_cont({c}, 0.5) FROM rides "
         f"WHERE NOT isnan({c})))::DOUBLE AS {c}") if c in _RIDES_FLOATS else f"coalesce({c}, {_mode(c, 'rides')}) AS {c}"
        for c in _RIDES_COLUMNS)
    quartiles = ", ".join(f"quantile_cont({c}, 0.25) AS {c}_q1, quantile_cont({c}, 0.75) AS {c}_q3"
                          for c in _RIDES_FLOATS)
    clipped = ", ".join(
        (f"CASE WHEN {c} < {c}_q1 - 1.5 * ({c}_q3 - {c}_q1) THEN {c}_q1 - 1.5 * ({c}_q3 - {c}_q1) "
         f"WHEN {c} > {c}_q3 + 1.5 * ({c}_q3 - {c}_q1) THEN {c}_q3 + 1.5 * ({c}_q3 - {c}_q1) ELSE {c} END::DOUBLE AS {c}")
        if c in _RIDES_FLOATS else c for c in _RIDES_COLUMNS)
    return (f"WITH f AS (SELECT {filled} FROM rides), q AS (SELECT {quartiles} FROM f) "
            f"SELECT {clipped} FROM f, q")


RIDES_AUTO_CLEANED_SQL = _auto_clean_sql()
