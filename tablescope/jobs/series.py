"""Jobs for the time-series analysis of quotes, transactions and invoice lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablescope.operators import timeseries as ts
from tablescope.session import scratch_path
from tablescope.sources.tables import read_table

_TXN_ORDER = ["txn_id", "amount", "hour", "day", "age", "balance", "is_anomaly"]
_LINE_ORDER = ["invoice_ts", "invoice", "stockcode", "quantity", "price", "description", "customer_id", "country"]


def time_series_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    quotes = read_table(spark, data_dir, "quotes")
    return ts.time_series_extract(quotes, ["symbol"], "trade_date", ts.first_numeric(quotes, 3))


def index_series(spark: SparkSession, data_dir: str) -> DataFrame:
    txn = read_table(spark, data_dir, "transactions")
    return ts.index_series(txn, [F.col(c).asc_nulls_first() for c in _TXN_ORDER], "amount")


def moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.moving_average(read_table(spark, data_dir, "quotes"), ["symbol"], "trade_date", "close")


def stride_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_table(spark, data_dir, "invoice_lines")
    return ts.stride_downsample(lines, [F.col(c).asc_nulls_first() for c in _LINE_ORDER], "quantity", "invoice_ts")


def daily_resample_ffill(spark: SparkSession, data_dir: str) -> DataFrame:
    return ts.daily_grid(read_table(spark, data_dir, "quotes"), ["symbol"], "trade_date", "close")


def daily_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day close forecasts per symbol, written per symbol under the shared folder."""
    grid = ts.daily_grid(read_table(spark, data_dir, "quotes"), ["symbol"], "trade_date", "close")
    path = scratch_path(spark, "daily_forecast")
    forecast = ts.daily_forecast(grid, ["symbol"])
    forecast.write.mode("overwrite").partitionBy("symbol").parquet(path)
    # With the written schema, symbols that look like numbers stay text.
    return spark.read.schema(forecast.schema).parquet(path).select("symbol", "day", "horizon", "forecast")


def timeseries_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-series summary of quotes; writes the smoothed, thinned series and close forecasts."""
    from tablescope.plans.series_report import series_report

    report, _series_path, _forecast_path = series_report(
        read_table(spark, data_dir, "quotes"), ["symbol"], "trade_date", "close", scratch_path(spark, "series"))
    return report


_QUOTE_VALUES = ["open", "high", "low"]

# Reference SQL for the jobs above, over views named after the tables.
QUOTE_SERIES_SQL = """
WITH u AS (SELECT symbol, trade_date, 'open' AS column_name, open AS value FROM quotes
           UNION ALL SELECT symbol, trade_date, 'high', high FROM quotes
           UNION ALL SELECT symbol, trade_date, 'low', low FROM quotes),
v AS (SELECT * FROM u WHERE value IS NOT NULL AND NOT isnan(value)),
n AS (SELECT symbol, column_name, count(*) AS k FROM v GROUP BY ALL)
SELECT v.symbol, v.column_name,
       row_number() OVER (PARTITION BY v.symbol, v.column_name ORDER BY trade_date, value)::BIGINT AS position,
       v.trade_date, v.value
FROM v JOIN n USING (symbol, column_name) WHERE n.k >= 2
"""

AMOUNT_BY_ROW_POSITION_SQL = """
SELECT position, value FROM (
  SELECT (row_number() OVER (ORDER BY txn_id ASC NULLS FIRST, amount ASC NULLS FIRST, hour ASC NULLS FIRST,
          day ASC NULLS FIRST, age ASC NULLS FIRST, balance ASC NULLS FIRST, is_anomaly ASC NULLS FIRST) - 1)::BIGINT
         AS position, CASE WHEN isnan(amount) THEN NULL ELSE amount END AS value
  FROM transactions) WHERE value IS NOT NULL
"""

CLOSE_MOVING_AVERAGE_SQL = """
WITH p AS (SELECT symbol, trade_date, close FROM quotes WHERE close IS NOT NULL AND NOT isnan(close)),
n AS (SELECT symbol, count(*) AS k FROM p GROUP BY symbol),
o AS (SELECT p.symbol, row_number() OVER (PARTITION BY p.symbol ORDER BY trade_date, close)::BIGINT AS position,
             trade_date, close,
             CASE WHEN n.k > 10 THEN greatest(3, least(30, n.k // 10)) END::INT AS w,
             list(close) OVER (PARTITION BY p.symbol ORDER BY trade_date, close
                               ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS l
      FROM p JOIN n USING (symbol))
SELECT symbol, position, trade_date, close, w AS "window",
       CASE WHEN w IS NOT NULL AND position >= w
            THEN list_avg(list_slice(l, len(l) - w + 1, len(l))) END::DOUBLE AS moving_avg
FROM o
"""

QUANTITY_STRIDE_SQL = """
WITH o AS (
  SELECT (row_number() OVER w - 1)::BIGINT AS position, invoice_ts, quantity,
         list(quantity::DOUBLE) OVER (w ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS l
  FROM invoice_lines
  WINDOW w AS (ORDER BY invoice_ts ASC NULLS FIRST, invoice ASC NULLS FIRST, stockcode ASC NULLS FIRST,
               quantity ASC NULLS FIRST, price ASC NULLS FIRST, description ASC NULLS FIRST,
               customer_id ASC NULLS FIRST, country ASC NULLS FIRST)),
n AS (SELECT count(*) AS k, CASE WHEN count(*) > 10 THEN greatest(3, least(30, count(*) // 10)) END AS w
      FROM invoice_lines)
SELECT position, invoice_ts, quantity,
       CASE WHEN n.w IS NOT NULL AND position + 1 >= n.w
            THEN list_avg(list_slice(l, len(l) - n.w + 1, len(l))) END::DOUBLE AS moving_avg
FROM o, n
WHERE n.k <= 5000 OR position % (n.k // 2000) = 0
"""

CLOSE_DAILY_GRID_SQL = """
WITH d AS (SELECT symbol, trade_date AS day, avg(close) AS m FROM quotes
           WHERE close IS NOT NULL AND NOT isnan(close) GROUP BY ALL),
s AS (SELECT symbol, min(day) AS lo, max(day) AS hi FROM d GROUP BY symbol),
g AS (SELECT symbol, unnest(generate_series(lo, hi, INTERVAL 1 DAY))::DATE AS day FROM s)
SELECT g.symbol, g.day,
       last_value(d.m IGNORE NULLS) OVER (PARTITION BY g.symbol ORDER BY g.day
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::DOUBLE AS close_mean,
       d.m IS NULL AS filled
FROM g LEFT JOIN d USING (symbol, day)
"""

SERIES_REPORT_SQL = """
WITH u AS (SELECT symbol, trade_date, 'open' AS column_name, open AS value FROM quotes
           UNION ALL SELECT symbol, trade_date, 'high', high FROM quotes
           UNION ALL SELECT symbol, trade_date, 'low', low FROM quotes),
v AS (SELECT * FROM u WHERE value IS NOT NULL AND NOT isnan(value)),
n AS (SELECT symbol, column_name, count(*) AS k FROM v GROUP BY ALL HAVING count(*) >= 2),
o AS (SELECT v.*, n.k, row_number() OVER (PARTITION BY v.symbol, v.column_name ORDER BY trade_date, value) AS i,
             CASE WHEN n.k > 10 THEN greatest(3, least(30, n.k // 10)) END AS w
      FROM v JOIN n USING (symbol, column_name))
SELECT symbol, column_name, k::BIGINT AS n_points, min(trade_date) AS first_date, max(trade_date) AS last_date,
       avg(value)::DOUBLE AS mean, any_value(w)::INT AS "window",
       avg(value) FILTER (WHERE w IS NOT NULL AND i > k - w)::DOUBLE AS last_moving_avg,
       CASE WHEN k > 5000 THEN k // 2000 END::INT AS step
FROM o GROUP BY symbol, column_name, k
"""
