"""Market-quote analytics: one summary row per instrument.

Quotes arrive as daily rows per symbol; rows repeated for the same symbol and
day are copies and count once. Returns are close-to-close between
consecutive trading days of the symbol, so weekends and missing days are
simply skipped. Per-symbol windows run over trading days, bounded by the
calendar, never by the raw row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def quote_summary(quotes: DataFrame) -> DataFrame:
    """Days, span, last close, total and mean daily return, volatility, drawdown, volume."""
    daily = (quotes.filter(F.col("close").isNotNull() & ~F.isnan("close"))
             .dropDuplicates(["symbol", "trade_date"])
             .select("symbol", "type", "trade_date", "close", "volume"))
    by_day = Window.partitionBy("symbol").orderBy("trade_date")
    running = by_day.rowsBetween(Window.unboundedPreceding, 0)
    enriched = daily.select(
        "*",
        (F.col("close") / F.lag("close").over(by_day) - 1).alias("ret"),
        (F.col("close") / F.max("close").over(running) - 1).alias("drawdown"),
    )
    return enriched.groupBy("symbol").agg(
        F.first("type").alias("type"),
        F.count(F.lit(1)).cast("bigint").alias("days"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.max_by("close", "trade_date").alias("last_close"),
        (F.lit(100.0) * (F.max_by("close", "trade_date") / F.min_by("close", "trade_date") - 1)).alias(
            "total_return_pct"),
        (F.lit(100.0) * F.avg("ret")).alias("mean_daily_return_pct"),
        (F.lit(100.0) * F.stddev_samp("ret")).alias("volatility_pct"),
        (F.lit(100.0) * F.min("drawdown")).alias("max_drawdown_pct"),
        F.avg("volume").alias("avg_volume"),
    )


# Reference SQL over a view named ``quotes``.
INSTRUMENT_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT ON (symbol, trade_date) symbol, type, trade_date, close, volume FROM quotes
           WHERE close IS NOT NULL AND NOT isnan(close)),
e AS (SELECT *, close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS ret,
             close / max(close) OVER (PARTITION BY symbol ORDER BY trade_date
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS drawdown
      FROM d)
SELECT symbol, first(type) AS type, count(*)::BIGINT AS days, min(trade_date) AS first_date,
       max(trade_date) AS last_date, arg_max(close, trade_date) AS last_close,
       100.0 * (arg_max(close, trade_date) / arg_min(close, trade_date) - 1) AS total_return_pct,
       100.0 * avg(ret) AS mean_daily_return_pct, 100.0 * stddev_samp(ret) AS volatility_pct,
       100.0 * min(drawdown) AS max_drawdown_pct, avg(volume)::DOUBLE AS avg_volume
FROM e GROUP BY symbol
"""
