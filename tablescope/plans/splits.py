"""Share splits in daily quotes: likely split days, adjusted closes and monthly returns.

A close that drops overnight to about a half, third or quarter is taken for a
split. Windows run over one instrument's trading days, bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FACTORS = (2, 3, 4)


def _with_previous(quotes: DataFrame) -> DataFrame:
    """One row per symbol and day with a usable close, next to the day before, with ``ratio`` and ``factor``."""
    close = F.col("close")
    days = (quotes.where(close.isNotNull() & ~F.isnan(close) & (close > 0) & (close < float("inf")))
            .groupBy("symbol", "trade_date").agg(F.min("close").alias("close")))
    by_day = Window.partitionBy("symbol").orderBy("trade_date")
    near = [F.when(F.abs(F.col("ratio") - f) <= f * (0.1 + 1e-12), f) for f in FACTORS]
    return (days.withColumn("previous_date", F.lag("trade_date").over(by_day))
            .withColumn("previous_close", F.lag("close").over(by_day))
            .withColumn("ratio", F.col("previous_close") / close).withColumn("factor", F.coalesce(*near)))


def split_candidates(quotes: DataFrame) -> DataFrame:
    """Days whose close is within 10 % of a half, third or quarter of the previous one."""
    return (_with_previous(quotes).where("factor is not null")
            .select("symbol", "trade_date", "previous_date", "previous_close", "close", "ratio", "factor"))


def adjusted_series(quotes: DataFrame) -> DataFrame:
    """``adjusted_close`` (divided by the factors of all later splits) and ``daily_return`` per symbol and day."""
    later = Window.partitionBy("symbol").orderBy("trade_date").rowsBetween(1, Window.unboundedFollowing)
    by_day = Window.partitionBy("symbol").orderBy("trade_date")
    # Counting each factor keeps the product exact.
    divisor = F.lit(1.0)
    for f in FACTORS:
        divisor *= F.pow(F.lit(float(f)), F.count(F.when(F.col("factor") == f, 1)).over(later))
    adjusted = _with_previous(quotes).withColumn("adjusted_close", F.col("close") / divisor)
    return adjusted.select("symbol", "trade_date", "adjusted_close",
                           (F.col("adjusted_close") / F.lag("adjusted_close").over(by_day) - 1).alias("daily_return"))


def monthly_returns(series: DataFrame) -> DataFrame:
    """Return, trading days and worst day per symbol and calendar month of an adjusted series."""
    months = (series.groupBy("symbol", F.trunc("trade_date", "month").alias("month"))
              .agg(F.count("*").cast("int").alias("trading_days"), F.max_by("adjusted_close", "trade_date").alias("last_close"),
                   (100.0 * F.min("daily_return")).alias("worst_day_pct")))
    before = F.lag("last_close").over(Window.partitionBy("symbol").orderBy("month"))
    return months.select("symbol", "month", "trading_days", "last_close",
                         (100.0 * (F.col("last_close") / before - 1)).alias("return_pct"), "worst_day_pct")


# Reference SQL over a view named ``quotes``.
_DAYS_SQL = """
WITH u AS (SELECT symbol, trade_date, min(close) AS close FROM quotes
           WHERE close > 0 AND isfinite(close) GROUP BY 1, 2),
l AS (SELECT *, lag(trade_date) OVER w AS previous_date, lag(close) OVER w AS previous_close FROM u
      WINDOW w AS (PARTITION BY symbol ORDER BY trade_date)),
d AS (SELECT *, previous_close / close AS ratio,
             CASE WHEN previous_close / close BETWEEN 1.8 AND 2.2 THEN 2 WHEN previous_close / close BETWEEN 2.7 AND 3.3 THEN 3
                  WHEN previous_close / close BETWEEN 3.6 AND 4.4 THEN 4 END AS factor FROM l)
"""
SPLIT_DAYS_SQL = _DAYS_SQL + """
SELECT symbol, trade_date, previous_date, previous_close, close, ratio, factor FROM d WHERE factor IS NOT NULL
"""
MONTHLY_RETURNS_SQL = _DAYS_SQL + """,
a AS (SELECT symbol, trade_date, close / coalesce(product(factor) OVER (
          PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS c FROM d),
r AS (SELECT *, c / lag(c) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS r FROM a),
m AS (SELECT symbol, date_trunc('month', trade_date)::DATE AS month, count(*)::INT AS trading_days,
             arg_max(c, trade_date) AS last_close, 100 * min(r) AS worst_day_pct FROM r GROUP BY 1, 2)
SELECT symbol, month, trading_days, last_close,
       100 * (last_close / lag(last_close) OVER (PARTITION BY symbol ORDER BY month) - 1) AS return_pct, worst_day_pct FROM m
"""
