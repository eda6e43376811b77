"""Chart queries: ranked top N with ties, stacked breakdowns, shares and chart points.

These are the query shapes behind bar, stacked-bar, pie and scatter charts,
with plain arguments instead of a chart specification.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import col
from tablescope.plans.common import leading_rows, numbered_top
from tablescope.session import shared_root

METRICS = ("count", "sum", "mean")


def _metric(metric: str, value: str | None) -> Column:
    if metric == "count":
        return F.count(F.lit(1)) if value is None else F.count(col(value))
    if metric == "sum":
        return F.sum(col(value))
    if metric == "mean":
        return F.avg(col(value))
    raise ValueError(f"metric must be one of {METRICS}")


def _leaders(totals: DataFrame, n: int, out: str) -> DataFrame:
    """Rows of ``totals`` at or above the n-th best ``out``, so ties at the cut survive."""
    cut = totals.filter(F.col(out).isNotNull()).orderBy(F.col(out).desc()).limit(n).agg(F.min(out)).scalar()
    return totals.filter(F.col(out) >= cut)


def top_n_by_metric(df: DataFrame, category: str, n: int = 10, metric: str = "count", value: str | None = None,
                    out: str = "value") -> DataFrame:
    """Categories ranked by a metric; rank = 1 + categories strictly above; keeps rank <= n.

    The n-th best value is found with a bounded top-n, and every category at
    or above it is kept. Only those rows are then ranked, so no window ever
    sees all categories.
    """
    totals = df.groupBy(col(category).alias(category)).agg(_metric(metric, value).alias(out))
    if metric != "count":  # Added up again in another order, a sum could miss its own cut.
        shared_root(df.sparkSession)
        totals = totals.checkpoint()
    rank = F.rank().over(Window.orderBy(F.col(out).desc()))
    return _leaders(totals, n, out).select(category, out, rank.cast("int").alias("rank"))


def stacked_breakdown(df: DataFrame, category: str, series: Column, series_name: str, n: int = 5,
                      metric: str = "sum", value: str | None = None, out: str = "value") -> DataFrame:
    """A metric per (category, series) for the top n categories (ties at the cut kept).

    The table is read once; categories are ranked on the stored small result.
    """
    shared_root(df.sparkSession)
    counted = F.count(F.lit(1)) if value is None else F.count(col(value))
    added = F.lit(None) if value is None else F.sum(col(value))
    cells = df.groupBy(col(category).alias(category), series.alias(series_name)).agg(
        _metric(metric, value).alias(out), added.alias("__sum"), counted.alias("__n")).checkpoint()
    total = {"count": F.sum("__n"), "sum": F.sum("__sum"), "mean": F.try_divide(F.sum("__sum"), F.sum("__n"))}[metric]
    totals = cells.groupBy(category).agg(total.alias("__total")).checkpoint()
    return cells.join(_leaders(totals, n, "__total"), category, "left_semi").select(category, series_name, out)


def category_share(df: DataFrame, category: str, value: str, out: str = "value") -> DataFrame:
    """Each category's sum and its percent of the total (NULL when the total is 0)."""
    sums = df.groupBy(col(category).alias(category)).agg(F.sum(col(value)).cast("double").alias(out))
    total = sums.agg(F.sum(out)).scalar()
    return sums.select(category, out, (F.lit(100.0) * F.try_divide(F.col(out), total)).alias("share_pct"))


def chart_points(df: DataFrame, x: str, y: str, order: Sequence[str], k: int = 2000) -> DataFrame:
    """The first k rows of an explicit order (then every other column), as (position, x, y)."""
    rest = [c for c in df.columns if c not in order]
    ordering = [col(c).asc_nulls_first() for c in [*order, *rest]]
    return numbered_top(leading_rows(df, ordering, k), ordering, k).select("position", col(x).alias(x), col(y).alias(y))


# Reference SQL for the chart jobs, over views named after the tables.
TOP_TEN_STOCKCODES_BY_LINES_SQL = """
WITH c AS (SELECT stockcode, count(*)::BIGINT AS lines FROM invoice_lines GROUP BY stockcode)
SELECT * FROM (SELECT stockcode, lines, (rank() OVER (ORDER BY lines DESC))::INT AS rank FROM c) WHERE rank <= 10
"""

TOP_FIVE_COUNTRIES_REVENUE_BY_YEAR_SQL = """
WITH c AS (SELECT country, sum(quantity * price) AS r FROM invoice_lines GROUP BY country),
k AS (SELECT country FROM (SELECT country, rank() OVER (ORDER BY r DESC) AS rk FROM c) WHERE rk <= 5)
SELECT country, year(invoice_ts)::INT AS year, sum(quantity * price)::DOUBLE AS revenue
FROM invoice_lines WHERE country IN (SELECT country FROM k) GROUP BY ALL
"""

VEHICLE_VALUE_SHARE_SQL = """
WITH s AS (SELECT vehicle_type, sum(booking_value)::DOUBLE AS value FROM rides GROUP BY vehicle_type)
SELECT vehicle_type, value, (100.0 * value / nullif((SELECT sum(value) FROM s), 0))::DOUBLE AS share_pct FROM s
"""

FIRST_RIDE_POINTS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY booking_date ASC NULLS FIRST, booking_time ASC NULLS FIRST,
         booking_id ASC NULLS FIRST, booking_status ASC NULLS FIRST, customer_id ASC NULLS FIRST,
         vehicle_type ASC NULLS FIRST, pickup_location ASC NULLS FIRST, drop_location ASC NULLS FIRST,
         avg_vtat ASC NULLS FIRST, avg_ctat ASC NULLS FIRST, booking_value ASC NULLS FIRST,
         ride_distance ASC NULLS FIRST, driver_rating ASC NULLS FIRST, customer_rating ASC NULLS FIRST,
         payment_method ASC NULLS FIRST, cancel_reason ASC NULLS FIRST)::INT AS position,
         ride_distance, booking_value
  FROM rides) WHERE position <= 2000
"""
