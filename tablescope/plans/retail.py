"""Retail-sales analytics over raw invoice lines.

A line's revenue is ``quantity * price``; a return is a line with a negative
quantity (cancellations carry negative quantities). Repeated lines count each
time, as the shop system exported them. Both rules are parameters
(``revenue`` and ``is_return`` below) so another export can redefine them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.numbers import round_half_up
from tablescope.plans.common import numbered_top


def revenue() -> Column:
    return F.col("quantity") * F.col("price")


def is_return() -> Column:
    return F.col("quantity") < 0


def _month_start(month: str) -> dt.date:
    year, mon = (int(x) for x in month.split("-"))
    return dt.date(year, mon, 1)


def month_bounds(month_from: str, month_to: str) -> tuple[dt.datetime, dt.datetime]:
    """Half-open [start, end) timestamps of an inclusive ``yyyy-MM`` range.

    If ``month_from`` is after ``month_to`` the range is just ``month_from``.
    Bounds on the raw timestamp (rather than a derived month) push down to the
    Parquet scan as row-group filters.
    """
    start = _month_start(month_from)
    last = _month_start(month_to)
    if start > last:
        last = start
    end = dt.date(last.year + (last.month == 12), last.month % 12 + 1, 1)
    return dt.datetime.combine(start, dt.time()), dt.datetime.combine(end, dt.time())


def retail_filter(lines: DataFrame, month_from: str, month_to: str, country: str | None = None) -> DataFrame:
    """Lines of an inclusive month range and, optionally, one country."""
    start, end = month_bounds(month_from, month_to)
    ts = F.col("invoice_ts")
    cond = (ts >= F.lit(start)) & (ts < F.lit(end))
    if country is not None:
        cond &= F.col("country") == country
    return lines.filter(cond)


def retail_kpis(lines: DataFrame, month_from: str, month_to: str, country: str | None = None) -> DataFrame:
    """One row of headline figures for the range, with its share of all revenue.

    One pass over the table: the filter is a condition inside the aggregates so
    the unfiltered total comes from the same scan.
    """
    start, end = month_bounds(month_from, month_to)
    ts = F.col("invoice_ts")
    inside = (ts >= F.lit(start)) & (ts < F.lit(end))
    if country is not None:
        inside &= F.col("country") == country
    rev = revenue()
    line_items = F.count_if(inside)
    returns = F.count_if(inside & is_return())
    filtered_revenue = F.coalesce(F.sum(F.when(inside, rev)), F.lit(0.0))
    return lines.agg(
        filtered_revenue.cast("double").alias("revenue"),
        (F.lit(100.0) * F.try_divide(filtered_revenue, F.sum(rev))).alias("revenue_pct"),
        F.count_distinct(F.when(inside, F.trunc(ts, "month"))).cast("int").alias("months"),
        F.count_distinct(F.when(inside, F.col("customer_id"))).cast("bigint").alias("customers"),
        line_items.cast("bigint").alias("line_items"),
        returns.cast("bigint").alias("returns"),
        F.coalesce(F.try_divide(F.lit(100.0) * returns, line_items), F.lit(0.0)).alias("return_rate"),
    )


def month_country_cube(lines: DataFrame) -> DataFrame:
    """Revenue and lines per (calendar month, country): a few thousand rows at most.

    Monthly and per-country reports can all be derived from it, so a refresh
    of every retail chart scans the invoice lines only a few times.
    """
    return lines.groupBy(F.trunc(F.col("invoice_ts"), "month").alias("month"), "country").agg(
        F.sum(revenue()).alias("revenue"), F.count(F.lit(1)).alias("lines"))


def monthly_totals(lines: DataFrame, cube: DataFrame | None = None) -> DataFrame:
    """Revenue and lines per calendar month that has lines."""
    if cube is not None:
        return cube.groupBy("month").agg(F.sum("revenue").cast("double").alias("revenue"),
                                         F.sum("lines").cast("bigint").alias("lines"))
    return (lines.groupBy(F.trunc(F.col("invoice_ts"), "month").alias("month"))
            .agg(F.sum(revenue()).cast("double").alias("revenue"), F.count(F.lit(1)).cast("bigint").alias("lines")))


def retail_monthly_revenue(lines: DataFrame, cube: DataFrame | None = None) -> DataFrame:
    """Revenue per month from the first to the last month, gaps as zero.

    The month spine is generated from the min and max month of the (already
    aggregated, so tiny) monthly totals; it has one row per calendar month.
    """
    monthly = monthly_totals(lines, cube)
    spine = monthly.agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH")))
                        .alias("month"))
    return (spine.join(monthly, "month", "left")
            .select("month", F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines")))


def retail_mom_growth(lines: DataFrame, cube: DataFrame | None = None) -> DataFrame:
    """Whole-percent growth of rounded monthly revenue over the previous month."""
    monthly = retail_monthly_revenue(lines, cube).select(
        "month", round_half_up(F.col("revenue")).cast("bigint").alias("v"))
    prev = F.lag("v").over(Window.orderBy("month"))
    growth = round_half_up(F.try_divide(F.lit(100.0) * (F.col("v") - prev), prev.cast("double")))
    with_growth = monthly.select("month", F.col("v").alias("revenue"), growth.cast("bigint").alias("growth_pct"),
                                 F.row_number().over(Window.orderBy("month")).alias("i"))
    return with_growth.filter(F.col("i") > 1).drop("i")


def country_revenue(lines: DataFrame, cube: DataFrame | None = None) -> DataFrame:
    if cube is not None:
        return cube.groupBy("country").agg(F.sum("revenue").cast("double").alias("revenue"))
    return lines.groupBy("country").agg(F.sum(revenue()).cast("double").alias("revenue"))


def retail_country_revenue(lines: DataFrame, k: int = 8, cube: DataFrame | None = None) -> DataFrame:
    """The k leading countries by revenue and their percent of the largest."""
    top = numbered_top(country_revenue(lines, cube), [F.col("revenue").desc(), F.col("country").asc()], k)
    leader = F.first("revenue").over(Window.orderBy("position"))
    return top.select("position", "country", "revenue",
                      (F.lit(100.0) * F.try_divide(F.col("revenue"), leader)).alias("pct_of_largest"))


def retail_top_products(lines: DataFrame, k: int = 10) -> DataFrame:
    """The k stock codes with the highest revenue, numbered."""
    products = lines.groupBy("stockcode").agg(F.sum(revenue()).cast("double").alias("revenue"))
    return numbered_top(products, [F.col("revenue").desc(), F.col("stockcode").asc()], k) \
        .select("position", "stockcode", "revenue")


def retail_country_mix(lines: DataFrame, k: int = 4, other: str = "Other",
                       cube: DataFrame | None = None) -> DataFrame:
    """Top k countries under their names plus everything else as one row.

    Per-country totals are tiny (one row per country), so ranking them with a
    window is cheap; the final regroup folds the tail into ``other``.
    """
    countries = country_revenue(lines, cube)
    ranked = countries.withColumn(
        "rk", F.row_number().over(Window.orderBy(F.col("revenue").desc(), F.col("country").asc())))
    folded = ranked.select(
        F.when(F.col("rk") <= k, F.col("rk")).otherwise(F.lit(k + 1)).cast("int").alias("position"),
        F.when(F.col("rk") <= k, F.col("country")).otherwise(F.lit(other)).alias("name"),
        "revenue",
    ).groupBy("position", "name").agg(F.sum("revenue").alias("revenue"))
    spark = lines.sparkSession
    other_row = spark.createDataFrame([(k + 1, other)], "position int, name string")
    with_other = other_row.join(folded, ["position", "name"], "left").select(
        "position", "name", F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
    rows = folded.filter(F.col("position") <= k).unionByName(with_other)
    total = F.sum("revenue").over(Window.partitionBy())
    return rows.select("position", "name", "revenue",
                       (F.lit(100.0) * F.try_divide(F.col("revenue"), total)).alias("pct"))


def country_against_rest(lines: DataFrame, country: str, rest: str = "Rest", cube: DataFrame | None = None) -> DataFrame:
    """Revenue and share of a chosen country and of all others together, always two rows."""
    chosen = F.sum(F.when(F.col("country") == country, F.col("revenue")))
    total = F.coalesce(F.sum("revenue"), F.lit(0.0))
    sums = country_revenue(lines, cube).agg(F.coalesce(chosen, F.lit(0.0)).alias("chosen"), total.alias("total"))

    def part(position: int, name: str, revenue: Column) -> Column:
        return F.struct(F.lit(position).alias("position"), F.lit(name).alias("name"), revenue.alias("revenue"))

    parts = F.array(part(1, country, F.col("chosen")), part(2, rest, F.col("total") - F.col("chosen")))
    return sums.select("total", F.inline(parts)).select(
        "position", "name", "revenue", (F.lit(100.0) * F.try_divide("revenue", "total")).alias("pct"))


def retail_peak_trough(lines: DataFrame, k: int = 3, cube: DataFrame | None = None) -> DataFrame:
    """Best k and worst k months by revenue; troughs need at least k months."""
    monthly = monthly_totals(lines, cube).select("month", "revenue")
    peaks = numbered_top(monthly, [F.col("revenue").desc(), F.col("month").asc()], k)
    troughs = numbered_top(monthly, [F.col("revenue").asc(), F.col("month").asc()], k)
    n_months = monthly.agg(F.count(F.lit(1))).scalar()
    return (peaks.select(F.lit("peak").alias("kind"), "position", "month", "revenue")
            .unionByName(troughs.filter(n_months >= k)
                         .select(F.lit("trough").alias("kind"), "position", "month", "revenue")))


def retail_customer_spend(lines: DataFrame, cube: DataFrame | None = None) -> DataFrame:
    """One row: revenue per distinct customer and the leading country's share."""
    countries = country_revenue(lines, cube)
    # Ties on revenue go to the first name: order by (revenue desc, country asc).
    lead = countries.orderBy(F.col("revenue").desc(), F.col("country").asc()).limit(1)
    totals = lines.agg(
        F.sum(revenue()).cast("double").alias("revenue"),
        F.count_distinct("customer_id").cast("bigint").alias("customers"),
    )
    lead_country = lead.select("country").scalar()
    lead_revenue = lead.select("revenue").scalar()
    return totals.select(
        "revenue", "customers",
        F.coalesce(F.try_divide(F.col("revenue"), F.col("customers")), F.lit(0.0)).alias("spend_per_customer"),
        lead_country.alias("leading_country"),
        (F.lit(100.0) * F.try_divide(lead_revenue, F.col("revenue"))).alias("leading_share_pct"),
    )


_MONTHLY_SQL = """
WITH m AS (
  SELECT date_trunc('month', invoice_ts)::DATE AS month, sum(quantity * price) AS revenue, count(*) AS lines
  FROM invoice_lines GROUP BY 1),
spine AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM m),
filled AS (SELECT s.month, coalesce(m.revenue, 0)::DOUBLE AS revenue, coalesce(m.lines, 0)::BIGINT AS lines
           FROM spine s LEFT JOIN m USING (month))
"""

# Reference SQL for the reports above, over a view named ``invoice_lines``.
HEADLINE_FIGURES_MAR_NOV_2022_SQL = """
WITH f AS (SELECT * FROM invoice_lines
           WHERE invoice_ts >= TIMESTAMP '2022-03-01' AND invoice_ts < TIMESTAMP '2022-12-01')
SELECT coalesce((SELECT sum(quantity * price) FROM f), 0)::DOUBLE AS revenue,
       (100.0 * coalesce((SELECT sum(quantity * price) FROM f), 0)
        / (SELECT sum(quantity * price) FROM invoice_lines))::DOUBLE AS revenue_pct,
       (SELECT count(DISTINCT date_trunc('month', invoice_ts)) FROM f)::INT AS months,
       (SELECT count(DISTINCT customer_id) FROM f)::BIGINT AS customers,
       (SELECT count(*) FROM f)::BIGINT AS line_items,
       (SELECT count(*) FROM f WHERE quantity < 0)::BIGINT AS returns,
       coalesce(100.0 * (SELECT count(*) FROM f WHERE quantity < 0) / nullif((SELECT count(*) FROM f), 0), 0)::DOUBLE
         AS return_rate
"""

MONTHLY_REVENUE_SQL = _MONTHLY_SQL + "SELECT month, revenue, lines FROM filled"

MONTH_OVER_MONTH_GROWTH_SQL = _MONTHLY_SQL + """
, r AS (SELECT month, floor(revenue + 0.5)::BIGINT AS v, lag(floor(revenue + 0.5)::BIGINT) OVER (ORDER BY month) AS p,
               row_number() OVER (ORDER BY month) AS i FROM filled)
SELECT month, v AS revenue, CASE WHEN p <> 0 THEN floor(100.0 * (v - p) / p + 0.5) END::BIGINT AS growth_pct
FROM r WHERE i > 1
"""

LEADING_COUNTRY_REVENUE_SQL = """
WITH c AS (SELECT country, sum(quantity * price)::DOUBLE AS revenue FROM invoice_lines GROUP BY country),
r AS (SELECT row_number() OVER (ORDER BY revenue DESC, country ASC)::INT AS position, country, revenue FROM c)
SELECT position, country, revenue, 100.0 * revenue / (SELECT revenue FROM r WHERE position = 1) AS pct_of_largest
FROM r WHERE position <= 8
"""

TOP_TEN_PRODUCTS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY sum(quantity * price) DESC, stockcode ASC)::INT AS position, stockcode,
         sum(quantity * price)::DOUBLE AS revenue
  FROM invoice_lines GROUP BY stockcode) WHERE position <= 10
"""

COUNTRY_MIX_SQL = """
WITH c AS (SELECT country, sum(quantity * price) AS revenue FROM invoice_lines GROUP BY country),
r AS (SELECT row_number() OVER (ORDER BY revenue DESC, country ASC) AS rk, country, revenue FROM c),
f AS (SELECT CASE WHEN rk <= 4 THEN rk ELSE 5 END AS position, CASE WHEN rk <= 4 THEN country ELSE 'Other' END AS name,
             revenue FROM r
      UNION ALL SELECT 5, 'Other', 0)
SELECT position::INT AS position, name, sum(revenue)::DOUBLE AS revenue,
       100.0 * sum(revenue) / (SELECT sum(quantity * price) FROM invoice_lines) AS pct
FROM f GROUP BY position, name
"""

PEAK_AND_TROUGH_MONTHS_SQL = """
WITH m AS (SELECT date_trunc('month', invoice_ts)::DATE AS month, sum(quantity * price)::DOUBLE AS revenue
           FROM invoice_lines GROUP BY 1)
SELECT * FROM (
  SELECT 'peak' AS kind, row_number() OVER (ORDER BY revenue DESC, month ASC)::INT AS position, month, revenue FROM m)
WHERE position <= 3
UNION ALL
SELECT * FROM (
  SELECT 'trough' AS kind, row_number() OVER (ORDER BY revenue ASC, month ASC)::INT AS position, month, revenue FROM m)
WHERE position <= 3 AND (SELECT count(*) FROM m) >= 3
"""

CUSTOMER_SPEND_SQL = """
WITH c AS (SELECT country, sum(quantity * price) AS revenue FROM invoice_lines GROUP BY country),
lead AS (SELECT country, revenue FROM c ORDER BY revenue DESC, country ASC LIMIT 1),
t AS (SELECT sum(quantity * price)::DOUBLE AS revenue, count(DISTINCT customer_id)::BIGINT AS customers
      FROM invoice_lines)
SELECT t.revenue, t.customers, coalesce(t.revenue / nullif(t.customers, 0), 0)::DOUBLE AS spend_per_customer,
       lead.country AS leading_country, (100.0 * lead.revenue / t.revenue)::DOUBLE AS leading_share_pct
FROM t, lead
"""
