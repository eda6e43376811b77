"""Flagged-transaction analytics: filter, headline figures and chart tables.

The anomaly flag is an input column set by analysts; these reports slice it by
hour, amount, age band and day code. Every chart table has a fixed domain and
is zero-filled, so a chart never loses a bar when a slice is empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablescope.plans.common import int_spine, numbered_top, zero_fill

# Age bands of the filter, inclusive: label -> (youngest, oldest).
AGE_BANDS = {"18-30": (18, 30), "31-45": (31, 45), "46-64": (46, 64)}
# Amount bounds used when the filter leaves them unset.
DEFAULT_AMOUNT_MIN = 0.0
DEFAULT_AMOUNT_MAX = 9999.0
# Edges of the amount histogram; bins are [lo, hi) and the last one is wider.
AMOUNT_EDGES = [0, 25, 50, 75, 100, 125, 150, 175, 200, 240]
CHART_HOURS = range(0, 20)
DAY_CODES = range(1, 10)


def txn_filter(df: DataFrame, flag: int | None = None, day: int | None = None, hour: int | None = None,
               age_band: str | None = None, amount_min: float | None = None,
               amount_max: float | None = None) -> DataFrame:
    """Rows passing every set condition; unset amount bounds are 0 and 9999."""
    lo = DEFAULT_AMOUNT_MIN if amount_min is None else amount_min
    hi = DEFAULT_AMOUNT_MAX if amount_max is None else amount_max
    cond = F.col("amount").between(F.lit(lo), F.lit(hi))
    if flag is not None:
        cond &= F.col("is_anomaly") == F.lit(flag)
    if day is not None:
        cond &= F.col("day") == F.lit(day)
    if hour is not None:
        cond &= F.col("hour") == F.lit(hour)
    if age_band is not None:
        young, old = AGE_BANDS[age_band]
        cond &= F.col("age").between(F.lit(young), F.lit(old))
    return df.filter(cond)


def _amount_bin() -> Column:
    amount = F.col("amount")
    bin_expr = None
    for i in range(len(AMOUNT_EDGES) - 1):
        cond = (amount >= AMOUNT_EDGES[i]) & (amount < AMOUNT_EDGES[i + 1])
        bin_expr = F.when(cond, F.lit(i)) if bin_expr is None else bin_expr.when(cond, F.lit(i))
    return bin_expr


def _age_band() -> Column:
    age = F.col("age")
    return F.when(age.isNull(), F.lit(None)).when(age <= 30, "18-30").when(age <= 45, "31-45").otherwise("46-64")


def flag_cube(filtered: DataFrame) -> DataFrame:
    """Counts and sums per (hour, day, amount bin, age band, flag): every chart's input.

    A few thousand rows at most, whatever the table size; built with one
    partial-then-final aggregation, so one scan of the transactions serves
    the headline figures and all four charts.
    """
    return filtered.groupBy(
        "hour", "day", _amount_bin().alias("bin"), _age_band().alias("band"), "is_anomaly"
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("amount").alias("amount_sum"),
        F.count("amount").alias("amount_count"),
        F.sum("balance").alias("balance_sum"),
        F.count("balance").alias("balance_count"),
    )


def _rows_where(cond: Column) -> Column:
    return F.coalesce(F.sum(F.when(cond, F.col("rows"))), F.lit(0))


def kpis_from_cube(cube: DataFrame) -> DataFrame:
    rows = F.coalesce(F.sum("rows"), F.lit(0))
    flagged = _rows_where(F.col("is_anomaly") == 1)
    return cube.agg(
        rows.cast("bigint").alias("rows"),
        flagged.cast("bigint").alias("flagged"),
        F.coalesce(F.try_divide(F.lit(100.0) * flagged, rows), F.lit(0.0)).alias("flagged_pct"),
        F.coalesce(F.try_divide(F.sum("amount_sum"), F.sum("amount_count")), F.lit(0.0)).alias("mean_amount"),
        F.coalesce(F.try_divide(F.sum("balance_sum"), F.sum("balance_count")), F.lit(0.0)).alias("mean_balance"),
    )


def _split_from_cube(cube: DataFrame, key: str) -> DataFrame:
    return cube.filter(F.col(key).isNotNull()).groupBy(key).agg(
        _rows_where(F.col("is_anomaly") == 0).alias("normal"),
        _rows_where(F.col("is_anomaly") == 1).alias("flagged"),
    )


def hours_from_cube(cube: DataFrame) -> DataFrame:
    spine = int_spine(cube.sparkSession, "hour", CHART_HOURS)
    counts = _split_from_cube(cube.filter(F.col("hour").between(0, 19)), "hour")
    return zero_fill(spine, counts, "hour", ["normal", "flagged"]).orderBy("hour")


def days_from_cube(cube: DataFrame) -> DataFrame:
    spine = int_spine(cube.sparkSession, "day", DAY_CODES)
    counts = _split_from_cube(cube.filter(F.col("day").between(1, 9)), "day")
    return zero_fill(spine, counts, "day", ["normal", "flagged"]).orderBy("day")


def histogram_from_cube(cube: DataFrame) -> DataFrame:
    bins = cube.sparkSession.createDataFrame(
        [(i, f"${AMOUNT_EDGES[i]}-{AMOUNT_EDGES[i + 1]}", float(AMOUNT_EDGES[i]), float(AMOUNT_EDGES[i + 1]))
         for i in range(len(AMOUNT_EDGES) - 1)],
        "bin int, label string, lo double, hi double",
    )
    filled = zero_fill(bins.select("bin"), _split_from_cube(cube, "bin"), "bin", ["normal", "flagged"])
    return bins.join(filled, "bin").select("bin", "label", "lo", "hi", "normal", "flagged").orderBy("bin")


def bands_from_cube(cube: DataFrame) -> DataFrame:
    spine = cube.sparkSession.createDataFrame([(b,) for b in AGE_BANDS], "band string")
    return zero_fill(spine, _split_from_cube(cube, "band"), "band", ["normal", "flagged"]).orderBy("band")


def txn_kpis(filtered: DataFrame) -> DataFrame:
    """One row: rows, flagged rows, flagged percent, mean amount, mean balance (0 when empty)."""
    return kpis_from_cube(flag_cube(filtered))


def txn_by_hour(filtered: DataFrame) -> DataFrame:
    """Normal and flagged counts for hours 0..19, zero-filled."""
    return hours_from_cube(flag_cube(filtered))


def txn_by_day(filtered: DataFrame) -> DataFrame:
    """Normal and flagged counts for day codes 1..9, zero-filled."""
    return days_from_cube(flag_cube(filtered))


def txn_amount_histogram(filtered: DataFrame) -> DataFrame:
    """Normal and flagged counts per amount bin [lo, hi), zero-filled; out-of-range amounts dropped."""
    return histogram_from_cube(flag_cube(filtered))


def txn_by_age_band(filtered: DataFrame) -> DataFrame:
    """Normal and flagged counts per age band; ages outside 18..64 join the nearest band."""
    return bands_from_cube(flag_cube(filtered))


def txn_records(filtered: DataFrame, k: int = 50, total: Column | None = None) -> DataFrame:
    """The first k matching rows by id with a status label and the match total.

    ``total`` may be given as a scalar column computed elsewhere (for example
    from the flag cube) to save a scan.
    """
    order = [F.col(c).asc_nulls_first() for c in ["txn_id", "amount", "hour", "day", "age", "balance"]]
    if total is None:
        total = filtered.agg(F.count(F.lit(1)).cast("bigint")).scalar()
    top = numbered_top(filtered, order, k)
    return top.select(
        "position", "txn_id", "amount", "hour", "day", "age", "balance",
        F.when(F.col("is_anomaly") == 1, "Anomaly").otherwise("Normal").alias("status"),
        total.alias("total_matching"),
    )


def flagged_records(df: DataFrame, k: int = 50) -> DataFrame:
    """Records of flagged transactions under the default amount range."""
    return txn_records(txn_filter(df, flag=1), k)


# Reference SQL for the reports above, over a view named ``transactions``.
FILTERED_DAY3_AGE31_45_SQL = """
SELECT txn_id, amount, hour, day, age, balance, is_anomaly FROM transactions
WHERE amount BETWEEN 20 AND 200 AND day = 3 AND age BETWEEN 31 AND 45
"""

HEADLINE_FIGURES_SQL = """
SELECT count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE is_anomaly = 1)::BIGINT AS flagged,
       coalesce(100.0 * count(*) FILTER (WHERE is_anomaly = 1) / nullif(count(*), 0), 0)::DOUBLE AS flagged_pct,
       coalesce(avg(amount), 0)::DOUBLE AS mean_amount,
       coalesce(avg(balance), 0)::DOUBLE AS mean_balance
FROM transactions WHERE amount BETWEEN 0 AND 9999
"""

COUNTS_BY_HOUR_SQL = """
SELECT h.hour::INT AS hour,
       count(t.amount) FILTER (WHERE t.is_anomaly = 0)::BIGINT AS normal,
       count(t.amount) FILTER (WHERE t.is_anomaly = 1)::BIGINT AS flagged
FROM range(0, 20) h(hour)
LEFT JOIN (SELECT * FROM transactions WHERE amount BETWEEN 0 AND 9999) t ON t.hour = h.hour
GROUP BY h.hour
"""

COUNTS_BY_DAY_SQL = """
SELECT d.day::INT AS day,
       count(t.amount) FILTER (WHERE t.is_anomaly = 0)::BIGINT AS normal,
       count(t.amount) FILTER (WHERE t.is_anomaly = 1)::BIGINT AS flagged
FROM range(1, 10) d(day)
LEFT JOIN (SELECT * FROM transactions WHERE amount BETWEEN 0 AND 9999) t ON t.day = d.day
GROUP BY d.day
"""

AMOUNT_BIN_COUNTS_SQL = """
WITH edges AS (
  SELECT * FROM (VALUES (0, 0, 25), (1, 25, 50), (2, 50, 75), (3, 75, 100), (4, 100, 125),
                        (5, 125, 150), (6, 150, 175), (7, 175, 200), (8, 200, 240)) e(bin, lo, hi)
)
SELECT e.bin::INT AS bin, '$' || e.lo || '-' || e.hi AS label, e.lo::DOUBLE AS lo, e.hi::DOUBLE AS hi,
       count(t.amount) FILTER (WHERE t.is_anomaly = 0)::BIGINT AS normal,
       count(t.amount) FILTER (WHERE t.is_anomaly = 1)::BIGINT AS flagged
FROM edges e
LEFT JOIN (SELECT * FROM transactions WHERE amount BETWEEN 0 AND 9999) t
  ON t.amount >= e.lo AND t.amount < e.hi
GROUP BY e.bin, e.lo, e.hi
"""

AGE_BAND_COUNTS_SQL = """
WITH bands AS (SELECT * FROM (VALUES ('18-30'), ('31-45'), ('46-64')) b(band)),
t AS (
  SELECT CASE WHEN age <= 30 THEN '18-30' WHEN age <= 45 THEN '31-45' ELSE '46-64' END AS band, is_anomaly
  FROM transactions WHERE amount BETWEEN 0 AND 9999 AND age IS NOT NULL
)
SELECT b.band,
       count(t.band) FILTER (WHERE t.is_anomaly = 0)::BIGINT AS normal,
       count(t.band) FILTER (WHERE t.is_anomaly = 1)::BIGINT AS flagged
FROM bands b LEFT JOIN t ON t.band = b.band GROUP BY b.band
"""

FIRST_FLAGGED_RECORDS_SQL = """
WITH f AS (SELECT * FROM transactions WHERE amount BETWEEN 0 AND 9999 AND is_anomaly = 1)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY txn_id ASC NULLS FIRST, amount ASC NULLS FIRST, hour ASC NULLS FIRST,
                                     day ASC NULLS FIRST, age ASC NULLS FIRST, balance ASC NULLS FIRST)::INT AS position,
         txn_id, amount, hour, day, age, balance,
         CASE WHEN is_anomaly = 1 THEN 'Anomaly' ELSE 'Normal' END AS status,
         (SELECT count(*) FROM f)::BIGINT AS total_matching
  FROM f
) WHERE position <= 50
"""
