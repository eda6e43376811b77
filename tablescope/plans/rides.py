"""Ride-booking analytics over raw bookings.

Every booking counts, whatever its status; value, distance and rating are
only present on completed (or incomplete) rides and are averaged over the
rows that have them. The vehicle filter narrows the figures but shares are
still taken of the unfiltered total, as the dashboard shows them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.plans.common import int_spine, numbered_top, zero_fill

ALL = "All"


def booking_hour():
    """Hour of day from the first two characters of ``HH:MM:SS``."""
    return F.substring(F.col("booking_time"), 1, 2).try_cast("int")


def ride_cube(rides: DataFrame) -> DataFrame:
    """Counts and sums per (vehicle type, month, hour, payment method): the charts' input.

    Its size follows the product of those small domains (about ten thousand
    rows), not the number of bookings, so one scan of the bookings serves the
    figures, monthly, hourly, share, payment and value charts.
    """
    return rides.groupBy(
        "vehicle_type", F.trunc(F.col("booking_date"), "month").alias("month"), booking_hour().alias("hour"),
        "payment_method",
    ).agg(
        F.count(F.lit(1)).alias("rides"),
        F.sum("booking_value").alias("value_sum"), F.count("booking_value").alias("value_count"),
        F.sum("ride_distance").alias("distance_sum"), F.count("ride_distance").alias("distance_count"),
        F.sum("driver_rating").alias("rating_sum"), F.count("driver_rating").alias("rating_count"),
    )


def _mean(total: str, count: str):
    return F.try_divide(F.sum(total), F.sum(count))


def kpis_from_cube(cube: DataFrame) -> DataFrame:
    """Figures per vehicle type, plus the 'All' row, which exists even for no bookings."""
    figures = [
        F.coalesce(F.sum("rides"), F.lit(0)).cast("bigint").alias("rides"),
        F.coalesce(F.sum("value_sum"), F.lit(0.0)).cast("double").alias("revenue"),
        _mean("distance_sum", "distance_count").alias("avg_distance"),
        _mean("rating_sum", "rating_count").alias("avg_driver_rating"),
    ]
    per_type = cube.groupBy("vehicle_type").agg(*figures)
    overall = cube.agg(*figures).select(F.lit(ALL).alias("vehicle_type"), "*")
    return per_type.unionByName(overall)


def monthly_from_cube(cube: DataFrame) -> DataFrame:
    return cube.groupBy("month").agg(
        F.coalesce(F.sum("value_sum"), F.lit(0.0)).cast("double").alias("revenue"),
        F.sum("rides").cast("bigint").alias("rides"),
    )


def hours_from_cube(cube: DataFrame) -> DataFrame:
    counts = cube.groupBy("hour").agg(F.sum("rides").alias("rides"))
    return zero_fill(int_spine(cube.sparkSession, "hour", range(24)), counts, "hour", ["rides"]).orderBy("hour")


def share_from_cube(cube: DataFrame, vehicle: str | None = None) -> DataFrame:
    counts = cube.groupBy("vehicle_type").agg(F.sum("rides").cast("bigint").alias("rides"))
    shares = counts.select("vehicle_type", "rides",
                           (F.lit(100.0) * F.try_divide(F.col("rides").cast("double"),
                                                        F.sum("rides").over(Window.partitionBy()))).alias("pct"))
    if vehicle is not None:
        shares = shares.filter(F.col("vehicle_type") == vehicle)
    return shares


def payments_from_cube(cube: DataFrame) -> DataFrame:
    counts = (cube.filter(F.col("payment_method").isNotNull()).groupBy("payment_method")
              .agg(F.sum("rides").cast("bigint").alias("rides")))
    everything = Window.partitionBy()
    return counts.select(
        F.row_number().over(Window.orderBy(F.col("rides").desc(), F.col("payment_method").asc()))
        .cast("int").alias("position"),
        "payment_method", "rides",
        (F.lit(100.0) * F.col("rides") / F.sum("rides").over(everything)).alias("pct_of_total"),
        (F.lit(100.0) * F.col("rides") / F.max("rides").over(everything)).alias("pct_of_largest"),
    )


def values_from_cube(cube: DataFrame, vehicle: str | None = None) -> DataFrame:
    means = cube.groupBy("vehicle_type").agg(_mean("value_sum", "value_count").alias("avg_value"))
    out = means.select("vehicle_type", "avg_value",
                       (F.lit(100.0) * F.try_divide(F.col("avg_value"),
                                                    F.max("avg_value").over(Window.partitionBy())))
                       .alias("pct_of_largest"))
    if vehicle is not None:
        out = out.filter(F.col("vehicle_type") == vehicle)
    return out


def _for_vehicle(rides: DataFrame, vehicle: str | None) -> DataFrame:
    return rides if vehicle is None else rides.filter(F.col("vehicle_type") == vehicle)


def ride_kpis(rides: DataFrame) -> DataFrame:
    """Figures per vehicle type plus one row 'All' over every booking."""
    return kpis_from_cube(ride_cube(rides))


def ride_monthly_revenue(rides: DataFrame, vehicle: str | None = None) -> DataFrame:
    """Revenue and bookings per calendar month present."""
    return monthly_from_cube(ride_cube(_for_vehicle(rides, vehicle)))


def ride_by_hour(rides: DataFrame, vehicle: str | None = None) -> DataFrame:
    """Bookings for hours 0..23, zero-filled."""
    return hours_from_cube(ride_cube(_for_vehicle(rides, vehicle)))


def ride_vehicle_share(rides: DataFrame, vehicle: str | None = None) -> DataFrame:
    """Bookings per vehicle type and percent of all (unfiltered) bookings."""
    return share_from_cube(ride_cube(rides), vehicle)


def ride_payment_mix(rides: DataFrame) -> DataFrame:
    """Bookings per payment method, descending, with shares of total and largest."""
    return payments_from_cube(ride_cube(rides))


def ride_value_by_vehicle(rides: DataFrame, vehicle: str | None = None) -> DataFrame:
    """Mean booking value per vehicle type and its percent of the highest mean."""
    return values_from_cube(ride_cube(rides), vehicle)


def ride_top_pickups(rides: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest pickup locations (exact text), numbered."""
    counts = rides.groupBy("pickup_location").agg(F.count(F.lit(1)).cast("bigint").alias("rides"))
    return numbered_top(counts, [F.col("rides").desc(), F.col("pickup_location").asc()], k) \
        .select("position", "pickup_location", "rides")


# Reference SQL for the reports above, over a view named ``rides``.
FIGURES_PER_VEHICLE_AND_ALL_SQL = """
SELECT coalesce(vehicle_type, 'All') AS vehicle_type, count(*)::BIGINT AS rides,
       coalesce(sum(booking_value), 0)::DOUBLE AS revenue, avg(ride_distance)::DOUBLE AS avg_distance,
       avg(driver_rating)::DOUBLE AS avg_driver_rating
FROM rides GROUP BY ROLLUP (vehicle_type)
"""

MONTHLY_REVENUE_SQL = """
SELECT date_trunc('month', booking_date)::DATE AS month, coalesce(sum(booking_value), 0)::DOUBLE AS revenue,
       count(*)::BIGINT AS rides
FROM rides GROUP BY 1
"""

BOOKINGS_BY_HOUR_SQL = """
SELECT h.hour::INT AS hour, count(r.booking_id)::BIGINT AS rides
FROM range(0, 24) h(hour)
LEFT JOIN rides r ON TRY_CAST(substr(r.booking_time, 1, 2) AS INT) = h.hour
GROUP BY h.hour
"""

VEHICLE_SHARE_SQL = """
SELECT vehicle_type, count(*)::BIGINT AS rides, 100.0 * count(*) / (SELECT count(*) FROM rides) AS pct
FROM rides GROUP BY vehicle_type
"""

PAYMENT_MIX_SQL = """
WITH c AS (SELECT payment_method, count(*) AS rides FROM rides WHERE payment_method IS NOT NULL GROUP BY 1)
SELECT row_number() OVER (ORDER BY rides DESC, payment_method ASC)::INT AS position, payment_method,
       rides::BIGINT AS rides, 100.0 * rides / sum(rides) OVER () AS pct_of_total,
       100.0 * rides / max(rides) OVER () AS pct_of_largest
FROM c
"""

MEAN_VALUE_PER_VEHICLE_SQL = """
WITH m AS (SELECT vehicle_type, avg(booking_value) AS avg_value FROM rides GROUP BY 1)
SELECT vehicle_type, avg_value::DOUBLE AS avg_value, (100.0 * avg_value / max(avg_value) OVER ())::DOUBLE AS pct_of_largest
FROM m
"""

BUSIEST_PICKUPS_SQL = """
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY count(*) DESC, pickup_location ASC)::INT AS position, pickup_location,
         count(*)::BIGINT AS rides
  FROM rides GROUP BY pickup_location) WHERE position <= 10
"""
