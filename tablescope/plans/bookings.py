"""Ride bookings as a clean table, and fares far from those of comparable rides."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def clean_bookings(rides: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw exports into one clean row per booking and the rows set aside, with the ``reason``.

    Outer spaces go from all text and double quotes from the ends of ids;
    empty text becomes null. Equal rows then count once. Rows that share an id
    but differ contradict each other, and rows without an id belong to no booking.
    """
    text = [name for name, kind in rides.dtypes if kind == "string"]
    trimmed = {name: F.btrim(name, F.lit('" ')) if name == "booking_id" else F.trim(name) for name in text}
    rows = rides.withColumns({name: F.when(value != "", value) for name, value in trimmed.items()}).distinct().checkpoint()
    # Each task keeps one row and a count per id, so an id shared by very many rows costs no more than others.
    ids = rows.where("booking_id is not null").groupBy("booking_id").agg(
        F.count("*").alias("n"), F.any_value(F.struct(*rows.columns)).alias("row"))
    contradictory = rows.join(ids.where("n > 1").select("booking_id"), "booking_id", "left_semi")
    aside = (contradictory.withColumn("reason", F.lit("contradictory rows"))
             .unionByName(rows.where("booking_id is null").withColumn("reason", F.lit("no booking id"))))
    return ids.where("n = 1").select("row.*"), aside


def _finite(name: str) -> Column:
    return F.col(name).isNotNull() & ~F.isnan(name) & (F.abs(name) != float("inf"))


def fare_outliers(rides: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Rides whose fare lies outside the quartile fences of rides of the same vehicle type and whole kilometres.

    Quartiles are read from running counts of the distinct fares of a group, so no group is held in memory.
    """
    usable = (rides.where(_finite("booking_value") & _finite("ride_distance")).distinct()
              .select("booking_id", "vehicle_type", F.floor("ride_distance").cast("int").alias("km"), "booking_value"))
    group = Window.partitionBy("vehicle_type", "km")
    counts = (usable.groupBy("vehicle_type", "km", "booking_value").agg(F.count("*").alias("n"))
              .withColumn("upto", F.sum("n").over(group.orderBy("booking_value")))
              .withColumn("total", F.sum("n").over(group)))

    def quartile(p: float) -> Column:
        place = (F.col("total") - 1) * p
        value = lambda rank: F.min(F.when(F.col("upto") > rank, F.col("booking_value")))
        low = value(F.floor(place))
        return low + (value(F.ceil(place)) - low) * F.max(place - F.floor(place))

    fences = (counts.groupBy("vehicle_type", "km")
              .agg(quartile(0.25).alias("q1"), quartile(0.5).alias("typical_value"), quartile(0.75).alias("q3"),
                   F.max("total").alias("comparables"))
              .where("q3 > q1").withColumnsRenamed({"vehicle_type": "_type", "km": "_km"}))
    reach = (F.col("q3") - F.col("q1")) * whisker
    side = (F.when(F.col("booking_value") < F.col("q1") - reach, "low")
            .when(F.col("booking_value") > F.col("q3") + reach, "high"))
    return (usable.join(fences, F.col("vehicle_type").eqNullSafe(F.col("_type")) & (F.col("km") == F.col("_km")))
            .withColumn("side", side).where("side is not null")
            .select("booking_id", "vehicle_type", "km", "booking_value", "typical_value", "comparables", "side"))


# Reference SQL over a view named ``rides``.
CLEAN_BOOKINGS_SQL = """
WITH c AS (SELECT DISTINCT * REPLACE (nullif(trim(booking_id, '" '), '') AS booking_id,
    nullif(trim(booking_time, ' '), '') AS booking_time, nullif(trim(booking_status, ' '), '') AS booking_status,
    nullif(trim(customer_id, ' '), '') AS customer_id, nullif(trim(vehicle_type, ' '), '') AS vehicle_type,
    nullif(trim(pickup_location, ' '), '') AS pickup_location, nullif(trim(drop_location, ' '), '') AS drop_location,
    nullif(trim(payment_method, ' '), '') AS payment_method, nullif(trim(cancel_reason, ' '), '') AS cancel_reason)
    FROM rides)
SELECT * FROM c WHERE booking_id IS NOT NULL QUALIFY count(*) OVER (PARTITION BY booking_id) = 1
"""
FARES_OUTSIDE_FENCES_SQL = """
WITH u AS (SELECT booking_id, vehicle_type, floor(ride_distance)::INT AS km, booking_value FROM (SELECT DISTINCT * FROM rides)
           WHERE isfinite(booking_value) AND isfinite(ride_distance)),
q AS (SELECT vehicle_type, km, quantile_cont(booking_value, [0.25, 0.5, 0.75]) AS q, count(*) AS n FROM u GROUP BY 1, 2)
SELECT booking_id, u.vehicle_type, u.km, booking_value, q[2] AS typical_value, n AS comparables,
       CASE WHEN booking_value < q[1] THEN 'low' ELSE 'high' END AS side
FROM u JOIN q ON u.km = q.km AND u.vehicle_type IS NOT DISTINCT FROM q.vehicle_type
WHERE q[3] > q[1] AND (booking_value < q[1] - 1.5 * (q[3] - q[1]) OR booking_value > q[3] + 1.5 * (q[3] - q[1]))
"""
