"""Hand-worked values for bookings, fares, splits and customer cohorts; all rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tablescope.plans import bookings, people, shoppers, splits


def test_bookings_are_clean_or_set_aside(spark):
    rows = [('"A1" ', " Car ", 5.0), ("A1", "Car", 5.0), ("A2", "Car", 1.0), ("A2", "Bike", 1.0), ('""', "Car", 2.0), (None, " ", 3.0)]
    rides = spark.createDataFrame(rows, "booking_id string, vehicle_type string, fare double")
    clean, aside = bookings.clean_bookings(rides)
    assert [tuple(r) for r in clean.collect()] == [("A1", "Car", 5.0)]
    assert sorted(((r.booking_id or "", r.fare, r.reason) for r in aside.collect())) == [
        ("", 2.0, "no booking id"), ("", 3.0, "no booking id"), ("A2", 1.0, "contradictory rows"), ("A2", 1.0, "contradictory rows")]
    assert bookings.clean_bookings(clean)[0].collect() == clean.collect()


def test_fares_outside_the_fences(spark):
    rows = [(f"b{i}", "Car", 3.0 + i / 10, float(v)) for i, v in enumerate([10, 11, 12, 13, 50])] + [("z", "Car", 3.5, float("nan"))]
    rides = spark.createDataFrame(rows + rows[:2], "booking_id string, vehicle_type string, ride_distance double, booking_value double")
    assert [tuple(r) for r in bookings.fare_outliers(rides).collect()] == [("b4", "Car", 3, 50.0, 12.0, 5, "high")]


def test_splits_leave_returns_unbroken(spark):
    closes = [(dt.date(2024, 1, 30), 120.0), (dt.date(2024, 1, 31), 60.0), (dt.date(2024, 2, 1), 66.0), (dt.date(2024, 2, 2), 22.0)]
    quotes = spark.createDataFrame([("X", d, c) for d, c in closes], "symbol string, trade_date date, close double")
    assert [(r.trade_date.day, r.factor) for r in splits.split_candidates(quotes).orderBy("trade_date").collect()] == [(31, 2), (2, 3)]
    rows = splits.monthly_returns(splits.adjusted_series(quotes)).orderBy("month").collect()
    assert [(r.trading_days, round(r.last_close, 9)) for r in rows] == [(2, 20.0), (2, 22.0)]
    assert rows[0].return_pct is None and abs(rows[1].return_pct - 10) < 1e-9 and abs(rows[1].worst_day_pct) < 1e-9


def test_cohorts_cover_months_without_purchases(spark):
    rows = [("1", 1, dt.datetime(2024, 1, 5), 2.0, 1), ("2", 1, dt.datetime(2024, 3, 5), 3.0, 1), ("C3", 1, dt.datetime(2024, 1, 6), 9.0, 2),
            ("4", 1, dt.datetime(2024, 3, 9), 1.0, 2)]
    lines = spark.createDataFrame(rows, "invoice string, quantity int, invoice_ts timestamp, price double, customer_id long")
    got = [tuple(r)[1:] for r in shoppers.customer_retention(lines).orderBy("cohort_month", "months_since").collect()]
    assert got == [(0, 1, 1, 100.0, 2.0), (1, 1, 0, 0.0, 0.0), (2, 1, 1, 100.0, 3.0), (0, 1, 1, 100.0, 1.0)]


def test_people_share_titles(spark):
    titles = spark.createDataFrame([("a", "Ann", "Bo , Ann,", 2000), ("b", None, "Ann,Cy", 2004), ("c", "Di", None, 1999)],
                                   "show_id string, director string, cast string, release_year int")
    got = sorted(tuple(r) for r in people.catalog_people(titles).collect())
    assert got[0] == ("Ann", 2, 1, 2, 2000, 2004, "Bo", 1) and got[3] == ("Di", 1, 1, 0, 1999, 1999, None, 0)


def test_titles_with_many_people_are_dealt_out_by_their_pairs(spark):
    names = F.concat_ws(",", F.transform(F.sequence(F.lit(1), F.lit(100)), lambda i: F.concat(F.lit("P"), i)))
    titles = spark.range(250).select(F.col("id").cast("string").alias("show_id"), F.lit(None).cast("string").alias("director"),
                                     names.alias("cast"), F.lit(2000).alias("release_year"))
    got = people.catalog_people(titles)
    assert "RoundRobinPartitioning(3)" in got._jdf.queryExecution().executedPlan().toString()
    assert {tuple(r)[1:] for r in got.where("person != 'P1'").collect()} == {(250, 0, 250, 2000, 2000, "P1", 250)}
