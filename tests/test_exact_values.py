"""Values that are easily changed on the way: instants, small numbers, text that looks like numbers."""

import datetime as dt

import pandas as pd

from tablescope.jobs import series, streams
from tablescope.operators import clean, quality


def test_repeated_local_times_are_distinct_instants(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        instants = spark.sql("SELECT timestamp_seconds(s) AS at FROM VALUES (1699162200), (1699165800) AS t(s)")
        assert quality.distinct_counts(instants).first()["distinct_values"] == 2
        assert quality.approx_distinct_counts(instants).first()["approx_distinct"] == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_preview_prints_numbers_in_full(spark):
    values = [1e-13, 0.1, 156.0, 1.5e7, -2.25, 0.0, 1e20, 123456789.125, 0.0005]
    rows = clean.preview_rows(spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v double"), ["i"]).collect()
    assert [r.v for r in rows] == ["0.0000000000001", "0.1", "156", "15000000", "-2.25", "0", "100000000000000000000",
                                   "123456789.125", "0.0005"]


def test_forecast_symbols_stay_text(spark, tmp_path):
    day = dt.date(2024, 1, 1)
    rows = [("000001", day + dt.timedelta(i), 10.0 + i % 5) for i in range(60)]
    spark.createDataFrame(rows, "symbol string, trade_date date, close double").write.parquet(f"{tmp_path}/quotes.parquet")
    forecast = series.daily_forecast(spark, str(tmp_path))
    assert dict(forecast.dtypes)["symbol"] == "string" and {r.symbol for r in forecast.collect()} == {"000001"}


def test_stream_job_resumes_on_its_folder(spark, tmp_path):
    txn = pd.DataFrame({"txn_id": ["a"], "amount": [1.0], "day": [1], "is_anomaly": [0]})
    txn.to_parquet(f"{tmp_path}/transactions.parquet")
    for _ in range(2):  # the second run finds nothing new and counts nothing twice
        assert [(r.day, r.rows) for r in streams.stream_txn_kpis(spark, str(tmp_path)).collect()] == [(1, 1)]
