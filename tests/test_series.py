"""Time-series jobs against reference SQL, and forecast properties."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

import oracle
from tablescope.jobs import series as S
from tablescope.operators import timeseries as ts

CASES = [
    (S.time_series_extract, S.QUOTE_SERIES_SQL),
    (S.index_series, S.AMOUNT_BY_ROW_POSITION_SQL),
    (S.moving_average, S.CLOSE_MOVING_AVERAGE_SQL),
    (S.stride_downsample, S.QUANTITY_STRIDE_SQL),
    (S.daily_resample_ffill, S.CLOSE_DAILY_GRID_SQL),
    (S.timeseries_report, S.SERIES_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_series_job_matches_sql(spark, data_dir, duck_for, job, sql):
    problems = oracle.compare(job(spark, data_dir), duck_for(data_dir), sql, rel=1e-7)
    assert not problems, problems


def test_positions_survive_repartitioning(spark):
    df = spark.range(0, 20000).select((F.col("id") % 3).alias("k"), (F.col("id") * 7 % 20000).alias("t"))
    a = ts.with_positions(df.repartition(5), ["k"], [F.col("t")]).collect()
    b = ts.with_positions(df.repartition(13), ["k"], [F.col("t")], partitions=3).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    by_key = {}
    for r in a:
        by_key.setdefault(r["k"], []).append((r["t"], r["position"]))
    for rows in by_key.values():
        rows.sort()
        assert [p for _, p in rows] == list(range(len(rows)))


def test_hot_order_value_is_split_and_numbered_exactly(spark):
    # One (key, order) value holds 60% of the rows; NULL keys and order values are mixed in.
    n = 30000
    df = spark.range(0, n).select(
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise(F.lit("a")).alias("k"),
        F.when(F.col("id") < n * 0.6, F.lit(5)).when(F.col("id") % 11 == 0, F.lit(None))
        .otherwise(F.col("id")).alias("t"), F.col("id").alias("row"))
    out = ts.with_positions(df.repartition(7), ["k"], [F.col("t")], partitions=8, total="len")
    rows = out.collect()
    assert len(rows) == n
    by_key = {}
    for r in rows:
        by_key.setdefault(r["k"], []).append(r)
    for key_rows in by_key.values():
        assert sorted(r["position"] for r in key_rows) == list(range(len(key_rows)))
        assert {r["len"] for r in key_rows} == {len(key_rows)}
        ordered = sorted(key_rows, key=lambda r: r["position"])
        ts_seq = [(r["t"] is not None, r["t"] if r["t"] is not None else 0) for r in ordered]
        assert ts_seq == sorted(ts_seq)
    hot = out.filter(F.col("t") == 5).select(F.spark_partition_id().alias("p")).distinct().count()
    assert hot > 1


def test_trailing_mean_crosses_blocks(spark):
    df = spark.range(0, 250).select(F.lit("s").alias("k"), F.col("id").alias("position"),
                                    F.col("id").cast("double").alias("v"), F.lit(30).alias("w"))
    out = {r["position"]: r["m"] for r in ts.trailing_mean(df, ["k"], "position", "v", "w", out="m", block=50).collect()}
    for p in range(250):
        want = None if p < 29 else float(np.mean(np.arange(p - 29, p + 1)))
        assert out[p] == (pytest.approx(want) if want is not None else None)


def test_forecasts_are_finite_and_constant_series_stays_constant(spark):
    start = dt.date(2024, 1, 1)
    rows = [("flat", start + dt.timedelta(days=i), 7.0) for i in range(40)]
    rows += [("trend", start + dt.timedelta(days=i), float(i + np.sin(i))) for i in range(60)]
    rows += [("short", start + dt.timedelta(days=i), float(i)) for i in range(30)]
    df = spark.createDataFrame(rows, "symbol string, d date, close double")
    fc = ts.daily_forecast(ts.daily_grid(df, ["symbol"], "d", "close"), ["symbol"]).collect()
    by = {}
    for r in fc:
        by.setdefault(r["symbol"], []).append(r)
    assert set(by) == {"flat", "trend"}
    assert all(r["forecast"] == pytest.approx(7.0) for r in by["flat"])
    assert len(by["trend"]) == 30 and all(np.isfinite(r["forecast"]) for r in by["trend"])
    assert sorted(r["horizon"] for r in by["trend"]) == list(range(1, 31))
    assert min(r["day"] for r in by["trend"]) == start + dt.timedelta(days=60)


def test_arima_recovers_known_coefficients():
    rng = np.random.default_rng(42)
    phi, theta, n = 0.6, 0.3, 3000
    e = rng.normal(size=n)
    y = np.zeros(n)
    for t in range(1, n):
        y[t] = phi * y[t - 1] + e[t] + theta * e[t - 1]
    got_phi, got_theta = ts.fit_arima_111(np.cumsum(y))
    assert got_phi == pytest.approx(phi, abs=0.08) and got_theta == pytest.approx(theta, abs=0.08)


def test_daily_grid_fills_a_null_keyed_series(spark):
    start = dt.date(2024, 1, 1)
    rows = [(None, start, 10.0), (None, start, 20.0), (None, start + dt.timedelta(days=3), 40.0),
            ("x", start, 1.0), ("x", start + dt.timedelta(days=1), None)]
    df = spark.createDataFrame(rows, "symbol string, d date, close double")
    out = sorted(((r["symbol"] or ""), r["day"], r["close_mean"], r["filled"])
                 for r in ts.daily_grid(df, ["symbol"], "d", "close").collect())
    day = [start + dt.timedelta(days=i) for i in range(4)]
    assert out == [("", day[0], 15.0, False), ("", day[1], 15.0, True), ("", day[2], 15.0, True),
                   ("", day[3], 40.0, False), ("x", day[0], 1.0, False)]


@pytest.mark.parametrize("n", [9, 400, 6001, 30_000])
def test_downsampled_averages_cover_their_whole_window(spark, n):
    """Values with gaps: a missing one counts as a place of the window but not in the mean."""
    value = F.when(F.col("id") % 7 != 3, F.col("id") * 2)
    df = spark.range(n).select(F.col("id").alias("t"), value.alias("v"))
    got = {r["position"]: (r["t"], r["v"], r["moving_avg"]) for r in ts.stride_downsample(df, [F.col("t")], "v", "t").collect()}
    step, w = (n // 2000 if n > 5000 else 1), max(3, min(30, n // 10))
    assert sorted(got) == list(range(0, n, step))
    for p, (t, v, mean) in got.items():
        inside = [2 * i for i in range(p - w + 1, p + 1) if i % 7 != 3]
        assert (t, v) == (p, 2 * p if p % 7 != 3 else None)
        assert mean == (pytest.approx(sum(inside) / len(inside)) if n > 10 and p >= w - 1 else None)
