"""Small worked examples and edge cases, on rows built here."""

import pytest
from pyspark.sql import functions as F

from tablescope.operators import clean, quality, stats
from tablescope.operators.quantiles import exact_quantiles
from tablescope.operators.timeseries import daily_grid, moving_average
from tablescope.plans.rollups import stacked_breakdown, top_n_by_metric
from tablescope.plans import retail


def values_df(spark, values, name="x"):
    return spark.createDataFrame([(v,) for v in values], f"{name} double")


def test_moments_of_worked_example(spark):
    df = values_df(spark, [1.0, 2.0, 3.0, 4.0, 100.0])
    r = stats.distribution_stats(df).first()
    assert r["mean"] == pytest.approx(22.0)
    assert r["std"] == pytest.approx(43.617657, rel=1e-6)
    assert r["median"] == pytest.approx(3.0)
    assert r["skewness"] == pytest.approx(2.232396, rel=1e-6)
    assert r["kurtosis"] == pytest.approx(4.986866, rel=1e-6)
    d = stats.describe_numeric(df).first()
    assert (d["p25"], d["p50"], d["p75"]) == (2.0, 3.0, 4.0)


def test_constant_column_moments_are_zero_and_tiny_columns_null(spark):
    r = stats.distribution_stats(values_df(spark, [5.0] * 6)).first()
    assert r["skewness"] == 0.0 and r["kurtosis"] == 0.0
    r = stats.distribution_stats(values_df(spark, [5.0, 6.0])).first()
    assert r["skewness"] is None and r["kurtosis"] is None


def test_iqr_fences_and_capping(spark):
    df = values_df(spark, [1.0, 2.0, 3.0, 4.0, 100.0, None])
    r = stats.iqr_outlier_summary(df).first()
    assert (r["lower"], r["upper"], r["outliers"]) == (-1.0, 7.0, 1)
    assert r["outlier_pct"] == pytest.approx(20.0)
    capped = sorted((r["x"] for r in clean.cap_outliers_iqr(df).collect()), key=lambda v: (v is None, v))
    assert capped == [1.0, 2.0, 3.0, 4.0, 7.0, None]


def test_auto_clean_takes_quartiles_after_filling(spark):
    df = values_df(spark, [1.0, 2.0, 3.0, 4.0, 100.0, None])
    out = sorted(r["x"] for r in clean.auto_clean(df).collect())
    # NULL -> median 3; quartiles of 1,2,3,3,4,100 are 2.25 and 3.75; 100 -> 6.
    assert out == [1.0, 2.0, 3.0, 3.0, 4.0, 6.0]


def test_quality_score_worked_example(spark):
    df = spark.createDataFrame([(1.0, "a"), (1.0, "a"), (None, "b"), (4.0, None)], "n double, s string")
    r = quality.quality_score(df).first()
    assert (r["n_rows"], r["missing_cells"], r["duplicate_rows"], r["issue_columns"]) == (4, 2, 1, 1)
    assert r["quality_score"] == pytest.approx(70.0)


def test_empty_table_summary(spark):
    df = spark.createDataFrame([], "n double, s string")
    r = quality.dataset_summary(df).first()
    assert r["n_rows"] == 0 and r["duplicate_rows"] == 0 and r["missing_cells"] == 0
    assert r["quality_score"] == pytest.approx(100.0)
    assert r["top_missing"] == []


def test_nan_counts_as_missing_and_infinity_as_issue(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (1.0,)], "x double")
    r = quality.quality_score(df).first()
    assert r["missing_cells"] == 1 and r["issue_columns"] == 1
    assert quality.non_finite_counts(df).first()["bad_cells"] == 2


def test_pairwise_complete_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, None), (3.0, 5.0), (4.0, 4.0), (None, 9.0)], "a double, b double")
    corr = {(r["var1"], r["var2"]): r for r in stats.correlation_matrix(df).collect()}
    assert corr[("a", "b")]["correlation"] == pytest.approx(0.785714, rel=1e-5)
    assert corr[("a", "b")]["n_pairs"] == 3


def test_constant_column_correlation_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 5.0)], "a double, b double")
    corr = {(r["var1"], r["var2"]): r["correlation"] for r in stats.correlation_matrix(df).collect()}
    assert corr[("a", "b")] is None and corr[("a", "a")] is None and corr[("b", "b")] == pytest.approx(1.0)


def test_mode_ties_go_to_smallest(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "s string")
    assert [r["s"] for r in clean.impute_mode(df).collect()].count("a") == 3


def test_exact_quantiles_match_percentile_even_with_tiny_brackets(spark):
    df = spark.range(0, 5000).select(((F.col("id") * 7919) % 1013).cast("double").alias("x"),
                                     F.when(F.col("id") % 3 == 0, F.lit(5.0)).otherwise(F.col("id") / 7).alias("y"))
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]
    want = df.agg(*[F.percentile(c, probs).alias(c) for c in ["x", "y"]]).first()
    for size, cap in [(4096, 50_000), (64, 10)]:
        got = exact_quantiles(df, ["x", "y"], probs, sketch_size=size, max_collect=cap)
        for c in ["x", "y"]:
            for p, w in zip(probs, want[c]):
                assert got[c][p] == pytest.approx(w, rel=1e-12, abs=1e-12)


def test_quantiles_collect_a_bounded_number_of_values(spark, monkeypatch):
    from tablescope.operators import quantiles
    collected = []
    close_in = quantiles._close_in

    def watched(df, searches, max_collect):
        close_in(df, searches, max_collect)
        collected.extend(s.size for s in searches if not s.missing())
    monkeypatch.setattr(quantiles, "_close_in", watched)
    df = spark.range(0, 400_000, 1, 20).select(F.rand(3).alias("x"))
    got = exact_quantiles(df, ["x"], [0.5], sketch_size=256, max_collect=1000)
    assert got["x"][0.5] == pytest.approx(df.agg(F.percentile("x", 0.5)).first()[0], rel=1e-12)
    assert collected and max(collected) <= 1000


def test_quantiles_of_few_or_no_values(spark):
    df = spark.createDataFrame([(1.0, None, 7.0), (2.0, None, None), (float("nan"), None, None)],
                               "a double, b double, c double")
    got = exact_quantiles(df, ["a", "b", "c"], [0.25, 0.5])
    assert got == {"a": {0.25: 1.25, 0.5: 1.5}, "b": {0.25: None, 0.5: None}, "c": {0.25: 7.0, 0.5: 7.0}}
    assert exact_quantiles(df.limit(0), ["a"], [0.5]) == {"a": {0.5: None}}


def test_moving_average_window_and_warm_up(spark):
    df = spark.createDataFrame([("s", i, float(i + 1)) for i in range(12)], "k string, t int, v double")
    rows = moving_average(df, ["k"], "t", "v").orderBy("position").collect()
    assert rows[0]["window"] == 3
    assert [r["moving_avg"] for r in rows] == [None, None] + [float(i) for i in range(2, 12)]


def test_daily_grid_forward_fill(spark):
    import datetime as dt
    df = spark.createDataFrame([("s", dt.date(2024, 1, 1), 10.0), ("s", dt.date(2024, 1, 1), 20.0),
                                ("s", dt.date(2024, 1, 4), 40.0)], "k string, d date, v double")
    rows = daily_grid(df, ["k"], "d", "v").orderBy("day").collect()
    assert [r["close_mean"] for r in rows] == [15.0, 15.0, 15.0, 40.0]
    assert [r["filled"] for r in rows] == [False, True, True, False]


def test_top_n_keeps_ties(spark):
    df = spark.createDataFrame([(c,) for c, n in [("a", 9), ("b", 7), ("c", 7), ("d", 1)] for _ in range(n)],
                               "c string")
    rows = sorted((r["c"], r["rank"]) for r in top_n_by_metric(df, "c", n=2).collect())
    assert rows == [("a", 1), ("b", 2), ("c", 2)]


def test_stacked_breakdown_ranks_categories_by_their_whole_total(spark):
    df = spark.createDataFrame([("a", 1, 5.0), ("a", 2, 5.0), ("b", 1, 9.0), ("c", 1, 2.0), ("c", 2, 8.0), (None, 1, 99.0)],
                               "c string, y int, v double")
    got = stacked_breakdown(df.filter("c is not null"), "c", F.col("y"), "year", n=1, value="v")
    assert sorted(map(tuple, got.collect())) == [("a", 1, 5.0), ("a", 2, 5.0), ("c", 1, 2.0), ("c", 2, 8.0)]
    means = stacked_breakdown(df, "c", F.col("y"), "year", n=2, metric="mean", value="v")
    assert sorted(map(tuple, means.collect())) == [("b", 1, 9.0)]


def test_chosen_country_against_the_rest(spark):
    import datetime as dt
    day = dt.datetime(2024, 1, 5)
    df = spark.createDataFrame([(day, "France", 3, 1.0), (day, "Spain", 1, 4.0), (day, "Italy", 5, 1.0)],
                               "invoice_ts timestamp, country string, quantity int, price double")
    assert [tuple(r) for r in retail.country_against_rest(df, "France").orderBy("position").collect()] == [
        (1, "France", 3.0, 25.0), (2, "Rest", 9.0, 75.0)]
    assert retail.country_against_rest(df, "Peru").orderBy("position").first()["revenue"] == 0.0


def test_growth_rounds_half_up(spark):
    import datetime as dt
    df = spark.createDataFrame([(dt.datetime(2024, 1, 5), 800, 1.0), (dt.datetime(2024, 2, 5), 700, 1.0)],
                               "invoice_ts timestamp, quantity int, price double")
    assert retail.retail_mom_growth(df).first()["growth_pct"] == -12


def test_sample_rows_is_exact_repeatable_and_a_sub_multiset(spark):
    df = spark.range(0, 3000).select((F.col("id") % 1000).alias("v"))
    a = sorted(r["v"] for r in clean.sample_rows(df, 500).collect())
    b = sorted(r["v"] for r in clean.sample_rows(df.repartition(7), 500).collect())
    assert a == b and len(a) == 500
    big = sorted(r["v"] for r in clean.sample_rows(df, 2000).collect())
    assert len(big) == 2000
    assert len(clean.sample_rows(df, 5000).collect()) == 3000


def test_numeric_text_rules(spark):
    df = spark.createDataFrame([("1", "1.5", "1d", " 2 ", None), ("-3", "2e3", "x", "4", None)],
                               "a string, b string, c string, d string, e string")
    r = {x["column_name"]: (x["new_type"], x["non_numeric_values"]) for x in clean.numeric_text_report(df).collect()}
    assert r == {"a": ("BIGINT", 0), "b": ("DOUBLE", 0), "c": ("STRING", 2), "d": ("BIGINT", 0), "e": ("STRING", 0)}


def test_narrow_type_edges(spark):
    assert clean.narrowed_type(-128, 127, "BIGINT") == "TINYINT"
    assert clean.narrowed_type(0, 128, "BIGINT") == "SMALLINT"
    assert clean.narrowed_type(0, 32768, "BIGINT") == "INT"
    assert clean.narrowed_type(0, 2 ** 31, "BIGINT") == "BIGINT"
    assert clean.narrowed_type(None, None, "INT") == "INT"


def test_datetime_detection_skips_numbers(spark):
    df = spark.createDataFrame([("2020", "March 9, 2016", "12:00:01", "2024-02-30")],
                               "y string, m string, t string, bad string")
    r = {x["column_name"]: (x["is_datetime"], x["is_time_axis"]) for x in clean.detect_datetime_columns(df).collect()}
    assert r == {"y": (False, False), "m": (True, True), "t": (True, False), "bad": (False, False)}


def test_drop_empty_rows_and_columns(spark):
    df = spark.createDataFrame([(1.0, None), (None, None), (float("nan"), None), (2.0, None)], "x double, e string")
    out = clean.drop_empty_rows_columns(df)
    assert out.columns == ["x"] and sorted(r["x"] for r in out.collect()) == [1.0, 2.0]


def test_preview_text(spark):
    df = spark.createDataFrame([("b", 156.0, None), ("a", 2.8, 3)], "k string, v double, n int")
    rows = clean.preview_rows(df, ["k"], 10).collect()
    assert [(r["k"], r["v"], r["n"]) for r in rows] == [("a", "2.8", "3"), ("b", "156", "N/A")]


def test_short_series_keeps_every_point_without_a_window(spark):
    from tablescope.operators.timeseries import stride_downsample

    df = spark.createDataFrame([(i, float(i)) for i in range(8)], "t int, v double")
    rows = stride_downsample(df, [F.col("t")], "v", "t").orderBy("position").collect()
    assert [r["position"] for r in rows] == list(range(8))
    assert all(r["moving_avg"] is None for r in rows)


def test_category_share_by_hand(spark):
    from tablescope.plans.rollups import category_share

    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), ("b", None), ("c", 1.0)], "k string, v double")
    assert {r["k"]: (r["value"], r["share_pct"]) for r in category_share(df, "k", "v").collect()} == {
        "a": (3.0, 75.0), "b": (None, None), "c": (1.0, 25.0)}


def test_chart_points_by_hand(spark):
    from tablescope.plans.rollups import chart_points

    df = spark.createDataFrame([(2, 1.0, None), (None, 5.0, 6.0), (1, 3.0, 4.0), (1, 2.0, 9.0)], "t int, x double, y double")
    assert sorted(tuple(r) for r in chart_points(df, "x", "y", ["t"], 3).collect()) == [(1, 5.0, 6.0), (2, 2.0, 9.0), (3, 3.0, 4.0)]


def test_column_profile_by_hand(spark):
    from tablescope.operators.stats import column_profile

    df = spark.createDataFrame([(1, "x"), (2, "x"), (None, "y"), (3, None)], "n int, s string")
    assert sorted(tuple(r) for r in column_profile(df).collect()) == [
        ("n", "INT", "numeric", 1, 25.0, 3, "1", 1, 2.0, 1.0, 1.0, 3.0),
        ("s", "STRING", "categorical", 1, 25.0, 2, "x", 2, None, None, None, None)]
