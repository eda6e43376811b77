"""Physical plans keep the properties that matter on large tables."""

import contextlib
import io

from pyspark.sql import functions as F

from tablescope.operators import stats
from tablescope.operators import timeseries as ts
from tablescope.plans.common import leading_rows, numbered_top


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_per_column_top_values_are_limited_before_the_shuffle(spark):
    df = spark.range(0, 1000).select((F.col("id") % 7).cast("string").alias("a"),
                                     (F.col("id") % 13).cast("string").alias("b"))
    plan = plan_of(stats.value_counts(df, k=3))
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "partial_count" in plan


def test_top_k_report_keeps_only_k_rows_per_task(spark):
    df = spark.range(0, 1000).select(F.col("id"), (F.col("id") * 7 % 101).alias("v"))
    plan = plan_of(numbered_top(df, [F.col("v").desc(), F.col("id")], 5))
    assert "TakeOrderedAndProject" in plan


def test_position_offsets_are_broadcast(spark):
    df = spark.range(0, 1000).select((F.col("id") % 3).alias("k"), F.col("id").alias("t"))
    plan = plan_of(ts.with_positions(df, ["k"], [F.col("t")]))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_first_rows_of_many_tasks_meet_in_small_groups(spark):
    df = spark.range(0, 20_000, 1, 200).select(F.col("id"), (F.col("id") * 7919 % 20_011).alias("v"))
    order = [F.col("v").asc(), F.col("id").asc()]
    left = leading_rows(df, order, 20, fan_in=8)
    assert plan_of(left).count("WindowGroupLimit") >= 4  # before and after each shuffle
    assert left.count() <= 20 * 8
    top = [r["id"] for r in numbered_top(left, order, 20).orderBy("position").collect()]
    assert top == [r["id"] for r in df.orderBy(*order).limit(20).collect()]
