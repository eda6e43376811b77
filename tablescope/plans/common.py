"""Shared shapes of dashboard tables: zero-filled spines, ranks, shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def int_spine(spark: SparkSession, name: str, values: Sequence[int]) -> DataFrame:
    """A small fixed table of the integer keys a chart always shows."""
    return spark.createDataFrame([(int(v),) for v in values], f"{name} int")


def zero_fill(spine: DataFrame, counts: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """Left-join bounded aggregates onto a spine, missing measures as 0.

    ``counts`` holds at most one row per key of a small domain (hours, days,
    bins), so the join is a broadcast of a few rows.
    """
    joined = spine.join(F.broadcast(counts), key, "left")
    return joined.select(key, *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in measures])


def leading_rows(df: DataFrame, order: Sequence[Column], k: int, fan_in: int = 64) -> DataFrame:
    """Leave out rows that cannot be among the first k, in rounds, until few tasks hold the rest.

    In every round each task keeps its first k rows and ``fan_in`` tasks send
    theirs to one, so no task reads more than k x ``fan_in`` rows, however many
    tasks there are. Tables of up to ``fan_in`` partitions are returned as they are.
    """
    tasks = df.rdd.getNumPartitions()
    while tasks > fan_in:
        tasks = -(-tasks // fan_in)
        best = Window.partitionBy("__group").orderBy(*order)
        df = (df.withColumn("__group", F.spark_partition_id() % tasks).withColumn("__place", F.row_number().over(best))
              .where(F.col("__place") <= k).drop("__group", "__place"))
    return df


def numbered_top(df: DataFrame, order: Sequence[Column], k: int | None) -> DataFrame:
    """First k rows of an ordering with position 1..k.

    ``orderBy(...).limit(k)`` plans as a TakeOrderedAndProject: each task keeps
    its own top k and only those reach the final merge. The position is then
    numbered over at most k rows.
    """
    top = df.orderBy(*order)
    if k is not None:
        top = top.limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("position", F.row_number().over(w).cast("int"))
