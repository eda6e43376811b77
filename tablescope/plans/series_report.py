"""End-to-end time-series analysis of a table of instrument quotes.

For every series (key x each of the first three numeric columns) the report
gives its span, smoothing window, stride and latest smoothed value. As side
outputs it saves the smoothed, thinned series and the 30-day daily forecast
of the close per key, so dashboards can read them without recomputing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.operators import timeseries as ts


def series_report(df: DataFrame, keys: Sequence[str], time_col: str, forecast_column: str,
                  out_dir: str, target_points: int = 2000, min_rows: int = 5000) -> tuple[DataFrame, str, str]:
    """Returns (report, path of saved series, path of saved forecasts)."""
    values = ts.first_numeric(df, 3)
    long = ts.series_frame(df, keys, time_col, values)
    skeys = [*keys, "column_name"]
    numbered = ts.with_positions(long, skeys, [F.col(time_col), F.col("value")], start=0, total="__len") \
        .filter(F.col("__len") >= 2)
    sized = numbered.withColumn("window", ts.window_size(F.col("__len")))
    smoothed = ts.trailing_mean(sized, skeys, "position", "value", "window")
    step = F.when(F.col("__len") > min_rows, F.floor(F.col("__len") / target_points)).cast("int")
    smoothed = smoothed.withColumn("step", step)
    series_path = f"{out_dir}/series"
    (smoothed.filter(F.col("step").isNull() | (F.col("position") % F.col("step") == 0))
     .select(*skeys, "position", time_col, "value", "moving_avg")
     .write.mode("overwrite").partitionBy("column_name").parquet(series_path))
    is_last = F.col("position") == F.col("__len") - 1
    report = smoothed.groupBy(*skeys).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_points"),
        F.min(time_col).alias("first_date"), F.max(time_col).alias("last_date"),
        F.avg("value").alias("mean"),
        F.first("window").alias("window"),
        F.max(F.when(is_last, F.col("moving_avg"))).alias("last_moving_avg"),
        F.first("step").alias("step"),
    )
    forecast_path = f"{out_dir}/forecast"
    grid = ts.daily_grid(df, keys, time_col, forecast_column)
    ts.daily_forecast(grid, keys).write.mode("overwrite").partitionBy(*keys).parquet(forecast_path)
    return report, series_path, forecast_path
