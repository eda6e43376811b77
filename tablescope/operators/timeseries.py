"""Time series: extraction, positions, moving averages, daily grids, forecasts.

Order-dependent operators need each row's position in its series. A window
``row_number`` over a whole series would put that series into one task, so
positions are computed the way a distributed ``zipWithIndex`` does it:

1. range-partition the rows by (series keys, order, input row id) and sort
   each partition; the row id splits a heavily repeated order value over
   several partitions;
   ``monotonically_increasing_id`` then numbers rows inside each partition;
2. the numbered rows are checkpointed to the shared folder, which fixes the
   numbering and cuts the lineage;
3. a small table of (keys, partition) counts gives each partition's offset
   within its series by a prefix sum;
4. position = offset + index inside the partition.

Trailing windows (moving averages) then run per block of consecutive
positions; each block gets a copy of the previous block's last rows, so every
window is complete and no task holds more than one block.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import clean_double, col, role_of
from tablescope.session import shared_root

MAX_WINDOW = 30
BLOCK = 10_000
_ID_BITS = 33


def window_size(n: Column) -> Column:
    """max(3, min(30, n // 10)) for series longer than 10 points, else NULL."""
    return F.when(n > 10, F.greatest(F.lit(3), F.least(F.lit(MAX_WINDOW), F.floor(n / 10)))).cast("int")


def with_positions(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "position",
                   start: int = 0, partitions: int | None = None, total: str | None = None) -> DataFrame:
    """Adds ``name``: the row's 0-based (or ``start``-based) position in its series.

    Rows are ordered by ``order`` within each group of ``keys``; exact ties get
    consecutive positions in the order the rows were read. With ``total``, a column of
    that name holds the length of the row's series, taken from the same small
    offsets table, so no second join is needed. See the module notes for how
    this stays distributed.
    """
    spark = df.sparkSession
    shared_root(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_cols = [col(k) for k in keys]
    # The input row id breaks exact ties, so a single (keys, order) value held
    # by a large share of the rows is still split over many range partitions.
    tagged = df.withColumn("__tie", F.monotonically_increasing_id())
    ranged = (tagged.repartitionByRange(n_parts, *key_cols, *order, F.col("__tie"))
              .sortWithinPartitions(*key_cols, *order, F.col("__tie"))
              .drop("__tie")
              .withColumn("__mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    part = F.shiftright(F.col("__mid"), _ID_BITS)
    counts = ranged.groupBy(*key_cols, part.alias("__pid")).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    w = Window.partitionBy(*key_cols).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    extra = []
    if total is not None:
        offsets = offsets.withColumn(total, F.sum("__n").over(Window.partitionBy(*key_cols)))
        extra = [total]
    renamed = [f"__key{i}" for i in range(len(keys))]
    offsets = offsets.select(*[col(k).alias(r) for k, r in zip(keys, renamed)], "__pid", "__offset", "__first",
                             *extra)
    if offsets.count() <= 1_000_000:
        offsets = F.broadcast(offsets)
    # NULL keys form their own series, as in a GROUP BY, so the keys match null-safely.
    left = ranged.withColumn("__pid", part)
    cond = [left["__pid"] == offsets["__pid"]] + [left[k].eqNullSafe(offsets[r]) for k, r in zip(keys, renamed)]
    joined = left.join(offsets, cond).drop(offsets["__pid"]).drop(*renamed)
    pos = F.col("__offset") + F.col("__mid") - F.col("__first") + F.lit(start)
    return joined.withColumn(name, pos.cast("bigint")).drop("__mid", "__pid", "__offset", "__first")


def trailing_mean(df: DataFrame, keys: Sequence[str], position: str, value: str, window: str,
                  out: str = "moving_avg", block: int = BLOCK) -> DataFrame:
    """Mean of the last ``window`` values up to each position (NULL before the window fills).

    ``window`` is a per-row column (it may differ between series) of at most
    30. Rows are grouped into blocks of consecutive positions; the last 29
    rows of each block are copied into the next one so that every trailing
    frame is complete inside a single block. A NULL value takes its place in
    the window but not in the mean.
    """
    pos = F.col(position)
    b = F.floor(pos / block)
    tail = (pos % block) >= (block - (MAX_WINDOW - 1))
    copies = F.when(tail, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    expanded = df.withColumn("__copy", F.explode(copies)).withColumn("__block", b + F.col("__copy"))
    frame = Window.partitionBy(*[col(k) for k in keys], "__block").orderBy(pos) \
        .rowsBetween(-(MAX_WINDOW - 1), 0)
    vals = F.collect_list(F.struct(F.col(value).alias("v"))).over(frame)  # structs keep the places of NULLs
    framed = expanded.withColumn("__vals", vals).filter(F.col("__copy") == 0)
    w = F.col(window)
    size = F.size(F.col("__vals"))
    recent = F.filter(F.slice(F.col("__vals"), size - w + 1, w)["v"], lambda v: v.isNotNull())
    mean = F.try_divide(F.aggregate(recent, F.lit(0.0), lambda acc, x: acc + x), F.size(recent))
    framed = framed.withColumn(out, F.when(w.isNotNull() & (pos + 1 >= w) & (size >= w), mean))
    return framed.drop("__copy", "__block", "__vals")


def series_frame(df: DataFrame, keys: Sequence[str], time_col: str, value_columns: Sequence[str]) -> DataFrame:
    """Long (keys..., column_name, time, value) rows of non-missing values."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[col(k) for k in keys], col(time_col), F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), clean_double(c, types[c]).alias("value")) for c in value_columns
    ])).alias("s")).select(*keys, "s.column_name", time_col, "s.value").filter(F.col("value").isNotNull())


def first_numeric(df: DataFrame, k: int = 3) -> list[str]:
    return [f.name for f in df.schema.fields if role_of(f.dataType) == "numeric"][:k]


def time_series_extract(df: DataFrame, keys: Sequence[str], time_col: str, value_columns: Sequence[str],
                        min_points: int = 2) -> DataFrame:
    """Date-ordered series per key and value column, positions 1.., short series dropped."""
    long = series_frame(df, keys, time_col, value_columns)
    skeys = [*keys, "column_name"]
    with_pos = with_positions(long, skeys, [F.col(time_col), F.col("value")], start=1, total="__len")
    return with_pos.filter(F.col("__len") >= min_points).select(*keys, "column_name", "position", time_col, "value")


def index_series(df: DataFrame, order: Sequence[Column], value_column: str) -> DataFrame:
    """Row position (numbered before dropping missing values) as time for one column."""
    types = {f.name: f.dataType for f in df.schema.fields}
    numbered = with_positions(df, [], order)
    return numbered.select("position", clean_double(value_column, types[value_column]).alias("value")) \
        .filter(F.col("value").isNotNull())


def moving_average(df: DataFrame, keys: Sequence[str], time_col: str, value_column: str) -> DataFrame:
    """Trailing moving average per series, window max(3, min(30, n // 10)) for n > 10."""
    types = {f.name: f.dataType for f in df.schema.fields}
    pts = df.select(*[col(k) for k in keys], col(time_col), clean_double(value_column, types[value_column])
                    .alias(value_column)).filter(F.col(value_column).isNotNull())
    numbered = with_positions(pts, keys, [F.col(time_col), F.col(value_column)], start=0, total="__len")
    sized = numbered.withColumn("window", window_size(F.col("__len")))
    smoothed = trailing_mean(sized, keys, "position", value_column, "window")
    return smoothed.select(*keys, (F.col("position") + 1).cast("bigint").alias("position"), time_col,
                           value_column, "window", "moving_avg")


def stride_downsample(df: DataFrame, order: Sequence[Column], value_column: str, time_col: str,
                      target: int = 2000, min_rows: int = 5000) -> DataFrame:
    """Moving average of one long series at every k-th point only (k = n // target if n > min_rows, else 1).

    Rows outside the windows of these points are left out before the shuffle, so
    a few ten thousand rows are averaged however long the series is. A NULL
    value takes its place in a window but not in its mean.
    """
    numbered = with_positions(df, [], order, total="__len")
    n, pos, w = F.col("__len"), F.col("position"), F.col("__window")
    step = F.when(n > min_rows, F.floor(n / target)).otherwise(1).cast("bigint")
    first = F.ceil(pos / F.col("__step")).cast("bigint") * F.col("__step")
    last = F.least(pos + F.coalesce(w, F.lit(1)) - 1, n - 1)
    near = (numbered.withColumns({"__step": step, "__window": window_size(n)}).withColumn("__first", first)
            .where(F.col("__first") <= last)
            .withColumn("__point", F.explode(F.sequence(F.col("__first"), last, F.col("__step")))))
    own = F.col("__point") == pos
    points = near.groupBy("__point").agg(
        F.any_value(F.when(own, F.struct(col(time_col), col(value_column))), ignoreNulls=True).alias("__row"),
        F.avg(clean_double(value_column, df.schema[value_column].dataType)).alias("__mean"),
        F.max(w).alias("__window"))
    return points.select(F.col("__point").alias("position"), "__row.*",
                         F.when(F.col("__point") + 1 >= w, F.col("__mean")).alias("moving_avg"))


def daily_grid(df: DataFrame, keys: Sequence[str], day_col: str, value_column: str) -> DataFrame:
    """Mean per calendar day on a gapless grid per series, gaps forward-filled.

    The grid is generated from each series' first and last day, so its size
    follows the calendar span, not the row count; the forward fill is a
    window per series over those days.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    pts = df.select(*[col(k) for k in keys], F.to_date(col(day_col)).alias("day"),
                    clean_double(value_column, types[value_column]).alias("v")).filter(F.col("v").isNotNull())
    daily = pts.groupBy(*keys, "day").agg(F.avg("v").alias("__mean"))
    spans = daily.groupBy(*keys).agg(F.min("day").alias("__lo"), F.max("day").alias("__hi"))
    grid = spans.select(*keys, F.explode(F.sequence("__lo", "__hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    means = daily.select(*[col(k).alias(f"__key{i}") for i, k in enumerate(keys)], F.col("day").alias("__day"),
                         "__mean")
    cond = [grid["day"] == means["__day"]] + [grid[k].eqNullSafe(means[f"__key{i}"]) for i, k in enumerate(keys)]
    joined = grid.join(means, cond, "left")
    w = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return joined.select(*keys, "day", F.last("__mean", ignorenulls=True).over(w).alias("close_mean"),
                         F.col("__mean").isNull().alias("filled"))


def fit_arima_111(x: np.ndarray) -> tuple[float, float]:
    """(phi, theta) of ARIMA(1,1,1) without constant by conditional least squares.

    The differenced series y follows y_t = phi y_{t-1} + e_t + theta e_{t-1};
    the sum of squared e (with e_0 = 0) is minimised over a grid of (phi,
    theta) in (-1, 1)^2, evaluated for all grid points at once, and then
    refined around the best point.
    """
    y = np.diff(np.asarray(x, dtype=float))
    if len(y) < 3 or np.allclose(y, 0):
        return 0.0, 0.0

    def sse(phi: np.ndarray, theta: np.ndarray) -> np.ndarray:
        e_prev = np.zeros_like(phi)
        total = np.zeros_like(phi)
        for t in range(1, len(y)):
            e = y[t] - phi * y[t - 1] - theta * e_prev
            e = np.clip(e, -1e150, 1e150)
            total += e * e
            e_prev = e
        return total

    lo, hi, best = -0.98, 0.98, (0.0, 0.0)
    step = (hi - lo) / 24
    centre = (0.0, 0.0)
    for _ in range(4):
        grid = np.arange(-12, 13) * step
        phi, theta = np.meshgrid(np.clip(centre[0] + grid, lo, hi), np.clip(centre[1] + grid, lo, hi))
        cost = sse(phi.ravel(), theta.ravel())
        i = int(np.nanargmin(cost))
        best = (float(phi.ravel()[i]), float(theta.ravel()[i]))
        centre = best
        step /= 6
    return best


def arima_forecast(x: np.ndarray, horizon: int = 30) -> np.ndarray:
    """Point forecasts of the next ``horizon`` values of an ARIMA(1,1,1) fit."""
    x = np.asarray(x, dtype=float)
    phi, theta = fit_arima_111(x)
    y = np.diff(x)
    e_prev = 0.0
    for t in range(1, len(y)):
        e_prev = y[t] - phi * y[t - 1] - theta * e_prev
    out = np.empty(horizon)
    last_y = y[-1] if len(y) else 0.0
    level = x[-1]
    for h in range(horizon):
        step = phi * last_y + (theta * e_prev if h == 0 else 0.0)
        level = level + step
        out[h] = level
        last_y = step
    if not np.all(np.isfinite(out)):
        out = np.full(horizon, x[-1])
    return out


def daily_forecast(grid: DataFrame, keys: Sequence[str], horizon: int = 30, min_days: int = 31) -> DataFrame:
    """One ARIMA(1,1,1) fit per series on its daily grid; forecasts for the next days.

    ``groupBy(keys).applyInPandas`` hands each series (one row per calendar
    day, so bounded by its span) to one Python task.
    """
    key_fields = [f for f in grid.schema.fields if f.name in keys]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in key_fields) + \
        ", day date, horizon int, forecast double"

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        if len(pdf) < min_days:
            return pd.DataFrame(columns=[f.name for f in key_fields] + ["day", "horizon", "forecast"])
        values = pdf["close_mean"].to_numpy(dtype=float)
        fc = arima_forecast(values, horizon)
        last = pd.Timestamp(pdf["day"].iloc[-1])
        out = pd.DataFrame({
            "day": [(last + pd.Timedelta(days=h)).date() for h in range(1, horizon + 1)],
            "horizon": np.arange(1, horizon + 1, dtype="int32"),
            "forecast": fc,
        })
        for f in key_fields:
            out.insert(0, f.name, pdf[f.name].iloc[0])
        return out[[f.name for f in key_fields] + ["day", "horizon", "forecast"]]

    return grid.select(*keys, "day", "close_mean").groupBy(*keys).applyInPandas(fit, schema)
