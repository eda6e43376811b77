"""Cleaning and normalising operators: empties, types, imputation, capping.

Fill values and fences are a few numbers per column. They are computed by an
aggregate first and then applied as literals in a single projection, so the
cleaning itself is a narrow, codegen-friendly map over the rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import (
    CATEGORICAL_ROLE, NUMERIC_ROLE, clean_double, col, columns_of_role, is_integral, missing, role_of,
)
from tablescope.functions.text import INTEGER_PATTERN, NUMBER_PATTERN
from tablescope.operators.quantiles import exact_quantiles
from tablescope.operators.stats import column_modes


def _types(df: DataFrame) -> dict:
    return {f.name: f.dataType for f in df.schema.fields}


def select_by_role(df: DataFrame, role: str) -> DataFrame:
    """Only the columns of one role (``numeric``, ``categorical``, ``non_numeric``), in table order."""
    return df.select([col(c) for c in columns_of_role(df, role)])


def drop_empty_rows_columns(df: DataFrame) -> DataFrame:
    """Drop rows whose every cell is missing and columns with no value.

    One aggregate counts the present values per column; the row filter and
    the column projection are then a single narrow step.
    """
    fields = list(df.schema.fields)
    present = df.agg(*[F.count_if(~missing(f.name, f.dataType)).alias(f"p{i}")
                       for i, f in enumerate(fields)]).first()
    keep = [f for i, f in enumerate(fields) if present[f"p{i}"] > 0]
    if not keep:
        return df.select().limit(0)
    any_present = None
    for f in fields:
        cond = ~missing(f.name, f.dataType)
        any_present = cond if any_present is None else (any_present | cond)
    return df.filter(any_present).select([col(f.name) for f in keep])


def numeric_text_report(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per text column: the numeric type it can take and its non-numeric values.

    A value is a number if, trimmed, it is an optional sign, digits with an
    optional fraction and an optional exponent. A column converts when every
    non-null value is a number: to BIGINT if none has a point or exponent,
    else to DOUBLE. Other columns keep their type.
    """
    types = _types(df)
    cols = list(columns) if columns is not None else [f.name for f in df.schema.fields]
    exprs = []
    for i, c in enumerate(cols):
        if role_of(types[c]) == CATEGORICAL_ROLE:
            v = F.trim(col(c))
            exprs += [F.count_if(col(c).isNotNull() & ~v.rlike(NUMBER_PATTERN)).alias(f"bad{i}"),
                      F.count_if(col(c).isNotNull() & ~v.rlike(INTEGER_PATTERN)).alias(f"frac{i}"),
                      F.count_if(col(c).isNotNull() & v.try_cast("bigint").isNull()).alias(f"wide{i}"),
                      F.count_if(col(c).isNotNull() & v.try_cast("decimal(38,0)").isNull()).alias(f"over{i}"),
                      F.count(col(c)).alias(f"n{i}")]
    row = df.agg(*exprs).first() if exprs else None
    rows = []
    for i, c in enumerate(cols):
        if role_of(types[c]) != CATEGORICAL_ROLE:
            rows.append((c, types[c].simpleString().upper(), 0))
            continue
        bad, frac, n = row[f"bad{i}"], row[f"frac{i}"], row[f"n{i}"]
        if n > 0 and bad == 0:
            # Integers beyond 64 bits stay exact as DECIMAL, and as text beyond 38 digits.
            whole = "BIGINT" if row[f"wide{i}"] == 0 else "DECIMAL(38,0)" if row[f"over{i}"] == 0 else "STRING"
            rows.append((c, whole if frac == 0 else "DOUBLE", 0))
        else:
            rows.append((c, "STRING", int(bad)))
    return df.sparkSession.createDataFrame(rows, "column_name string, new_type string, non_numeric_values bigint")


def coerce_numeric(df: DataFrame, report: DataFrame | None = None) -> DataFrame:
    """Cast the text columns that hold only numbers to BIGINT, DECIMAL(38,0) or DOUBLE."""
    report = report if report is not None else numeric_text_report(df)
    target = {r["column_name"]: r["new_type"] for r in report.collect()}
    types = _types(df)
    out = []
    for f in df.schema.fields:
        t = target.get(f.name)
        if role_of(types[f.name]) == CATEGORICAL_ROLE and t not in (None, "STRING"):
            out.append(F.trim(col(f.name)).try_cast(t).alias(f.name))
        else:
            out.append(col(f.name))
    return df.select(out)


_INT_RANGES = [("TINYINT", -128, 127), ("SMALLINT", -32768, 32767), ("INT", -2 ** 31, 2 ** 31 - 1)]


def narrowed_type(lo: int | None, hi: int | None, current: str) -> str:
    if lo is None or hi is None:
        return current
    for name, a, b in _INT_RANGES:
        if a <= lo and hi <= b:
            return name
    return "BIGINT"


def narrow_types(df: DataFrame, table_name: str = "table") -> DataFrame:
    """Per integer column: min, max and the smallest integer type holding them."""
    ints = [f for f in df.schema.fields if is_integral(f.dataType)]
    row = df.agg(*[F.min(col(f.name)).alias(f"lo{i}") for i, f in enumerate(ints)],
                 *[F.max(col(f.name)).alias(f"hi{i}") for i, f in enumerate(ints)]).first() if ints else None
    rows = []
    for i, f in enumerate(ints):
        cur = f.dataType.simpleString().upper()
        lo, hi = row[f"lo{i}"], row[f"hi{i}"]
        rows.append((table_name, f.name, cur, narrowed_type(lo, hi, cur),
                     None if lo is None else int(lo), None if hi is None else int(hi)))
    return df.sparkSession.createDataFrame(
        rows, "table_name string, column_name string, current_type string, narrowed_type string, "
              "min_value bigint, max_value bigint")


def apply_narrow_types(df: DataFrame, report: DataFrame) -> DataFrame:
    """Cast integer columns to the types of a ``narrow_types`` report."""
    target = {r["column_name"]: r["narrowed_type"] for r in report.collect()}
    sql = {"TINYINT": "tinyint", "SMALLINT": "smallint", "INT": "int", "BIGINT": "bigint"}
    return df.select([col(f.name).cast(sql[target[f.name]]).alias(f.name) if f.name in target else col(f.name)
                      for f in df.schema.fields])


def write_narrowed(df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` with tightened integer types and return the written table."""
    narrowed = apply_narrow_types(df, narrow_types(df))
    narrowed.write.mode(mode).parquet(path)
    return df.sparkSession.read.parquet(path)


def detect_categoricals(df: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Text columns whose distinct values are fewer than ``threshold`` of the rows."""
    from tablescope.operators.quality import distinct_counts

    text = columns_of_role(df, CATEGORICAL_ROLE)
    sub = df.select([col(c) for c in text])
    counts = distinct_counts(sub)
    n_rows = df.agg(F.count(F.lit(1)).cast("bigint")).scalar()
    ratio = F.try_divide(F.col("distinct_values").cast("double"), n_rows)
    return counts.select("column_name", "distinct_values", n_rows.alias("n_rows"), ratio.alias("ratio"),
                         F.coalesce(ratio < threshold, F.lit(False)).alias("is_categorical"))


# Date and time layouts recognised in text columns: (shape pattern, parse format).
DATETIME_LAYOUTS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
    (r"^\d{2}/\d{2}/\d{4}$", "dd/MM/yyyy"),
    (r"^[A-Za-z]+ \d{1,2}, \d{4}$", "MMMM d, yyyy"),
    (r"^\d{2}:\d{2}:\d{2}$", "HH:mm:ss"),
]


def _parses_as_datetime(c: Column) -> Column:
    v = F.trim(c)
    month_name = F.concat(F.upper(F.substring(v, 1, 1)), F.lower(F.substring(v, 2, 1000)))
    ok = F.lit(False)
    for shape, fmt in DATETIME_LAYOUTS:
        text = month_name if fmt.startswith("MMMM") else v
        ok = ok | (v.rlike(shape) & F.try_to_timestamp(text, F.lit(fmt)).isNotNull())
    return ok


def detect_datetime_columns(df: DataFrame) -> DataFrame:
    """Text columns whose every non-null value is a date or time; the first is the axis.

    Columns that look numeric are excluded first, so '2020' never counts as a date.
    """
    report = {r["column_name"]: r["new_type"] for r in numeric_text_report(df).collect()}
    text = [c for c in columns_of_role(df, CATEGORICAL_ROLE) if report.get(c) == "STRING"]
    exprs = []
    for i, c in enumerate(text):
        exprs += [F.count(col(c)).alias(f"n{i}"),
                  F.count_if(col(c).isNotNull() & ~_parses_as_datetime(col(c))).alias(f"bad{i}")]
    row = df.agg(*exprs).first() if exprs else None
    rows, axis_taken = [], False
    for i, c in enumerate(columns_of_role(df, CATEGORICAL_ROLE)):
        is_dt = c in text and row[f"n{text.index(c)}"] > 0 and row[f"bad{text.index(c)}"] == 0
        is_axis = is_dt and not axis_taken
        axis_taken |= is_axis
        rows.append((c, bool(is_dt), bool(is_axis)))
    return df.sparkSession.createDataFrame(rows, "column_name string, is_datetime boolean, is_time_axis boolean")


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    q = exact_quantiles(df, columns, [0.5])
    return {c: q[c][0.5] for c in columns}


def impute_median(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill NULL/NaN of numeric columns with the interpolated median; numerics become DOUBLE."""
    types = _types(df)
    cols = list(columns) if columns is not None else columns_of_role(df, NUMERIC_ROLE)
    med = column_medians(df, cols)
    return df.select([
        (F.coalesce(clean_double(f.name, types[f.name]), F.lit(med[f.name]).cast("double"))
         if med[f.name] is not None else clean_double(f.name, types[f.name])).alias(f.name)
        if f.name in cols else col(f.name)
        for f in df.schema.fields
    ])


def _typed_literal(text: str, data_type):
    if isinstance(data_type, T.DateType):
        return F.to_date(F.lit(text))
    return F.lit(text).cast(data_type)


def impute_mode(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill NULLs of non-numeric columns with the most frequent value (ties: smallest)."""
    types = _types(df)
    cols = list(columns) if columns is not None else columns_of_role(df, "non_numeric")
    if cols:  # Values are counted only where there is a gap to fill.
        gaps = df.agg(*[F.count_if(col(c).isNull()) for c in cols]).first()
        cols = [c for c, n in zip(cols, gaps) if n]
    modes = column_modes(df, cols)
    out = []
    for f in df.schema.fields:
        mode = modes.get(f.name, (None, 0))[0] if f.name in cols else None
        if mode is None:
            out.append(col(f.name))
        else:
            out.append(F.coalesce(col(f.name), _typed_literal(mode, types[f.name])).alias(f.name))
    return df.select(out)


def _clip(x: Column, lo: float, hi: float) -> Column:
    # A `when` chain rather than least/greatest, which would turn NULL into a fence.
    return F.when(x < F.lit(lo), F.lit(lo)).when(x > F.lit(hi), F.lit(hi)).otherwise(x)


def cap_outliers_iqr(df: DataFrame, columns: Sequence[str] | None = None, k: float = 1.5,
                     skip_zero_iqr: bool = False) -> DataFrame:
    """Clip numeric columns to [q1 - k IQR, q3 + k IQR]; NULL stays NULL; numerics become DOUBLE.

    With q1 = q3 the column is flattened to that value unless ``skip_zero_iqr``.
    """
    types = _types(df)
    cols = list(columns) if columns is not None else columns_of_role(df, NUMERIC_ROLE)
    q = exact_quantiles(df, cols, [0.25, 0.75])
    out = []
    for f in df.schema.fields:
        if f.name not in cols:
            out.append(col(f.name))
            continue
        x = clean_double(f.name, types[f.name])
        q1, q3 = q[f.name][0.25], q[f.name][0.75]
        if q1 is None or (skip_zero_iqr and q3 == q1):
            out.append(x.alias(f.name))
        else:
            iqr = q3 - q1
            out.append(_clip(x, q1 - k * iqr, q3 + k * iqr).alias(f.name))
    return df.select(out)


def auto_clean(df: DataFrame) -> DataFrame:
    """Median-fill numbers, mode-fill the rest, then cap numeric outliers.

    Quartiles for capping are taken after the median fill, on filled values.
    Rows are neither dropped nor de-duplicated.
    """
    filled = impute_mode(impute_median(df))
    return cap_outliers_iqr(filled)


def sample_rows(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """A repeatable sample of exactly ``n`` rows without replacement (all rows if fewer).

    Each row gets a pseudo-random key, a 64-bit hash of the seed and the row's
    values, and the ``n`` smallest keys win (ties broken by the values, so the
    same input gives the same rows on any cluster layout). Only rows below a key
    that slightly more than ``n`` rows should reach are put in order.
    """
    cols = [col(c) for c in df.columns]
    total = df.count()
    if total <= n:
        return df
    keyed = df.withColumn("__key", F.xxhash64(F.lit(seed), *cols))
    share = (n + 6 * math.sqrt(n) + 10) / total
    while True:
        # Keys are uniform over the signed 64-bit range.
        low = keyed.filter(F.col("__key") <= F.lit(min(2 ** 63 - 1, int(share * 2 ** 64) - 2 ** 63)))
        if share >= 1 or low.count() >= n:
            break
        share *= 2
    return low.orderBy(F.col("__key"), *[c.asc_nulls_first() for c in cols]).limit(n).drop("__key")


def _plain_text(name: str, data_type) -> Column:
    c = col(name)
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        shortest = c.cast("string")  # in scientific notation below 0.001 and from 10,000,000 on
        plain = F.when(F.abs(c) < 1, F.when(F.abs(c) >= 1e-20, shortest.try_cast("decimal(38,37)"))
                       .cast("string")).otherwise(F.coalesce(shortest.try_cast("decimal(38,18)").cast("string"),
                                                             shortest.try_cast("decimal(38,0)").cast("string")))
        text = F.when(shortest.contains("E"), F.coalesce(plain, shortest)).otherwise(shortest)
        return F.when(text.contains("E"), text).otherwise(
            F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", ""))
    if isinstance(data_type, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def preview_rows(df: DataFrame, order_by: Sequence[str], k: int = 10, missing_text: str = "N/A") -> DataFrame:
    """The first k rows of an explicit order, every value as text, NULL as 'N/A'."""
    first = list(order_by)
    rest = [c for c in df.columns if c not in first]
    order = [col(c).asc_nulls_last() for c in first + rest]
    from tablescope.plans.common import numbered_top

    top = numbered_top(df, order, k)
    types = _types(df)
    return top.select("position", *[F.coalesce(_plain_text(c, types[c]), F.lit(missing_text)).alias(c)
                                    for c in df.columns])


def auto_clean_to(df: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Clean ``df``, write it as Parquet at ``path`` and summarise the written table.

    Returns ``(cleaned, summary)``, both read back from ``path``, so later work
    starts from the saved table instead of re-running the cleaning plan.
    """
    from tablescope.operators.quality import dataset_summary

    auto_clean(df).write.mode("overwrite").parquet(path)
    cleaned = df.sparkSession.read.parquet(path)
    return cleaned, dataset_summary(cleaned)
