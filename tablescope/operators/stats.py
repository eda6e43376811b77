"""Distribution statistics, correlations, frequent values and column profiles.

Moments come from one aggregate over all numeric columns (Spark's central
moment aggregates are single-pass and numerically stable). Quantiles come
from ``exact_quantiles``. The per-column results are a handful of numbers,
so they are assembled into small DataFrames on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablescope.functions.columns import (
    CATEGORICAL_ROLE, NUMERIC_ROLE, clean_double, col, missing, role_of,
)
from tablescope.operators.quantiles import BASIC, exact_quantiles, summarize


def _types(df: DataFrame) -> dict:
    return {f.name: f.dataType for f in df.schema.fields}


def _numeric(df: DataFrame, columns: Sequence[str] | None, max_columns: int | None = None) -> list[str]:
    cols = [f.name for f in df.schema.fields if role_of(f.dataType) == NUMERIC_ROLE] if columns is None \
        else list(columns)
    return cols[:max_columns] if max_columns else cols


def corrected_skewness(n: int, g1: float | None, var_pop: float | None) -> float | None:
    """Bias-corrected sample skewness G1 = g1 * sqrt(n(n-1)) / (n-2); 0 for a constant."""
    if n is None or n < 3:
        return None
    if var_pop is not None and var_pop == 0:
        return 0.0
    if g1 is None or (isinstance(g1, float) and math.isnan(g1)):
        return None
    return g1 * math.sqrt(n * (n - 1)) / (n - 2)


def corrected_kurtosis(n: int, g2: float | None, var_pop: float | None) -> float | None:
    """Bias-corrected excess kurtosis ((n+1) g2 + 6)(n-1) / ((n-2)(n-3)); 0 for a constant."""
    if n is None or n < 4:
        return None
    if var_pop is not None and var_pop == 0:
        return 0.0
    if g2 is None or (isinstance(g2, float) and math.isnan(g2)):
        return None
    return ((n + 1) * g2 + 6) * (n - 1) / ((n - 2) * (n - 3))


def moments(df: DataFrame, columns: Sequence[str]) -> dict[str, dict]:
    """n, mean, sample std, min, max, population variance, g1 and g2 per column (one pass)."""
    return summarize(df, columns)[0]


def describe_numeric(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per numeric column."""
    cols = _numeric(df, columns)
    m, _ = summarize(df, cols, [0.25, 0.5, 0.75], moments=BASIC)
    rows = [(c, m[c]["n"], m[c]["mean"], m[c]["std"], m[c]["min"], m[c]["q"][0.25], m[c]["q"][0.5],
             m[c]["q"][0.75], m[c]["max"]) for c in cols]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, count bigint, mean double, std double, min double, p25 double, "
              "p50 double, p75 double, max double")


def distribution_rows(df: DataFrame, columns: Sequence[str]) -> list[tuple]:
    m, _ = summarize(df, columns, [0.5])
    rows = []
    for c in columns:
        s = m[c]
        rows.append((c, s["n"], s["mean"], s["q"][0.5], s["std"],
                     corrected_skewness(s["n"], s["g1"], s["var"]), corrected_kurtosis(s["n"], s["g2"], s["var"]),
                     s["min"], s["max"]))
    return rows


_DISTRIBUTION_SCHEMA = ("column_name string, n bigint, mean double, median double, std double, "
                        "skewness double, kurtosis double, min double, max double")


def distribution_stats(df: DataFrame, columns: Sequence[str] | None = None,
                       max_columns: int | None = None) -> DataFrame:
    """mean, median, sample std, corrected skewness and kurtosis, min, max."""
    cols = _numeric(df, columns, max_columns)
    return df.sparkSession.createDataFrame(distribution_rows(df, cols), _DISTRIBUTION_SCHEMA)


def advanced_stats(df: DataFrame, columns: Sequence[str] | None = None, min_values: int = 5,
                   max_columns: int | None = None) -> DataFrame:
    """Skewness, kurtosis, min, max and median of columns with enough values."""
    cols = _numeric(df, columns, max_columns)
    rows = [(r[0], r[5], r[6], r[7], r[8], r[3]) for r in distribution_rows(df, cols) if r[1] >= min_values]
    return df.sparkSession.createDataFrame(
        rows, "column_name string, skewness double, kurtosis double, min double, max double, median double")


def iqr_fences(df: DataFrame, columns: Sequence[str], k: float = 1.5) -> dict[str, tuple]:
    """(q1, q3, lower, upper) per column; ``None`` for a column with no value."""
    q = exact_quantiles(df, columns, [0.25, 0.75])
    out = {}
    for c in columns:
        q1, q3 = q[c][0.25], q[c][0.75]
        if q1 is None:
            out[c] = None
        else:
            iqr = q3 - q1
            out[c] = (q1, q3, q1 - k * iqr, q3 + k * iqr)
    return out


def outlier_counts(df: DataFrame, fences: dict[str, tuple]) -> dict[str, tuple[int, int, int]]:
    """(outliers, non-null values, all rows) per column, in one aggregate."""
    types = _types(df)
    cols = [c for c, f in fences.items() if f is not None]
    exprs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        x = clean_double(c, types[c])
        lo, hi = fences[c][2], fences[c][3]
        exprs += [F.count_if((x < F.lit(lo)) | (x > F.lit(hi))).alias(f"o{i}"), F.count(x).alias(f"n{i}")]
    row = df.agg(*exprs).first()
    return {c: (row[f"o{i}"], row[f"n{i}"], row["__rows"]) for i, c in enumerate(cols)}


def iqr_outlier_summary(df: DataFrame, columns: Sequence[str] | None = None,
                        max_columns: int | None = None) -> DataFrame:
    """Values strictly outside the 1.5 IQR fences, as a share of non-null values.

    Columns whose IQR is 0 are left out.
    """
    cols = _numeric(df, columns, max_columns)
    fences = iqr_fences(df, cols)
    counts = outlier_counts(df, fences)
    rows = []
    for c in cols:
        f = fences[c]
        if f is None or f[1] - f[0] == 0:
            continue
        o, n, _ = counts[c]
        rows.append((c, f[0], f[1], f[2], f[3], o, 100.0 * o / n))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, q1 double, q3 double, lower double, upper double, outliers bigint, "
              "outlier_pct double")


def correlation_matrix(df: DataFrame, columns: Sequence[str] | None = None,
                       max_columns: int | None = None, batch: int = 64) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows.

    For each unordered pair one aggregate computes ``regr_count``,
    ``regr_sxx``, ``regr_syy`` and ``regr_sxy`` (rows where both values are
    present); correlation = sxy / sqrt(sxx * syy), NULL for fewer than two
    rows or a constant column. Pairs are evaluated ``batch`` at a time so a
    wide table does not produce one enormous aggregate.
    """
    cols = _numeric(df, columns, max_columns)
    types = _types(df)
    data = df.select([clean_double(c, types[c]).alias(f"c{i}") for i, c in enumerate(cols)])
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    results = {}
    for start in range(0, len(pairs), batch):
        chunk = pairs[start:start + batch]
        exprs = []
        for i, j in chunk:
            y, x = F.col(f"c{i}"), F.col(f"c{j}")
            exprs += [F.regr_count(y, x).alias(f"n_{i}_{j}"), F.regr_sxx(y, x).alias(f"sxx_{i}_{j}"),
                      F.regr_syy(y, x).alias(f"syy_{i}_{j}"), F.regr_sxy(y, x).alias(f"sxy_{i}_{j}")]
        row = data.agg(*exprs).first()
        for i, j in chunk:
            n = row[f"n_{i}_{j}"] or 0
            sxx, syy, sxy = row[f"sxx_{i}_{j}"], row[f"syy_{i}_{j}"], row[f"sxy_{i}_{j}"]
            r = None
            if n >= 2 and sxx and syy and sxx > 0 and syy > 0:
                r = max(-1.0, min(1.0, sxy / math.sqrt(sxx * syy)))
            results[(i, j)] = (r, n)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            r, n = results[(min(i, j), max(i, j))]
            rows.append((a, b, r, int(n), i, j))
    return df.sparkSession.createDataFrame(
        rows, "var1 string, var2 string, correlation double, n_pairs bigint, i int, j int")


def high_correlations(corr: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Pairs var1 before var2 with |r| above the threshold, numbered in column order."""
    kept = corr.filter((F.col("i") < F.col("j")) & (F.abs(F.col("correlation")) > threshold))
    w = Window.orderBy("i", "j")
    return kept.select(F.row_number().over(w).cast("int").alias("position"), "var1", "var2", "correlation")


def strongest_correlation(corr: DataFrame) -> DataFrame:
    """The distinct pair with the largest |r|; ties to the earlier columns."""
    cand = corr.filter((F.col("i") < F.col("j")) & F.col("correlation").isNotNull())
    return (cand.orderBy(F.abs(F.col("correlation")).desc(), F.col("i"), F.col("j")).limit(1)
            .select("var1", "var2", "correlation"))


def value_counts(df: DataFrame, columns: Sequence[str] | None = None, k: int = 20,
                 max_columns: int | None = None) -> DataFrame:
    """The k most frequent values per text column; NULL counts as a value.

    Columns are unpivoted into (column, value) pairs and counted in one
    shuffle; the per-column top k is a ranked window whose limit Spark
    applies before the shuffle (``WindowGroupLimit``), so a column with
    millions of distinct values sends only its local top k per task.
    """
    cols = [f.name for f in df.schema.fields if role_of(f.dataType) == CATEGORICAL_ROLE] if columns is None \
        else list(columns)
    if max_columns:
        cols = cols[:max_columns]
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), col(c).cast("string").alias("value")) for c in cols
    ])).alias("s")).select("s.column_name", "s.value")
    counts = pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc_nulls_first())
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return ranked.select("column_name", "rank", "value", "count")


def _mode_key(name: str, data_type):
    """(number, text) sort key of a value in the column's own order, and its text."""
    c = col(name)
    role = role_of(data_type)
    from pyspark.sql import types as T
    if role == NUMERIC_ROLE:
        return c.cast("double"), F.lit(None).cast("string"), c.cast("string")
    if isinstance(data_type, T.DateType):
        return F.unix_date(c).cast("double"), F.lit(None).cast("string"), F.date_format(c, "yyyy-MM-dd")
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(c.cast("timestamp")).cast("double"), F.lit(None).cast("string"), c.cast("string")
    return F.lit(None).cast("double"), c.cast("string"), c.cast("string")


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(ordinal, num, txt, shown, count) for every distinct non-null value of each column.

    ``num``/``txt`` order values in the column's own order (numbers and dates
    numerically, text by code point); ``shown`` is the value as text. One
    shuffle for all columns; a hot value collapses map-side.
    """
    types = _types(df)
    structs = []
    for i, c in enumerate(columns):
        num, txt, shown = _mode_key(c, types[c])
        structs.append(F.struct(F.lit(i).alias("ordinal"), num.alias("num"), txt.alias("txt"),
                                shown.alias("shown"), col(c).isNull().alias("is_null")))
    pairs = df.select(F.explode(F.array(*structs)).alias("s")).select("s.*").filter(~F.col("is_null"))
    return pairs.groupBy("ordinal", "num", "txt", "shown").agg(F.count(F.lit(1)).alias("count"))


def modes_from_frequencies(freq: DataFrame, columns: Sequence[str]) -> dict[str, tuple[str | None, int]]:
    """Most frequent value per column, ties to the smallest; each column's top 1 is limited per task."""
    w = Window.partitionBy("ordinal").orderBy(F.col("count").desc(), F.col("num").asc(), F.col("txt").asc())
    top = freq.withColumn("r", F.row_number().over(w)).filter(F.col("r") == 1).collect()
    found = {columns[r["ordinal"]]: (r["shown"], r["count"]) for r in top}
    return {c: found.get(c, (None, 0)) for c in columns}


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, tuple[str | None, int]]:
    """Most frequent non-null value (as text) and its count, per column (ties: smallest)."""
    if not columns:
        return {}
    return modes_from_frequencies(value_frequencies(df, columns), list(columns))


def sql_type_name(data_type) -> str:
    """Upper-case SQL spelling of a Spark type: INT, BIGINT, DOUBLE, STRING, DATE..."""
    return data_type.simpleString().upper()


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: type, role, gaps, distinct values, top value, numeric figures.

    Two passes over the table: one aggregate for gaps and moments, and one
    shuffle of (column, value) frequencies, kept cached while the distinct
    counts and the top values are read from it.
    """
    fields = list(df.schema.fields)
    names = [f.name for f in fields]
    numeric = [f.name for f in fields if role_of(f.dataType) == NUMERIC_ROLE]
    extra = {"__rows": F.count(F.lit(1))}
    extra.update({f"m{i}": F.count_if(missing(f.name, f.dataType)) for i, f in enumerate(fields)})
    m, facts = summarize(df, numeric, extra=extra, moments=BASIC)
    freq = value_frequencies(df, names).cache()
    try:
        distinct = {names[r["ordinal"]]: r["n"]
                    for r in freq.groupBy("ordinal").agg(F.count(F.lit(1)).alias("n")).collect()}
        modes = modes_from_frequencies(freq, names)
    finally:
        freq.unpersist()
    n_rows = facts["__rows"]
    rows = []
    for i, f in enumerate(fields):
        miss = facts[f"m{i}"]
        s = m.get(f.name, {})
        top_value, top_count = modes[f.name]
        rows.append((f.name, sql_type_name(f.dataType), role_of(f.dataType), miss,
                     100.0 * miss / n_rows if n_rows else 0.0, int(distinct.get(f.name, 0)), top_value,
                     int(top_count), s.get("mean"), s.get("std"), s.get("min"), s.get("max")))
    return df.sparkSession.createDataFrame(
        rows, "column_name string, data_type string, role string, missing bigint, missing_pct double, "
              "`distinct` bigint, top_value string, top_count bigint, mean double, std double, min double, "
              "max double")


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Quantiles from one bounded-memory sketch pass, rank error at most n / accuracy.

    Each value is an element of the column (no interpolation); for the very
    largest tables this single pass replaces the two of ``exact_quantiles``.
    """
    types = _types(df)
    probs = [float(p) for p in probs]
    row = df.agg(*[F.percentile_approx(clean_double(c, types[c]), probs, accuracy).alias(f"q{i}")
                   for i, c in enumerate(columns)]).first()
    rows = []
    for i, c in enumerate(columns):
        vals = row[f"q{i}"]
        for j, p in enumerate(probs):
            rows.append((c, p, None if vals is None else float(vals[j])))
    return df.sparkSession.createDataFrame(rows, "column_name string, p double, value double")
