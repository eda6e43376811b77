"""Table health: missing cells, duplicate rows, non-finite values, quality score.

Most figures come from one shared aggregate, ``table_health``. It groups
identical rows once (they collapse in every task before they are brought together,
so a row repeated a billion times costs one partial-aggregate entry per task), and then
sums over the groups: identical rows share their missing cells, so
``count * missing_cells_of_row`` totals the table exactly. A group is known by
128 hash bits of its values and by which cells are missing, so a task's memory
does not depend on how wide the rows are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablescope.functions.columns import (
    CATEGORICAL_ROLE, NUMERIC_ROLE, col, is_floating, missing, non_finite, role_of,
)

_COUNT = "__rows"
#: Flags kept in one long column.
_FLAGS = 62


def _fields(df: DataFrame):
    return list(df.schema.fields)


def _row_key(fields) -> list[Column]:
    """Columns that are equal for identical rows only: two hashes of the plain values, and nested values as they are.

    A hash skips nulls, so it also takes in which values are null.
    """
    plain = [col(f.name) for f in fields if isinstance(f.dataType, T.AtomicType)]
    nested = [col(f.name) for f in fields if not isinstance(f.dataType, T.AtomicType)]
    hashes = [F.xxhash64(F.lit(seed), *[c.isNull() for c in plain], *plain) for seed in (1, 2)]
    return [c.alias(f"__key{i}") for i, c in enumerate(hashes + nested)]


def _packed(flags: list[Column]) -> list[Column]:
    """Flags as the bits of long columns ``__flags0``, ``__flags1`` and so on, ``_FLAGS`` in each."""
    bits = [F.when(flag, F.lit(1 << i % _FLAGS)).otherwise(F.lit(0)).cast("bigint") for i, flag in enumerate(flags)]
    return [sum(bits[i + 1:i + _FLAGS], bits[i]).alias(f"__flags{i // _FLAGS}") for i in range(0, len(bits), _FLAGS)]


def _flag(i: int) -> Column:
    """Flag ``i`` of those that ``_packed`` put together."""
    return F.col(f"__flags{i // _FLAGS}").bitwiseAND(F.lit(1 << i % _FLAGS).cast("bigint")) != 0


def table_health(df: DataFrame) -> DataFrame:
    """One row: rows, duplicates, per-column missing counts and issue flags.

    Columns: ``n_rows``, ``duplicate_rows`` (rows beyond the first of each
    identical group, NULL equal to NULL), ``duplicate_groups``, ``missing``
    (array of per-column counts, in column order) and ``issues`` (array of
    booleans per column: a numeric column holding NULL, NaN or infinity).
    """
    fields = _fields(df)
    flags = [missing(f.name, f.dataType) for f in fields] + [
        non_finite(f.name, f.dataType) if role_of(f.dataType) == NUMERIC_ROLE else F.lit(False) for f in fields]
    keys = df.select(*_row_key(fields), *_packed(flags))
    # A large file holds very many short rows, so the keys are dealt to tasks by their own size, not the file's.
    # Copies from one part of the file stay together and those of different parts spread.
    dealt = keys.withColumn("__deal", F.hash("__key0", F.spark_partition_id())).hint("rebalance", "__deal")
    grouped = dealt.groupBy(*keys.columns).agg(F.count(F.lit(1)).alias(_COUNT))
    n = F.col(_COUNT)
    missing_exprs = [F.sum(F.when(_flag(i), n).otherwise(F.lit(0))) for i in range(len(fields))]
    issue_exprs = [F.bool_or(_flag(len(fields) + i)) for i in range(len(fields))]
    return grouped.agg(
        F.coalesce(F.sum(n), F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(n - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.count_if(n > 1).cast("bigint").alias("duplicate_groups"),
        F.array(*[F.coalesce(e, F.lit(0)).cast("bigint") for e in missing_exprs]).alias("missing")
        if fields else F.array().cast("array<bigint>").alias("missing"),
        F.array(*[F.coalesce(e, F.lit(False)) for e in issue_exprs]).alias("issues")
        if fields else F.array().cast("array<boolean>").alias("issues"),
    )


def _sum_array(c: Column) -> Column:
    return F.aggregate(c, F.lit(0).cast("bigint"), lambda acc, x: acc + x)


def _score(n_rows: Column, n_columns: int, missing_cells: Column, duplicates: Column,
           issue_columns: Column) -> Column:
    cells = F.greatest(n_rows * F.lit(n_columns), F.lit(1)).cast("double")
    completeness = F.lit(50.0) * (F.lit(1.0) - missing_cells / cells)
    uniqueness = F.when(n_rows == 0, F.lit(30.0)).otherwise(
        F.lit(30.0) * (F.lit(1.0) - duplicates / n_rows.cast("double")))
    consistency = F.lit(20.0) * (F.lit(1.0) - issue_columns.cast("double") / F.lit(float(max(n_columns, 1))))
    return F.least(F.greatest(completeness + uniqueness + consistency, F.lit(0.0)), F.lit(100.0))


def summary_from_health(health: DataFrame, df: DataFrame) -> DataFrame:
    """Shape, roles, missing cells, duplicates, score and worst-gap columns."""
    fields = _fields(df)
    names = [f.name for f in fields]
    n_numeric = sum(role_of(f.dataType) == NUMERIC_ROLE for f in fields)
    n_text = sum(role_of(f.dataType) == CATEGORICAL_ROLE for f in fields)
    missing_cells = _sum_array(F.col("missing"))
    issue_columns = F.size(F.filter(F.col("issues"), lambda x: x))
    pairs = F.arrays_zip(F.col("missing").alias("m"), F.array(*[F.lit(n) for n in names]).alias("name")) \
        if names else F.array()
    ranked = F.array_sort(
        F.filter(pairs, lambda s: s["m"] > 0),
        lambda a, b: F.when(a["m"] > b["m"], -1).when(a["m"] < b["m"], 1)
        .when(a["name"] < b["name"], -1).when(a["name"] > b["name"], 1).otherwise(0),
    )
    return health.select(
        F.col("n_rows"),
        F.lit(len(names)).cast("int").alias("n_columns"),
        F.lit(n_numeric).cast("int").alias("numeric_columns"),
        F.lit(n_text).cast("int").alias("categorical_columns"),
        missing_cells.alias("missing_cells"),
        F.col("duplicate_rows"),
        _score(F.col("n_rows"), len(names), missing_cells, F.col("duplicate_rows"), issue_columns)
        .alias("quality_score"),
        F.transform(F.slice(ranked, 1, 3), lambda s: s["name"]).alias("top_missing"),
        issue_columns.cast("int").alias("issue_columns"),
    )


def dataset_summary(df: DataFrame) -> DataFrame:
    """One row: shape, columns by role, missing cells, duplicates, score, top gaps."""
    return summary_from_health(table_health(df), df).drop("issue_columns")


def quality_score(df: DataFrame) -> DataFrame:
    """One row: the 0..100 health score and the figures it is made of.

    score = 50 * completeness share + 30 * share of non-duplicate rows
    + 20 * share of columns without numeric gaps, clamped to 0..100.
    A missing numeric cell counts both as missing and in its column's issue.
    """
    s = summary_from_health(table_health(df), df)
    cells = F.greatest(F.col("n_rows") * F.col("n_columns"), F.lit(1)).cast("double")
    return s.select(
        "n_rows", "missing_cells",
        (F.lit(100.0) * (F.lit(1.0) - F.col("missing_cells") / cells)).alias("completeness"),
        "duplicate_rows", "issue_columns", "quality_score",
    )


def duplicate_rows(df: DataFrame) -> DataFrame:
    """One row: rows, rows repeating an earlier identical row, percent, groups."""
    h = table_health(df)
    return h.select(
        "n_rows", "duplicate_rows",
        F.coalesce(F.try_divide(F.lit(100.0) * F.col("duplicate_rows"), F.col("n_rows")), F.lit(0.0))
        .alias("duplicate_pct"),
        "duplicate_groups",
    )


def missing_by_column(df: DataFrame) -> DataFrame:
    """Per column: missing cells (NULL or NaN) and their percent of all rows.

    One aggregate with a conditional count per column, then unpivoted.
    """
    fields = _fields(df)
    wide = df.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count_if(missing(f.name, f.dataType)).alias(f"m{i}") for i, f in enumerate(fields)],
    )
    stacked = wide.select(
        F.col("__n"),
        F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"m{i}").cast("bigint").alias("missing"),
                     F.lit(i).alias("ordinal"))
            for i, f in enumerate(fields)
        ])).alias("s"),
    )
    return stacked.select(
        F.col("s.column_name").alias("column_name"),
        F.col("s.missing").alias("missing"),
        F.coalesce(F.try_divide(F.lit(100.0) * F.col("s.missing"), F.col("__n")), F.lit(0.0)).alias("missing_pct"),
        F.col("s.ordinal").alias("ordinal"),
    )


def top_missing_columns(df: DataFrame, k: int = 3) -> DataFrame:
    """The k columns with the most missing cells (zeros left out), numbered."""
    from pyspark.sql import Window

    m = missing_by_column(df).filter(F.col("missing") > 0)
    w = Window.orderBy(F.col("missing").desc(), F.col("column_name").asc())
    return (m.withColumn("position", F.row_number().over(w).cast("int"))
            .filter(F.col("position") <= k)
            .select("position", "column_name", "missing"))


def non_finite_counts(df: DataFrame) -> DataFrame:
    """Per numeric column with any: cells that are NULL, NaN or infinite."""
    fields = [f for f in _fields(df) if role_of(f.dataType) == NUMERIC_ROLE]
    if not fields:
        return df.sparkSession.createDataFrame([], "column_name string, bad_cells bigint")
    wide = df.agg(*[F.count_if(non_finite(f.name, f.dataType)).alias(f"b{i}") for i, f in enumerate(fields)])
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"b{i}").cast("bigint").alias("bad_cells"))
        for i, f in enumerate(fields)
    ])).alias("s")).select("s.*")
    return long.filter(F.col("bad_cells") > 0)


def _as_key(name: str, data_type) -> Column:
    """The value as text for exact distinct counting; -0.0 and 0.0 count as one value.

    Instants are told apart by their microseconds, since local times repeat when clocks go back.
    """
    c = col(name)
    if isinstance(data_type, T.TimestampType):
        c = F.unix_micros(c)
    if is_floating(data_type):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def distinct_counts(df: DataFrame) -> DataFrame:
    """Per column: exact number of distinct non-null values.

    The columns are unpivoted to (column, value-as-text) pairs and made
    distinct in one shuffle, so the cost is one pass whatever the column count,
    and a hot value collapses map-side.
    """
    fields = _fields(df)
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("ordinal"), _as_key(f.name, f.dataType).alias("value"))
        for i, f in enumerate(fields)
    ])).alias("s")).select("s.ordinal", "s.value").filter(F.col("value").isNotNull())
    counted = pairs.distinct().groupBy("ordinal").agg(F.count(F.lit(1)).alias("distinct_values"))
    names = df.sparkSession.createDataFrame([(i, f.name) for i, f in enumerate(fields)],
                                            "ordinal int, column_name string")
    return (F.broadcast(names).join(counted, "ordinal", "left")
            .select("column_name", F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values")))


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Per column: distinct non-null values, estimated with HyperLogLog++.

    ``rsd`` is the relative standard error. Columns whose estimate is under
    ``exact_below`` are counted exactly in a second, cheap aggregate (their
    partial hash maps are tiny), so small counts are always exact.
    """
    fields = _fields(df)
    est = df.agg(*[F.approx_count_distinct(_as_key(f.name, f.dataType), rsd).alias(f"d{i}")
                   for i, f in enumerate(fields)]).first()
    small = [i for i, f in enumerate(fields) if est[f"d{i}"] < exact_below]
    exact = {}
    if small:
        row = df.agg(*[F.count_distinct(_as_key(fields[i].name, fields[i].dataType)).alias(f"d{i}")
                       for i in small]).first()
        exact = {i: row[f"d{i}"] for i in small}
    rows = [(f.name, int(exact.get(i, est[f"d{i}"]))) for i, f in enumerate(fields)]
    return df.sparkSession.createDataFrame(rows, "column_name string, approx_distinct bigint")
