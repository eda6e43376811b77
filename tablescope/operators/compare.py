"""Side-by-side comparison of datasets: summaries and mean differences."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.columns import NUMERIC_ROLE, clean_double, role_of
from tablescope.operators.quality import summary_from_health, table_health


def compare_summaries(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """One summary row per dataset id: shape, roles, gaps, duplicates, score."""
    if len(datasets) < 2:
        raise ValueError("comparison needs at least two datasets")
    parts = []
    for dataset_id, df in datasets.items():
        s = summary_from_health(table_health(df), df)
        parts.append(s.select(F.lit(dataset_id).alias("dataset_id"), "n_rows", "n_columns", "numeric_columns",
                              "categorical_columns", "missing_cells", "duplicate_rows", "quality_score"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def shared_numeric_columns(a: DataFrame, b: DataFrame, max_columns: int = 5) -> list[str]:
    na = {f.name for f in a.schema.fields if role_of(f.dataType) == NUMERIC_ROLE}
    nb = {f.name for f in b.schema.fields if role_of(f.dataType) == NUMERIC_ROLE}
    return sorted(na & nb)[:max_columns]


def compare_means(a: DataFrame, b: DataFrame, max_columns: int = 5) -> DataFrame:
    """Means of the shared numeric columns (sorted by name) in two datasets."""
    cols = shared_numeric_columns(a, b, max_columns)

    def means(df, label):
        types = {f.name: f.dataType for f in df.schema.fields}
        wide = df.agg(*[F.avg(clean_double(c, types[c])).alias(f"c{i}") for i, c in enumerate(cols)])
        return wide.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias(label)) for i, c in enumerate(cols)
        ])).alias("s")).select("s.*")

    if not cols:
        return a.sparkSession.createDataFrame(
            [], "column_name string, mean_a double, mean_b double, difference double")
    joined = means(a, "mean_a").join(means(b, "mean_b"), "column_name")
    return joined.select("column_name", "mean_a", "mean_b", (F.col("mean_a") - F.col("mean_b")).alias("difference"))


def compare_datasets(datasets: Mapping[str, DataFrame], max_columns: int = 5) -> DataFrame:
    """The whole comparison as long rows (section, subject, metric, value).

    Section ``summary`` has one row per dataset and metric; section ``means``
    (exactly two datasets) one row per shared column and mean metric.
    """
    summary = compare_summaries(datasets)
    metrics = ["n_rows", "n_columns", "numeric_columns", "categorical_columns", "missing_cells", "quality_score"]
    long = summary.select(F.explode(F.array(*[
        F.struct(F.lit("summary").alias("section"), F.col("dataset_id").alias("subject"),
                 F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics
    ])).alias("s")).select("s.*")
    if len(datasets) == 2:
        a, b = list(datasets.values())
        means = compare_means(a, b, max_columns)
        long = long.unionByName(means.select(F.explode(F.array(*[
            F.struct(F.lit("means").alias("section"), F.col("column_name").alias("subject"),
                     F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
            for m in ["mean_a", "mean_b", "difference"]
        ])).alias("s")).select("s.*"))
    return long
