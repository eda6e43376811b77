"""Named datasets: load several tables under ids, and append parts by column name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablescope.functions.columns import CATEGORICAL_ROLE, NUMERIC_ROLE, col, role_of
from tablescope.operators.clean import drop_empty_rows_columns
from tablescope.operators.quality import summary_from_health, table_health


class DatasetCatalog:
    """Datasets by id; loading an id again replaces it; the last load is active.

    Each dataset is registered as a temporary view under its id, so SQL can
    refer to it by name.
    """

    def __init__(self) -> None:
        self.datasets: dict[str, DataFrame] = {}
        self.active: str | None = None

    def load(self, dataset_id: str, df: DataFrame) -> DataFrame:
        normalised = drop_empty_rows_columns(df)
        self.datasets.pop(dataset_id, None)
        self.datasets[dataset_id] = normalised
        normalised.createOrReplaceTempView(dataset_id)
        self.active = dataset_id
        return normalised

    def summaries(self) -> DataFrame:
        """One row per dataset id with shape, roles, gaps, duplicates, score and ``is_active``."""
        parts = []
        for dataset_id, df in self.datasets.items():
            n_numeric = sum(role_of(f.dataType) == NUMERIC_ROLE and "decimal" not in f.dataType.simpleString()
                            for f in df.schema.fields)
            n_text = sum(role_of(f.dataType) == CATEGORICAL_ROLE for f in df.schema.fields)
            s = summary_from_health(table_health(df), df)
            parts.append(s.select(
                F.lit(dataset_id).alias("dataset_id"), "n_rows", "n_columns",
                F.lit(n_numeric).cast("int").alias("numeric_columns"),
                F.lit(n_text).cast("int").alias("text_columns"), "missing_cells", "duplicate_rows",
                "quality_score", F.lit(dataset_id == self.active).alias("is_active")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def union_parts(parts: Sequence[DataFrame], columns: Sequence[str] | None = None) -> DataFrame:
    """Append parts by column name, keeping every row; absent columns are NULL.

    The result has ``columns`` in that order, or else the first part's
    columns followed by any new ones in order of appearance.
    """
    if not parts:
        raise ValueError("nothing to union")
    order = list(columns) if columns is not None else []
    if columns is None:
        for p in parts:
            order += [c for c in p.columns if c not in order]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select([col(c) for c in order])
