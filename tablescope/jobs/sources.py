"""Jobs that load the standard tables as named datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescope.sources.datasets import DatasetCatalog
from tablescope.sources.tables import read_table

# Load order of the named datasets: (dataset id, table); a repeated id replaces the earlier load.
DATASET_LOADS = [("retail", "invoice_lines"), ("txn", "transactions"), ("rides", "rides"), ("rides", "rides")]


def multi_dataset_load(spark: SparkSession, data_dir: str) -> DataFrame:
    catalog = DatasetCatalog()
    for dataset_id, table in DATASET_LOADS:
        catalog.load(dataset_id, read_table(spark, data_dir, table))
    return catalog.summaries()


def _dataset_sql(dataset_id: str, table: str, columns: list[str], floats: list[str], numeric: list[str], text: int,
                 active: bool) -> str:
    from tablescope.jobs.profiling import _health_sql

    return ("(" + _health_sql(table, columns, floats, numeric) +
            f"SELECT '{dataset_id}' AS dataset_id, n_rows, {len(columns)} AS n_columns, {len(numeric)} AS numeric_columns, "
            f"{text} AS text_columns, missing_cells, duplicate_rows, quality_score, {str(active).lower()} AS is_active "
            "FROM s)")


def _datasets_sql() -> str:
    from tablescope.jobs.profiling import _INVOICE_COLUMNS, _RIDES_COLUMNS, _RIDES_FLOATS

    txn = ["txn_id", "amount", "hour", "day", "age", "balance", "is_anomaly"]
    parts = [
        _dataset_sql("retail", "invoice_lines", _INVOICE_COLUMNS, ["price"], ["quantity", "price", "customer_id"], 4,
                     False),
        _dataset_sql("txn", "transactions", txn, ["amount", "balance"], txn[1:], 1, False),
        _dataset_sql("rides", "rides", _RIDES_COLUMNS, _RIDES_FLOATS, _RIDES_FLOATS, 9, True),
    ]
    return " UNION ALL ".join(parts)


# Reference SQL: one summary row per loaded dataset, over views named after the tables.
LOADED_DATASETS_SQL = _datasets_sql()
