"""Relational databases through JDBC, with an optional row cap on unbounded queries."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

_LIMITED = re.compile(r"\b(LIMIT|TOP|FETCH\s+FIRST)\b", re.IGNORECASE)
_COUNT = re.compile(r"^\s*SELECT\s+COUNT\s*\(", re.IGNORECASE)


def looks_unbounded(query: str) -> bool:
    """A SELECT with no LIMIT, TOP or FETCH FIRST that is not a SELECT COUNT."""
    q = query.strip().rstrip(";")
    return q.upper().startswith("SELECT") and not _LIMITED.search(q) and not _COUNT.match(q)


def capped_query(query: str, row_cap: int | None = None) -> str:
    """The query wrapped with a row cap when it looks unbounded and a cap is set."""
    q = query.strip().rstrip(";")
    if row_cap is None or not looks_unbounded(q):
        return q
    return f"SELECT * FROM ({q}) capped LIMIT {int(row_cap)}"


def jdbc_scan(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
              row_cap: int | None = None, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None,
              num_partitions: int | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Rows of a user query; split into ``num_partitions`` range reads on ``partition_column`` if given.

    Credentials come from ``properties`` (``user``, ``password``, ``driver``);
    nothing has a default. All rows are read unless ``row_cap`` is given, which
    goes with a single read only: every range read would cap its own rows.
    """
    if row_cap is not None and partition_column is not None:
        raise ValueError("row_cap cannot be combined with partition_column")
    sql = capped_query(query, row_cap)
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (reader.option("dbtable", f"({sql}) q").option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 1)))
    else:
        reader = reader.option("query", sql)
    return reader.load()


def database_query_load(spark: SparkSession, url: str, query: str, properties: dict[str, str] | None = None,
                        row_cap: int | None = None, **partitioning) -> DataFrame:
    """Run the query and normalise its result like an upload; an empty result is an error."""
    from tablescope.sources.uploads import normalise_upload

    df = jdbc_scan(spark, url, query, properties, row_cap, **partitioning)
    if df.isEmpty():
        raise ValueError("the query returned no rows")
    return normalise_upload(df)
