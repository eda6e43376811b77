"""Streaming jobs: each drains its table as a stream into a checkpointed output table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from tablescope.session import shared_root
from tablescope.streaming import aggregates as agg


def _drain(spark: SparkSession, data_dir: str, table: str, build, label: str) -> DataFrame:
    """Run to the end of what has arrived; the next run of a job on the same folder goes on from there."""
    base = f"{shared_root(spark)}/{label}-{hashlib.sha256(data_dir.encode()).hexdigest()[:12]}"
    stream = agg.read_stream(spark, data_dir, f"{table}.parquet")
    return agg.drain(spark, build(stream), f"{base}/table", f"{base}/checkpoint")


def stream_txn_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return _drain(spark, data_dir, "transactions", agg.txn_day_kpis, "stream_txn_kpis")


def stream_retail_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return _drain(spark, data_dir, "invoice_lines", agg.retail_month_country_revenue,
                  "stream_retail_monthly_revenue")


def stream_ride_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _drain(spark, data_dir, "rides", agg.ride_hourly_counts, "stream_ride_hourly_counts")


# Reference SQL: the same aggregation over the whole table.
TXN_DAY_KPIS_SQL = """
SELECT day::INT AS day, count(*)::BIGINT AS rows, count(*) FILTER (WHERE is_anomaly = 1)::BIGINT AS flagged,
       (100.0 * count(*) FILTER (WHERE is_anomaly = 1) / count(*))::DOUBLE AS flagged_pct,
       avg(amount)::DOUBLE AS mean_amount
FROM transactions GROUP BY day
"""

RETAIL_MONTH_COUNTRY_REVENUE_SQL = """
SELECT date_trunc('month', invoice_ts)::DATE AS month, country, sum(quantity * price)::DOUBLE AS revenue,
       count(*)::BIGINT AS lines
FROM invoice_lines GROUP BY ALL
"""

RIDE_HOURLY_COUNTS_SQL = """
SELECT booking_date, TRY_CAST(substr(booking_time, 1, 2) AS INT) AS hour, count(*)::BIGINT AS rides,
       count(*) FILTER (WHERE booking_status = 'Completed')::BIGINT AS completed,
       coalesce(sum(booking_value), 0)::DOUBLE AS revenue
FROM rides GROUP BY ALL
"""
