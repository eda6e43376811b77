"""Streaming aggregates: equal to the batch aggregation, also across a stop and restart."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

import oracle
from tablescope.jobs import streams
from tablescope.streaming import aggregates as agg


def _rows(df):
    return oracle.normalise([tuple(r) for r in df.collect()])


def test_restart_counts_every_file_once(spark, data_root):
    src = os.path.join(data_root, "sf0.001", "transactions.parquet")
    txn = spark.read.parquet(src)
    work = tempfile.mkdtemp(prefix="stream-test-")
    incoming, out, ckpt = f"{work}/in", f"{work}/out", f"{work}/ckpt"
    parts = txn.withColumn("__p", (F.abs(F.xxhash64("txn_id", "amount")) % 4).cast("int"))
    for p in range(2):
        parts.filter(F.col("__p") == p).drop("__p").coalesce(1).write.mode("append").parquet(incoming)
    first = agg.drain(spark, agg.txn_day_kpis(agg.read_stream(spark, incoming, max_files_per_trigger=1)), out, ckpt)
    assert first.count() > 0
    for p in range(2, 4):
        parts.filter(F.col("__p") == p).drop("__p").coalesce(1).write.mode("append").parquet(incoming)
    # A new query on the same checkpoint resumes after the files already counted.
    final = agg.drain(spark, agg.txn_day_kpis(agg.read_stream(spark, incoming, max_files_per_trigger=1)), out, ckpt)
    want = agg.txn_day_kpis(txn)
    got_rows, want_rows = _rows(final), _rows(want)
    assert len(got_rows) == len(want_rows)
    assert all(oracle.close(a, b) for a, b in zip(got_rows, want_rows))


def test_late_lines_still_count(spark, data_root):
    lines = spark.read.parquet(os.path.join(data_root, "odd", "invoice_lines.parquet"))
    work = tempfile.mkdtemp(prefix="stream-late-")
    newest = lines.filter(F.year("invoice_ts") >= 2023)
    oldest = lines.filter((F.year("invoice_ts") < 2023) | F.col("invoice_ts").isNull())
    newest.coalesce(1).write.parquet(f"{work}/in")
    oldest.coalesce(1).write.mode("append").parquet(f"{work}/in")
    got = agg.drain(spark, agg.retail_month_country_revenue(agg.read_stream(spark, f"{work}/in", max_files_per_trigger=1)),
                    f"{work}/out", f"{work}/ckpt")
    want = agg.retail_month_country_revenue(lines)
    a, b = _rows(got), _rows(want)
    assert len(a) == len(b) and all(oracle.close(x, y, 1e-9) for x, y in zip(a, b))


ARRIVING = [
    ("invoice_lines", streams.stream_retail_monthly_revenue, agg.retail_month_country_revenue,
     ["add_months(timestamp'2024-01-31 10:00:00', cast(id % 3 as int)) AS invoice_ts", "'Spain' AS country",
      "id AS quantity", "0.5D AS price"]),
    ("rides", streams.stream_ride_hourly_counts, agg.ride_hourly_counts,
     ["date'2024-05-01' AS booking_date", "concat('1', id % 3, ':30:00') AS booking_time",
      "if(id % 2 = 0, 'Completed', 'Incomplete') AS booking_status", "cast(id as double) AS booking_value"]),
    ("transactions", streams.stream_txn_kpis, agg.txn_day_kpis,
     ["cast(id % 3 as int) AS day", "cast(id % 2 as int) AS is_anomaly", "cast(id as double) AS amount"]),
]


@pytest.mark.parametrize("table, job, aggregate, columns", ARRIVING, ids=[a[0] for a in ARRIVING])
def test_table_in_one_file_or_in_a_folder_of_parts(spark, table, job, aggregate, columns):
    work = tempfile.mkdtemp(prefix="stream-parts-")
    rows = spark.range(40).selectExpr(*columns)
    rows.repartition(4).write.parquet(f"{work}/parts/{table}.parquet")
    rows.coalesce(1).write.parquet(f"{work}/written")
    part = next(name for name in os.listdir(f"{work}/written") if name.endswith(".parquet"))
    os.mkdir(f"{work}/single")
    os.link(f"{work}/written/{part}", f"{work}/single/{table}.parquet")
    for kind in ("parts", "single"):
        spark.range(5).write.parquet(f"{work}/{kind}/other.parquet")  # another table beside it stays out
        assert _rows(job(spark, f"{work}/{kind}")) == _rows(aggregate(rows))
