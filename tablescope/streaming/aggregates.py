"""Dashboard aggregates kept current while rows arrive as files.

Each aggregate is a plain function of a DataFrame, so the same code runs on a
batch table (for checks and backfills) and on a stream. ``run_to_table``
drives a stream with a checkpoint: progress and aggregation state live in the
checkpoint folder, so a stopped job resumes where it left off and never counts
a file twice. Late rows are never dropped: no watermark is set, and the state
is one row per group (days, months x countries, hours), bounded by the
calendar rather than by the row count. Every micro-batch rewrites the output
table with the complete, current result, which makes a replayed batch
harmless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def txn_day_kpis(txn: DataFrame) -> DataFrame:
    """Per day code: rows, flagged rows, flagged percent and mean amount."""
    agg = txn.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("is_anomaly") == 1).alias("flagged"),
        F.avg("amount").alias("mean_amount"),
    )
    return agg.select(F.col("day").cast("int"), F.col("rows").cast("bigint"), F.col("flagged").cast("bigint"),
                      (F.lit(100.0) * F.col("flagged") / F.col("rows")).alias("flagged_pct"), "mean_amount")


def retail_month_country_revenue(lines: DataFrame) -> DataFrame:
    """Per calendar month and country: revenue (quantity x price) and lines."""
    agg = lines.groupBy(F.trunc(F.col("invoice_ts"), "month").alias("month"), "country").agg(
        F.sum(F.col("quantity") * F.col("price")).alias("revenue"), F.count(F.lit(1)).alias("lines"))
    return agg.select("month", "country", F.col("revenue").cast("double"), F.col("lines").cast("bigint"))


def ride_hourly_counts(rides: DataFrame) -> DataFrame:
    """Per booking day and hour: bookings, completed rides and revenue."""
    hour = F.substring(F.col("booking_time"), 1, 2).try_cast("int")
    agg = rides.groupBy("booking_date", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("rides"),
        F.count_if(F.col("booking_status") == "Completed").alias("completed"),
        F.sum("booking_value").alias("revenue"),
    )
    return agg.select("booking_date", F.col("hour").cast("int"), F.col("rides").cast("bigint"),
                      F.col("completed").cast("bigint"), F.coalesce(F.col("revenue"), F.lit(0.0)).alias("revenue"))


def read_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream, oldest first.

    ``pattern`` (a glob) restricts the stream to the matching entries of a
    folder that holds several tables: single files, or folders of part files.
    """
    # A stream takes a plain path for a folder; in braces it is a glob, which may name a file as well.
    source = f"{folder.rstrip('/')}/{{{pattern}}}" if pattern else folder
    schema = spark.read.parquet(source).schema
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def _overwrite(output_path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output_path)
    return write


def run_to_table(aggregate: DataFrame, output_path: str, checkpoint_path: str,
                 available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start a complete-mode stream of ``aggregate`` into the Parquet table ``output_path``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running on ``processing_time`` triggers.
    """
    writer = (aggregate.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint_path)
              .foreachBatch(_overwrite(output_path)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def drain(spark: SparkSession, aggregate: DataFrame, output_path: str, checkpoint_path: str) -> DataFrame:
    """Process everything that has arrived, then return the output table."""
    query = run_to_table(aggregate, output_path, checkpoint_path, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(output_path)
