"""Jobs for findings, the exploratory report and one-step cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablescope.operators import clean, findings, report
from tablescope.session import scratch_path
from tablescope.sources.tables import read_table


def engine_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return findings.engine_findings(read_table(spark, data_dir, "rides"))


def analyzer_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    return findings.analyzer_findings(read_table(spark, data_dir, "rides"))


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.eda_report(read_table(spark, data_dir, "rides"))


def auto_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the ride bookings, save them under the shared folder, return the saved rows."""
    cleaned, _summary = clean.auto_clean_to(read_table(spark, data_dir, "rides"), scratch_path(spark, "auto_clean"))
    return cleaned
