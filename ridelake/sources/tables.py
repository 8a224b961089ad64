"""Reading the input tables of the trip pipeline from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def trip_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip lines: the seven trip columns as text plus ``src_file``, the landed file."""
    return read_table(spark, data_dir, "trip_log")


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per landed export file: ``file_id``, ``src_file``, ``landed_at``."""
    return read_table(spark, data_dir, "landing_files")


def landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text of landed CSV files, one row per line: ``src_file``, ``line_no``, ``line``."""
    return read_table(spark, data_dir, "landing_lines")


def run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requested ETL runs: window bounds as text, the layers to run and the write mode."""
    return read_table(spark, data_dir, "run_requests")
