"""One set of stored layers, and one daily report, over trips that reach the company in several ways.

The trip log, landed CSV files and numbered exports each bring trips of their own. Their bronze
rows share one form, so cleaning and reporting run once over all of them, and means are taken over
trips instead of over each source's means. Every row names its source, in a column that all layers keep.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.operators.layers import clean, daily_report, ingest
from ridelake.operators.planning import latest_lines
from ridelake.plans.pipeline import LayerPaths
from ridelake.schema import BRONZE_ORDER, LAYER_DAY, LAYER_SCHEMA, DateWindow
from ridelake.sources.landing import landed_bronze
from ridelake.sources.layers import read_layer, write_layer

SOURCE = "source"
#: The report's column for each source's share of a day's trips.
SHARES = {"log": "n_log", "csv": "n_csv", "exports": "n_exports"}


def _with_source(layer: str) -> T.StructType:
    return T.StructType([*LAYER_SCHEMA[layer].fields, T.StructField(SOURCE, T.StringType(), True)])


COMBINED_REPORT = T.StructType([*LAYER_SCHEMA["gold"].fields, *(T.StructField(c, T.LongType(), True) for c in SHARES.values())])


def store_all_sources(log: DataFrame, csv_lines: DataFrame, exports: DataFrame, root: str, window) -> LayerPaths:
    """Write bronze, silver and gold layers of all three sources under ``root``.

    ``log`` holds raw trips, each row a trip. ``csv_lines`` holds the lines of landed files; files
    whose header lacks a trip column are left out whole and listed, with the missing columns, in
    ``root/rejected_files``. Of ``exports`` each numbered trip counts once, by its latest line. Equal
    lines of two sources are two trips. An empty source adds nothing.
    """
    window = DateWindow.of(window)
    spark = log.sparkSession
    paths = LayerPaths.under(root)
    landed, rejected = landed_bronze(csv_lines, window)
    rejected.write.parquet(f"{root.rstrip('/')}/rejected_files")
    sources = {"log": ingest(log, window), "csv": landed.select(*BRONZE_ORDER), "exports": ingest(latest_lines(exports), window)}
    bronze = reduce(DataFrame.unionByName, (rows.withColumn(SOURCE, F.lit(name)) for name, rows in sources.items()))
    write_layer(bronze, paths.bronze, LAYER_DAY["bronze"])
    silver = clean(read_layer(spark, paths.bronze, _with_source("bronze"), window), window, keep=[SOURCE])
    write_layer(silver, paths.silver, LAYER_DAY["silver"], by_day=True)
    shares = [F.count_if(F.col(SOURCE) == name).alias(column) for name, column in SHARES.items()]
    report = daily_report(read_layer(spark, paths.silver, _with_source("silver"), window), window, further=shares)
    write_layer(report, paths.gold, LAYER_DAY["gold"])
    return paths


def combined_report(spark: SparkSession, paths: LayerPaths) -> DataFrame:
    """The stored report over all sources: the daily report's columns and each source's trips."""
    return read_layer(spark, paths.gold, COMBINED_REPORT)
