"""Stored layers: day-partitioned Parquet tables addressed by path.

* :func:`read_layer` reads a layer with its declared schema, so an empty or missing layer
  gives an empty frame with the full schema instead of a schema-inference error.
* :func:`write_layer` replaces the whole table, one partition directory per day.
* :func:`replace_days` replaces only the days of a window: days with new rows are rewritten
  by dynamic partition overwrite, and window days left without rows are emptied by
  overwriting their folder with no rows, so Spark itself removes their data.

Writes are preceded by a ``rebalance`` hint on the day column: adaptive execution then cuts a
large day into several files of the advisory size and merges small days, instead of every
task writing a small file for every day it happens to hold. Rows that come from a layer stored
by the same day need none of that: they arrive by day and are written as they are read. Row counts and written days are
taken with an :class:`~pyspark.sql.Observation` during the write, so the data is read once.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.columns import format_day
from ridelake.schema import LAYER_DAY, LAYER_SCHEMA, DateWindow

#: Days that a replace empties at a time; each is a small Spark job.
EMPTIED_TOGETHER = 8


def storage_root(spark: SparkSession) -> str:
    """The shared folder of the cluster for intermediate tables: ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; it must name a folder shared by the cluster")
    return base.rstrip("/")


def workspace(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder for one run of a job."""
    return f"{storage_root(spark)}/ridelake/{name}-{uuid.uuid4().hex}"


def checkpoint_dir_ready(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` write under the shared folder named by the session."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{storage_root(spark)}/rdd")


def _schema_of(layer_or_schema) -> T.StructType:
    if isinstance(layer_or_schema, T.StructType):
        return layer_or_schema
    return LAYER_SCHEMA[layer_or_schema]


def read_layer(spark: SparkSession, path: str, layer_or_schema, window=None, day_col: str | None = None) -> DataFrame:
    """Read a stored layer with its declared schema, columns in declared order.

    The day comes back from the partition directory names, typed by the schema. A layer that
    was never written, or holds no partition, reads as zero rows with the same columns.

    With a ``window``, only the window's day folders are listed (a glob under ``basePath``),
    so reading a month of a table that holds years of days lists a month of folders. The
    rows are the same as filtering the whole table on the day.
    """
    schema = _schema_of(layer_or_schema)
    reader = spark.read.schema(schema)
    source = path
    if window is not None:
        window = DateWindow.of(window)
        if window.is_empty:
            return spark.createDataFrame([], schema)
        day_col = day_col or _layer_day(layer_or_schema, schema)
        days = ",".join(d.isoformat() for d in window.days())
        reader = reader.option("basePath", path)
        source = f"{path.rstrip('/')}/{day_col}={{{days}}}"
    try:
        df = reader.parquet(source)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise
    return df.select(*schema.fieldNames())


def _layer_day(layer_or_schema, schema: T.StructType) -> str:
    if isinstance(layer_or_schema, str):
        return LAYER_DAY[layer_or_schema]
    dates = [f.name for f in schema.fields if isinstance(f.dataType, T.DateType)]
    return dates[0]


def _gathered(df: DataFrame, day_col: str, by_day: bool) -> DataFrame:
    """The rows with those of a day brought together, unless they are read from files of a day each."""
    return df if by_day else df.hint("rebalance", day_col)


def write_layer(df: DataFrame, path: str, day_col: str, lookup: tuple[str, ...] = (), by_day: bool = False) -> int:
    """Replace the whole stored table at ``path``, partitioned by ``day_col``; returns rows written.

    ``by_day`` says that the rows are read from a table stored by the same day; each of its files
    then leads to one here, and no row is shuffled.

    Files get Bloom filters on the ``lookup`` columns, so that a search for one value of them
    leaves out the parts of files that don't hold it.
    """
    obs = Observation()
    # Observed after the rebalance so that an empty input still reports its zero count.
    observed = _gathered(df, day_col, by_day).observe(obs, F.count(F.lit(1)).alias("rows"))
    (
        observed.write.mode("overwrite")
        .options(**{f"parquet.bloom.filter.enabled#{c}": "true" for c in lookup})
        .option("partitionOverwriteMode", "static")
        .partitionBy(day_col)
        .parquet(path)
    )
    return int(obs.get["rows"])


def _day_as_date(df: DataFrame, day_col: str):
    dtype = df.schema[day_col].dataType
    if isinstance(dtype, T.DateType):
        return F.col(day_col)
    return F.try_to_date(F.col(day_col), "yyyy-MM-dd")


def _empty_partition(spark: SparkSession, path: str, schema: T.StructType, day_col: str, day: str) -> None:
    """Empty one day of a stored table: overwrite that day's folder with no rows.

    Spark's overwrite removes the day's data files; the folder keeps no data, so the day has
    no rows and is no longer listed as a partition of the table.
    """
    others = T.StructType([f for f in schema.fields if f.name != day_col])
    (
        spark.createDataFrame([], others)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .parquet(f"{path.rstrip('/')}/{day_col}={day}")
    )


def empty_days(spark: SparkSession, path: str, schema: T.StructType, day_col: str, days: set[str]) -> None:
    """Empty the given stored days, ISO texts, several at a time."""
    with ThreadPoolExecutor(EMPTIED_TOGETHER) as pool:
        list(pool.map(lambda day: _empty_partition(spark, path, schema, day_col, day), sorted(days)))


def stored_days(spark: SparkSession, path: str, schema: T.StructType, day_col: str, window: DateWindow) -> set[str]:
    """The days of the window that the stored table holds, as ISO text.

    Only the window's day folders are listed and only the partition column is selected, so
    Spark reads no data pages. The result is at most the window's length.
    """
    stored = read_layer(spark, path, schema, window, day_col)
    rows = (
        stored.where(F.col(day_col).between(F.lit(window.start), F.lit(window.end)))
        .select(format_day(day_col).alias("d"))
        .distinct()
        .collect()
    )
    return {r["d"] for r in rows}


def replace_days(df: DataFrame, path: str, day_col: str, window, layer_or_schema, by_day: bool = False) -> int:
    """Replace only the window's days of the stored table; returns rows written.

    Input rows outside the window are not written. Days of the window that receive rows are
    replaced whole; days of the window that held rows before but get none now are emptied;
    every day outside the window stays as it was. Repeating the call gives the same table.
    The two steps are not one atomic commit; rerunning the call repairs an interruption.
    ``by_day`` is that of :func:`write_layer`.
    """
    window = DateWindow.of(window)
    schema = _schema_of(layer_or_schema)
    spark = df.sparkSession
    day = _day_as_date(df, day_col)
    new = df.where(day.isNotNull() & day.between(F.lit(window.start), F.lit(window.end)))
    obs = Observation()
    # The set of written days is bounded by the window's length.
    observed = _gathered(new, day_col, by_day).observe(
        obs, F.count(F.lit(1)).alias("rows"), F.collect_set(format_day(_day_as_date(new, day_col))).alias("days")
    )
    (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .parquet(path)
    )
    metrics = obs.get
    written = set(metrics["days"] or [])
    empty_days(spark, path, schema, day_col, stored_days(spark, path, schema, day_col, window) - written)
    return int(metrics["rows"])


def write_mode(df: DataFrame, path: str, layer: str, window, mode: str, by_day: bool = False) -> int:
    """Write a layer either whole (``overwrite``) or for the window's days only (``replace``)."""
    if mode == "overwrite":
        return write_layer(df, path, LAYER_DAY[layer], by_day=by_day)
    if mode == "replace":
        return replace_days(df, path, LAYER_DAY[layer], window, layer, by_day)
    raise ValueError(f"unknown write mode {mode!r}")
