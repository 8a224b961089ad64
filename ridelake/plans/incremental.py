"""Incremental work on the stored layers: refreshing touched report days and file-by-file ingest."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.columns import in_window
from ridelake.operators.layers import daily_report, silver_rows, start_day_of
from ridelake.schema import BRONZE_ORDER, BRONZE_SCHEMA, REPORT_DAY, SOURCE_FILE, DateWindow
from ridelake.sources.layers import read_layer, workspace

BRONZE_WITH_SOURCE = T.StructType(BRONZE_SCHEMA.fields + [T.StructField(SOURCE_FILE, T.StringType(), True)])
STARTED_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), True),
        T.StructField(SOURCE_FILE, T.StringType(), True),
        T.StructField("batch", T.LongType(), True),
    ]
)
FINISHED_SCHEMA = T.StructType([T.StructField("batch", T.LongType(), True)])


def local_time(moment: _dt.datetime):
    """A literal without time zone, to compare with landing times whatever the session's zone is."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def first_listings(files: DataFrame) -> DataFrame:
    """``files`` with one row per ``src_file``: the one that landed first, so that a file listed twice counts once."""
    first = F.min_by(F.struct(*files.columns), F.struct("landed_at", "file_id"))
    return files.groupBy(SOURCE_FILE).agg(first.alias("listing")).select("listing.*")


def with_unlisted(files: DataFrame, raw: DataFrame) -> DataFrame:
    """``files`` and, as landed before all of them, every file that ``raw`` holds rows of and the listing lacks."""
    unlisted = raw.select(SOURCE_FILE).distinct().join(files, SOURCE_FILE, "left_anti")
    return files.unionByName(unlisted.withColumn("landed_at", local_time(_dt.datetime(1970, 1, 1))), allowMissingColumns=True)


def affected_days(raw: DataFrame, files: DataFrame, cutoff: _dt.datetime, window) -> DataFrame:
    """Start days in the window of trips from files landed at or after ``cutoff``."""
    window = DateWindow.of(window)
    new_files = files.where(F.col("landed_at") >= local_time(cutoff)).select(SOURCE_FILE)
    day = start_day_of(raw)
    return (
        raw.join(new_files, SOURCE_FILE, "left_semi")
        .select(day.alias(REPORT_DAY))
        .where(in_window(REPORT_DAY, window))
        .distinct()
    )


def refresh_report_days(bronze: DataFrame, files: DataFrame, gold_path: str, cutoff: _dt.datetime, window) -> DataFrame:
    """Recompute the report days touched by files landed at or after ``cutoff`` and store only them.

    ``bronze`` is a stored layer that holds the new files already. The affected days, at most
    the window's, are found from its day and file columns; then only their folders are read.
    A dynamic partition overwrite replaces exactly those days of the stored gold layer, so a
    repeat after a stop gives the same layer. Returns the recomputed rows.
    """
    window = DateWindow.of(window)
    days = [r[REPORT_DAY] for r in affected_days(bronze, files, cutoff, window).collect()]
    touched = silver_rows(bronze.where(F.col("DATA_INICIO").isin(days)), window)
    (
        daily_report(touched, window, day_as_date=True)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(REPORT_DAY)
        .parquet(gold_path)
    )
    return read_layer(bronze.sparkSession, gold_path, "gold").where(F.col(REPORT_DAY).isin(days))


def _new_batches(files: DataFrame, started: DataFrame, batch_days: int) -> DataFrame:
    """Files of no batch yet, numbered after the last one: one batch per ``batch_days`` of landing."""
    epoch = F.lit(_dt.date(1970, 1, 1))
    period = F.floor(F.datediff(F.to_date("landed_at"), epoch) / F.lit(batch_days)).cast("long")
    waiting = first_listings(files).join(started.select(SOURCE_FILE), SOURCE_FILE, "left_anti").withColumn("period", period)
    first = waiting.agg(F.min("period")).first()[0] or 0
    last = started.agg(F.max("batch")).first()[0]
    return waiting.select("file_id", SOURCE_FILE, (F.col("period") - first + (last or 0) + 1).alias("batch"))


def ingest_files_incrementally(
    spark: SparkSession,
    raw: DataFrame,
    files: DataFrame,
    bronze_path: str,
    record_path: str,
    batch_days: int = 30,
    max_batches: int | None = None,
) -> int:
    """Append landed files to bronze in landing order, batch by batch, each file once.

    A batch's number and files are recorded before its rows are written, and the number again
    afterwards. Bronze is partitioned by start day and batch, and a batch replaces its own
    partitions. So a stop at any moment, even halfway through a write, leaves a batch that is
    started but not finished, and the next call loads exactly its files again.

    No date window applies; undated trips are dropped. ``max_batches`` stops early, as a stop
    would. Returns the number of batches loaded in this call.
    """
    started_path, finished_path = f"{record_path}/started", f"{record_path}/finished"
    started = read_layer(spark, started_path, STARTED_SCHEMA)
    _new_batches(files, started, batch_days).write.mode("append").parquet(started_path)
    started = read_layer(spark, started_path, STARTED_SCHEMA)
    pending = started.join(read_layer(spark, finished_path, FINISHED_SCHEMA), "batch", "left_anti")
    # One number per landing period: a short list.
    batches = [r["batch"] for r in pending.select("batch").distinct().orderBy("batch").collect()][:max_batches]
    if not batches:
        return 0
    # The log is read once for all batches of this call. Undated trips are left out later: a condition here would
    # be checked before the join, and so read the day of every trip of the log.
    trips = raw.join(pending.where(F.col("batch").isin(batches)).select(SOURCE_FILE, "batch"), SOURCE_FILE)
    trips = trips.select(start_day_of(raw).alias("DATA_INICIO"), *BRONZE_ORDER[1:], SOURCE_FILE, "batch")
    waiting = f"{workspace(spark, 'pending-trips')}"
    trips.write.partitionBy("batch").parquet(waiting)
    schema = T.StructType([*BRONZE_WITH_SOURCE.fields, T.StructField("batch", T.LongType(), True)])
    for batch in batches:
        rows = spark.read.schema(schema).parquet(waiting).where((F.col("batch") == batch) & F.col("DATA_INICIO").isNotNull())
        (
            rows.hint("rebalance", "DATA_INICIO")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("DATA_INICIO", "batch")
            .parquet(bronze_path)
        )
        spark.createDataFrame([(batch,)], FINISHED_SCHEMA).write.mode("append").parquet(finished_path)
    return len(batches)


def files_of(layer: DataFrame, columns: list[str], name: str) -> DataFrame:
    """A row for each file of a stored layer, kept as a small table: ``day, file, n`` and the sums of its rows' hashes.

    The first of ``columns`` is the day.
    """
    low = F.lit(0xFFFFFFFF)
    hashed = layer.select(
        F.col(columns[0]).alias("day"), F.col("_metadata.file_path").alias("file"), F.xxhash64(*columns).alias("hash")
    )
    path = workspace(layer.sparkSession, name)
    # The halves of the hashes add up as whole numbers, which is faster than one sum of 20 digits.
    halves = F.sum(F.shiftright("hash", 32)).alias("high"), F.sum(F.col("hash").bitwiseAND(low)).alias("low")
    hashed.groupBy("day", "file").agg(F.count(F.lit(1)).alias("n"), *halves).write.parquet(path)
    return layer.sparkSession.read.schema("day date, file string, n long, high long, low long").parquet(path)


def compact_layer(spark: SparkSession, source: str, target: str, schema: T.StructType, rows_a_file: int = 1_000_000) -> DataFrame:
    """Write the stored layer ``source`` to ``target`` with as few files a day as possible.

    The copy is partitioned as ingest writes it, with all rows in batch 0, so ingest goes on there with
    the same record. No file gets more than ``rows_a_file`` rows. In a day with more rows, a row's place in its
    file and the number of rows in the day's earlier files number the rows, so the day is cut into full files by
    many tasks. ``source`` stays as it is: readers move to ``target`` once this returns, and a stop
    midway costs only the unfinished copy, which the next call replaces. Raises if the copy does
    not hold exactly the rows of ``source``. Returns ``DATA_INICIO, n_rows, n_files`` of the copy.
    """
    day = schema.fieldNames()[0]
    stored = spark.read.schema(schema).parquet(source)
    files = files_of(stored, schema.fieldNames(), "files-to-compact")
    large = files.select(
        "file",
        F.expr("sum(n) over (partition by day order by file) - n").alias("before"),
        F.expr("sum(n) over (partition by day)").alias("of_day"),
    ).where(F.col("of_day") > rows_a_file)
    placed = stored.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    part = F.coalesce(F.floor((F.col("before") + F.col("row")) / rows_a_file), F.lit(0)).alias("part")
    (
        placed.join(large, "file", "left")
        .select(*schema.fieldNames(), part)
        .repartition(day, "part")
        .withColumn("batch", F.lit(0))
        .drop("part")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .option("maxRecordsPerFile", rows_a_file)
        .partitionBy(day, "batch")
        .parquet(target)
    )
    copied = files_of(spark.read.schema(schema).parquet(target), schema.fieldNames(), "compacted-files")

    def content(of: DataFrame):
        return of.agg(*[F.sum(F.col(c).cast("decimal(38,0)")) for c in ("n", "high", "low")]).first()

    if content(files) != content(copied):
        raise RuntimeError(f"{target} does not hold the rows of {source}; keep reading {source}")
    return copied.groupBy(F.col("day").alias(day)).agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_files"))
