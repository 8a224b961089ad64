"""Streaming trip ingestion and reporting over a folder where trip files land.

Each landed file holds raw trip lines (the seven trip columns as text plus ``src_file``).
All queries keep their progress in a checkpoint folder, so a stopped query restarted with
the same checkpoint continues where it stopped: the file source remembers which files it
has read, the Parquet file sink commits each micro-batch once, and the report sink
rewrites whole report days, so replaying a micro-batch gives the same stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ridelake.functions.columns import trip_day
from ridelake.operators.layers import ingest, silver_rows
from ridelake.operators.measures import report_measures
from ridelake.schema import GOLD_SCHEMA, REPORT_DAY, REPORT_MEASURES, SOURCE_FILE, TRIP_COLUMNS, DateWindow
from ridelake.sources.layers import read_layer

RAW_WITH_SOURCE = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in TRIP_COLUMNS] + [T.StructField(SOURCE_FILE, T.StringType(), True)]
)


#: What the report of a day adds up from file to file; its mean distance follows from these.
TOTALS = [c for c in REPORT_MEASURES if c != "VL_AVG_DIST"] + ["distance_sum", "distances"]
#: The report of a day after a file: ``step`` orders the updates of a day within a delivery.
REPORT_UPDATE = T.StructType(
    [*GOLD_SCHEMA, T.StructField("distance_sum", T.DoubleType()), T.StructField("distances", T.LongType())]
    + [T.StructField(SOURCE_FILE, T.StringType()), T.StructField("step", T.IntegerType()), T.StructField("delivery", T.LongType())]
)


def trip_stream(spark: SparkSession, landing_path: str) -> DataFrame:
    """Raw trip lines of the Parquet files landing under ``landing_path``, as a stream."""
    return spark.readStream.schema(RAW_WITH_SOURCE).parquet(landing_path)


def start_bronze_stream(
    spark: SparkSession, landing_path: str, bronze_path: str, checkpoint_path: str, window
) -> StreamingQuery:
    """Append bronze rows (plus ``src_file``) of newly landed files, partitioned by start day.

    Runs until the files available at start are processed (``availableNow``); start it
    again after new files land. The file sink's commit log makes each file count once. The rows
    of a day meet before they are written, so that each run adds few files to it.
    """
    bronze = ingest(trip_stream(spark, landing_path), DateWindow.of(window), keep=(SOURCE_FILE,))
    return (
        bronze.hint("rebalance", "DATA_INICIO")
        .writeStream.format("parquet")
        .partitionBy("DATA_INICIO")
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start(bronze_path)
    )


def _rewrite_days(report_path: str):
    def write(batch: DataFrame, epoch_id: int) -> None:
        # Each row is the full, current report of one day: replace those days only.
        (
            batch.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(REPORT_DAY)
            .parquet(report_path)
        )

    return write


def _report_query(rows: DataFrame, window, report_path: str, checkpoint_path: str) -> StreamingQuery:
    silver = silver_rows(rows, DateWindow.of(window))
    report = silver.groupBy(F.col("DATA_INICIO").alias(REPORT_DAY)).agg(*report_measures())
    return (
        report.writeStream.outputMode("update")
        .foreachBatch(_rewrite_days(report_path))
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def report_after_each_file(per_file: DataFrame, before: DataFrame, files: DataFrame) -> DataFrame:
    """The report of each day after each file that holds trips of it, in landing order.

    ``per_file`` has a row for each file and day, ``before`` the last totals of the days so far.
    Files land by the listing's ``landed_at``, ties by ``file_id``; those it lacks come last.
    """
    landed = files.groupBy(SOURCE_FILE).agg(F.min(F.struct("landed_at", "file_id")).alias("landed"))
    earlier = before.withColumns({SOURCE_FILE: F.lit(None).cast("string"), "landed": F.lit(None), "is_new": F.lit(False)})
    steps = per_file.join(landed, SOURCE_FILE, "left").withColumn("is_new", F.lit(True)).unionByName(earlier)
    in_order = Window.partitionBy(REPORT_DAY).orderBy("is_new", F.col("landed").asc_nulls_last(), SOURCE_FILE)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    combine = {"VL_MAX_DIST": F.max, "VL_MIN_DIST": F.min}
    return (
        steps.select(
            REPORT_DAY,
            SOURCE_FILE,
            "is_new",
            F.row_number().over(in_order).alias("step"),
            *[combine.get(c, F.sum)(c).over(so_far).alias(c) for c in TOTALS],
        )
        .where("is_new")
        .withColumn("VL_AVG_DIST", F.try_divide("distance_sum", "distances"))
        .drop("is_new")
    )


def start_report_stream(
    spark: SparkSession,
    landing_path: str,
    files: DataFrame,
    report_path: str,
    updates_path: str,
    checkpoint_path: str,
    window,
) -> StreamingQuery:
    """Keep the stored daily report current as trip files land, with its state after every file.

    Each landed file updates the days it holds trips of, however late. ``updates_path`` gets
    those updates, a row for each file and day, many files in one pass; the last one of each day
    goes to ``report_path``. ``files`` lists the files with their ``landed_at``. A pass that is
    repeated after a stop replaces its own updates, so no file counts twice.
    """
    window = DateWindow.of(window)

    def update(batch: DataFrame, delivery: int) -> None:
        per_file = batch.groupBy(F.col("DATA_INICIO").alias(REPORT_DAY), SOURCE_FILE).agg(
            *report_measures(),
            F.coalesce(F.sum(F.col("DISTANCIA").cast("double")), F.lit(0.0)).alias("distance_sum"),
            F.count("DISTANCIA").alias("distances"),
        )
        updates = read_layer(batch.sparkSession, updates_path, REPORT_UPDATE)
        before = _last_updates(updates.where(F.col("delivery") < delivery)).select(REPORT_DAY, *TOTALS)
        after = report_after_each_file(per_file.drop("VL_AVG_DIST"), before, files).withColumn("delivery", F.lit(delivery))
        write = after.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        write.partitionBy("delivery").parquet(updates_path)
        written = read_layer(batch.sparkSession, updates_path, REPORT_UPDATE).where(F.col("delivery") == delivery)
        _rewrite_days(report_path)(_last_updates(written).select(REPORT_DAY, *REPORT_MEASURES), delivery)

    return (
        silver_rows(trip_stream(spark, landing_path), window, keep=(SOURCE_FILE,))
        .writeStream.foreachBatch(update)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )


def _last_updates(updates: DataFrame) -> DataFrame:
    """The latest update of each day."""
    values = F.struct(*[c for c in updates.columns if c != REPORT_DAY])
    return updates.groupBy(REPORT_DAY).agg(F.max_by(values, F.struct("delivery", "step")).alias("last")).select(REPORT_DAY, "last.*")


def with_lateness(rows: DataFrame, files: DataFrame, limit_days: int) -> DataFrame:
    """Add ``landed_at`` (stream-static join to the file listing) and an ``is_late`` flag.

    A row is late when its start day is more than ``limit_days`` before its file's first landing
    day. A listing can lag behind the files: rows of a file that it lacks count as on time.
    """
    landed = files.groupBy(SOURCE_FILE).agg(F.min("landed_at").alias("landed_at"))
    start = trip_day("DATA_INICIO")
    lag = F.datediff(F.to_date("landed_at"), start)
    return rows.join(landed, SOURCE_FILE, "left").withColumn("is_late", F.coalesce(lag > F.lit(limit_days), F.lit(False)))


def start_late_split_streams(
    spark: SparkSession,
    landing_path: str,
    files: DataFrame,
    report_path: str,
    late_path: str,
    checkpoint_root: str,
    window,
    limit_days: int = 14,
) -> list[StreamingQuery]:
    """Report over rows within the lateness limit; later rows go to a late-rows table.

    Two queries read the same landing folder with their own checkpoints: one appends late
    rows (raw columns, ``src_file``, ``landed_at``) to the late-rows table, the other keeps
    the daily report of the on-time rows. Late rows never change the report.
    """
    late = with_lateness(trip_stream(spark, landing_path), files, limit_days)
    late_query = (
        late.where("is_late")
        .select(*TRIP_COLUMNS, SOURCE_FILE, "landed_at")
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{checkpoint_root}/late_rows")
        .trigger(availableNow=True)
        .start(late_path)
    )
    on_time = with_lateness(trip_stream(spark, landing_path), files, limit_days).where(~F.col("is_late"))
    report_query = _report_query(on_time.select(*TRIP_COLUMNS, SOURCE_FILE), window, report_path, f"{checkpoint_root}/report")
    return [late_query, report_query]
