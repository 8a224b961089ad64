"""The daily report kept right while numbered exports stream in, corrections included.

The stream's state keeps the lines of each trip that were seen so far, by the time the export sent
them. When a trip changes, the state tells what it added to the report before and what it adds now.
The difference is stored per day and delivery, and the days it touches are summed up anew. A
delivery that is repeated after a stop replaces its own differences, so nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ridelake.functions.columns import format_day, in_window
from ridelake.operators.history import contribution
from ridelake.schema import GOLD_SCHEMA, REPORT_DAY, REPORT_MEASURES, TRIP_COLUMNS, DateWindow
from ridelake.sources.layers import empty_days, read_layer

EXPORT_LINE = T.StructType(
    [T.StructField("trip_seq", T.LongType()), T.StructField("exported_at", T.TimestampNTZType())]
    + [T.StructField(c, T.StringType()) for c in TRIP_COLUMNS]
)
ADDED = ["business", "personal", "meeting", "distance"]
CHANGE = T.StructType(
    [T.StructField(c, T.BooleanType()) for c in ADDED[:3]]
    + [T.StructField("distance", T.LongType()), T.StructField("by", T.LongType()), T.StructField(REPORT_DAY, T.DateType())]
)


def trip_changes(changed: DataFrame, window) -> DataFrame:
    """What a delivery adds to each day and takes back from it, summed over equal trips.

    ``changed`` has the ``lines`` of each trip that the delivery holds lines of.
    """

    def latest(lines):
        return F.array_max(lines)["adds"]

    now = F.array_max(F.transform("lines", lambda line: line["seen_at"]))
    before = F.filter("lines", lambda line: line["seen_at"] < F.col("now"))
    both = changed.withColumn("now", now).select(latest(F.col("lines")).alias("new"), latest(before).alias("old"))
    signed = F.array(F.struct(F.col("new").alias("adds"), F.lit(1).cast("long").alias("by")), F.struct(F.col("old").alias("adds"), F.lit(-1).cast("long").alias("by")))
    return (
        both.where(~F.col("new").eqNullSafe(F.col("old")))
        .select(F.inline(signed))
        .select("adds.*", "by")
        .where(in_window(REPORT_DAY, window))
        .groupBy(REPORT_DAY, *ADDED)
        .agg(F.sum("by").alias("by"))
        .where("by != 0")
    )


def report_of_changes(changes: DataFrame) -> DataFrame:
    """The daily report that all changes together lead to; days left without trips have no row."""
    trips = changes.groupBy(REPORT_DAY, *ADDED).agg(F.sum("by").alias("n")).where("n > 0")
    distances = F.sum(F.when(F.col("distance").isNotNull(), F.col("n")))

    def count(flag: str):
        return F.sum(F.when(F.col(flag), F.col("n")).otherwise(0))

    return trips.groupBy(REPORT_DAY).agg(
        F.sum("n").alias("QT_CORR"),
        count("business").alias("QT_CORR_NEG"),
        count("personal").alias("QT_CORR_PESS"),
        F.max("distance").alias("VL_MAX_DIST"),
        F.min("distance").alias("VL_MIN_DIST"),
        (F.sum(F.col("distance").cast("decimal(20,0)") * F.col("n")).cast("double") / distances).alias("VL_AVG_DIST"),
        count("meeting").alias("QT_CORR_REUNI"),
        (F.sum("n") - count("meeting")).alias("QT_CORR_NAO_REUNI"),
    ).select(REPORT_DAY, *REPORT_MEASURES)


def start_deduplicated_report_stream(
    spark: SparkSession, exports_path: str, report_path: str, changes_path: str, checkpoint_path: str, window
) -> StreamingQuery:
    """Bring the stored report up to date with the export lines that have arrived in ``exports_path``.

    Each trip counts once, by its line with the latest ``exported_at``; lines may come in any order,
    and however late. Runs until the files available at start are processed; start it again with the
    same paths after new ones arrive.
    """
    window = DateWindow.of(window)
    lines = spark.readStream.schema(EXPORT_LINE).parquet(exports_path)
    day, *added = contribution()
    seen = lines.select("trip_seq", "exported_at", F.struct(day, *added).alias("adds"), F.current_timestamp().alias("seen_at"))
    per_trip = seen.groupBy("trip_seq").agg(F.collect_set(F.struct("exported_at", "adds", "seen_at")).alias("lines"))

    def update(changed: DataFrame, delivery: int) -> None:
        changes = trip_changes(changed, window).withColumn("delivery", F.lit(delivery))
        # The changes of a day meet in one task, so that a delivery adds one file to each day.
        write = changes.repartition(REPORT_DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        write.partitionBy(REPORT_DAY, "delivery").parquet(changes_path)
        everything = read_layer(spark, changes_path, T.StructType([*CHANGE, T.StructField("delivery", T.LongType())]))
        # At most the days of the window.
        touched = [r[0] for r in everything.where(F.col("delivery") == delivery).select(REPORT_DAY).distinct().collect()]
        report = report_of_changes(everything.where(F.col(REPORT_DAY).isin(touched))).persist()
        report.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(REPORT_DAY).parquet(report_path)
        left = {r[0] for r in report.select(format_day(REPORT_DAY)).collect()}
        empty_days(spark, report_path, GOLD_SCHEMA, REPORT_DAY, {str(d) for d in touched} - left)
        report.unpersist()

    return (
        per_trip.writeStream.outputMode("update")
        .foreachBatch(update)
        .option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
