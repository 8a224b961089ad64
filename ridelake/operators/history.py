"""The daily report as it stood on earlier days, from the lines that an export had sent by then.

A line is a version of its trip: it counts from the day it was exported until the day a newer
line of the trip replaces it. The report of a past day is the sum of all changes up to it, so
each version is looked at twice, however many past reports are asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridelake.functions.columns import in_window, purpose_or_unknown, trip_day, whole_distance
from ridelake.schema import BUSINESS, MEETING, PERSONAL, REPORT_DAY, REPORT_MEASURES


def contribution() -> list[Column]:
    """What a raw trip adds to the report: ``DT_REFE, business, personal, meeting, distance``."""
    return [
        trip_day("DATA_INICIO").alias(REPORT_DAY),
        F.coalesce(F.col("CATEGORIA") == BUSINESS, F.lit(False)).alias("business"),
        F.coalesce(F.col("CATEGORIA") == PERSONAL, F.lit(False)).alias("personal"),
        (purpose_or_unknown("PROPOSITO") == MEETING).alias("meeting"),
        whole_distance("DISTANCIA").alias("distance"),
    ]


def trip_versions(exports: DataFrame) -> DataFrame:
    """Each trip's last line of every export day: its contribution, ``since`` and ``until``.

    ``until`` is the day of the trip's next line, NULL for its newest.
    """
    line = F.max_by(F.struct(*contribution()), "exported_at")
    daily = exports.groupBy("trip_seq", F.to_date("exported_at").alias("since")).agg(line.alias("line"))
    until = F.lead("since").over(Window.partitionBy("trip_seq").orderBy("since"))
    return daily.select("since", until.alias("until"), "line.*")


def report_as_of(exports: DataFrame, window) -> DataFrame:
    """The whole daily report as it stood at the end of every export day, ``as_of``.

    A past report counts each trip by its latest line so far. The largest and smallest distance
    come from how many trips hold each distance at a time; distances are few beside trips.
    """
    # One date per day of exports.
    days = [r["day"] for r in exports.select(F.to_date("exported_at").alias("day")).distinct().collect()]
    change = F.explode(
        F.array_compact(
            F.array(
                F.struct(F.col("since").alias("day"), F.lit(1).cast("long").alias("by")),
                F.when(F.col("until").isNotNull(), F.struct(F.col("until").alias("day"), F.lit(-1).cast("long").alias("by"))),
            )
        )
    )
    flags = [REPORT_DAY, "business", "personal", "meeting", "distance"]
    changes = (
        trip_versions(exports).where(in_window(REPORT_DAY, window))
        .select(*flags, change.alias("change"))
        .groupBy(*flags, "change.day")
        .agg(F.sum("change.by").alias("by"))
    )

    def total(value: Column | str) -> Column:
        return F.sum(F.col("by") * value).cast("long")

    known = F.col("distance").isNotNull().cast("int")
    per_day = changes.groupBy(REPORT_DAY, "day").agg(
        total(F.lit(1)).alias("QT_CORR"),
        total(F.col("business").cast("int")).alias("QT_CORR_NEG"),
        total(F.col("personal").cast("int")).alias("QT_CORR_PESS"),
        total(F.col("meeting").cast("int")).alias("QT_CORR_REUNI"),
        total(known).alias("n_distances"),
        F.coalesce(F.sum(F.col("by") * F.col("distance").cast("decimal(20,0)")), F.lit(0)).cast("decimal(38,0)").alias("sum_distances"),
    )
    sums = ["QT_CORR", "QT_CORR_NEG", "QT_CORR_PESS", "QT_CORR_REUNI", "n_distances", "sum_distances"]
    counted = _at_each_day(per_day, [REPORT_DAY], sums, days).where("QT_CORR > 0")
    held = changes.where("distance is not null").groupBy(REPORT_DAY, "distance", "day").agg(F.sum("by").alias("n"))
    extremes = (
        _at_each_day(held, [REPORT_DAY, "distance"], ["n"], days).where("n > 0")
        .groupBy("as_of", REPORT_DAY)
        .agg(F.max("distance").alias("VL_MAX_DIST"), F.min("distance").alias("VL_MIN_DIST"))
    )
    measured = counted.join(extremes, ["as_of", REPORT_DAY], "left").withColumns(
        {
            "VL_AVG_DIST": F.when(F.col("n_distances") > 0, F.col("sum_distances").cast("double") / F.col("n_distances")),
            "QT_CORR_NAO_REUNI": F.col("QT_CORR") - F.col("QT_CORR_REUNI"),
        }
    )
    return measured.select("as_of", REPORT_DAY, *REPORT_MEASURES)


def _at_each_day(changes: DataFrame, key: list[str], sums: list[str], days: list) -> DataFrame:
    """Running ``sums`` of the changes per ``key``, for each of ``days`` from the first change on."""
    so_far = Window.partitionBy(*key).orderBy("day")
    running = changes.select(*key, "day", F.lead("day").over(so_far).alias("next"), *(F.sum(c).over(so_far).alias(c) for c in sums))
    each = F.filter(F.lit(days).cast("array<date>"), lambda d: (d >= F.col("day")) & (F.col("next").isNull() | (d < F.col("next"))))
    return running.select(*key, F.explode(each).alias("as_of"), *sums)
