"""Breakdowns of the daily report: by origin, route, hour, month, label cell and end day.

All of them start from silver rows (start day as a date) and are single aggregations, so
Spark combines partial counts per partition before the shuffle. A place that carries a large
share of all trips therefore sends one partial row per partition, not its trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ridelake.functions.columns import (
    documented_distance,
    format_day,
    in_text_window,
    in_window,
    parsed_in_window,
    purpose_or_unknown,
    trip_day,
    trip_hour,
    whole_distance,
)
from ridelake.operators.measures import report_measures
from ridelake.schema import BUSINESS, BUSINESS_ACCENTED, MEETING, REPORT_DAY, DateWindow


def report_by_origin(silver: DataFrame) -> DataFrame:
    """The eight report measures per start day and origin place (NULL is its own group)."""
    return silver.groupBy(F.col("DATA_INICIO").alias(REPORT_DAY), "LOCAL_INICIO").agg(*report_measures())


def route_counts(silver: DataFrame) -> DataFrame:
    """Trips, trips with a distance, mean distance and first and last day per route."""
    return silver.groupBy("LOCAL_INICIO", "LOCAL_FIM").agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count("DISTANCIA").alias("n_with_distance"),
        F.avg("DISTANCIA").alias("avg_distance"),
        F.min("DATA_INICIO").alias("min_day"),
        F.max("DATA_INICIO").alias("max_day"),
    )


def top_routes_per_day(silver: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` busiest routes of each start day.

    Routes are first counted per day (a partial aggregate), then ranked within each day; a
    day's ranking window holds one row per route of that day, never its trips. Ties go to
    the smaller origin, then the smaller destination, by code point, NULL last.
    """
    per_day = silver.groupBy(F.col("DATA_INICIO").alias(REPORT_DAY), "LOCAL_INICIO", "LOCAL_FIM").agg(
        F.count(F.lit(1)).alias("n_trips")
    )
    order = Window.partitionBy(REPORT_DAY).orderBy(
        F.col("n_trips").desc(), F.col("LOCAL_INICIO").asc_nulls_last(), F.col("LOCAL_FIM").asc_nulls_last()
    )
    ranked = per_day.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(REPORT_DAY, "rank", "LOCAL_INICIO", "LOCAL_FIM", "n_trips")


def category_purpose_matrix(silver: DataFrame) -> DataFrame:
    """Long-form cross table: trips per start day, raw category and filled purpose."""
    return silver.groupBy(F.col("DATA_INICIO").alias(REPORT_DAY), "CATEGORIA", "PROPOSITO").agg(
        F.count(F.lit(1)).alias("n_trips")
    )


def hourly_trip_counts(raw: DataFrame, window) -> DataFrame:
    """Trips and business trips by ISO weekday (1 = Monday) and start hour, over a window."""
    window = DateWindow.of(window)
    day = trip_day("DATA_INICIO")
    return (
        raw.where(parsed_in_window(day, window))
        .groupBy(
            (F.weekday(day) + F.lit(1)).alias("weekday"),
            trip_hour("DATA_INICIO").alias("start_hour"),
        )
        .agg(F.count(F.lit(1)).alias("n_trips"), F.count_if(F.col("CATEGORIA") == F.lit(BUSINESS)).alias("n_business"))
    )


def monthly_report(silver: DataFrame) -> DataFrame:
    """The eight report measures per calendar month (``yyyy-MM``) of the start day."""
    return silver.groupBy(format_day("DATA_INICIO", "yyyy-MM").alias("month")).agg(*report_measures())


def moving_average_trips(silver: DataFrame, days: int = 7) -> DataFrame:
    """Daily trips with the trailing ``days``-day average (days without trips count 0).

    Each day's count is sent to itself and the following ``days - 1`` days and summed there:
    a distributed aggregation instead of one window over the whole series. Days before the
    first silver day are not counted because silver holds only the window's days.
    """
    daily = silver.groupBy(F.col("DATA_INICIO").alias(REPORT_DAY)).agg(F.count(F.lit(1)).alias("QT_CORR"))
    spread = daily.select(
        F.explode(F.sequence(F.col(REPORT_DAY), F.date_add(F.col(REPORT_DAY), days - 1))).alias(REPORT_DAY),
        F.col("QT_CORR").alias("contribution"),
    )
    trailing = spread.groupBy(REPORT_DAY).agg((F.sum("contribution") / F.lit(float(days))).alias("trips_7d_avg"))
    return daily.join(trailing, REPORT_DAY, "inner").select(REPORT_DAY, "QT_CORR", "trips_7d_avg")


def end_day_check(silver: DataFrame) -> DataFrame:
    """Per start day: trips whose end day is missing, earlier, the same day or later."""
    end = F.try_to_date(F.col("DATA_FIM"), "yyyy-MM-dd")
    start = F.col("DATA_INICIO")
    return silver.groupBy(start.alias(REPORT_DAY)).agg(
        F.count_if(end.isNull()).alias("n_end_missing"),
        F.count_if(end < start).alias("n_end_before"),
        F.count_if(end == start).alias("n_same_day"),
        F.count_if(end > start).alias("n_overnight"),
    )


def year_window_audit(raw: DataFrame, window) -> DataFrame:
    """Per start year: rows admitted by the calendar window and by the month-first text window."""
    window = DateWindow.of(window)
    day = trip_day("DATA_INICIO")
    dated = raw.select(day.alias("d")).where(F.col("d").isNotNull())
    audit = dated.groupBy(F.year("d").alias("start_year")).agg(
        F.count_if(in_window("d", window)).alias("n_chronological"),
        F.count_if(in_text_window("d", window)).alias("n_month_first"),
    )
    return audit.where((F.col("n_chronological") > 0) | (F.col("n_month_first") > 0))


def report_code_vs_readme(raw: DataFrame, window) -> DataFrame:
    """Per day, the measures where the code's report and the documented report can differ.

    Both reports come from one aggregation over the raw trips, so no join is needed.
    """
    window = DateWindow.of(window)
    day = trip_day("DATA_INICIO")
    category = F.col("CATEGORIA")
    purpose = F.col("PROPOSITO")
    dist_doc = documented_distance("DISTANCIA")
    return (
        raw.where(parsed_in_window(day, window))
        .groupBy(day.alias(REPORT_DAY))
        .agg(
            F.count_if(category == F.lit(BUSINESS)).alias("neg_code"),
            F.count_if(category.isin(BUSINESS, BUSINESS_ACCENTED)).alias("neg_doc"),
            F.count_if(purpose_or_unknown(purpose) != F.lit(MEETING)).alias("non_meeting_code"),
            F.count_if(purpose.isNotNull() & (purpose != F.lit(MEETING))).alias("non_meeting_doc"),
            F.avg(whole_distance("DISTANCIA")).alias("avg_code"),
            (F.sum(dist_doc).cast("double") / F.count(dist_doc)).alias("avg_doc"),
        )
    )


def compare_reports(old: DataFrame, new: DataFrame) -> DataFrame:
    """Days that differ between two daily reports: ``added``, ``removed`` or ``changed``.

    Measures are compared with NULL equal to NULL. Reports hold one row per day, so the full
    outer join on the day is small whatever the size of the trips behind them.
    """
    measures = [c for c in old.columns if c != REPORT_DAY]
    o = old.select(REPORT_DAY, *[F.col(c).alias(f"old_{c}") for c in measures], F.lit(True).alias("in_old"))
    n = new.select(REPORT_DAY, *[F.col(c).alias(f"new_{c}") for c in measures], F.lit(True).alias("in_new"))
    joined = o.join(n, REPORT_DAY, "full_outer")
    same = F.lit(True)
    for c in measures:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = (
        F.when(F.col("in_old").isNull(), F.lit("added"))
        .when(F.col("in_new").isNull(), F.lit("removed"))
        .when(~same, F.lit("changed"))
    )
    return (
        joined.select(REPORT_DAY, change.alias("change"), F.col("old_QT_CORR").alias("old_qt_corr"), F.col("new_QT_CORR").alias("new_qt_corr"))
        .where(F.col("change").isNotNull())
    )


def weekly_report(silver: DataFrame) -> DataFrame:
    """The eight report measures per ISO week (weeks start on Monday) of the start day."""
    week = F.to_date(F.date_trunc("week", F.col("DATA_INICIO").cast("timestamp")))
    return silver.groupBy(week.alias("week_start")).agg(*report_measures())


def origin_share_by_day(silver: DataFrame) -> DataFrame:
    """Per start day: trips, the busiest origin, its trips and its share of the day.

    Trips are counted per (day, origin) first; the ranking window of a day then holds one
    row per origin of that day. NULL origins count in the day's trips but are never the
    busiest; ties go to the smaller origin name.
    """
    per_origin = silver.groupBy(F.col("DATA_INICIO").alias(REPORT_DAY), "LOCAL_INICIO").agg(
        F.count(F.lit(1)).alias("n")
    )
    by_day = Window.partitionBy(REPORT_DAY)
    ranked = per_origin.select(
        REPORT_DAY,
        "LOCAL_INICIO",
        "n",
        F.sum("n").over(by_day).alias("QT_CORR"),
        F.row_number()
        .over(by_day.orderBy(F.col("LOCAL_INICIO").isNull(), F.col("n").desc(), F.col("LOCAL_INICIO")))
        .alias("r"),
    )
    return ranked.where(F.col("r") == 1).select(
        REPORT_DAY,
        "QT_CORR",
        F.when(F.col("LOCAL_INICIO").isNotNull(), F.col("LOCAL_INICIO")).alias("top_origin"),
        F.when(F.col("LOCAL_INICIO").isNotNull(), F.col("n")).otherwise(F.lit(0)).cast("long").alias("top_origin_trips"),
        (F.when(F.col("LOCAL_INICIO").isNotNull(), F.col("n")).otherwise(F.lit(0)) / F.col("QT_CORR")).alias(
            "top_origin_share"
        ),
    )
