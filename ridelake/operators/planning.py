"""What planners ask of the trip history: trips at the same time, odd distances, uses of a place."""

from __future__ import annotations

from collections import deque

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.columns import in_window, parsed_in_window, trip_day, whole_distance
from ridelake.operators.places import MINUTES_A_DAY, trip_minute
from ridelake.schema import BUSINESS, MEETING, PERSONAL, REPORT_DAY, SOURCE_FILE, DateWindow
from ridelake.sources.layers import workspace


def latest_lines(exports: DataFrame) -> DataFrame:
    """One line per ``trip_seq``: the one exported last. Lines equal in both are copies."""
    line = F.struct(*(c for c in exports.columns if c != "trip_seq"))
    return exports.groupBy("trip_seq").agg(F.max_by(line, "exported_at").alias("line")).select("trip_seq", "line.*")


def peak_trips(raw: DataFrame, window) -> DataFrame:
    """``day, peak_trips, peak_at``: the most trips under way in one minute of each day.

    A trip is under way from its start up to, but not including, its end. Trips need a usable
    duration: from 0 minutes to under a day. A trip over midnight counts on both days. Starts and
    ends are first summed per minute, so a day is at most 1440 rows however many trips it has.
    """
    begin, end = F.col("begin"), F.col("end")
    timed = raw.select(trip_minute("DATA_INICIO").alias("begin"), trip_minute("DATA_FIM").alias("end"))
    timed = timed.where((end > begin) & (end - begin < MINUTES_A_DAY))
    midnight = (F.floor(begin / MINUTES_A_DAY) + 1) * MINUTES_A_DAY

    def change(at: Column, by: int) -> Column:
        return F.struct(at.alias("minute"), F.lit(by).cast("long").alias("change"))

    # What is still under way at midnight starts again there; a day's end needs no mark.
    changes = F.when(end > midnight, F.array(change(begin, 1), change(midnight, 1), change(end, -1)))
    changes = changes.when(end == midnight, F.array(change(begin, 1))).otherwise(F.array(change(begin, 1), change(end, -1)))
    day = F.date_from_unix_date(F.floor(F.col("minute") / MINUTES_A_DAY).cast("int"))
    per_minute = timed.select(F.inline(changes)).groupBy("minute").agg(F.sum("change").alias("change"))
    per_minute = per_minute.withColumn("day", day).where(in_window("day", DateWindow.of(window)))
    under_way = per_minute.selectExpr("day", "minute", "sum(change) over (partition by day order by minute) as n")
    peak = F.min(F.struct((-F.col("n")).alias("n"), "minute"))
    since_1970 = F.make_dt_interval(F.lit(0), F.lit(0), F.col("peak.minute").cast("int"))
    return (
        under_way.groupBy("day")
        .agg(peak.alias("peak"))
        .where("peak.n < 0")
        .select("day", (-F.col("peak.n")).alias("peak_trips"), (F.lit("1970-01-01").cast("timestamp_ntz") + since_1970).alias("peak_at"))
    )


def distance_outliers(raw: DataFrame, window, factor: int = 5, least_trips: int = 5) -> DataFrame:
    """Trips whose whole distance is over ``factor`` times their route's median, or under that part of it.

    The median is exact and over the route's distances above 0; routes with fewer than
    ``least_trips`` of them are not judged. Equal distances of a route are counted before they
    are gathered, so a busy route costs no more than its different distances.
    """
    route = ["LOCAL_INICIO", "LOCAL_FIM"]
    trips = raw.where(parsed_in_window(trip_day("DATA_INICIO"), window) & (F.col(route[0]) != "") & (F.col(route[1]) != ""))
    trips = trips.select(SOURCE_FILE, "DATA_INICIO", *route, whole_distance("DISTANCIA").alias("distance")).where("distance is not null")
    medians = (
        trips.where("distance > 0")
        .groupBy(*route, "distance")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*route)
        .agg(F.percentile("distance", 0.5, F.col("n")).alias("route_median"), F.sum("n").alias("n"))
        .where(F.col("n") >= least_trips)
        .drop("n")
    )
    distance, median = F.col("distance").cast("double"), F.col("route_median")
    odd = (distance > factor * median) | (factor * distance < median)
    return trips.join(medians, route).where(odd).select(SOURCE_FILE, "DATA_INICIO", *route, "distance", "route_median")


PROFILE = ["business_share", "personal_share", "meeting_share"]


def _squared_distance(centre: list[float]) -> Column:
    return sum(((F.col(c) - F.lit(x)) * (F.col(c) - F.lit(x)) for c, x in zip(PROFILE, centre, strict=True)), F.lit(0.0))


def _nearest(centres: list[list[float]]) -> Column:
    """Number, from 1, of the nearest centre; the first of equally near ones."""
    options = [F.struct(_squared_distance(c).alias("far"), F.lit(i).alias("segment")) for i, c in enumerate(centres, 1)]
    return F.array_min(F.array(*options))


def _farthest(profiles: DataFrame, centres: list[list[float]]) -> list[float] | None:
    """The profile farthest from all centres; None if each profile is a centre."""
    found = profiles.select(_nearest(centres)["far"].alias("far"), *PROFILE).agg(F.max(F.struct("far", *PROFILE)).alias("p")).first()["p"]
    return [found[c] for c in PROFILE] if found["far"] > 0 else None


def usage_segments(silver: DataFrame, segments: int = 4) -> DataFrame:
    """Destinations with their trips' shares of business, personal and meeting trips, and a segment.

    k-means over the profiles, weighted by trips. Each step is one aggregation over the distinct
    profiles, until no centre moves; only the centres reach the driver. The first centres are far
    apart, and a segment that loses all its places starts anew at the profile farthest from all
    centres. Places that are NULL or empty are left out.
    """
    spark = silver.sparkSession

    def share(condition: Column) -> Column:
        return F.count_if(condition) / F.count(F.lit(1))

    path = workspace(spark, "place-profiles")
    (
        silver.where("LOCAL_FIM != ''")
        .groupBy(F.col("LOCAL_FIM").alias("place"))
        .agg(
            F.count(F.lit(1)).alias("n_trips"),
            share(F.col("CATEGORIA") == BUSINESS).alias(PROFILE[0]),
            share(F.col("CATEGORIA") == PERSONAL).alias(PROFILE[1]),
            share(F.col("PROPOSITO") == MEETING).alias(PROFILE[2]),
        )
        .write.parquet(path)
    )
    places = spark.read.parquet(path)
    profiles = places.groupBy(*PROFILE).agg(F.sum("n_trips").alias("weight")).cache()
    heaviest = profiles.agg(F.max(F.struct("weight", *PROFILE)).alias("p")).first()["p"]
    if heaviest is None:
        return places.withColumn("segment", F.lit(1))
    centres = [[heaviest[c] for c in PROFILE]]
    while len(centres) < segments and (more := _farthest(profiles, centres)):
        centres.append(more)
    while True:
        sums = [(F.sum(F.col(c) * F.col("weight")) / F.sum("weight")).alias(c) for c in PROFILE]
        means = {r["segment"]: [r[c] for c in PROFILE] for r in profiles.groupBy(_nearest(centres)["segment"].alias("segment")).agg(*sums).collect()}
        moved = [means.get(i) or _farthest(profiles, centres) or centre for i, centre in enumerate(centres, 1)]
        if max(abs(a - b) for new, old in zip(moved, centres, strict=True) for a, b in zip(new, old, strict=True)) < 1e-9:
            break
        centres = moved
    profiles.unpersist()
    return places.withColumn("segment", _nearest(centres)["segment"])


def most_chained(minutes: list[int], arrivals: list[int], departures: list[int], wait: int) -> int:
    """The most departures that can each be given an arrival of their own up to ``wait`` minutes earlier.

    Minutes ascend. Each departure takes the oldest arrival that may still wait, which leaves the
    newer ones to later departures.
    """
    waiting: deque[list[int]] = deque()
    chained = 0
    for minute, arrived, leaving in zip(minutes, arrivals, departures, strict=True):
        if arrived:
            waiting.append([minute, arrived])
        while waiting and waiting[0][0] < minute - wait:
            waiting.popleft()
        while leaving and waiting:
            served = min(leaving, waiting[0][1])
            chained, leaving, waiting[0][1] = chained + served, leaving - served, waiting[0][1] - served
            if not waiting[0][1]:
                waiting.popleft()
    return chained


def trip_chains(raw: DataFrame, window, wait: int = 30) -> DataFrame:
    """``place, n_arrivals, n_departures, n_chained``: trips that a vehicle dropping someone there could take on.

    Trips start in the window and last over 0 minutes and under a day. Trips are first counted per
    place and minute, so a task sees at most one row for each minute of a place, however busy it is.
    NULL and empty places are left out.
    """
    begin, end = F.col("begin"), F.col("end")
    # Inlined, both times are read once for each trip; as plain columns, each use would read them again.
    times = F.struct(trip_minute("DATA_INICIO").alias("begin"), trip_minute("DATA_FIM").alias("end"))
    day = F.date_from_unix_date(F.floor(begin / MINUTES_A_DAY).cast("int"))
    timed = raw.select("LOCAL_INICIO", "LOCAL_FIM", F.inline(F.array(times))).where(
        parsed_in_window(day, window) & (end > begin) & (end - begin < MINUTES_A_DAY)
    )

    def event(place: str, minute: Column, arrives: int) -> Column:
        return F.struct(F.col(place).alias("place"), minute.alias("minute"), F.lit(arrives).alias("arrives"))

    events = timed.select(F.inline(F.array(event("LOCAL_INICIO", begin, 0), event("LOCAL_FIM", end, 1)))).where("place != ''")
    per_minute = events.groupBy("place", "minute").agg(F.sum("arrives").alias("arrivals"), F.sum(1 - F.col("arrives")).alias("departures"))

    def chain(place: pa.Table) -> pa.Table:
        columns = place.sort_by("minute").select(["minute", "arrivals", "departures"]).to_pydict()
        total = [sum(columns["arrivals"]), sum(columns["departures"]), most_chained(*columns.values(), wait)]
        return pa.table([place["place"].slice(0, 1), *([n] for n in total)], names=["place", "n_arrivals", "n_departures", "n_chained"])

    return per_minute.groupBy("place").applyInArrow(chain, "place string, n_arrivals long, n_departures long, n_chained long")


def volume_check(report: DataFrame, window, weeks: int = 4, factor: int = 2) -> DataFrame:
    """``DT_REFE, QT_CORR, expected, verdict`` for every day of the window, days without trips included.

    ``expected`` is the median of the same weekday in the ``weeks`` before and after, as far as the
    window reaches. A day is ``few`` under a ``factor``-th of it and ``many`` over ``factor`` times it.
    Works on the finished report, so on one row a day.
    """
    window = DateWindow.of(window)
    days = report.sparkSession.range(len(window.days())).select(F.date_add(F.lit(window.start), F.col("id").cast("int")).alias(REPORT_DAY))
    counted = days.join(report.select(REPORT_DAY, "QT_CORR"), REPORT_DAY, "left").withColumn("QT_CORR", F.coalesce("QT_CORR", F.lit(0)))
    away = F.explode(F.lit([7 * w for w in range(-weeks, weeks + 1) if w]))
    near = counted.select(F.col("QT_CORR").alias("n"), away.alias("away"), REPORT_DAY).select(F.date_add(REPORT_DAY, F.col("away")).alias(REPORT_DAY), "n")
    expected = near.groupBy(REPORT_DAY).agg(F.median("n").alias("expected"))
    n, usual = F.col("QT_CORR"), F.col("expected")
    verdict = F.when(factor * n < usual, "few").when(n > factor * usual, "many").otherwise("plausible")
    return counted.join(expected, REPORT_DAY, "left").select(REPORT_DAY, "QT_CORR", "expected", verdict.alias("verdict"))


def trips_of_place(silver: DataFrame, place: str | None) -> DataFrame:
    """The trips from or to ``place``; none for NULL or an empty name.

    Over a layer stored with both places as ``lookup`` columns, Spark reads only the parts of files
    that may hold the place.
    """
    return silver.where((F.col("LOCAL_INICIO") == F.lit(place)) | (F.col("LOCAL_FIM") == F.lit(place))).where(F.lit(bool(place)))
