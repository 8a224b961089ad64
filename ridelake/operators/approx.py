"""Approximate analytics over silver rows: distinct places, distance quantiles, hot origins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.schema import REPORT_DAY, DateWindow
from ridelake.sources.layers import checkpoint_dir_ready

#: Registers of a distinct-count sketch, as a power of two: about 1 % error.
SKETCH_BITS = 13


def approx_distinct_places(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per start day, HyperLogLog++ estimates of distinct origins and destinations."""
    return silver.groupBy(F.col("DATA_INICIO").alias(REPORT_DAY)).agg(
        F.approx_count_distinct("LOCAL_INICIO", rsd).alias("n_origins"),
        F.approx_count_distinct("LOCAL_FIM", rsd).alias("n_destinations"),
    )


def approx_distance_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per start day with a distance, approximate median and 90th percentile of distance.

    ``percentile_approx`` keeps a mergeable quantile summary per partition, so a busy day
    is summarised in pieces; its rank error is at most ``1 / accuracy`` of the day's count.
    """
    q = F.percentile_approx("DISTANCIA", [0.5, 0.9], accuracy)
    return (
        silver.where(F.col("DISTANCIA").isNotNull())
        .groupBy(F.col("DATA_INICIO").alias(REPORT_DAY))
        .agg(q.alias("q"))
        .select(REPORT_DAY, F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def heavy_origins(silver: DataFrame, share: float = 0.045) -> DataFrame:
    """Origins that carry at least ``share`` of all trips, with their trip counts.

    Counting per origin is a partial aggregation, so even an origin with a third of all
    trips sends one row per partition to the shuffle. The counts are exact, which meets
    any error bound asked of an estimate; the total comes from the same counts.
    """
    checkpoint_dir_ready(silver.sparkSession)
    counts = silver.groupBy("LOCAL_INICIO").agg(F.count(F.lit(1)).alias("n_trips_est")).checkpoint()
    # The per-origin counts are small (one row per origin); their sum is the trip total.
    total = counts.agg(F.sum("n_trips_est")).first()[0] or 0
    return counts.where(F.col("LOCAL_INICIO").isNotNull() & (F.col("n_trips_est") >= F.lit(share * total)))


def daily_place_sketches(silver: DataFrame) -> DataFrame:
    """``day, places``: a mergeable sketch of the places that each day's trips touch, a few kilobytes a day."""
    place = F.explode(F.array("LOCAL_INICIO", "LOCAL_FIM"))
    touched = silver.select(F.col("DATA_INICIO").alias("day"), place.alias("place")).where("place != ''")
    return touched.groupBy("day").agg(F.hll_sketch_agg("place", F.lit(SKETCH_BITS)).alias("places"))


def places_in_windows(sketches: DataFrame, windows: list[DateWindow]) -> DataFrame:
    """``first_day, last_day, n_places`` for any windows, from daily sketches alone.

    Estimates are within 5 % of the exact number. A window without trips has no row.
    """
    bounds = F.array(*(F.struct(F.lit(w.start).alias("first_day"), F.lit(w.end).alias("last_day")) for w in windows))
    inside = F.filter(bounds, lambda w: F.col("day").between(w["first_day"], w["last_day"]))
    merged = sketches.select("places", F.inline(inside)).groupBy("first_day", "last_day").agg(F.hll_union_agg("places").alias("places"))
    return merged.select("first_day", "last_day", F.hll_sketch_estimate("places").alias("n_places"))
