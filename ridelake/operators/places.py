"""Trip durations, and place spellings grouped under one canonical name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.functions.columns import parsed_in_window, trip_day
from ridelake.schema import REPORT_DAY

MINUTES_A_DAY = 24 * 60
# A trip time with its minute: the same text that `TRIP_TIME_PATTERN` takes, the minute right after the hour.
# Anything else matches the last part, which leaves the groups empty.
_TIME = r"^\s*(\d{1,2})-(\d{1,2})-((?!0000)\d{4}) +([01]?\d|2[0-3]):([0-5]\d)(?:\D[\s\S]*)?$|^[\s\S]*$"


def trip_minute(text: str) -> Column:
    """Minutes from 1970 to a trip time, as written; NULL without a trip day or a minute.

    The text is searched once and read as one moment, as this runs twice for every trip.
    """
    moment = F.regexp_replace(text, _TIME, "$3-$1-$2 $4:$5").try_cast("timestamp_ntz")
    return F.timestamp_diff("MINUTE", F.lit("1970-01-01").cast("timestamp_ntz"), moment)


def duration_stats(raw: DataFrame, window) -> DataFrame:
    """Per start day: trips, those with a usable duration, and its mean and maximum in minutes.

    A duration is usable from 0 minutes to under a day; longer ones come from misread dates.
    """
    day = trip_day("DATA_INICIO")
    minutes = trip_minute("DATA_FIM") - trip_minute("DATA_INICIO")
    timed = raw.where(parsed_in_window(day, window)).select(day.alias(REPORT_DAY), minutes.alias("minutes"))
    usable = F.when((F.col("minutes") >= 0) & (F.col("minutes") < MINUTES_A_DAY), F.col("minutes"))
    return timed.groupBy(REPORT_DAY).agg(
        F.count(F.lit(1)).alias("n_trips"),
        F.count(usable).alias("n_usable"),
        F.avg(usable).alias("avg_minutes"),
        F.max(usable).alias("max_minutes"),
    )


def name_variants(trips: DataFrame) -> DataFrame:
    """``variant, canonical, n_rows`` for every spelling of an origin or destination.

    Spellings are one place when they agree before the first comma, apart from case and outer
    white space. The place is called by its short name that most rows hold, ties by code point.
    """
    both = F.array_distinct(F.array("LOCAL_INICIO", "LOCAL_FIM"))
    variants = (
        trips.select(F.explode(both).alias("variant"))
        .where(F.col("variant").rlike(r"\S"))
        .groupBy("variant")
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )

    def trimmed(text: Column) -> Column:
        return F.regexp_replace(text, r"^\s+|\s+$", "")

    before_comma = trimmed(F.substring_index("variant", ",", 1))
    named = variants.withColumn("short", F.when(before_comma != "", before_comma).otherwise(trimmed(F.col("variant"))))
    named = named.withColumn("place", F.lower("short"))
    canonical = (
        named.groupBy("place", "short")
        .agg(F.sum("n_rows").alias("n"))
        .groupBy("place")
        .agg(F.min(F.struct(-F.col("n"), "short")).alias("best"))
        .select("place", F.col("best.short").alias("canonical"))
    )
    return named.join(canonical, "place").select("variant", "canonical", "n_rows")


def one_edit_apart(names: DataFrame) -> DataFrame:
    """Pairs ``left, right`` of different texts in column ``name`` that one edit turns into each other.

    An edit inserts, removes or replaces one character. Two such texts become equal when the right
    character is removed from one or both, so every text is listed under itself and under each text
    with one character less, and texts meet where these are equal.
    """
    shorter = F.transform(
        F.sequence(F.lit(1), F.length("name")),
        lambda i: F.concat(F.substring(F.col("name"), F.lit(1), i - 1), F.substring(F.col("name"), i + 1, F.length("name"))),
    )
    keys = F.array_distinct(F.concat(F.array("name"), F.when(F.length("name") > 0, shorter).otherwise(F.array().cast("array<string>"))))
    listed = names.select("name").distinct().select("name", F.explode(keys).alias("key"))
    met = listed.withColumnRenamed("name", "left").join(listed.withColumnRenamed("name", "right"), "key").where("left < right")
    return met.select("left", "right").distinct().where(F.levenshtein("left", "right") == 1)


def place_typos(variants: DataFrame) -> DataFrame:
    """Places whose names are one edit apart, apart from case: the rarer name first, with their rows.

    ``variants`` comes from :func:`name_variants`. Of equally frequent names, the later by code point
    counts as the rarer.
    """
    places = variants.groupBy(F.col("canonical").alias("place")).agg(F.sum("n_rows").alias("n")).withColumn("name", F.lower("place"))
    known = places.select("name", F.struct("n", F.col("place").alias("called")).alias("place"))
    pairs = (
        one_edit_apart(places)
        .join(known.toDF("left", "a"), "left")
        .join(known.toDF("right", "b"), "right")
    )
    a_is_rare = (F.col("a.n") < F.col("b.n")) | ((F.col("a.n") == F.col("b.n")) & (F.col("a.called") > F.col("b.called")))
    pairs = pairs.select(F.when(a_is_rare, F.col("a")).otherwise(F.col("b")).alias("rare"), F.when(a_is_rare, F.col("b")).otherwise(F.col("a")).alias("common"))
    return pairs.select(
        F.col("rare.called").alias("rare_name"), F.col("common.called").alias("common_name"), F.col("rare.n").alias("n_rare"), F.col("common.n").alias("n_common")
    )
