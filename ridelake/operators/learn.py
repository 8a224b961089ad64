"""Small learned models over the trip history, trained and scored on Spark.

* :func:`predict_meeting` - logistic regression (Spark MLlib) of "is this trip a meeting"
  from category, places, distance, start hour and weekday.
* :func:`impute_distance` - distance from the route's median distance in the training days,
  falling back to the origin's, the destination's and then the overall median.
* :func:`forecast_daily_trips` - next days' trip counts from a mean of the same weekday over
  the whole report, in which recent weeks weigh most.
"""

from __future__ import annotations

import datetime as _dt
import warnings

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.functions.columns import (
    fold_label,
    format_day,
    parsed_in_window,
    purpose_or_unknown,
    trip_day,
    trip_hour,
    whole_distance,
)
from ridelake.schema import BRONZE_ORDER, REPORT_DAY, DateWindow
from ridelake.sources.layers import checkpoint_dir_ready

#: Steps after which the fit of the meeting model gives up and says so.
MOST_STEPS = 1000


def trip_features(raw: DataFrame, window) -> DataFrame:
    """Silver rows of a window with the model features and the raw purpose.

    Columns: the silver columns (``DATA_INICIO`` as ISO text), ``start_day``, ``start_hour``,
    ``weekday`` (1 = Monday) and ``raw_purpose``.
    """
    window = DateWindow.of(window)
    day = F.col("start_day")
    # Inlined, these are read once for each trip; as plain columns, each filter on them would read them again.
    read = F.inline(F.array(F.struct(trip_day("DATA_INICIO").alias("start_day"), whole_distance("DISTANCIA").alias("whole"))))
    return raw.select(*BRONZE_ORDER, read).where(parsed_in_window(day, window)).select(
        format_day(day).alias("DATA_INICIO"),
        "start_day",
        trip_hour("DATA_INICIO").alias("start_hour"),
        (F.weekday(day) + F.lit(1)).alias("weekday"),
        F.col("whole").alias("DISTANCIA"),
        purpose_or_unknown("PROPOSITO").alias("PROPOSITO"),
        F.col("PROPOSITO").alias("raw_purpose"),
        "CATEGORIA",
        "LOCAL_INICIO",
        "LOCAL_FIM",
    )


#: Numbers that places and categories are hashed to; the model has a weight for each, however many places there are.
HASH_BUCKETS = 4096


def _hashed(c: str):
    return F.pmod(F.xxhash64(c), F.lit(HASH_BUCKETS)).cast("int")


def predict_meeting(features: DataFrame, split_day: _dt.date) -> DataFrame:
    """Train on labelled trips before ``split_day`` and score labelled trips from it on.

    Labelled trips have a declared purpose; the label is 1 when the folded purpose is
    ``reuniao``. The purpose itself is never a feature.
    """
    declared = features.where(F.col("raw_purpose").isNotNull())
    # Purposes repeat, so each one is folded once. The few spellings of one word go to every task: no trip is moved for its label.
    checkpoint_dir_ready(features.sparkSession)
    spellings = declared.select("raw_purpose").distinct().where(fold_label("raw_purpose") == F.lit("reuniao"))
    meetings = F.broadcast(spellings.select("raw_purpose", F.lit(1).alias("meeting")).checkpoint())
    labelled = declared.join(meetings, "raw_purpose", "left").select(
        "DATA_INICIO",
        "start_day",
        "CATEGORIA",
        "LOCAL_INICIO",
        "LOCAL_FIM",
        "DISTANCIA",
        F.coalesce(F.col("start_hour"), F.lit(24)).alias("start_hour"),
        "weekday",
        F.coalesce("meeting", F.lit(0)).alias("label"),
        _hashed("CATEGORIA").alias("f_cat"),
        _hashed("LOCAL_INICIO").alias("f_origin"),
        _hashed("LOCAL_FIM").alias("f_dest"),
        F.coalesce(F.col("DISTANCIA").cast("double"), F.lit(0.0)).alias("f_dist"),
        F.col("DISTANCIA").isNull().cast("double").alias("f_no_dist"),
    )
    split = F.lit(split_day)
    train = labelled.where(F.col("start_day") < split)
    test = labelled.where(F.col("start_day") >= split)
    cats = ["f_cat", "f_origin", "f_dest", "start_hour", "weekday"]
    encoder = OneHotEncoder(inputCols=cats, outputCols=[f"{c}_oh" for c in cats], dropLast=False)
    assembler = VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + ["f_dist", "f_no_dist"], outputCol="features")
    regression = LogisticRegression(maxIter=MOST_STEPS, regParam=0.001, elasticNetParam=0.0)
    encoding, _, fitted = Pipeline(stages=[encoder, assembler, regression]).fit(train).stages
    if fitted.summary.totalIterations >= MOST_STEPS:
        warnings.warn(f"the meeting model had not settled after {MOST_STEPS} steps", stacklevel=2)
    return _score_logistic(test, fitted, dict(zip(cats, encoding.categorySizes, strict=True)))


def _score_logistic(test: DataFrame, fitted, sizes: dict[str, int]) -> DataFrame:
    """Score test trips in place: each feature's value looks its weight up in a constant array.

    ``sizes`` gives the length of each feature's block of weights, in order; distance and its
    absence follow. Values beyond a block were never seen in training and weigh nothing.
    """
    weights = fitted.coefficients.toArray()
    logit = F.lit(float(fitted.intercept))
    at = 0
    for c, size in sizes.items():
        logit = logit + F.coalesce(F.get(F.lit(weights[at : at + size]), F.col(c)), F.lit(0.0))
        at += size
    logit = logit + F.lit(float(weights[at])) * F.col("f_dist") + F.lit(float(weights[at + 1])) * F.col("f_no_dist")
    return test.select(
        "DATA_INICIO",
        "CATEGORIA",
        "LOCAL_INICIO",
        "LOCAL_FIM",
        "DISTANCIA",
        F.col("label").cast("int").alias("label"),
        (F.lit(1.0) / (F.lit(1.0) + F.exp(-logit))).alias("p_meeting"),
    )


def impute_distance(features: DataFrame, split_day: _dt.date, low: int = 1, high: int = 1000) -> DataFrame:
    """Predict distance for known-distance trips from ``split_day`` on, learned from earlier ones.

    The model is a table of median distances per route, origin and destination computed on
    the training trips, joined to the test trips; the overall median fills keys never seen in
    training. Equal distances of a route are counted first, so the medians are exact (of two
    middle distances, the lower) and cost no more than the routes' different distances.
    """
    known = features.where(F.col("DISTANCIA").between(low, high))
    split = F.lit(split_day)
    train = known.where(F.col("start_day") < split)
    test = known.where(F.col("start_day") >= split)
    route = [F.col("LOCAL_INICIO"), F.col("LOCAL_FIM")]
    distance = F.col("DISTANCIA")
    counted = train.groupBy(*route, distance).agg(F.count(F.lit(1)).alias("n"))
    # One aggregation gives all four tables; the level says which places are set aside.
    sets = [[*route, distance], [route[0], distance], [route[1], distance], [distance]]
    level = F.grouping("LOCAL_INICIO") * 2 + F.grouping("LOCAL_FIM")
    per_level = counted.groupingSets(sets, *route, distance).agg(F.sum("n").alias("n"), level.alias("level"))
    of_key = Window.partitionBy("level", *route)
    up_to = F.sum("n").over(of_key.orderBy("DISTANCIA"))
    halves = per_level.select("level", *route, distance, (2 * up_to >= F.sum("n").over(of_key)).alias("upper"))
    checkpoint_dir_ready(features.sparkSession)
    medians = halves.where("upper").groupBy("level", *route).agg(F.min("DISTANCIA").cast("double").alias("median")).checkpoint()
    by_route = medians.where("level = 0").select("LOCAL_INICIO", "LOCAL_FIM", F.col("median").alias("route_median"))
    by_origin = medians.where("level = 1").select("LOCAL_INICIO", F.col("median").alias("origin_median"))
    by_dest = medians.where("level = 2").select("LOCAL_FIM", F.col("median").alias("dest_median"))
    overall = medians.where("level = 3").agg(F.max("median")).first()[0] or float(low)
    joined = (
        test.join(by_route, ["LOCAL_INICIO", "LOCAL_FIM"], "left")
        .join(by_origin, ["LOCAL_INICIO"], "left")
        .join(by_dest, ["LOCAL_FIM"], "left")
    )
    predicted = F.coalesce("route_median", "origin_median", "dest_median", F.lit(overall))
    return joined.select(
        "DATA_INICIO",
        "LOCAL_INICIO",
        "LOCAL_FIM",
        "DISTANCIA",
        F.greatest(predicted, F.lit(float(low))).alias("predicted"),
    )


def forecast_daily_trips(report: DataFrame, horizon_days: int = 14, half_life_weeks: int = 8) -> DataFrame:
    """Forecast trips for the ``horizon_days`` after the report's last day.

    Each future day gets the weighted mean trip count of the same weekday over the whole report,
    from its first day on; days in between without trips count 0. A day's weight halves every
    ``half_life_weeks`` weeks back.
    Columns: ``DT_REFE date, weekday int, forecast double, n_history_days bigint``.
    """
    daily = report.select(F.col(REPORT_DAY).alias("day"), F.col("QT_CORR").alias("n"))
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    if last is None:
        return report.sparkSession.createDataFrame(
            [], "DT_REFE date, weekday int, forecast double, n_history_days bigint"
        )
    calendar = report.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day")
    )
    history = calendar.join(daily, "day", "left").select(
        (F.weekday("day") + F.lit(1)).alias("weekday"),
        F.coalesce(F.col("n"), F.lit(0)).alias("n"),
        F.pow(F.lit(0.5), F.datediff(F.lit(last), "day") / (7 * half_life_weeks)).alias("weight"),
    )
    per_weekday = history.groupBy("weekday").agg(
        (F.sum(F.col("n") * F.col("weight")) / F.sum("weight")).alias("forecast"), F.count(F.lit(1)).alias("n_history_days")
    )
    future = report.sparkSession.range(1).select(
        F.explode(
            F.sequence(F.lit(last + _dt.timedelta(days=1)), F.lit(last + _dt.timedelta(days=horizon_days)))
        ).alias(REPORT_DAY)
    )
    return future.withColumn("weekday", F.weekday(REPORT_DAY) + F.lit(1)).join(per_weekday, "weekday").select(
        REPORT_DAY, "weekday", "forecast", "n_history_days"
    )
