"""Jobs over the whole trip log keep their cost for each trip low, and give the same rows in any number of tasks."""

from __future__ import annotations

import datetime as _dt
from collections import Counter

from pyspark.sql import functions as F

from ridelake.operators.layers import clean
from ridelake.operators.learn import impute_distance, predict_meeting, trip_features
from ridelake.operators.places import trip_minute
from ridelake.operators.planning import trip_chains
from ridelake.operators.quality import duplicate_rows, file_profile
from ridelake.schema import SOURCE_FILE, TRIP_COLUMNS, DateWindow


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def trips(spark, rows):
    """Made-up trips from (start, purpose, file)."""
    schema = ", ".join(f"{c} string" for c in [*TRIP_COLUMNS, SOURCE_FILE])
    lines = [{"DATA_INICIO": start, "PROPOSITO": purpose, SOURCE_FILE: file} for start, purpose, file in rows]
    return spark.createDataFrame([tuple(line.get(c) for c in [*TRIP_COLUMNS, SOURCE_FILE]) for line in lines], schema)


def test_copies_are_counted_where_equal_rows_meet(spark):
    rows = [(f"01-{1 + i % 28:02}-2016 10:00", None if i % 3 else "Visita", f"f{i % 2}") for i in range(200)]
    raw = trips(spark, rows)
    found = duplicate_rows(raw)
    assert {(r.DATA_INICIO, r.PROPOSITO, r.src_file): r.n_copies for r in found.collect()} == {k: n for k, n in Counter(rows).items() if n > 1}
    files = spark.createDataFrame([("f0",), ("f1",)], "src_file string").withColumn("landed_at", F.lit("2016-02-01").cast("timestamp_ntz"))
    repeated = {r.src_file: (r.n_rows, r.n_repeated) for r in file_profile(raw, files).collect()}
    assert repeated == {f: (100, 100 - len({r for r in rows if r[2] == f})) for f in ("f0", "f1")}
    # No task counts rows before they are dealt out, which would hold a whole piece of a file in memory.
    assert "Aggregate" not in plan_of(duplicate_rows(raw)).split("Exchange", 1)[1]


def test_a_trip_time_is_searched_once(spark):
    texts = {
        "1-2-2016 3:04": 4,
        " 01-02-2016  03:04:59": 4,
        "01-02-2016 03:04\n": 4,
        "01-02-2016 03:045": None,
        "01-02-2016 03:60": None,
        "01-02-2016 24:04": None,
        "02-30-2016 03:04": None,
        "01-02-0000 03:04": None,
        "2016-01-02 03:04": None,
        "01-02-2016 03": None,
        "": None,
        None: None,
    }
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", trip_minute("t").alias("minute"))
    start = (_dt.date(2016, 1, 2) - _dt.date(1970, 1, 1)).days * 1440 + 180
    assert {r.t: r.minute for r in found.collect()} == {t: None if m is None else start + m for t, m in texts.items()}
    assert plan_of(found).count("regexp") == 1


def test_no_trip_is_moved_for_its_label(spark):
    purposes = ["Reunião", " REUNIAO", "Visita", None]
    raw = trips(spark, [(f"{month}-{1 + i % 28}-2016 {i % 24}:00", purposes[i % 4], "f") for month in (3, 12) for i in range(56)])
    size = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scored = predict_meeting(trip_features(raw, DateWindow(_dt.date(2016, 1, 1), _dt.date(2016, 12, 31))), _dt.date(2016, 12, 1))
        assert Counter(r.label for r in scored.collect()) == {1: 28, 0: 14}
        assert "hashpartitioning" not in plan_of(scored)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", size)


def searches_of_start(df) -> int:
    """How often the executed plan searches the text of a trip's start."""
    return plan_of(df).count("regexp_replace(DATA_INICIO") + plan_of(df).count("regexp_extract(DATA_INICIO")


def test_a_start_is_read_once_for_filter_and_result(spark):
    year = DateWindow(_dt.date(2016, 1, 1), _dt.date(2016, 12, 31))
    raw = trips(spark, [(t, "Visita", "f") for t in ("1-2-2016 3:00", "12-31-2016 23:10", "12-31-2015 23:10", "02-30-2016 03:00", None)])
    silver = clean(raw, year)
    assert sorted(r.DATA_INICIO for r in silver.collect()) == ["2016-01-02", "2016-12-31"]
    assert searches_of_start(silver) == 1
    assert searches_of_start(trip_features(raw, year).select("start_day", "DISTANCIA").where("DISTANCIA > 0")) == 1
    assert searches_of_start(trip_chains(raw, year)) == 1


def test_a_busy_route_has_its_exact_median(spark):
    # 60,000 made-up trips of one route; the lower of the two middle distances is 500.
    days = F.when(F.col("id") < 60_000, F.lit(_dt.date(2016, 3, 1))).otherwise(F.lit(_dt.date(2016, 12, 2)))
    known = spark.range(60_001).select(
        F.lit("d").alias("DATA_INICIO"),
        days.alias("start_day"),
        F.lit("a").alias("LOCAL_INICIO"),
        F.when(F.col("id") < 60_000, F.lit("b")).otherwise(F.lit("c")).alias("LOCAL_FIM"),
        (F.col("id") % 1000 + 1).alias("DISTANCIA"),
    )
    predicted = impute_distance(known, _dt.date(2016, 12, 1))
    assert [r.predicted for r in predicted.collect()] == [500.0]
    assert "percentile_approx" not in plan_of(predicted)
