"""Streams over landed trip files: the report after each file, and few files for each day."""

from __future__ import annotations

import datetime as _dt
from collections import Counter
from ridelake.schema import TRIP_COLUMNS, YEAR_2016
from ridelake.streaming.exports import EXPORT_LINE, start_deduplicated_report_stream
from ridelake.streaming.trips import start_bronze_stream, start_report_stream

# Trips, files and exports are made up for these tests.
RAW = ", ".join(f"{c} string" for c in (*TRIP_COLUMNS, "src_file"))


def _trip(day, distance, file="f"):
    return (f"{day} 08:00", f"{day} 09:00", "Negocio", "A", "B", distance, "Reunião", file)


def _files_by_day(folder):
    return Counter(p.parent.name for p in folder.rglob("part-*.parquet") if "=" in p.parent.name)


def test_each_landed_file_updates_its_days_in_landing_order(spark, tmp_path):
    files = spark.createDataFrame(
        [(2, "b", _dt.datetime(2016, 3, 4)), (1, "a", _dt.datetime(2016, 3, 5)), (3, "c", _dt.datetime(2016, 3, 6))],
        "file_id long, src_file string, landed_at timestamp_ntz",
    )
    paths = [str(tmp_path / x) for x in ("landing", "gold", "updates", "checkpoint")]
    deliveries = [
        [_trip("03-02-2016", "5", "a"), _trip("03-02-2016", "9", "b"), _trip("03-03-2016", None, "a")],
        [_trip("03-02-2016", "1", "c")],
    ]
    for rows in deliveries:
        spark.createDataFrame(rows, RAW).coalesce(1).write.mode("append").parquet(paths[0])
        start_report_stream(spark, paths[0], files, *paths[1:], YEAR_2016).awaitTermination()
    second, third = _dt.date(2016, 3, 2), _dt.date(2016, 3, 3)
    columns = ["DT_REFE", "QT_CORR", "VL_MAX_DIST", "VL_MIN_DIST", "VL_AVG_DIST"]
    updates = spark.read.parquet(paths[2]).select("src_file", *columns).collect()
    assert sorted(map(tuple, updates), key=str) == [
        ("a", second, 2, 9, 5, 7.0),
        ("a", third, 1, None, None, None),
        ("b", second, 1, 9, 9, 9.0),
        ("c", second, 3, 9, 1, 5.0),
    ]
    gold = spark.read.parquet(paths[1]).select(*columns).orderBy("DT_REFE").collect()
    assert list(map(tuple, gold)) == [(second, 3, 9, 1, 5.0), (third, 1, None, None, None)]


def test_a_run_of_the_bronze_stream_adds_one_file_to_a_day(spark, tmp_path):
    rows = [_trip(f"03-{1 + i % 3:02d}-2016", "5") for i in range(60)]
    spark.createDataFrame(rows, RAW).repartition(6).write.parquet(str(tmp_path / "landing"))
    start_bronze_stream(spark, *[str(tmp_path / x) for x in ("landing", "bronze", "checkpoint")], YEAR_2016).awaitTermination()
    assert set(_files_by_day(tmp_path / "bronze").values()) == {1}
    assert spark.read.parquet(str(tmp_path / "bronze")).count() == 60


def test_a_delivery_of_exports_adds_one_file_of_changes_to_a_day(spark, tmp_path):
    rows = [(i, _dt.datetime(2016, 4, 1), *_trip(f"03-{1 + i % 2:02d}-2016", str(i))[:-1]) for i in range(60)]
    spark.createDataFrame(rows, EXPORT_LINE).write.parquet(str(tmp_path / "exports"))
    paths = [str(tmp_path / x) for x in ("exports", "gold", "changes", "checkpoint")]
    start_deduplicated_report_stream(spark, *paths, YEAR_2016).awaitTermination()
    assert len(list((tmp_path / "changes").rglob("part-*.parquet"))) == 2
    assert {r["QT_CORR"] for r in spark.read.parquet(paths[1]).collect()} == {30}
