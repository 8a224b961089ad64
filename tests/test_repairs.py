"""Long chains of links, ingest stopped halfway, session time zones, and place and duration rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from ridelake.operators.components import linked_components
from ridelake.operators.learn import forecast_daily_trips
from ridelake.operators.places import duration_stats, name_variants
from ridelake.plans.incremental import (
    BRONZE_WITH_SOURCE,
    affected_days,
    compact_layer,
    ingest_files_incrementally,
    refresh_report_days,
    with_unlisted,
)
from ridelake.schema import TRIP_COLUMNS
from ridelake.sources.layers import read_layer, workspace
from ridelake.streaming.trips import with_lateness

RAW = ", ".join(f"{c} string" for c in TRIP_COLUMNS)
YEAR = ("01-01-2016", "12-31-2016")


def trips(spark, rows):
    """Rows of start, end, origin, destination and file; the other columns are filled in."""
    values = [
        tuple({"DATA_INICIO": s, "DATA_FIM": e, "LOCAL_INICIO": a, "LOCAL_FIM": b}.get(c, "1") for c in TRIP_COLUMNS) + (f,)
        for s, e, a, b, f in rows
    ]
    return spark.createDataFrame(values, f"{RAW}, src_file string")


def test_a_chain_of_300_nodes_is_one_component(spark):
    links = [(i, i + 1) for i in range(300)] + [(900, 901), (901, 900), (5, 5), (None, 7)]
    found = {r.node: r.component for r in linked_components(spark.createDataFrame(links, "a int, b int"), "a", "b").collect()}
    assert found == {i: 0 for i in range(1, 301)} | {901: 900}


def test_ingest_stopped_halfway_loads_every_row_once(spark):
    files = [(i, f"f{i}", dt.datetime(2016, 1 + i, 5)) for i in range(4)]
    listed = spark.createDataFrame(files, "file_id long, src_file string, landed_at timestamp_ntz")
    rows = [(f"0{1 + i}-0{d}-2016 10:00", None, "A", "B", f"f{i}") for i in range(4) for d in (1, 2, 2)]
    raw = trips(spark, rows)
    root = workspace(spark, "test-ingest")
    bronze, record = f"{root}/bronze", f"{root}/record"
    assert ingest_files_incrementally(spark, raw, listed, bronze, record, max_batches=1) == 1
    # What a stop in the middle of the second batch leaves: one of its days, and no end mark.
    half = raw.where("src_file = 'f1' and DATA_INICIO like '02-01%'").selectExpr(
        *[c for c in TRIP_COLUMNS if c != "DATA_INICIO"], "src_file", "date'2016-02-01' as DATA_INICIO", "2L as batch"
    )
    half.write.mode("append").partitionBy("DATA_INICIO", "batch").parquet(bronze)
    assert ingest_files_incrementally(spark, raw, listed, bronze, record) == 3
    assert ingest_files_incrementally(spark, raw, listed, bronze, record) == 0
    stored = read_layer(spark, bronze, BRONZE_WITH_SOURCE).select("src_file", "DATA_INICIO").collect()
    assert Counter(map(tuple, stored)) == Counter((f, dt.date(2016, int(s[:2]), int(s[3:5]))) for s, *_, f in rows)


def test_a_file_listed_twice_counts_once(spark):
    listings = [(1, "a", dt.datetime(2016, 1, 20)), (2, "a", dt.datetime(2016, 1, 20)), (3, "a", dt.datetime(2016, 3, 1))]
    listed = spark.createDataFrame(listings, "file_id long, src_file string, landed_at timestamp_ntz")
    raw = trips(spark, [("01-02-2016 1:00", None, "A", "B", "a"), ("01-19-2016 1:00", None, "A", "B", "a")])
    root = workspace(spark, "test-listed-twice")
    ingest_files_incrementally(spark, raw, listed, f"{root}/bronze", f"{root}/record")
    assert read_layer(spark, f"{root}/bronze", BRONZE_WITH_SOURCE).count() == 2
    assert Counter(r.is_late for r in with_lateness(raw, listed, 14).collect()) == {True: 1, False: 1}


def test_refreshed_days_count_files_that_the_listing_lacks(spark):
    listings = [(1, "old", dt.datetime(2016, 6, 1)), (2, "new", dt.datetime(2016, 7, 2))]
    listed = spark.createDataFrame(listings, "file_id long, src_file string, landed_at timestamp_ntz")
    raw = trips(spark, [("05-01-2016 1:00", None, "A", "B", f) for f in ("old", "new", "unlisted")] + [("05-02-2016 1:00", None, "A", "B", "old")])
    root = workspace(spark, "test-unlisted")
    ingest_files_incrementally(spark, raw, with_unlisted(listed, raw), f"{root}/bronze", f"{root}/record")
    bronze = read_layer(spark, f"{root}/bronze", BRONZE_WITH_SOURCE)
    found = refresh_report_days(bronze, listed, f"{root}/gold", dt.datetime(2016, 7, 1), YEAR).collect()
    assert [(r.DT_REFE, r.QT_CORR) for r in found] == [(dt.date(2016, 5, 1), 3)]


def test_a_compacted_layer_takes_new_files(spark):
    files = [(i, f"f{i}", dt.datetime(2016, 1 + i, 5)) for i in range(3)]
    listed = spark.createDataFrame(files, "file_id long, src_file string, landed_at timestamp_ntz")
    raw = trips(spark, [(f"01-0{d}-2016 10:00", None, "A", "B", f"f{i}") for i in range(3) for d in (1, 2, 2)])
    root = workspace(spark, "test-compact-ingest")
    assert ingest_files_incrementally(spark, raw, listed, f"{root}/bronze", f"{root}/record", max_batches=2) == 2
    compacted = compact_layer(spark, f"{root}/bronze", f"{root}/compact", BRONZE_WITH_SOURCE)
    assert {(r.DATA_INICIO.day, r.n_rows, r.n_files) for r in compacted.collect()} == {(1, 2, 1), (2, 4, 1)}
    assert ingest_files_incrementally(spark, raw, listed, f"{root}/compact", f"{root}/record") == 1
    stored = read_layer(spark, f"{root}/compact", BRONZE_WITH_SOURCE).select("src_file", "DATA_INICIO").collect()
    assert Counter(map(tuple, stored)) == Counter((f"f{i}", dt.date(2016, 1, d)) for i in range(3) for d in (1, 2, 2))
    again = compact_layer(spark, f"{root}/compact", f"{root}/again", BRONZE_WITH_SOURCE)
    assert {(r.DATA_INICIO.day, r.n_rows, r.n_files) for r in again.collect()} == {(1, 3, 1), (2, 6, 1)}


@pytest.mark.parametrize("zone", ["UTC", "America/Sao_Paulo", "Asia/Tokyo"])
def test_cutoff_is_local_time(spark, zone):
    files = [(1, "old", dt.datetime(2016, 6, 30, 23, 30)), (2, "new", dt.datetime(2016, 7, 1, 0, 0))]
    listed = spark.createDataFrame(files, "file_id long, src_file string, landed_at timestamp_ntz")
    raw = trips(spark, [("05-01-2016 1:00", None, "A", "B", "old"), ("05-02-2016 1:00", None, "A", "B", "new")])
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        days = [r[0] for r in affected_days(raw, listed, dt.datetime(2016, 7, 1), YEAR).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert days == [dt.date(2016, 5, 2)]


def test_rows_of_unlisted_files_are_on_time(spark):
    listed = spark.createDataFrame([("a", dt.datetime(2016, 3, 1))], "src_file string, landed_at timestamp_ntz")
    raw = trips(spark, [("01-01-2016 1:00", None, "A", "B", "a"), ("01-01-2016 1:00", None, "A", "B", "b")])
    assert {r.src_file: r.is_late for r in with_lateness(raw, listed, 14).collect()} == {"a": True, "b": False}


def test_two_even_weeks_forecast_themselves(spark):
    report = [(dt.date(2016, 5, 2) + dt.timedelta(days=i), 100) for i in range(14)]
    found = forecast_daily_trips(spark.createDataFrame(report, "DT_REFE date, QT_CORR long")).collect()
    assert len(found) == 14 and all(r.forecast == pytest.approx(100) for r in found)


def test_usable_durations(spark):
    ends = ["3-9-2016 7:45:10", "03-09-2016 07", "03-09-2016 07:99", "03-09-2016 6:59", "03-10-2016 07:00", "03-10-2016 6:59", None]
    raw = trips(spark, [("03-09-2016 07:00", e, "A", "B", "f") for e in ends] + [("03-11-2016 7", ends[0], "A", "B", "f")])
    found = {r.DT_REFE.day: tuple(r)[1:] for r in duration_stats(raw, YEAR).collect()}
    assert found == {9: (7, 2, (45 + 1439) / 2, 1439), 11: (1, 0, None, None)}


def test_place_spellings(spark):
    pairs = [("Vila Rane", "VILA RANE "), ("Vila Rane, Rua 12", "Vila Rane"), ("Vila Rane", "Vila Rane"), (" ", None), (", só rua", "Vila  Rane")]
    found = name_variants(spark.createDataFrame(pairs, "LOCAL_INICIO string, LOCAL_FIM string")).collect()
    assert {r.variant: (r.canonical, r.n_rows) for r in found} == {
        "Vila Rane": ("Vila Rane", 3),
        "VILA RANE ": ("Vila Rane", 1),
        "Vila Rane, Rua 12": ("Vila Rane", 1),
        ", só rua": (", só rua", 1),
        "Vila  Rane": ("Vila  Rane", 1),
    }
