"""Peaks over midnight, exact outlier bounds, settled segments and compacted layers, on made-up trips."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridelake.operators import planning
from ridelake.plans import analysis_jobs as aj
from ridelake.plans.incremental import BRONZE_WITH_SOURCE, compact_layer, files_of
from ridelake.schema import TRIP_COLUMNS
from ridelake.sources.layers import read_layer, workspace

RAW = ", ".join(f"{c} string" for c in TRIP_COLUMNS)
YEAR = ("01-01-2016", "12-31-2016")


def trips(spark, rows):
    """Made-up trips from dictionaries; columns that a row leaves out are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in (*TRIP_COLUMNS, "src_file")) for r in rows], f"{RAW}, src_file string")


def test_trips_over_midnight_count_on_both_days(spark):
    times = [
        ("05-01-2016 23:50", "05-02-2016 00:10"),
        ("05-02-2016 00:05", "05-02-2016 00:20"),
        ("05-02-2016 00:20", "05-02-2016 00:30"),
        ("12-31-2015 23:59", "01-01-2016 00:01"),
        ("06-01-2016 10:00", "06-01-2016 10:00"),
        ("06-02-2016 23:00", "06-03-2016 00:00"),
        (None, "06-01-2016 10:00"),
    ]
    found = planning.peak_trips(trips(spark, [{"DATA_INICIO": a, "DATA_FIM": b} for a, b in times]), YEAR).collect()
    assert {tuple(r) for r in found} == {
        (dt.date(2016, 1, 1), 1, dt.datetime(2016, 1, 1)),
        (dt.date(2016, 5, 1), 1, dt.datetime(2016, 5, 1, 23, 50)),
        (dt.date(2016, 5, 2), 2, dt.datetime(2016, 5, 2, 0, 5)),
        (dt.date(2016, 6, 2), 1, dt.datetime(2016, 6, 2, 23, 0)),
    }


def test_five_times_the_median_is_no_outlier(spark):
    def route(a, b, distances):
        return [{"DATA_INICIO": "03-01-2016 10:00", "LOCAL_INICIO": a, "LOCAL_FIM": b, "DISTANCIA": d, "src_file": "f"} for d in distances]

    rows = route("A", "B", ["10", "10", "10", "50", "51", "2", "1", "0", "-3", "x", None]) + route("A", "C", ["1", "1", "1", "90"])
    found = planning.distance_outliers(trips(spark, rows + route("", "B", ["1"] * 5 + ["90"])), YEAR).collect()
    assert Counter(r.distance for r in found) == Counter([51, 1, 0, -3])
    assert {r.route_median for r in found} == {10.0}


@pytest.mark.parametrize("profiles", [0, 1, 3, 40])
def test_no_place_is_nearer_to_another_segment(spark, profiles):
    rows = [
        {"DATA_INICIO": "03-01-2016 10:00", "LOCAL_FIM": f"P{p}", "CATEGORIA": "Negocio" if i < p % 11 else "Pessoal" if i < p % 17 else None, "PROPOSITO": "Reunião" if i % 5 < p % 3 else None}
        for p in range(profiles)
        for i in range(20)
    ]
    found = planning.usage_segments(aj.silver_rows(trips(spark, [*rows, {"DATA_INICIO": "03-01-2016 10:00", "LOCAL_FIM": ""}]), YEAR)).collect()
    assert len(found) == profiles
    points = {r.place: tuple(r[c] for c in planning.PROFILE) for r in found}
    members = {s: [r for r in found if r.segment == s] for s in {r.segment for r in found}}
    assert set(members) == set(range(1, min(4, len(set(points.values()))) + 1))
    centres = {s: [sum(r[c] * r.n_trips for r in rs) / sum(r.n_trips for r in rs) for c in planning.PROFILE] for s, rs in members.items()}
    for r in found:
        far = {s: sum((a - b) ** 2 for a, b in zip(points[r.place], c, strict=True)) ** 0.5 for s, c in centres.items()}
        assert far[r.segment] <= min(far.values()) + 1e-6


def test_compacting_keeps_every_row_in_few_files(spark):
    rows = spark.range(0, 230, 1, 7).select(
        F.lit(None).cast("string").alias("DATA_FIM"),
        (F.col("id") % 3).cast("string").alias("src_file"),
        F.when(F.col("id") < 205, dt.date(2016, 1, 1)).otherwise(dt.date(2016, 1, 2)).alias("DATA_INICIO"),
    )
    root = workspace(spark, "test-compact")
    rows.write.partitionBy("DATA_INICIO").parquet(f"{root}/bronze")
    for _ in range(2):
        found = compact_layer(spark, f"{root}/bronze", f"{root}/compact", BRONZE_WITH_SOURCE, rows_a_file=100)
        assert {tuple(r) for r in found.collect()} == {(dt.date(2016, 1, 1), 205, 3), (dt.date(2016, 1, 2), 25, 1)}
    before, after = (read_layer(spark, f"{root}/{name}", BRONZE_WITH_SOURCE).collect() for name in ("bronze", "compact"))
    assert Counter(before) == Counter(after)


def test_the_sums_of_a_layers_files_tell_doubled_and_changed_rows(spark):
    root = workspace(spark, "test-sums")
    sums = []
    for n, ids in enumerate(([1, 2, 3], [3, 1, 2], [1, 2, 3, 3], [1, 2, 4], [1, 1, 3])):
        rows = spark.createDataFrame([(i, dt.date(2016, 1, 1)) for i in ids], "id long, day date")
        rows.write.partitionBy("day").parquet(f"{root}/{n}")
        found = files_of(spark.read.parquet(f"{root}/{n}"), ["day", "id"], "test-files")
        sums.append(tuple(found.agg(F.sum("n"), F.sum("high"), F.sum("low")).first()))
    assert sums[0] == sums[1] and len(set(sums)) == 4
