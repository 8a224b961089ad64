"""Past reports, chains, typos, samples, shortest ways, lookups and sketches against plain Python or SQL."""

from __future__ import annotations

import datetime as dt
import heapq
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ridelake.operators import approx, graph, history, places, planning, sampling
from ridelake.operators.layers import silver_rows
from ridelake.plans import planning_jobs as pj
from ridelake.schema import RAW_SCHEMA, SILVER_SCHEMA, TRIP_COLUMNS, YEAR_2016, DateWindow
from ridelake.sources.layers import read_layer, workspace, write_layer
from ridelake.sources.tables import trip_log
from tests.conftest import duckdb_rows, rows_as_bag
from tests.test_planning import YEAR, trips

CASES = {
    "report_as_of": (pj.report_as_of_job, pj.REPORT_AS_OF_SQL),
    "report_volume_check": (pj.report_volume_check_job, pj.REPORT_VOLUME_CHECK_SQL),
    "trips_of_place": (pj.trips_of_place_job, pj.TRIPS_OF_PLACE_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference_sql(spark, small_dir, odd_dir, name, which):
    data_dir = small_dir if which == "small" else odd_dir
    job, sql = CASES[name]
    df = job(spark, data_dir)
    cols, expected = duckdb_rows(sql, data_dir, ["trip_log", "trip_exports"])
    assert df.columns == cols
    assert rows_as_bag(df.collect()) == rows_as_bag(expected)


def test_a_correction_leaves_earlier_reports_alone(spark):
    sent = [  # made-up lines: trip, export day, start, distance
        (1, "2016-05-02", "05-01-2016 10:00", "30"),
        (2, "2016-05-02", "05-01-2016 11:00", "5"),
        (1, "2016-05-04", "05-03-2016 10:00", "7"),
        (2, "2016-05-06", "no time", "5"),
    ]
    lines = [(seq, dt.datetime.fromisoformat(day), start, None, None, None, None, far, None) for seq, day, start, far in sent]
    exports = spark.createDataFrame(lines, "trip_seq long, exported_at timestamp_ntz, " + ", ".join(f"{c} string" for c in TRIP_COLUMNS))
    found = {(str(r.as_of)[5:], str(r.DT_REFE)[5:], r.QT_CORR, r.VL_MAX_DIST, r.VL_MIN_DIST) for r in history.report_as_of(exports, YEAR).collect()}
    assert found == {
        ("05-02", "05-01", 2, 30, 5), ("05-04", "05-01", 1, 5, 5), ("05-04", "05-03", 1, 7, 7), ("05-06", "05-03", 1, 7, 7),
    }


def _matched(arrivals, departures, wait=30):
    """Most pairs of an arrival and a later departure, by augmenting paths."""
    taken = {}

    def place(i, seen):
        for j, at in enumerate(arrivals):
            if 0 <= departures[i] - at <= wait and j not in seen:
                seen.add(j)
                if j not in taken or place(taken[j], seen):
                    taken[j] = i
                    return True
        return False

    return sum(place(i, set()) for i in range(len(departures)))


def test_chains_are_the_largest_matching(spark):
    draw = random.Random(5)
    start = dt.datetime(2016, 3, 1, 22, 0)
    rows, arrivals, departures = [], {}, {}
    for _ in range(260):
        begin = start + dt.timedelta(minutes=draw.randrange(600))
        end = begin + dt.timedelta(minutes=draw.randrange(0, 50))
        a, b = draw.choices(["A", "B", "C", "", None], k=2)
        rows.append({"DATA_INICIO": begin.strftime("%m-%d-%Y %H:%M"), "DATA_FIM": end.strftime("%m-%d-%Y %H:%M"), "LOCAL_INICIO": a, "LOCAL_FIM": b})
        if end > begin:
            departures.setdefault(a, []).append((begin - start).seconds // 60 + 1440 * (begin - start).days)
            arrivals.setdefault(b, []).append((end - start).seconds // 60 + 1440 * (end - start).days)
    found = {tuple(r) for r in planning.trip_chains(trips(spark, rows), YEAR).collect()}
    assert found == {(p, len(arrivals[p]), len(departures[p]), _matched(arrivals[p], departures[p])) for p in "ABC"}


def test_example_chain():
    assert planning.most_chained([600, 605, 630, 636], [1, 1, 0, 0], [0, 1, 1, 1], 30) == 2


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_names_one_edit_apart(spark):
    draw = random.Random(6)
    names = sorted({"".join(draw.choices("abé ", k=draw.randrange(6))) for _ in range(250)} | {"", "日本", "日本語", "ab" * 60, "ab" * 60 + "c"})
    frame = spark.createDataFrame([(n,) for n in names * 2], "name string")
    found = [tuple(r) for r in places.one_edit_apart(frame).collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in names for b in names if a < b and _edits(a, b) == 1}


def test_the_rarer_spelling_comes_first(spark):
    spelled = ["Vila Rane"] * 3 + ["VILA RANNE"] * 2 + ["VILA RANE "] + ["Porto"] + ["Portu"]
    variants = places.name_variants(spark.createDataFrame([(n, None) for n in spelled], "LOCAL_INICIO string, LOCAL_FIM string"))
    assert {tuple(r) for r in places.place_typos(variants).collect()} == {("VILA RANNE", "Vila Rane", 2, 4), ("Portu", "Porto", 1, 1)}


def test_sample_does_not_depend_on_partitions(spark):
    rows = [("hub", i % 50, None) for i in range(3000)] + [("small", i, "x") for i in range(7)] + [(None, 1, "x")] * 30 + [("", 1, None)]
    frame = spark.createDataFrame(rows, "origin string, n long, note string")
    draws = [rows_as_bag(sampling.balanced_sample(frame.repartition(n), "origin", 20).collect()) for n in (1, 9)]
    assert draws[0] == draws[1]
    per_origin = Counter()
    for (origin, n, note, weight), times in draws[0].items():
        assert times <= Counter(rows)[origin, n, note]
        per_origin[origin, weight] += times
    assert per_origin == {("hub", 150.0): 20, ("small", 1.0): 7, (None, 1.5): 20, ("", 1.0): 1}


def test_every_row_has_the_same_chance(spark):
    frame = spark.range(400).select(F.lit("hub").alias("origin"), F.col("id"))
    drawn = Counter(r.id // 100 for seed in range(40) for r in sampling.balanced_sample(frame, "origin", 100, seed).collect())
    assert all(900 < drawn[quarter] < 1100 for quarter in range(4))


def test_shortest_ways_equal_dijkstra(spark):
    draw = random.Random(7)
    routes = {(draw.randrange(40), draw.randrange(40)): draw.randrange(1, 30) / 2 for _ in range(110)}
    frame = spark.createDataFrame([(str(a), str(b), w) for (a, b), w in routes.items()], "src string, dst string, length double")
    best, heap = {}, [(0.0, 0, 0)]
    while heap:
        far, n, at = heapq.heappop(heap)
        if at not in best:
            best[at] = (far, n)
            for (a, b), w in routes.items():
                if a == at:
                    heapq.heappush(heap, (far + w, n + 1, b))
    assert {(int(r.place), r.distance, r.n_routes) for r in graph.shortest_routes(frame, "0").collect()} == {(p, *v) for p, v in best.items()}
    assert [tuple(r) for r in graph.shortest_routes(frame, "nowhere").collect()] == [("nowhere", 0.0, 0)]


def test_a_route_is_as_long_as_its_median_trip(spark):
    rows = [(None, None, d, None, None, "A", "B") for d in (4, 4, 9, 11, 0, -5, None)] + [(None, None, 0, None, None, "B", "A"), (None, None, 3, None, None, "", "A")]
    assert [tuple(r) for r in graph.route_lengths(spark.createDataFrame(rows, SILVER_SCHEMA)).collect()] == [("A", "B", 6.5)]


def _rows_read(rows) -> int:
    rows.write.format("noop").mode("overwrite").save()
    rows.collect()
    plan = rows._jdf.queryExecution().executedPlan()
    return next(int(plan.collectLeaves().apply(i).metrics().apply("numOutputRows").value()) for i in range(plan.collectLeaves().size()))


def test_a_lookup_leaves_out_files_without_the_place(spark):
    path = f"{workspace(spark, 'test-lookup')}/silver"
    day = F.date_add(F.lit(dt.date(2016, 1, 1)), (F.col("id") % 20).cast("int"))
    # Places are all different, so neither a dictionary nor the least and largest value helps.
    silver = spark.range(20_000).select(
        day.alias("DATA_INICIO"), *(F.lit(None).cast(f.dataType).alias(f.name) for f in SILVER_SCHEMA.fields[1:5]),
        F.sha1(F.col("id").cast("string")).alias("LOCAL_INICIO"), F.sha1((-F.col("id")).cast("string")).alias("LOCAL_FIM"),
    )
    write_layer(silver, path, "DATA_INICIO", lookup=pj.PLACES)
    stored = read_layer(spark, path, "silver")
    wanted = stored.where("DATA_INICIO = '2016-01-08'").first()["LOCAL_FIM"]
    found = planning.trips_of_place(stored, wanted)
    assert found.count() == 1
    assert _rows_read(found) <= 2000
    assert planning.trips_of_place(stored, "unknown").count() == planning.trips_of_place(stored, "").count() == planning.trips_of_place(stored, None).count() == 0


def test_sketches_count_places_of_any_window(spark, small_dir):
    silver = silver_rows(trip_log(spark, small_dir), YEAR_2016).cache()
    windows = [DateWindow(dt.date(2016, 3, 1), dt.date(2016, 3, 1)), DateWindow(dt.date(2016, 2, 5), dt.date(2016, 8, 9)), YEAR_2016]
    empty = DateWindow(dt.date(2020, 1, 1), dt.date(2020, 2, 1))
    found = {(r.first_day, r.last_day): r.n_places for r in approx.places_in_windows(approx.daily_place_sketches(silver), [*windows, empty]).collect()}
    assert len(found) == 3
    for w in windows:
        exact = graph.places(silver.where(F.col("DATA_INICIO").between(w.start, w.end))).count()
        assert abs(found[w.start, w.end] - exact) <= 0.05 * exact
    months = silver.select(F.trunc("DATA_INICIO", "month")).distinct().count()
    per_month = pj.distinct_places_any_window_job(spark, small_dir).where("datediff(last_day, first_day) < 31")
    assert per_month.count() == months


def test_no_trips_give_no_rows(spark):
    none = spark.createDataFrame([], RAW_SCHEMA)
    assert planning.trip_chains(none, YEAR).count() == 0
    assert sampling.balanced_sample(none, "LOCAL_INICIO", 5).count() == 0
    assert approx.daily_place_sketches(silver_rows(none, YEAR)).count() == 0
