"""Column functions and layer transforms on small hand-built rows, odd rows included."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ridelake.functions.columns import (
    documented_distance,
    format_day,
    in_text_window,
    in_window,
    purpose_or_unknown,
    trip_day,
    trip_hour,
    whole_distance,
)
from ridelake.operators.layers import clean, daily_report, documented_report, ingest, select_trip_columns
from ridelake.schema import TRIP_COLUMNS, DateWindow, parse_bound

D = dt.date
RAW = "DATA_INICIO string, DATA_FIM string, CATEGORIA string, LOCAL_INICIO string, LOCAL_FIM string, DISTANCIA string, PROPOSITO string"
JANUARY = DateWindow(D(2016, 1, 1), D(2016, 1, 31))


def _one_col(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return [r[0] for r in df.select(fn(F.col("t"))).collect()]


def test_trip_day_edge_cases(spark):
    good = ["03-09-2024 07:45", "03-09-2024 07", "03-09-2024 7:45", "3-9-2024 07:45:10", " 03-09-2024 23:59", "03-09-2024 07:99"]
    assert _one_col(spark, good, trip_day) == [D(2024, 3, 9)] * len(good)
    assert _one_col(spark, ["02-29-2024 00:00"], trip_day) == [D(2024, 2, 29)]
    bad = ["02-30-2024 10:00", "13-01-2024 10:00", "03-09-2024 24:00", "03-09-2024", "2024-03-09 07:45", "03/09/2024 07:45", "junk", "", None]
    assert _one_col(spark, bad, trip_day) == [None] * len(bad)


def test_trip_hour(spark):
    assert _one_col(spark, ["03-09-2024 07:45", "3-9-2024 7", "03-09-2024 23:10", "junk", None], trip_hour) == [7, 7, 23, None, None]


def test_whole_distance_edge_cases(spark):
    values = ["12", "+3", " 8 ", "7.9", "-7.9", "7.", ".5", "7,9", "1e3", "12 km", "abc", "9223372036854775808", "", None]
    assert _one_col(spark, values, whole_distance) == [12, 3, 8, 7, -7, 7, 0, None, None, None, None, None, None, None]


def test_documented_distance(spark):
    values = ["2.2", " 0.7 ", "-1.25", ".5", "7.", "7,9", "1e3", "1000000000000000", None]
    got = _one_col(spark, values, documented_distance)
    assert got[:5] == [Decimal("2.200"), Decimal("0.700"), Decimal("-1.250"), Decimal("0.500"), Decimal("7.000")]
    assert got[5:] == [None, None, None, None]


def test_fill_purpose_keeps_blanks(spark):
    assert _one_col(spark, [None, "", " ", "Reunião"], purpose_or_unknown) == ["Desconhecido", "", " ", "Reunião"]


def test_windows(spark):
    df = spark.createDataFrame([(D(2015, 3, 2),), (D(2016, 3, 31),), (D(2017, 3, 31),), (D(2016, 4, 1),), (None,)], "d date")
    march = DateWindow(D(2016, 3, 1), D(2016, 3, 31))
    chrono = [r[0] for r in df.select(in_window("d", march)).collect()]
    text = [r[0] for r in df.select(in_text_window("d", march)).collect()]
    assert chrono == [False, True, False, False, False]
    assert text == [True, True, False, False, False]
    reversed_window = DateWindow(D(2016, 3, 31), D(2016, 3, 1))
    assert not any(r[0] for r in df.select(in_window("d", reversed_window)).collect())


def test_format_day_round_trip(spark):
    df = spark.createDataFrame([(D(2016, 3, 9),)], "d date")
    iso, us = df.select(format_day("d"), format_day("d", "MM-dd-yyyy")).first()
    assert (iso, us) == ("2016-03-09", "03-09-2016")
    assert _one_col(spark, [us + " 00"], trip_day) == [D(2016, 3, 9)]


def test_bounds():
    assert parse_bound("01-31-2016") == D(2016, 1, 31)
    for bad in ["2016-01-31", "02-30-2016", "", None, "01/31/2016"]:
        with pytest.raises(ValueError):
            parse_bound(bad)


def test_select_trip_columns_names_missing(spark):
    df = spark.createDataFrame([("a", "b")], "DATA_INICIO string, X string")
    with pytest.raises(ValueError, match="DATA_FIM"):
        select_trip_columns(df)


def _rows(spark, rows):
    return spark.createDataFrame(rows, RAW)


def _starting(spark, starts, **values):
    """One made-up trip per start text; columns not named in ``values`` are NULL."""
    return _rows(spark, [tuple({"DATA_INICIO": s, **values}.get(c) for c in TRIP_COLUMNS) for s in starts])


def test_bronze_holds_both_ends_of_the_window_and_nothing_beyond(spark):
    starts = ["12-31-2015 23:59", "01-01-2016 0:00", "1-31-2016 23", "02-01-2016 0:00", "01-01-2017 10:00", "31-01-2016 10:00", None]
    got = ingest(_starting(spark, starts), JANUARY)
    assert Counter(r["DATA_INICIO"] for r in got.collect()) == Counter([D(2016, 1, 1), D(2016, 1, 31)])


def test_bronze_leaves_all_other_columns_raw(spark):
    odd = {"DATA_FIM": "never", "CATEGORIA": " NEGÓCIO", "LOCAL_FIM": "", "DISTANCIA": "1,5 km", "PROPOSITO": "a;b"}
    row = ingest(_starting(spark, ["01-10-2016 8:30"], **odd), JANUARY).first().asDict()
    assert row == {"DATA_INICIO": D(2016, 1, 10), "LOCAL_INICIO": None, **odd}


@pytest.mark.parametrize(
    "column,raw,cleaned",
    [
        ("DATA_FIM", "01-02-2016 0:15", "2016-01-02"),
        ("DATA_FIM", "02-30-2016 10:00", None),
        ("DISTANCIA", "-3.99", -3),
        ("DISTANCIA", "12 km", None),
        ("PROPOSITO", None, "Desconhecido"),
        ("PROPOSITO", "", ""),
        ("CATEGORIA", "pessoal ", "pessoal "),
    ],
)
def test_silver_cleans_text_and_bronze_alike(spark, column, raw, cleaned):
    trips = _starting(spark, ["01-01-2016 23:50", "02-01-2016 0:10"], **{column: raw})
    for given in (trips, ingest(trips, JANUARY)):
        (row,) = clean(given, JANUARY).collect()
        assert (row["DATA_INICIO"], row[column]) == ("2016-01-01", cleaned)


def test_gold_counts_every_category_but_only_known_distances(spark):
    day = []
    for i, category in enumerate(["Negocio", "Negocio", "Negocio", "Pessoal", "Lazer", None]):
        day.append(_starting(spark, [f"01-20-2016 {i}:00"], CATEGORIA=category, DISTANCIA=[None, "x", "6", "8", "0", "10"][i], PROPOSITO="Reunião" if i == 4 else None))
    trips = day[0]
    for more in day[1:]:
        trips = trips.unionByName(more)
    (row,) = daily_report(clean(trips, JANUARY), JANUARY).collect()
    assert tuple(row) == ("2016-01-20", 6, 3, 1, 10, 0, 6.0, 1, 5)


def test_gold_null_only_day_and_duplicates(spark):
    silver = spark.createDataFrame(
        [("2016-01-02", None, None, "Desconhecido", "Pessoal", "A", "B")] * 2,
        "DATA_INICIO string, DATA_FIM string, DISTANCIA long, PROPOSITO string, CATEGORIA string, LOCAL_INICIO string, LOCAL_FIM string",
    )
    row = daily_report(silver, JANUARY).first()
    assert tuple(row) == ("2016-01-02", 2, 0, 2, None, None, None, 0, 2)


def test_documented_report_example_day(spark):
    # Made-up day of 20 trips laid out to give the documentation's example row.
    cats = ["Negócio"] * 12 + ["Pessoal"] * 8
    purposes = ["Reunião"] * 6 + ["Entregas"] * 10 + [None] * 4
    dists = ["2.2", "0.7"] + ["1.1"] * 11 + ["1.0"] * 7
    rows = [("01-01-2022 08:00", None, c, "A", "B", d, p) for c, p, d in zip(cats, purposes, dists)]
    window = DateWindow(D(2022, 1, 1), D(2022, 1, 1))
    row = documented_report(_rows(spark, rows), window).first()
    assert row["DT_REF"] == "2022-01-01"
    assert (row["QT_CORR"], row["QT_CORR_NEG"], row["QT_CORR_PESS"]) == (20, 12, 8)
    assert (row["VL_MAX_DIST"], row["VL_MIN_DIST"]) == (Decimal("2.200"), Decimal("0.700"))
    assert row["VL_AVG_DIST"] == pytest.approx(1.1)
    assert (row["QT_CORR_REUNI"], row["QT_CORR_NAO_REUNI"]) == (6, 10)
    gold = daily_report(clean(_rows(spark, rows), window), window).first()
    assert (gold["QT_CORR_NEG"], gold["VL_MAX_DIST"], gold["VL_MIN_DIST"], gold["VL_AVG_DIST"], gold["QT_CORR_NAO_REUNI"]) == (0, 2, 0, 1.0, 14)


def test_empty_window_report_has_schema(spark):
    rows = [("01-15-2016 10:00", None, "Negocio", "A", "B", "1", None)]
    report = daily_report(clean(_rows(spark, rows), JANUARY), DateWindow(D(2016, 2, 1), D(2016, 1, 1)))
    assert report.count() == 0
    assert report.columns[0] == "DT_REFE" and len(report.columns) == 9
