"""Stored layers: whole overwrite, window replace, empty layers and reruns, on hand-built rows."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from ridelake.operators.layers import ingest
from ridelake.schema import  DateWindow
from ridelake.sources.layers import read_layer, replace_days, workspace, write_layer

D = dt.date
RAW = "DATA_INICIO string, DATA_FIM string, CATEGORIA string, LOCAL_INICIO string, LOCAL_FIM string, DISTANCIA string, PROPOSITO string"


def _bronze(spark, days):
    rows = [(f"01-{d:02d}-2016 10:00", None, "Negocio", "A", "B", "1", None) for d in days]
    return ingest(spark.createDataFrame(rows, RAW), DateWindow(D(2016, 1, 1), D(2016, 12, 31)))


def _days(spark, path):
    return sorted(r[0].day for r in read_layer(spark, path, "bronze").select("DATA_INICIO").collect())


def test_replace_keeps_outside_days_and_drops_emptied_ones(spark):
    path = workspace(spark, "test_replace") + "/bronze"
    assert write_layer(_bronze(spark, [1, 2, 3, 4]), path, "DATA_INICIO") == 4
    window = DateWindow(D(2016, 1, 2), D(2016, 1, 3))
    new = _bronze(spark, [2, 2, 9])
    assert replace_days(new, path, "DATA_INICIO", window, "bronze") == 2
    assert _days(spark, path) == [1, 2, 2, 4]
    replace_days(new, path, "DATA_INICIO", window, "bronze")
    assert _days(spark, path) == [1, 2, 2, 4]


def test_overwrite_replaces_whole_table(spark):
    path = workspace(spark, "test_overwrite") + "/bronze"
    write_layer(_bronze(spark, [1, 2, 3, 4]), path, "DATA_INICIO")
    write_layer(_bronze(spark, [2]), path, "DATA_INICIO")
    assert _days(spark, path) == [2]


def test_missing_and_empty_layers_read_as_empty(spark):
    root = workspace(spark, "test_empty")
    assert read_layer(spark, root + "/never", "gold").count() == 0
    write_layer(_bronze(spark, []), root + "/bronze", "DATA_INICIO")
    empty = read_layer(spark, root + "/bronze", "bronze")
    assert empty.count() == 0 and empty.columns[0] == "DATA_INICIO"
