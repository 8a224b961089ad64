"""One report over the trip log, landed CSV files and numbered exports."""

from __future__ import annotations

import csv
import os
from collections import defaultdict

import duckdb
import pytest

from ridelake.plans import combined
from ridelake.plans.analysis_jobs import LATEST_LINES_SQL
from ridelake.plans.planning_jobs import all_sources_daily_report_job
from ridelake.plans.reference_sql import MEASURES_SQL, silver_cte
from ridelake.schema import RAW_SCHEMA, TRIP_COLUMNS
from ridelake.sources.layers import workspace
from tests.conftest import rows_as_bag
from tests.test_planning import YEAR, trips

EXPORTS = "trip_seq long, exported_at timestamp_ntz, " + ", ".join(f"{c} string" for c in TRIP_COLUMNS)
LINES = "src_file string, line_no long, line string"


def _landed_trips(con):
    """Trips of the landed files that name every column, read by Python's csv module."""
    files = defaultdict(list)
    for name, _, line in con.execute("SELECT src_file, line_no, line FROM landing_lines ORDER BY ALL").fetchall():
        files[name].append(line.removesuffix("\r"))

    def fields(line):
        return next(csv.reader([line], delimiter=";"))

    for header, *lines in files.values():
        names = [n.upper() for n in fields(header.lstrip("﻿"))]
        if set(TRIP_COLUMNS) <= set(names):
            for line in filter(None, lines):
                row = dict(zip(names, fields(line), strict=False))
                yield [row.get(c) or None for c in TRIP_COLUMNS]


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_the_report_counts_every_source(spark, data_root, which):
    con = duckdb.connect()
    for name in ("trip_log", "trip_exports", "landing_lines"):
        con.execute(f"CREATE VIEW {name} AS FROM read_parquet('{os.path.join(data_root, which, name)}.parquet')")
    con.execute(f"CREATE TABLE landed ({', '.join(f'{c} VARCHAR' for c in TRIP_COLUMNS)})")
    con.executemany(f"INSERT INTO landed VALUES ({', '.join('?' * len(TRIP_COLUMNS))})", list(_landed_trips(con)))
    columns = ", ".join(TRIP_COLUMNS)
    every = f"""(SELECT {columns}, 'log' AS src_file FROM trip_log UNION ALL SELECT {columns}, 'csv' FROM landed
      UNION ALL SELECT {columns}, 'exports' FROM {LATEST_LINES_SQL})"""
    shares = ", ".join(f"count(*) FILTER (WHERE src_file = '{name}') AS {c}" for name, c in combined.SHARES.items())
    expected = con.execute(f"WITH {silver_cte(source=every)} SELECT DATA_INICIO AS DT_REFE, {MEASURES_SQL}, {shares} FROM silver GROUP BY 1")
    found = all_sources_daily_report_job(spark, os.path.join(data_root, which))
    assert found.columns == [d[0] for d in expected.description]
    assert rows_as_bag(found.collect()) == rows_as_bag(expected.fetchall())


def test_rejected_files_are_listed_and_empty_sources_add_nothing(spark):
    log = trips(spark, [{"DATA_INICIO": "05-01-2016 10:00", "DISTANCIA": "4"}])
    lines = [  # made-up files, the second without purposes
        ("a.csv", 1, ";".join(TRIP_COLUMNS)), ("a.csv", 2, "05-01-2016 11:00;;Negocio;A;B;8.5;x"),
        ("b.csv", 1, ";".join(TRIP_COLUMNS[:-1])), ("b.csv", 2, "05-01-2016 11:00;;Negocio;A;B;99"),
    ]
    root = workspace(spark, "test-sources")
    paths = combined.store_all_sources(log, spark.createDataFrame(lines, LINES), spark.createDataFrame([], EXPORTS), root, YEAR)
    (day,) = combined.combined_report(spark, paths).collect()
    assert (day.QT_CORR, day.VL_AVG_DIST, day.n_log, day.n_csv, day.n_exports) == (2, 6.0, 1, 1, 0)
    assert [tuple(r) for r in spark.read.parquet(f"{root}/rejected_files").collect()] == [("b.csv", ["PROPOSITO"])]
    nothing = combined.store_all_sources(
        spark.createDataFrame([], RAW_SCHEMA), spark.createDataFrame([], LINES), spark.createDataFrame([], EXPORTS),
        workspace(spark, "test-no-source"), YEAR,
    )
    assert combined.combined_report(spark, nothing).count() == 0
