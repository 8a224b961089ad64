"""Landed files read in pieces, with byte-order marks and unclosed quotes; all lines are made up."""

from __future__ import annotations

import os

from ridelake.sources.landing import check_landed_schema, landed_lines, read_trips_csv
from ridelake.schema import TRIP_COLUMNS

HEADER = ";".join(TRIP_COLUMNS)


def test_a_large_file_is_read_in_pieces_and_numbered_through(spark, tmp_path):
    files = {
        "big": "﻿" + "\n".join([HEADER, *(f"é{i};b" for i in range(2, 3001))]),
        "small": f"{HEADER}\r\n\r\n" + 'x;"a;""b""";"open;end\r\n',
    }
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        lines = landed_lines(spark, str(tmp_path))
        assert spark.read.text(str(tmp_path)).rdd.getNumPartitions() > 4
        found = {name: {} for name in files}
        for r in lines.collect():
            found[os.path.basename(r.src_file)[:-4]][r.line_no] = r.line
        shape = {os.path.basename(r.src_file)[:-4]: r for r in check_landed_schema(lines).collect()}
        trips = {(os.path.basename(r.src_file), r.line_no): r for r in read_trips_csv(spark, str(tmp_path)).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    for name, text in files.items():
        assert found[name] == dict(enumerate(text.removesuffix("\n").split("\n"), 1))
    assert (shape["big"].has_bom, shape["big"].n_data_lines, shape["small"].has_bom, shape["small"].crlf) == (True, 2999, False, True)
    row = trips["small.csv", 3]
    assert [row[c] for c in TRIP_COLUMNS[:4]] == ["x", 'a;"b"', "open;end", None]
    assert trips["big.csv", 3000][TRIP_COLUMNS[0]] == "é3000"
