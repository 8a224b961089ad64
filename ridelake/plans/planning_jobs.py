"""Jobs that answer planners' questions and explain past figures, each ``(spark, data_dir) -> DataFrame``.

The run window is the calendar year 2016.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.operators import approx, graph, history, places, planning, sampling
from ridelake.operators.layers import clean, daily_report, silver_rows
from ridelake.plans.analysis_jobs import place_name_variants_job
from ridelake.plans.combined import combined_report, store_all_sources
from ridelake.plans.reference_sql import gold_sql, silver_cte, trip_day_sql, whole_distance_sql
from ridelake.schema import YEAR_2016, DateWindow
from ridelake.sources.layers import read_layer, workspace, write_layer
from ridelake.sources.tables import landing_lines, read_table, trip_log

HUB = "Terminal Veradel"
PLACES = ("LOCAL_INICIO", "LOCAL_FIM")


def report_as_of_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2016 report over numbered exports as it stood at the end of every export day."""
    return history.report_as_of(read_table(spark, data_dir, "trip_exports"), YEAR_2016)


REPORT_AS_OF_SQL = f"""WITH days AS (SELECT DISTINCT exported_at::DATE AS as_of FROM trip_exports),
lines AS (SELECT DISTINCT trip_seq, exported_at, {trip_day_sql('DATA_INICIO')} AS DT_REFE, CATEGORIA, PROPOSITO,
    {whole_distance_sql('DISTANCIA')} AS DISTANCIA FROM trip_exports),
latest AS (SELECT as_of, trip_seq, max_by(l, exported_at) AS l FROM days JOIN lines l ON l.exported_at::DATE <= as_of GROUP BY ALL)
SELECT as_of, l.DT_REFE AS DT_REFE, count(*) AS QT_CORR,
  count(*) FILTER (WHERE l.CATEGORIA = 'Negocio') AS QT_CORR_NEG, count(*) FILTER (WHERE l.CATEGORIA = 'Pessoal') AS QT_CORR_PESS,
  max(l.DISTANCIA) AS VL_MAX_DIST, min(l.DISTANCIA) AS VL_MIN_DIST, avg(l.DISTANCIA)::DOUBLE AS VL_AVG_DIST,
  count(*) FILTER (WHERE l.PROPOSITO = 'Reunião') AS QT_CORR_REUNI,
  count(*) FILTER (WHERE l.PROPOSITO IS DISTINCT FROM 'Reunião') AS QT_CORR_NAO_REUNI
FROM latest WHERE l.DT_REFE BETWEEN DATE '2016-01-01' AND DATE '2016-12-31' GROUP BY 1, 2"""


def trip_chains_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per place, the 2016 departures that a vehicle could serve that has just dropped someone there."""
    return planning.trip_chains(trip_log(spark, data_dir), YEAR_2016)


def place_typos_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of both exports whose names are one character apart."""
    return places.place_typos(place_name_variants_job(spark, data_dir))


def balanced_trip_sample_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """At most 100 trips of 2016 from each origin, with the number of trips that each stands for."""
    return sampling.balanced_sample(clean(trip_log(spark, data_dir), YEAR_2016), "LOCAL_INICIO", 100)


def shortest_known_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shortest way from the hub to every place that 2016's known routes lead to."""
    return graph.shortest_routes(graph.route_lengths(silver_rows(trip_log(spark, data_dir), YEAR_2016)), HUB)


def report_volume_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of 2016 with implausibly few or many trips for their weekday."""
    report = daily_report(silver_rows(trip_log(spark, data_dir), YEAR_2016), YEAR_2016, day_as_date=True)
    return planning.volume_check(report, YEAR_2016)


REPORT_VOLUME_CHECK_SQL = f"""WITH report AS ({gold_sql()}),
days AS (SELECT d::DATE AS DT_REFE, coalesce(QT_CORR, 0) AS QT_CORR
  FROM range(DATE '2016-01-01', DATE '2017-01-01', INTERVAL 1 DAY) t(d) LEFT JOIN report ON DT_REFE = d),
usual AS (SELECT a.DT_REFE, a.QT_CORR, median(b.QT_CORR)::DOUBLE AS expected FROM days a JOIN days b
  ON abs(a.DT_REFE - b.DT_REFE) IN (7, 14, 21, 28) GROUP BY ALL)
SELECT *, CASE WHEN QT_CORR < expected / 2 THEN 'few' WHEN QT_CORR > 2 * expected THEN 'many' ELSE 'plausible' END AS verdict FROM usual"""


def trips_of_place_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the 2016 silver layer for lookups, then look up the least used place with 20 trips or more."""
    path = f"{workspace(spark, 'trips_of_place')}/silver"
    write_layer(silver_rows(trip_log(spark, data_dir), YEAR_2016), path, "DATA_INICIO", lookup=PLACES)
    silver = read_layer(spark, path, "silver")
    per_place = silver.select(F.explode(F.array_distinct(F.array(*PLACES))).alias("place")).where("place != ''").groupBy("place").count()
    rarest = per_place.where("count >= 20").agg(F.min(F.struct("count", "place")).alias("found")).first()["found"]
    return planning.trips_of_place(silver, rarest["place"] if rarest else None)


TRIPS_OF_PLACE_SQL = f"""WITH {silver_cte()},
uses AS (SELECT LOCAL_INICIO AS place FROM silver UNION ALL SELECT LOCAL_FIM FROM silver WHERE LOCAL_FIM IS DISTINCT FROM LOCAL_INICIO),
rarest AS (SELECT place FROM uses WHERE place <> '' GROUP BY place HAVING count(*) >= 20 ORDER BY count(*), place LIMIT 1)
SELECT DATA_INICIO, DATA_FIM, DISTANCIA, PROPOSITO, CATEGORIA, LOCAL_INICIO, LOCAL_FIM
FROM silver JOIN rarest ON place = LOCAL_INICIO OR place = LOCAL_FIM"""


def distinct_places_any_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many places 2016's trips touch in each month and quarter and in the year, from stored daily sketches."""
    path = f"{workspace(spark, 'place-sketches')}/daily"
    approx.daily_place_sketches(silver_rows(trip_log(spark, data_dir), YEAR_2016)).write.parquet(path)
    windows = [
        DateWindow(_dt.date(2016, first, 1), _dt.date(2016 + (first + months > 12), (first + months - 1) % 12 + 1, 1) - _dt.timedelta(1))
        for months in (1, 3, 12)
        for first in range(1, 13, months)
    ]
    return approx.places_in_windows(spark.read.parquet(path), windows)


def all_sources_daily_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored 2016 report over the trip log, landed CSV files and numbered exports together."""
    log, lines, exports = trip_log(spark, data_dir), landing_lines(spark, data_dir), read_table(spark, data_dir, "trip_exports")
    return combined_report(spark, store_all_sources(log, lines, exports, workspace(spark, "all_sources"), YEAR_2016))
