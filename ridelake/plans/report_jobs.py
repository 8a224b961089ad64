"""Jobs of the layered pipeline and its daily report, each ``(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the input tables as ``<name>.parquet``. Jobs that store
layers write them in a fresh folder under the cluster's shared checkpoint folder
(``spark.checkpoint.dir``) and return the stored table as read back. The run window of the
report jobs is the calendar year 2016 unless a job says otherwise.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.columns import (
    format_day,
    in_text_window,
    in_window,
    indicator,
    purpose_or_unknown,
    trip_day,
    whole_distance,
)
from ridelake.operators import measures
from ridelake.operators.layers import (
    clean,
    daily_report,
    documented_report,
    drop_undated,
    ingest,
    select_trip_columns,
    silver_rows,
    with_start_day,
)
from ridelake.operators.quality import report_checks
from ridelake.plans.analysis_jobs import exported_before
from ridelake.plans.incremental import (
    BRONZE_WITH_SOURCE,
    compact_layer,
    ingest_files_incrementally,
    local_time,
    refresh_report_days,
    with_unlisted,
)
from ridelake.plans.pipeline import LayerPaths, replay_requests, run_layer, run_pipeline, stored_report
from ridelake.plans.reference_sql import (
    MEASURES_SQL,
    gold_sql,
    silver_cte,
    trip_day_sql,
    whole_distance_sql,
)
from ridelake.schema import (
    BRONZE_ORDER,
    MEETING,
    REPORT_DAY,
    SILVER_ORDER,
    YEAR_2016,
    DateWindow,
)
from ridelake.sources.layers import checkpoint_dir_ready, read_layer, replace_days, workspace, write_layer
from ridelake.sources.tables import landing_files, run_requests, trip_log

MARCH_2016 = DateWindow(_dt.date(2016, 3, 1), _dt.date(2016, 3, 31))
YEAR_END_2015 = DateWindow(_dt.date(2015, 12, 20), _dt.date(2016, 1, 10))

# ---------------------------------------------------------------------------------------
# Scalar functions over every trip line


def parse_trip_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start and end texts of every trip line with the calendar days they parse to."""
    return trip_log(spark, data_dir).select(
        "DATA_INICIO",
        "DATA_FIM",
        trip_day("DATA_INICIO").alias("start_day"),
        trip_day("DATA_FIM").alias("end_day"),
    )


PARSE_TRIP_DAY_SQL = f"""SELECT DATA_INICIO, DATA_FIM, {trip_day_sql('DATA_INICIO')} AS start_day,
  {trip_day_sql('DATA_FIM')} AS end_day FROM trip_log"""


def format_trip_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start days rendered as ISO ``yyyy-MM-dd`` and as month-first ``MM-dd-yyyy`` text."""
    day = trip_day("DATA_INICIO")
    return trip_log(spark, data_dir).select(
        "DATA_INICIO",
        day.alias("start_day"),
        format_day(day).alias("iso_day"),
        format_day(day, "MM-dd-yyyy").alias("us_day"),
    )


FORMAT_TRIP_DAY_SQL = f"""SELECT DATA_INICIO, d AS start_day, strftime(d, '%Y-%m-%d') AS iso_day,
  strftime(d, '%m-%d-%Y') AS us_day
FROM (SELECT DATA_INICIO, {trip_day_sql('DATA_INICIO')} AS d FROM trip_log)"""


def whole_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw distance text of every trip line with its whole-number value."""
    return trip_log(spark, data_dir).select("DISTANCIA", whole_distance("DISTANCIA").alias("distance"))


WHOLE_DISTANCE_SQL = f"SELECT DISTANCIA, {whole_distance_sql('DISTANCIA')} AS distance FROM trip_log"


def fill_purpose_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw purpose of every trip line with the unknown default applied."""
    return trip_log(spark, data_dir).select("PROPOSITO", purpose_or_unknown("PROPOSITO").alias("purpose"))


FILL_PURPOSE_SQL = "SELECT PROPOSITO, coalesce(PROPOSITO, 'Desconhecido') AS purpose FROM trip_log"


def trip_flags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's four label tests as 0/1 indicators per trip line."""
    meeting = indicator(purpose_or_unknown("PROPOSITO") == F.lit(MEETING))
    return trip_log(spark, data_dir).select(
        "CATEGORIA",
        "PROPOSITO",
        indicator(F.col("CATEGORIA") == F.lit("Negocio")).alias("is_business"),
        indicator(F.col("CATEGORIA") == F.lit("Pessoal")).alias("is_personal"),
        meeting.alias("is_meeting"),
        (F.lit(1) - meeting).alias("is_non_meeting"),
    )


TRIP_FLAGS_SQL = """SELECT CATEGORIA, PROPOSITO,
  CASE WHEN CATEGORIA = 'Negocio' THEN 1 ELSE 0 END AS is_business,
  CASE WHEN CATEGORIA = 'Pessoal' THEN 1 ELSE 0 END AS is_personal,
  CASE WHEN coalesce(PROPOSITO, 'Desconhecido') = 'Reunião' THEN 1 ELSE 0 END AS is_meeting,
  CASE WHEN coalesce(PROPOSITO, 'Desconhecido') = 'Reunião' THEN 0 ELSE 1 END AS is_non_meeting
FROM trip_log"""

# ---------------------------------------------------------------------------------------
# Projections and filters


def select_trip_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven trip columns by name in bronze order; the source file column is dropped."""
    return select_trip_columns(trip_log(spark, data_dir), BRONZE_ORDER)


SELECT_TRIP_COLUMNS_SQL = (
    "SELECT DATA_INICIO, DATA_FIM, CATEGORIA, LOCAL_INICIO, LOCAL_FIM, DISTANCIA, PROPOSITO FROM trip_log"
)


def drop_undated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip lines whose start parses to a day, with that day; no window."""
    trips = with_start_day(select_trip_columns(trip_log(spark, data_dir)))
    return drop_undated(trips)


def _dated_sql(where: str = "TRUE") -> str:
    return f"""SELECT * FROM (
  SELECT DATA_INICIO, DATA_FIM, CATEGORIA, LOCAL_INICIO, LOCAL_FIM, DISTANCIA, PROPOSITO,
         {trip_day_sql('DATA_INICIO')} AS start_day
  FROM trip_log) WHERE start_day IS NOT NULL AND {where}"""


DROP_UNDATED_SQL = _dated_sql()


def date_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip lines whose start day lies in 2015-12-20..2016-01-10, compared as calendar days."""
    trips = with_start_day(select_trip_columns(trip_log(spark, data_dir)))
    return trips.where(in_window("start_day", YEAR_END_2015))


DATE_WINDOW_SQL = _dated_sql("start_day BETWEEN DATE '2015-12-20' AND DATE '2016-01-10'")


def month_first_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip lines admitted by month-first text comparison with bounds 03-01-2016..03-31-2016."""
    trips = with_start_day(select_trip_columns(trip_log(spark, data_dir)))
    return trips.where(in_text_window("start_day", MARCH_2016))


MONTH_FIRST_WINDOW_SQL = _dated_sql("strftime(start_day, '%m-%d-%Y') BETWEEN '03-01-2016' AND '03-31-2016'")

# ---------------------------------------------------------------------------------------
# Layer transforms in memory


def bronze_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze transform in memory for March 2016."""
    return ingest(trip_log(spark, data_dir), MARCH_2016)


def _bronze_sql(start: str, end: str) -> str:
    return f"""SELECT start_day AS DATA_INICIO, DATA_FIM, CATEGORIA, LOCAL_INICIO, LOCAL_FIM, DISTANCIA, PROPOSITO
FROM ({_dated_sql(f"start_day BETWEEN DATE '{start}' AND DATE '{end}'")})"""


BRONZE_TRIPS_SQL = _bronze_sql("2016-03-01", "2016-03-31")


def silver_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver transform in memory on raw trips for March 2016."""
    return clean(trip_log(spark, data_dir), MARCH_2016)


def _silver_text_sql(start: str, end: str) -> str:
    return f"""WITH {silver_cte(start, end)}
SELECT strftime(DATA_INICIO, '%Y-%m-%d') AS DATA_INICIO, DATA_FIM, DISTANCIA, PROPOSITO, CATEGORIA,
  LOCAL_INICIO, LOCAL_FIM FROM silver"""


SILVER_TRIPS_SQL = _silver_text_sql("2016-03-01", "2016-03-31")


def gold_daily_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold transform in memory: the 2016 daily report, day as ISO text."""
    report = daily_report(silver_rows(trip_log(spark, data_dir), YEAR_2016), YEAR_2016)
    return report.withColumn("DT_REFE", format_day("DT_REFE"))


GOLD_DAILY_REPORT_SQL = f"""WITH {silver_cte()}
SELECT strftime(DATA_INICIO, '%Y-%m-%d') AS DT_REFE, {MEASURES_SQL}
FROM silver GROUP BY DATA_INICIO"""

# ---------------------------------------------------------------------------------------
# One report measure per day


def _daily_measure(spark: SparkSession, data_dir: str, measure) -> DataFrame:
    silver = silver_rows(trip_log(spark, data_dir), YEAR_2016)
    return silver.groupBy(F.col("DATA_INICIO").alias("DT_REFE")).agg(measure)


def daily_trip_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """QT_CORR per 2016 start day."""
    return _daily_measure(spark, data_dir, measures.trip_count())


def daily_business_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """QT_CORR_NEG per 2016 start day."""
    return _daily_measure(spark, data_dir, measures.business_count())


def daily_personal_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """QT_CORR_PESS per 2016 start day."""
    return _daily_measure(spark, data_dir, measures.personal_count())


def daily_max_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """VL_MAX_DIST per 2016 start day."""
    return _daily_measure(spark, data_dir, measures.max_distance())


def daily_min_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """VL_MIN_DIST per 2016 start day."""
    return _daily_measure(spark, data_dir, measures.min_distance())


def daily_avg_distance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """VL_AVG_DIST per 2016 start day."""
    return _daily_measure(spark, data_dir, measures.avg_distance())


def daily_meeting_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """QT_CORR_REUNI per 2016 start day."""
    return _daily_measure(spark, data_dir, measures.meeting_count())


def daily_non_meeting_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """QT_CORR_NAO_REUNI per 2016 start day."""
    return _daily_measure(spark, data_dir, measures.non_meeting_count())


def _measure_sql(name: str) -> str:
    return f"SELECT DT_REFE, {name} FROM ({gold_sql()})"


DAILY_TRIP_COUNT_SQL = _measure_sql("QT_CORR")
DAILY_BUSINESS_COUNT_SQL = _measure_sql("QT_CORR_NEG")
DAILY_PERSONAL_COUNT_SQL = _measure_sql("QT_CORR_PESS")
DAILY_MAX_DISTANCE_SQL = _measure_sql("VL_MAX_DIST")
DAILY_MIN_DISTANCE_SQL = _measure_sql("VL_MIN_DIST")
DAILY_AVG_DISTANCE_SQL = _measure_sql("VL_AVG_DIST")
DAILY_MEETING_COUNT_SQL = _measure_sql("QT_CORR_REUNI")
DAILY_NON_MEETING_COUNT_SQL = _measure_sql("QT_CORR_NAO_REUNI")


def documented_daily_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2016 report as the documentation specifies it."""
    return documented_report(trip_log(spark, data_dir), YEAR_2016)


DOCUMENTED_DISTANCE_SQL = (
    r"TRY_CAST(regexp_extract(DISTANCIA, '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$', 1) AS DECIMAL(18,3))"
)

DOCUMENTED_DAILY_REPORT_SQL = f"""SELECT strftime(d, '%Y-%m-%d') AS DT_REF, count(*) AS QT_CORR,
  count(*) FILTER (WHERE CATEGORIA IN ('Negocio', 'Negócio')) AS QT_CORR_NEG,
  count(*) FILTER (WHERE CATEGORIA = 'Pessoal') AS QT_CORR_PESS,
  max(dist) AS VL_MAX_DIST, min(dist) AS VL_MIN_DIST,
  sum(dist)::DOUBLE / count(dist) AS VL_AVG_DIST,
  count(*) FILTER (WHERE PROPOSITO = 'Reunião') AS QT_CORR_REUNI,
  count(*) FILTER (WHERE PROPOSITO IS NOT NULL AND PROPOSITO <> 'Reunião') AS QT_CORR_NAO_REUNI
FROM (SELECT *, {trip_day_sql('DATA_INICIO')} AS d, {DOCUMENTED_DISTANCE_SQL} AS dist FROM trip_log)
WHERE d BETWEEN DATE '2016-01-01' AND DATE '2016-12-31'
GROUP BY d"""

# ---------------------------------------------------------------------------------------
# Stored layers


def _paths(spark: SparkSession, name: str) -> LayerPaths:
    return LayerPaths.under(workspace(spark, name))


def raw_to_bronze_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the 2016 bronze layer and return it as read back."""
    paths = _paths(spark, "raw_to_bronze")
    run_pipeline(spark, trip_log(spark, data_dir), paths, YEAR_2016, layers=["bronze"])
    return read_layer(spark, paths.bronze, "bronze")


RAW_TO_BRONZE_SQL = _bronze_sql("2016-01-01", "2016-12-31")


def bronze_to_silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store bronze and silver for 2016 and return silver as read back, day as ISO text."""
    paths = _paths(spark, "bronze_to_silver")
    run_pipeline(spark, trip_log(spark, data_dir), paths, YEAR_2016, layers=["bronze", "silver"])
    stored = read_layer(spark, paths.silver, "silver")
    return stored.withColumn("DATA_INICIO", format_day("DATA_INICIO")).select(*SILVER_ORDER)


BRONZE_TO_SILVER_SQL = _silver_text_sql("2016-01-01", "2016-12-31")


def silver_to_gold_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all three layers for 2016 and return the gold report as read back."""
    paths = _paths(spark, "silver_to_gold")
    run_pipeline(spark, trip_log(spark, data_dir), paths, YEAR_2016)
    return stored_report(spark, paths)


SILVER_TO_GOLD_SQL = gold_sql()


def run_all_layers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pipeline's entry point: all layers for 2016, returning the stored report."""
    paths = _paths(spark, "run_all_layers")
    run_pipeline(spark, trip_log(spark, data_dir), paths, ("01-01-2016", "12-31-2016"))
    return stored_report(spark, paths)


RUN_ALL_LAYERS_SQL = gold_sql()


def layer_row_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows written by each layer in a full 2016 run, counted during the writes."""
    paths = _paths(spark, "layer_row_counts")
    result = run_pipeline(spark, trip_log(spark, data_dir), paths, YEAR_2016)
    return spark.createDataFrame(list(result.written.items()), "layer string, n_rows bigint")


LAYER_ROW_COUNTS_SQL = f"""WITH {silver_cte()}
SELECT 'bronze' AS layer, count(*) AS n_rows FROM silver
UNION ALL SELECT 'silver', count(*) FROM silver
UNION ALL SELECT 'gold', count(DISTINCT DATA_INICIO) FROM silver"""


def parquet_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the 2016 bronze layer, then read it back with its declared schema."""
    paths = _paths(spark, "parquet_scan")
    run_pipeline(spark, trip_log(spark, data_dir), paths, YEAR_2016, layers=["bronze"])
    return read_layer(spark, paths.bronze, "bronze")


PARQUET_SCAN_SQL = RAW_TO_BRONZE_SQL

_STORED_SILVER_ORDER = ("DATA_FIM", "DISTANCIA", "PROPOSITO", "CATEGORIA", "LOCAL_INICIO", "LOCAL_FIM", "DATA_INICIO")


def partitioned_overwrite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store 2016 silver, then overwrite the table with March 2016 silver; read it back."""
    paths = _paths(spark, "partitioned_overwrite")
    trips = trip_log(spark, data_dir)
    run_pipeline(spark, trips, paths, YEAR_2016, layers=["bronze", "silver"])
    run_layer(spark, "silver", trips, paths, MARCH_2016, mode="overwrite")
    return read_layer(spark, paths.silver, "silver").select(*_STORED_SILVER_ORDER)


def _stored_silver_sql(where: str) -> str:
    return f"""WITH {silver_cte()}
SELECT DATA_FIM, DISTANCIA, PROPOSITO, CATEGORIA, LOCAL_INICIO, LOCAL_FIM, DATA_INICIO FROM silver WHERE {where}"""


PARTITIONED_OVERWRITE_SQL = _stored_silver_sql("DATA_INICIO BETWEEN DATE '2016-03-01' AND DATE '2016-03-31'")


def date_range_replace_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store 2016 silver, then replace March with the rows of March 1-15 only; read it back."""
    paths = _paths(spark, "date_range_replace")
    trips = trip_log(spark, data_dir)
    run_pipeline(spark, trips, paths, YEAR_2016, layers=["bronze", "silver"])
    first_half = DateWindow(_dt.date(2016, 3, 1), _dt.date(2016, 3, 15))
    new_rows = clean(read_layer(spark, paths.bronze, "bronze"), first_half)
    replace_days(new_rows, paths.silver, "DATA_INICIO", MARCH_2016, "silver")
    return read_layer(spark, paths.silver, "silver").select(*_STORED_SILVER_ORDER)


DATE_RANGE_REPLACE_SQL = _stored_silver_sql("NOT (DATA_INICIO BETWEEN DATE '2016-03-16' AND DATE '2016-03-31')")

# ---------------------------------------------------------------------------------------
# Backfills, restarts, replays and incremental refreshes

JUNE_2016 = DateWindow(_dt.date(2016, 6, 1), _dt.date(2016, 6, 30))
MID_YEAR = _dt.date(2016, 7, 1)
REFRESH_CUTOFF = _dt.datetime(2016, 7, 1)
# A landing period, in days, that holds all files at once.
ONE_BATCH = 1_000_000


def backfill_window_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 2016 on files exported before July, then backfill June with every file.

    The backfill replaces only June's days in bronze, silver and gold; all other days keep
    their first-run rows, and a June day left without trips disappears.
    """
    paths = _paths(spark, "backfill_window")
    trips = trip_log(spark, data_dir)
    run_pipeline(spark, exported_before(trips, MID_YEAR), paths, YEAR_2016)
    run_pipeline(spark, trips, paths, JUNE_2016, mode="replace")
    return stored_report(spark, paths)


_EXPORT_DAY_SQL = r"try_strptime(regexp_extract(src_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 0)[1:10], '%Y/%m/%d')::DATE"

BACKFILL_WINDOW_SQL = f"""SELECT * FROM ({gold_sql(source=f"(SELECT * FROM trip_log WHERE {_EXPORT_DAY_SQL} < DATE '2016-07-01')")})
WHERE NOT (DT_REFE BETWEEN DATE '2016-06-01' AND DATE '2016-06-30')
UNION ALL
SELECT * FROM ({gold_sql('2016-06-01', '2016-06-30')})"""


def rerun_after_stop_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 2016 run that stopped after bronze, over layers left by an earlier run, then restarted.

    The earlier run (late December 2015 to early January 2016) leaves silver and gold with
    days the 2016 run must not keep; the restart overwrites every layer whole.
    """
    paths = _paths(spark, "rerun_after_stop")
    trips = trip_log(spark, data_dir)
    run_pipeline(spark, trips, paths, YEAR_END_2015)
    run_pipeline(spark, trips, paths, YEAR_2016, layers=["bronze"])
    run_pipeline(spark, trips, paths, YEAR_2016)
    return stored_report(spark, paths)


RERUN_AFTER_STOP_SQL = gold_sql()


def replay_run_requests_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requested runs in request order to empty layers; return the final report."""
    paths = _paths(spark, "replay_run_requests")
    result = replay_requests(spark, trip_log(spark, data_dir), paths, run_requests(spark, data_dir))
    result.as_table(spark).write.parquet(f"{paths.gold.removesuffix('gold')}requests")
    return stored_report(spark, paths)


def affected_days_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the 2016 report of files landed before July, then refresh the days later files touch."""
    root = workspace(spark, "affected_days_refresh")
    bronze_path, gold_path = f"{root}/bronze", f"{root}/gold"
    trips, listed = trip_log(spark, data_dir), landing_files(spark, data_dir)
    files = with_unlisted(listed, trips)
    early = files.where(F.col("landed_at") < local_time(REFRESH_CUTOFF))
    ingest_files_incrementally(spark, trips, early, bronze_path, f"{root}/record", batch_days=ONE_BATCH)
    first = silver_rows(read_layer(spark, bronze_path, BRONZE_WITH_SOURCE, YEAR_2016), YEAR_2016)
    write_layer(daily_report(first, YEAR_2016, day_as_date=True), gold_path, REPORT_DAY)
    ingest_files_incrementally(spark, trips, files, bronze_path, f"{root}/record", batch_days=ONE_BATCH)
    return refresh_report_days(read_layer(spark, bronze_path, BRONZE_WITH_SOURCE), listed, gold_path, REFRESH_CUTOFF, YEAR_2016)


AFFECTED_DAYS_REFRESH_SQL = f"""SELECT * FROM ({gold_sql()}) WHERE DT_REFE IN (
  SELECT {trip_day_sql('t.DATA_INICIO')} FROM trip_log t JOIN landing_files f USING (src_file)
  WHERE f.landed_at >= TIMESTAMP '2016-07-01 00:00:00')"""


def incremental_file_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed files into bronze batch by batch, stopping twice and resuming each time."""
    return read_layer(spark, _ingest_in_stops(spark, data_dir), BRONZE_WITH_SOURCE)


def _ingest_in_stops(spark: SparkSession, data_dir: str) -> str:
    root = workspace(spark, "incremental_file_ingest")
    bronze_path, record_path = f"{root}/bronze", f"{root}/record"
    trips = trip_log(spark, data_dir)
    files = landing_files(spark, data_dir)
    for max_batches in (2, 3, None):
        ingest_files_incrementally(spark, trips, files, bronze_path, record_path, max_batches=max_batches)
    return bronze_path


INCREMENTAL_FILE_INGEST_SQL = f"""SELECT d AS DATA_INICIO, DATA_FIM, CATEGORIA, LOCAL_INICIO, LOCAL_FIM, DISTANCIA, PROPOSITO, src_file
FROM (SELECT *, {trip_day_sql('DATA_INICIO')} AS d FROM trip_log WHERE src_file IN (SELECT src_file FROM landing_files))
WHERE d IS NOT NULL"""


def compact_bronze_layer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed files batch by batch, then rewrite bronze with few files a day."""
    bronze_path = _ingest_in_stops(spark, data_dir)
    return compact_layer(spark, bronze_path, f"{bronze_path}-compact", BRONZE_WITH_SOURCE)


COMPACT_BRONZE_LAYER_SQL = f"""SELECT DATA_INICIO, count(*) AS n_rows, ceil(count(*) / 1000000)::BIGINT AS n_files
FROM ({INCREMENTAL_FILE_INGEST_SQL}) GROUP BY DATA_INICIO"""


def report_invariant_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all 2016 layers, then check the stored report against silver and its own laws.

    Raises when a check fails; returns one row per check.
    """
    paths = _paths(spark, "report_invariant_check")
    checkpoint_dir_ready(spark)
    run_pipeline(spark, trip_log(spark, data_dir), paths, YEAR_2016)
    checks = report_checks(
        read_layer(spark, paths.bronze, "bronze"),
        read_layer(spark, paths.silver, "silver"),
        read_layer(spark, paths.gold, "gold"),
        YEAR_2016,
    ).checkpoint()
    failed = [r["check_name"] for r in checks.where(~F.col("passed")).collect()]
    if failed:
        raise RuntimeError(f"stored run breaks the report's laws: {', '.join(failed)}")
    return checks


REPORT_INVARIANT_CHECK_SQL = """SELECT * FROM (VALUES ('rows_match', 0::BIGINT, TRUE), ('meeting_split', 0::BIGINT, TRUE),
  ('category_bound', 0::BIGINT, TRUE), ('distance_order', 0::BIGINT, TRUE), ('days_in_window', 0::BIGINT, TRUE))
  AS t(check_name, n_violations, passed)"""
