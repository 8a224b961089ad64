"""Jobs that analyse the trip log beyond the daily report, each ``(spark, data_dir) -> DataFrame``.

Breakdowns, quality profiles, approximate and graph analytics and learned models. The run
window is the calendar year 2016; the silver rows are computed in memory from the raw trip
log (the same rows the stored silver layer holds for that window).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.columns import export_day
from ridelake.operators import approx, breakdowns, graph, learn, places, planning, quality
from ridelake.operators.layers import daily_report, silver_rows
from ridelake.plans.reference_sql import (
    MEASURES_SQL,
    gold_sql,
    silver_cte,
    trip_day_sql,
    trip_hour_sql,
    whole_distance_sql,
)
from ridelake.schema import YEAR_2016, DateWindow
from ridelake.sources.layers import workspace
from ridelake.sources.tables import landing_files, read_table, trip_log

MARCH_2016 = DateWindow(_dt.date(2016, 3, 1), _dt.date(2016, 3, 31))
SPLIT_DAY = _dt.date(2016, 12, 1)
MID_YEAR = _dt.date(2016, 7, 1)


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_rows(trip_log(spark, data_dir), YEAR_2016)


# ---------------------------------------------------------------------------------------
# Breakdowns of the report


def daily_report_by_origin_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2016 daily report per start day and origin place."""
    return breakdowns.report_by_origin(_silver(spark, data_dir))


DAILY_REPORT_BY_ORIGIN_SQL = f"""WITH {silver_cte()}
SELECT DATA_INICIO AS DT_REFE, LOCAL_INICIO, {MEASURES_SQL}
FROM silver GROUP BY DATA_INICIO, LOCAL_INICIO"""


def route_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean distance per origin-destination pair over 2016."""
    return breakdowns.route_counts(_silver(spark, data_dir))


ROUTE_COUNTS_SQL = f"""WITH {silver_cte()}
SELECT LOCAL_INICIO, LOCAL_FIM, count(*) AS n_trips, count(DISTANCIA) AS n_with_distance,
  avg(DISTANCIA)::DOUBLE AS avg_distance, min(DATA_INICIO) AS min_day, max(DATA_INICIO) AS max_day
FROM silver GROUP BY LOCAL_INICIO, LOCAL_FIM"""


def top_routes_per_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three busiest routes of each 2016 start day."""
    return breakdowns.top_routes_per_day(_silver(spark, data_dir), 3)


TOP_ROUTES_PER_DAY_SQL = f"""WITH {silver_cte()},
per_day AS (SELECT DATA_INICIO AS DT_REFE, LOCAL_INICIO, LOCAL_FIM, count(*) AS n_trips
            FROM silver GROUP BY DATA_INICIO, LOCAL_INICIO, LOCAL_FIM),
ranked AS (SELECT *, row_number() OVER (PARTITION BY DT_REFE ORDER BY n_trips DESC,
             LOCAL_INICIO ASC NULLS LAST, LOCAL_FIM ASC NULLS LAST)::INTEGER AS rank FROM per_day)
SELECT DT_REFE, rank, LOCAL_INICIO, LOCAL_FIM, n_trips FROM ranked WHERE rank <= 3"""


def category_purpose_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per 2016 start day, raw category and filled purpose."""
    return breakdowns.category_purpose_matrix(_silver(spark, data_dir))


CATEGORY_PURPOSE_MATRIX_SQL = f"""WITH {silver_cte()}
SELECT DATA_INICIO AS DT_REFE, CATEGORIA, PROPOSITO, count(*) AS n_trips
FROM silver GROUP BY DATA_INICIO, CATEGORIA, PROPOSITO"""


def hourly_trip_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips by ISO weekday and start hour over 2016."""
    return breakdowns.hourly_trip_counts(trip_log(spark, data_dir), YEAR_2016)


HOURLY_TRIP_COUNTS_SQL = f"""WITH {silver_cte()}
SELECT isodow(DATA_INICIO)::INTEGER AS weekday, start_hour, count(*) AS n_trips,
  count(*) FILTER (WHERE CATEGORIA = 'Negocio') AS n_business
FROM silver GROUP BY 1, 2"""


def monthly_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's eight measures per calendar month of 2016."""
    return breakdowns.monthly_report(_silver(spark, data_dir))


MONTHLY_REPORT_SQL = f"""WITH {silver_cte()}
SELECT strftime(DATA_INICIO, '%Y-%m') AS month, {MEASURES_SQL}
FROM silver GROUP BY 1"""


def moving_average_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily 2016 trips with their trailing seven-day average."""
    return breakdowns.moving_average_trips(_silver(spark, data_dir), 7)


MOVING_AVERAGE_TRIPS_SQL = f"""WITH {silver_cte()},
daily AS (SELECT DATA_INICIO AS DT_REFE, count(*) AS QT_CORR FROM silver GROUP BY 1)
SELECT DT_REFE, QT_CORR,
  sum(QT_CORR) OVER (ORDER BY DT_REFE RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) / 7.0
    AS trips_7d_avg
FROM daily"""


def end_day_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 2016 start day, trips by how the end day relates to the start day."""
    return breakdowns.end_day_check(_silver(spark, data_dir))


END_DAY_CHECK_SQL = f"""WITH {silver_cte()}
SELECT DATA_INICIO AS DT_REFE,
  count(*) FILTER (WHERE DATA_FIM IS NULL) AS n_end_missing,
  count(*) FILTER (WHERE DATA_FIM::DATE < DATA_INICIO) AS n_end_before,
  count(*) FILTER (WHERE DATA_FIM::DATE = DATA_INICIO) AS n_same_day,
  count(*) FILTER (WHERE DATA_FIM::DATE > DATA_INICIO) AS n_overnight
FROM silver GROUP BY 1"""


def year_window_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per start year, rows admitted by the calendar and by the month-first March 2016 window."""
    return breakdowns.year_window_audit(trip_log(spark, data_dir), MARCH_2016)


YEAR_WINDOW_AUDIT_SQL = f"""SELECT year(d)::INTEGER AS start_year,
  count(*) FILTER (WHERE d BETWEEN DATE '2016-03-01' AND DATE '2016-03-31') AS n_chronological,
  count(*) FILTER (WHERE strftime(d, '%m-%d-%Y') BETWEEN '03-01-2016' AND '03-31-2016') AS n_month_first
FROM (SELECT {trip_day_sql('DATA_INICIO')} AS d FROM trip_log) WHERE d IS NOT NULL
GROUP BY 1 HAVING n_chronological > 0 OR n_month_first > 0"""


def report_code_vs_readme_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 2016 day, the code's and the documented report where they can differ."""
    return breakdowns.report_code_vs_readme(trip_log(spark, data_dir), YEAR_2016)


REPORT_CODE_VS_README_SQL = rf"""SELECT d AS DT_REFE,
  count(*) FILTER (WHERE CATEGORIA = 'Negocio') AS neg_code,
  count(*) FILTER (WHERE CATEGORIA IN ('Negocio', 'Negócio')) AS neg_doc,
  count(*) FILTER (WHERE coalesce(PROPOSITO, 'Desconhecido') <> 'Reunião') AS non_meeting_code,
  count(*) FILTER (WHERE PROPOSITO IS NOT NULL AND PROPOSITO <> 'Reunião') AS non_meeting_doc,
  avg(w)::DOUBLE AS avg_code, sum(dd)::DOUBLE / count(dd) AS avg_doc
FROM (SELECT *, {trip_day_sql('DATA_INICIO')} AS d, {whole_distance_sql('DISTANCIA')} AS w,
        TRY_CAST(regexp_extract(DISTANCIA, '^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$', 1) AS DECIMAL(18,3)) AS dd
      FROM trip_log)
WHERE d BETWEEN DATE '2016-01-01' AND DATE '2016-12-31' GROUP BY d"""


def exported_before(trips: DataFrame, day: _dt.date) -> DataFrame:
    """Trip lines from files exported before ``day`` (the export day is in the file path)."""
    return trips.where(export_day("src_file") < F.lit(day))


def report_change_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days of the 2016 report changed by adding files exported from July 2016 on."""
    trips = trip_log(spark, data_dir)
    old = daily_report(silver_rows(exported_before(trips, MID_YEAR), YEAR_2016), YEAR_2016)
    new = daily_report(silver_rows(trips, YEAR_2016), YEAR_2016)
    return breakdowns.compare_reports(old, new)


EXPORT_DAY_SQL = r"try_strptime(regexp_extract(src_file, '(\d{4})/(\d{2})/(\d{2})/[^/]*$', 0)[1:10], '%Y/%m/%d')::DATE"

REPORT_CHANGE_LOG_SQL = f"""WITH old AS ({gold_sql(source=f"(SELECT * FROM trip_log WHERE {EXPORT_DAY_SQL} < DATE '2016-07-01')")}),
new AS ({gold_sql()}),
j AS (SELECT coalesce(o.DT_REFE, n.DT_REFE) AS DT_REFE, o.QT_CORR AS old_qt_corr, n.QT_CORR AS new_qt_corr,
        o.DT_REFE IS NULL AS only_new, n.DT_REFE IS NULL AS only_old,
        (o.QT_CORR IS DISTINCT FROM n.QT_CORR OR o.QT_CORR_NEG IS DISTINCT FROM n.QT_CORR_NEG
         OR o.QT_CORR_PESS IS DISTINCT FROM n.QT_CORR_PESS OR o.VL_MAX_DIST IS DISTINCT FROM n.VL_MAX_DIST
         OR o.VL_MIN_DIST IS DISTINCT FROM n.VL_MIN_DIST OR o.VL_AVG_DIST IS DISTINCT FROM n.VL_AVG_DIST
         OR o.QT_CORR_REUNI IS DISTINCT FROM n.QT_CORR_REUNI
         OR o.QT_CORR_NAO_REUNI IS DISTINCT FROM n.QT_CORR_NAO_REUNI) AS differs
      FROM old o FULL OUTER JOIN new n ON o.DT_REFE = n.DT_REFE)
SELECT DT_REFE, CASE WHEN only_new THEN 'added' WHEN only_old THEN 'removed' ELSE 'changed' END AS change,
  old_qt_corr, new_qt_corr FROM j WHERE only_new OR only_old OR differs"""

# ---------------------------------------------------------------------------------------
# Data quality


def late_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing day, dated trips, those more than two days late, and the longest lag."""
    return quality.late_arrivals(trip_log(spark, data_dir), landing_files(spark, data_dir), 2)


LATE_ARRIVALS_SQL = f"""SELECT f.landed_at::DATE AS landed_day, count(*) AS n_rows,
  count(*) FILTER (WHERE date_diff('day', t.d, f.landed_at::DATE) > 2) AS n_late,
  max(date_diff('day', t.d, f.landed_at::DATE))::INTEGER AS max_lag_days
FROM (SELECT src_file, {trip_day_sql('DATA_INICIO')} AS d FROM trip_log) t
JOIN landing_files f USING (src_file) WHERE t.d IS NOT NULL GROUP BY 1"""


def rejected_trips_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store every raw trip that 2016 cleaning drops or degrades, with its reason; read it back."""
    rejected = quality.rejected_trips(trip_log(spark, data_dir), YEAR_2016)
    path = workspace(spark, "quarantine")
    rejected.write.mode("overwrite").partitionBy("reason").parquet(path)
    stored = spark.read.schema(rejected.schema).parquet(path)
    return stored.select(*rejected.columns)


REJECTED_TRIPS_QUARANTINE_SQL = f"""SELECT * FROM (
  SELECT CASE WHEN d IS NULL THEN 'no_start_day'
              WHEN NOT (d BETWEEN DATE '2016-01-01' AND DATE '2016-12-31') THEN 'outside_window'
              WHEN DATA_FIM IS NOT NULL AND {trip_day_sql('DATA_FIM')} IS NULL THEN 'bad_end'
              WHEN DISTANCIA IS NOT NULL AND {whole_distance_sql('DISTANCIA')} IS NULL THEN 'bad_distance'
         END AS reason,
         DATA_INICIO, DATA_FIM, CATEGORIA, LOCAL_INICIO, LOCAL_FIM, DISTANCIA, PROPOSITO, src_file
  FROM (SELECT *, {trip_day_sql('DATA_INICIO')} AS d FROM trip_log)) WHERE reason IS NOT NULL"""


def column_quality_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, blank, unparseable and distinct counts of each raw trip column."""
    return quality.column_profile(trip_log(spark, data_dir))


def _column_profile_sql(column: str, bad: str) -> str:
    return rf"""SELECT '{column}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {column} IS NULL) AS n_null,
  count(*) FILTER (WHERE regexp_matches({column}, '^\s*$')) AS n_blank,
  count(*) FILTER (WHERE {column} IS NOT NULL AND {bad}) AS n_unparseable,
  count(DISTINCT {column}) AS n_distinct FROM trip_log"""


COLUMN_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    _column_profile_sql(c, bad)
    for c, bad in [
        ("DATA_INICIO", f"{trip_day_sql('DATA_INICIO')} IS NULL"),
        ("DATA_FIM", f"{trip_day_sql('DATA_FIM')} IS NULL"),
        ("CATEGORIA", "FALSE"),
        ("LOCAL_INICIO", "FALSE"),
        ("LOCAL_FIM", "FALSE"),
        ("DISTANCIA", f"{whole_distance_sql('DISTANCIA')} IS NULL"),
        ("PROPOSITO", "FALSE"),
    ]
)


def file_quality_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: rows, undated rows, bad distances, repeated lines and day range."""
    return quality.file_profile(trip_log(spark, data_dir), landing_files(spark, data_dir))


FILE_QUALITY_PROFILE_SQL = f"""WITH copies AS (
  SELECT DATA_INICIO, DATA_FIM, CATEGORIA, LOCAL_INICIO, LOCAL_FIM, DISTANCIA, PROPOSITO, src_file, count(*) AS c
  FROM trip_log GROUP BY ALL),
per_file AS (
  SELECT src_file, sum(c)::BIGINT AS n_rows,
    coalesce(sum(c) FILTER (WHERE {trip_day_sql('DATA_INICIO')} IS NULL), 0)::BIGINT AS n_no_start_day,
    coalesce(sum(c) FILTER (WHERE DISTANCIA IS NOT NULL AND {whole_distance_sql('DISTANCIA')} IS NULL), 0)::BIGINT
      AS n_bad_distance,
    (sum(c) - count(*))::BIGINT AS n_repeated,
    min({trip_day_sql('DATA_INICIO')}) AS min_start_day, max({trip_day_sql('DATA_INICIO')}) AS max_start_day
  FROM copies GROUP BY src_file)
SELECT p.src_file, f.landed_at, n_rows, n_no_start_day, n_bad_distance, n_repeated, min_start_day, max_start_day
FROM per_file p JOIN landing_files f USING (src_file)"""


def label_spellings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of category and purpose with its count and folded form."""
    return quality.label_spellings(trip_log(spark, data_dir))


def duplicate_trip_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip lines that occur more than once, with their number of copies."""
    return quality.duplicate_rows(trip_log(spark, data_dir))


DUPLICATE_TRIP_ROWS_SQL = """SELECT DATA_INICIO, DATA_FIM, CATEGORIA, LOCAL_INICIO, LOCAL_FIM, DISTANCIA, PROPOSITO, src_file,
  count(*) AS n_copies FROM trip_log GROUP BY ALL HAVING count(*) > 1"""

# ---------------------------------------------------------------------------------------
# Approximate and graph analytics


def approx_distinct_places_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct origins and destinations per 2016 start day."""
    return approx.approx_distinct_places(_silver(spark, data_dir))


def approx_distance_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of distance per 2016 start day."""
    return approx.approx_distance_quantiles(_silver(spark, data_dir))


def approx_top_origins_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origins carrying a large share of the 2016 trips, with their trip counts."""
    return approx.heavy_origins(_silver(spark, data_dir), 0.045)


def place_components_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected areas of places linked by 2016 trips."""
    return graph.connected_places(_silver(spark, data_dir))


def place_rank_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of places over the 2016 trip flow."""
    return graph.place_rank(_silver(spark, data_dir))


# ---------------------------------------------------------------------------------------
# Learned models


def purpose_prediction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Meeting probability of December 2016 trips from a model trained on earlier 2016 trips."""
    return learn.predict_meeting(learn.trip_features(trip_log(spark, data_dir), YEAR_2016), SPLIT_DAY)


def distance_imputation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted distance of December 2016 trips from route medians of earlier 2016 trips."""
    return learn.impute_distance(learn.trip_features(trip_log(spark, data_dir), YEAR_2016), SPLIT_DAY)


def daily_demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip counts forecast for the two weeks after the 2016 report."""
    report = daily_report(_silver(spark, data_dir), YEAR_2016, day_as_date=True)
    return learn.forecast_daily_trips(report, horizon_days=14)



def weekly_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's eight measures per ISO week of 2016 start days."""
    return breakdowns.weekly_report(_silver(spark, data_dir))


WEEKLY_REPORT_SQL = f"""WITH {silver_cte()}
SELECT date_trunc('week', DATA_INICIO)::DATE AS week_start, {MEASURES_SQL}
FROM silver GROUP BY 1"""


def origin_share_by_day_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per 2016 start day, the busiest origin and its share of the day's trips."""
    return breakdowns.origin_share_by_day(_silver(spark, data_dir))


ORIGIN_SHARE_BY_DAY_SQL = f"""WITH {silver_cte()},
per_origin AS (SELECT DATA_INICIO AS DT_REFE, LOCAL_INICIO, count(*) AS n FROM silver GROUP BY 1, 2),
ranked AS (SELECT *, sum(n) OVER (PARTITION BY DT_REFE) AS QT_CORR,
             row_number() OVER (PARTITION BY DT_REFE ORDER BY LOCAL_INICIO IS NULL, n DESC, LOCAL_INICIO) AS r
           FROM per_origin)
SELECT DT_REFE, QT_CORR::BIGINT AS QT_CORR,
  CASE WHEN LOCAL_INICIO IS NOT NULL THEN LOCAL_INICIO END AS top_origin,
  (CASE WHEN LOCAL_INICIO IS NOT NULL THEN n ELSE 0 END)::BIGINT AS top_origin_trips,
  (CASE WHEN LOCAL_INICIO IS NOT NULL THEN n ELSE 0 END) / QT_CORR AS top_origin_share
FROM ranked WHERE r = 1"""


def trip_duration_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable trip durations per 2016 start day."""
    return places.duration_stats(trip_log(spark, data_dir), YEAR_2016)


def place_name_variants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every place spelling of both exports under its canonical name."""
    names = ["LOCAL_INICIO", "LOCAL_FIM"]
    exports = read_table(spark, data_dir, "trip_exports").select(*names)
    return places.name_variants(trip_log(spark, data_dir).select(*names).unionByName(exports))


def deduplicated_daily_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2016 daily report over numbered exports, each trip counted once by its latest line."""
    trips = planning.latest_lines(read_table(spark, data_dir, "trip_exports"))
    return daily_report(silver_rows(trips, YEAR_2016), YEAR_2016, day_as_date=True)


LATEST_LINES_SQL = """(SELECT *, NULL AS src_file FROM trip_exports
  QUALIFY row_number() OVER (PARTITION BY trip_seq ORDER BY exported_at DESC) = 1)"""

DEDUPLICATED_DAILY_REPORT_SQL = gold_sql(source=LATEST_LINES_SQL)


def peak_trips_under_way_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most trips under way at once on each day of 2016."""
    return planning.peak_trips(trip_log(spark, data_dir), YEAR_2016)


def _trip_minute_sql(x: str) -> str:
    minute = rf"regexp_extract({x}, '^\s*\d+-\d+-\d+ +\d+:([0-5]\d)(?:\D|$)', 1)"
    return f"(epoch({trip_day_sql(x)}) // 60)::BIGINT + {trip_hour_sql(x)} * 60 + TRY_CAST({minute} AS INTEGER)"


PEAK_TRIPS_UNDER_WAY_SQL = f"""WITH trips AS (
  SELECT {_trip_minute_sql('DATA_INICIO')} AS b, {_trip_minute_sql('DATA_FIM')} AS e FROM trip_log),
minutes AS (SELECT make_timestamp(m * 60000000) AS minute, count(*) AS n
  FROM (SELECT unnest(range(b, e)) AS m FROM trips WHERE e - b BETWEEN 1 AND 1439) GROUP BY m)
SELECT minute::DATE AS day, max(n) AS peak_trips, min_by(minute, (-n, minute)) AS peak_at
FROM minutes WHERE year(minute) = 2016 GROUP BY 1"""


def route_distance_outliers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """2016 trips whose distance is implausible for their route."""
    return planning.distance_outliers(trip_log(spark, data_dir), YEAR_2016)


ROUTE_DISTANCE_OUTLIERS_SQL = f"""WITH trips AS (
  SELECT src_file, DATA_INICIO, LOCAL_INICIO, LOCAL_FIM, {whole_distance_sql('DISTANCIA')} AS distance FROM trip_log
  WHERE {trip_day_sql('DATA_INICIO')} BETWEEN DATE '2016-01-01' AND DATE '2016-12-31' AND LOCAL_INICIO <> '' AND LOCAL_FIM <> ''),
medians AS (SELECT LOCAL_INICIO, LOCAL_FIM, median(distance)::DOUBLE AS route_median
  FROM trips WHERE distance > 0 GROUP BY ALL HAVING count(*) >= 5)
SELECT src_file, DATA_INICIO, LOCAL_INICIO, LOCAL_FIM, distance, route_median FROM trips JOIN medians USING (LOCAL_INICIO, LOCAL_FIM)
WHERE distance > 5 * route_median OR 5 * distance::DOUBLE < route_median"""


def place_usage_segments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destinations of 2016 in four segments by what trips go there for."""
    return planning.usage_segments(_silver(spark, data_dir))
