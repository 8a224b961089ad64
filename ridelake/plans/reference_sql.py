"""DuckDB building blocks for the reference SQL of the jobs.

Each job that can state its result in SQL carries a constant ``<NAME>_SQL`` beside its code;
the constants are composed from these fragments. They run in DuckDB over the input tables
registered as views under their table names (``trip_log``, ``landing_files``, ...), and the
tests compare every such job with its SQL.
"""

from __future__ import annotations

from ridelake.functions.columns import FRACTION_PATTERN, TRIP_TIME_PATTERN, WHOLE_PATTERN


def trip_day_sql(x: str) -> str:
    """DuckDB form of :func:`ridelake.functions.trip_day`."""
    return f"try_strptime(regexp_extract({x}, '{TRIP_TIME_PATTERN}', 1), '%m-%d-%Y')::DATE"


def trip_hour_sql(x: str) -> str:
    """DuckDB form of :func:`ridelake.functions.trip_hour`."""
    return f"CASE WHEN {trip_day_sql(x)} IS NOT NULL THEN TRY_CAST(regexp_extract({x}, '{TRIP_TIME_PATTERN}', 2) AS INTEGER) END"


def whole_distance_sql(x: str) -> str:
    """DuckDB form of :func:`ridelake.functions.whole_distance`."""
    return (
        f"CASE WHEN regexp_matches({x}, '{FRACTION_PATTERN}') THEN 0::BIGINT "
        f"ELSE TRY_CAST(regexp_extract({x}, '{WHOLE_PATTERN}', 1) AS BIGINT) END"
    )


def window_sql(day: str, start: str, end: str) -> str:
    return f"{day} BETWEEN DATE '{start}' AND DATE '{end}'"


def silver_cte(start: str = "2016-01-01", end: str = "2016-12-31", source: str = "trip_log") -> str:
    """``silver`` rows of a window (start day kept as a DATE), plus ``src_file``."""
    return f"""silver AS (
  SELECT d AS DATA_INICIO,
         strftime({trip_day_sql('DATA_FIM')}, '%Y-%m-%d') AS DATA_FIM,
         {whole_distance_sql('DISTANCIA')} AS DISTANCIA,
         coalesce(PROPOSITO, 'Desconhecido') AS PROPOSITO,
         CATEGORIA, LOCAL_INICIO, LOCAL_FIM, src_file,
         {trip_hour_sql('DATA_INICIO_RAW')} AS start_hour
  FROM (SELECT *, DATA_INICIO AS DATA_INICIO_RAW, {trip_day_sql('DATA_INICIO')} AS d FROM {source}) t
  WHERE {window_sql('d', start, end)}
)"""


MEASURES_SQL = """count(*) AS QT_CORR,
  count(*) FILTER (WHERE CATEGORIA = 'Negocio') AS QT_CORR_NEG,
  count(*) FILTER (WHERE CATEGORIA = 'Pessoal') AS QT_CORR_PESS,
  max(DISTANCIA) AS VL_MAX_DIST,
  min(DISTANCIA) AS VL_MIN_DIST,
  avg(DISTANCIA)::DOUBLE AS VL_AVG_DIST,
  count(*) FILTER (WHERE PROPOSITO = 'Reunião') AS QT_CORR_REUNI,
  count(*) FILTER (WHERE PROPOSITO <> 'Reunião') AS QT_CORR_NAO_REUNI"""


def gold_sql(start: str = "2016-01-01", end: str = "2016-12-31", source: str = "trip_log") -> str:
    """The daily report of a window over raw trips, ``DT_REFE`` a DATE."""
    return f"""WITH {silver_cte(start, end, source)}
SELECT DATA_INICIO AS DT_REFE, {MEASURES_SQL}
FROM silver GROUP BY DATA_INICIO"""
