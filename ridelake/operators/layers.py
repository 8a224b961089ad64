"""The three layer transforms and the report variants, as pure DataFrame functions.

Nothing here reads or writes storage; :mod:`ridelake.sources.layers` and
:mod:`ridelake.plans.pipeline` do that. Each function returns a lazy plan, so a caller can
chain bronze, silver and gold in memory and Catalyst fuses them into one job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.functions.columns import (
    documented_distance,
    format_day,
    in_text_window,
    in_window,
    parsed_in_window,
    purpose_or_unknown,
    trip_day,
    whole_distance,
)
from ridelake.operators.measures import report_measures
from ridelake.schema import (
    BRONZE_ORDER,
    BUSINESS,
    BUSINESS_ACCENTED,
    DOCUMENTED_REPORT_DAY,
    MEETING,
    PERSONAL,
    REPORT_DAY,
    SILVER_ORDER,
    START_COLUMN,
    TRIP_COLUMNS,
    DateWindow,
)


def select_trip_columns(df: DataFrame, order=BRONZE_ORDER) -> DataFrame:
    """Keep the seven trip columns by name, in the given layer order, dropping all others.

    Columns are found by name wherever they sit in the input. A missing one is an error that
    names every missing column.
    """
    present = set(df.columns)
    missing = [c for c in order if c not in present]
    if missing:
        raise ValueError(f"input lacks trip columns: {', '.join(missing)}")
    return df.select(*order)


def start_day_of(df: DataFrame, column: str = START_COLUMN):
    """The start day of each row: the column itself when it is already a date, else parsed text."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.DateType):
        return F.col(column)
    if isinstance(dtype, T.TimestampType | T.TimestampNTZType):
        return F.to_date(F.col(column))
    return trip_day(column)


def starts_in(df: DataFrame, window):
    """Whether each row starts in the window: a partition filter on stored days, one parse of text."""
    if isinstance(df.schema[START_COLUMN].dataType, T.StringType):
        return parsed_in_window(start_day_of(df), window)
    return in_window(start_day_of(df), window)


def with_start_day(df: DataFrame, name: str = "start_day") -> DataFrame:
    """Add the parsed start day as a date column."""
    return df.withColumn(name, start_day_of(df))


def drop_undated(df: DataFrame, day: str = "start_day") -> DataFrame:
    """Drop rows whose start day is NULL; nothing else disqualifies a row."""
    return df.where(F.col(day).isNotNull())


def ingest(raw: DataFrame, window, text_window: bool = False, keep=()) -> DataFrame:
    """Bronze transform: parse the start day, drop undated trips, keep the window.

    ``DATA_INICIO`` becomes the parsed day; the other six columns stay raw text. With
    ``text_window=True`` the window compares month-first ``MM-dd-yyyy`` text instead of
    calendar days, which admits the same season of other years. ``keep`` names further
    input columns to carry along unchanged (such as the source file).
    """
    window = DateWindow.of(window)
    trips = select_trip_columns(raw, BRONZE_ORDER)
    if keep:
        trips = raw.select(*BRONZE_ORDER, *keep)
    admitted = in_text_window(start_day_of(trips), window) if text_window else starts_in(trips, window)
    return trips.where(admitted).withColumn(START_COLUMN, start_day_of(trips))


def clean(trips: DataFrame, window, keep=()) -> DataFrame:
    """Silver transform: ISO day strings, whole distance, default purpose, window filter.

    The start may be a stored date (bronze) or raw text. The window is applied to the day
    before it is formatted, so on a stored bronze layer it becomes a partition filter. A bad
    end time or distance becomes NULL and the row stays. ``keep`` names further input columns
    to carry along unchanged.
    """
    window = DateWindow.of(window)
    trips = trips.select(*BRONZE_ORDER, *keep) if keep else select_trip_columns(trips, BRONZE_ORDER)
    day, admitted = start_day_of(trips), starts_in(trips, window)
    if isinstance(trips.schema[START_COLUMN].dataType, T.StringType):
        # Inlined, the day is parsed once for each trip; as a plain column, the filter would parse it again.
        trips = trips.select("*", F.inline(F.array(F.struct(day.alias("_start_day")))))
        day, admitted = F.col("_start_day"), parsed_in_window(F.col("_start_day"), window)
    return trips.where(admitted).select(
        format_day(day).alias("DATA_INICIO"),
        format_day(trip_day("DATA_FIM")).alias("DATA_FIM"),
        whole_distance("DISTANCIA").alias("DISTANCIA"),
        purpose_or_unknown("PROPOSITO").alias("PROPOSITO"),
        F.col("CATEGORIA"),
        F.col("LOCAL_INICIO"),
        F.col("LOCAL_FIM"),
        *keep,
    )


def _report_day(df: DataFrame, column: str = START_COLUMN):
    """The day column of silver rows as a date, whether it holds a date or ISO text."""
    dtype = df.schema[column].dataType
    if isinstance(dtype, T.DateType):
        return F.col(column)
    return F.try_to_date(F.col(column), "yyyy-MM-dd")


def daily_report(silver: DataFrame, window, day_as_date: bool | None = None, further=()) -> DataFrame:
    """Gold transform: one row per start day with trips and the eight report measures.

    ``DT_REFE`` keeps the input's day type (a date from storage, ISO text in memory) unless
    ``day_as_date`` forces one. Days without trips have no row. ``further`` aggregates follow the
    eight measures.
    """
    window = DateWindow.of(window)
    day = _report_day(silver)
    keyed = silver.where(in_window(day, window))
    if day_as_date is None:
        key = F.col(START_COLUMN)
    else:
        key = day if day_as_date else format_day(day)
    return keyed.groupBy(key.alias(REPORT_DAY)).agg(*report_measures(), *further)


def documented_report(raw: DataFrame, window) -> DataFrame:
    """The report as the project documentation specifies it, over raw trips.

    Differences from :func:`daily_report`: the day key is ``DT_REF`` (ISO text); both business
    spellings count; distances keep their fraction as ``decimal(18,3)``; only declared
    purposes count as non-meetings, so a missing purpose counts in neither meeting column.
    The mean is the decimal sum as a double divided by the count of distances.
    """
    window = DateWindow.of(window)
    trips = select_trip_columns(raw, BRONZE_ORDER)
    day = start_day_of(trips)
    dist = documented_distance("DISTANCIA")
    purpose = F.col("PROPOSITO")
    return (
        trips.where(starts_in(trips, window))
        .groupBy(format_day(day).alias(DOCUMENTED_REPORT_DAY))
        .agg(
            F.count(F.lit(1)).alias("QT_CORR"),
            F.count_if(F.col("CATEGORIA").isin(BUSINESS, BUSINESS_ACCENTED)).alias("QT_CORR_NEG"),
            F.count_if(F.col("CATEGORIA") == F.lit(PERSONAL)).alias("QT_CORR_PESS"),
            F.max(dist).alias("VL_MAX_DIST"),
            F.min(dist).alias("VL_MIN_DIST"),
            (F.sum(dist).cast("double") / F.count(dist)).alias("VL_AVG_DIST"),
            F.count_if(purpose == F.lit(MEETING)).alias("QT_CORR_REUNI"),
            F.count_if(purpose.isNotNull() & (purpose != F.lit(MEETING))).alias("QT_CORR_NAO_REUNI"),
        )
    )


def silver_rows(raw: DataFrame, window, keep=()) -> DataFrame:
    """Silver rows computed in memory from raw trips, with the start day kept as a date.

    The breakdowns of the report start from these rows; they are what the stored silver
    layer holds for the window. ``keep`` names further input columns to carry along unchanged.
    """
    window = DateWindow.of(window)
    trips = raw.select(*BRONZE_ORDER, *keep) if keep else select_trip_columns(raw, BRONZE_ORDER)
    day = start_day_of(trips)
    return trips.where(starts_in(trips, window)).select(
        day.alias("DATA_INICIO"),
        format_day(trip_day("DATA_FIM")).alias("DATA_FIM"),
        whole_distance("DISTANCIA").alias("DISTANCIA"),
        purpose_or_unknown("PROPOSITO").alias("PROPOSITO"),
        F.col("CATEGORIA"),
        F.col("LOCAL_INICIO"),
        F.col("LOCAL_FIM"),
        *keep,
    )


__all__ = [
    "TRIP_COLUMNS",
    "SILVER_ORDER",
    "select_trip_columns",
    "start_day_of",
    "with_start_day",
    "drop_undated",
    "ingest",
    "clean",
    "daily_report",
    "documented_report",
    "silver_rows",
]
