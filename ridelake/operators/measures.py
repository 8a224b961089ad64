"""The eight measures of the daily trip report, each an aggregate ``Column``.

Any subset runs in one ``groupBy(day).agg(...)``: Spark computes a partial aggregate per
input partition, shuffles one small row per (partition, day), and merges them, so a day that
holds a large share of the trips never gathers its rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridelake.schema import BUSINESS, MEETING, PERSONAL


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def trip_count() -> Column:
    """QT_CORR: every trip of the group, whatever else in the row is NULL."""
    return F.count(F.lit(1)).alias("QT_CORR")


def business_count(category="CATEGORIA") -> Column:
    """QT_CORR_NEG: category exactly 'Negocio' (case, blanks and accents matter)."""
    return F.count_if(_col(category) == F.lit(BUSINESS)).alias("QT_CORR_NEG")


def personal_count(category="CATEGORIA") -> Column:
    """QT_CORR_PESS: category exactly 'Pessoal'."""
    return F.count_if(_col(category) == F.lit(PERSONAL)).alias("QT_CORR_PESS")


def max_distance(distance="DISTANCIA") -> Column:
    """VL_MAX_DIST: largest non-NULL distance; NULL when all are NULL."""
    return F.max(_col(distance)).alias("VL_MAX_DIST")


def min_distance(distance="DISTANCIA") -> Column:
    """VL_MIN_DIST: smallest non-NULL distance; zero and negative values count."""
    return F.min(_col(distance)).alias("VL_MIN_DIST")


def avg_distance(distance="DISTANCIA") -> Column:
    """VL_AVG_DIST: unrounded mean of the non-NULL distances."""
    return F.avg(_col(distance)).alias("VL_AVG_DIST")


def meeting_count(purpose="PROPOSITO") -> Column:
    """QT_CORR_REUNI: purpose exactly 'Reunião' (composed Unicode form)."""
    return F.count_if(_col(purpose) == F.lit(MEETING)).alias("QT_CORR_REUNI")


def non_meeting_count(purpose="PROPOSITO") -> Column:
    """QT_CORR_NAO_REUNI: any other non-NULL purpose, the 'Desconhecido' default included."""
    return F.count_if(_col(purpose) != F.lit(MEETING)).alias("QT_CORR_NAO_REUNI")


def report_measures(category="CATEGORIA", distance="DISTANCIA", purpose="PROPOSITO") -> list[Column]:
    """All eight report measures, in report column order."""
    return [
        trip_count(),
        business_count(category),
        personal_count(category),
        max_distance(distance),
        min_distance(distance),
        avg_distance(distance),
        meeting_count(purpose),
        non_meeting_count(purpose),
    ]
