"""Column names, labels, layer schemas and the date window of the trip pipeline.

The Portuguese column names and labels are the data contract of the trip export and of the
daily report, so they are kept as they are.
"""

from __future__ import annotations

import datetime as _dt
import re
from dataclasses import dataclass

from pyspark.sql import types as T

# The seven trip columns, in the order of the raw export and of the bronze layer.
TRIP_COLUMNS = (
    "DATA_INICIO",
    "DATA_FIM",
    "CATEGORIA",
    "LOCAL_INICIO",
    "LOCAL_FIM",
    "DISTANCIA",
    "PROPOSITO",
)
BRONZE_ORDER = TRIP_COLUMNS
# The silver layer moves distance and purpose ahead of the category and places.
SILVER_ORDER = (
    "DATA_INICIO",
    "DATA_FIM",
    "DISTANCIA",
    "PROPOSITO",
    "CATEGORIA",
    "LOCAL_INICIO",
    "LOCAL_FIM",
)
SOURCE_FILE = "src_file"
START_COLUMN = "DATA_INICIO"
REPORT_DAY = "DT_REFE"
DOCUMENTED_REPORT_DAY = "DT_REF"

# Labels matched exactly by the report: business and personal categories, the meeting
# purpose (composed 'ã', U+00E3), the accented business spelling of the documentation, and
# the default written for a missing purpose.
BUSINESS = "Negocio"
BUSINESS_ACCENTED = "Negócio"
PERSONAL = "Pessoal"
MEETING = "Reunião"
UNKNOWN_PURPOSE = "Desconhecido"

REPORT_MEASURES = (
    "QT_CORR",
    "QT_CORR_NEG",
    "QT_CORR_PESS",
    "VL_MAX_DIST",
    "VL_MIN_DIST",
    "VL_AVG_DIST",
    "QT_CORR_REUNI",
    "QT_CORR_NAO_REUNI",
)

_S = T.StringType()


def _struct(fields):
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMA = _struct([(c, _S) for c in TRIP_COLUMNS])
BRONZE_SCHEMA = _struct([("DATA_INICIO", T.DateType())] + [(c, _S) for c in TRIP_COLUMNS[1:]])
SILVER_SCHEMA = _struct(
    [
        ("DATA_INICIO", T.DateType()),
        ("DATA_FIM", _S),
        ("DISTANCIA", T.LongType()),
        ("PROPOSITO", _S),
        ("CATEGORIA", _S),
        ("LOCAL_INICIO", _S),
        ("LOCAL_FIM", _S),
    ]
)
GOLD_SCHEMA = _struct(
    [
        ("DT_REFE", T.DateType()),
        ("QT_CORR", T.LongType()),
        ("QT_CORR_NEG", T.LongType()),
        ("QT_CORR_PESS", T.LongType()),
        ("VL_MAX_DIST", T.LongType()),
        ("VL_MIN_DIST", T.LongType()),
        ("VL_AVG_DIST", T.DoubleType()),
        ("QT_CORR_REUNI", T.LongType()),
        ("QT_CORR_NAO_REUNI", T.LongType()),
    ]
)

# Day column that partitions each stored layer.
LAYER_DAY = {"bronze": START_COLUMN, "silver": START_COLUMN, "gold": REPORT_DAY}
LAYER_SCHEMA = {"bronze": BRONZE_SCHEMA, "silver": SILVER_SCHEMA, "gold": GOLD_SCHEMA}
LAYERS = ("bronze", "silver", "gold")

_BOUND = re.compile(r"^(\d{1,2})-(\d{1,2})-(\d{4})$")


def parse_bound(text: str | None) -> _dt.date:
    """Parse one window bound written as ``MM-dd-yyyy``; anything else raises ValueError."""
    if text is None:
        raise ValueError("window bound is missing")
    match = _BOUND.match(text.strip())
    if not match:
        raise ValueError(f"window bound {text!r} is not an MM-dd-yyyy date")
    month, day, year = (int(g) for g in match.groups())
    try:
        return _dt.date(year, month, day)
    except ValueError as exc:
        raise ValueError(f"window bound {text!r} is not a calendar date") from exc


@dataclass(frozen=True)
class DateWindow:
    """An inclusive range of calendar days. A reversed window covers no day."""

    start: _dt.date
    end: _dt.date

    @classmethod
    def from_text(cls, start: str | None, end: str | None) -> "DateWindow":
        """Build a window from ``MM-dd-yyyy`` bounds, validating both before any work."""
        return cls(parse_bound(start), parse_bound(end))

    @classmethod
    def of(cls, window: "DateWindow | tuple") -> "DateWindow":
        """Accept a window, a pair of dates, or a pair of ``MM-dd-yyyy`` texts."""
        if isinstance(window, DateWindow):
            return window
        start, end = window
        if isinstance(start, _dt.date) and isinstance(end, _dt.date):
            return cls(start, end)
        return cls.from_text(start, end)

    @property
    def is_empty(self) -> bool:
        return self.start > self.end

    @property
    def start_text(self) -> str:
        """The start bound as zero-padded ``MM-dd-yyyy`` text."""
        return self.start.strftime("%m-%d-%Y")

    @property
    def end_text(self) -> str:
        return self.end.strftime("%m-%d-%Y")

    def days(self) -> list[_dt.date]:
        """Every day of the window, in order (empty when reversed)."""
        n = (self.end - self.start).days + 1
        return [self.start + _dt.timedelta(days=i) for i in range(max(n, 0))]


# The run window used by the report jobs: the calendar year 2016.
YEAR_2016 = DateWindow(_dt.date(2016, 1, 1), _dt.date(2016, 12, 31))
