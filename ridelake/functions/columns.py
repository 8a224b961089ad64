"""Scalar column functions of the trip pipeline, all built from Spark built-ins.

They stay inside whole-stage code generation: no Python runs per row. Each function takes
and returns ``Column`` objects (or column names), so they compose into any projection or
filter and are pushed through Catalyst like any other expression.
"""

from __future__ import annotations

import unicodedata

import pandas as pd

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.schema import DateWindow, UNKNOWN_PURPOSE

# A trip time: optional leading blanks, month-day-year with one- or two-digit month and day and
# a four-digit year, one or more spaces, then an hour 0-23 of one or two digits that is not
# followed by another digit. Whatever follows the hour (minutes, seconds) is ignored.
TRIP_TIME_PATTERN = r"^\s*(\d{1,2}-\d{1,2}-\d{4}) +([01]?\d|2[0-3])(?:\D|$)"
# The same text with month, day and year apart. Anything else matches the last part, which leaves them empty.
_DAY = r"^\s*(\d{1,2})-(\d{1,2})-((?!0000)\d{4}) +(?:[01]?\d|2[0-3])(?:\D[\s\S]*)?$|^[\s\S]*$"
# A whole distance: optional sign and digits, optionally a '.' and a fraction that is dropped.
WHOLE_PATTERN = r"^\s*([+-]?\d+)(?:\.\d*)?\s*$"
# A pure fraction such as '.5' or '-.5', whose whole part is 0.
FRACTION_PATTERN = r"^\s*[+-]?\.\d+\s*$"
# A decimal distance as the documentation reads it: sign, digits and an optional fraction.
DECIMAL_PATTERN = r"^\s*([+-]?(?:\d+(?:\.\d*)?|\.\d+))\s*$"
# The export day embedded in a landed file path: exports/yyyy/MM/dd/...
EXPORT_DAY_PATTERN = r"(\d{4})/(\d{2})/(\d{2})/[^/]*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_day(text: Column | str) -> Column:
    """Calendar day of a trip time written as ``MM-dd-yyyy HH...``; NULL when it does not parse.

    A date that does not exist (``02-30-2016``, month 13) and an hour of 24 give NULL. The text is
    put in ISO order and cast, which costs less than a date parser with a pattern.
    """
    return F.regexp_replace(_col(text), _DAY, "$3-$1-$2").try_cast("date")


def trip_hour(text: Column | str) -> Column:
    """The hour (0-23) that :func:`trip_day` matched, as an int; NULL when there is no trip day."""
    hour = F.regexp_extract(_col(text), TRIP_TIME_PATTERN, 2)
    return F.when(trip_day(text).isNotNull(), hour.cast("int"))


def format_day(day: Column | str, pattern: str = "yyyy-MM-dd") -> Column:
    """Render a date as zero-padded text, ``yyyy-MM-dd`` by default; NULL stays NULL."""
    return F.date_format(_col(day), pattern)


def whole_distance(text: Column | str) -> Column:
    """Distance text to a whole number, fractions truncated toward zero.

    ``'7.9'`` gives 7, ``'-7.9'`` gives -7, ``'.5'`` gives 0; comma decimals, exponents, units,
    junk, blanks, values beyond 64 bits and NULL give NULL.
    """
    c = _col(text)
    return F.when(c.rlike(FRACTION_PATTERN), F.lit(0).cast("long")).otherwise(
        F.regexp_extract(c, WHOLE_PATTERN, 1).try_cast("long")
    )


def documented_distance(text: Column | str) -> Column:
    """Distance text as a ``decimal(18,3)``, keeping the fraction; NULL for anything else."""
    c = _col(text)
    return F.when(c.rlike(DECIMAL_PATTERN), F.regexp_extract(c, DECIMAL_PATTERN, 1).try_cast("decimal(18,3)"))


def purpose_or_unknown(text: Column | str) -> Column:
    """A missing purpose becomes ``'Desconhecido'``; every present value, blanks included, stays."""
    return F.coalesce(_col(text), F.lit(UNKNOWN_PURPOSE))


def indicator(condition: Column) -> Column:
    """1 when the condition holds, else 0 (a NULL condition gives 0)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def in_window(day: Column | str, window: DateWindow) -> Column:
    """The day lies in the window, both ends inclusive, compared as calendar days.

    Written on the plain day column so that, on a stored layer, Spark turns it into a
    partition filter. A reversed window matches nothing; a NULL day never matches.
    """
    window = DateWindow.of(window)
    c = _col(day)
    return c.isNotNull() & c.between(F.lit(window.start), F.lit(window.end))


def parsed_in_window(day: Column, window: DateWindow) -> Column:
    """The same test for a day that is parsed from text, written so that the text is parsed once.

    The distance from the window's start, in whole windows, is 0 exactly inside it.
    """
    window = DateWindow.of(window)
    if window.is_empty:
        return F.lit(False)
    length = (window.end - window.start).days + 1
    return F.coalesce(F.floor(F.datediff(day, F.lit(window.start)) / F.lit(length)) == 0, F.lit(False))


def in_text_window(day: Column | str, window: DateWindow) -> Column:
    """Month-first text comparison of a day against ``MM-dd-yyyy`` bounds.

    The day is written as zero-padded ``MM-dd-yyyy`` and compared to the bound strings by code
    point, so the same season of other years is admitted and a window whose start text sorts
    after its end text admits nothing.
    """
    window = DateWindow.of(window)
    text = format_day(day, "MM-dd-yyyy")
    return text.isNotNull() & text.between(F.lit(window.start_text), F.lit(window.end_text))


def fold_label(text: Column | str) -> Column:
    """Fold a label for grouping spellings: drop accents, trim white space, lower-case.

    Compatibility decomposition (NFKD) splits accented letters into a base letter and a
    combining mark, and the marks are then removed. Spark has no Unicode normalisation
    built in, so this is an Arrow-batched pandas UDF; apply it after grouping, to distinct
    values only, to keep it off the per-trip path.
    """
    return _fold_udf(_col(text))


def _fold_one(value):
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    stripped = "".join(ch for ch in decomposed if not unicodedata.category(ch).startswith("M"))
    return stripped.strip().lower()


@F.pandas_udf(T.StringType())
def _fold_udf(values: pd.Series) -> pd.Series:
    return values.map(_fold_one, na_action="ignore")


def export_day(path: Column | str) -> Column:
    """The export day written in a landed file path ``.../yyyy/MM/dd/<file>``; NULL if absent."""
    c = _col(path)
    text = F.concat_ws(
        "-",
        F.regexp_extract(c, EXPORT_DAY_PATTERN, 1),
        F.regexp_extract(c, EXPORT_DAY_PATTERN, 2),
        F.regexp_extract(c, EXPORT_DAY_PATTERN, 3),
    )
    return F.try_to_date(text, "yyyy-MM-dd")
