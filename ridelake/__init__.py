"""Trip analytics on Spark: layered cleaning of ride-hailing trip logs and the daily trip report.

The package turns raw trip records (start and end times, category, places, distance and
purpose, all as text) into three stored layers:

* bronze: trips whose start parses to a calendar day inside a date window, raw values kept;
* silver: ISO day strings, whole-number distance, a default for a missing purpose;
* gold: one row per start day with trip counts by category and purpose and distance statistics.

Around that core it offers storage operations (whole-table overwrite, date-range replace,
incremental and streaming ingest), data-quality profiles, breakdowns of the report, graph
and approximate analytics, and small learned models over the trip history.

Every operator is a Spark ``Column`` or ``DataFrame`` function; the caller owns the session.
"""

from ridelake.schema import DateWindow

__all__ = ["DateWindow"]
