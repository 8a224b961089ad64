"""Column functions: parsing trip times and distances, labels, indicators and date windows."""

from ridelake.functions.columns import (
    documented_distance,
    export_day,
    fold_label,
    format_day,
    in_text_window,
    in_window,
    indicator,
    purpose_or_unknown,
    trip_day,
    trip_hour,
    whole_distance,
)

__all__ = [
    "documented_distance",
    "export_day",
    "fold_label",
    "format_day",
    "in_text_window",
    "in_window",
    "indicator",
    "purpose_or_unknown",
    "trip_day",
    "trip_hour",
    "whole_distance",
]
