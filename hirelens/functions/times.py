"""Rental time parsing and durations.

Raw times are text in UTC wall time: ``YYYY-MM-DD``, a space or ``T``,
``HH:MM:SS`` and an optional ``.fraction``.  Anything else (``N/A``,
``not-a-time``, day-first dates, impossible dates) parses to null instead of
failing the job.  Parsing appends an explicit ``Z`` so the result is the same
instant whatever the session zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text form of a rental time.
RENTAL_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?$"


def parse_rental_time(col: Column | str) -> Column:
    """Text -> timestamp (UTC), or null when the text is not a rental time."""
    c = F.col(col) if isinstance(col, str) else col
    as_utc = F.concat(F.regexp_replace(c, "T", " "), F.lit("Z"))
    return F.when(c.rlike(RENTAL_TIME_PATTERN), as_utc.try_cast("timestamp"))


def duration_seconds(start: Column, end: Column) -> Column:
    """Whole-second difference: each endpoint is truncated to the second first."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def duration_hours(start: Column, end: Column) -> Column:
    """Rental duration in hours; negative values are kept, null if a side is null."""
    return duration_seconds(start, end).cast("double") / F.lit(3600.0)
