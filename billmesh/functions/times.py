"""Date and time column expressions for feed text and history timestamps.

Feed times are ISO 8601 text. The history stores the wall-clock time that was
written: a zone suffix is dropped, never converted, so every parsed value is a
``timestamp_ntz`` and no session time zone can shift it.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?\z"


def parse_wall_clock(col: Column) -> Column:
    """Parse ISO 8601 text to ``timestamp_ntz``, ignoring any zone; null if unparsable.

    The text must be a date, a 'T' and a time, and may end in ``Z``, ``+hh:mm`` or
    ``-hh:mm``; the cast drops that suffix without converting.
    """
    return F.when(col.rlike(_ISO_DATE_TIME), col.try_cast("timestamp_ntz"))


def text_date(col: Column) -> Column:
    """The date written before the first 'T' of an ISO text, with no zone conversion."""
    return F.substring_index(col, "T", 1).try_cast("date")


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end`` (truncated toward zero).

    ``datediff`` counts calendar-day boundaries (23:00 to 01:00 is 1); this
    counts elapsed time (23:00 to 01:00 is 0, 3.5 days is 3). The difference of
    times without a zone doesn't depend on the session's zone.
    """
    return F.extract(F.lit("DAY"), end.cast("timestamp_ntz") - start.cast("timestamp_ntz")).cast("bigint")
