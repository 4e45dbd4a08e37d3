"""Points in time as numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterwatch.functions.text import as_col

DAY_MICROS = 86_400_000_000


def micros_of(time: Column | str) -> Column:
    """Microseconds from 1970 to a wall-clock time, whatever the session's time zone."""
    t = as_col(time)
    seconds = F.hour(t) * 3600 + F.minute(t) * 60 + F.extract(F.lit("SECOND"), t)
    return F.unix_date(F.to_date(t)).cast("long") * DAY_MICROS + (seconds * 1_000_000).cast("long")
