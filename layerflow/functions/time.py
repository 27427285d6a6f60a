"""Calendar expressions that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from layerflow.functions._util import as_col

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, whatever ``spark.sql.session.timeZone`` is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_month(ts: Column | str) -> Column:
    """UTC month of a timestamp as ``yyyy-MM`` text."""
    return F.date_format(utc_day(ts), "yyyy-MM")


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour of a timestamp, as a timestamp."""
    micros_per_hour = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(as_col(ts)) / F.lit(micros_per_hour)) * F.lit(micros_per_hour))
