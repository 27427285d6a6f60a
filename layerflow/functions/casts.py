"""Typing expressions for the curated layer.

Every cast is a ``try_`` form: a value that cannot be typed becomes NULL
instead of failing the job, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from layerflow.functions._util import as_col

# Shapes a lenient date may take: a four-digit year, optionally a month and a
# day (padding optional), and after the day any text starting with a space or T.
LENIENT_DATE_PATTERN = r"(?s)^\s*[0-9]{4}(-[0-9]{1,2}(-[0-9]{1,2}([ T].*)?)?)?\s*$"

# A decimal number as JSON or people write it: no type suffix, no hexadecimal, no name.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def to_double(text: Column | str) -> Column:
    """64-bit float from the text of a decimal number; ``429f`` or ``0x1p3`` give NULL."""
    c = as_col(text)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def lenient_date(text: Column | str) -> Column:
    """Read a date leniently: ``2023``, ``2023-6-2``, ``2024-03-05T10:00``.

    Surrounding spaces are ignored; impossible dates (``2023-02-30``) and any
    other text give NULL.
    """
    c = as_col(text)
    return F.when(c.rlike(LENIENT_DATE_PATTERN), F.trim(c).try_cast("date"))


def strict_date(text: Column | str) -> Column:
    """Parse exactly ``yyyy-MM-dd``; anything else gives NULL."""
    return F.try_to_date(as_col(text), "yyyy-MM-dd")


def to_int32(text: Column | str) -> Column:
    """32-bit integer from text; spaces around and leading zeros are allowed.

    Fractions, other text and values outside the int range give NULL.
    """
    return as_col(text).try_cast("int")


def to_bigint(text: Column | str) -> Column:
    """64-bit integer from text, NULL when the text is not an integer."""
    return as_col(text).try_cast("bigint")


def round_magnitude(text: Column | str) -> Column:
    """Nearest 32-bit float, then its exact value rounded half up to one place.

    The float is rounded, not the decimal text, so ``10.45`` gives 10.4: the
    float nearest to 10.45 lies just below it. Text that is not a number, NaN
    included, gives NULL.
    """
    c = as_col(text)
    return F.when(c.rlike(NUMBER_PATTERN), F.round(c.try_cast("float"), 1)).cast("float")


def round_magnitude_text(text: Column | str) -> Column:
    """The number that the text states, rounded half up to one place, as a 32-bit float.

    ``10.45`` gives 10.5, where :func:`round_magnitude` gives 10.4. Numbers
    that a decimal of 38 digits can't hold exactly enough are rounded as floats.
    """
    c = as_col(text)
    exact = F.coalesce(*(F.round(F.trim(c).try_cast(f"decimal(38,{places})"), 1).cast("float") for places in (30, 15)))
    return F.when(round_magnitude(c).isNotNull(), F.coalesce(exact, round_magnitude(c)))


def to_flag(text: Column | str) -> Column:
    """Boolean from text, after trimming and ignoring case.

    ``true t yes y 1`` give true, ``false f no n 0`` give false and anything
    else gives NULL.
    """
    return as_col(text).try_cast("boolean")


def truncate_mean(mean: Column | str) -> Column:
    """A mean truncated toward zero, as an int (3.7 gives 3, -3.7 gives -3)."""
    return as_col(mean).cast("int")
