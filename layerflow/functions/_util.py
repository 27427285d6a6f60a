"""Small helpers shared by the expression modules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c: Column | str) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and use it several times in ``body(value)``.

    Catalyst copies an expression into every place that refers to it, so an
    expensive one (a JSON parse) used twice would run twice per row. Binding
    it as the lambda variable of a one-element ``transform`` evaluates it
    once.
    """
    return F.transform(F.array(value), body).getItem(0)
