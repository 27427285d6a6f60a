"""Filters, top-k and grouped statistics used by the dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerflow.functions import truncate_mean


def filter_flag(df: DataFrame, flag: Column) -> DataFrame:
    """Keep rows whose flag is true; false and NULL are dropped."""
    return df.filter(F.coalesce(flag, F.lit(False)))


def latest_n(df: DataFrame, order: Sequence[Column], n: int = 5) -> DataFrame:
    """The first ``n`` rows by ``order``; planned as a top-k, never a full sort.

    Each task keeps its own best ``n`` rows and only those meet in the final
    merge, so the work does not grow with a skewed key.
    """
    return df.orderBy(*order).limit(n)


def grouped_min_max_mean(df: DataFrame, key: Sequence[Column | str], measures: Sequence[str]) -> DataFrame:
    """Minimum, maximum and truncated mean of each measure per key.

    Columns come out as ``{m}_min`` for every measure, then ``{m}_max``, then
    ``{m}_average``. An empty input gives no rows.
    """
    aggs = (
        [F.min(m).alias(f"{m}_min") for m in measures]
        + [F.max(m).alias(f"{m}_max") for m in measures]
        + [truncate_mean(F.avg(m)).alias(f"{m}_average") for m in measures]
    )
    return df.groupBy(*key).agg(*aggs)


def presence_gate(frame: DataFrame, day: Column, first, last) -> DataFrame:
    """For every day from ``first`` to ``last``: rows on that day, and whether any.

    The calendar comes from ``sequence``, so days without rows appear with
    0; counting is one aggregate by day joined to a calendar that is bounded
    by the span, not by the data.
    """
    spark = frame.sparkSession
    calendar = spark.range(1).select(F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    counts = frame.groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    joined = calendar.join(counts, "day", "left")
    rows = F.coalesce("rows", F.lit(0)).cast("long")
    return joined.select("day", rows.alias("rows"), (rows > 0).alias("ok"))
