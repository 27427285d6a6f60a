"""Differences between two versions of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_diff(old: DataFrame, new: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rows that ``new`` holds more or less often than ``old``: (change, copies, columns).

    Rows are the same if all columns are equal, NULL equal to NULL. ``change``
    is ``added`` or ``removed``, ``copies`` the difference in numbers.

    ``within`` names columns that cut both tables into parts, such as their
    partition columns. Each part gets a checksum that doesn't depend on the
    order of rows, and only parts with different checksums are compared row by
    row; rows of the others are never shuffled.
    """
    columns = old.columns
    if sorted(columns) != sorted(new.columns):
        raise ValueError("both versions need the same columns")
    new = new.select(*columns)
    if within:
        names = [f"part_{i}" for i in range(len(within))]
        changed = F.broadcast(_changed_parts(old, new, within).toDF(*names))
        same = [F.col(column).eqNullSafe(F.col(name)) for column, name in zip(within, names, strict=True)]
        old, new = old.join(changed, same, "left_semi"), new.join(changed, same, "left_semi")
    rows = old.withColumn("copies", F.lit(-1)).unionByName(new.withColumn("copies", F.lit(1)))
    counted = rows.groupBy(*columns).agg(F.sum("copies").alias("copies")).filter("copies <> 0")
    change = F.when(F.col("copies") > 0, "added").otherwise("removed")
    return counted.select(change.alias("change"), F.abs("copies").alias("copies"), *columns)


def _changed_parts(old: DataFrame, new: DataFrame, within: Sequence[str]) -> DataFrame:
    """Parts whose rows differ, by their number and two sums of 64-bit hashes."""
    # Hashing skips NULLs, so the pattern of NULLs is hashed, too.
    nulls = F.concat(*(F.col(c).isNull().cast("int").cast("string") for c in old.columns))
    hashes = [F.xxhash64(nulls, *old.columns), F.xxhash64(*reversed(old.columns), nulls)]
    marks = [F.lit(1).cast("decimal(20,0)"), *(h.cast("decimal(20,0)") for h in hashes)]
    signed = [
        version.select(*within, *((mark * sign).alias(f"sum_{i}") for i, mark in enumerate(marks)))
        for version, sign in ((old, -1), (new, 1))
    ]
    sums = [F.sum(f"sum_{i}").alias(f"sum_{i}") for i in range(len(marks))]
    return signed[0].unionByName(signed[1]).groupBy(*within).agg(*sums).filter("sum_0 <> 0 or sum_1 <> 0 or sum_2 <> 0").select(*within)
