"""Data-quality checks with quarantine.

A checked table is split into kept rows and rejects; nothing is lost, so
kept rows plus rejects always equal the input rows.

All checks run on *copy groups*: one row per distinct input row with the
number of identical copies. Grouping is a hash aggregate with a map-side
partial step, so a group holding a third of all rows is collapsed before
the shuffle instead of landing whole in one task. Identical rows pass or
fail a NULL test together, so one grouping serves every target of a feed:

* a group with a NULL mandatory value yields ``copies`` missing rejects;
* any other group yields one kept row and ``copies - 1`` duplicate rejects.

Rejects are expanded back to one row per copy only at the end, after they
are projected to the narrow error-log shape, and very large groups are
expanded in chunks spread over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from layerflow.functions import record_json, serialize_record
from layerflow.operators.flatten import stamp_literal

COPIES = "copies"
MISSING_MANDATORY = "missing_mandatory"
DUPLICATE = "duplicate"

# Copies of one reject group that are expanded together; chunks are spread over tasks.
EXPAND_CHUNK_ROWS = 10_000

ERROR_LOG_COLUMNS = (
    "target",
    "data_asset",
    "table_name",
    "error_type",
    "original_record",
    "year",
    "month",
    "day",
)


def any_null(columns: Sequence[str]) -> Column:
    """True when any listed column is NULL; ``""`` is not NULL. Never NULL itself."""
    if not columns:
        return F.lit(False)
    cond = F.col(columns[0]).isNull()
    for c in columns[1:]:
        cond = cond | F.col(c).isNull()
    return cond


def copy_groups(df: DataFrame) -> DataFrame:
    """One row per distinct row of ``df`` (NULL equal to NULL) with its ``copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES))


def mandatory_split(df: DataFrame, mandatory: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows with no NULL in ``mandatory``, and the others; copies kept on both sides.

    Two filters over one scan with no shuffle; because the test is never NULL
    the two sides partition the input exactly.
    """
    miss = any_null(mandatory)
    return df.filter(~miss), df.filter(miss)


def duplicate_split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct rows, and the surplus copies (``n - 1`` of each group of ``n``)."""
    groups = copy_groups(df)
    kept = groups.drop(COPIES)
    surplus = expand_copies(
        groups.filter(F.col(COPIES) > 1).withColumn(COPIES, F.col(COPIES) - 1), COPIES
    ).drop(COPIES)
    return kept, surplus


def check_groups(
    groups: DataFrame,
    mandatory: Sequence[str],
    missing_label: str = MISSING_MANDATORY,
    duplicate_label: str = DUPLICATE,
) -> tuple[DataFrame, DataFrame]:
    """Mandatory check, then duplicate check, on copy groups.

    Returns the kept rows (input columns) and the reject groups: input
    columns, ``error_type`` and ``copies``, the number of reject rows each
    group stands for. Expand with :func:`expand_copies` once projected.
    """
    columns = [c for c in groups.columns if c != COPIES]
    miss = any_null(mandatory)
    kept = groups.filter(~miss).select(*columns)
    rejects = groups.select(
        *columns,
        F.when(miss, F.lit(missing_label)).otherwise(F.lit(duplicate_label)).alias("error_type"),
        F.when(miss, F.col(COPIES)).otherwise(F.col(COPIES) - 1).alias(COPIES),
    ).filter(F.col(COPIES) > 0)
    return kept, rejects


def reject_counts(mandatory: Sequence[str]) -> tuple[Column, Column]:
    """Aggregates over copy groups: the reject rows of either kind that :func:`check_groups` gives for them.

    First those with a missing mandatory value, then the surplus copies. As
    they are plain aggregates, one reading of the groups counts the rejects of
    several targets.
    """
    miss = any_null(mandatory)
    missing = F.sum(F.when(miss, F.col(COPIES)).otherwise(0)).alias(MISSING_MANDATORY)
    duplicate = F.sum(F.when(miss, 0).otherwise(F.col(COPIES) - 1)).alias(DUPLICATE)
    return missing, duplicate


def quality_chain(df: DataFrame, mandatory: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Kept rows and reject groups of ``df`` under one target's mandatory columns."""
    return check_groups(copy_groups(df), mandatory)


def expand_copies(df: DataFrame, count_col: str = COPIES, chunk_rows: int = EXPAND_CHUNK_ROWS) -> DataFrame:
    """Repeat each row ``count_col`` times; rows with a count of 0 or less vanish.

    Every group is cut into chunks of at most ``chunk_rows`` copies and the
    chunks are dealt out by hash over a fixed number of tasks before they are
    expanded, so no task has to emit a whole hot group.
    """
    n = F.col(count_col).cast("long")
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.filter(n > 0)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk_rows))))
        .repartition(tasks, F.xxhash64(*df.columns), F.col("_chunk"))
        .withColumn("_len", F.least(F.lit(chunk_rows).cast("long"), n - F.col("_chunk") * chunk_rows))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_len"))))
        .drop("_chunk", "_len", "_copy")
    )


def error_records(
    rejects: DataFrame,
    record_columns: Sequence[str],
    target: str,
    feed: str,
    owner: str,
    run_date: dt.date,
    record_format: str = "text",
) -> DataFrame:
    """Reject groups in the shape of the shared error log, one row per rejected copy.

    ``data_asset`` is ``{feed}_{owner}`` and ``table_name`` is ``{feed}_base``;
    ``year``, ``month`` and ``day`` are the run date. ``original_record`` joins
    the base row's columns with ``;`` skipping NULLs (``record_format="text"``)
    or is a JSON object with one member per column (``"json"``).
    """
    if record_format == "text":
        record = serialize_record(*record_columns)
    elif record_format == "json":
        record = record_json(*record_columns)
    else:
        raise ValueError(f"unknown record format {record_format!r}")
    narrow = rejects.select(
        F.lit(target).alias("target"),
        F.lit(f"{feed}_{owner}").alias("data_asset"),
        F.lit(f"{feed}_base").alias("table_name"),
        F.col("error_type"),
        record.alias("original_record"),
        *stamp_literal(run_date),
        F.col(COPIES),
    )
    return expand_copies(narrow, COPIES).select(*ERROR_LOG_COLUMNS)


def key_audit(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Declared-key violations: key values that repeat or have a NULL part.

    One row per such value with ``n``, its number of rows; NULL groups with
    NULL. The audited rows are not changed.
    """
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter((F.col("n") > 1) | any_null(key))
