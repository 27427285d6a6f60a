"""Publish all targets of a feed's day together.

A run that replaces its tables one after the other shows readers a mix of old
and new tables while it works, and for good if it stops. Here a run writes the
rows of all targets and their rejects as a *release*, to folders that no reader
looks into, and then adds one line per day to the feed's list of releases. That
line makes the day visible in every table at once:

```text
releases/asteroid/tables/approach_typed/release=.../year=/month=/day=/
releases/asteroid/tables/error_log/release=...
releases/asteroid/published/        (release, number, year, month, day)
```

For each day, readers see the rows of its latest release, so a day that was run
again is replaced as a whole, also where it has no rows any more. What a
stopped run wrote is never seen; the next run of the day writes its own.
Dashboards are kept by day and put together when they are read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.functions import serialize_record
from layerflow.operators.flatten import STAMP_COLUMNS
from layerflow.operators.quality import COPIES, check_groups, copy_groups, expand_copies
from layerflow.plans.feeds import ASTEROID, FEEDS, FeedSpec, TargetSpec, targets_from_rules
from layerflow.plans.layers import DEFAULT_OWNER, base_frame, day_parts_def, shared, target_table_def
from layerflow.sources.files import exists
from layerflow.sources.messages import read_table
from layerflow.sources.tables import ERROR_LOG, Layout, error_log_def, run_layout

PUBLISHED_DDL = "release string, number long, year int, month int, day int"


def _root(layout: Layout, feed: FeedSpec) -> str:
    return f"{layout.root.rstrip('/')}/releases/{feed.name}"


def _published(spark: SparkSession, layout: Layout, feed: FeedSpec) -> DataFrame:
    """The release that readers see of each day: at most one row per calendar day."""
    path = f"{_root(layout, feed)}/published"
    if not exists(spark, path):
        return spark.createDataFrame([], f"release string, {', '.join(f'{c} int' for c in STAMP_COLUMNS)}")
    listed = spark.read.schema(PUBLISHED_DDL).parquet(path)
    return listed.groupBy(*STAMP_COLUMNS).agg(F.max_by("release", "number").alias("release"))


def write_release(
    spark: SparkSession,
    layout: Layout,
    feed: FeedSpec,
    targets: Sequence[TargetSpec],
    base: DataFrame,
    release: str,
    owner: str = DEFAULT_OWNER,
) -> None:
    """Write the checked rows and rejects of ``base`` for all targets, unseen by readers.

    ``base`` may hold any number of days; rejects are filed under the day of
    their row.
    """
    root = f"{_root(layout, feed)}/tables"
    with shared(spark, copy_groups(base), f"{_root(layout, feed)}/_staged/{release}") as groups:
        for target in targets:
            kept, rejects = check_groups(groups, target.mandatory)
            if target.is_dashboard and target.day_part is None:
                raise ValueError(f"dashboard {target.name!r} does not split by day")
            rows = target.day_part(kept) if target.is_dashboard else target.transform(kept)
            _write_days(rows, f"{root}/{target.name}/release={release}")
            log = rejects.select(
                F.lit(target.name).alias("target"),
                F.lit(f"{feed.name}_{owner}").alias("data_asset"),
                F.lit(f"{feed.name}_base").alias("table_name"),
                "error_type",
                serialize_record(*feed.base_columns).alias("original_record"),
                *STAMP_COLUMNS,
                COPIES,
            )
            _write_days(expand_copies(log).drop(COPIES), f"{root}/{ERROR_LOG}/release={release}", "append")


def _write_days(rows: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    rows.hint("rebalance", *STAMP_COLUMNS).write.mode(mode).partitionBy(*STAMP_COLUMNS).parquet(folder)


def publish_release(spark: SparkSession, layout: Layout, feed: FeedSpec, release: str, days: DataFrame) -> None:
    """Show readers a complete release for ``days`` (year, month, day), in all tables at once.

    The list grows by a single file, which readers find whole or not at all.
    """
    path = f"{_root(layout, feed)}/published"
    last = spark.read.schema(PUBLISHED_DDL).parquet(path).agg(F.max("number")).first()[0] if exists(spark, path) else 0
    new = days.select(F.lit(release).alias("release"), F.lit((last or 0) + 1).cast("long").alias("number"), *STAMP_COLUMNS)
    new.distinct().coalesce(1).write.mode("append").parquet(path)


def publish_day(
    spark: SparkSession,
    layout: Layout,
    feed: FeedSpec,
    targets: Sequence[TargetSpec],
    base: DataFrame,
    day: dt.date,
    owner: str = DEFAULT_OWNER,
) -> None:
    """Check and publish one day of ``base`` for all targets in one go."""
    release = uuid.uuid4().hex
    write_release(spark, layout, feed, targets, base.filter(F.make_date(*STAMP_COLUMNS) == F.lit(day)), release, owner)
    stamp = spark.createDataFrame([(day.year, day.month, day.day)], ", ".join(f"{c} int" for c in STAMP_COLUMNS))
    publish_release(spark, layout, feed, release, stamp)


def read_released(spark: SparkSession, layout: Layout, feed: FeedSpec, table: TargetSpec | str) -> DataFrame:
    """What readers see of a target, or of the error log (``"error_log"``).

    Tables that are read with one call each may show different releases if a
    run publishes in between; :func:`read_all_released` takes them together.
    """
    return _visible(spark, layout, feed, table, _published(spark, layout, feed))


def read_all_released(
    spark: SparkSession, layout: Layout, feed: FeedSpec, targets: Sequence[TargetSpec]
) -> dict[str, DataFrame]:
    """All targets of a feed and its error log as of one moment."""
    rows = _published(spark, layout, feed).collect()
    seen = spark.createDataFrame(rows, f"{', '.join(f'{c} int' for c in STAMP_COLUMNS)}, release string")
    return {
        (t if isinstance(t, str) else t.name): _visible(spark, layout, feed, t, seen) for t in (*targets, ERROR_LOG)
    }


def _visible(spark: SparkSession, layout: Layout, feed: FeedSpec, table: TargetSpec | str, seen: DataFrame) -> DataFrame:
    if isinstance(table, str):
        name, shape = table, error_log_def()
    else:
        name, shape = table.name, day_parts_def(spark, table) if table.is_dashboard else target_table_def(spark, table)
    path = f"{_root(layout, feed)}/tables/{name}"
    schema = ", ".join(f"`{n}` {t}" for n, t in shape.columns)
    if exists(spark, path):
        stored = spark.read.schema(f"{schema}, release string").parquet(path)
        rows = stored.join(F.broadcast(seen), ["release", *STAMP_COLUMNS], "left_semi").select(*shape.column_names)
    else:
        rows = spark.createDataFrame([], schema)
    return table.from_days(rows) if isinstance(table, TargetSpec) and table.is_dashboard else rows


# ---------------------------------------------------------------- runnable job


def publish_busiest_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows that readers find while the asteroid feed's busiest day is published.

    The tables first hold every other day. A run of the day is stopped after it
    wrote one target (``stopped``); the day is then run to its end
    (``published``).
    """
    specs = targets_from_rules(read_table(spark, source_dir, "target_rules"))
    targets = [t for t in specs.values() if t.feed == ASTEROID.name]
    layout = run_layout(spark, "publish_day_at_once")
    on = F.make_date(*STAMP_COLUMNS)
    with shared(spark, base_frame(spark, source_dir, FEEDS["asteroid"]), f"{layout.root}/_staged/base") as base:
        days = base.groupBy(on.alias("day")).count().orderBy(F.desc("count"), F.desc("day"))
        day = days.first()["day"]
        others = base.filter(on != F.lit(day))
        write_release(spark, layout, ASTEROID, targets, others, "history")
        publish_release(spark, layout, ASTEROID, "history", others.select(*STAMP_COLUMNS))

        write_release(spark, layout, ASTEROID, targets[:1], base.filter(on == F.lit(day)), "stopped-run")
        stopped = _row_counts(spark, layout, targets, "stopped")
        publish_day(spark, layout, ASTEROID, targets, base, day)
        published = _row_counts(spark, layout, targets, "published")
    return spark.createDataFrame(stopped + published, "state string, table_name string, row_count long")


def _row_counts(spark: SparkSession, layout: Layout, targets: Sequence[TargetSpec], state: str) -> list[tuple]:
    found = read_all_released(spark, layout, ASTEROID, targets)
    return [(state, name, rows.count()) for name, rows in found.items()]
