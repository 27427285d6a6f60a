"""Base and curated layers: frames, jobs and the queries built on them.

Frames are lazy DataFrames over the topic records; jobs write them to the
layer tables. A job that covers all history rebuilds its tables; a daily job
(see :mod:`layerflow.plans.daily`) replaces only the partitions of its day.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from layerflow.operators.flatten import STAMP_COLUMNS
from layerflow.operators.quality import (
    DUPLICATE,
    ERROR_LOG_COLUMNS,
    MISSING_MANDATORY,
    check_groups,
    copy_groups,
    error_records,
    quality_chain,
)
from layerflow.plans.feeds import FEEDS, TARGETS, FeedSpec, TargetSpec, targets_from_rules
from layerflow.sources.messages import read_records, read_table
from layerflow.sources.tables import (
    Layout,
    run_layout,
    TableDef,
    create_table,
    error_log_def,
    replace_present_partitions,
    table_def_from_frame,
    write_all_partitions,
    write_partition,
    write_snapshot,
)

# Owner text of the error log's ``data_asset`` (``{feed}_{owner}``) when the
# caller names none.
DEFAULT_OWNER = "layerflow"


# ---------------------------------------------------------------- frames


def records_frame(spark: SparkSession, source_dir: str, feed: FeedSpec) -> DataFrame:
    """Topic records of a feed."""
    return read_records(spark, source_dir, feed.records_table)


def base_frame(spark: SparkSession, source_dir: str, feed: FeedSpec) -> DataFrame:
    """All base rows of a feed, every ingest day, repeats included."""
    return feed.flatten(records_frame(spark, source_dir, feed))


def kept_frame(spark: SparkSession, source_dir: str, target: TargetSpec) -> DataFrame:
    """Base rows that pass a target's mandatory and duplicate checks."""
    kept, _ = quality_chain(base_frame(spark, source_dir, FEEDS[target.feed]), target.mandatory)
    return kept


def curated_frame(spark: SparkSession, source_dir: str, target: TargetSpec | str) -> DataFrame:
    """A curated target over all history, as a lazy DataFrame."""
    spec = TARGETS[target] if isinstance(target, str) else target
    return spec.transform(kept_frame(spark, source_dir, spec))


def last_ingest_day(spark: SparkSession, source_dir: str, feeds: Sequence[FeedSpec]) -> dt.date:
    """Greatest ingest day among the records of the given feeds (one small aggregate)."""
    days = None
    for feed in feeds:
        d = records_frame(spark, source_dir, feed).select(F.max("ingest_day").alias("d"))
        days = d if days is None else days.unionByName(d)
    return days.agg(F.max("d")).first()[0]


# ---------------------------------------------------------------- table definitions


def base_table_def(spark: SparkSession, feed: FeedSpec) -> TableDef:
    """Definition of a feed's base table, derived from its flatten step."""
    empty = spark.createDataFrame([], "value binary, ingest_day date")
    return table_def_from_frame("base", feed.base_table, feed.flatten(empty), STAMP_COLUMNS)


def target_table_def(spark: SparkSession, target: TargetSpec) -> TableDef:
    """Definition of a curated table, derived from its transform."""
    feed = FEEDS[target.feed]
    empty = spark.createDataFrame([], _ddl(base_table_def(spark, feed)))
    return table_def_from_frame("curated", target.name, target.transform(empty), target.partition_columns)


def day_parts_def(spark: SparkSession, target: TargetSpec) -> TableDef:
    """Definition of the per-day parts table of a dashboard that splits by day."""
    feed = FEEDS[target.feed]
    empty = spark.createDataFrame([], _ddl(base_table_def(spark, feed)))
    return table_def_from_frame("curated", f"{target.name}_by_day", target.day_part(empty), STAMP_COLUMNS)


def _ddl(table: TableDef) -> str:
    return ", ".join(f"`{n}` {t}" for n, t in table.columns)


# ---------------------------------------------------------------- curate job


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder under ``path`` and read it back.

    Used for results that several writes share (the copy groups of a feed):
    they are computed once, and because the folder lies in the shared work
    root, the loss of an executor costs no recomputation of their lineage.
    Each call takes a folder of its own, so nothing earlier is replaced.
    """
    folder = f"{path}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


@contextmanager
def shared(spark: SparkSession, df: DataFrame, path: str) -> Iterator[DataFrame]:
    """:func:`stage` for results that only this job reads: the folder goes when the job ends."""
    folder = f"{path}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(folder)
    try:
        yield spark.read.parquet(folder)
    finally:
        made_here = spark._jvm.org.apache.hadoop.fs.Path(folder)
        made_here.getFileSystem(spark._jsc.hadoopConfiguration()).delete(made_here, True)


@dataclass(frozen=True)
class CurateReport:
    """What one curate run wrote: target rows and rejects by type."""

    feed: str
    run_date: dt.date
    target: str
    rows_written: int
    missing_mandatory: int
    duplicate: int

    def as_row(self) -> tuple:
        return (self.feed, self.run_date, self.target, self.rows_written, self.missing_mandatory, self.duplicate)


REPORT_DDL = (
    "feed string, run_date date, target string, rows_written bigint, missing_mandatory bigint, duplicate bigint"
)


def write_errors(
    spark: SparkSession,
    layout: Layout,
    rejects: DataFrame,
    feed: FeedSpec,
    target: TargetSpec,
    owner: str,
    run_date: dt.date,
    record_format: str,
) -> tuple[int, int]:
    """Write both kinds of reject of one target and day in one statement."""
    errors = error_records(rejects, feed.base_columns, target.name, feed.name, owner, run_date, record_format)
    obs = Observation(f"rejects_{target.name}")
    errors = errors.observe(
        obs,
        F.sum(F.when(F.col("error_type") == MISSING_MANDATORY, 1).otherwise(0)).alias("missing"),
        F.sum(F.when(F.col("error_type") == DUPLICATE, 1).otherwise(0)).alias("duplicate"),
    )
    values = {
        "target": target.name,
        "data_asset": f"{feed.name}_{owner}",
        "table_name": f"{feed.name}_base",
        "year": run_date.year,
        "month": run_date.month,
        "day": run_date.day,
    }
    write_partition(spark, errors, layout, error_log_def(), values)
    got = obs.get
    return int(got.get("missing") or 0), int(got.get("duplicate") or 0)


def curate_all_history(
    spark: SparkSession,
    layout: Layout,
    base: DataFrame,
    feed: FeedSpec,
    targets: Sequence[TargetSpec],
    run_date: dt.date,
    owner: str = DEFAULT_OWNER,
    record_format: str = "text",
    keep_day_parts: bool = True,
) -> list[CurateReport]:
    """Check and publish targets of one feed from all base history.

    The copy groups of the base table are computed once and shared by all
    targets. Each target's table is rebuilt and its rejects replace the
    error-log partition of ``run_date``. ``keep_day_parts`` keeps the
    per-day parts of dashboards for later daily runs on the same layout.

    The target's write mode decides what a partitioned table keeps:
    ``overwrite`` replaces the whole table, ``append`` replaces only the
    partitions the run has rows for, so other partitions stay and a rerun
    changes nothing. Dashboards are always replaced whole.
    """
    reports = []
    with shared(spark, copy_groups(base), f"{layout.root.rstrip('/')}/_staged/{feed.name}_copy_groups") as groups:
        for target in targets:
            kept, rejects = check_groups(groups, target.mandatory)
            missing, duplicate = write_errors(spark, layout, rejects, feed, target, owner, run_date, record_format)
            table = target_table_def(spark, target)
            create_table(spark, layout, table)
            if target.is_dashboard:
                written = write_dashboard_from_history(spark, layout, target, kept, table, keep_day_parts)
            elif target.write_mode == "overwrite":
                written = write_all_partitions(spark, target.transform(kept), layout, table)
            else:
                written = replace_present_partitions(spark, target.transform(kept), layout, table)
            reports.append(CurateReport(feed.name, run_date, target.name, written, missing, duplicate))
    return reports


def write_dashboard_from_history(
    spark: SparkSession,
    layout: Layout,
    target: TargetSpec,
    kept: DataFrame,
    table: TableDef,
    keep_day_parts: bool = True,
) -> int:
    """Rebuild a dashboard from all kept rows; returns its rows.

    With ``keep_day_parts``, a dashboard that splits by day also gets its
    per-day parts table rebuilt, so that later daily runs on the same layout
    can refresh it from the parts. A one-off run that no daily run follows
    can skip them.
    """
    if target.day_part is None or not keep_day_parts:
        return write_snapshot(spark, target.transform(kept), layout, table)
    parts = day_parts_def(spark, target)
    create_table(spark, layout, parts)
    write_all_partitions(spark, target.day_part(kept), layout, parts)
    return write_snapshot(spark, target.from_days(spark.table(layout.table("curated", parts.name))), layout, table)


def create_error_log(spark: SparkSession, layout: Layout) -> TableDef:
    """Create the shared error log if absent."""
    table = error_log_def()
    create_table(spark, layout, table)
    return table


def run_history_targets(
    spark: SparkSession,
    source_dir: str,
    target_names: Sequence[str],
    label: str,
    owner: str = DEFAULT_OWNER,
    record_format: str = "text",
) -> tuple[Layout, list[CurateReport]]:
    """Curate the named targets from all history into a fresh layout."""
    layout = run_layout(spark, label)
    create_error_log(spark, layout)
    by_feed: dict[str, list[TargetSpec]] = {}
    for name in target_names:
        by_feed.setdefault(TARGETS[name].feed, []).append(TARGETS[name])
    run_date = last_ingest_day(spark, source_dir, [FEEDS[f] for f in by_feed])
    reports = []
    for feed_name, targets in by_feed.items():
        feed = FEEDS[feed_name]
        reports += curate_all_history(
            spark,
            layout,
            base_frame(spark, source_dir, feed),
            feed,
            targets,
            run_date,
            owner,
            record_format,
            keep_day_parts=False,
        )
    return layout, reports


def _curated_query(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    layout, _ = run_history_targets(spark, source_dir, [name], name)
    return spark.table(layout.table("curated", name))


# ---------------------------------------------------------------- queries


def base_picture(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat-feed base table: one all-string row per message, stamped by ingest day.

    Flattens every record, writes the partitioned base table to a fresh run
    folder and returns it as read back.
    """
    return _base_query(spark, source_dir, FEEDS["picture"])


def base_asteroid(spark: SparkSession, source_dir: str) -> DataFrame:
    """Asteroid base table: one all-string row per object and close approach."""
    return _base_query(spark, source_dir, FEEDS["asteroid"])


def _base_query(spark: SparkSession, source_dir: str, feed: FeedSpec) -> DataFrame:
    layout = run_layout(spark, feed.base_table)
    table = base_table_def(spark, feed)
    create_table(spark, layout, table)
    write_all_partitions(spark, base_frame(spark, source_dir, feed), layout, table)
    return spark.table(layout.table("base", feed.base_table))


def curate_media_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checked and typed flat-feed records, rejects logged; read back from the table."""
    return _curated_query(spark, source_dir, "media_typed")


def curate_media_recent_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word-count dashboard over the five newest checked flat-feed records."""
    return _curated_query(spark, source_dir, "media_recent_stats")


def curate_approach_typed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checked and typed close approaches, rejects logged; read back from the table."""
    return _curated_query(spark, source_dir, "approach_typed")


def curate_hazard_approaches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checked approaches of potentially hazardous objects with a surrogate uuid."""
    return _curated_query(spark, source_dir, "hazard_approaches")


def curate_hazard_dashboard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reference id and uuid of every checked hazardous approach."""
    return _curated_query(spark, source_dir, "hazard_dashboard")


def error_log_all_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shared error log after all five targets ran over all history.

    The run date is the greatest ingest day of the records and the owner is
    :data:`DEFAULT_OWNER`; ``original_record`` is ``;``-joined text.
    """
    return _error_log_query(spark, source_dir, "text", "error_log_all_targets")


def error_log_json(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shared error log with each rejected record as a JSON object."""
    return _error_log_query(spark, source_dir, "json", "error_log_json")


def _error_log_query(spark: SparkSession, source_dir: str, record_format: str, label: str) -> DataFrame:
    """Check every feed once and write the rejects of all its targets; no curated table is built."""
    layout = run_layout(spark, label)
    create_error_log(spark, layout)
    run_date = last_ingest_day(spark, source_dir, list(FEEDS.values()))
    for feed in FEEDS.values():
        base = copy_groups(base_frame(spark, source_dir, feed))
        with shared(spark, base, f"{layout.root.rstrip('/')}/_staged/{feed.name}_copy_groups") as groups:
            for target in [t for t in TARGETS.values() if t.feed == feed.name]:
                _, rejects = check_groups(groups, target.mandatory)
                write_errors(spark, layout, rejects, feed, target, DEFAULT_OWNER, run_date, record_format)
    return spark.table(layout.table("error", "error_log")).select(*ERROR_LOG_COLUMNS)


def curate_target(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run every target named in ``target_rules`` from its feed's base table.

    Mandatory columns, partitions and write modes come from the rules table,
    transforms from the presets. Returns one report row per target.
    """
    specs = targets_from_rules(read_table(spark, source_dir, "target_rules"))
    layout = run_layout(spark, "curate_target")
    create_error_log(spark, layout)
    by_feed: dict[str, list[TargetSpec]] = {}
    for spec in specs.values():
        by_feed.setdefault(spec.feed, []).append(spec)
    run_date = last_ingest_day(spark, source_dir, [FEEDS[f] for f in by_feed])
    reports = []
    for feed_name, targets in by_feed.items():
        feed = FEEDS[feed_name]
        reports += curate_all_history(
            spark, layout, base_frame(spark, source_dir, feed), feed, targets, run_date, keep_day_parts=False
        )
    return spark.createDataFrame([r.as_row() for r in reports], REPORT_DDL)
