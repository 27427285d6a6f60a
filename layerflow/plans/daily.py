"""Daily runs of a feed, backfills and reruns.

A daily run of feed ``f`` for day ``d``:

1. lands the records available on ``f``'s stream (resuming its checkpoint);
2. gate: fails, writing nothing further, when landing holds no rows for ``d``;
3. flattens day ``d`` of landing into the base table, replacing that partition;
4. gate: fails when the base partition is empty;
5. runs every target of ``f``. Partitioned targets check and type only the
   base rows of ``d`` and replace their partition ``d``. Dashboards cover
   all days up to ``d`` and are replaced whole; one that splits by day
   (see :mod:`layerflow.plans.feeds`) stores day ``d``'s part and is rebuilt
   from the parts of all days, so no history is grouped again. Rejects are
   those of day ``d``'s base rows. Each target replaces its own error-log
   partitions for ``d`` in one statement.

Every write replaces exactly what the run owns, so running a day again
leaves the tables as they were and touches no other partition.

The base step and each target can also run on their own for one day
(:func:`base_day`, :func:`curate_day`), to repair one table.

A backfill gives the layers the state that daily runs over a range of days in
order would leave, and the same per-day report, but works through many days at
once: copy groups never span two ingest days (the stamp is part of a row), so
the checks of all days of a pass are one grouping, and per-day figures are
aggregates by stamp. It replaces only partitions of its range.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from layerflow.functions import serialize_record
from layerflow.operators.flatten import STAMP_COLUMNS
from layerflow.operators.quality import (
    COPIES,
    DUPLICATE,
    MISSING_MANDATORY,
    check_groups,
    copy_groups,
    expand_copies,
    reject_counts,
)
from layerflow.plans.feeds import FEEDS, FeedSpec, TargetSpec, base_row_count, targets_from_rules
from layerflow.plans.layers import (
    DEFAULT_OWNER,
    REPORT_DDL,
    CurateReport,
    base_table_def,
    day_parts_def,
    shared,
    stage,
    create_error_log,
    target_table_def,
    write_errors,
)
from layerflow.sources.landing import landed_days, read_landing_root
from layerflow.sources.messages import RECORD_SCHEMA, read_records, read_table
from layerflow.sources.tables import (
    Layout,
    TableDef,
    create_table,
    date_partition,
    describe_tables,
    drop_layer,
    error_log_def,
    replace_days,
    run_layout,
    write_partition,
    write_snapshot,
)
from layerflow.streaming import jobs
from layerflow.streaming.sources import table_stream


class GateFailed(RuntimeError):
    """A day's landing or base partition holds no rows."""


def _stamp_is(day: dt.date):
    return (F.col("year") == day.year) & (F.col("month") == day.month) & (F.col("day") == day.day)


def _stamp_upto(day: dt.date):
    return F.make_date("year", "month", "day") <= F.lit(day)


def landing_root(layout: Layout, feed: FeedSpec) -> str:
    return f"{layout.root.rstrip('/')}/landing/{feed.name}"


def create_layer_tables(spark: SparkSession, layout: Layout, targets: Sequence[TargetSpec]) -> list[tuple[str, str]]:
    """Create databases and all base, curated and error tables if absent."""
    names = []
    for feed in FEEDS.values():
        create_table(spark, layout, base_table_def(spark, feed))
        names.append(("base", feed.base_table))
    for target in targets:
        create_table(spark, layout, target_table_def(spark, target))
        names.append(("curated", target.name))
    create_error_log(spark, layout)
    names.append(("error", "error_log"))
    return names


def land_feed(
    spark: SparkSession,
    layout: Layout,
    feed: FeedSpec,
    records: DataFrame,
    timeout_s: float = jobs.DEFAULT_TIMEOUT_S,
) -> int:
    """Land every record available on the feed's stream; returns rows landed."""
    root = landing_root(layout, feed)
    return jobs.land(records, root, f"{layout.root.rstrip('/')}/_checkpoints/landing/{feed.name}", timeout_s)


def base_day(spark: SparkSession, layout: Layout, feed: FeedSpec, day: dt.date) -> int:
    """Rebuild one day's base partition from what has landed; returns rows written.

    Fails, leaving the partition alone, when nothing has landed for the day.
    """
    landed = read_landing_root(spark, landing_root(layout, feed)).filter(F.col("ingest_day") == F.lit(day))
    if landed.isEmpty():
        raise GateFailed(f"no landed {feed.name} records for {day}")
    return write_partition(spark, feed.flatten(landed), layout, base_table_def(spark, feed), date_partition(day))


def _base_groups(spark: SparkSession, layout: Layout, feed: FeedSpec, day: dt.date):
    """Copy groups of one day's stored base rows, shared by the targets of one job."""
    base = spark.table(layout.table("base", feed.base_table)).filter(_stamp_is(day))
    return shared(spark, copy_groups(base), f"{layout.root.rstrip('/')}/_staged/{feed.name}_{day.isoformat()}")


def curate_day(
    spark: SparkSession, layout: Layout, target: TargetSpec, day: dt.date, owner: str = DEFAULT_OWNER
) -> CurateReport:
    """Run one target for one day from the stored base table.

    Replaces the target's partition of the day and its rejects of the day in
    the error log. Base rows, other targets and other days stay as they are,
    and other targets may run at the same time.
    """
    with _base_groups(spark, layout, FEEDS[target.feed], day) as groups:
        return _publish_day(spark, layout, target, day, groups, owner)


def _publish_day(
    spark: SparkSession, layout: Layout, target: TargetSpec, day: dt.date, groups: DataFrame, owner: str
) -> CurateReport:
    feed = FEEDS[target.feed]
    table = target_table_def(spark, target)
    create_table(spark, layout, table)
    kept, rejects = check_groups(groups, target.mandatory)
    if target.is_dashboard:
        written = _refresh_dashboard(spark, layout, target, table, kept, day)
    else:
        written = write_partition(spark, target.transform(kept), layout, table, date_partition(day))
    missing, duplicate = write_errors(spark, layout, rejects, feed, target, owner, day, "text")
    return CurateReport(feed.name, day, target.name, written, missing, duplicate)


def daily_run(
    spark: SparkSession,
    layout: Layout,
    feed: FeedSpec,
    targets: Sequence[TargetSpec],
    run_date: dt.date,
    records: DataFrame | None = None,
    owner: str = DEFAULT_OWNER,
    timeout_s: float = jobs.DEFAULT_TIMEOUT_S,
) -> list[CurateReport]:
    """One day's run of a feed end to end; returns one report per target.

    ``records`` is the feed's record stream, landed within ``timeout_s``;
    without it the landing step is skipped and the landing set is used as it is.
    """
    if records is not None:
        land_feed(spark, layout, feed, records, timeout_s)
    if base_day(spark, layout, feed, run_date) == 0:
        raise GateFailed(f"no {feed.name} base rows for {run_date}")
    with _base_groups(spark, layout, feed, run_date) as groups:
        return [_publish_day(spark, layout, target, run_date, groups, owner) for target in targets]


def _refresh_dashboard(
    spark: SparkSession, layout: Layout, target: TargetSpec, table: TableDef, day_kept: DataFrame, run_date: dt.date
) -> int:
    """Rebuild a dashboard as it stands after ``run_date``; returns its rows.

    A dashboard that splits by day stores the part of ``run_date`` (replacing
    that partition, so a rerun changes nothing) and is rebuilt from the
    parts of all days up to ``run_date``. Any other dashboard re-checks all
    base history up to the run day.
    """
    if target.day_part is not None:
        parts = day_parts_def(spark, target)
        create_table(spark, layout, parts)
        write_partition(spark, target.day_part(day_kept), layout, parts, date_partition(run_date))
        upto = spark.table(layout.table("curated", parts.name)).filter(_stamp_upto(run_date))
        return write_snapshot(spark, target.from_days(upto), layout, table)
    base = spark.table(layout.table("base", FEEDS[target.feed].base_table))
    kept, _ = check_groups(copy_groups(base.filter(_stamp_upto(run_date))), target.mandatory)
    return write_snapshot(spark, target.transform(kept), layout, table)


# ---------------------------------------------------------------- backfill

# Days that a backfill works through at once. A stopped backfill repeats at
# most one pass; each pass has fixed costs per table.
DAYS_PER_PASS = 400

FINISHED_DDL = f"{REPORT_DDL}, pass_until date"


def backfill_feed(
    spark: SparkSession,
    layout: Layout,
    feed: FeedSpec,
    targets: Sequence[TargetSpec],
    since: dt.date | None = None,
    until: dt.date | None = None,
    owner: str = DEFAULT_OWNER,
    days_per_pass: int = DAYS_PER_PASS,
    name: str | None = None,
    max_passes: int | None = None,
) -> DataFrame:
    """Layers as daily runs of every landed day from ``since`` to ``until`` would leave them.

    Works through the range in order, ``days_per_pass`` days at a time, and
    replaces only partitions of those days; dashboards then cover all days,
    later ones included. A backfill with a ``name`` can be stopped at any time
    (or by ``max_passes``): called again with that name and range, it goes on
    after its last finished pass. Days whose landing or base partition is
    empty are skipped. Returns the report of the finished passes: one row per
    (run day, target).
    """
    create_layer_tables(spark, layout, targets)
    finished = f"{layout.root.rstrip('/')}/_backfills/{name or uuid.uuid4().hex}/{feed.name}"
    landed = read_landing_root(spark, landing_root(layout, feed))
    days = landed_days(spark, landing_root(layout, feed))
    landed_first, landed_last = days.agg(F.min("ingest_day"), F.max("ingest_day")).first()
    if landed_first is None:
        return spark.createDataFrame([], REPORT_DDL)
    start, last = max(since or landed_first, landed_first), min(until or landed_last, landed_last)
    done = _finished_passes(spark, finished).agg(F.max("pass_until")).first()[0]
    if done is not None:
        start = done + dt.timedelta(days=1)
    passes = 0
    while start <= last and passes != max_passes:
        end = min(start + dt.timedelta(days=days_per_pass - 1), last)
        _backfill_pass(spark, layout, feed, targets, landed, start, end, owner, finished)
        start, passes = end + dt.timedelta(days=1), passes + 1
    for target in targets:
        if target.is_dashboard:
            parts = spark.table(layout.table("curated", day_parts_def(spark, target).name))
            write_snapshot(spark, target.from_days(parts), layout, target_table_def(spark, target))
    return _finished_passes(spark, finished).drop("pass_until")


def _finished_passes(spark: SparkSession, path: str) -> DataFrame:
    """Reports of a backfill's finished passes; none when it is new."""
    try:
        return spark.read.schema(FINISHED_DDL).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], FINISHED_DDL)


def _backfill_pass(
    spark: SparkSession,
    layout: Layout,
    feed: FeedSpec,
    targets: Sequence[TargetSpec],
    landed: DataFrame,
    first: dt.date,
    last: dt.date,
    owner: str,
    finished: str,
) -> None:
    """Replace the days ``first`` to ``last`` in every table, then add their report to ``finished``."""
    in_pass = F.make_date("year", "month", "day").between(F.lit(first), F.lit(last))
    base_def = base_table_def(spark, feed)
    days = landed.filter(F.col("ingest_day").between(F.lit(first), F.lit(last)))
    replace_days(spark, feed.flatten(days), layout, base_def, first, last)
    if not targets:
        return
    base = spark.table(layout.table("base", feed.base_table)).filter(in_pass)
    stored = {}
    with shared(spark, copy_groups(base), f"{layout.root.rstrip('/')}/_staged/{feed.name}_backfill") as groups:
        for target in targets:
            kept, rejects = check_groups(groups, target.mandatory)
            if target.is_dashboard:
                stored[target.name] = _backfill_parts(spark, layout, target, kept, first, last)
            else:
                replace_days(spark, target.transform(kept), layout, target_table_def(spark, target), first, last)
                stored[target.name] = spark.table(layout.table("curated", target.name)).filter(in_pass)
            _write_backfill_errors(spark, layout, rejects, feed, target, owner, first, last)
        report = _backfill_report(feed, targets, groups, stored).withColumn("pass_until", F.lit(last))
        report.coalesce(1).write.mode("append").parquet(finished)


def _backfill_report(
    feed: FeedSpec, targets: Sequence[TargetSpec], groups: DataFrame, stored: dict[str, DataFrame]
) -> DataFrame:
    """What daily runs over the days of ``groups`` would report, one row per day and target.

    ``stored`` has each target's table of these days, or a dashboard's parts of
    all days: its rows after a day are the parts up to that day. The
    recent-records dashboard has one row once any row is kept; the hazard
    dashboard has one row per kept hazardous approach.
    """
    run_date = F.make_date("year", "month", "day").alias("run_date")
    checks = F.array(*[F.struct(F.lit(t.name).alias("target"), *reject_counts(t.mandatory)) for t in targets])
    checked = groups.groupBy(run_date).agg(checks.alias("checks")).select("run_date", F.inline("checks"))
    counts = [
        rows.groupBy(run_date).agg(F.count(F.lit(1)).alias("rows")).withColumn("target", F.lit(name))
        for name, rows in stored.items()
    ]
    days = checked.join(reduce(DataFrame.unionByName, counts), ["target", "run_date"], "full")
    rows = F.coalesce("rows", F.lit(0))
    upto = Window.partitionBy("target").orderBy("run_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum(rows).over(upto)
    written = (
        F.when(F.col("target") == "media_recent_stats", F.least(total, F.lit(1)))
        .when(F.col("target").isin([t.name for t in targets if t.is_dashboard]), total)
        .otherwise(rows)
    )
    return (
        days.withColumn("rows_written", written)
        .filter(F.col(MISSING_MANDATORY).isNotNull())
        .select(F.lit(feed.name).alias("feed"), "run_date", "target", "rows_written", MISSING_MANDATORY, DUPLICATE)
    )


def _backfill_parts(
    spark: SparkSession, layout: Layout, target: TargetSpec, kept: DataFrame, first: dt.date, last: dt.date
) -> DataFrame:
    """Store a dashboard's parts of the days; returns the parts of all days."""
    if target.day_part is None:
        raise ValueError(f"dashboard {target.name!r} does not split by day, so it can't be backfilled")
    parts = day_parts_def(spark, target)
    create_table(spark, layout, parts)
    replace_days(spark, target.day_part(kept), layout, parts, first, last)
    return spark.table(layout.table("curated", parts.name))


def _write_backfill_errors(
    spark: SparkSession,
    layout: Layout,
    rejects: DataFrame,
    feed: FeedSpec,
    target: TargetSpec,
    owner: str,
    first: dt.date,
    last: dt.date,
) -> None:
    """Rejects of every day, filed under the day of their base row, in one write.

    A daily run stamps its rejects with its run day, which is the day of the
    base rows it checks, so the backfill files each reject under its row's
    own stamp.
    """
    place = {"target": target.name, "data_asset": f"{feed.name}_{owner}", "table_name": f"{feed.name}_base"}
    record = serialize_record(*feed.base_columns).alias("original_record")
    narrow = rejects.select("error_type", record, *STAMP_COLUMNS, F.col(COPIES))
    errors = expand_copies(narrow, COPIES).withColumns({k: F.lit(v) for k, v in place.items()})
    replace_days(spark, errors, layout, error_log_def(), first, last, place)


# ---------------------------------------------------------------- runnable jobs


def _feed_targets(spark: SparkSession, source_dir: str) -> dict[str, list[TargetSpec]]:
    specs = targets_from_rules(read_table(spark, source_dir, "target_rules"))
    by_feed: dict[str, list[TargetSpec]] = {f: [] for f in FEEDS}
    for spec in specs.values():
        by_feed[spec.feed].append(spec)
    return by_feed


def _record_stream(spark: SparkSession, source_dir: str, feed: FeedSpec) -> DataFrame:
    return table_stream(spark, source_dir, feed.records_table, RECORD_SCHEMA)


def last_runnable_day(spark: SparkSession, source_dir: str, feed: FeedSpec) -> dt.date:
    """Greatest ingest day whose records yield base rows, so both gates pass."""
    recs = read_records(spark, source_dir, feed.records_table)
    runnable = recs.filter(base_row_count(feed.name) > 0)
    return runnable.agg(F.max("ingest_day")).first()[0]


def backfill(spark: SparkSession, source_dir: str, layout: Layout, owner: str = DEFAULT_OWNER) -> DataFrame:
    """Land both feeds and backfill every day; returns the per-day report."""
    by_feed = _feed_targets(spark, source_dir)
    create_layer_tables(spark, layout, [t for ts in by_feed.values() for t in ts])
    reports = []
    for name, targets in by_feed.items():
        feed = FEEDS[name]
        land_feed(spark, layout, feed, _record_stream(spark, source_dir, feed))
        reports.append(backfill_feed(spark, layout, feed, targets, owner=owner))
    return reports[0].unionByName(reports[1])


def backfill_all_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both feeds run day by day over the whole span; one report row per feed, day and target."""
    return backfill(spark, source_dir, run_layout(spark, "backfill_all_days"))


def error_counts_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rejected rows per target, error type and run day in the error log a backfill leaves."""
    layout = run_layout(spark, "error_counts_by_day")
    backfill(spark, source_dir, layout)
    log = spark.table(layout.table("error", "error_log"))
    return log.groupBy(
        "target", "error_type", F.make_date("year", "month", "day").alias("run_day")
    ).agg(F.count(F.lit(1)).alias("rejects"))


def daily_feed_run(spark: SparkSession, source_dir: str, feed_name: str = "asteroid") -> DataFrame:
    """The last day's run of a feed, after the days before it were run.

    Lands the feed, backfills every day before the greatest ingest day that
    passes both gates, then runs that day end to end and returns its report,
    one row per target.
    """
    feed = FEEDS[feed_name]
    targets = _feed_targets(spark, source_dir)[feed_name]
    layout = run_layout(spark, f"daily_{feed_name}")
    create_layer_tables(spark, layout, targets)
    land_feed(spark, layout, feed, _record_stream(spark, source_dir, feed))
    last = last_runnable_day(spark, source_dir, feed)
    backfill_feed(spark, layout, feed, targets, until=last - dt.timedelta(days=1))
    reports = daily_run(spark, layout, feed, targets, last, _record_stream(spark, source_dir, feed))
    return spark.createDataFrame([r.as_row() for r in reports], REPORT_DDL)


BACKFILL_RANGE = (dt.date(2024, 3, 1), dt.date(2024, 3, 31))


def backfill_day_range(
    spark: SparkSession, source_dir: str, since: dt.date = BACKFILL_RANGE[0], until: dt.date = BACKFILL_RANGE[1]
) -> DataFrame:
    """Fill a gap of days on live layers, stopped midway and resumed; rows per table and day afterwards."""
    layout = run_layout(spark, "backfill_day_range")
    one_day = dt.timedelta(days=1)
    half = (until - since).days // 2 + 1
    for feed_name, targets in _feed_targets(spark, source_dir).items():
        feed = FEEDS[feed_name]
        land_feed(spark, layout, feed, _record_stream(spark, source_dir, feed))
        backfill_feed(spark, layout, feed, targets, until=since - one_day)
        backfill_feed(spark, layout, feed, targets, since=until + one_day)
        for max_passes in (1, None):
            backfill_feed(
                spark, layout, feed, targets, since, until, days_per_pass=half, name="gap", max_passes=max_passes
            )
    tables = [("base", f.base_table) for f in FEEDS.values()] + [("error", "error_log")]
    tables += [("curated", t.name) for ts in _feed_targets(spark, source_dir).values() for t in ts]
    counts = []
    for layer, name in tables:
        rows = spark.table(layout.table(layer, name))
        stamp = [F.col(c) if c in rows.columns else F.lit(None).cast("int").alias(c) for c in STAMP_COLUMNS]
        counts.append(rows.select(F.lit(name).alias("table_name"), *stamp))
    return reduce(DataFrame.unionByName, counts).groupBy("table_name", *STAMP_COLUMNS).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def base_day_step(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the busiest day of the picture base table from landing; returns that partition."""
    feed = FEEDS["picture"]
    layout = run_layout(spark, "base_day_step")
    land_feed(spark, layout, feed, _record_stream(spark, source_dir, feed))
    backfill_feed(spark, layout, feed, [])
    landed = read_landing_root(spark, landing_root(layout, feed))
    day = _busiest(landed.select("ingest_day"))
    base_day(spark, layout, feed, day)
    return spark.table(layout.table("base", feed.base_table)).filter(_stamp_is(day))


def curate_day_step(spark: SparkSession, source_dir: str, target_name: str = "approach_typed") -> DataFrame:
    """Run one target for its busiest day on layers that hold every day; returns that partition."""
    specs = {t.name: t for ts in _feed_targets(spark, source_dir).values() for t in ts}
    target = specs[target_name]
    feed = FEEDS[target.feed]
    layout = run_layout(spark, "curate_day_step")
    land_feed(spark, layout, feed, _record_stream(spark, source_dir, feed))
    backfill_feed(spark, layout, feed, [t for t in specs.values() if t.feed == feed.name])
    day = _busiest(spark.table(layout.table("base", feed.base_table)).select(F.make_date(*STAMP_COLUMNS)))
    curate_day(spark, layout, target, day)
    return spark.table(layout.table("curated", target.name)).filter(_stamp_is(day))


def _busiest(days: DataFrame) -> dt.date:
    """The value with the most rows in a column of days, the latest on a tie."""
    return days.toDF("day").groupBy("day").count().orderBy(F.desc("count"), F.desc("day")).first()["day"]


def _partition_counts(spark: SparkSession, layout: Layout) -> DataFrame:
    parts = []
    for layer, name in (("base", "picture_base"), ("curated", "media_typed"), ("error", "error_log")):
        parts.append(
            spark.table(layout.table(layer, name))
            .groupBy("year", "month", "day")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("table_name"), "year", "month", "day", "rows")
        )
    dash = spark.table(layout.table("curated", "media_recent_stats")).agg(F.count(F.lit(1)).alias("rows"))
    parts.append(
        dash.select(
            F.lit("media_recent_stats").alias("table_name"),
            F.lit(None).cast("int").alias("year"),
            F.lit(None).cast("int").alias("month"),
            F.lit(None).cast("int").alias("day"),
            "rows",
        )
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rerun_day_unchanged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the picture feed up to its last day, rerun that day, and compare partition counts.

    One row per partition of the base, typed and error tables, and one for
    the dashboard: its rows before (``rows_first``) and after the rerun.
    """
    feed = FEEDS["picture"]
    targets = _feed_targets(spark, source_dir)["picture"]
    layout = run_layout(spark, "rerun_day_unchanged")
    create_layer_tables(spark, layout, targets)
    land_feed(spark, layout, feed, _record_stream(spark, source_dir, feed))
    last = last_runnable_day(spark, source_dir, feed)
    backfill_feed(spark, layout, feed, targets, until=last - dt.timedelta(days=1))
    daily_run(spark, layout, feed, targets, last, _record_stream(spark, source_dir, feed))
    first = _materialize_counts(spark, layout, "first")
    daily_run(spark, layout, feed, targets, last, _record_stream(spark, source_dir, feed))
    second = _materialize_counts(spark, layout, "second")
    key = ["table_name", "year", "month", "day"]
    cond = [first[k].eqNullSafe(second[k]) for k in key]
    return first.join(second, cond, "full").select(
        *[F.coalesce(first[k], second[k]).alias(k) for k in key],
        first["rows"].alias("rows_first"),
        second["rows"].alias("rows_second"),
    )


def _materialize_counts(spark: SparkSession, layout: Layout, label: str) -> DataFrame:
    return stage(spark, _partition_counts(spark, layout), f"{layout.root.rstrip('/')}/_reports/partition_counts_{label}")


def create_layer_tables_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the layer tables twice (the second run changes nothing) and list them."""
    targets = [t for ts in _feed_targets(spark, source_dir).values() for t in ts]
    layout = run_layout(spark, "create_layer_tables")
    create_layer_tables(spark, layout, targets)
    names = create_layer_tables(spark, layout, targets)
    return describe_tables(spark, layout, names)


def drop_layer_tables(spark: SparkSession, source_dir: str, layer: str = "curated") -> DataFrame:
    """Create the layer tables, then drop one layer from the catalog; its files stay."""
    targets = [t for ts in _feed_targets(spark, source_dir).values() for t in ts]
    layout = run_layout(spark, "drop_layer_tables")
    create_layer_tables(spark, layout, targets)
    return drop_layer(spark, layout, layer)
