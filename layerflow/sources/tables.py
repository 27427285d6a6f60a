"""Catalog tables of the three layers and the writes that keep reruns safe.

Layout: one database per layer (``{prefix}_{layer}_{env}``) and one folder
per table under a root, so no two tables share files and an overwrite of
one never touches another. Tables are external Parquet tables.

Writes replace exactly what they own. A daily job replaces one partition,
also when the new result is empty, and leaves every other partition alone,
whatever ``partitionOverwriteMode`` the session uses. Each such write has a
staging folder of its own, so jobs for different partitions of one table
(several targets logging their rejects) can run side by side. Dashboards are
unpartitioned and replaced whole.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from layerflow.operators.quality import ERROR_LOG_COLUMNS

LAYERS = ("base", "curated", "error")
ERROR_LOG = "error_log"
ERROR_LOG_PARTITIONS = ("target", "data_asset", "table_name", "year", "month", "day")


@dataclass(frozen=True)
class Layout:
    """Names and folders of the layer tables under one root folder."""

    root: str
    prefix: str = "layerflow"
    env: str = "test"

    def database(self, layer: str) -> str:
        """Catalog database of one layer."""
        return f"{self.prefix}_{layer}_{self.env}"

    def table(self, layer: str, name: str) -> str:
        """Qualified catalog name of one table."""
        return f"{self.database(layer)}.{name}"

    def path(self, layer: str, name: str) -> str:
        """Folder of one table."""
        return f"{self.root.rstrip('/')}/{layer}/{name}"


def run_layout(spark: SparkSession, label: str) -> Layout:
    """A layout of its own for one run: a fresh folder and fresh database names.

    Catalog names are global to a session, so two runs sharing database
    names would share tables, whatever their folders.
    """
    from layerflow.session import new_run_dir

    root = new_run_dir(spark, label)
    return Layout(root, env=f"run_{root.rsplit('-', 1)[-1]}")


@dataclass(frozen=True)
class TableDef:
    """Columns (in order, partition columns last) and partitions of a table."""

    layer: str
    name: str
    columns: tuple[tuple[str, str], ...]
    partition_columns: tuple[str, ...]

    @property
    def column_names(self) -> tuple[str, ...]:
        return tuple(n for n, _ in self.columns)


def table_def_from_frame(layer: str, name: str, frame: DataFrame, partition_columns: Sequence[str]) -> TableDef:
    """Table definition whose columns follow a DataFrame's schema, partitions last."""
    fields = [(f.name, f.dataType.simpleString()) for f in frame.schema.fields]
    data = [f for f in fields if f[0] not in partition_columns]
    parts = [next(f for f in fields if f[0] == p) for p in partition_columns]
    return TableDef(layer, name, tuple(data + parts), tuple(partition_columns))


def create_table(spark: SparkSession, layout: Layout, table: TableDef) -> None:
    """Create the database and table if absent.

    Repeatable: a table that the catalog knows stays as it is. A new table
    shows the partition folders already present under its location.
    """
    if spark.catalog.tableExists(layout.table(table.layer, table.name)):
        return
    db = layout.database(table.layer)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{layout.root.rstrip('/')}/_databases/{db}'")
    cols = ", ".join(f"`{n}` {t}" for n, t in table.columns)
    parts = f" PARTITIONED BY ({', '.join(f'`{p}`' for p in table.partition_columns)})" if table.partition_columns else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {layout.table(table.layer, table.name)} ({cols}) USING parquet{parts} "
        f"LOCATION '{layout.path(table.layer, table.name)}'"
    )
    if table.partition_columns:
        recover_partitions(spark, layout.table(table.layer, table.name))


def recover_partitions(spark: SparkSession, name: str) -> None:
    """Register partition folders present under a table's location.

    A table whose folder does not exist yet has nothing to register.
    """
    try:
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
    except Exception as err:  # the folder of a new table does not exist yet
        if "FileNotFoundException" not in str(err) and "does not exist" not in str(err):
            raise


def describe_tables(spark: SparkSession, layout: Layout, names: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per table from the catalog: its columns and partition columns.

    ``names`` are ``(layer, table)`` pairs; the result is a handful of rows
    of catalog metadata, built on the Spark driver.
    """
    rows = []
    for layer, name in names:
        cols = spark.catalog.listColumns(layout.table(layer, name))
        data = [c.name for c in cols if not c.isPartition]
        parts = [c.name for c in cols if c.isPartition]
        rows.append((name, data + parts, parts))
    return spark.createDataFrame(rows, "table_name string, columns array<string>, partition_columns array<string>")


def drop_layer(spark: SparkSession, layout: Layout, layer: str) -> DataFrame:
    """Drop one layer's database and tables from the catalog.

    The tables are external, so their files stay where they are and other
    layers are untouched. Returns the tables that were dropped.
    """
    db = layout.database(layer)
    dropped = []
    if spark.catalog.databaseExists(db):
        dropped = [t.name for t in spark.catalog.listTables(db)]
        spark.sql(f"DROP DATABASE IF EXISTS {db} CASCADE")
    return spark.createDataFrame([(layer, db, t) for t in dropped], "layer string, database string, table_name string")


def _partition_spec(values: Mapping[str, object]) -> str:
    def lit(v):
        return "'{}'".format(v.replace("\\", "\\\\").replace("'", "\\'")) if isinstance(v, str) else str(int(v))

    return ", ".join(f"`{k}` = {lit(v)}" for k, v in values.items())


def _insert(spark: SparkSession, df: DataFrame, target: str, spec: str, columns: Sequence[str]) -> int:
    """Run one INSERT OVERWRITE from ``df`` and return the rows it wrote."""
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    observed = df.select(*columns).observe(obs, F.count(F.lit(1)).alias("rows"))
    view = f"_layerflow_src_{uuid.uuid4().hex[:12]}"
    observed.createOrReplaceTempView(view)
    try:
        spark.sql(f"INSERT OVERWRITE TABLE {target} {spec} SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)
    return int(obs.get.get("rows", 0))


def write_partition(
    spark: SparkSession, df: DataFrame, layout: Layout, table: TableDef, values: Mapping[str, object]
) -> int:
    """Replace one partition of a table with the rows of ``df``.

    ``values`` gives every partition column; ``df`` holds the other columns
    (extra columns are ignored). An empty ``df`` empties the partition.
    Returns the number of rows written.
    """
    name = layout.table(table.layer, table.name)
    data_cols = [c for c in table.column_names if c not in table.partition_columns]
    types = dict(table.columns)
    stamped = df.select(*data_cols, *[F.lit(values[c]).cast(types[c]).alias(c) for c in table.partition_columns])
    written = _overwrite_present(stamped, layout, table)
    spec = _partition_spec(values)
    if written:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({spec})")
        spark.catalog.refreshTable(name)
    elif not spark.sql(f"SHOW PARTITIONS {name} PARTITION ({spec})").isEmpty():
        _clear_partition(spark, layout, table, values)
    return written


def _clear_partition(spark: SparkSession, layout: Layout, table: TableDef, values: Mapping[str, object]) -> None:
    """Replace a registered partition by no rows."""
    nothing = ", ".join(f"CAST(NULL AS {t}) AS `{c}`" for c, t in table.columns if c not in table.partition_columns)
    spark.sql(
        f"INSERT OVERWRITE TABLE {layout.table(table.layer, table.name)} PARTITION ({_partition_spec(values)}) "
        f"SELECT {nothing} WHERE false"
    )


def write_snapshot(spark: SparkSession, df: DataFrame, layout: Layout, table: TableDef) -> int:
    """Replace the whole content of an unpartitioned table; returns rows written."""
    if table.partition_columns:
        raise ValueError(f"{table.name} is partitioned; write its partitions")
    return _insert(spark, df, layout.table(table.layer, table.name), "", table.column_names)


def write_all_partitions(spark: SparkSession, df: DataFrame, layout: Layout, table: TableDef) -> int:
    """Rebuild a partitioned table from ``df``, which covers all of its history.

    Partition values come from the rows, and the catalog's partition list is
    replaced with the table's content. Daily jobs use :func:`write_partition`.
    """
    if not table.partition_columns:
        return write_snapshot(spark, df, layout, table)
    spec = f"PARTITION ({', '.join(f'`{p}`' for p in table.partition_columns)})"
    if spark.conf.get("spark.sql.sources.partitionOverwriteMode", "static").lower() == "dynamic":
        spark.sql(f"TRUNCATE TABLE {layout.table(table.layer, table.name)}")
    # Cluster rows by partition before writing, so each task writes few
    # partition folders and each folder gets few files. REBALANCE lets
    # adaptive execution split a hot partition over several tasks instead
    # of sending a whole day to one.
    clustered = df.hint("rebalance", *table.partition_columns)
    return _insert(spark, clustered, layout.table(table.layer, table.name), spec, table.column_names)


def replace_present_partitions(spark: SparkSession, df: DataFrame, layout: Layout, table: TableDef) -> int:
    """Replace the partitions that ``df`` has rows for; leave all others alone.

    This is the idempotent form of appending partitions: running the same
    job again replaces what it wrote the first time. It writes to the
    table's folder with a dynamic partition overwrite (a per-write option,
    so the session's setting is untouched), then registers the partitions.
    """
    if not table.partition_columns:
        return write_snapshot(spark, df, layout, table)
    written = _overwrite_present(df.hint("rebalance", *table.partition_columns), layout, table)
    name = layout.table(table.layer, table.name)
    recover_partitions(spark, name)
    spark.catalog.refreshTable(name)
    return written


def _overwrite_present(df: DataFrame, layout: Layout, table: TableDef) -> int:
    """Replace the partition folders that ``df`` has rows for; returns rows written."""
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    observed = df.select(*table.column_names).observe(obs, F.count(F.lit(1)).alias("rows"))
    (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*table.partition_columns)
        .parquet(layout.path(table.layer, table.name))
    )
    return int(obs.get.get("rows", 0))


def replace_days(
    spark: SparkSession,
    df: DataFrame,
    layout: Layout,
    table: TableDef,
    first: dt.date,
    last: dt.date,
    fixed: Mapping[str, object] | None = None,
) -> int:
    """Replace a table's partitions of the days ``first`` to ``last``; other days stay.

    ``df`` holds rows of those days only. Days that had rows and have none now
    are emptied. ``fixed`` names the other partition columns, such as the
    target in the error log; partitions with other values stay too.
    """
    in_span = F.make_date("year", "month", "day").between(F.lit(first), F.lit(last))
    held = spark.table(layout.table(table.layer, table.name)).filter(in_span)
    for column, value in (fixed or {}).items():
        held = held.filter(F.col(column) == F.lit(value))
    return replace_listed_days(spark, df, layout, table, stamps(held), fixed)


def replace_listed_days(
    spark: SparkSession,
    df: DataFrame,
    layout: Layout,
    table: TableDef,
    days: set[tuple[int, int, int]],
    fixed: Mapping[str, object] | None = None,
) -> int:
    """Replace the partitions that ``df`` has rows for, and empty the others of ``days``."""
    written = replace_present_partitions(spark, df, layout, table)
    for year, month, day in days - stamps(df) if days else ():
        _clear_partition(spark, layout, table, {**(fixed or {}), "year": year, "month": month, "day": day})
    return written


def stamps(df: DataFrame) -> set[tuple[int, int, int]]:
    """Days that occur in ``df``, as (year, month, day): at most one per calendar day."""
    return {tuple(r) for r in df.select("year", "month", "day").distinct().collect()}


def append_rows(spark: SparkSession, df: DataFrame, layout: Layout, table: TableDef) -> int:
    """Plain append: add the rows of ``df`` to the table, keeping what is there.

    Not idempotent: running it twice stores the rows twice. Jobs use
    :func:`write_partition` or :func:`replace_present_partitions` instead.
    """
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    observed = df.select(*table.column_names).observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.insertInto(layout.table(table.layer, table.name), overwrite=False)
    return int(obs.get.get("rows", 0))


def date_partition(run_date: dt.date) -> dict[str, int]:
    """``year``, ``month`` and ``day`` partition values of a run date."""
    return {"year": run_date.year, "month": run_date.month, "day": run_date.day}


def error_log_def() -> TableDef:
    """The shared error log: two data columns under six partition columns."""
    types = {"year": "int", "month": "int", "day": "int"}
    cols = [(c, types.get(c, "string")) for c in ERROR_LOG_COLUMNS if c not in ERROR_LOG_PARTITIONS]
    cols += [(c, types.get(c, "string")) for c in ERROR_LOG_PARTITIONS]
    return TableDef("error", ERROR_LOG, tuple(cols), ERROR_LOG_PARTITIONS)
