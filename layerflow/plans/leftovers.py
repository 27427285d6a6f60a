"""Data files that no table refers to any more.

Dropped tables leave their files, and so do writes that were stopped. This
report compares what lies in the tables' folders with what the tables in the
catalog read. It changes nothing, so that a person can decide.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.operators.flatten import STAMP_COLUMNS
from layerflow.plans.feeds import ASTEROID, targets_from_rules
from layerflow.plans.layers import base_frame, base_table_def, create_error_log, curate_all_history, last_ingest_day
from layerflow.sources.files import hidden_files, subfolders
from layerflow.sources.messages import read_table
from layerflow.sources.tables import LAYERS, Layout, create_table, run_layout, write_all_partitions


def _rows_by_file(rows: DataFrame) -> DataFrame:
    """(file, records) of the files behind ``rows``; no column is read for it."""
    return rows.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.count("*").alias("records"))


def unreferenced_files(spark: SparkSession, layout: Layout) -> DataFrame:
    """(table_name, year, month, day, files, records): files with rows that no table in the catalog reads.

    One row per partition folder, named after the table that it was made for;
    unpartitioned tables have NULL dates. Files of stopped writes count once
    they are readable.
    """
    found = []
    for layer in LAYERS:
        for name in subfolders(spark, f"{layout.root.rstrip('/')}/{layer}"):
            folder = layout.path(layer, name)
            stored = [_rows_by_file(spark.read.schema("year int").parquet(folder))]
            stopped = hidden_files(spark, folder, ".parquet")
            if stopped:
                stored.append(_rows_by_file(spark.read.schema("year int").option("ignoreCorruptFiles", "true").parquet(*stopped)))
            files = reduce(DataFrame.unionByName, stored)
            if spark.catalog.tableExists(layout.table(layer, name)):
                read = spark.table(layout.table(layer, name)).select(F.col("_metadata.file_path").alias("file")).distinct()
                files = files.join(read, "file", "left_anti")
            found.append(files.withColumn("table_name", F.lit(name)))
    if not found:
        return spark.createDataFrame([], "table_name string, year int, month int, day int, files long, records long")
    stamp = [F.regexp_extract("file", f"/{c}=([0-9]+)/", 1).try_cast("int").alias(c) for c in STAMP_COLUMNS]
    return reduce(DataFrame.unionByName, found).groupBy("table_name", *stamp).agg(
        F.count("*").alias("files"), F.sum("records").alias("records")
    )


def files_of_a_dropped_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of ``hazard_approaches`` after it was dropped from layers that hold every day."""
    layout = run_layout(spark, "orphaned_files")
    create_error_log(spark, layout)
    base = base_table_def(spark, ASTEROID)
    create_table(spark, layout, base)
    write_all_partitions(spark, base_frame(spark, source_dir, ASTEROID), layout, base)
    specs = targets_from_rules(read_table(spark, source_dir, "target_rules"))
    targets = [t for t in specs.values() if t.feed == ASTEROID.name]
    rows = spark.table(layout.table("base", base.name)).select(*ASTEROID.base_columns)
    curate_all_history(spark, layout, rows, ASTEROID, targets, last_ingest_day(spark, source_dir, [ASTEROID]), keep_day_parts=False)
    spark.sql(f"DROP TABLE {layout.table('curated', 'hazard_approaches')}")
    return unreferenced_files(spark, layout)
