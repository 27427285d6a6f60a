"""Files that no table reads are found, and only those."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from layerflow.plans import leftovers
from layerflow.plans.layers import curated_frame
from layerflow.sources.tables import TableDef, create_table, replace_present_partitions, run_layout

TABLE = TableDef("curated", "t", (("a", "int"), ("year", "int"), ("month", "int"), ("day", "int")), ("year", "month", "day"))


def test_dropped_tables_and_stopped_writes(spark):
    layout = run_layout(spark, "test_leftovers")
    create_table(spark, layout, TABLE)
    rows = spark.createDataFrame([(1, 2024, 1, 2), (2, 2024, 1, 2), (3, 2024, 1, 3)], "a int, year int, month int, day int")
    replace_present_partitions(spark, rows.coalesce(1), layout, TABLE)
    assert leftovers.unreferenced_files(spark, layout).count() == 0
    # A stopped write leaves readable files and cut ones in folders that readers skip.
    left = f"{layout.path('curated', 't')}/_temporary/0/task_1/year=2024/month=1/day=4"
    rows.select("a").coalesce(1).write.parquet(left)
    Path(left, "cut.parquet").write_bytes(b"PAR1 deliberately cut for the test")
    assert [tuple(r) for r in leftovers.unreferenced_files(spark, layout).collect()] == [("t", 2024, 1, 4, 1, 3)]
    assert spark.table(layout.table("curated", "t")).count() == 3
    spark.sql(f"DROP TABLE {layout.table('curated', 't')}")
    found = {(r.day, r.files, r.records) for r in leftovers.unreferenced_files(spark, layout).collect()}
    assert found == {(2, 1, 2), (3, 1, 1), (4, 1, 3)}
    create_table(spark, layout, TABLE)
    assert leftovers.unreferenced_files(spark, layout).count() == 1


def test_report_after_a_table_was_dropped(spark, march_dir):
    found = {(r.table_name, r.year, r.month, r.day): r.records for r in leftovers.files_of_a_dropped_table(spark, march_dir).collect()}
    kept = curated_frame(spark, march_dir, "hazard_approaches").groupBy("year", "month", "day").agg(F.count("*").alias("n"))
    assert found == {("hazard_approaches", r.year, r.month, r.day): r.n for r in kept.collect()}
