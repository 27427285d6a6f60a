"""One Parquet file streamed in several micro-batches, stopped and resumed."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from layerflow.sources.row_stream import ParquetRows
from layerflow.streaming import jobs

SCHEMA = "id bigint, at timestamp_ntz, note string"


def stream(spark, path, rows_per_batch):
    spark.dataSource.register(ParquetRows)
    return spark.readStream.format("parquet_rows").schema(SCHEMA).option("path", path).option("rows_per_batch", rows_per_batch).load()


def start(frame, tmp):
    return frame.writeStream.format("parquet").option("path", f"{tmp}/out").option("checkpointLocation", f"{tmp}/state").start()


@pytest.mark.parametrize("rows_per_batch", [7, 1000])
def test_stop_and_resume_lose_and_repeat_nothing(spark, tmp_path, rows_per_batch):
    rows = {"note": [None if i % 5 == 0 else f"é{i}" for i in range(50)], "id": list(range(50))}
    table = pa.table({"unused": ["x"] * 50, **rows, "at": [dt.datetime(2024, 1, 1, 0, 0, i, 5) for i in range(50)]})
    path = f"{tmp_path}/one.parquet"
    pq.write_table(table, path, row_group_size=12)
    first = start(stream(spark, path, rows_per_batch), tmp_path)
    jobs.stop_after_first_commit(first)
    done = spark.read.parquet(f"{tmp_path}/out").count()
    assert done == 50 if rows_per_batch > 50 else 0 < done < 50
    for _ in range(2):  # the second run finds nothing new
        jobs.finish(start(stream(spark, path, rows_per_batch), tmp_path))
        found = spark.read.parquet(f"{tmp_path}/out").select("id", "note", "at").collect()
        assert sorted(map(tuple, found)) == sorted(zip(rows["id"], rows["note"], table["at"].to_pylist(), strict=True))


def test_empty_file(spark, tmp_path):
    path = f"{tmp_path}/none.parquet"
    pq.write_table(pa.table({"id": pa.array([], pa.int64()), "at": pa.array([], pa.timestamp("us")), "note": pa.array([], pa.string())}), path)
    assert jobs.finish(start(stream(spark, path, 10), tmp_path)) == 0
