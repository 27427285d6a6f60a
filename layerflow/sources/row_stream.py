"""Stream a Parquet file by rows, for files too large to take in one micro-batch.

Spark's file stream takes whole files, so one large file is one micro-batch:
it can't be stopped in between, and a failure starts it anew. This source
counts rows instead: an offset is the number of rows taken so far, and each
micro-batch takes the next ``rows_per_batch``. Offsets go to the query's
checkpoint, so a stopped stream goes on where its last committed batch ended.

```python
spark.dataSource.register(ParquetRows)
stream = spark.readStream.format("parquet_rows").schema(schema).option("path", path).load()
```

Tasks read single row groups, and only the declared columns. The file must not
change while it is streamed. It may lie on any store that Arrow reaches: a
local path or a URI such as ``hdfs://``, ``s3://`` or ``gs://``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

ROWS_PER_BATCH = 1_000_000


@dataclass
class RowRange(InputPartition):
    """Rows ``first`` to ``last`` (exclusive) of one row group."""

    group: int
    first: int
    last: int


class ParquetRows(DataSource):
    """Stream source ``parquet_rows``; options ``path`` and ``rows_per_batch``."""

    @classmethod
    def name(cls) -> str:
        return "parquet_rows"

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return _Reader(self.options["path"], int(self.options.get("rows_per_batch", ROWS_PER_BATCH)), schema)


class _Reader(DataSourceStreamReader):
    def __init__(self, path: str, rows_per_batch: int, schema: StructType):
        if rows_per_batch < 1:
            raise ValueError("rows_per_batch must be at least 1")
        self.path, self.rows_per_batch, self.schema = path, rows_per_batch, schema
        with self._open() as file:
            sizes = [file.metadata.row_group(i).num_rows for i in range(file.metadata.num_row_groups)]
        self.bounds = np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))).tolist()
        self.taken: int | None = None

    def _open(self) -> pq.ParquetFile:
        if "://" in self.path or self.path.startswith("file:"):
            store, path = fs.FileSystem.from_uri(self.path)
        else:
            store, path = fs.LocalFileSystem(), self.path
        return pq.ParquetFile(path, filesystem=store)

    def initialOffset(self) -> dict:
        return {"rows": 0}

    def latestOffset(self) -> dict:
        """The end of the next micro-batch, not of the file."""
        self.taken = min((self.taken or 0) + self.rows_per_batch, self.bounds[-1])
        return {"rows": self.taken}

    def partitions(self, start: dict, end: dict) -> list[RowRange]:
        # A restarted query first asks for its last batch; the next one begins where that ends.
        self.taken = max(self.taken or 0, end["rows"])
        ranges = []
        for group, (low, high) in enumerate(zip(self.bounds, self.bounds[1:])):
            first, last = max(start["rows"], low), min(end["rows"], high)
            if first < last:
                ranges.append(RowRange(group, first - low, last - low))
        return ranges

    def read(self, partition: RowRange) -> Iterator[pa.RecordBatch]:
        names = self.schema.fieldNames()
        at = 0
        with self._open() as file:
            for batch in file.iter_batches(row_groups=[partition.group], columns=names):
                rows = batch.slice(max(partition.first - at, 0), max(partition.last - max(at, partition.first), 0))
                at += len(batch)
                if len(rows):
                    yield pa.Table.from_batches([rows]).select(names).cast(to_arrow_schema(self.schema)).combine_chunks().to_batches()[0]
                if at >= partition.last:
                    return
