"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.session import new_run_dir


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def staged(frame: DataFrame, label: str, folders: Iterable[str] = ()) -> DataFrame:
    """The same rows, written to a new folder of the shared work root and read back.

    Cuts the lineage; a lost executor then only costs a read. ``folders`` names
    columns whose values get folders of their own, so that a filter on them
    reads no other rows.
    """
    spark = frame.sparkSession
    path = f"{new_run_dir(spark, label)}/rows"
    frame.write.partitionBy(*folders).parquet(path)
    return spark.read.schema(frame.schema).parquet(path).select(*frame.columns)


def collected(frame: DataFrame) -> pd.DataFrame:
    """All rows of a small result; the shuffle files behind it are deleted at once, not when the JVM next collects garbage."""
    conf, name = frame.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(name)
    conf.set(name, "true")
    try:
        return frame.select("*").toPandas()  # a frame keeps the setting that it was made under
    finally:
        conf.set(name, before)


#: Groups holding over one in this many of the grouped rows are joined by broadcast.
HOT_GROUPS = 10_000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` with the columns of their group, NULL for rows without one.

    ``groups`` has one row per ``key`` and says in ``size`` how many rows it
    has. At most ``HOT_GROUPS`` groups can be large enough for the broadcast,
    so it has a bound, and no large group is gathered in one task.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_hot = F.col(size) * HOT_GROUPS > total
    hot = F.broadcast(groups.filter(is_hot))
    rest = rows.join(hot.select(key), key, "left_anti").join(groups.filter(~is_hot), key, "left")
    return rows.join(hot, key).unionByName(rest)


def unused_name(taken: Iterable[str], base: str) -> str:
    """``base``, with underscores added until no column has that name."""
    known = {name.lower() for name in taken}
    while base.lower() in known:
        base += "_"
    return base


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``; 0 to divisor - 1, -1 for a NULL id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(divisor)), F.lit(-1)).cast("int")


def with_array(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """The batch with one more column at its end."""
    return pa.RecordBatch.from_arrays([*batch.columns, values], names=[*batch.schema.names, name])
