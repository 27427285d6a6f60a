"""The landing set of a feed, and merging of the small files that streaming leaves in it.

A streaming sink writes at least one file per micro-batch and day. Merging
writes the rows of such a day again, as one file per ``TARGET_BYTES``, to a
folder beside the landing root, and then publishes a new *version* of the
list that says which landed files the merged ones stand for:

```text
landing/picture/ingest_day=.../          the sink's files and its commit log; never changed
landing/picture_merged/rows/version=N/   merged days
landing/picture_merged/replaced/version=N/   (day, version that holds it, landed file it replaces)
```

A version counts from the moment its list is complete, so a reader finds every
record once: before, during and after a merge, and also when a merge was
stopped. The stream's checkpoint and commit log stay as they are, so landing
goes on as if nothing had happened; later files of a merged day are read beside
the merged one until the next merge. Replaced files are kept, because earlier
readers may still need them; :func:`replaced_files` lists them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from layerflow.sources.files import data_files, is_complete, subfolders
from layerflow.sources.messages import LANDING_SCHEMA

TARGET_BYTES = 128 * 1024 * 1024

REPLACED_DDL = "ingest_day date, held_by int, path string"


def _merged_root(landing_root: str) -> str:
    return f"{landing_root.rstrip('/')}_merged"


def _versions(spark: SparkSession, landing_root: str) -> list[int]:
    """Complete versions, in order."""
    lists = f"{_merged_root(landing_root)}/replaced"
    numbers = sorted(int(name.removeprefix("version=")) for name in subfolders(spark, lists))
    return [n for n in numbers if is_complete(spark, f"{lists}/version={n}")]


def replaced_files(spark: SparkSession, landing_root: str) -> DataFrame:
    """(ingest_day, held_by, path): landed files that merged ones stand for, and the version holding the day."""
    versions = _versions(spark, landing_root)
    if not versions:
        return spark.createDataFrame([], REPLACED_DDL)
    return spark.read.schema(REPLACED_DDL).parquet(f"{_merged_root(landing_root)}/replaced/version={versions[-1]}")


def read_landing_root(spark: SparkSession, landing_root: str) -> DataFrame:
    """The landing set (value, ingest_day), every record once, merged or not.

    Reading the root lets Spark honour the streaming sink's commit log, so
    files of an uncommitted micro-batch are never seen. Filter on
    ``ingest_day`` to read single days.
    """
    if not _versions(spark, landing_root):
        return spark.read.schema(LANDING_SCHEMA).json(landing_root)
    replaced = replaced_files(spark, landing_root)
    fresh = data_files(spark, landing_root).join(replaced, "path", "left_anti")
    return _read_files(spark, landing_root, fresh, replaced)


def landed_days(spark: SparkSession, landing_root: str) -> DataFrame:
    """The ``ingest_day`` of every file of the landing set, from the files' names; no record is read."""
    landed = data_files(spark, landing_root)
    if "ingest_day" not in landed.columns:  # nothing has landed yet
        return spark.createDataFrame([], "ingest_day date")
    return landed.select(F.col("ingest_day").cast("date")).unionByName(
        replaced_files(spark, landing_root).select("ingest_day")
    )


def _read_files(spark: SparkSession, landing_root: str, landed: DataFrame, replaced: DataFrame, *more: Column) -> DataFrame:
    """Rows of the ``landed`` files and of the merged days in ``replaced``, with ``more`` columns.

    Both lists are file names, of which Spark's driver holds one per file of any table it reads.
    """
    merged = f"{_merged_root(landing_root)}/rows"
    held = replaced.select("ingest_day", "held_by").distinct().collect()
    paths = {
        merged: [f"{merged}/version={day.held_by}/ingest_day={day.ingest_day}" for day in held],
        landing_root: [file.path for file in landed.select("path").collect()],
    }
    parts = [
        spark.read.schema(LANDING_SCHEMA).option("basePath", base).json(found).select("value", "ingest_day", *more)
        for base, found in paths.items()
        if found
    ]
    return reduce(DataFrame.unionByName, parts)


def merge_small_files(spark: SparkSession, landing_root: str, target_bytes: int = TARGET_BYTES) -> int:
    """Merge every day that has more files than its size needs; returns the number of such days.

    A day of up to ``target_bytes`` ends as one file, a larger one as one file
    per ``target_bytes`` or fewer. Days that are as they should be stay as
    they are, and so do records without a day. One merge of a landing set runs
    at a time; landing may go on meanwhile.
    """
    replaced = replaced_files(spark, landing_root)
    landed = data_files(spark, landing_root)
    fresh = landed.join(replaced, "path", "left_anti")
    sizes = fresh.select("ingest_day", "length")
    if not replaced.isEmpty():
        held = replaced.select("ingest_day", F.col("held_by").alias("version")).distinct()
        merged = data_files(spark, f"{_merged_root(landing_root)}/rows").join(held, ["ingest_day", "version"], "left_semi")
        sizes = sizes.unionByName(merged.select("ingest_day", "length"))
    needed = F.ceil(F.sum("length") / target_bytes).alias("needed")
    days = sizes.filter("ingest_day is not null").groupBy("ingest_day").agg(needed, F.count("*").alias("files")).filter("files > needed")
    crowded = [(day.ingest_day, day.needed) for day in days.collect()]
    if not crowded:
        return 0
    version = _next_version(spark, landing_root)
    todo = F.broadcast(spark.createDataFrame(crowded, "ingest_day date, needed long"))
    # Whole files are dealt to the new ones; a day's share lies in one task, so it gives one file.
    source = F.col("_metadata.file_path").alias("source")
    rows = _read_files(spark, landing_root, fresh.join(todo, "ingest_day"), replaced.join(todo, "ingest_day"), source)
    dealt = rows.join(todo, "ingest_day").select("value", "ingest_day", F.pmod(F.xxhash64("source"), "needed").alias("share"))
    dealt.repartition("ingest_day", "share").drop("share").write.partitionBy("ingest_day").json(
        f"{_merged_root(landing_root)}/rows/version={version}"
    )
    now = landed.join(todo, "ingest_day").select("ingest_day", F.lit(version).alias("held_by"), "path")
    before = replaced.join(todo, "ingest_day", "left_anti").select("ingest_day", "held_by", "path")
    now.unionByName(before).coalesce(1).write.parquet(f"{_merged_root(landing_root)}/replaced/version={version}")
    return len(crowded)


def _next_version(spark: SparkSession, landing_root: str) -> int:
    """A number that no merge has used, complete or not."""
    used = [name for part in ("rows", "replaced") for name in subfolders(spark, f"{_merged_root(landing_root)}/{part}")]
    return 1 + max((int(name.removeprefix("version=")) for name in used), default=0)
