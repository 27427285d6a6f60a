"""Files below a folder, listed and inspected through Spark's own file systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder; a file, or nothing at all, is not."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` has ended; one that was stopped leaves no success mark."""
    return exists(spark, f"{folder}/_SUCCESS")


def subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folders directly below ``folder``; none if it is not there."""
    if not exists(spark, folder):
        return []
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    found = place.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(place)
    return sorted(status.getPath().getName() for status in found if status.isDirectory())


def data_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per data file that a reader of ``folder`` finds: path, length in bytes, partition columns.

    Spark lists the folder as for any table: in parallel, through a streaming
    sink's commit log where there is one. No file is opened for its content.
    """
    return spark.read.format("binaryFile").load(folder).drop("modificationTime", "content")


def hidden_files(spark: SparkSession, folder: str, ending: str) -> list[str]:
    """Files below the folders that Spark's readers skip, where a stopped write leaves its own."""
    found = []
    for name in subfolders(spark, folder):
        if name.startswith(("_", ".")):
            place = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
            files = place.getFileSystem(spark._jsc.hadoopConfiguration()).listFiles(place, True)
            while files.hasNext():
                path = files.next().getPath().toString()
                if path.endswith(ending):
                    found.append(path)
    return found
