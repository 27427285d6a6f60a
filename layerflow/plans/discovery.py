"""Base tables for feeds whose payload nobody has described.

First every JSON body is walked once, and each task adds up which paths its
bodies have and what kinds of values stand there; these counts merge over all
tasks. Then the schema found gives the flatten step:

* one text column per path that holds plain values, named by the path;
* one row per element of the innermost array. Where several arrays could be
  that, the deepest one counts, then the one that most records have; the
  others are kept as one column of JSON text each;
* a path that holds objects or arrays in some records and plain values in
  others is one column of text.

As in described feeds, a NULL, missing or empty array gives no rows.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from layerflow.functions import decode_body, parse_object
from layerflow.functions.json import STRICT_JSON
from layerflow.operators.flatten import STAMP_COLUMNS, stamp_columns
from layerflow.operators.triage import OK, body_status
from layerflow.plans.feeds import FEEDS
from layerflow.session import new_run_dir
from layerflow.sources.messages import read_records

#: Kinds of JSON values, sorted by name; a path's kinds are one bit each.
KINDS = ("array", "boolean", "null", "number", "object", "string")
ELEMENT = "[]"

#: Column for the object or element that is read next.
OBJECT = "_object_"

#: Paths that a task adds up before it passes them on.
PATHS_AT_ONCE = 100_000


def _kind(value: object) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    return {dict: "object", list: "array", str: "string"}.get(type(value), "number")


def paths_of(body: dict) -> dict[tuple[str, ...], int]:
    """Kinds of every path of one object; a step is a member's name after a dot, or ``[]``."""
    found: dict[tuple[str, ...], int] = defaultdict(int)
    todo: list[tuple[tuple[str, ...], object]] = [((), body)]
    while todo:
        path, value = todo.pop()
        if isinstance(value, dict):
            below = [((*path, f".{name}"), member) for name, member in value.items()]
        else:
            below = [((*path, ELEMENT), element) for element in value]
        for step, member in below:
            found[step] |= 1 << KINDS.index(_kind(member))
            if isinstance(member, dict | list):
                todo.append((step, member))
    return found


def find_schema(records: DataFrame) -> DataFrame:
    """(topic, steps, kinds, records) of the paths in usable JSON bodies of (topic, value).

    ``records`` counts the bodies that have the path at least once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple, list[int]] = {}

        def counted() -> pa.RecordBatch:
            rows = [(topic, list(steps), *values) for (topic, steps), values in seen.items()]
            kinds = (pa.string(), pa.list_(pa.string()), pa.int32(), pa.int64())
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(kinds)]
            seen.clear()
            return pa.RecordBatch.from_arrays(columns, names=["topic", "steps", "mask", "records"])

        for batch in batches:
            for topic, body in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for steps, mask in paths_of(json.loads(body)).items():
                    entry = seen.setdefault((topic, steps), [0, 0])
                    entry[0] |= mask
                    entry[1] += 1
                if len(seen) > PATHS_AT_ONCE:
                    yield counted()
        yield counted()

    usable = records.filter(body_status("value") == OK).select("topic", decode_body("value").alias("body"))
    found = usable.mapInArrow(count, "topic string, steps array<string>, mask int, records long")
    kinds = F.array_compact(F.array(*(F.when(F.col("mask").bitwiseAND(1 << i) != 0, kind) for i, kind in enumerate(KINDS))))
    merged = found.groupBy("topic", "steps").agg(F.bit_or("mask").alias("mask"), F.sum("records").alias("records"))
    return merged.select("topic", "steps", kinds.alias("kinds"), "records")


def path_name(steps: Column) -> Column:
    """Steps as one text, such as ``near_earth_objects[].name``."""
    return F.substring(F.array_join(steps, ""), 2, 2**31 - 1)


def flatten_by_schema(landed: DataFrame, schema: DataFrame, day: str = "ingest_day") -> DataFrame:
    """Base rows of one topic's records by the schema found for it, stamped with their ingest day.

    The schema, one row per path, is read to Spark's driver. Bodies that are
    not objects give no rows. A member called ``year``, ``month`` or ``day``
    gets an underscore at its end.
    """
    paths = {tuple(r.steps): (set(r.kinds) - {"null"}, r.records) for r in schema.collect()}
    arrays = [p for p, (kinds, _) in paths.items() if kinds == {"array"} and _reached(p, paths)]
    depth = {p: (p.count(ELEMENT), paths[p][1]) for p in arrays}
    innermost = max(sorted(arrays), key=depth.get) if arrays else None
    opened = [innermost[:i] for i in range(1, len(innermost) + 1) if innermost[:i] in arrays] if innermost else []

    frame = landed.select(decode_body("value").alias(OBJECT), *stamp_columns(day))
    names: list[str] = []
    prefix: tuple[str, ...] = ()
    for chosen in [*opened, None]:
        shape = _shape(prefix, paths)
        read = F.from_json(OBJECT, shape, STRICT_JSON) if prefix else parse_object(OBJECT, shape)
        level = frame.withColumn(OBJECT, read)
        members = dict(_leaves(F.col(OBJECT), prefix, shape))
        into = members.pop(chosen, None)
        kept = [*STAMP_COLUMNS, *(f"`{name}`" for name in names), *(value.alias(_name(steps)) for steps, value in members.items())]
        names += [_name(steps) for steps in members]
        if chosen is None:
            frame = (level if prefix else level.filter(F.col(OBJECT).isNotNull())).select(*kept)
            break
        frame = level.select(*kept, F.explode(F.from_json(into, ArrayType(StringType()), STRICT_JSON)).alias(OBJECT))
        prefix = (*chosen, ELEMENT)
        if "object" not in paths.get(prefix, (set(), 0))[0]:
            names.append(_name(prefix))
            frame = frame.withColumnRenamed(OBJECT, names[-1])
            break
    return frame.select(*(f"`{name}`" for name in names), *STAMP_COLUMNS)


def _name(steps: tuple[str, ...]) -> str:
    name = "".join(steps)[1:]
    return f"{name}_" if name in STAMP_COLUMNS else name


def _reached(path: tuple[str, ...], paths: dict) -> bool:
    """Whether every step above a path only holds objects, or arrays with objects in them."""
    above = [path[:i] for i in range(1, len(path))]
    return all(paths[p][0] == ({"array"} if path[len(p)] == ELEMENT else {"object"}) or p[-1] == ELEMENT for p in above)


def _shape(prefix: tuple[str, ...], paths: dict) -> StructType:
    """Members of the objects at ``prefix``: objects as structs, everything else as text."""
    members = sorted(p for p in paths if len(p) == len(prefix) + 1 and p[: len(prefix)] == prefix and p[-1] != ELEMENT)
    return StructType(
        [StructField(p[-1][1:], _shape(p, paths) if paths[p][0] == {"object"} and _shape(p, paths).fields else StringType()) for p in members]
    )


def _leaves(value: Column, prefix: tuple[str, ...], shape: StructType) -> list[tuple[tuple[str, ...], Column]]:
    found = []
    for field in shape.fields:
        steps, member = (*prefix, f".{field.name}"), value.getField(field.name)
        found += _leaves(member, steps, field.dataType) if isinstance(field.dataType, StructType) else [(steps, member)]
    return found


def base_of_unknown_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the payload schema of each topic and write a base table by it; returns the schema.

    The base tables are Parquet folders by ingest day, one per topic, under
    the run's folder.
    """
    run = new_run_dir(spark, "unknown_feeds")
    tables = [read_records(spark, source_dir, feed.records_table) for feed in FEEDS.values()]
    records = tables[0].unionByName(tables[1])
    find_schema(records).write.parquet(f"{run}/schema")
    schema = spark.read.parquet(f"{run}/schema")
    for (topic,) in schema.select("topic").distinct().collect():
        usable = records.filter((F.col("topic") == F.lit(topic)) & (body_status("value") == OK))
        base = flatten_by_schema(usable, schema.filter(F.col("topic") == F.lit(topic)))
        base.hint("rebalance", *STAMP_COLUMNS).write.partitionBy(*STAMP_COLUMNS).parquet(f"{run}/base/{topic}")
    return schema.select("topic", path_name(F.col("steps")).alias("path"), "kinds", "records")
