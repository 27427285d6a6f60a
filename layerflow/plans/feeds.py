"""Feed and target specifications, with the two feeds as presets.

A *feed* is one topic of JSON messages: how to flatten a message into base
rows and what the base table looks like. A *target* is one curated table
built from a feed's base table: which columns are mandatory, how it is
partitioned and written, its declared key and its transform.

``picture`` is a flat feed, one picture record per message. ``asteroid`` is a
paged feed: a message holds a page of objects, each with an array of close
approaches, and becomes one base row per object and approach.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from layerflow.functions import (
    decode_body,
    lenient_date,
    md5_uuid,
    parse_object,
    round_magnitude,
    strict_date,
    to_flag,
    to_int32,
    upper_text,
    url_file_name,
    word_count,
)
from layerflow.functions._util import let
from layerflow.functions.json import STRICT_JSON
from layerflow.operators.flatten import (
    STAMP_COLUMNS,
    explode_nested,
    parse_payload,
    project_fields,
    stamp_columns,
)
from layerflow.operators.summaries import filter_flag, grouped_min_max_mean, latest_n


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


# Payload of the flat feed, fixed on read: unknown members are ignored.
PICTURE_FIELDS = ("date", "explanation", "hdurl", "media_type", "service_version", "title", "url")
PICTURE_PAYLOAD = StructType(_strings(*PICTURE_FIELDS))

# Object fields of the paged feed that reach the base table.
ASTEROID_OBJECT_FIELDS = (
    "id",
    "neo_reference_id",
    "name",
    "orbit_url",
    "absolute_magnitude_h",
    "is_potentially_hazardous_asteroid",
    "is_sentry_object",
)
ASTEROID_OBJECT = StructType(
    _strings(*ASTEROID_OBJECT_FIELDS)
    + [StructField("close_approach_data", ArrayType(StructType(_strings("close_approach_date"))))]
)
ASTEROID_PAYLOAD = StructType([StructField("near_earth_objects", ArrayType(ASTEROID_OBJECT))])
ASTEROID_TEXTS = StructType([StructField("near_earth_objects", ArrayType(StringType()))])


def page_payload(body: str = "value", element: StructType = ASTEROID_OBJECT) -> F.Column:
    """A page as a struct of its ``near_earth_objects``; elements that are not objects are NULL.

    One odd element makes the typed reading of the whole array fail. Only
    such pages are read again, element by element.
    """
    again = F.transform(
        parse_object(decode_body(body), ASTEROID_TEXTS).getField("near_earth_objects"),
        lambda text: F.from_json(text, element, STRICT_JSON),
    )
    typed = parse_object(decode_body(body), StructType([StructField("near_earth_objects", ArrayType(element))]))
    return let(typed, lambda page: F.struct(F.coalesce(page["near_earth_objects"], again).alias("near_earth_objects")))


PICTURE_BASE_COLUMNS = PICTURE_FIELDS + ("file_name", "hd_file_name") + STAMP_COLUMNS
ASTEROID_BASE_COLUMNS = (
    "id",
    "date",
    "neo_reference_id",
    "name",
    "orbit_url",
    "absolute_magnitude_h",
    "is_potentially_hazardous_asteroid",
    "is_sentry_object",
) + STAMP_COLUMNS


def flatten_picture(
    landed: DataFrame, body: str = "value", day: str = "ingest_day", keep: tuple[str, ...] = ()
) -> DataFrame:
    """Base rows of the flat feed: one per message, repeats included.

    Seven payload fields as text, ``file_name`` copied from ``url`` and
    ``hd_file_name`` from ``hdurl``, stamped with the ingest day. A body that
    is not one JSON object gives NULL in every payload field. ``keep`` names
    columns of the record to carry along.
    """
    parsed = parse_payload(landed, PICTURE_PAYLOAD, body, keep=tuple(dict.fromkeys((day, *keep))))
    fields = {f: f"payload.{f}" for f in PICTURE_FIELDS}
    fields.update(file_name="payload.url", hd_file_name="payload.hdurl")
    return project_fields(parsed, fields, keep=(*stamp_columns(day), *keep))


def flatten_asteroid(landed: DataFrame, body: str = "value", day: str = "ingest_day") -> DataFrame:
    """Base rows of the paged feed: one per object and close approach.

    A missing, NULL or empty array at either level gives no rows for its
    parent. ``date`` is the approach's ``close_approach_date``.
    """
    parsed = landed.select(page_payload(body).alias("payload"), day)
    objects = explode_nested(parsed, "payload.near_earth_objects", "o", keep=(day,))
    approaches = explode_nested(objects, "o.close_approach_data", "a", keep=("o", day))
    fields = {"id": "o.id", "date": "a.close_approach_date"}
    fields.update({f: f"o.{f}" for f in ASTEROID_OBJECT_FIELDS[1:]})
    return project_fields(approaches, fields, keep=tuple(stamp_columns(day)))


def base_row_count(feed_name: str, body: str = "value") -> F.Column:
    """Number of base rows one message yields, computed without exploding it.

    A flat-feed message always gives one row; an asteroid page gives the sum
    over its objects of their non-empty approach arrays.
    """
    if feed_name == "picture":
        return F.lit(1).cast("long")
    objects = page_payload(body)["near_earth_objects"]
    return F.coalesce(
        F.aggregate(
            objects,
            F.lit(0).cast("long"),
            lambda acc, o: acc + F.greatest(F.coalesce(F.size(o["close_approach_data"]), F.lit(0)), F.lit(0)).cast("long"),
        ),
        F.lit(0).cast("long"),
    )


@dataclass(frozen=True)
class FeedSpec:
    """One topic of JSON messages and its base table."""

    name: str
    topic: str
    records_table: str
    base_table: str
    base_columns: tuple[str, ...]
    flatten: Callable[[DataFrame], DataFrame]
    payload: StructType


PICTURE = FeedSpec(
    name="picture",
    topic="feeds.picture.v1",
    records_table="picture_messages",
    base_table="picture_base",
    base_columns=PICTURE_BASE_COLUMNS,
    flatten=flatten_picture,
    payload=PICTURE_PAYLOAD,
)
ASTEROID = FeedSpec(
    name="asteroid",
    topic="feeds.asteroid.v1",
    records_table="asteroid_pages",
    base_table="asteroid_base",
    base_columns=ASTEROID_BASE_COLUMNS,
    flatten=flatten_asteroid,
    payload=ASTEROID_PAYLOAD,
)
FEEDS = {f.name: f for f in (PICTURE, ASTEROID)}


# ---------------------------------------------------------------- transforms


def media_columns() -> list[F.Column]:
    """Typed picture columns: lenient date, upper-case title, file names cut from their links."""
    return [
        lenient_date("date").alias("date"),
        F.col("explanation"),
        F.col("hdurl"),
        F.col("media_type"),
        F.col("service_version"),
        upper_text("title").alias("title"),
        F.col("url"),
        url_file_name("file_name").alias("file_name"),
        url_file_name("hd_file_name").alias("hd_file_name"),
    ]


def media_typed(kept: DataFrame) -> DataFrame:
    """Type the date leniently, upper-case the title and cut the file names."""
    return kept.select(*media_columns(), *STAMP_COLUMNS)


def recent_order() -> list[F.Column]:
    """Newest lenient date first (NULL dates last), then title and explanation ascending."""
    return [
        lenient_date("date").desc_nulls_last(),
        F.col("title").asc_nulls_last(),
        F.col("explanation").asc_nulls_last(),
    ]


def media_recent_stats(kept: DataFrame, n: int = 5) -> DataFrame:
    """Word-count statistics of explanation and title over the ``n`` newest rows.

    Newest lenient date first with NULL dates last; ties by title, then
    explanation. Means are truncated toward zero. No rows give no output row.
    """
    recent = latest_n(kept.select("date", "title", "explanation"), recent_order(), n)
    return recent_stats(recent)


def recent_stats(recent: DataFrame, key: Sequence[str] = ()) -> DataFrame:
    """The dashboard row over already chosen rows, grouped by ``key``."""
    counted = recent.select(
        *key,
        F.lit("last_5_days").alias("timeframe"),
        word_count("explanation").alias("explanation_count"),
        word_count("title").alias("title_count"),
    )
    return grouped_min_max_mean(counted, [*key, "timeframe"], ["explanation_count", "title_count"]).select(
        *key,
        "timeframe",
        "explanation_count_min",
        "title_count_min",
        "explanation_count_max",
        "title_count_max",
        "explanation_count_average",
        "title_count_average",
    )


def approach_typed(kept: DataFrame, magnitude: Callable[[str], F.Column] = round_magnitude) -> DataFrame:
    """Ids to ints, strict dates, magnitude rounded (as a float by default), flags to booleans."""
    return kept.select(
        to_int32("id").alias("id"),
        strict_date("date").alias("date"),
        to_int32("neo_reference_id").alias("neo_reference_id"),
        "name",
        "orbit_url",
        magnitude("absolute_magnitude_h").alias("absolute_magnitude_h"),
        to_flag("is_potentially_hazardous_asteroid").alias("is_potentially_hazardous_asteroid"),
        to_flag("is_sentry_object").alias("is_sentry_object"),
        *STAMP_COLUMNS,
    )


def hazard_approaches(kept: DataFrame) -> DataFrame:
    """Approaches of potentially hazardous objects with an MD5-based ``uuid``."""
    hazardous = filter_flag(kept, to_flag("is_potentially_hazardous_asteroid"))
    return hazardous.select(
        to_int32("neo_reference_id").alias("neo_reference_id"),
        md5_uuid("neo_reference_id").alias("uuid"),
        strict_date("date").alias("date"),
        F.lit(True).alias("hazardous"),
        to_flag("is_sentry_object").alias("is_sentry_object"),
        *STAMP_COLUMNS,
    )


def hazard_dashboard(kept: DataFrame) -> DataFrame:
    """Reference id and ``uuid`` of every hazardous approach; no limit, no distinct."""
    return hazard_rows_by_day(kept).select("neo_reference_id", "uuid", "hazardous")


# ---------------------------------------------------------------- dashboards by day
#
# A row's identity includes its ingest day, so the kept rows of all days up
# to ``d`` are the union of each day's kept rows. Both dashboards therefore
# split into a part computed from one day's kept rows alone and a final step
# over the parts, as an aggregate splits into partial and final steps. A
# daily run stores its day's part and rebuilds the dashboard from the parts,
# without grouping the whole history again.


def hazard_rows_by_day(kept: DataFrame) -> DataFrame:
    """Dashboard rows of the kept rows, with their ingest stamp (a row-wise filter)."""
    hazardous = filter_flag(kept, to_flag("is_potentially_hazardous_asteroid"))
    return hazardous.select(
        to_int32("neo_reference_id").alias("neo_reference_id"),
        md5_uuid("neo_reference_id").alias("uuid"),
        F.lit(True).alias("hazardous"),
        *STAMP_COLUMNS,
    )


def hazard_dashboard_from_days(parts: DataFrame) -> DataFrame:
    """The hazard dashboard from its parts: all rows of all days."""
    return parts.select("neo_reference_id", "uuid", "hazardous")


def recent_by_day(kept: DataFrame, n: int = 5) -> DataFrame:
    """Each ingest day's ``n`` newest kept rows, the only ones that can make the top ``n``.

    The window limit is applied inside each task before the shuffle, so a
    hot day costs ``n`` rows per task.
    """
    w = Window.partitionBy(*STAMP_COLUMNS).orderBy(*recent_order())
    ranked = kept.select("date", "title", "explanation", *STAMP_COLUMNS).withColumn("_r", F.row_number().over(w))
    return ranked.filter(F.col("_r") <= n).drop("_r")


@dataclass(frozen=True)
class TargetSpec:
    """One curated table built from a feed's base table."""

    name: str
    feed: str
    mandatory: tuple[str, ...]
    partition_columns: tuple[str, ...]
    write_mode: str
    declared_key: tuple[str, ...]
    transform: Callable[[DataFrame], DataFrame] = field(compare=False)
    columns: tuple[str, ...] = ()
    day_part: Callable[[DataFrame], DataFrame] | None = field(default=None, compare=False)
    from_days: Callable[[DataFrame], DataFrame] | None = field(default=None, compare=False)

    @property
    def is_dashboard(self) -> bool:
        """Dashboards are unpartitioned snapshots, rebuilt from all history."""
        return not self.partition_columns


TRANSFORMS: dict[str, tuple[Callable[[DataFrame], DataFrame], tuple[str, ...]]] = {
    "media_typed": (media_typed, PICTURE_BASE_COLUMNS),
    "media_recent_stats": (
        media_recent_stats,
        (
            "timeframe",
            "explanation_count_min",
            "title_count_min",
            "explanation_count_max",
            "title_count_max",
            "explanation_count_average",
            "title_count_average",
        ),
    ),
    "approach_typed": (approach_typed, ASTEROID_BASE_COLUMNS),
    "hazard_approaches": (
        hazard_approaches,
        ("neo_reference_id", "uuid", "date", "hazardous", "is_sentry_object") + STAMP_COLUMNS,
    ),
    "hazard_dashboard": (hazard_dashboard, ("neo_reference_id", "uuid", "hazardous")),
}


# Dashboards that split by day: (part of one day's kept rows, final step).
DAY_PARTS: dict[str, tuple[Callable[[DataFrame], DataFrame], Callable[[DataFrame], DataFrame]]] = {
    "media_recent_stats": (recent_by_day, media_recent_stats),
    "hazard_dashboard": (hazard_rows_by_day, hazard_dashboard_from_days),
}


def _preset(name, feed, mandatory, partitions, mode, key) -> TargetSpec:
    transform, columns = TRANSFORMS[name]
    part, final = DAY_PARTS.get(name, (None, None))
    return TargetSpec(
        name, feed, tuple(mandatory), tuple(partitions), mode, tuple(key), transform, columns, part, final
    )


# The five curated targets. ``target_rules`` holds the same policy as data;
# :func:`targets_from_rules` reads it so that a team can change mandatory
# columns, partitions or write modes without a code change.
TARGETS = {
    t.name: t
    for t in (
        _preset("media_typed", "picture", ["date"], STAMP_COLUMNS, "append", ["date"]),
        _preset("media_recent_stats", "picture", ["explanation", "title"], [], "overwrite", ["timeframe"]),
        _preset("approach_typed", "asteroid", ["id", "date", "name"], STAMP_COLUMNS, "append", ["id", "date"]),
        _preset(
            "hazard_approaches",
            "asteroid",
            ["neo_reference_id", "date", "is_potentially_hazardous_asteroid", "is_sentry_object"],
            STAMP_COLUMNS,
            "append",
            ["neo_reference_id", "date"],
        ),
        _preset(
            "hazard_dashboard",
            "asteroid",
            ["neo_reference_id", "is_potentially_hazardous_asteroid"],
            [],
            "overwrite",
            ["neo_reference_id"],
        ),
    )
}


def targets_from_rules(rules: DataFrame) -> dict[str, TargetSpec]:
    """Target specs from a rules table (one small row per target).

    The rules table is configuration, a handful of rows, so it is read to the
    driver. Each named target must have a transform.
    """
    specs = {}
    for r in rules.select(
        "target", "feed", "mandatory_columns", "partition_columns", "write_mode", "declared_key"
    ).collect():
        if r.target not in TRANSFORMS:
            raise KeyError(f"no transform for target {r.target!r}")
        transform, columns = TRANSFORMS[r.target]
        part, final = DAY_PARTS.get(r.target, (None, None))
        specs[r.target] = TargetSpec(
            r.target,
            r.feed,
            tuple(r.mandatory_columns),
            tuple(r.partition_columns),
            r.write_mode,
            tuple(r.declared_key),
            transform,
            columns,
            part,
            final,
        )
    return specs
