"""Column expressions: decoding, typing, text measures and surrogate ids."""

from layerflow.functions.casts import (
    lenient_date,
    round_magnitude,
    round_magnitude_text,
    strict_date,
    to_bigint,
    to_double,
    to_flag,
    to_int32,
    truncate_mean,
)
from layerflow.functions.ids import md5_uuid
from layerflow.functions.json import object_members, parse_object
from layerflow.functions.text import (
    decode_body,
    record_json,
    serialize_record,
    upper_text,
    url_file_name,
    word_count,
)

__all__ = [
    "decode_body",
    "lenient_date",
    "md5_uuid",
    "object_members",
    "parse_object",
    "record_json",
    "round_magnitude",
    "round_magnitude_text",
    "serialize_record",
    "strict_date",
    "to_bigint",
    "to_double",
    "to_flag",
    "to_int32",
    "truncate_mean",
    "upper_text",
    "url_file_name",
    "word_count",
]

from layerflow.functions.time import utc_day, utc_hour, utc_month

__all__ += ["utc_day", "utc_hour", "utc_month"]
