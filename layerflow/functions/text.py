"""Text expressions used by the base and curated layers.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from layerflow.functions._util import as_col


def decode_body(value: Column | str) -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD.

    NULL stays NULL. A string column is repaired the same way, so the
    function can be applied to bodies that were already cast to text.
    """
    return F.make_valid_utf8(as_col(value).cast("string"))


def upper_text(text: Column | str) -> Column:
    """Upper case by full Unicode case mapping (``ß`` becomes ``SS``)."""
    return F.upper(as_col(text))


def url_file_name(url: Column | str) -> Column:
    """Text after the last ``/``.

    A query string or fragment is kept, a trailing slash gives ``""``, a text
    without a slash is returned whole and NULL stays NULL.
    """
    return F.substring_index(as_col(url), "/", -1)


def word_count(text: Column | str) -> Column:
    """Number of U+0020 spaces plus one, as an int.

    ``""`` counts 1 and newlines or tabs do not separate words. Computed by
    arithmetic on lengths rather than by splitting, so no array is built.
    """
    c = as_col(text)
    return (F.length(c) - F.length(F.replace(c, F.lit(" "), F.lit(""))) + F.lit(1)).cast("int")


def serialize_record(*columns: Column | str) -> Column:
    """Join the given columns with ``;`` as plain text, skipping NULLs.

    Nothing is escaped, so the result is for people, not for parsing back;
    :func:`record_json` is the lossless alternative.
    """
    return F.concat_ws(";", *[as_col(c).cast("string") for c in columns])


# JSON writer options: keep NULL members and write time stamps as ISO-8601
# text to the microsecond (the default keeps only milliseconds).
RECORD_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def record_json(*names: str) -> Column:
    """One JSON object with a member per named column; NULL written as null."""
    return F.to_json(F.struct(*[F.col(n) for n in names]), RECORD_JSON_OPTIONS)
