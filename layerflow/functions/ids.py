"""Surrogate identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from layerflow.functions._util import as_col


def md5_uuid(text: Column | str) -> Column:
    """MD5 of the UTF-8 bytes of ``text`` as 32 lowercase hex digits, 8-4-4-4-12.

    No version or variant bits are set, so this is not an RFC 4122 UUIDv3; it
    is the plain digest laid out like a UUID. The raw text is hashed without
    trimming, so ``02000433`` and ``2000433`` differ. NULL gives NULL.
    """
    return F.regexp_replace(
        F.md5(as_col(text).cast("binary")),
        r"^(.{8})(.{4})(.{4})(.{4})(.{12})$",
        "$1-$2-$3-$4-$5",
    )
