"""Labelling of message bodies, so that error bodies never pass as data.

An API answers a failed request with a small JSON error object instead of
the payload. Parsed against the payload schema, such a body looks like a
record with most fields missing. These expressions make the difference
visible.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from layerflow.functions import decode_body, object_members, to_double
from layerflow.functions._util import let

OK = "ok"
MALFORMED = "malformed"
RATE_LIMITED = "rate_limited"
TOO_LARGE = "too_large"
BAD_REQUEST = "bad_request"

FAILED_STATUSES = (RATE_LIMITED, TOO_LARGE, BAD_REQUEST)


def body_status(body: Column | str) -> Column:
    """Status of one message body.

    ``malformed`` when the body is NULL, not well-formed JSON or not a JSON
    object. An object with a top-level ``code`` or ``error`` member is a
    failure: ``rate_limited`` when ``code`` is 429 (number or numeric text)
    or the text of ``error.code`` contains ``RATE`` in any case, else
    ``too_large`` when ``code`` is 413, else ``bad_request``. Any other
    object is ``ok``.
    """
    return let(object_members(decode_body(body)), _status_of_members)


def _status_of_members(members: Column) -> Column:
    code = to_double(members.getItem("code"))
    error_code = F.get_json_object(members.getItem("error"), "$.code")
    failed = F.map_contains_key(members, "code") | F.map_contains_key(members, "error")
    rate = (code == 429) | F.upper(error_code).contains("RATE")
    return (
        F.when(members.isNull(), F.lit(MALFORMED))
        .when(~failed, F.lit(OK))
        .when(rate, F.lit(RATE_LIMITED))
        .when(code == 413, F.lit(TOO_LARGE))
        .otherwise(F.lit(BAD_REQUEST))
    )


def request_outcome(status_code: Column | str, remaining: Column | str) -> Column:
    """Outcome of one producer request from its HTTP status and quota header.

    ``timeout`` when there is no status, ``ok`` for 2xx, otherwise
    ``rate_limited`` for 429 or an exhausted quota, ``too_large`` for 413 and
    ``bad_request`` for anything else.
    """
    s = F.col(status_code) if isinstance(status_code, str) else status_code
    r = F.col(remaining) if isinstance(remaining, str) else remaining
    return (
        F.when(s.isNull(), F.lit("timeout"))
        .when(s.between(200, 299), F.lit(OK))
        .when((s == 429) | (r <= 0), F.lit(RATE_LIMITED))
        .when(s == 413, F.lit(TOO_LARGE))
        .otherwise(F.lit(BAD_REQUEST))
    )
