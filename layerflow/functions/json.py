"""Strict JSON reading on top of ``from_json``.

``from_json`` is lenient on its own: it accepts single quotes, ignores text
after the first value and reads two concatenated objects as one. The body is
therefore read as the first of two array elements, the second of which is a
marker. Text that is not one well-formed object either breaks the array, ends
it before the marker or adds elements.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from layerflow.functions._util import as_col, let

# Options that make the parser follow RFC 8259 rather than JavaScript.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


# Only member of the element that follows the body; a name that bodies won't hold.
END_MARKER = "layerflow-end-of-body"


def _single(text: Column, element: StructType | MapType) -> Column:
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{END_MARKER}":1}}]'))
    is_struct = isinstance(element, StructType)
    marked = StructType([*element.fields, StructField(END_MARKER, StringType())]) if is_struct else element

    def first(elements: Column) -> Column:
        body = F.get(elements, F.lit(0))
        value = F.when(body.isNotNull(), F.struct(*(body[f.name].alias(f.name) for f in element.fields))) if is_struct else body
        return F.when((F.size(elements) == 2) & (F.get(elements, F.lit(1))[END_MARKER] == "1"), value)

    return let(F.from_json(wrapped, ArrayType(marked), STRICT_JSON), first)


def parse_object(text: Column | str, schema: StructType) -> Column:
    """Read ``text`` against ``schema`` when it is one well-formed JSON object.

    Missing and JSON-null members give NULL fields; a body that is NULL, not
    well-formed or more than one value gives a NULL struct. Leaves declared as
    strings keep string text unchanged and receive numbers and booleans as
    their JSON text, numbers in shortest form (``10.40`` gives ``10.4``).
    """
    return _single(as_col(text), schema)


def object_members(text: Column | str) -> Column:
    """``map<string,string>`` of the top-level members of a JSON object body.

    NULL unless the body is one well-formed JSON object: arrays, scalars,
    ``null``, malformed and truncated text all give NULL. A member whose value
    is null is present with a NULL value; nested values are kept as JSON text.
    """
    return _single(as_col(text), MapType(StringType(), StringType()))
