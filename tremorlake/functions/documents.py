"""Strict parsing of strings that must contain exactly one JSON document."""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    size,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from tremorlake import schemas

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flaw",
}
# The name is random so that input cannot spoof the sentinel or inject a duplicate envelope key.
_SENTINEL_FIELD = f"seal_{uuid.uuid4().hex}"


def parse_json_strict(
    text: Column | str, schema: StructType | MapType, exact_types: bool = False
) -> Column:
    """Parse a JSON object, returning null if the text is truncated, is malformed or has trailing content.

    ``from_json`` ignores anything after the first value, so the text is wrapped in an array and followed by
    a sentinel. The sentinel is the second of two elements only if the text is exactly one value. A type
    mismatch nulls the field, or the whole document with ``exact_types``. Map values must be structs.
    """
    is_struct = isinstance(schema, StructType)
    element_type = (
        schemas.struct(schema, **{_SENTINEL_FIELD: schemas.STRING})
        if is_struct
        else schema
    )
    envelope_schema = schemas.struct(
        **{_SENTINEL_FIELD: ArrayType(element_type)}, flaw=schemas.STRING
    )
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL_FIELD}":['), text, lit(f',{{"{_SENTINEL_FIELD}":{{}}}}]}}')
    )

    def unwrap(envelope: Column) -> Column:
        document, sentinel = (
            get(envelope[_SENTINEL_FIELD], index) for index in range(2)
        )
        is_single_value = (size(envelope[_SENTINEL_FIELD]) == 2) & sentinel[
            _SENTINEL_FIELD
        ].isNotNull()
        is_valid = (
            is_single_value & envelope["flaw"].isNull()
            if exact_types
            else is_single_value
        )
        return when(
            is_valid, document.dropFields(_SENTINEL_FIELD) if is_struct else document
        )

    # Transforming a one-element array binds the parsed value to a lambda variable, so it is evaluated once.
    return transform(
        array(from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS)), unwrap
    )[0]
