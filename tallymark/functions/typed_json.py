"""Strict parsing of JSON objects into typed columns.

Spark's built-in parser ignores trailing text and coerces any value to a string, so it cannot
distinguish valid messages from corrupt ones. This module uses an Arrow UDF instead.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Python types accepted for each Spark column type.
ACCEPTED_PYTHON_TYPES = {
    "string": (str,),
    "bigint": (int,),
    "double": (int, float),
    "boolean": (bool,),
}


def parse_json_fields(payload: Column, schema: StructType) -> Column:
    """Parse a JSON payload into a struct of ``status`` and, when it is ``ok``, ``members``.

    The status is ``deleted`` for a null payload, ``malformed`` unless the payload is valid UTF-8
    containing exactly one standard JSON object, and ``wrong_type`` if a non-null field does not
    match its type in ``schema``. Field names must match exactly, the last value of a duplicate key
    is used, and fields not in the schema are ignored.
    """
    field_types = {field.name: field.dataType.simpleString() for field in schema}
    if unsupported_types := set(field_types.values()) - set(ACCEPTED_PYTHON_TYPES):
        raise ValueError(
            f"a member must be one of {list(ACCEPTED_PYTHON_TYPES)}, not {unsupported_types.pop()}"
        )
    result_schema = StructType().add("status", "string").add("members", schema)
    arrow_type = to_arrow_type(result_schema)

    def parse_batch(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [_read(content, field_types) for content in payloads.to_pylist()],
            arrow_type,
        )

    return arrow_udf(parse_batch, result_schema)(payload)


def _read(
    content: bytes | None, field_types: Mapping[str, str]
) -> tuple[str, dict | None]:
    if content is None:
        return "deleted", None
    try:
        # parse_constant=int rejects NaN and Infinity, which are not valid JSON.
        parsed = json.loads(
            content.decode(), parse_int=_parse_integer, parse_constant=int
        )
    except (ValueError, RecursionError):
        parsed = None
    if not isinstance(parsed, dict):
        return "malformed", None
    fields = {
        name: parsed[name] for name in field_types if parsed.get(name) is not None
    }
    if any(
        type(value) not in ACCEPTED_PYTHON_TYPES[field_types[name]]
        for name, value in fields.items()
    ):
        return "wrong_type", None
    return "ok", {
        name: _coerce_value(value, field_types[name]) for name, value in fields.items()
    }


def _parse_integer(digits: str) -> int | float:
    fits_int64 = len(digits) <= 20 and -(2**63) <= int(digits) < 2**63
    return int(digits) if fits_int64 else float(digits)


def _coerce_value(value: object, column_type: str) -> object:
    if isinstance(value, str):
        # A JSON escape can produce a lone surrogate, which cannot be encoded as UTF-8.
        return value.encode("utf-16", "surrogatepass").decode("utf-16", "replace")
    return float(value) if column_type == "double" else value


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
