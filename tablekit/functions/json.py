"""JSON payloads in binary or text columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_json(payload: str | Column, schema: StructType | str) -> Column:
    """UTF-8 bytes (or text) to a struct. A value that is not a complete JSON object
    gives a struct of NULLs, never an error; unknown fields are ignored."""
    text = _col(payload).cast("string")
    # The parser stops behind the first object; as the one item of an array, a value with
    # anything behind it is no longer valid.
    single = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return F.from_json(F.when(single, text).otherwise("{"), schema,
                       {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"})


def encode_json(fields: dict[str, Column]) -> Column:
    """A JSON object of the given fields as UTF-8 bytes; NULL fields are written as
    JSON null."""
    return F.encode(F.to_json(F.struct(*[c.alias(k) for k, c in fields.items()]),
                              {"ignoreNullFields": "false"}), "UTF-8")
