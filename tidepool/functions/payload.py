"""Message payloads: bytes to text, JSON checks, single fields and JSON encoding.

Everything here is a JVM-side column expression, so it stays inside whole-stage code generation.
Spark's JSON readers are lenient about text after the first value (``{"a": 1} x`` parses); the
checks below are not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The timestamp layout used when records are written as JSON: microseconds and an offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def decode_payload(value: Column) -> Column:
    """Bytes to UTF-8 text; invalid byte sequences become the replacement character."""
    return F.make_valid_utf8(value.cast("string"))


def is_utf8(value: Column) -> Column:
    """True when the bytes are valid UTF-8 (NULL for NULL)."""
    return F.is_valid_utf8(value.cast("string"))


def trimmed(text: Column) -> Column:
    """Text without white space of any kind around it."""
    return F.regexp_replace(text, r"\A\s+|\s+\z", "")


def is_blank(text: Column) -> Column:
    """Empty or only white space (NULL stays NULL)."""
    return F.length(F.regexp_replace(text, r"\s", "")) == 0


def is_json_object(text: Column) -> Column:
    """True when ``text`` is one complete JSON object; false for NULL, arrays, scalars or junk."""
    return text.rlike(r"^\s*\{") & is_json_value(text)


def is_json_value(text: Column) -> Column:
    """True when ``text`` is one complete strict JSON value with nothing but white space around it.

    The parser ignores what follows the first value. So the text is put into an array before a
    checksum of itself: only if it is a single value does the array have two items, the checksum last.
    """
    end = F.md5(text.cast("binary"))
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), end, F.lit('"]'))), "$",
                              "array<variant>")
    return F.coalesce((F.size(items) == 2) & (F.try_variant_get(F.get(items, F.lit(1)), "$", "string") == end),
                      F.lit(False))


def classify_payload(text: Column) -> Column:
    """'json' when the text is one strict JSON value with white space around it at most, otherwise 'text'."""
    return F.when(is_json_value(trimmed(text)), F.lit("json")).otherwise(F.lit("text"))


def json_field(text: Column, field: str, kind: str) -> Column:
    """A top-level field of a JSON object when it has the given JSON kind, else NULL.

    ``kind`` is 'number', 'string' or 'integer'. The value is read through the variant type, so
    a number written as text ("12") does not count as a number.
    """
    v = F.try_parse_json(text)
    path = f"$.{field}"
    item = F.try_variant_get(v, path, "variant")
    type_name = F.schema_of_variant(item)
    if kind == "number":
        numeric = type_name.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL.*)$")
        return F.when(numeric, F.try_variant_get(v, path, "double"))
    if kind == "integer":
        integral = type_name.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT)$")
        return F.when(integral, F.try_variant_get(v, path, "bigint"))
    if kind == "string":
        return F.when(type_name == "STRING", F.try_variant_get(v, path, "string"))
    raise ValueError(f"unknown JSON kind {kind!r}")


def encode_json(cols: Sequence[Column | str]) -> Column:
    """A record to JSON text, writing NULL fields as JSON null and timestamps in full."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false",
                                       "timestampFormat": JSON_TIMESTAMP_FORMAT})
