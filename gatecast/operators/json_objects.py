"""Parse JSON columns that may be truncated, have trailing garbage or not match the schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    inline,
    json_array_length,
    lit,
    ltrim,
    regexp_replace,
    struct,
    substr,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, DoubleType, StructType, VariantType

from gatecast.functions.text import parse_decimal

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+)"'
# Prepended to every JSON string so its unquoted content is never mistaken for an array or object.
_MARKER_PREFIX = "_"


def parse_json_objects(df: DataFrame, column: str, schema: StructType) -> DataFrame:
    """Parse a JSON string column, replacing it with ``readable`` and ``content``.

    ``readable`` is true if the text is exactly one well-formed JSON object, regardless of schema.
    If so, ``content`` is the object parsed with ``schema``, with nulls for missing or mismatched
    fields. Duplicate keys resolve to the last value, and doubles may be encoded as strings.

    Nearly all records match the schema and are parsed once by ``from_json``. That parser discards
    the rest of an array after a mismatched element, so the few records that do not match are
    reparsed one nesting level at a time.
    """
    text, typed = col(column), col("_typed")
    matches_schema = typed["misfit"].isNull()

    def parse_in_envelope(fields: StructType) -> Column:
        envelope = concat(lit('{"content":'), text, lit(',"complete":true}'))
        envelope_schema = fields.add("complete", "boolean").add("misfit", "string")
        return from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)

    # Spark stops parsing after the first JSON value, so wrap the text in an object and in an array.
    # Any trailing content fails at least one of the two checks.
    expected = struct(
        lit(True).alias("complete"), lit(None).cast("string").alias("misfit")
    )
    valid_in_object = when(matches_schema, typed["complete"]).otherwise(
        parse_in_envelope(StructType()) == expected
    )
    valid_in_array = json_array_length(concat(lit("["), text, lit("]"))) == 1
    is_object = ltrim(text, lit(" \t\r\n")).startswith("{")
    parsed = df.withColumn(
        "_typed", parse_in_envelope(StructType().add("content", schema))
    ).withColumn(
        "readable", coalesce(is_object & valid_in_object & valid_in_array, lit(False))
    )
    prefixed = when(
        col("readable") & ~matches_schema,
        regexp_replace(text, _JSON_STRING_PATTERN, f'"{_MARKER_PREFIX}$1"'),
    )
    content = when(matches_schema, typed["content"]).otherwise(
        _parse_as_type(col("_marked"), schema)
    )
    result = struct("readable", when(col("readable"), content).alias("content"))
    # The generator blocks predicate pushdown, which would reparse the text for each filter.
    other_columns = (name for name in df.columns if name != column)
    return parsed.withColumn("_marked", prefixed).select(
        *other_columns, inline(array(result))
    )


def _parse_as_type(value: Column, data_type: DataType) -> Column:
    """Parse JSON with marker-prefixed strings, or one such string's content, as ``data_type``."""
    if isinstance(data_type, StructType):
        json_object = when(ltrim(value, lit(" \t\r\n")).startswith("{"), value)
        fields = (
            _parse_as_type(_extract_field(json_object, f.name), f.dataType).alias(
                f.name
            )
            for f in data_type
        )
        return struct(*fields)
    if isinstance(data_type, ArrayType):
        items = from_json(when(value.startswith("["), value), "array<string>")
        return transform(
            items, lambda item: _parse_as_type(item, data_type.elementType)
        )
    # Bind the value to a lambda argument so it is evaluated once, however often it is referenced.
    return transform(array(value), lambda scalar: _parse_scalar(scalar, data_type))[0]


def _extract_field(prefixed_json: Column, name: str) -> Column:
    return from_json(prefixed_json, StructType().add(_MARKER_PREFIX + name, "string"))[
        _MARKER_PREFIX + name
    ]


def _parse_scalar(value: Column, data_type: DataType) -> Column:
    is_string = value.startswith(_MARKER_PREFIX)
    unprefixed = substr(value, lit(len(_MARKER_PREFIX) + 1))
    if isinstance(data_type, VariantType):
        scalar_or_empty = when(value.rlike(r"^[\[{]"), "{}").otherwise(value)
        return when(is_string, unprefixed.try_cast(data_type)).otherwise(
            try_parse_json(scalar_or_empty)
        )
    text = when(is_string, unprefixed).otherwise(value)
    return parse_decimal(text) if isinstance(data_type, DoubleType) else text
