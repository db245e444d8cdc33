"""Safe casts for JSON values (Spark variants) whose type is not guaranteed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace, schema_of_variant, when

from gatecast.functions.text import parse_integer


def json_text(value: Column) -> Column:
    """Return a JSON scalar as an unmodified string; null for JSON null, arrays and objects."""
    return when(
        ~schema_of_variant(value).rlike("^(ARRAY|OBJECT)"), value.try_cast("string")
    )


def json_integer(
    value: Column, integer_type: str, *, allow_commas: bool = False
) -> Column:
    """Parse an integer from a JSON number or string. Decimals, even 12.0, return null."""
    text = when(
        schema_of_variant(value).isin("BIGINT", "STRING"), value.try_cast("string")
    )
    return parse_integer(
        replace(text, lit(",")) if allow_commas else text, integer_type
    )
