"""Expressions for string normalization, lookup and parsing."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    create_map,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    try_element_at,
)

_INTEGER_PATTERN = r"(?U)^\s*([+-]?[0-9]+)\s*\z"
_DECIMAL_PATTERN = (
    r"(?U)^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*\z"
)


def normalize_name(name: Column) -> Column:
    """Normalize a name for matching by lowercasing it and trimming Unicode whitespace."""
    return lower(regexp_replace(name, r"(?U)^\s+|\s+\z", ""))


def look_up(key: Column, mapping: Mapping[str, Any]) -> Column:
    """Look up a key in a small literal map; null if the key is not found."""
    map_col = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return try_element_at(map_col, key)


def parse_integer(text: Column, integer_type: str) -> Column:
    """Parse optionally signed ASCII digits as an integer; null on invalid input or overflow."""
    return _extract_first_match(text, _INTEGER_PATTERN).try_cast(integer_type)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal as a double; null on invalid input, including ``NaN`` and ``Infinity``."""
    return _extract_first_match(text, _DECIMAL_PATTERN).try_cast("double")


def _extract_first_match(text: Column, pattern: str) -> Column:
    # Avoid regexp_extract: it returns "" on no match, and casting that costs an exception per row.
    return get(regexp_extract_all(text, lit(pattern)), 0)
