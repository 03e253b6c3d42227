"""Strict JSON parsing.

``from_json`` coerces numbers to strings, returns partial results for malformed objects and ignores
trailing content. These expressions use Spark's variant type, which preserves JSON types.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns for the type names that schema_of_variant returns for each JSON type.
STRING = "STRING"
INTEGER = "BIGINT"
NUMBER = r"BIGINT|DOUBLE|DECIMAL\(\d+,\d+\)"
OBJECT = "OBJECT<.*>"
NUMBER_ARRAY = f"ARRAY<(?:{NUMBER})>"


def parse_strict(text: Column | str) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one complete JSON value."""
    # The parser stops after one value, so wrap the text in an array ending in a sentinel that it
    # cannot contain. Trailing content then either invalidates the array or shifts the sentinel.
    sentinel = F.md5(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    )
    validated = F.filter(
        F.array(wrapped), lambda v: F.try_variant_get(v, "$[1]", "string") == sentinel
    )
    return F.try_variant_get(F.get(validated, 0), "$[0]", "variant")


def holds(value: Column | str, path: str, type_pattern: str) -> Column:
    """Return whether the variant's type at ``path`` matches ``type_pattern``. Never null."""
    actual_type = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
    return F.coalesce(actual_type, F.lit("VOID")).rlike(rf"(?s)\A(?:{type_pattern})\z")


def has_type_or_null(value: Column | str, path: str, type_pattern: str) -> Column:
    """Check the type like ``holds``, but also accept a null or missing value."""
    return holds(value, path, f"{type_pattern}|VOID")
