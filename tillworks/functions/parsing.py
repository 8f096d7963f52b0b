"""Strict parsing of strings into declared types. Spark's casts alone would also accept "1e3", "yes" or "2025-3"."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, trim, when

INTEGER_PATTERN = r"[+-]?[0-9]+"

# The accepted string format for each type.
TYPE_PATTERNS = {
    "smallint": INTEGER_PATTERN,
    "int": INTEGER_PATTERN,
    "bigint": INTEGER_PATTERN,
    "decimal": rf"{INTEGER_PATTERN}(\.[0-9]+)?",
    "boolean": r"(?i:true|false)",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    "timestamp": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
}


def is_parseable(text: Column, declared_type: str) -> Column:
    """Check whether the trimmed text matches the type's format. Dates must also be valid calendar dates."""
    base_type = declared_type.partition("(")[0]
    trimmed = trim(text)
    is_match = trimmed.rlike(rf"\A{TYPE_PATTERNS[base_type]}\z")
    return (
        is_match & trimmed.try_cast("date").isNotNull()
        if base_type in ("date", "timestamp")
        else is_match
    )


def try_parse(text: Column, declared_type: str) -> Column:
    """Parse the text, returning null if it is malformed or overflows after rounding. Timestamps are read as UTC."""
    trimmed = (
        concat(trim(text), lit("Z")) if declared_type == "timestamp" else trim(text)
    )
    return when(is_parseable(text, declared_type), trimmed.try_cast(declared_type))
