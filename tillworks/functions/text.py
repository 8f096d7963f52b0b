"""String expressions for names, labels and comparison keys."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    trim,
    when,
)


def full_name() -> Column:
    """Concatenate a customer's first and last name, as stored, separated by a space."""
    return concat("first_name", lit(" "), "last_name")


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase user-entered text for comparison."""
    return lower(trim(text))


def concat_key(key_columns: tuple[str, ...]) -> Column:
    """Concatenate the key columns into a colon-separated string."""
    return concat_ws(":", *(col(name).cast("string") for name in key_columns))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the first label whose condition is true. A null condition is treated as false."""
    cases = [when(condition, label) for label, condition in conditions.items()]
    return coalesce(*cases, lit(otherwise).cast("string"))


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose conditions are true."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )
