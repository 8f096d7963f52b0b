"""Exact decimal arithmetic. Everything is rounded once, half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide, try_mod

AMOUNT_TYPE = "decimal(38,2)"


def line_revenue() -> Column:
    """The value of an order line before any discount."""
    return expr("quantity * unit_price")


def total(amount: Column | str) -> Column:
    """The sum of amounts, in a type wide enough for any number of rows."""
    return F.sum(amount).cast(AMOUNT_TYPE)


def or_zero(name: str) -> Column:
    """A count or an amount after an outer join, with 0 where there was nothing to add up."""
    return coalesce(name, lit(0)).alias(name)


def apply_discount(amount: Column, discount_pct: Column) -> Column:
    """The amount less a percentage, in whole cents. A null percentage gives no discount."""
    share = (100 - coalesce(discount_pct, lit(0))) * lit(Decimal("0.01"))
    return (amount * share).cast(AMOUNT_TYPE)


def ratio(
    numerator: Column, denominator: Column, places: int, digits: int = 38
) -> Column:
    """The quotient of two counts or amounts as ``decimal(digits, places)``, null if dividing by 0.

    A wide quotient comes rounded to six places, and rounding that again can be off by one in the
    last place. Taking the remainder off first makes the division exact and cuts the quotient one
    place after the last, which is all that rounding looks at.
    """
    shift = 10 ** (places + 1)
    dividend = numerator.cast(AMOUNT_TYPE) * shift
    divisor = denominator.cast(AMOUNT_TYPE)
    truncated = try_divide(dividend - try_mod(dividend, divisor), divisor)
    return (truncated / shift).cast(f"decimal({digits},{places})")


def percent(part: Column, whole: Column, places: int, digits: int = 38) -> Column:
    """``part`` as a percentage of ``whole``, null if the whole is 0."""
    return ratio(part * 100, whole, places, digits)
