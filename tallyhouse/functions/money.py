"""Decimal arithmetic for prices and monetary amounts. Half cents round away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import AMOUNT, CENTS, EXACT_MONEY, PRICE

PRICE_PATTERN = r"\A-?[0-9]{1,10}(?:\.[0-9]{1,4})?\z"

# Strings that senders use to represent a missing value.
MISSING_VALUE_MARKERS = ("", "NA")


def price_is_missing(text: Column) -> Column:
    """Return whether the price is missing, as opposed to malformed."""
    return text.isNull() | text.isin(*MISSING_VALUE_MARKERS)


def parse_price(text: Column) -> Column:
    """Parse a plain decimal string that fits the price type exactly; otherwise return null."""
    return F.when(text.rlike(PRICE_PATTERN), text.try_cast(PRICE))


def line_total(quantity: Column, price: Column) -> Column:
    """Multiply quantity by unit price without loss of precision."""
    return (quantity * price).cast(AMOUNT)


def exact_sum(amount: Column | str) -> Column:
    """Sum amounts without loss of precision. Return 0 for empty or all-null input."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(EXACT_MONEY)


def to_cents(amount: Column) -> Column:
    """Round an exact amount to the nearest cent."""
    return amount.cast(CENTS)


def divide_to_cents(amount: Column, divisor: Column) -> Column:
    """Divide an amount by a positive integer and round to the nearest cent.

    Spark already rounds the quotient to six decimal places, so double rounding could push it
    across a half-cent boundary. Truncating the quotient to three decimal places avoids this.
    """
    thousandths = amount * 1000
    return to_cents((thousandths - thousandths % divisor) / divisor / 1000)


def share_of(amount: Column, total: Column) -> Column:
    """Return `amount / total` as a double, or null unless the total is positive."""
    return F.when(total > 0, F.try_divide(amount.cast("double"), total.cast("double")))
