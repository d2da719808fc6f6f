"""Number parsing, rounding and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from berthline.functions.text import col_of, strip_spaces

__all__ = [
    "PLAIN_DECIMAL", "plain_decimal", "exact_decimal", "EXACT", "parse_br_number", "round_half_even",
    "clip_lower", "format_percent", "format_thousands",
]

# A plain decimal: optional sign, digits, optional point and digits.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def plain_decimal(c) -> Column:
    """Trimmed text that is a plain decimal, as a double; anything else is null.

    A bare cast would also accept forms such as ``1d``, ``NaN`` or ``Infinity``;
    the pattern guard rejects them."""
    t = strip_spaces(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


# Exact type for parsed amounts whose sums are rounded: summing doubles in a
# different order can move a value sitting on a half-cent across it.
EXACT = "decimal(32,8)"


def exact_decimal(c) -> Column:
    """Trimmed plain-decimal text as an exact decimal with up to 24 digits
    before the point; other text is null. A larger number is an error, since
    reports would count a null as 0."""
    t = strip_spaces(c)
    too_large = F.raise_error(F.concat(F.lit("amount too large: "), t)).cast(EXACT)
    return F.when(t.rlike(PLAIN_DECIMAL), F.coalesce(t.try_cast(EXACT), too_large))


def parse_br_number(c) -> Column:
    """Brazilian number text: dots are thousands separators and the comma is
    the decimal point, so ``1.234,50`` is 1234.5. Null when not a number."""
    return plain_decimal(F.translate(strip_spaces(c), ",.", "."))


def round_half_even(c, digits: int) -> Column:
    """Round half to even (banker's rounding), as the reports do."""
    return F.bround(col_of(c), digits) + F.lit(0.0)


def clip_lower(c, floor: float = 0.0) -> Column:
    """Floor at ``floor``; null stays null."""
    c = col_of(c)
    return F.when(c < floor, F.lit(float(floor))).otherwise(c)


def format_percent(c, digits: int = 2) -> Column:
    """A fraction as a percentage text, e.g. 0.1234 -> '12.34%'."""
    return F.format_string(f"%.{digits}f%%", col_of(c) * 100)


def format_thousands(c, digits: int = 2, thousands: str = ".", decimal: str = ",") -> Column:
    """Grouped thousands with chosen separators; the default is the Brazilian
    form, 1234567.891 -> '1.234.567,89'."""
    text = F.format_number(col_of(c), digits)  # '1,234,567.89'
    return F.translate(text, ",.", thousands + decimal)
