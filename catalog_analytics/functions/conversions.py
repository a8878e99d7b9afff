"""Turn display strings into typed values.

Each function maps a string column to a typed column and never raises: text
that cannot be read becomes NULL, under ANSI mode or not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, ASCII digits, and optionally a dot with more digits.  The
# first group is the whole part, which the conversion keeps (truncation).
PLAIN_DECIMAL = r"^([+-]?[0-9]+)([.][0-9]*)?\z"

# What a rating may read: a decimal number, perhaps with an exponent, or NaN.
NUMBER = r"^\s*([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN)\s*\z"

# Month-name date layouts, tried in this order: 'January 7, 2018', 'Jan 7, 2018'.
MONTH_NAME_FORMATS = ("MMMM d, yyyy", "MMM d, yyyy")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(c: Column | str, data_type: str = "int") -> Column:
    """Whole part of a plain decimal number, truncated toward zero.

    Spaces at both ends are ignored. '159' gives 159 and '12.7' gives 12;
    '3.0M', '1,000', '1e3', '.5', out-of-range numbers and NULL give NULL.
    """
    whole = F.regexp_extract(F.trim(_col(c)), PLAIN_DECIMAL, 1)
    return whole.try_cast(data_type)


def decimal_number(c: Column | str) -> Column:
    """A double; text that is not a number gives NULL, also with a type suffix such as '4.1d'."""
    text = _col(c)
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def digits_to_long(c: Column | str) -> Column:
    """Delete every non-digit and read the rest as a 64-bit count.

    '10,000+' gives 10000; text without digits or beyond 64 bits gives NULL.
    """
    return F.regexp_replace(_col(c), r"[^0-9]", "").try_cast("bigint")


def price_units(c: Column | str, symbol: str = "$") -> Column:
    """Price text in whole currency units: '$4.99' gives 4, '0' gives 0."""
    return whole_number(F.replace(_col(c), F.lit(symbol), F.lit("")))


def month_name_date(c: Column | str, formats: tuple[str, ...] = MONTH_NAME_FORMATS) -> Column:
    """Parse 'January 7, 2018' or 'Jan 7, 2018'; unreadable text gives NULL.

    The whole text must match, so trailing words or an impossible day give NULL.
    """
    text = _col(c)
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in formats])


def narrow_float(c: Column | str) -> Column:
    """Round a double to the nearest 32-bit float; NULL and NaN are kept."""
    return _col(c).cast("float")
