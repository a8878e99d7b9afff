"""Column expressions built from native Spark functions (no Python UDFs)."""

from catalog_analytics.functions.conversions import (
    digits_to_long,
    month_name_date,
    narrow_float,
    price_units,
    whole_number,
)
from catalog_analytics.functions.hashing import unit_hash
from catalog_analytics.functions.text import normalised_name
from catalog_analytics.functions.time import utc_day, utc_month

__all__ = [
    "digits_to_long",
    "month_name_date",
    "narrow_float",
    "normalised_name",
    "price_units",
    "unit_hash",
    "utc_day",
    "utc_month",
    "whole_number",
]
