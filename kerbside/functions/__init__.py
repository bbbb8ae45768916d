"""Column expressions: parsing raw sensor text into typed values, all built from Spark SQL functions."""

from kerbside.functions.numbers import (
    counter_value,
    is_counter,
    is_number,
    number_value,
    round_half_even,
)
from kerbside.functions.timestamps import floor_hour, iso_timestamp

__all__ = [
    "counter_value", "floor_hour", "is_counter", "is_number",
    "iso_timestamp", "number_value", "round_half_even",
]
