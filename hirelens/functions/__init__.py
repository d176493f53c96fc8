"""Column expressions shared by the operators; all are built-in Spark SQL."""

from hirelens.functions.money import cents, cents_to_double, exact_mean
from hirelens.functions.presence import all_present, is_present
from hirelens.functions.times import duration_hours, duration_seconds, parse_rental_time

__all__ = [
    "all_present",
    "cents",
    "cents_to_double",
    "duration_hours",
    "duration_seconds",
    "exact_mean",
    "is_present",
    "parse_rental_time",
]
