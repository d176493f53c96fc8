"""Money handling.

Amounts are stored as 32-bit floats with cents precision.  Summing floats
drifts in the seventh digit, so each amount is first rounded to whole cents
(half up) and carried as a double that holds that whole number.  Sums of whole
numbers in doubles are exact up to 2^53 cents, whatever their order, and run as
primitive arithmetic in generated code.  Larger and infinite amounts take part
too, with the precision of a double.  Results are ``cents / 100``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS_DECIMAL = "decimal(12,2)"


def cents(col: Column | str) -> Column:
    """Stored amount in whole cents, as a double; null for null or NaN input."""
    c = F.col(col) if isinstance(col, str) else col
    exact = (c.try_cast(CENTS_DECIMAL) * F.lit(100).cast("decimal(3,0)")).cast("double")
    return F.coalesce(exact, F.when(~F.isnan(c), F.rint(c.cast("double") * 100)))


def cents_to_double(col: Column) -> Column:
    """Whole cents -> amount as double."""
    return col.cast("double") / F.lit(100.0)


def exact_mean(total: Column, count: Column) -> Column:
    """double(total) / count, null when count is zero or null."""
    return F.try_divide(total.cast("double"), count.cast("double"))


def mean_amount(total_cents: Column, count: Column) -> Column:
    """Mean amount from a cent total: double(total) / count, as an amount."""
    return F.try_divide(cents_to_double(total_cents), count.cast("double"))
