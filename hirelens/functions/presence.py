"""Presence tests: the completeness rule behind every reject set.

A value is present when it is not null, not the empty string (for text) and
not NaN (for floating point).  Text made only of spaces counts as present.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def is_present(name: str, dtype: T.DataType) -> Column:
    """True when column ``name`` of type ``dtype`` holds a usable value."""
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        return c.isNotNull() & (c != F.lit(""))
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def all_present(schema: T.StructType, names: Iterable[str]) -> Column:
    """True when every named column is present; never null."""
    cond = F.lit(True)
    for name in names:
        cond = cond & is_present(name, schema[name].dataType)
    return F.coalesce(cond, F.lit(False))
