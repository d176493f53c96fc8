"""Reading the input tables and checking their columns before any data is read."""

from hirelens.sources.checks import (
    MissingColumnError,
    header_check_rows,
    require_columns,
    schema_conformance_rows,
)
from hirelens.sources.tables import InputPaths, read_columns, read_table

__all__ = [
    "InputPaths",
    "MissingColumnError",
    "header_check_rows",
    "read_columns",
    "read_table",
    "require_columns",
    "schema_conformance_rows",
]
