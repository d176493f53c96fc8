"""Typed reads of the four input tables, Parquet or headed CSV.

An input location is a file path, or ``catalog:<database>.<table>`` for a
table registered in the Spark catalog (for example a dimension stored
bucketed by its key, see :mod:`hirelens.plans.dimensions`).

Columns always bind by name.  A CSV file's header decides the column order of
the read schema, and ``enforceSchema=False`` makes Spark reject a file whose
header differs, so reordered columns are never silently swapped.  Columns the
declared schema lists but the data lacks read as typed nulls; a column whose
stored type differs is cast to the declared type.  Reads stay lazy, so
Catalyst prunes unused columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens import csv_format, schemas


@dataclass(frozen=True)
class InputPaths:
    """Where the input tables live, and in which file format."""

    rentals: str
    vehicles: str
    locations: str
    renters: str
    fmt: str = "parquet"
    changes: str | None = None

    @classmethod
    def from_folder(cls, folder: str, fmt: str = "parquet") -> "InputPaths":
        """Tables stored as ``<folder>/<table>.<fmt>``."""
        folder = folder.rstrip("/")
        return cls(
            rentals=f"{folder}/{schemas.RENTALS}.{fmt}",
            vehicles=f"{folder}/{schemas.VEHICLES}.{fmt}",
            locations=f"{folder}/{schemas.LOCATIONS}.{fmt}",
            renters=f"{folder}/{schemas.RENTERS}.{fmt}",
            fmt=fmt,
            changes=f"{folder}/{schemas.CHANGES}.{fmt}",
        )

    def path_of(self, table: str) -> str:
        return {
            schemas.RENTALS: self.rentals,
            schemas.VEHICLES: self.vehicles,
            schemas.LOCATIONS: self.locations,
            schemas.RENTERS: self.renters,
            schemas.CHANGES: self.changes,
        }[table]


def _raw_reader(spark: SparkSession, fmt: str):
    reader = spark.read
    if fmt == "csv":
        # Nulls are empty fields.
        reader = reader.options(**csv_format.FORMAT, **csv_format.RECORDS_SPAN_LINES)
    return reader


CATALOG_PREFIX = "catalog:"


def catalog_table(path: str | list[str]) -> str | None:
    """The table name of a ``catalog:`` location, else None."""
    return path[len(CATALOG_PREFIX):] if isinstance(path, str) and path.startswith(CATALOG_PREFIX) else None


def read_columns(spark: SparkSession, path: str, fmt: str = "parquet") -> list[tuple[str, str]]:
    """Column names and stored types of a table, read from metadata only.

    Parquet footers give names and types; a CSV header gives names, typed as
    text; a catalog table gives its registered schema.  No data rows are
    scanned.
    """
    table = catalog_table(path)
    if table is not None:
        return [(f.name, f.dataType.simpleString()) for f in spark.table(table).schema.fields]
    if fmt == "csv":
        names = _raw_reader(spark, fmt).csv(path).columns
        return [(n, "string") for n in names]
    df = spark.read.format(fmt).load(path)
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields]


def read_table(spark: SparkSession, path: str | list[str], table: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table, or some of its files, with its declared schema, binding columns by name."""
    declared: T.StructType = schemas.DECLARED_SCHEMAS[table]
    if fmt == "csv":  # a 32-bit float would change the cents of large amounts written as text
        declared = T.StructType([T.StructField(f.name, T.DoubleType()) if f.dataType == T.FloatType() else f
                                 for f in declared.fields])
    registered = catalog_table(path)
    if registered is not None:
        raw = spark.table(registered)
    elif fmt == "csv":
        header = _raw_reader(spark, fmt).csv(path).columns
        by_name = {f.name: f for f in declared.fields}
        read_schema = T.StructType([
            by_name.get(name, T.StructField(name, T.StringType(), True)) for name in header])
        raw = (_raw_reader(spark, fmt).schema(read_schema)
               .option("enforceSchema", False)
               .option("mode", "PERMISSIVE")
               .csv(path))
    else:
        raw = spark.read.format(fmt).load(path)
    stored = {f.name: f.dataType for f in raw.schema.fields}
    cols = []
    for field in declared.fields:
        if field.name not in stored:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif stored[field.name] != field.dataType:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return raw.select(*cols)
