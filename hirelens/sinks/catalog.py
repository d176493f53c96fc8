"""Registering published KPI folders as tables of one catalog database.

Each table is an external Parquet table over its folder, with the partition
columns of its layout.  A partition column ``c`` of text reads empty text as
null; ``coalesce(stored_c, c)`` gives the exact text.  Registration creates the table if missing (or points
it at a new folder), drops listed partitions whose folder is gone (a rerun
may remove leaves), discovers new partition folders and refreshes cached
file listings, so the catalog always matches what is on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from hirelens import schemas
from hirelens.sinks.files import stored_name
from hirelens.sinks.paths import path_exists

PARTITION_TYPES = {"execution_date": "STRING", "date": "DATE"}


def _quote(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def table_ddl_schema(table: str) -> tuple[str, list[str]]:
    """Column list (data columns, then partition columns) and partition names."""
    spec = schemas.KPI_TABLES[table]
    schema: T.StructType = spec["schema"]
    parts = list(spec["partitions"])
    cols = []
    for f in schema.fields:
        if f.name not in parts:
            cols.append(f"{_quote(f.name)} {f.dataType.simpleString().upper()}")
    cols += [f"{_quote(stored_name(p))} STRING" for p in parts[1:]]
    for p in parts:
        if p in schema.fieldNames():
            cols.append(f"{_quote(p)} {schema[p].dataType.simpleString().upper()}")
        else:
            cols.append(f"{_quote(p)} {PARTITION_TYPES[p]}")
    return ", ".join(cols), parts


def _table_location(spark: SparkSession, qualified: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified}").collect()
    for r in rows:
        if r[0] == "Location":
            return r[1]
    return None


def _normalize(path: str) -> str:
    return path.rstrip("/").removeprefix("file:")


def register_table(spark: SparkSession, database: str, table: str, path: str) -> None:
    """Create or update one external KPI table and sync its partitions."""
    qualified = f"{_quote(database)}.{_quote(table)}"
    cols, parts = table_ddl_schema(table)
    if spark.catalog.tableExists(f"{database}.{table}"):
        location = _table_location(spark, qualified)
        if location is None or _normalize(location) != _normalize(path):
            spark.sql(f"DROP TABLE {qualified}")
    if not spark.catalog.tableExists(f"{database}.{table}"):
        escaped = path.replace("'", "\\'")
        spark.sql(f"CREATE TABLE {qualified} ({cols}) USING parquet "
                  f"PARTITIONED BY ({', '.join(_quote(p) for p in parts)}) LOCATION '{escaped}'")
    # Lists new partition folders and drops those that are gone.
    spark.sql(f"MSCK REPAIR TABLE {qualified} SYNC PARTITIONS")
    spark.sql(f"REFRESH TABLE {qualified}")


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    clause = " LOCATION '" + location.replace("'", "\\'") + "'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{clause}")


def register_kpi_tables(spark: SparkSession, database: str, output_base: str,
                        location: str | None = None) -> DataFrame:
    """Register the published KPI folders; one row per table with partitions and rows.

    Tables whose folder has not been published yet are left out.
    """
    ensure_database(spark, database, location)
    out = []
    for table in schemas.KPI_TABLES:
        path = f"{output_base.rstrip('/')}/{table}"
        if not path_exists(spark, path):
            continue
        register_table(spark, database, table, path)
        qualified = f"{_quote(database)}.{_quote(table)}"
        n_parts = spark.sql(f"SHOW PARTITIONS {qualified}").count()
        parts = ",".join(schemas.KPI_TABLES[table]["partitions"])
        out.append(spark.sql(
            f"SELECT '{table}' AS table_name, '{parts}' AS partition_columns, "
            f"CAST({n_parts} AS BIGINT) AS partitions, count(*) AS row_count FROM {qualified}"))
    result = out[0]
    for df in out[1:]:
        result = result.unionByName(df)
    return result


def snapshot_counts_sql(database: str, table: str) -> str:
    """SQL counting rows per snapshot of a registered table, snapshot as text."""
    col = schemas.KPI_TABLES[table]["snapshot_column"]
    return (f"SELECT '{table}' AS table_name, CAST({_quote(col)} AS STRING) AS snapshot_date, "
            f"count(*) AS row_count FROM {_quote(database)}.{_quote(table)} GROUP BY {_quote(col)}")


def snapshot_counts(spark: SparkSession, database: str) -> DataFrame:
    """Rows per table and snapshot, read through SQL on the registered tables."""
    result = None
    for table in schemas.KPI_TABLES:
        df = spark.sql(snapshot_counts_sql(database, table))
        result = df if result is None else result.unionByName(df)
    return result
