"""Writers for reject sets, KPI tables and exports.

Layouts:

* dated reject CSV:   ``<reject_base>/<dataset>/<run_date>/``
* latest reject CSV:  ``<reject_base>/<dataset>/``
* fleet KPI Parquet:  ``<base>/<table>/execution_date=<d>/<col>=<v>/...``
* daily snapshot:     ``<base>/<table>/date=<d>/``
* export CSV:         ``<export_base>/<query>/<run_date>/``

Every write overwrites exactly one folder that belongs to one run date (or,
for latest sets, to one dataset), so a rerun replaces its own date and leaves
other dates alone, and a run stopped part-way is repaired by running again.
Spark's commit protocol keeps half-written task output out of the folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens import csv_format

# Reading our own files back: an unquoted empty field is null and a quoted
# empty field is the empty string.  The null marker is set to a control
# character that never occurs in the data, so "" is not turned into null.
CSV_READ_OPTIONS = {
    **csv_format.FORMAT,
    **csv_format.RECORDS_SPAN_LINES,
    "nullValue": "\u0001",
    "mode": "PERMISSIVE",
}


def write_csv(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").options(**csv_format.FORMAT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def dated_reject_path(reject_base: str, dataset: str, run_date: str) -> str:
    return f"{reject_base.rstrip('/')}/{dataset}/{run_date}"


def latest_reject_path(reject_base: str, dataset: str) -> str:
    return f"{reject_base.rstrip('/')}/{dataset}"


def table_path(base: str, table: str) -> str:
    return f"{base.rstrip('/')}/{table}"


def stored_name(column: str) -> str:
    """Name under which the files of a table keep a partition column's exact text."""
    return f"stored_{column}"


def write_date_partitioned(df: DataFrame, root: str, date_column: str, run_date: str,
                           partition_cols: tuple[str, ...], keep_date_column: bool) -> str:
    """Replace ``<root>/<date_column>=<run_date>`` with ``df``.

    Below the date folder the data is partitioned by ``partition_cols``.
    Folder names cannot tell empty text from null (both land in Spark's
    default null partition), so the files also hold those columns as
    ``stored_<column>``.  Rows are first hash-partitioned by the columns so
    each leaf folder gets one file instead of one per task.  The number of
    tasks is given, since small rows in many folders would else be merged
    into one task that opens every folder.
    """
    target = f"{root.rstrip('/')}/{date_column}={run_date}"
    data = df if keep_date_column else df.drop(date_column)
    data = data.withColumns({stored_name(c): F.col(c) for c in partition_cols})
    tasks = df.sparkSession.sparkContext.defaultParallelism
    writer_df = data.repartition(tasks, *partition_cols) if partition_cols else data
    # Static mode also removes leaf folders that the new result lacks.
    writer = writer_df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_cols:
        writer = writer.partitionBy(*partition_cols)
    writer.parquet(target)
    return target


def read_partitioned(spark: SparkSession, root: str, schema: T.StructType,
                     partition_schema: T.StructType | None = None,
                     text_partitions: tuple[str, ...] = (), folder: str | None = None) -> DataFrame:
    """Read a partitioned table with explicit types (partition text stays text).

    ``text_partitions`` get their exact text back; ``folder`` is the one
    partition folder below ``root`` to open instead of all.
    """
    fields = list(schema.fields)
    if partition_schema is not None:
        names = {f.name for f in fields}
        fields += [f for f in partition_schema.fields if f.name not in names]
    names = [f.name for f in fields]
    fields += [T.StructField(stored_name(c), T.StringType()) for c in text_partitions]
    df = spark.read.schema(T.StructType(fields)).option("basePath", root).parquet(folder or root)
    return df.select(*[F.coalesce(stored_name(c), c).alias(c) if c in text_partitions else c for c in names])


def leaf_counts(df: DataFrame, partition_cols: tuple[str, ...]) -> DataFrame:
    """Rows per leaf partition of a read-back table."""
    return df.groupBy(*partition_cols).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
