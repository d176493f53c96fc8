"""Join helpers for lookup tables.

Only the branch-location table is a bounded lookup (a few thousand rows that
do not grow with rentals).  It is broadcast after an explicit size check on
the files it reads (file metadata only, no Spark job); above the limit the
join is left to Spark, which picks a shuffled join (and AQE may still switch
to a broadcast at run time).  The vehicle registry and renters grow with the
data and are never hinted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest stored size (compressed files) of a lookup broadcast on purpose.
# 32 MB of Parquet is a few million narrow rows, far below the 8 GB broadcast
# ceiling and cheap to ship to every executor.
MAX_BROADCAST_FILE_BYTES = 32 * 1024 * 1024


def input_bytes(df: DataFrame) -> int:
    """Total length of the files ``df`` reads, from file-system metadata; 0 if it reads none."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for name in df.inputFiles():
        path = jvm.org.apache.hadoop.fs.Path(name)
        total += path.getFileSystem(conf).getFileStatus(path).getLen()
    return total


def sized_broadcast(df: DataFrame, max_bytes: int = MAX_BROADCAST_FILE_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when it reads files, and they are at most ``max_bytes``."""
    if 0 < input_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df


def location_role(locations: DataFrame, role: str) -> DataFrame:
    """Branch attributes prefixed with a role, keyed by ``<role>_location``."""
    return locations.select(
        F.col("location_id").alias(f"{role}_location"),
        F.col("location_name").alias(f"{role}_location_name"),
        F.col("city").alias(f"{role}_city"),
        F.col("state").alias(f"{role}_state"),
    )


def location_ids(locations: DataFrame, role: str) -> DataFrame:
    """One row per location row, keyed by ``<role>_location``.

    Joining to it multiplies a rental by the number of location rows with
    its id (one null row when none), which is all the dropoff join does to
    the KPIs.
    """
    return locations.select(F.col("location_id").alias(f"{role}_location"))
