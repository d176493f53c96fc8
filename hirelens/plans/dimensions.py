"""Storing the growing dimensions bucketed by their join key.

The vehicle registry and renters grow with the data, so the daily joins
shuffle them on every run.  Written once as catalog tables bucketed (and
sorted) by ``vehicle_id`` and ``user_id``, their scans already carry the
join's hash partitioning: Spark then shuffles only the (pre-aggregated)
rental side, to the same number of partitions, and reads each dimension
bucket in place.  Choose the bucket count near the shuffle partition count
used for the daily joins.

Jobs read such tables through ``catalog:<database>.<table>`` input
locations::

    python -m hirelens.plans.dimensions --vehicles V --renters U \
        --database rental_dims --location OUT/dims --buckets 2048
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from hirelens import schemas
from hirelens.session import build_session
from hirelens.sinks.catalog import ensure_database
from hirelens.sources.tables import CATALOG_PREFIX, read_table

BUCKET_KEYS = {schemas.VEHICLES: "vehicle_id", schemas.RENTERS: "user_id"}


def save_bucketed(df: DataFrame, database: str, table: str, key: str, buckets: int,
                  path: str) -> str:
    """Write ``df`` as an external catalog table bucketed and sorted by ``key``."""
    qualified = f"`{database}`.`{table}`"
    (df.write.mode("overwrite").bucketBy(buckets, key).sortBy(key)
     .option("path", path).format("parquet").saveAsTable(qualified))
    return f"{CATALOG_PREFIX}{database}.{table}"


def bucket_dimensions(spark: SparkSession, sources: dict[str, str], database: str,
                      location: str, buckets: int, fmt: str = "parquet") -> dict[str, str]:
    """Store the given dimension inputs bucketed; returns their catalog locations."""
    ensure_database(spark, database, f"{location.rstrip('/')}/{database}.db")
    out = {}
    for table, source in sources.items():
        df = read_table(spark, source, table, fmt)
        out[table] = save_bucketed(df, database, table, BUCKET_KEYS[table], buckets,
                                   f"{location.rstrip('/')}/{table}")
    return out


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Store dimensions bucketed by join key.")
    parser.add_argument("--vehicles")
    parser.add_argument("--renters")
    parser.add_argument("--database", required=True)
    parser.add_argument("--location", required=True)
    parser.add_argument("--buckets", type=int, required=True)
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    args = parser.parse_args(argv)
    sources = {t: p for t, p in ((schemas.VEHICLES, args.vehicles),
                                 (schemas.RENTERS, args.renters)) if p}
    try:
        spark = build_session(app_name="hirelens-dimensions")
        for table, name in bucket_dimensions(spark, sources, args.database, args.location,
                                             args.buckets, args.format).items():
            print(f"{table}\t{name}")
        return 0
    except Exception as exc:  # report and fail the step
        print(f"bucketing failed: {exc}", file=sys.stderr)
        return 1


if __name__ == "__main__":
    sys.exit(main())
