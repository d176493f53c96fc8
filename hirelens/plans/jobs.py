"""The fleet and customer KPI jobs.

Fleet job: check and read vehicles, locations and rentals; write the three
dated reject sets; publish location and vehicle-type performance as
partitioned Parquet for the run date.  Incomplete vehicle and location rows
are written as rejects and still joined.

Customer job: check and read renters and rentals; write the two latest
reject sets under the customer job's own reject base; publish the per-renter
summary, overall statistics and top spenders as ``date=<run_date>``
snapshots.

Both jobs check required columns from metadata before reading any data and
write nothing when a column is missing.  Each returns one row per dataset
written with the row count read back from storage.

Run from the command line::

    python -m hirelens.plans.jobs fleet --vehicles V --locations L --rentals R \
        --output OUT --rejects REJ [--run-date yyyy-MM-dd] [--format parquet|csv]
    python -m hirelens.plans.jobs customer --renters U --rentals R \
        --output OUT --rejects REJ [--run-date yyyy-MM-dd] [--format parquet|csv]

The process exits with status 1 on any failure.
"""

from __future__ import annotations

import argparse
import sys
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.operators import kpis, validity
from hirelens.operators.joins import input_bytes
from hirelens.session import apply_plan_settings, build_session, check_run_date, spread_shuffles
from hirelens.sinks import files
from hirelens.sinks.paths import path_exists
from hirelens.sources.checks import check_job_inputs
from hirelens.sources.tables import read_table

COUNT_SCHEMA = "dataset string, row_count bigint"


@dataclass(frozen=True)
class FleetInputs:
    vehicles: str
    locations: str
    rentals: str
    fmt: str = "parquet"


@dataclass(frozen=True)
class CustomerInputs:
    renters: str
    rentals: str
    fmt: str = "parquet"


def _count_rows(df: DataFrame, dataset: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")) \
        .select(F.lit(dataset).alias("dataset"), "row_count")


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def kpi_read_back(spark: SparkSession, output_base: str, table: str,
                  run_date: str | None = None) -> DataFrame:
    """Read a published KPI table (optionally one snapshot) with explicit types."""
    spec = schemas.KPI_TABLES[table]
    root = files.table_path(output_base, table)
    partition_schema = None
    if "date" in spec["partitions"]:
        partition_schema = schemas.DATE_PARTITION_SCHEMA
    col = spec["snapshot_column"]
    folder = f"{root}/{col}={run_date}"
    df = files.read_partitioned(spark, root, spec["schema"], partition_schema, spec["partitions"][1:],
                                folder if run_date and path_exists(spark, folder) else None)
    if run_date is not None:
        df = df.where(F.col(col) == F.lit(run_date).cast("date" if col == "date" else "string"))
    return df


# ---------------------------------------------------------------------------
# Fleet job
# ---------------------------------------------------------------------------

def fleet_kpi_job(spark: SparkSession, inputs: FleetInputs, output_base: str, reject_base: str,
                  run_date: str | None = None) -> DataFrame:
    run_date = check_run_date(run_date)
    apply_plan_settings(spark)
    paths = {schemas.VEHICLES: inputs.vehicles, schemas.LOCATIONS: inputs.locations,
             schemas.RENTALS: inputs.rentals}
    check_job_inputs(spark, "fleet", paths, inputs.fmt)

    rentals = read_table(spark, inputs.rentals, schemas.RENTALS, inputs.fmt)
    spread_shuffles(spark, input_bytes(rentals))
    vehicles = read_table(spark, inputs.vehicles, schemas.VEHICLES, inputs.fmt)
    locations = read_table(spark, inputs.locations, schemas.LOCATIONS, inputs.fmt)

    reject_paths = write_fleet_rejects(rentals, vehicles, locations, reject_base, run_date)
    publish_fleet_kpis(rentals, vehicles, locations, output_base, run_date)

    counts = [_count_rows(kpi_read_back(spark, output_base, t, run_date), t)
              for t in schemas.FLEET_TABLES]
    for rule, path in reject_paths.items():
        schema = schemas.DECLARED_SCHEMAS[rule.table]
        counts.append(_count_rows(files.read_csv(spark, path, schema),
                                  f"rejected_{rule.reject_dataset}"))
    return _union(counts)


def write_fleet_rejects(rentals: DataFrame, vehicles: DataFrame, locations: DataFrame,
                        reject_base: str, run_date: str) -> dict:
    """Write the three dated reject sets; returns rule -> folder."""
    paths = {}
    for rule, df in ((validity.FLEET_RENTALS, rentals), (validity.FLEET_VEHICLES, vehicles),
                     (validity.FLEET_LOCATIONS, locations)):
        path = files.dated_reject_path(reject_base, rule.reject_dataset, run_date)
        files.write_csv(validity.rejected_rows(df, rule), path)
        paths[rule] = path
    return paths


def publish_fleet_kpis(rentals: DataFrame, vehicles: DataFrame, locations: DataFrame,
                       output_base: str, run_date: str) -> None:
    """Write both fleet KPI tables for the run date, replacing only that date."""
    # Both tables come from the same few totals; keep them across the
    # two writes (recomputed from lineage if an executor is lost).
    totals = kpis.fleet_totals(validity.valid_rows(rentals, validity.FLEET_RENTALS),
                               vehicles, locations).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for table, frame in (
                ("location_performance", kpis.location_performance_of(totals, run_date)),
                ("vehicle_type_performance", kpis.vehicle_type_performance_from(totals, run_date))):
            spec = schemas.KPI_TABLES[table]
            files.write_date_partitioned(frame, files.table_path(output_base, table),
                                         "execution_date", run_date, spec["partitions"][1:],
                                         keep_date_column=False)
    finally:
        totals.unpersist()


# ---------------------------------------------------------------------------
# Customer job
# ---------------------------------------------------------------------------

def customer_kpi_job(spark: SparkSession, inputs: CustomerInputs, output_base: str,
                     reject_base: str, run_date: str | None = None, top_k: int = 100) -> DataFrame:
    run_date = check_run_date(run_date)
    apply_plan_settings(spark)
    paths = {schemas.RENTERS: inputs.renters, schemas.RENTALS: inputs.rentals}
    check_job_inputs(spark, "customer", paths, inputs.fmt)

    rentals = read_table(spark, inputs.rentals, schemas.RENTALS, inputs.fmt)
    spread_shuffles(spark, input_bytes(rentals))
    renters = read_table(spark, inputs.renters, schemas.RENTERS, inputs.fmt)

    reject_paths = write_customer_rejects(renters, rentals, reject_base)
    publish_customer_kpis(rentals, renters, output_base, run_date, top_k)

    counts = [_count_rows(kpi_read_back(spark, output_base, t, run_date), t)
              for t in schemas.CUSTOMER_TABLES]
    for rule, path in reject_paths.items():
        schema = schemas.DECLARED_SCHEMAS[rule.table]
        counts.append(_count_rows(files.read_csv(spark, path, schema),
                                  f"rejected_{rule.reject_dataset}"))
    return _union(counts)


def write_customer_rejects(renters: DataFrame, rentals: DataFrame, reject_base: str) -> dict:
    """Write the two latest reject sets; returns rule -> folder."""
    paths = {}
    for rule, df in ((validity.CUSTOMER_RENTERS, renters), (validity.CUSTOMER_RENTALS, rentals)):
        path = files.latest_reject_path(reject_base, rule.reject_dataset)
        files.write_csv(validity.rejected_rows(df, rule), path)
        paths[rule] = path
    return paths


def publish_customer_kpis(rentals: DataFrame, renters: DataFrame, output_base: str,
                          run_date: str, top_k: int = 100) -> None:
    """Write the three customer snapshots for the run date."""
    valid_rentals = validity.valid_rows(rentals, validity.CUSTOMER_RENTALS)
    valid_renters = validity.valid_rows(renters, validity.CUSTOMER_RENTERS)
    pairs = kpis.renter_vehicle_partials(valid_rentals).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        totals = kpis.renter_totals(pairs, valid_renters, from_partials=True) \
            .persist(StorageLevel.MEMORY_AND_DISK)
        try:
            outputs = {
                "user_transaction_summary": kpis.summary_from_totals(totals, run_date),
                "overall_transaction_statistics":
                    kpis.overall_statistics_from(pairs, valid_renters, run_date).coalesce(1),
                "top_users_by_spending":
                    kpis.summary_from_totals(kpis.top_totals(totals, top_k), run_date).coalesce(1),
            }
            for table, frame in outputs.items():
                files.write_date_partitioned(frame, files.table_path(output_base, table), "date",
                                             run_date, (), keep_date_column=True)
        finally:
            totals.unpersist()
    finally:
        pairs.unpersist()


# ---------------------------------------------------------------------------
# Command line
# ---------------------------------------------------------------------------

def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run one KPI job for one run date.")
    sub = parser.add_subparsers(dest="job", required=True)
    fleet = sub.add_parser("fleet")
    fleet.add_argument("--vehicles", required=True)
    fleet.add_argument("--locations", required=True)
    customer = sub.add_parser("customer")
    customer.add_argument("--renters", required=True)
    for p in (fleet, customer):
        p.add_argument("--rentals", required=True)
        p.add_argument("--output", required=True)
        p.add_argument("--rejects", required=True)
        p.add_argument("--run-date", default=None)
        p.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    args = parser.parse_args(argv)
    try:
        spark = build_session(app_name=f"hirelens-{args.job}")
        if args.job == "fleet":
            result = fleet_kpi_job(spark, FleetInputs(args.vehicles, args.locations, args.rentals,
                                                      args.format),
                                   args.output, args.rejects, args.run_date)
        else:
            result = customer_kpi_job(spark, CustomerInputs(args.renters, args.rentals, args.format),
                                      args.output, args.rejects, args.run_date)
        for row in result.collect():
            print(f"{row.dataset}\t{row.row_count}")
        return 0
    except Exception as exc:  # any failure ends the process with status 1
        print(f"{args.job} job failed: {exc}", file=sys.stderr)
        return 1


if __name__ == "__main__":
    sys.exit(main())
