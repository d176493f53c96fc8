"""The scheduled daily run and reruns of a date.

A daily run executes the fleet and customer jobs for one shared run date (in
two threads of one session; they write disjoint folders), then registers the
five KPI folders in the catalog, runs the two previews and exports them as
CSV, and finally checks the outputs.  Any failed step fails the run;
registration and previews are skipped when a job fails.

Rerunning a date replaces that date's folders and nothing else, so a run
stopped part-way is repaired by running the date again.

Run from the command line::

    python -m hirelens.plans.daily --rentals R --vehicles V --locations L \
        --renters U --base OUT [--run-date yyyy-MM-dd] [--database DB] [--format csv]

``OUT`` receives ``kpi/``, ``rejects/fleet``, ``rejects/customer``,
``exports/`` and the catalog database folder.  The process exits with
status 1 when any step fails.
"""

from __future__ import annotations

import argparse
import functools
import sys
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.functions.money import cents, cents_to_double
from hirelens.operators import validity
from hirelens.plans import jobs, reports
from hirelens.session import build_session, check_run_date, apply_plan_settings
from hirelens.sinks import catalog, files
from hirelens.sources.tables import InputPaths

EXPORT_SCHEMAS = {
    "overall_statistics_preview": "overall_transaction_statistics",
    "user_summary_preview": "user_transaction_summary",
}


@dataclass(frozen=True)
class RunLayout:
    """Where one deployment keeps its outputs."""

    base: str

    @property
    def kpis(self) -> str:
        return f"{self.base}/kpi"

    @property
    def fleet_rejects(self) -> str:
        return f"{self.base}/rejects/fleet"

    @property
    def customer_rejects(self) -> str:
        return f"{self.base}/rejects/customer"

    @property
    def exports(self) -> str:
        return f"{self.base}/exports"

    @property
    def catalog(self) -> str:
        return f"{self.base}/catalog"


def new_database_name(prefix: str = "hirelens_kpis") -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def run_jobs(spark: SparkSession, inputs: InputPaths, layout: RunLayout, run_date: str,
             which: tuple[str, ...] = ("fleet", "customer")) -> list[tuple[str, int]]:
    """Run the chosen jobs concurrently; returns (dataset, row_count) rows."""
    def fleet():
        return jobs.fleet_kpi_job(
            spark, jobs.FleetInputs(inputs.vehicles, inputs.locations, inputs.rentals, inputs.fmt),
            layout.kpis, layout.fleet_rejects, run_date).collect()

    def customer():
        return jobs.customer_kpi_job(
            spark, jobs.CustomerInputs(inputs.renters, inputs.rentals, inputs.fmt),
            layout.kpis, layout.customer_rejects, run_date).collect()

    tasks = {"fleet": fleet, "customer": customer}
    with ThreadPoolExecutor(max_workers=len(which)) as pool:
        futures = [pool.submit(tasks[name]) for name in which]
        results = [f.result() for f in futures]  # re-raises the first failure
    return [(r.dataset, r.row_count) for rows in results for r in rows]


# Column whose sum is a KPI table's total revenue.
REVENUE_COLUMNS = {
    "location_performance": "total_revenue_at_location",
    "vehicle_type_performance": "total_revenue_by_vehicle_type",
    "user_transaction_summary": "total_spending",
    "overall_transaction_statistics": "overall_total_revenue",
    "top_users_by_spending": "total_spending",
}


def stored_totals(spark: SparkSession, layout: RunLayout, run_date: str) -> DataFrame:
    """Rows and revenue of every dataset that both jobs stored for ``run_date``, read back.

    One row per job and dataset; reject sets have no revenue.
    """
    def total(job: str, dataset: str, df: DataFrame, amount: Column) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count"), amount.alias("amount")) \
            .select(F.lit(job).alias("job"), F.lit(dataset).alias("dataset"), "row_count", "amount")

    out = []
    for job, tables in (("fleet", schemas.FLEET_TABLES), ("customer", schemas.CUSTOMER_TABLES)):
        out += [total(job, table, jobs.kpi_read_back(spark, layout.kpis, table, run_date),
                      cents_to_double(F.sum(cents(REVENUE_COLUMNS[table])))) for table in tables]
    for rule in validity.ALL_RULES:
        path = (files.dated_reject_path(layout.fleet_rejects, rule.reject_dataset, run_date) if rule.job == "fleet"
                else files.latest_reject_path(layout.customer_rejects, rule.reject_dataset))
        out.append(total(rule.job, f"rejected_{rule.reject_dataset}",
                         files.read_csv(spark, path, schemas.DECLARED_SCHEMAS[rule.table]),
                         F.lit(None).cast("double")))
    return functools.reduce(DataFrame.unionByName, out)


def export_previews(spark: SparkSession, database: str, export_base: str,
                    run_date: str) -> DataFrame:
    """Write both previews as headed CSV; rows read back per query."""
    out = []
    for query, table in EXPORT_SCHEMAS.items():
        frame = reports.preview(spark, database, table)
        path = f"{export_base.rstrip('/')}/{query}/{run_date}"
        files.write_csv(frame.coalesce(1), path)
        back = files.read_csv(spark, path, frame.schema)
        out.append(back.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                   .select(F.lit(query).alias("query_name"), "row_count"))
    return out[0].unionByName(out[1])


def daily_kpi_run(spark: SparkSession, inputs: InputPaths, layout: RunLayout,
                  run_date: str | None = None, database: str | None = None) -> DataFrame:
    """Both jobs, registration, previews with export, output checks."""
    run_date = check_run_date(run_date)
    apply_plan_settings(spark)
    database = database or new_database_name()
    counts = run_jobs(spark, inputs, layout, run_date)
    catalog.register_kpi_tables(spark, database, layout.kpis,
                                f"{layout.catalog}/{database}.db").collect()
    export_previews(spark, database, layout.exports, run_date).collect()
    reports.require_checks_pass(reports.kpi_output_checks(spark, layout.kpis, run_date))
    return spark.createDataFrame(counts, jobs.COUNT_SCHEMA)


def snapshot_row_counts(spark: SparkSession, output_base: str) -> DataFrame:
    """Rows per KPI table and stored snapshot date, read from the folders."""
    out = None
    for table, spec in schemas.KPI_TABLES.items():
        df = jobs.kpi_read_back(spark, output_base, table)
        col = spec["snapshot_column"]
        counted = (df.groupBy(F.col(col).cast("string").alias("snapshot_date"))
                   .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                   .select(F.lit(table).alias("table_name"), "snapshot_date", "row_count"))
        out = counted if out is None else out.unionByName(counted)
    return out


def rerun_same_date(spark: SparkSession, inputs: InputPaths, layout: RunLayout,
                    first_date: str, second_date: str, database: str | None = None) -> DataFrame:
    """Run D1, start D2 and stop it after the fleet job, then run D2 again.

    Returns the rows per table and snapshot date found afterwards.
    """
    database = database or new_database_name()
    daily_kpi_run(spark, inputs, layout, first_date, database)
    run_jobs(spark, inputs, layout, second_date, which=("fleet",))  # the stopped run
    daily_kpi_run(spark, inputs, layout, second_date, database)
    return snapshot_row_counts(spark, layout.kpis)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Run the daily KPI run for one date.")
    for name in ("rentals", "vehicles", "locations", "renters", "base"):
        parser.add_argument(f"--{name}", required=True)
    parser.add_argument("--run-date", default=None)
    parser.add_argument("--database", default="hirelens_kpis")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    args = parser.parse_args(argv)
    try:
        spark = build_session(app_name="hirelens-daily")
        inputs = InputPaths(args.rentals, args.vehicles, args.locations, args.renters, args.format)
        rows = daily_kpi_run(spark, inputs, RunLayout(args.base.rstrip("/")), args.run_date,
                             args.database).collect()
        for row in rows:
            print(f"{row.dataset}\t{row.row_count}")
        return 0
    except Exception as exc:  # any failed step fails the run
        print(f"daily run failed: {exc}", file=sys.stderr)
        return 1


if __name__ == "__main__":
    sys.exit(main())
