"""Run-level queries, each taking (spark, input folder).

Each call publishes into a fresh folder below the session's work root
(``spark.checkpoint.dir``) and a fresh catalog database, so calls never see
each other's outputs.  Writers return what they wrote, read back from
storage; reports run as SQL over the registered tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.operators import kpis, validity
from hirelens.plans import daily, jobs, reports
from hirelens.plans.daily import RunLayout, new_database_name
from hirelens.plans.inputs import RunInputs
from hirelens.session import check_run_date, new_work_dir, apply_plan_settings
from hirelens.sinks import catalog, files
from hirelens.sources.tables import InputPaths
from hirelens.streaming.history import changed_rentals


def _setup(spark: SparkSession, folder: str, purpose: str) -> tuple[InputPaths, RunLayout]:
    apply_plan_settings(spark)
    return InputPaths.from_folder(folder), RunLayout(new_work_dir(spark, purpose))


def _published(spark: SparkSession, folder: str, purpose: str, run_date: str | None,
               which=("fleet", "customer")) -> tuple[RunLayout, str, str]:
    """Publish the chosen jobs for run_date and register the tables."""
    run_date = check_run_date(run_date)
    inputs, layout = _setup(spark, folder, purpose)
    daily.run_jobs(spark, inputs, layout, run_date, which)
    database = new_database_name()
    catalog.register_kpi_tables(spark, database, layout.kpis,
                                f"{layout.catalog}/{database}.db").collect()
    return layout, database, run_date


# -- jobs and scheduled runs ---------------------------------------------------

def fleet_kpi_job(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    inputs, layout = _setup(spark, folder, "fleet_kpi_job")
    rows = jobs.fleet_kpi_job(
        spark, jobs.FleetInputs(inputs.vehicles, inputs.locations, inputs.rentals),
        layout.kpis, layout.fleet_rejects, check_run_date(run_date)).collect()
    return spark.createDataFrame(rows, jobs.COUNT_SCHEMA)


def customer_kpi_job(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    inputs, layout = _setup(spark, folder, "customer_kpi_job")
    rows = jobs.customer_kpi_job(
        spark, jobs.CustomerInputs(inputs.renters, inputs.rentals),
        layout.kpis, layout.customer_rejects, check_run_date(run_date)).collect()
    return spark.createDataFrame(rows, jobs.COUNT_SCHEMA)


def daily_kpi_run(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    inputs, layout = _setup(spark, folder, "daily_kpi_run")
    return daily.daily_kpi_run(spark, inputs, layout, run_date)


def kpi_rerun_same_date(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    """Day before run_date, then run_date (stopped part-way), then run_date again."""
    second = check_run_date(run_date)
    first = (dt.date.fromisoformat(second) - dt.timedelta(days=1)).isoformat()
    inputs, layout = _setup(spark, folder, "kpi_rerun_same_date")
    return daily.rerun_same_date(spark, inputs, layout, first, second)


# -- writers ----------------------------------------------------------------------

def dated_reject_files(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    run_date = check_run_date(run_date)
    _, layout = _setup(spark, folder, "dated_reject_files")
    t = RunInputs.from_folder(spark, folder)
    paths = jobs.write_fleet_rejects(t.rentals, t.vehicles, t.locations, layout.fleet_rejects,
                                     run_date)
    return _reject_read_back(spark, paths, layout.fleet_rejects)


def latest_reject_files(spark: SparkSession, folder: str) -> DataFrame:
    _, layout = _setup(spark, folder, "latest_reject_files")
    t = RunInputs.from_folder(spark, folder)
    paths = jobs.write_customer_rejects(t.renters, t.rentals, layout.customer_rejects)
    return _reject_read_back(spark, paths, layout.customer_rejects)


def _reject_read_back(spark: SparkSession, paths: dict, base: str) -> DataFrame:
    out = None
    for rule, path in paths.items():
        back = files.read_csv(spark, path, schemas.DECLARED_SCHEMAS[rule.table])
        rel = path[len(base.rstrip("/")) + 1:]
        counted = back.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(rule.reject_dataset).alias("dataset"), F.lit(rel).alias("relative_path"),
            "row_count")
        out = counted if out is None else out.unionByName(counted)
    return out


def fleet_kpi_partition_write(spark: SparkSession, folder: str,
                              run_date: str | None = None) -> DataFrame:
    """Rows per written leaf partition of both fleet tables, read back."""
    run_date = check_run_date(run_date)
    _, layout = _setup(spark, folder, "fleet_kpi_partition_write")
    t = RunInputs.from_folder(spark, folder)
    jobs.publish_fleet_kpis(t.rentals, t.vehicles, t.locations, layout.kpis, run_date)
    loc = jobs.kpi_read_back(spark, layout.kpis, "location_performance")
    vt = jobs.kpi_read_back(spark, layout.kpis, "vehicle_type_performance")
    return (files.leaf_counts(loc, ("execution_date", "pickup_state", "pickup_city"))
            .select(F.lit("location_performance").alias("table_name"), "execution_date",
                    F.col("pickup_state").alias("part_1"), F.col("pickup_city").alias("part_2"),
                    "row_count")
            .unionByName(
                files.leaf_counts(vt, ("execution_date", "vehicle_type"))
                .select(F.lit("vehicle_type_performance").alias("table_name"), "execution_date",
                        F.col("vehicle_type").alias("part_1"),
                        F.lit(None).cast("string").alias("part_2"), "row_count")))


def customer_kpi_snapshot_write(spark: SparkSession, folder: str,
                                run_date: str | None = None) -> DataFrame:
    """Rows per customer table and snapshot date present after the write."""
    run_date = check_run_date(run_date)
    _, layout = _setup(spark, folder, "customer_kpi_snapshot_write")
    t = RunInputs.from_folder(spark, folder)
    jobs.publish_customer_kpis(t.rentals, t.renters, layout.kpis, run_date)
    out = None
    for table in schemas.CUSTOMER_TABLES:
        df = jobs.kpi_read_back(spark, layout.kpis, table)
        counted = (df.groupBy(F.col("date").cast("string").alias("snapshot_date"))
                   .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                   .select(F.lit(table).alias("table_name"), "snapshot_date", "row_count"))
        out = counted if out is None else out.unionByName(counted)
    return out


# -- catalog and SQL -------------------------------------------------------------------

def kpi_catalog_registration(spark: SparkSession, folder: str,
                             run_date: str | None = None) -> DataFrame:
    run_date = check_run_date(run_date)
    inputs, layout = _setup(spark, folder, "kpi_catalog_registration")
    daily.run_jobs(spark, inputs, layout, run_date)
    database = new_database_name()
    return catalog.register_kpi_tables(spark, database, layout.kpis,
                                       f"{layout.catalog}/{database}.db")


def kpi_sql_access(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    _, database, _ = _published(spark, folder, "kpi_sql_access", run_date)
    return catalog.snapshot_counts(spark, database)


def kpi_result_export(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    layout, database, run_date = _published(spark, folder, "kpi_result_export", run_date)
    return daily.export_previews(spark, database, layout.exports, run_date)


def adhoc_kpi_sql(spark: SparkSession, folder: str, run_date: str | None = None,
                  sql: str | None = None) -> DataFrame:
    """An analyst's SQL over the registered tables; ``{db}`` names the database.

    The default question: revenue and rentals per pickup state in the latest
    snapshot, with each state's share of fleet revenue.
    """
    _, database, _ = _published(spark, folder, "adhoc_kpi_sql", run_date)
    text = sql or """
        SELECT coalesce(stored_pickup_state, pickup_state) AS pickup_state,
               sum(total_revenue_at_location) AS revenue,
               sum(total_transactions_at_location) AS rentals,
               sum(total_revenue_at_location) / (
                   SELECT sum(total_revenue_at_location) FROM {db}.location_performance
                   WHERE execution_date = (SELECT max(execution_date)
                                           FROM {db}.location_performance)) AS revenue_share
        FROM {db}.location_performance
        WHERE execution_date = (SELECT max(execution_date) FROM {db}.location_performance)
        GROUP BY coalesce(stored_pickup_state, pickup_state)"""
    return spark.sql(text.format(db=f"`{database}`"))


def top_revenue_location(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    _, database, _ = _published(spark, folder, "top_revenue_location", run_date, ("fleet",))
    return spark.sql(reports.top_revenue_location_sql(database))


def most_rented_vehicle_type(spark: SparkSession, folder: str,
                             run_date: str | None = None) -> DataFrame:
    _, database, _ = _published(spark, folder, "most_rented_vehicle_type", run_date, ("fleet",))
    return spark.sql(reports.most_rented_vehicle_type_sql(database))


def top_ten_spenders(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    _, database, _ = _published(spark, folder, "top_ten_spenders", run_date, ("customer",))
    return spark.sql(reports.top_ten_spenders_sql(database))


def overall_statistics_preview(spark: SparkSession, folder: str,
                               run_date: str | None = None) -> DataFrame:
    _, database, _ = _published(spark, folder, "overall_statistics_preview", run_date,
                                ("customer",))
    return reports.overall_statistics_preview(spark, database)


def user_summary_preview(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    _, database, _ = _published(spark, folder, "user_summary_preview", run_date, ("customer",))
    return reports.user_summary_preview(spark, database)


def kpi_output_checks(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    layout, _, run_date = _published(spark, folder, "kpi_output_checks", run_date)
    return reports.kpi_output_checks(spark, layout.kpis, run_date)


def revenue_reconciliation(spark: SparkSession, folder: str,
                           run_date: str | None = None) -> DataFrame:
    """Cross-check the five stored KPI tables of one run date."""
    layout, _, run_date = _published(spark, folder, "revenue_reconciliation", run_date)
    tables = {t: jobs.kpi_read_back(spark, layout.kpis, t, run_date) for t in schemas.KPI_TABLES}
    return reports.revenue_reconciliation(
        tables["location_performance"], tables["vehicle_type_performance"],
        tables["user_transaction_summary"], tables["overall_transaction_statistics"],
        tables["top_users_by_spending"])


def kpi_restatement_report(spark: SparkSession, folder: str, first_date: str | None = None,
                           second_date: str | None = None) -> DataFrame:
    """Publish location performance before and after the rental changes and compare both snapshots.

    The dates default to yesterday and today in UTC.
    """
    second_date = check_run_date(second_date)
    first_date = first_date or (dt.date.fromisoformat(second_date) - dt.timedelta(days=1)).isoformat()
    _, layout = _setup(spark, folder, "kpi_restatement_report")
    t = RunInputs.from_folder(spark, folder)
    for run_date, rentals in ((first_date, t.rentals), (second_date, changed_rentals(spark, folder))):
        table = kpis.location_performance(validity.valid_rows(rentals, validity.FLEET_RENTALS), t.vehicles,
                                          t.locations, run_date)
        files.write_date_partitioned(table, files.table_path(layout.kpis, "location_performance"), "execution_date",
                                     run_date, ("pickup_state", "pickup_city"), keep_date_column=False)
    return reports.location_restatement(*[
        jobs.kpi_read_back(spark, layout.kpis, "location_performance", d) for d in (first_date, second_date)])
