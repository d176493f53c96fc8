"""Keeping published KPI tables current as rental batches arrive.

Each batch of rental rows is reduced to partials and merged into a
:class:`~hirelens.operators.incremental.MergeStore`; the run date's KPI table
is then republished from the merged state, which inserts new keys and
updates existing ones.  Republishing happens even for a batch the ledger
already lists, so a run that stopped between merging and publishing
converges when the batch is replayed.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens import schemas
from hirelens.operators import incremental, kpis
from hirelens.plans.inputs import RunInputs
from hirelens.plans.jobs import kpi_read_back
from hirelens.session import apply_plan_settings, check_run_date, new_work_dir
from hirelens.sinks import files
from hirelens.sources.tables import read_table

MERGES = 4  # merges in which a stored table is taken in


def location_store(spark: SparkSession, state_root: str) -> incremental.MergeStore:
    return incremental.MergeStore(spark, f"{state_root}/location_vehicle",
                                  incremental.LOCATION_VEHICLE_STATE)


def user_store(spark: SparkSession, state_root: str) -> incremental.MergeStore:
    return incremental.MergeStore(spark, f"{state_root}/user_totals", incremental.USER_STATE)


def merge_location_batch(store: incremental.MergeStore, batch_id: int, rentals: DataFrame,
                         vehicles: DataFrame, locations: DataFrame, output_base: str,
                         run_date: str) -> DataFrame:
    """Merge one rental batch into location performance; returns the stored table."""
    store.apply(batch_id, incremental.location_batch_state(rentals, vehicles, locations))
    table = kpis.location_performance_from(store.current(), run_date)
    files.write_date_partitioned(table, files.table_path(output_base, "location_performance"),
                                 "execution_date", run_date, ("pickup_state", "pickup_city"),
                                 keep_date_column=False)
    return table


def upsert_user_batch(store: incremental.MergeStore, batch_id: int, rentals: DataFrame,
                      valid_renters: DataFrame, output_base: str, run_date: str) -> DataFrame:
    """Merge one rental batch into the per-renter summary snapshot."""
    store.apply(batch_id, incremental.user_batch_state(rentals))
    totals = kpis.renter_totals(store.current(), valid_renters, from_partials=True)
    table = kpis.summary_from_totals(totals, run_date)
    files.write_date_partitioned(table, files.table_path(output_base, "user_transaction_summary"),
                                 "date", run_date, (), keep_date_column=True)
    return table


def file_batches(rentals: DataFrame, merges: int = MERGES) -> list[DataFrame]:
    """The stored rentals in up to ``merges`` batches of whole files, in the order of their names."""
    names = sorted(unquote(name) for name in rentals.inputFiles())
    size = max(1, -(-len(names) // merges))
    return [read_table(rentals.sparkSession, names[first:first + size], schemas.RENTALS)
            for first in range(0, len(names), size)]


def rental_batches(rentals: DataFrame, work: str, merges: int = MERGES) -> list[DataFrame]:
    """Batches of whole files, or with too few files, of rows: stored once below ``work``, equal ids together."""
    files_ = len(rentals.inputFiles())
    if not files_ or files_ >= merges:
        return file_batches(rentals, merges)
    path = f"{work}/batches"
    rentals.withColumn("batch", F.pmod(F.xxhash64("rental_id"), F.lit(merges)).cast("int")) \
        .write.partitionBy("batch").parquet(path)
    schema = T.StructType([*rentals.schema, T.StructField("batch", T.IntegerType())])
    stored = rentals.sparkSession.read.schema(schema).parquet(path)
    return [stored.where(F.col("batch") == n).drop("batch") for n in range(merges)]


def _stored_table(spark: SparkSession, base: str, table: str, run_date: str) -> DataFrame:
    return kpi_read_back(spark, base, table, run_date) \
        .select(*schemas.KPI_TABLES[table]["schema"].fieldNames())


def location_kpi_incremental_merge(spark: SparkSession, folder: str,
                                   run_date: str | None = None) -> DataFrame:
    """Location performance after merging the folder's rentals batch by batch."""
    run_date = check_run_date(run_date)
    apply_plan_settings(spark)
    work = new_work_dir(spark, "location_kpi_incremental_merge")
    t = RunInputs.from_folder(spark, folder)
    store = location_store(spark, f"{work}/state")
    for batch_id, batch in enumerate(rental_batches(t.rentals, work)):
        merge_location_batch(store, batch_id, batch, t.vehicles, t.locations, f"{work}/kpi", run_date)
    return _stored_table(spark, f"{work}/kpi", "location_performance", run_date)


def user_summary_upsert(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    """The renter summary after merging the folder's rentals batch by batch."""
    run_date = check_run_date(run_date)
    apply_plan_settings(spark)
    work = new_work_dir(spark, "user_summary_upsert")
    t = RunInputs.from_folder(spark, folder)
    store = user_store(spark, f"{work}/state")
    for batch_id, batch in enumerate(rental_batches(t.rentals, work)):
        upsert_user_batch(store, batch_id, batch, t.valid_renters, f"{work}/kpi", run_date)
    return _stored_table(spark, f"{work}/kpi", "user_transaction_summary", run_date)
