"""Structured Streaming versions of the KPIs, the landing table and the quarantine.

Rental rows are read with ``readStream`` from Parquet files (in file order,
``maxFilesPerTrigger`` files per micro-batch); vehicles, locations and
renters are fixed lookups.  No watermark is set: the KPIs are totals over
all rentals, so rows that arrive late (up to 45 days here) must count fully.

* KPI streams are stateful streaming aggregations in update mode: Spark's
  state store keeps the partials per key (and, for exact distinct counts,
  every first-seen pair through ``dropDuplicates``), checkpointing only the
  keys a micro-batch changed.  Each micro-batch's changed rows go to an
  append-only :class:`UpdateLog`; the KPI is the newest row per key.  The
  checkpoint holds source progress and state, and a replayed micro-batch
  rewrites its own log folder, so a restart neither loses nor doubles rows.
* The landing stream appends typed rows with Spark's file sink, which is
  exactly-once with its checkpoint and metadata log.
* The reject stream de-duplicates rejected rows with Spark's state store
  (``dropDuplicates`` over the whole row) and appends each distinct row
  once, whichever micro-batch its copies arrive in.

Each query function of (spark, folder) reads ``<folder>/rental_txns.parquet``
as the stream and keeps its checkpoints and outputs in a fresh folder below
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens import schemas
from hirelens.functions.money import cents
from hirelens.operators import enrich, kpis, validity
from hirelens.plans.inputs import RunInputs
from hirelens.plans.jobs import kpi_read_back
from hirelens.session import check_run_date, new_work_dir, apply_plan_settings
from hirelens.sinks import files
from hirelens.sinks.paths import is_folder, path_exists


@dataclass(frozen=True)
class StreamSource:
    """Where a table's files arrive and how many of them make one micro-batch."""

    path: str
    glob: str | None = None
    max_files_per_trigger: int | None = None
    table: str = schemas.RENTALS

    def read(self, spark: SparkSession) -> DataFrame:
        reader, path = spark.readStream.schema(schemas.DECLARED_SCHEMAS[self.table]), self.path
        if self.glob and is_folder(spark, f"{path}/{self.glob}"):
            path = f"{path}/{self.glob}"  # a table of several files: its files arrive
        elif self.glob:
            reader = reader.option("pathGlobFilter", self.glob)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        return reader.parquet(path)


def table_source(folder: str, table: str = schemas.RENTALS) -> StreamSource:
    """A table of an input folder, read as a stream."""
    return StreamSource(folder.rstrip("/"), glob=f"{table}.parquet", table=table)


def start_until_caught_up(stream_writer, checkpoint: str):
    """Start a query that processes everything available now, then stops."""
    return (stream_writer.option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def run_until_caught_up(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from checkpoint)."""
    start_until_caught_up(stream_writer, checkpoint).awaitTermination()


# ---------------------------------------------------------------------------
# KPI streams
# ---------------------------------------------------------------------------

class UpdateLog:
    """Append-only log of a streaming aggregate's changed rows.

    The aggregate runs in update mode, so each micro-batch emits the full
    current values of the keys it changed.  Every micro-batch is written to
    ``<root>/batch_id=<id>``; writing is an overwrite of that one folder, so
    a micro-batch replayed after a failure rewrites the same rows.  The
    current table is the newest row per key: the one of the latest
    micro-batch, or with the highest ``newest_by`` where the rows carry their
    own order.

    :meth:`compact` folds everything up to the newest micro-batch into
    ``<root>/base/upto=<id>``; later reads take the newest base plus only the
    micro-batch folders after it, so reading cost stays bounded by the
    number of keys and recent changes.  Older folders are left in place.
    """

    def __init__(self, spark: SparkSession, root: str, keys: tuple[str, ...],
                 schema: T.StructType, newest_by: str = "batch_id"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = keys
        self.schema = schema
        self.newest_by = newest_by

    def sink(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}")

    def _listing(self) -> tuple[int | None, list[int]]:
        """Newest complete base and the ids of completely written micro-batches."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        root = jvm.org.apache.hadoop.fs.Path(self.root)
        fs = root.getFileSystem(conf)
        batches, bases = [], []
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if name.startswith("batch_id=") and fs.exists(done):
                batches.append(int(name.split("=", 1)[1]))
        base_root = jvm.org.apache.hadoop.fs.Path(f"{self.root}/base")
        if fs.exists(base_root):
            for status in fs.listStatus(base_root):
                name = status.getPath().getName()
                done = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
                if name.startswith("upto=") and fs.exists(done):
                    bases.append(int(name.split("=", 1)[1]))
        return (max(bases) if bases else None), sorted(batches)

    def _rows(self) -> DataFrame | None:
        """Log rows still relevant: the newest base (as its batch id) and newer batches."""
        if not path_exists(self.spark, self.root):
            return None
        base, batches = self._listing()
        with_id = T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])
        parts = []
        if base is not None:
            parts.append(self.spark.read.schema(self.schema)
                         .parquet(f"{self.root}/base/upto={base}")
                         .withColumn("batch_id", F.lit(base).cast("long")))
        newer = [f"{self.root}/batch_id={b}" for b in batches if base is None or b > base]
        if newer:
            parts.append(self.spark.read.schema(with_id).option("basePath", self.root)
                         .parquet(*newer))
        if not parts:
            return None
        rows = parts[0]
        for extra in parts[1:]:
            rows = rows.unionByName(extra)
        return rows

    def latest(self) -> DataFrame:
        rows = self._rows()
        if rows is None:
            return self.spark.createDataFrame([], self.schema)
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        newest = F.max_by(F.struct(*values), F.col(self.newest_by)).alias("_v")
        if self.keys:
            grouped = rows.groupBy(*self.keys).agg(newest)
        else:
            grouped = rows.agg(newest).where(F.col("_v").isNotNull())
        return grouped.select(*self.keys, "_v.*")

    def compact(self) -> int | None:
        """Write the current table as a base up to the newest micro-batch."""
        if not path_exists(self.spark, self.root):
            return None
        _, batches = self._listing()
        if not batches:
            return None
        upto = batches[-1]
        self.latest().write.mode("overwrite").parquet(f"{self.root}/base/upto={upto}")
        return upto

    def compact_when_long(self, compact_after: int) -> None:
        """Compact once ``compact_after`` micro-batches have piled up since the last base."""
        if path_exists(self.spark, self.root):
            base, batches = self._listing()
            if len([b for b in batches if base is None or b > base]) >= compact_after:
                self.compact()


COMPACT_AFTER_BATCHES = 20


def run_update_streams(spark: SparkSession,
                       specs: list[tuple[DataFrame, tuple[str, ...], str, str]],
                       compact_after: int = COMPACT_AFTER_BATCHES,
                       publish: Callable[..., None] | None = None) -> list[UpdateLog]:
    """Run streaming aggregates side by side, each into its own update log.

    ``specs`` holds (aggregate, keys, log root, checkpoint) per query; all
    queries run concurrently in the session and the call returns when every
    one has caught up.  After each micro-batch of any query ``publish`` gets
    all logs, one call at a time, so stored results follow the arrivals.  A log with ``compact_after`` micro-batches since its
    last base is then compacted.
    """
    logs = [UpdateLog(spark, root, keys, aggregate.schema) for aggregate, keys, root, _ in specs]
    publishing = threading.Lock()

    def sink_of(log: UpdateLog):
        def sink(batch: DataFrame, batch_id: int) -> None:
            log.sink(batch, batch_id)
            if publish is not None:
                with publishing:
                    publish(*logs)
        return sink

    running = [start_until_caught_up(
        aggregate.writeStream.outputMode("update").foreachBatch(sink_of(log)), checkpoint)
        for log, (aggregate, _, _, checkpoint) in zip(logs, specs)]
    for query in running:
        query.awaitTermination()
    for log in logs:
        log.compact_when_long(compact_after)
    return logs


def run_update_stream(spark: SparkSession, aggregate: DataFrame, keys: tuple[str, ...],
                      root: str, checkpoint: str,
                      compact_after: int = COMPACT_AFTER_BATCHES,
                      publish: Callable[..., None] | None = None) -> UpdateLog:
    """Run one streaming aggregate in update mode into an update log; return the log."""
    return run_update_streams(spark, [(aggregate, keys, root, checkpoint)], compact_after, publish)[0]


def _fleet_measures(spark, source, vehicles, locations):
    valid = validity.valid_rows(source.read(spark), validity.FLEET_RENTALS)
    return kpis.fleet_measures(valid, vehicles, locations)


def location_performance_streaming(spark: SparkSession, source: StreamSource,
                                   vehicles: DataFrame, locations: DataFrame, work: str,
                                   run_date: str) -> DataFrame:
    """Two stateful queries: per-location partials, and distinct (location, vehicle)
    pairs kept by the state store so a vehicle seen again never counts twice."""
    keys = kpis.PICKUP_KEYS
    sums = _fleet_measures(spark, source, vehicles, locations) \
        .groupBy(*keys).agg(*kpis.weighted_partials())
    pairs = (_fleet_measures(spark, source, vehicles, locations)
             .select(*keys, "vehicle_id").dropDuplicates()
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("vehicles")))

    def publish(partials: UpdateLog, distinct: UpdateLog) -> None:
        table = kpis.location_performance_final(partials.latest(), distinct.latest(), run_date)
        _publish(spark, table, work, "location_performance", run_date)

    logs = run_update_streams(spark, [
        (sums, keys, f"{work}/log/partials", f"{work}/checkpoint/partials"),
        (pairs, keys, f"{work}/log/vehicles", f"{work}/checkpoint/vehicles")], publish=publish)
    return _published(spark, work, "location_performance", run_date, publish, logs)


def vehicle_type_performance_streaming(spark: SparkSession, source: StreamSource,
                                       vehicles: DataFrame, locations: DataFrame, work: str,
                                       run_date: str) -> DataFrame:
    measures = _fleet_measures(spark, source, vehicles, locations)

    def publish(log: UpdateLog) -> None:
        table = kpis.vehicle_type_columns(log.latest(), run_date)
        _publish(spark, table, work, "vehicle_type_performance", run_date)

    log = run_update_stream(spark, measures.groupBy("vehicle_type").agg(*kpis.weighted_partials()),
                            ("vehicle_type",), f"{work}/log/partials", f"{work}/checkpoint", publish=publish)
    return _published(spark, work, "vehicle_type_performance", run_date, publish, [log])


def _user_totals_spec(spark: SparkSession, source: StreamSource, work: str):
    """Per-user exact cent totals and counts, kept in the state store."""
    valid = validity.valid_rows(source.read(spark), validity.CUSTOMER_RENTALS)
    totals = (valid.select("user_id", cents("total_amount").alias("amt"))
              .groupBy("user_id")
              .agg(F.sum("amt").alias("amount_sum"),
                   F.count(F.lit(1)).cast("bigint").alias("n")))
    return (totals, ("user_id",), f"{work}/log/user_totals", f"{work}/checkpoint/user_totals")


def user_summary_streaming(spark: SparkSession, source: StreamSource, valid_renters: DataFrame,
                           work: str, run_date: str, top_k: int | None = None) -> DataFrame:
    """Per-renter summary; with ``top_k`` the current top spenders instead."""
    name = "top_users_by_spending" if top_k else "user_transaction_summary"

    def publish(log: UpdateLog) -> None:
        totals = kpis.renter_totals(log.latest(), valid_renters, from_partials=True)
        if top_k:
            totals = kpis.top_totals(totals, top_k).coalesce(1)
        _publish(spark, kpis.summary_from_totals(totals, run_date), work, name, run_date)

    logs = run_update_streams(spark, [_user_totals_spec(spark, source, work)], publish=publish)
    return _published(spark, work, name, run_date, publish, logs)


def overall_statistics_streaming(spark: SparkSession, source: StreamSource,
                                 valid_renters: DataFrame, work: str, run_date: str) -> DataFrame:
    """Totals from the per-user stream; distinct vehicles from a de-duplicating stream."""
    renter_ids = valid_renters.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    vehicles = (validity.valid_rows(source.read(spark), validity.CUSTOMER_RENTALS)
                .join(renter_ids, "user_id", "inner")
                .select("vehicle_id").dropDuplicates()
                .agg(F.count(F.lit(1)).alias("vehicles")))
    users, distinct = run_update_streams(spark, [
        _user_totals_spec(spark, source, work),
        (vehicles, (), f"{work}/log/vehicles", f"{work}/checkpoint/vehicles")])
    per_user = users.latest().join(kpis.renter_row_counts(valid_renters), "user_id", "inner")
    sums = per_user.agg(
        F.sum(F.col("amount_sum") * F.col("k")).alias("amount_sum"),
        F.coalesce(F.sum(F.col("n") * F.col("k")), F.lit(0)).cast("bigint").alias("n"),
        F.count(F.lit(1)).alias("users"),
        F.lit(None).cast("bigint").alias("vehicles"))
    counted = distinct.latest().select(
        F.lit(None).cast("double").alias("amount_sum"), F.lit(None).cast("bigint").alias("n"),
        F.lit(None).cast("bigint").alias("users"), F.col("vehicles").cast("bigint"))
    one = sums.unionByName(counted).agg(*[F.max(c).alias(c) for c in
                                          ("amount_sum", "n", "users", "vehicles")])
    table = one.select(*kpis.overall_columns(
        F.col("amount_sum"), F.coalesce(F.col("n"), F.lit(0)), F.coalesce(F.col("users"), F.lit(0)),
        F.coalesce(F.col("vehicles"), F.lit(0)), run_date)).coalesce(1)
    return _publish(spark, table, work, "overall_transaction_statistics", run_date)


def _publish(spark: SparkSession, table: DataFrame, work: str, name: str,
             run_date: str) -> DataFrame:
    """Write the current KPI table for run_date and return it read back."""
    spec = schemas.KPI_TABLES[name]
    date_column = spec["snapshot_column"]
    # Fleet tables keep the date only as a folder; snapshots keep execution_date too.
    files.write_date_partitioned(table, files.table_path(f"{work}/kpi", name), date_column,
                                 run_date, tuple(spec["partitions"][1:]),
                                 keep_date_column=date_column == "date")
    return _read_kpi(spark, f"{work}/kpi", name, run_date)


def _published(spark: SparkSession, work: str, name: str, run_date: str,
               publish: Callable[..., None], logs: list[UpdateLog]) -> DataFrame:
    """The table as of the last micro-batch; written now if none arrived for this run date."""
    column = schemas.KPI_TABLES[name]["snapshot_column"]
    if not path_exists(spark, f"{files.table_path(f'{work}/kpi', name)}/{column}={run_date}/_SUCCESS"):
        publish(*logs)
    return _read_kpi(spark, f"{work}/kpi", name, run_date)


def _read_kpi(spark: SparkSession, base: str, table: str, run_date: str) -> DataFrame:
    spec = schemas.KPI_TABLES[table]
    return kpi_read_back(spark, base, table, run_date).select(*spec["schema"].fieldNames())


# ---------------------------------------------------------------------------
# Landing and quarantine
# ---------------------------------------------------------------------------

LANDING_COLUMNS = list(schemas.RENTAL_SCHEMA.fieldNames()) + [
    "start_ts", "end_ts", "rental_duration_hours"]


def landing_streaming(spark: SparkSession, source: StreamSource, work: str) -> DataFrame:
    """Append every arriving rental row once, typed and with parsed times."""
    typed = enrich.with_parsed_times(source.read(spark)).select(*LANDING_COLUMNS)
    target = f"{work}/landing"
    run_until_caught_up(typed.writeStream.format("parquet").option("path", target)
                        .outputMode("append"), f"{work}/checkpoint")
    return spark.read.parquet(target).select(*LANDING_COLUMNS)


def reject_streaming(spark: SparkSession, source: StreamSource, work: str) -> DataFrame:
    """Quarantine each distinct fleet-rejected row once across the whole stream."""
    rejected = (source.read(spark)
                .where(~validity.FLEET_RENTALS.predicate())
                .dropDuplicates())
    target = f"{work}/quarantine"
    run_until_caught_up(rejected.writeStream.format("parquet").option("path", target)
                        .outputMode("append"), f"{work}/checkpoint")
    return spark.read.parquet(target).select(*schemas.RENTAL_SCHEMA.fieldNames())


# ---------------------------------------------------------------------------
# Query functions of (spark, input folder)
# ---------------------------------------------------------------------------

def _prepare(spark: SparkSession, folder: str, purpose: str):
    apply_plan_settings(spark)
    return RunInputs.from_folder(spark, folder), table_source(folder), new_work_dir(spark, purpose)


def location_performance_stream(spark: SparkSession, folder: str,
                                run_date: str | None = None) -> DataFrame:
    t, source, work = _prepare(spark, folder, "location_performance_stream")
    return location_performance_streaming(spark, source, t.vehicles, t.locations, work,
                                          check_run_date(run_date))


def vehicle_type_performance_stream(spark: SparkSession, folder: str,
                                    run_date: str | None = None) -> DataFrame:
    t, source, work = _prepare(spark, folder, "vehicle_type_performance_stream")
    return vehicle_type_performance_streaming(spark, source, t.vehicles, t.locations, work,
                                              check_run_date(run_date))


def user_summary_stream(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    t, source, work = _prepare(spark, folder, "user_summary_stream")
    return user_summary_streaming(spark, source, t.valid_renters, work, check_run_date(run_date))


def overall_statistics_stream(spark: SparkSession, folder: str,
                              run_date: str | None = None) -> DataFrame:
    t, source, work = _prepare(spark, folder, "overall_statistics_stream")
    return overall_statistics_streaming(spark, source, t.valid_renters, work,
                                        check_run_date(run_date))


def top_users_stream(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    t, source, work = _prepare(spark, folder, "top_users_stream")
    return user_summary_streaming(spark, source, t.valid_renters, work, check_run_date(run_date),
                                  top_k=100)


def rental_landing_stream(spark: SparkSession, folder: str) -> DataFrame:
    _, source, work = _prepare(spark, folder, "rental_landing_stream")
    return landing_streaming(spark, source, work)


def rental_reject_stream(spark: SparkSession, folder: str) -> DataFrame:
    _, source, work = _prepare(spark, folder, "rental_reject_stream")
    return reject_streaming(spark, source, work)
