"""Mergeable KPI state kept in storage, for batch-by-batch updates.

Every KPI here is decomposable, so a run keeps *partial aggregates* at a
grain fine enough to answer it exactly (for distinct vehicles per location
the grain includes vehicle_id) and merges each new batch into them:

    state_k = combine(state_{k-1} UNION ALL partials(batch_k))

The state is split into hash buckets of its key.  A batch rewrites only the
buckets its rows fall into, as a new immutable version
``<root>/state/v=<batch_id>/bucket=<b>``; untouched buckets keep their
earlier version.  A small ledger table ``<root>/ledger`` records, per batch,
which bucket versions it wrote.  Applying a batch that the ledger already
lists does nothing, so a restart that replays a batch cannot count it
twice, and a crash before the ledger row is written just rewrites the same
versions on replay.  Versions are read back from storage, so lineage never
grows across batches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.functions.money import cents
from hirelens.operators import kpis, validity
from hirelens.sinks.paths import path_exists

LEDGER_SCHEMA = "batch_id bigint, bucket int, state_path string"
STATE_BUCKETS = 32


@dataclass(frozen=True)
class StateSpec:
    """Grain and merge rule of one kind of KPI state."""

    name: str
    keys: tuple[str, ...]
    merge: Callable[[], list[Column]]
    schema: str

    def combine(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self.keys).agg(*self.merge())


def _sum_and_count() -> list[Column]:
    return [F.sum("amount_sum").alias("amount_sum"),
            F.sum("n").cast("bigint").alias("n")]


LOCATION_VEHICLE_STATE = StateSpec("location_vehicle", kpis.PICKUP_KEYS + ("vehicle_id",),
                                   kpis.merged_partials,
                                   "pickup_state string, pickup_city string, pickup_location bigint, "
                                   "pickup_location_name string, vehicle_id string, amount_sum double, "
                                   "n bigint, amount_min double, amount_max double, dur_sum bigint, "
                                   "dur_n bigint")
USER_STATE = StateSpec("user_totals", ("user_id",), _sum_and_count,
                       "user_id string, amount_sum double, n bigint")


# -- batch partials -----------------------------------------------------------

def location_batch_state(rentals: DataFrame, vehicles: DataFrame, locations: DataFrame) -> DataFrame:
    valid = validity.valid_rows(rentals, validity.FLEET_RENTALS)
    return kpis.location_vehicle_partials(kpis.fleet_partials(valid, vehicles, locations))


def user_batch_state(rentals: DataFrame) -> DataFrame:
    valid = validity.valid_rows(rentals, validity.CUSTOMER_RENTALS)
    return (valid.select("user_id", cents("total_amount").alias("amt"))
            .groupBy("user_id")
            .agg(F.sum("amt").alias("amount_sum"),
                 F.count(F.lit(1)).cast("bigint").alias("n")))


# -- the store ------------------------------------------------------------------------

class MergeStore:
    """Versioned, hash-bucketed state of one StateSpec under ``root``."""

    def __init__(self, spark: SparkSession, root: str, spec: StateSpec,
                 buckets: int = STATE_BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.spec = spec
        self.buckets = buckets
        self._entries: list[tuple[int, int, str]] | None = None

    @property
    def ledger_path(self) -> str:
        return f"{self.root}/ledger"

    def _ledger(self) -> list[tuple[int, int, str]]:
        """(batch, bucket, version path) rows, read from storage once per store object.

        A store object is the only writer of its folder, so after the first
        read the ledger is kept in memory and extended as batches apply.
        """
        if self._entries is None:
            if path_exists(self.spark, self.ledger_path):
                rows = self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path).collect()
                self._entries = sorted((r.batch_id, r.bucket, r.state_path) for r in rows)
            else:
                self._entries = []
        return self._entries

    def applied_batches(self) -> list[int]:
        return sorted({b for b, _, _ in self._ledger()})

    def _latest(self) -> dict[int, str]:
        latest: dict[int, str] = {}
        for _, bucket, path in self._ledger():  # sorted by batch id
            if bucket >= 0:
                latest[bucket] = path
        return latest

    def _bucket_of(self) -> Column:
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.spec.keys]), F.lit(self.buckets)) \
            .cast("int")

    def current(self) -> DataFrame:
        """The merged state; no rows before a batch brought any."""
        paths = sorted(self._latest().values())
        if not paths:
            return self.spark.createDataFrame([], self.spec.schema)
        return self.spark.read.parquet(*paths)

    def apply(self, batch_id: int, batch_state: DataFrame) -> bool:
        """Merge one batch's partials; False when the batch was applied before."""
        ledger = self._ledger()
        applied = self.applied_batches()
        if batch_id in applied:
            return False
        if applied and batch_id < applied[-1]:
            raise ValueError(f"batch {batch_id} arrives after batch {applied[-1]}")
        tagged = batch_state.withColumn("bucket", self._bucket_of()).persist()
        try:
            touched = sorted(r.bucket for r in tagged.select("bucket").distinct().collect())
            rows = [(int(batch_id), -1, "")]  # records the batch even when it was empty
            if touched:
                latest = self._latest()
                previous = [latest[b] for b in touched if b in latest]
                merged_input = tagged.drop("bucket")
                if previous:
                    old = self.spark.read.parquet(*previous)
                    merged_input = old.unionByName(merged_input.select(*old.columns))
                target = f"{self.root}/state/v={batch_id}"
                # One shuffle by ranges of bucket and key: a bucket may spread over
                # tasks as the state grows, and the merge by key runs inside it.
                merged = (merged_input.withColumn("bucket", self._bucket_of())
                          .repartitionByRange("bucket", *self.spec.keys)
                          .groupBy("bucket", *self.spec.keys).agg(*self.spec.merge()))
                merged.write.mode("overwrite").partitionBy("bucket").parquet(target)
                rows = [(int(batch_id), b, f"{target}/bucket={b}") for b in touched]
        finally:
            tagged.unpersist()
        (self.spark.createDataFrame(rows, LEDGER_SCHEMA)
         .coalesce(1).write.mode("append").parquet(self.ledger_path))
        self._entries = sorted(ledger + rows)
        return True
