"""The stored rental history, kept current from a stream of changes.

A change replaces every stored row of its rental id (``upsert``) or removes
them (``cancel``); for each id the usable change with the highest
``change_no`` counts.  Each delivery stores only its own newest changes, in an
:class:`~hirelens.streaming.streams.UpdateLog`, so its cost follows the delivery
and not the history.  Readers see the stored rows that no change names plus the
newest changes.  As only the highest number counts, the result is the same
however changes are split into deliveries, and storing a delivery again after
a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens import schemas
from hirelens.plans.inputs import RunInputs
from hirelens.session import apply_plan_settings, new_work_dir
from hirelens.streaming.streams import (COMPACT_AFTER_BATCHES, StreamSource, UpdateLog, run_until_caught_up,
                                        table_source)

RENTAL_COLUMNS = schemas.RENTAL_SCHEMA.fieldNames()
LOG_SCHEMA = T.StructType(schemas.RENTAL_SCHEMA.fields + [
    T.StructField("change_no", T.LongType()), T.StructField("cancelled", T.BooleanType())])


def usable_change():
    """True for an upsert or cancel, whatever its case and outer spaces, that names a rental."""
    kind = F.lower(F.trim("change_type"))
    return F.coalesce(kind.isin("upsert", "cancel") & (F.col("rental_id") != ""), F.lit(False))


def newest_changes(delivery: DataFrame) -> DataFrame:
    """The usable change with the highest number of each rental.

    A delivery is often one file that one task reads, and few rentals change
    twice in it, so its rows are dealt to tasks before they are sorted.
    """
    values = [c for c in LOG_SCHEMA.fieldNames() if c != "rental_id"]
    return (delivery.where(usable_change())
            .withColumn("cancelled", F.lower(F.trim("change_type")) == "cancel")
            .repartition("rental_id")
            .groupBy("rental_id").agg(F.max_by(F.struct(*values), F.col("change_no")).alias("newest"))
            .select("rental_id", "newest.*"))


class RentalHistory:
    """Stored rentals together with the changes delivered since, below ``root``."""

    def __init__(self, spark: SparkSession, rentals: DataFrame, root: str):
        self.spark = spark
        self.rentals = rentals
        self.root = root
        self.changes = UpdateLog(spark, f"{root}/changes", ("rental_id",), LOG_SCHEMA, newest_by="change_no")

    def deliver(self, delivery: DataFrame, delivery_id: int) -> None:
        """Store one delivery: its newest change per rental, and its unusable rows as quarantine."""
        delivery.where(~usable_change()).write.mode("overwrite") \
            .parquet(f"{self.root}/quarantine/delivery={delivery_id}")
        self.changes.sink(newest_changes(delivery), delivery_id)

    def current(self) -> DataFrame:
        """The history as of the last delivery; rows without an id always stay."""
        changes = self.changes.latest()
        untouched = self.rentals.join(changes.select("rental_id"), "rental_id", "left_anti")
        return untouched.select(*RENTAL_COLUMNS).unionByName(
            changes.where(~F.col("cancelled")).select(*RENTAL_COLUMNS))

    def quarantined(self) -> DataFrame:
        """Changes that name no rental or ask for neither an upsert nor a cancel."""
        return self.spark.read.schema(schemas.CHANGE_SCHEMA).parquet(f"{self.root}/quarantine/*")


def update_history(spark: SparkSession, rentals: DataFrame, source: StreamSource, work: str) -> RentalHistory:
    """Take in every delivery that has arrived since the progress saved below ``work``."""
    history = RentalHistory(spark, rentals, f"{work}/history")
    run_until_caught_up(source.read(spark).writeStream.foreachBatch(history.deliver), f"{work}/checkpoint")
    history.changes.compact_when_long(COMPACT_AFTER_BATCHES)
    return history


def changed_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's rentals after all its ``rental_changes``."""
    apply_plan_settings(spark)
    rentals = RunInputs.from_folder(spark, folder).rentals
    return update_history(spark, rentals, table_source(folder, schemas.CHANGES),
                          new_work_dir(spark, "changed_rentals")).current()
