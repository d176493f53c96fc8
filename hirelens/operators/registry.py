"""The vehicle registry over time: which record was in force when a rental started."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.money import cents, cents_to_double
from hirelens.functions.times import parse_rental_time


def vehicle_periods(vehicles: DataFrame) -> DataFrame:
    """One row per vehicle and record time with the period in which the record is in force.

    ``valid_from`` is null for a vehicle's first record, which also covers all
    time before it, and ``valid_to`` is null for its last.  Records without a
    usable time come first.  Of records of equal time the highest type counts,
    so repeated registry rows change nothing.
    """
    in_order = Window.partitionBy("vehicle_id").orderBy(F.col("record_time").asc_nulls_first())
    return (vehicles.where("vehicle_id IS NOT NULL")
            .groupBy("vehicle_id", parse_rental_time("last_update_timestamp").alias("record_time"))
            .agg(F.max("vehicle_type").alias("vehicle_type"))
            .select("vehicle_id", "vehicle_type", "record_time",
                    F.when(F.row_number().over(in_order) > 1, F.col("record_time")).alias("valid_from"),
                    F.lead("record_time").over(in_order).alias("valid_to")))


def rentals_with_vehicle_record(valid_rentals: DataFrame, periods: DataFrame) -> DataFrame:
    """Each rental row of a registered vehicle once, with the record in force at its start.

    A rental without a usable start takes the vehicle's first record.  Periods
    of a vehicle don't overlap, so the join never multiplies rentals.
    """
    rentals = valid_rentals.select("rental_id", "vehicle_id",
                                   parse_rental_time("rental_start_time").alias("rental_start_time"),
                                   cents_to_double(cents("total_amount")).alias("total_amount"))
    in_force = F.expr("r.vehicle_id = p.vehicle_id AND coalesce(r.rental_start_time >= p.valid_from, p.valid_from IS NULL)"
                      " AND coalesce(r.rental_start_time < p.valid_to, true)")
    return rentals.alias("r").join(periods.alias("p"), in_force).select("r.*", "p.vehicle_type", "p.record_time")
