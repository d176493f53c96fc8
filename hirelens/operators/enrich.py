"""Row-level enrichment: parsed times and the two fact tables.

Fleet facts: one row per fleet-valid rental, per vehicle-registry row with
the same vehicle id (no match drops the rental), per location row matching
the pickup id (no match keeps one row with null attributes), and the same
again for the dropoff id.  Incomplete vehicle and location rows join too.

Customer facts: one row per customer-valid rental and per valid renter row
with the same user id; rentals with no such renter drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.money import cents, cents_to_double
from hirelens.functions.times import duration_hours, parse_rental_time
from hirelens.operators.joins import location_role, sized_broadcast


def with_parsed_times(rentals: DataFrame) -> DataFrame:
    """Add start_ts, end_ts and rental_duration_hours; raw text stays."""
    start = parse_rental_time("rental_start_time")
    end = parse_rental_time("rental_end_time")
    return (rentals.withColumns({"start_ts": start, "end_ts": end})
            .withColumn("rental_duration_hours",
                        duration_hours(F.col("start_ts"), F.col("end_ts"))))


def rental_times(rentals: DataFrame) -> DataFrame:
    """Every rental row with its raw times, parsed times and duration."""
    return with_parsed_times(
        rentals.select("rental_id", "rental_start_time", "rental_end_time")
    ).select("rental_id", "rental_start_time", "rental_end_time",
             "start_ts", "end_ts", "rental_duration_hours")


def fleet_facts(valid_rentals: DataFrame, vehicles: DataFrame, locations: DataFrame,
                run_date: str) -> DataFrame:
    """Fleet-valid rentals with vehicle type, pickup/dropoff attributes and duration."""
    narrow_locations = locations.select("location_id", "location_name", "city", "state")
    pickup = sized_broadcast(location_role(narrow_locations, "pickup"))
    dropoff = sized_broadcast(location_role(narrow_locations, "dropoff"))
    facts = (with_parsed_times(valid_rentals)
             .join(vehicles.select("vehicle_id", "vehicle_type"), "vehicle_id", "inner")
             .join(pickup, "pickup_location", "left")
             .join(dropoff, "dropoff_location", "left"))
    return facts.select(
        "rental_id", "user_id", "vehicle_id", "vehicle_type",
        "pickup_location", "pickup_location_name", "pickup_city", "pickup_state",
        "dropoff_location", "dropoff_location_name", "dropoff_city", "dropoff_state",
        F.col("start_ts").alias("rental_start_time"),
        F.col("end_ts").alias("rental_end_time"),
        cents_to_double(cents("total_amount")).alias("total_amount"),
        "rental_duration_hours",
        F.lit(run_date).alias("execution_date"),
    )


def customer_facts(valid_rentals: DataFrame, valid_renters: DataFrame) -> DataFrame:
    """Customer-valid rentals joined to every valid renter row of their user."""
    renters = valid_renters.select("user_id", "first_name", "last_name", "email",
                                   "is_active", "creation_date")
    rentals = valid_rentals.select("rental_id", "user_id", "vehicle_id",
                                   cents_to_double(cents("total_amount")).alias("total_amount"))
    return rentals.join(renters, "user_id", "inner").select(
        "rental_id", "user_id", "vehicle_id", "total_amount", "first_name", "last_name",
        "email", "is_active", "creation_date")
