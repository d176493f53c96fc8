"""Monthly revenue of the business, its states and its locations, against the year before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.money import cents, cents_to_double

PLACE = {"pickup_state": "string", "pickup_city": "string", "location_id": "bigint", "location_name": "string"}
# Columns that tell the groups of each level apart.
LEVELS = {"total": (), "state": ("pickup_state",), "location": tuple(PLACE)}


def _level(name: str) -> Column:
    return F.struct(F.lit(name).alias("level"), *[
        (F.col(c) if c in LEVELS[name] else F.lit(None).cast(kind)).alias(c) for c, kind in PLACE.items()])


def monthly_revenue(facts: DataFrame) -> DataFrame:
    """Revenue, rentals and exact distinct vehicles per month and group at every level.

    ``facts`` are fleet facts.  They are summed per location, month and
    vehicle once; all levels come from those sums, so the busiest location
    and the total are spread over tasks by vehicle until the last step.
    """
    start = F.col("rental_start_time")
    per_vehicle = (facts
                   .select((F.year(start) * 12 + F.month(start) - 1).alias("month"), "vehicle_id", "pickup_state",
                           "pickup_city", F.col("pickup_location").alias("location_id"),
                           F.col("pickup_location_name").alias("location_name"), cents("total_amount").alias("cents"))
                   .groupBy("month", "vehicle_id", *PLACE)
                   .agg(F.sum("cents").alias("cents"), F.count(F.lit(1)).alias("rentals")))
    group = ["level", *PLACE]
    monthly = (per_vehicle
               .select("month", "vehicle_id", "cents", "rentals", F.inline(F.array(*[_level(n) for n in LEVELS])))
               .groupBy("month", *group, "vehicle_id").agg(F.sum("cents").alias("cents"), F.sum("rentals").alias("rentals"))
               .groupBy("month", *group).agg(F.sum("cents").alias("cents"), F.sum("rentals").alias("rentals"),
                                             F.count(F.lit(1)).alias("unique_vehicles")))
    year_before = Window.partitionBy(*group).orderBy("month").rangeBetween(-12, -12)
    before = F.when(F.col("month").isNotNull(), F.first("cents").over(year_before))
    name = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return monthly.withColumn("before", before).select(
        F.when(F.col("month").isNotNull(), name).alias("month"), *group,
        cents_to_double(F.col("cents")).alias("revenue"), "rentals", "unique_vehicles",
        cents_to_double(F.col("before")).alias("revenue_year_before"),
        cents_to_double(F.col("cents") - F.col("before")).alias("revenue_change"))
