"""Vehicles standing at each location at the end of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.operators.demand import day_number
from hirelens.operators.hires import DAY, hires


def standing_vehicles(valid_rentals: DataFrame, vehicles: DataFrame, locations: DataFrame, first_day: str,
                      last_day: str) -> DataFrame:
    """Number of vehicles per listed location and day that no rental holds at the midnight ending the day.

    A vehicle stands where it was last returned.  Only midnights matter, so
    each vehicle's rentals first shrink to one row per day on which its state
    can change, however busy it is.  Between such days the state is constant,
    and each stay counts as one arrival and one departure, not day by day.
    """
    spans = hires(valid_rentals, "vehicle_id", "rental_id", "dropoff_location")
    # Midnights are numbered by the day that they begin; a rental holds those from its start up to its end.
    started, ended = (F.ceil(F.col(c) / DAY) for c in ("start", "end"))
    returned = F.struct("end", "rental_id", "dropoff_location")
    changes = (spans
               .select("vehicle_id", F.inline(F.array(
                   F.struct(started.alias("midnight"), ended.alias("held_to"), F.lit(None).alias("returned")),
                   F.struct(ended.alias("midnight"), F.lit(None).alias("held_to"), returned.alias("returned")))))
               .groupBy("vehicle_id", "midnight")
               .agg(F.max("held_to").alias("held_to"), F.max("returned").alias("returned"))
               .join(vehicles.select("vehicle_id").distinct(), "vehicle_id"))
    in_order = Window.partitionBy("vehicle_id").orderBy("midnight")
    first, last = day_number(first_day), day_number(last_day)
    stays = (changes
             .select("midnight", F.lead("midnight").over(in_order).alias("next"),
                     F.max("held_to").over(in_order).alias("held_to"),
                     F.max("returned").over(in_order).alias("returned"))
             .where("returned IS NOT NULL AND (held_to IS NULL OR held_to <= midnight)")
             .select(F.col("returned.dropoff_location").alias("location_id"),
                     F.greatest(F.col("midnight") - 1, first).alias("arrived"),
                     F.least(F.coalesce(F.col("next") - 1, last + 1), last + 1).alias("left"))
             .where("arrived < left"))
    moves = (stays.select("location_id", F.inline(F.array(
                 F.struct(F.col("arrived").alias("day"), F.lit(1).alias("change")),
                 F.struct(F.col("left").alias("day"), F.lit(-1).alias("change")))))
             .groupBy("location_id", "day").agg(F.sum("change").alias("change")))
    grid = (locations.where("location_id IS NOT NULL").select("location_id").distinct()
            .withColumn("day", F.explode(F.sequence(first, last))))
    so_far = Window.partitionBy("location_id").orderBy("day")
    return grid.join(moves, ["location_id", "day"], "left").select(
        "location_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        F.coalesce(F.sum("change").over(so_far), F.lit(0)).alias("vehicles_standing"))
