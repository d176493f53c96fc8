"""Charges that stand out among rentals of the same vehicle type and length."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.money import cents, cents_to_double
from hirelens.functions.times import duration_seconds, parse_rental_time

RANGE_CENTS = 10_000  # amounts are ranked within ranges of this width
QUARTERS = {"q1": 1, "median": 2, "q3": 3}


def unusual_charges(valid_rentals: DataFrame, vehicles: DataFrame, factor: float = 1.5) -> DataFrame:
    """Charges more than ``factor`` interquartile ranges outside the middle half of their group.

    A group holds the distinct charges of one vehicle type and length in
    started days.  A vehicle listed under several types counts under each.
    """
    length = duration_seconds(parse_rental_time("rental_start_time"), parse_rental_time("rental_end_time"))
    charges = (valid_rentals
               .select("rental_id", "vehicle_id", length.alias("seconds"), cents("total_amount").alias("cents"))
               .where("seconds > 0")
               .withColumn("rental_days", F.ceil(F.col("seconds") / 86400).cast("int"))
               .join(vehicles.select("vehicle_id", "vehicle_type").distinct(), "vehicle_id")
               .select("rental_id", "vehicle_type", "rental_days", "cents").distinct())
    limits = quartiles(charges).withColumnsRenamed({"vehicle_type": "type", "rental_days": "days"})
    # Whole numbers throughout, so a charge on a limit is never taken for one beyond it.
    top, bottom = Decimal(str(factor)).as_integer_ratio()
    spread = (F.col("q3") - F.col("q1")) * top
    beyond = ((F.col("q1") - F.col("cents")) * bottom > spread) | ((F.col("cents") - F.col("q3")) * bottom > spread)
    return (charges.join(limits, F.expr("vehicle_type <=> type AND rental_days = days")).where(beyond)
            .select("rental_id", "vehicle_type", "rental_days", cents_to_double(F.col("cents")).alias("total_amount"),
                    cents_to_double(F.col("median")).alias("median_amount")))


def quartiles(charges: DataFrame) -> DataFrame:
    """Per vehicle type and length, the smallest amounts that 25, 50 and 75% of the charges don't exceed.

    Equal amounts are counted first.  Ranks are then counted over ranges of
    amounts and within each range, so no task sorts all charges of a group.
    """
    group = ["vehicle_type", "rental_days"]
    counts = (charges.groupBy(*group, "cents").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("range", F.floor(F.col("cents") / RANGE_CENTS)))
    in_group = Window.partitionBy(*group)
    ranges = counts.groupBy(*group, "range").agg(F.sum("n").alias("n")).select(
        *group, "range", F.sum("n").over(in_group).alias("all"),
        (F.sum("n").over(in_group.orderBy("range")) - F.col("n")).alias("below"))
    named = ranges.withColumnsRenamed({"vehicle_type": "type", "rental_days": "days", "range": "at"})
    within = Window.partitionBy(*group, "range").orderBy("cents")
    reached = counts.withColumn("within", F.sum("n").over(within)).join(
        named, F.expr("vehicle_type <=> type AND rental_days = days AND range = at"))
    held = (F.col("below") + F.col("within")) * 4
    return reached.groupBy(*group).agg(*[
        F.min(F.when(held >= F.col("all") * quarter, F.col("cents"))).alias(name) for name, quarter in QUARTERS.items()])
