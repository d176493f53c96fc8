"""When each vehicle was on hire: double bookings and monthly use.

Both start from :func:`hires`, the time spans of valid rentals in whole
seconds, and spread a busy vehicle over many tasks by cutting its time into
blocks or months.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from hirelens.functions.times import parse_rental_time

DAY = 86400
# Block lengths by which hires meet.  A hire is listed under the blocks of the
# first length that covers it in at most 65, so one wrong return time in a far
# year does not turn into thousands of rows.
BLOCKS = (DAY, 64 * DAY, 64 * 64 * DAY)


def hires(valid_rentals: DataFrame, *columns: str) -> DataFrame:
    """Distinct spans ``start`` to ``end`` (epoch seconds, end after start) of rentals that have both times."""
    return (valid_rentals
            .select(*columns, F.unix_seconds(parse_rental_time("rental_start_time")).alias("start"),
                    F.unix_seconds(parse_rental_time("rental_end_time")).alias("end"))
            .where("end > start").distinct())


def _block(seconds: Column, length: int) -> Column:
    return F.floor(seconds / length)


def double_bookings(valid_rentals: DataFrame) -> DataFrame:
    """Pairs of different rentals that share time on one vehicle, with the longest time shared.

    Two hires overlap when the later one starts while the earlier one lasts.
    So the earlier hire is listed under every block of time it covers, the
    later one only under the block of its start, and they join on vehicle and
    block.  Rentals that are far apart never meet, and a busy vehicle's
    rentals spread over tasks by block.
    """
    spans = hires(valid_rentals, "vehicle_id", "rental_id")
    length = F.col("end") - F.col("start")
    size = F.when(length <= 64 * BLOCKS[0], 0).when(length <= 64 * BLOCKS[1], 1).otherwise(2)
    covered = F.sequence(*[
        F.element_at(F.array(*[_block(edge, b) for b in BLOCKS]), F.col("size") + 1)
        for edge in (F.col("start"), F.col("end") - 1)])
    earlier = (spans.withColumn("size", size)
               .select("vehicle_id", "size", F.explode(covered).alias("block"),
                       F.col("rental_id").alias("id_a"), F.col("start").alias("start_a"), F.col("end").alias("end_a")))
    starts = F.array(*[F.struct(F.lit(i).alias("size"), _block(F.col("start"), b).alias("block"))
                       for i, b in enumerate(BLOCKS)])
    later = (spans.withColumn("at", F.explode(starts))
             .select("vehicle_id", "at.size", "at.block",
                     F.col("rental_id").alias("id_b"), F.col("start").alias("start_b"), F.col("end").alias("end_b")))
    pairs = earlier.join(later, ["vehicle_id", "size", "block"]).where(
        "id_a != id_b AND start_b < end_a AND (start_a < start_b OR (start_a = start_b AND id_a < id_b))")
    return (pairs.groupBy("vehicle_id", F.least("id_a", "id_b").alias("first_rental_id"),
                          F.greatest("id_a", "id_b").alias("second_rental_id"))
            .agg((F.max(F.least("end_a", "end_b") - F.col("start_b")) / 3600.0).alias("overlap_hours")))


def _months(first: Column, last: Column) -> Column:
    """First days of the months from one date to another."""
    return F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("INTERVAL 1 MONTH"))


def _seconds(date: Column) -> Column:
    return F.unix_date(date).cast("bigint") * DAY


def monthly_utilization(valid_rentals: DataFrame, vehicles: DataFrame, first_month: str,
                        last_month: str) -> DataFrame:
    """Hours on hire and their share of the month per registered vehicle and month; idle months have 0.

    Hires are cut at month ends.  Per vehicle and month only the longest hire
    of each starting second is kept, which bounds such a group by the seconds
    of a month however many rentals there are.  In order of start, each hire
    then adds the time after the latest end so far.
    """
    first, last = (F.to_date(F.lit(f"{m}-01")) for m in (first_month, last_month))
    day = [F.date_from_unix_date(_block(F.greatest(F.col("start"), _seconds(first)), DAY).cast("int")),
           F.date_from_unix_date(_block(F.least(F.col("end") - 1, _seconds(F.last_day(last)) + DAY - 1), DAY)
                                 .cast("int"))]
    month_start, month_end = _seconds(F.col("month")), _seconds(F.add_months("month", 1))
    parts = (hires(valid_rentals, "vehicle_id")
             .where((F.col("end") > _seconds(first)) & (F.col("start") < _seconds(F.add_months(last, 1))))
             .select("vehicle_id", "start", "end", F.explode(_months(*day)).alias("month"))
             .groupBy("vehicle_id", "month", F.greatest("start", month_start).alias("start"))
             .agg(F.max(F.least("end", month_end)).alias("end")))
    before = Window.partitionBy("vehicle_id", "month").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.coalesce(F.max("end").over(before), F.col("start"))
    hired = (parts.withColumn("added", F.greatest(F.lit(0), F.col("end") - F.greatest("start", latest)))
             .groupBy("vehicle_id", "month").agg(F.sum("added").alias("seconds")))
    grid = (vehicles.where("vehicle_id != ''").select("vehicle_id").distinct()
            .withColumn("month", F.explode(_months(first, last))))
    seconds = F.coalesce("seconds", F.lit(0))
    return grid.join(hired, ["vehicle_id", "month"], "left").select(
        "vehicle_id", F.date_format("month", "yyyy-MM").alias("month"),
        (seconds / 3600.0).alias("rented_hours"),
        (seconds / (month_end - month_start)).alias("utilization"))
