"""How many rentals each location will start on the coming days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.functions.times import parse_rental_time

FORECAST_DAYS = 28
RECENT_WEEKS = 8


def day_number(day: str) -> Column:
    """Days from 1970-01-01 to ``day`` (yyyy-MM-dd)."""
    return F.unix_date(F.to_date(F.lit(day))).cast("bigint")


def daily_rentals(rentals: DataFrame) -> DataFrame:
    """Distinct rental ids per pickup location and start day."""
    day = F.unix_date(parse_rental_time("rental_start_time").cast("date")).cast("bigint")
    return (rentals.where("rental_id != ''").select("rental_id", F.col("pickup_location").alias("location_id"), day.alias("day"))
            .where("day IS NOT NULL AND location_id IS NOT NULL").distinct()
            .groupBy("location_id", "day").agg(F.count(F.lit(1)).alias("rentals")))


def _levels(daily: DataFrame, locations: DataFrame, first: Column, start: Column) -> DataFrame:
    """Per location and day from ``start``: its daily mean since ``first``, and its recent mean on that weekday.

    Only days before ``start`` count.
    """
    known = daily.where((F.col("day") >= first) & (F.col("day") < start))
    overall = known.groupBy("location_id").agg((F.sum("rentals") / (start - first)).alias("overall"))
    weeks = F.least(F.lit(RECENT_WEEKS), F.greatest(F.lit(1), F.floor((start - first) / 7)))
    recent = (known.where(F.col("day") >= start - weeks * 7)
              .groupBy("location_id", (F.col("day") % 7).alias("weekday"))
              .agg((F.sum("rentals") / weeks).alias("recent")))
    return (locations.where("location_id IS NOT NULL").select("location_id").distinct()
            .withColumn("day", F.explode(F.sequence(start, start + FORECAST_DAYS - 1)))
            .withColumn("weekday", F.col("day") % 7)
            .join(overall, "location_id", "left").join(recent, ["location_id", "weekday"], "left")
            .join(daily, ["location_id", "day"], "left")
            .select("location_id", "day", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("overall", "recent", "rentals")]))


def forecast_demand(daily: DataFrame, locations: DataFrame, first_day: str, forecast_start: str) -> DataFrame:
    """Expected and actual rentals per location on the 28 days from ``forecast_start``.

    The forecast lies between a location's long-run daily mean, which is steady,
    and its mean on the same weekday of recent weeks, which follows changes.
    How far it leans to the recent side is what would have fitted best in the
    28 days before the start.  Rentals from the start on change no forecast.
    """
    first, start = day_number(first_day), day_number(forecast_start)
    moved = F.col("recent") - F.col("overall")
    lean = (_levels(daily.where(F.col("day") < start), locations, first, F.greatest(first + 1, start - FORECAST_DAYS))
            .agg(F.coalesce(F.try_divide(F.sum(moved * (F.col("rentals") - F.col("overall"))), F.sum(moved * moved)),
                            F.lit(0.0)).alias("lean"))
            .select(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("lean")))))
    return _levels(daily, locations, first, start).select(
        "location_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
        (F.col("overall") + lean.scalar() * moved).alias("forecast_rentals"), F.col("rentals").alias("actual_rentals"))
