"""How renters behave over time: value scores and retention by first month."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from hirelens.functions.money import cents, cents_to_double
from hirelens.functions.times import parse_rental_time

SCORES = 5


def _ids(renters: DataFrame) -> DataFrame:
    """Distinct ids for an inner join: Spark moves a semi join below the aggregate, where it meets every rental."""
    return renters.select("user_id").distinct()


def value_scores(valid_rentals: DataFrame, valid_renters: DataFrame) -> DataFrame:
    """Per renter the last rental date, rental count and spending, each scored from 1 to 5.

    A score is 1 + floor(5 * lower / all), with the number of renters whose
    value is strictly lower, so equal values score alike.
    """
    renters = (valid_rentals
               .groupBy("user_id")
               .agg(F.max(parse_rental_time("rental_start_time")).cast("date").alias("last_rental_date"),
                    F.count(F.lit(1)).alias("rental_count"),
                    F.sum(cents("total_amount")).alias("spent_cents"))
               .join(_ids(valid_renters), "user_id"))
    measures = {
        "recency_score": F.coalesce(F.unix_date("last_rental_date").cast("double"), F.lit(float("-inf"))),
        "frequency_score": F.col("rental_count").cast("double"),
        "spending_score": F.col("spent_cents"),
    }

    def score(name: str) -> Column:
        reached = [F.coalesce((measures[name] >= F.col(f"limits.{name}")[step]).cast("int"), F.lit(0))
                   for step in range(SCORES - 1)]
        return functools.reduce(Column.__add__, reached, F.lit(1)).alias(name)

    return renters.withColumn("limits", score_limits(renters, measures).scalar()).select(
        "user_id", "last_rental_date", "rental_count", cents_to_double(F.col("spent_cents")).alias("total_spending"),
        *[score(name) for name in measures])


def score_limits(rows: DataFrame, measures: dict[str, Column]) -> DataFrame:
    """One struct with, per measure, the values at which its score rises.

    Ranks are counted over distinct values, first within ranges of close
    values and then over the ranges, so no task sorts all rows: every range
    holds values within about one percent of each other.
    """
    value = F.col("value")
    near = F.signum(value) * F.floor(F.log2(F.abs(value) + 1) * 64).cast("double")
    counts = (rows.select(F.explode(F.array(*[
                  F.struct(F.lit(name).alias("measure"), measure.alias("value"))
                  for name, measure in measures.items()])).alias("m"))
              .groupBy("m.measure", "m.value").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("near", near))
    earlier = (Window.unboundedPreceding, -1)
    by_range = Window.partitionBy("measure").orderBy("near").rowsBetween(*earlier)
    ranges = (counts.groupBy("measure", "near").agg(F.sum("n").alias("n"))
              .select("measure", "near", F.coalesce(F.sum("n").over(by_range), F.lit(0)).alias("below_range"),
                      F.sum("n").over(Window.partitionBy("measure")).alias("all")))
    by_value = Window.partitionBy("measure", "near").orderBy("value").rowsBetween(*earlier)
    ranked = (counts.withColumn("below", F.coalesce(F.sum("n").over(by_value), F.lit(0)))
              .join(ranges, ["measure", "near"])
              .withColumn("lower", F.col("below") + F.col("below_range")))
    return ranked.agg(F.struct(*[
        F.array(*[
            F.min(F.when((F.col("measure") == name) & (F.col("lower") * SCORES >= step * F.col("all")), value))
            for step in range(1, SCORES)]).alias(name)
        for name in measures]).alias("limits"))


def retention_cohorts(valid_rentals: DataFrame, valid_renters: DataFrame) -> DataFrame:
    """For renters by month of first rental, how many rent again in each later month.

    Months up to the latest rental of all are listed, with 0 where no renter
    of the cohort rents.
    """
    start = parse_rental_time("rental_start_time")
    month = F.year(start) * 12 + F.month(start) - 1
    active = (valid_rentals.select("user_id", month.alias("month")).where("month IS NOT NULL")
              .groupBy("user_id").agg(F.collect_set("month").alias("months"))
              .join(_ids(valid_renters), "user_id")
              .select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
              .groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("renters")))
    latest = active.agg(F.max("month")).scalar()
    cohorts = (active.where("month = cohort").select("cohort", F.col("renters").alias("cohort_size"))
               .withColumn("month", F.explode(F.sequence(F.col("cohort"), latest))))
    renters = F.coalesce("renters", F.lit(0))
    return cohorts.join(active, ["cohort", "month"], "left").select(
        F.format_string("%04d-%02d", F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since_first"), "cohort_size",
        renters.alias("active_renters"), (renters / F.col("cohort_size")).alias("retention"))
