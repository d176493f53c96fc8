"""The five KPI tables, computed from pre-aggregated rental partials.

Every KPI is decomposable, so rentals are reduced to *partials* before any
dimension join: exact cent sums, row counts, cent minimum and maximum, and
the sum and count of whole-second durations.  Spark computes the partials
with a map-side partial aggregate, so a hot renter, vehicle or branch
collapses to a handful of rows before the first shuffle, and the joins to the
vehicle registry and renters see one row per (vehicle, pickup branch) or
(renter, vehicle) instead of one per rental.

Join multiplicity is kept exactly: a rental matching two registry rows, two
pickup rows or two dropoff rows counts once per combination.  The dropoff
join only multiplies (no KPI reads its attributes), so it joins a broadcast
list of location ids before the partial aggregate, in the same stage.

Money is summed in whole cents (exact in doubles) and turned into double at
the end; means are exact sum over count; mean hours is
``double(sum of seconds) / count / 3600``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelens.functions.money import cents, cents_to_double, exact_mean, mean_amount
from hirelens.functions.times import duration_seconds, parse_rental_time
from hirelens.operators.joins import location_ids, location_role, sized_broadcast
from hirelens.schemas import RENTER_KEYS

PARTIALS = ("amount_sum", "n", "amount_min", "amount_max", "dur_sum", "dur_n")
PICKUP_KEYS = ("pickup_state", "pickup_city", "pickup_location", "pickup_location_name")


# --------------------------------------------------------------------------
# Partial aggregates
# --------------------------------------------------------------------------

def rental_measures(rentals: DataFrame, *keys: str) -> DataFrame:
    """Per rental row: the keys, the amount in cents and the duration in seconds."""
    start = parse_rental_time("rental_start_time")
    end = parse_rental_time("rental_end_time")
    return rentals.select(*keys, cents("total_amount").alias("amt"),
                          duration_seconds(start, end).alias("dur"))


def weighted_partials(weight: Column | None = None) -> list[Column]:
    """Aggregates turning measure rows (amt, dur) into partials.

    ``weight`` is how many fact rows each measure row stands for.
    """
    w = weight if weight is not None else F.lit(1)
    amt, dur = F.col("amt"), F.col("dur")
    return [
        F.sum(amt * w).alias("amount_sum"),
        F.sum(w).cast("bigint").alias("n"),
        F.min(amt).alias("amount_min"),
        F.max(amt).alias("amount_max"),
        F.sum(dur * w).cast("bigint").alias("dur_sum"),
        F.coalesce(F.sum(F.when(dur.isNotNull(), w)), F.lit(0)).cast("bigint").alias("dur_n"),
    ]


def merged_partials() -> list[Column]:
    """Aggregates combining partial rows into coarser partial rows."""
    return [
        F.sum("amount_sum").alias("amount_sum"),
        F.sum("n").cast("bigint").alias("n"),
        F.min("amount_min").alias("amount_min"),
        F.max("amount_max").alias("amount_max"),
        F.sum("dur_sum").cast("bigint").alias("dur_sum"),
        F.sum("dur_n").cast("bigint").alias("dur_n"),
    ]


def mean_hours(dur_sum: Column, dur_n: Column) -> Column:
    return exact_mean(dur_sum, dur_n) / F.lit(3600.0)


# --------------------------------------------------------------------------
# Fleet KPIs
# --------------------------------------------------------------------------

def vehicle_pickup_partials(valid_rentals: DataFrame, locations: DataFrame) -> DataFrame:
    """Partials per (vehicle id, pickup location id); a rental counts once per dropoff location row."""
    dropoff = sized_broadcast(location_ids(locations.select("location_id"), "dropoff"))
    return (rental_measures(valid_rentals, "vehicle_id", "pickup_location", "dropoff_location")
            .join(dropoff, "dropoff_location", "left")
            .groupBy("vehicle_id", "pickup_location")
            .agg(*weighted_partials()))


def pickup_attributes(locations: DataFrame) -> DataFrame:
    return sized_broadcast(location_role(locations.select("location_id", "location_name", "city", "state"), "pickup"))


def fleet_partials(valid_rentals: DataFrame, vehicles: DataFrame, locations: DataFrame) -> DataFrame:
    """Fleet partials per (vehicle row, pickup location row).

    Columns: vehicle_id, vehicle_type, pickup_location, pickup_location_name,
    pickup_city, pickup_state and the partials.
    """
    return (vehicle_pickup_partials(valid_rentals, locations)
            .join(vehicles.select("vehicle_id", "vehicle_type"), "vehicle_id", "inner")
            .join(pickup_attributes(locations), "pickup_location", "left"))


def fleet_totals(valid_rentals: DataFrame, vehicles: DataFrame, locations: DataFrame) -> DataFrame:
    """Fleet partials per (pickup location group, vehicle type), with exact distinct ``vehicles``.

    Few rows, whatever the number of rentals.  One registry row of each
    vehicle is marked, so distinct vehicles are a sum and no vehicle is kept
    past its join.  Location rows that repeat multiply rentals, not vehicles.
    """
    first = F.row_number().over(Window.partitionBy("vehicle_id").orderBy("vehicle_type")) == 1
    registry = (vehicles.where(F.col("vehicle_id").isNotNull())
                .select("vehicle_id", "vehicle_type", first.cast("bigint").alias("vehicles")))
    by_location = (vehicle_pickup_partials(valid_rentals, locations)
                   .join(registry, "vehicle_id", "inner")
                   .groupBy("pickup_location", "vehicle_type")
                   .agg(*merged_partials(), F.sum("vehicles").alias("vehicles")))
    return (by_location.join(pickup_attributes(locations), "pickup_location", "left")
            .groupBy(*PICKUP_KEYS, "vehicle_type")
            .agg(*merged_partials(), F.max("vehicles").alias("vehicles")))


def fleet_measures(valid_rentals: DataFrame, vehicles: DataFrame, locations: DataFrame) -> DataFrame:
    """Row-level fleet measures: one row per rental, vehicle row, pickup row and
    dropoff row, with vehicle_id, vehicle_type, the pickup keys, cents and seconds.

    This is the form a stream uses, where rows cannot be pre-aggregated before
    the lookups; Spark still aggregates partially before the state shuffle.
    """
    narrow_locations = locations.select("location_id", "location_name", "city", "state")
    dropoff = sized_broadcast(location_ids(narrow_locations, "dropoff"))
    pickup = sized_broadcast(location_role(narrow_locations, "pickup"))
    return (rental_measures(valid_rentals, "vehicle_id", "pickup_location", "dropoff_location")
            .join(dropoff, "dropoff_location", "left")
            .join(vehicles.select("vehicle_id", "vehicle_type"), "vehicle_id", "inner")
            .join(pickup, "pickup_location", "left")
            .select("vehicle_id", "vehicle_type", *PICKUP_KEYS, "amt", "dur"))


def location_performance_final(partials: DataFrame, vehicles: DataFrame, run_date: str) -> DataFrame:
    """Location performance from per-location partials and distinct vehicle counts.

    ``partials`` holds the pickup keys and the partials; ``vehicles`` holds
    the pickup keys and ``vehicles`` (exact distinct vehicle count).  Keys
    may be null, so they are matched null-safely.
    """
    other = vehicles.select(*[F.col(k).alias(f"_d_{k}") for k in PICKUP_KEYS], "vehicles")
    cond = [partials[k].eqNullSafe(other[f"_d_{k}"]) for k in PICKUP_KEYS]
    joined = partials.join(other, cond, "left").drop(*[f"_d_{k}" for k in PICKUP_KEYS])
    return location_columns(joined, run_date)


def location_columns(agg: DataFrame, run_date: str) -> DataFrame:
    return agg.select(
        "pickup_state", "pickup_city", F.lit(run_date).alias("execution_date"),
        F.col("pickup_location").alias("location_id"),
        F.col("pickup_location_name").alias("location_name"),
        cents_to_double(F.col("amount_sum")).alias("total_revenue_at_location"),
        F.col("n").alias("total_transactions_at_location"),
        mean_amount(F.col("amount_sum"), F.col("n")).alias("avg_transaction_amount_at_location"),
        cents_to_double(F.col("amount_max")).alias("max_transaction_amount_at_location"),
        cents_to_double(F.col("amount_min")).alias("min_transaction_amount_at_location"),
        F.coalesce(F.col("vehicles"), F.lit(0)).cast("bigint").alias("unique_vehicles_rented_at_location"),
        mean_hours(F.col("dur_sum"), F.col("dur_n")).alias("avg_rental_duration_hours_at_location"),
    )


FLOW_KEYS = ("pickup_location", "pickup_location_name", "pickup_city", "pickup_state",
             "dropoff_location", "dropoff_location_name", "dropoff_city", "dropoff_state")


def dropoff_location_flows(valid_rentals: DataFrame, vehicles: DataFrame, locations: DataFrame,
                           run_date: str) -> DataFrame:
    """Rentals, revenue and mean hours per (pickup, dropoff) location pair.

    Same rows as the fleet facts: every vehicle match, every pickup and
    dropoff location match or one null-attribute row.  Rentals are reduced
    per (vehicle, pickup, dropoff) before the vehicle join; both location
    lookups are broadcast.
    """
    narrow_locations = locations.select("location_id", "location_name", "city", "state")
    by_vehicle = (rental_measures(valid_rentals, "vehicle_id", "pickup_location", "dropoff_location")
                  .groupBy("vehicle_id", "pickup_location", "dropoff_location")
                  .agg(*weighted_partials()))
    joined = (by_vehicle
              .join(vehicles.select("vehicle_id"), "vehicle_id", "inner")
              .join(sized_broadcast(location_role(narrow_locations, "pickup")), "pickup_location", "left")
              .join(sized_broadcast(location_role(narrow_locations, "dropoff")), "dropoff_location",
                    "left"))
    agg = joined.groupBy(*FLOW_KEYS).agg(*merged_partials())
    return agg.select(
        *FLOW_KEYS, F.lit(run_date).alias("execution_date"),
        F.col("n").alias("total_rentals"),
        cents_to_double(F.col("amount_sum")).alias("total_revenue"),
        mean_hours(F.col("dur_sum"), F.col("dur_n")).alias("avg_rental_duration_hours"),
    )


def location_vehicle_partials(fleet: DataFrame) -> DataFrame:
    """Partials per (pickup location group, vehicle id): the mergeable state
    behind location performance, exact distinct vehicles included."""
    return fleet.groupBy(*PICKUP_KEYS, "vehicle_id").agg(*merged_partials())


def location_performance_from(partials: DataFrame, run_date: str) -> DataFrame:
    """Location performance from partials carrying vehicle_id and pickup keys."""
    agg = partials.groupBy(*PICKUP_KEYS).agg(
        *merged_partials(), F.count_distinct("vehicle_id").alias("vehicles"))
    return location_columns(agg, run_date)


def location_performance_of(totals: DataFrame, run_date: str) -> DataFrame:
    """Location performance from :func:`fleet_totals`."""
    agg = totals.groupBy(*PICKUP_KEYS).agg(*merged_partials(), F.sum("vehicles").alias("vehicles"))
    return location_columns(agg, run_date)


def vehicle_type_partials(fleet: DataFrame) -> DataFrame:
    return fleet.groupBy("vehicle_type").agg(*merged_partials())


def vehicle_type_performance_from(partials: DataFrame, run_date: str) -> DataFrame:
    """Vehicle-type performance from partials carrying vehicle_type."""
    return vehicle_type_columns(vehicle_type_partials(partials), run_date)


def vehicle_type_columns(agg: DataFrame, run_date: str) -> DataFrame:
    """Published columns from one row of partials per vehicle type."""
    return agg.select(
        "vehicle_type", F.lit(run_date).alias("execution_date"),
        cents_to_double(F.col("amount_sum")).alias("total_revenue_by_vehicle_type"),
        F.col("n").alias("total_transactions_by_vehicle_type"),
        mean_hours(F.col("dur_sum"), F.col("dur_n")).alias("avg_rental_duration_hours_by_vehicle_type"),
        mean_amount(F.col("amount_sum"), F.col("n")).alias("avg_transaction_amount_by_vehicle_type"),
    )


def location_performance(valid_rentals: DataFrame, vehicles: DataFrame, locations: DataFrame,
                         run_date: str) -> DataFrame:
    return location_performance_of(fleet_totals(valid_rentals, vehicles, locations), run_date)


def vehicle_type_performance(valid_rentals: DataFrame, vehicles: DataFrame, locations: DataFrame,
                             run_date: str) -> DataFrame:
    return vehicle_type_performance_from(fleet_totals(valid_rentals, vehicles, locations), run_date)


# --------------------------------------------------------------------------
# Customer KPIs
# --------------------------------------------------------------------------

def renter_vehicle_partials(valid_rentals: DataFrame) -> DataFrame:
    """Exact cent sum and row count per (user_id, vehicle_id) of valid rentals."""
    return (valid_rentals
            .select("user_id", "vehicle_id", cents("total_amount").alias("amt"))
            .groupBy("user_id", "vehicle_id")
            .agg(F.sum("amt").alias("amount_sum"),
                 F.count(F.lit(1)).cast("bigint").alias("n")))


def renter_totals(valid_rentals_or_partials: DataFrame, valid_renters: DataFrame,
                  from_partials: bool = False) -> DataFrame:
    """Per renter key: exact cent sum (amount_sum) and rental count (n).

    Rentals are totalled per user first, then joined to every valid renter
    row of that user; exact repeated renter rows add up under one key.
    """
    if from_partials:
        per_user = (valid_rentals_or_partials.groupBy("user_id")
                    .agg(F.sum("amount_sum").alias("amount_sum"),
                         F.sum("n").cast("bigint").alias("n")))
    else:
        per_user = (valid_rentals_or_partials
                    .select("user_id", cents("total_amount").alias("amt"))
                    .groupBy("user_id")
                    .agg(F.sum("amt").alias("amount_sum"),
                         F.count(F.lit(1)).cast("bigint").alias("n")))
    return (valid_renters.select(*RENTER_KEYS)
            .join(per_user, "user_id", "inner")
            .groupBy(*RENTER_KEYS)
            .agg(F.sum("amount_sum").alias("amount_sum"),
                 F.sum("n").cast("bigint").alias("n")))


def summary_from_totals(totals: DataFrame, run_date: str) -> DataFrame:
    return totals.select(
        *RENTER_KEYS,
        F.col("n").alias("total_rental_transactions"),
        cents_to_double(F.col("amount_sum")).alias("total_spending"),
        mean_amount(F.col("amount_sum"), F.col("n")).alias("average_transaction_value"),
        F.lit(run_date).alias("execution_date"),
    )


def renter_order() -> list[Column]:
    """Highest exact spending first; ties by the renter key ascending, nulls last."""
    return [F.col("amount_sum").desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in RENTER_KEYS]


def top_totals(totals: DataFrame, k: int = 100) -> DataFrame:
    """The k renter rows with the highest exact spending (a bounded top-k)."""
    return totals.orderBy(*renter_order()).limit(k)


def user_transaction_summary(valid_rentals: DataFrame, valid_renters: DataFrame,
                             run_date: str) -> DataFrame:
    return summary_from_totals(renter_totals(valid_rentals, valid_renters), run_date)


def top_users_by_spending(valid_rentals: DataFrame, valid_renters: DataFrame, run_date: str,
                          k: int = 100) -> DataFrame:
    return summary_from_totals(top_totals(renter_totals(valid_rentals, valid_renters), k), run_date)


def renter_monthly_activity(valid_rentals: DataFrame, valid_renters: DataFrame,
                            run_date: str) -> DataFrame:
    """Rentals, spending and mean value per renter and rental start month (UTC).

    Customer-valid rentals of users that have a valid renter row; each rental
    counts once however many renter rows its user has.  Rentals are reduced
    per (user, month) before the semi join, so a hot renter is at most one
    row per month when it meets the renters.  An unparsable start time gives
    a null month.
    """
    month = F.date_format(parse_rental_time("rental_start_time"), "yyyy-MM")
    per_month = (valid_rentals
                 .select("user_id", month.alias("start_month"), cents("total_amount").alias("amt"))
                 .groupBy("user_id", "start_month")
                 .agg(F.sum("amt").alias("amount_sum"),
                      F.count(F.lit(1)).cast("bigint").alias("n")))
    known = per_month.join(valid_renters.select("user_id"), "user_id", "left_semi")
    return known.select(
        "user_id", "start_month",
        F.col("n").alias("rentals"),
        cents_to_double(F.col("amount_sum")).alias("spending"),
        mean_amount(F.col("amount_sum"), F.col("n")).alias("average_transaction_value"),
        F.lit(run_date).alias("execution_date"),
    )


def renter_row_counts(valid_renters: DataFrame) -> DataFrame:
    """Valid renter rows per user id (k): each customer rental counts k times."""
    return (valid_renters.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.count(F.lit(1)).alias("k")))


def overall_columns(amount_sum: Column, n: Column, users: Column, vehicles: Column,
                    run_date: str) -> list[Column]:
    return [
        cents_to_double(amount_sum).alias("overall_total_revenue"),
        mean_amount(amount_sum, n).alias("overall_avg_transaction_value"),
        n.cast("bigint").alias("overall_total_transactions"),
        users.cast("bigint").alias("overall_total_unique_users"),
        vehicles.cast("bigint").alias("overall_total_unique_vehicles_rented"),
        F.lit(run_date).alias("execution_date"),
    ]


def overall_statistics_from(pairs: DataFrame, valid_renters: DataFrame, run_date: str) -> DataFrame:
    """One row of totals from (user_id, vehicle_id) partials and valid renters.

    Each pair counts once per valid renter row of its user, as the row-level
    join would.  Sums and distinct renters come from one aggregate per user
    (the join already partitions by user); distinct vehicles from a separate
    distinct over the same joined pairs, so no row is expanded for two
    distinct counts.  The two one-row results are stacked and folded with
    ``max``.  Always one row: empty input gives null sums and zero counts.
    """
    joined = pairs.join(renter_row_counts(valid_renters), "user_id", "inner")
    per_user = joined.groupBy("user_id").agg(
        F.sum(F.col("amount_sum") * F.col("k")).alias("amount_sum"),
        F.sum(F.col("n") * F.col("k")).alias("n"))
    user_part = per_user.agg(
        F.sum("amount_sum").alias("amount_sum"),
        F.sum("n").cast("bigint").alias("n"),
        F.count(F.lit(1)).alias("users"),
        F.lit(None).cast("bigint").alias("vehicles"))
    vehicle_part = joined.select("vehicle_id").distinct().agg(
        F.lit(None).cast("double").alias("amount_sum"), F.lit(None).cast("bigint").alias("n"),
        F.lit(None).cast("bigint").alias("users"), F.count(F.lit(1)).alias("vehicles"))
    one = user_part.unionByName(vehicle_part).agg(
        *[F.max(c).alias(c) for c in ("amount_sum", "n", "users", "vehicles")])
    return one.select(*overall_columns(
        F.col("amount_sum"), F.coalesce(F.col("n"), F.lit(0)),
        F.coalesce(F.col("users"), F.lit(0)), F.coalesce(F.col("vehicles"), F.lit(0)), run_date))


def overall_transaction_statistics(valid_rentals: DataFrame, valid_renters: DataFrame,
                                   run_date: str) -> DataFrame:
    return overall_statistics_from(renter_vehicle_partials(valid_rentals), valid_renters, run_date)

