"""Data-quality reports that sit beside the KPIs.

All of them are aggregations, so rows are first reduced per join key with a
map-side partial aggregate and only then compared with a dimension, and
whole-row comparisons are done only on the rows whose key repeats.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.functions.presence import is_present
from hirelens.functions.times import parse_rental_time
from hirelens.operators import validity
from hirelens.operators.joins import sized_broadcast


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# -- reject summary -----------------------------------------------------------

def reject_summary(inputs, run_date: str) -> DataFrame:
    """raw, valid and distinct rejected row counts per (job, dataset).

    Rule sets on the same table share its scans: one aggregate counts raw
    rows and valid rows for every rule, and one distinct pass over the
    rejected rows, each tagged with the jobs that reject it, counts distinct
    rejects per job.  The rental table is therefore read twice, not four times.
    """
    parts = []
    for table in schemas.INPUT_TABLES:
        rules = [r for r in validity.ALL_RULES if r.table == table]
        if rules:
            parts.append(_table_reject_counts(inputs.input_of(rules[0]), table, rules))
    return _union_all(parts).select("job", "dataset", "raw_rows", "valid_rows", "rejected_rows",
                                    F.lit(run_date).alias("execution_date"))


def _table_reject_counts(df: DataFrame, table: str, rules: list) -> DataFrame:
    valid = {r.job: r.predicate() for r in rules}
    counts = df.agg(F.count(F.lit(1)).alias("raw"),
                    *[F.count(F.when(ok, F.lit(1))).alias(f"valid_{job}") for job, ok in valid.items()])
    per_job = counts.select(F.explode(F.array(*[
        F.struct(F.lit(job).alias("job"), F.col("raw").alias("raw_rows"),
                 F.col(f"valid_{job}").alias("valid_rows"), F.lit(0).cast("bigint").alias("rejected_rows"))
        for job in valid])).alias("r")).select("r.*")
    tags = F.filter(F.array(*[F.when(~ok, F.lit(job)) for job, ok in valid.items()]),
                    lambda t: t.isNotNull())
    rejected = (df.select(*df.columns, F.explode(tags).alias("_job"))
                .distinct()
                .groupBy(F.col("_job").alias("job"))
                .agg(F.lit(0).cast("bigint").alias("raw_rows"), F.lit(0).cast("bigint").alias("valid_rows"),
                     F.count(F.lit(1)).alias("rejected_rows")))
    return (per_job.unionByName(rejected)
            .groupBy("job")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in ("raw_rows", "valid_rows", "rejected_rows")])
            .select("job", F.lit(table).alias("dataset"), "raw_rows", "valid_rows", "rejected_rows"))


# -- orphans ----------------------------------------------------------------------

def orphan_rentals(fleet_rentals: DataFrame, vehicles: DataFrame, customer_rentals: DataFrame,
                   valid_renters: DataFrame) -> DataFrame:
    """Valid rentals that the KPI inner joins drop, with the reason.

    Unknown ids are found first among the *distinct* ids the rentals use (a
    renter holding a third of all rows becomes one row), then the rentals
    carrying them are picked with a semi join.  The unknown ids are few, so
    adaptive execution can broadcast them and the rentals never shuffle by
    a skewed key.  Every matching rental row comes out once (repeats stay
    repeats) and repeated dimension keys never multiply it.
    """
    cols = ["rental_id", "user_id", "vehicle_id", "total_amount"]

    def unknown(rentals: DataFrame, key: str, known: DataFrame, reason: str) -> DataFrame:
        used = rentals.select(key).distinct()
        missing = used.join(known.select(key), key, "left_anti")
        return (rentals.select(*cols).join(missing, key, "left_semi")
                .select(F.lit(reason).alias("reason"), *cols))

    return unknown(fleet_rentals, "vehicle_id", vehicles, "unknown_vehicle").unionByName(
        unknown(customer_rentals, "user_id", valid_renters, "unknown_or_rejected_user"))


# -- repeated keys ------------------------------------------------------------------

def repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """key_value, row_count and distinct_row_count for keys on two or more rows.

    Step one counts rows per key (partial aggregate, only the key shuffles).
    Step two compares whole rows only for the keys that repeat.
    """
    key_text = F.col(key).cast("string")
    repeated = (df.where(F.col(key).isNotNull())
                .groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
                .where(F.col("row_count") >= 2))
    rows_of_repeated = df.join(repeated.select(key), key, "left_semi")
    distinct_rows = (rows_of_repeated.groupBy(*df.columns).agg(F.lit(1).alias("_one"))
                     .groupBy(key).agg(F.count(F.lit(1)).alias("distinct_row_count")))
    return (repeated.join(distinct_rows, key, "inner")
            .select(key_text.alias("key_value"), F.col("row_count").cast("bigint"),
                    F.col("distinct_row_count").cast("bigint")))


def duplicate_dimension_keys(vehicles: DataFrame, locations: DataFrame,
                             renters: DataFrame) -> DataFrame:
    parts = []
    for name, df, key in ((schemas.VEHICLES, vehicles, "vehicle_id"),
                          (schemas.LOCATIONS, locations, "location_id"),
                          (schemas.RENTERS, renters, "user_id")):
        parts.append(repeated_keys(df, key).select(F.lit(name).alias("dataset"), "*"))
    return _union_all(parts)


def duplicate_rental_ids(rentals: DataFrame) -> DataFrame:
    rep = repeated_keys(rentals, "rental_id")
    return rep.select(F.col("key_value").alias("rental_id"), "row_count", "distinct_row_count",
                      (F.col("distinct_row_count") > 1).alias("conflicting"))


# -- anomaly counts -------------------------------------------------------------------

def _unknown_count(rentals: DataFrame, key: str, dim_key: DataFrame, check: str,
                   broadcast_dim: bool = False) -> DataFrame:
    """Rental rows whose present ``key`` matches no value of ``dim_key``."""
    dtype = rentals.schema[key].dataType
    per_key = (rentals.where(is_present(key, dtype))
               .groupBy(key).agg(F.count(F.lit(1)).alias("c")))
    dim = dim_key.toDF(key)
    if broadcast_dim:
        dim = sized_broadcast(dim)
    unknown = per_key.join(dim, key, "left_anti")
    return unknown.agg(F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("row_count")) \
        .select(F.lit(check).alias("check"), "row_count")


def rental_anomaly_counts(rentals: DataFrame, vehicles: DataFrame, locations: DataFrame,
                          renters: DataFrame) -> DataFrame:
    """One (check, row_count) row per check over all rental rows, repeats included."""
    start_txt, end_txt = F.col("rental_start_time"), F.col("rental_end_time")
    start, end = parse_rental_time(start_txt), parse_rental_time(end_txt)
    amount = F.col("total_amount")
    amount_ok = amount.isNotNull() & ~F.isnan(amount)

    def count_if(cond):
        return F.count(F.when(cond, F.lit(1))).cast("bigint")

    flags = rentals.agg(
        count_if(is_present("rental_start_time", rentals.schema["rental_start_time"].dataType)
                 & start.isNull()).alias("unparsable_start"),
        count_if(is_present("rental_end_time", rentals.schema["rental_end_time"].dataType)
                 & end.isNull()).alias("unparsable_end"),
        count_if(end < start).alias("negative_duration"),
        count_if(amount_ok & (amount < 0)).alias("negative_amount"),
        count_if(amount_ok & (amount == 0)).alias("zero_amount"),
    )
    simple = flags.unpivot([], flags.columns, "check", "row_count")
    location_ids = locations.select("location_id")
    joined = [
        _unknown_count(rentals, "pickup_location", location_ids, "unknown_pickup", True),
        _unknown_count(rentals, "dropoff_location", location_ids, "unknown_dropoff", True),
        _unknown_count(rentals, "vehicle_id", vehicles.select("vehicle_id"), "unknown_vehicle"),
        _unknown_count(rentals, "user_id", renters.select("user_id"), "unknown_user"),
    ]
    return _union_all([simple] + joined)
