"""Renter accounts that belong together because they share a licence, email or phone number."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens.functions.money import cents, cents_to_double
from hirelens.operators.components import connected_components

SHARED = ("driver_license_number", "email", "phone_number")


def account_links(valid_renters: DataFrame) -> DataFrame:
    """Links (a, b) from every account to the first account with the same value.

    Case and outer spaces don't count, blank values link nothing.  A value
    shared by many accounts gives one link each, not one per pair.
    """
    values = (valid_renters
              .select("user_id", F.explode(F.array(*[
                  F.struct(F.lit(c).alias("kind"), F.lower(F.trim(c)).alias("value")) for c in SHARED])).alias("held"))
              .select("user_id", "held.*").where("value != ''").distinct())
    first = values.groupBy("kind", "value").agg(F.min("user_id").alias("b"), F.max("user_id").alias("last")) \
        .where("b != last").drop("last")
    return values.join(first, ["kind", "value"]).select(F.col("user_id").alias("a"), "b").distinct()


def linked_accounts(valid_rentals: DataFrame, valid_renters: DataFrame) -> DataFrame:
    """Every account with its group, the group's size, and the spending of both."""
    groups = connected_components(account_links(valid_renters)).withColumnRenamed("node", "user_id")
    spent = valid_rentals.groupBy("user_id").agg(F.sum(cents("total_amount")).alias("spent"))
    accounts = (valid_renters.select("user_id").distinct()
                .join(groups, "user_id", "left").join(spent, "user_id", "left")
                .select("user_id", F.coalesce("root", "user_id").alias("group_id"),
                        F.coalesce("spent", F.lit(0.0)).alias("spent")))
    totals = accounts.groupBy("group_id").agg(F.count(F.lit(1)).alias("accounts_in_group"),
                                              F.sum("spent").alias("group_spent"))
    return accounts.join(totals, "group_id").select(
        "user_id", "group_id", "accounts_in_group", cents_to_double(F.col("spent")).alias("account_spending"),
        cents_to_double(F.col("group_spent")).alias("group_spending"))
