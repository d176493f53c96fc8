"""Splitting an input into valid rows and the distinct rejected rows.

A row is valid when every column of its rule set is present (see
:mod:`hirelens.functions.presence`).  Valid rows are all kept, repeats
included, because repeated rentals count in the KPIs.  Rejected rows are
de-duplicated over the whole row, with nulls and NaN equal to themselves, so
valid plus rejected can be fewer rows than were read.  Both sides come from
one scan: the reject set is a filter plus a distinct, never a set difference
against the valid rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.functions.presence import all_present


@dataclass(frozen=True)
class RuleSet:
    """Which columns of ``table`` a row needs, for one job."""

    job: str
    table: str
    required: tuple[str, ...]
    reject_dataset: str  # folder name of the reject set

    def predicate(self):
        return all_present(schemas.DECLARED_SCHEMAS[self.table], self.required)


FLEET_RENTALS = RuleSet("fleet", schemas.RENTALS, schemas.FLEET_RENTAL_REQUIRED, "rentals")
FLEET_VEHICLES = RuleSet("fleet", schemas.VEHICLES, schemas.VEHICLE_REQUIRED, "vehicles")
FLEET_LOCATIONS = RuleSet("fleet", schemas.LOCATIONS, schemas.LOCATION_REQUIRED, "locations")
CUSTOMER_RENTERS = RuleSet("customer", schemas.RENTERS, schemas.RENTER_REQUIRED, "users")
CUSTOMER_RENTALS = RuleSet("customer", schemas.RENTALS, schemas.CUSTOMER_RENTAL_REQUIRED, "rentals")

FLEET_RULES = (FLEET_RENTALS, FLEET_VEHICLES, FLEET_LOCATIONS)
CUSTOMER_RULES = (CUSTOMER_RENTALS, CUSTOMER_RENTERS)
ALL_RULES = FLEET_RULES + CUSTOMER_RULES


def valid_rows(df: DataFrame, rule: RuleSet) -> DataFrame:
    """Rows with every required value present; repeats kept."""
    return df.where(rule.predicate())


def rejected_rows(df: DataFrame, rule: RuleSet) -> DataFrame:
    """Distinct rows missing a required value, all columns unchanged."""
    return df.where(~rule.predicate()).distinct()


def split(df: DataFrame, rule: RuleSet) -> tuple[DataFrame, DataFrame]:
    return valid_rows(df, rule), rejected_rows(df, rule)


def rule_counts(df: DataFrame, rule: RuleSet) -> DataFrame:
    """raw_rows, valid_rows and rejected_rows (distinct) for one input, one row.

    Raw and valid counts are a map-side partial aggregate with no shuffle of
    rows; only the invalid rows are shuffled, to make them distinct.  The two
    halves are stacked and summed, so no join is needed to put them together.
    """
    ok = rule.predicate()
    counted = df.select(F.lit(1).alias("raw"), F.when(ok, 1).otherwise(0).alias("valid"),
                        F.lit(0).alias("rejected"))
    distinct_rejects = rejected_rows(df, rule).select(
        F.lit(0).alias("raw"), F.lit(0).alias("valid"), F.lit(1).alias("rejected"))
    both = counted.unionByName(distinct_rejects)
    return both.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(f"{c}_rows")
                      for c in ("raw", "valid", "rejected")])
