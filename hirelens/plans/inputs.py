"""Loading the inputs of a run and deriving the valid rows each job uses."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hirelens import schemas
from hirelens.operators import validity
from hirelens.operators.joins import input_bytes
from hirelens.session import spread_shuffles
from hirelens.sources.tables import InputPaths, read_table


@dataclass
class RunInputs:
    """Lazily read input tables of one run; nothing is scanned until used."""

    spark: SparkSession
    paths: InputPaths

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, fmt: str = "parquet") -> "RunInputs":
        return cls(spark, InputPaths.from_folder(folder, fmt))

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.paths.path_of(name), name, self.paths.fmt)

    @cached_property
    def rentals(self) -> DataFrame:
        rentals = self.table(schemas.RENTALS)
        spread_shuffles(self.spark, input_bytes(rentals))
        return rentals

    @cached_property
    def vehicles(self) -> DataFrame:
        return self.table(schemas.VEHICLES)

    @cached_property
    def locations(self) -> DataFrame:
        return self.table(schemas.LOCATIONS)

    @cached_property
    def renters(self) -> DataFrame:
        return self.table(schemas.RENTERS)

    @property
    def fleet_rentals(self) -> DataFrame:
        return validity.valid_rows(self.rentals, validity.FLEET_RENTALS)

    @property
    def customer_rentals(self) -> DataFrame:
        return validity.valid_rows(self.rentals, validity.CUSTOMER_RENTALS)

    @property
    def valid_renters(self) -> DataFrame:
        return validity.valid_rows(self.renters, validity.CUSTOMER_RENTERS)

    def input_of(self, rule: validity.RuleSet) -> DataFrame:
        """The input table a rule set validates (read only when asked for)."""
        return getattr(self, _ATTRIBUTE[rule.table])


_ATTRIBUTE = {
    schemas.RENTALS: "rentals",
    schemas.VEHICLES: "vehicles",
    schemas.LOCATIONS: "locations",
    schemas.RENTERS: "renters",
}
