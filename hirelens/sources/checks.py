"""Checks that run before a job reads any data rows.

* Required columns: every column a job needs must exist in its input, by
  exact (case-sensitive, untrimmed) name.  A job stops with
  :class:`MissingColumnError` naming the dataset and the first missing column.
* Schema conformance: each declared column is compared by name with the
  stored column of the same name, so reordered columns still match while
  missing or retyped ones are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens import schemas
from hirelens.sources.tables import InputPaths, read_columns

HEADER_CHECK_SCHEMA = "job string, dataset string, required_column string, present boolean"
CONFORMANCE_SCHEMA = ("dataset string, column_name string, declared_type string, "
                      "found_type string, matches boolean")


class MissingColumnError(ValueError):
    """A job's input lacks a column the job requires."""

    def __init__(self, dataset: str, column: str):
        super().__init__(f"missing required column '{column}' in dataset '{dataset}'")
        self.dataset = dataset
        self.column = column


def require_columns(columns: list[str], required: tuple[str, ...], dataset: str) -> None:
    """Raise for the first required column that ``columns`` does not contain."""
    have = set(columns)
    for name in required:
        if name not in have:
            raise MissingColumnError(dataset, name)


def check_job_inputs(spark: SparkSession, job: str, paths: dict[str, str],
                     fmt: str = "parquet") -> None:
    """Run a job's required-column check on metadata only; raise on failure.

    ``paths`` maps each input table of the job to its location.
    """
    for dataset, required in schemas.HEADER_REQUIREMENTS[job].items():
        names = [n for n, _ in read_columns(spark, paths[dataset], fmt)]
        require_columns(names, required, dataset)


def header_check_rows(spark: SparkSession, paths: InputPaths) -> DataFrame:
    """One row per (job, dataset, required column) with whether it is present."""
    rows = []
    found: dict[str, set[str]] = {}
    for job, needs in schemas.HEADER_REQUIREMENTS.items():
        for dataset, required in needs.items():
            if dataset not in found:
                found[dataset] = {n for n, _ in read_columns(spark, paths.path_of(dataset), paths.fmt)}
            rows.extend((job, dataset, col, col in found[dataset]) for col in required)
    return spark.createDataFrame(rows, HEADER_CHECK_SCHEMA)


def schema_conformance_rows(spark: SparkSession, paths: InputPaths) -> DataFrame:
    """One row per declared column with the stored type of the same-named column."""
    rows = []
    for dataset in schemas.INPUT_TABLES:
        stored = dict(read_columns(spark, paths.path_of(dataset), paths.fmt))
        for field in schemas.DECLARED_SCHEMAS[dataset].fields:
            declared = field.dataType.simpleString()
            found = stored.get(field.name)
            rows.append((dataset, field.name, declared, found, found == declared))
    return spark.createDataFrame(rows, CONFORMANCE_SCHEMA)
