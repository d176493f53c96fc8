"""Reports over the registered KPI tables, output checks and reconciliation.

The three analyst reports are plain Spark SQL over the catalog tables and
read one snapshot, the latest stored by default.  Every ranking breaks ties
by the table's key, ascending with nulls last, so results are repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens import schemas
from hirelens.functions.money import cents, cents_to_double
from hirelens.session import check_run_date
from hirelens.sinks import files
from hirelens.sinks.paths import path_exists


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _snapshot_filter(db: str, table: str, column: str, snapshot: str | None) -> str:
    if snapshot is None:
        return f"{_q(column)} = (SELECT max({_q(column)}) FROM {_q(db)}.{_q(table)})"
    snapshot = check_run_date(snapshot)  # a yyyy-MM-dd date, nothing else reaches the SQL text
    cast = "DATE" if column == "date" else "STRING"
    return f"{_q(column)} = CAST('{snapshot}' AS {cast})"


def top_revenue_location_sql(db: str, snapshot: str | None = None) -> str:
    """The pickup location with the highest revenue in one snapshot."""
    return f"""
        SELECT location_name, coalesce(stored_pickup_city, pickup_city) AS city,
               coalesce(stored_pickup_state, pickup_state) AS state,
               total_revenue_at_location
        FROM {_q(db)}.location_performance
        WHERE {_snapshot_filter(db, 'location_performance', 'execution_date', snapshot)}
        ORDER BY total_revenue_at_location DESC NULLS LAST, state ASC NULLS LAST,
                 city ASC NULLS LAST, location_id ASC NULLS LAST,
                 location_name ASC NULLS LAST
        LIMIT 1"""


def most_rented_vehicle_type_sql(db: str, snapshot: str | None = None) -> str:
    """The vehicle type with the most rentals in one snapshot."""
    return f"""
        SELECT coalesce(stored_vehicle_type, vehicle_type) AS vehicle_type,
               total_transactions_by_vehicle_type
        FROM {_q(db)}.vehicle_type_performance
        WHERE {_snapshot_filter(db, 'vehicle_type_performance', 'execution_date', snapshot)}
        ORDER BY total_transactions_by_vehicle_type DESC NULLS LAST, vehicle_type ASC NULLS LAST
        LIMIT 1"""


def top_ten_spenders_sql(db: str, snapshot: str | None = None) -> str:
    """Names, email and spending of the ten biggest spenders of one snapshot."""
    return f"""
        SELECT first_name, last_name, email, total_spending
        FROM {_q(db)}.top_users_by_spending
        WHERE {_snapshot_filter(db, 'top_users_by_spending', 'date', snapshot)}
        ORDER BY total_spending DESC NULLS LAST, user_id ASC NULLS LAST,
                 first_name ASC NULLS LAST, last_name ASC NULLS LAST, email ASC NULLS LAST,
                 is_active ASC NULLS LAST, creation_date ASC NULLS LAST
        LIMIT 10"""


def preview(spark: SparkSession, db: str, table: str, n: int = 10) -> DataFrame:
    """Up to ``n`` stored rows of a registered table, in no particular order."""
    return spark.table(f"{_q(db)}.{_q(table)}").limit(n)


def overall_statistics_preview(spark: SparkSession, db: str) -> DataFrame:
    return preview(spark, db, "overall_transaction_statistics")


def user_summary_preview(spark: SparkSession, db: str) -> DataFrame:
    return preview(spark, db, "user_transaction_summary")


# ---------------------------------------------------------------------------
# Output checks
# ---------------------------------------------------------------------------

CHECK_SCHEMA = "table_name string, check string, passed boolean"


def _published_columns(table: str) -> list[tuple[str, T.DataType]]:
    return [(f.name, f.dataType) for f in schemas.KPI_TABLES[table]["schema"].fields]


def kpi_output_checks(spark: SparkSession, output_base: str, run_date: str) -> DataFrame:
    """readable / non_empty / expected_columns per table, plus positive_transactions.

    A table that cannot be read fails all its checks; a failed check is a
    ``False`` row, never an error.
    """
    rows = []
    overall_positive = False
    for table in schemas.KPI_TABLES:
        spec = schemas.KPI_TABLES[table]
        root = files.table_path(output_base, table)
        col = spec["snapshot_column"]
        folder = f"{root}/{col}={run_date}"
        try:
            # Discover the stored schema from the files themselves.
            df = spark.read.option("basePath", root) \
                .parquet(folder if path_exists(spark, folder) else root)
            if col == "date":
                df = df.where(F.col("date").cast("string") == F.lit(run_date))
            else:
                df = df.where(F.col(col).cast("string") == F.lit(run_date))
            stored = {f.name: f.dataType for f in df.schema.fields}
            expected = all(
                name in stored and (stored[name] == dtype or name in spec["partitions"])
                for name, dtype in _published_columns(table))
            count = df.count()
            readable = True
            if table == "overall_transaction_statistics" and count > 0:
                overall_positive = (df.agg(F.max("overall_total_transactions")).first()[0] or 0) > 0
        except Exception:
            readable, count, expected = False, 0, False
        rows += [(table, "readable", readable), (table, "non_empty", readable and count > 0),
                 (table, "expected_columns", readable and expected)]
    rows.append(("overall_transaction_statistics", "positive_transactions", overall_positive))
    return spark.createDataFrame(rows, CHECK_SCHEMA)


class OutputCheckFailed(RuntimeError):
    """At least one KPI output check did not pass."""


def require_checks_pass(checks: DataFrame) -> None:
    failed = [f"{r.table_name}.{r.check}" for r in checks.where(~F.col("passed")).collect()]
    if failed:
        raise OutputCheckFailed("output checks failed: " + ", ".join(failed))


# ---------------------------------------------------------------------------
# Reconciliation
# ---------------------------------------------------------------------------

def revenue_reconciliation(location: DataFrame, vehicle_type: DataFrame, summary: DataFrame,
                           overall: DataFrame, top: DataFrame) -> DataFrame:
    """One row cross-checking the five KPI results of one run date.

    All inputs are reduced to one-row aggregates and stacked into a single
    row with ``max`` over disjoint columns.  Revenue is summed in whole cents.
    top_subset tells whether each whole row of the top users is in the summary.
    """
    def part(df: DataFrame, revenue: str, count: str, rev_col: str, cnt_col: str) -> DataFrame:
        # Stored amounts are whole cents: add them exactly, convert once.
        exact = F.sum(F.rint(F.col(rev_col) * 100)) / 100
        return df.agg(exact.alias(revenue), F.sum(cnt_col).cast("bigint").alias(count))

    # Whole rows count, so a wrong mean shows too.  The top table has a fixed
    # number of rows: it is broadcast, and the summary is not shuffled.
    shared = [c for c in top.columns if c in summary.columns]
    top_rows = top.select(*[F.col(c).alias(f"top_{c}") for c in shared]).distinct()
    cond = [top_rows[f"top_{c}"].eqNullSafe(summary[c]) for c in shared]
    found = summary.join(F.broadcast(top_rows), cond).select(*top_rows.columns).distinct()
    pieces = [
        part(location, "location_revenue", "location_transactions",
             "total_revenue_at_location", "total_transactions_at_location"),
        part(vehicle_type, "type_revenue", "type_transactions",
             "total_revenue_by_vehicle_type", "total_transactions_by_vehicle_type"),
        part(summary, "user_revenue", "user_transactions", "total_spending",
             "total_rental_transactions"),
        part(overall, "overall_revenue", "overall_transactions", "overall_total_revenue",
             "overall_total_transactions"),
        top_rows.agg(F.count("*").alias("top_rows")),
        found.agg(F.count("*").alias("found_rows")),
    ]
    all_cols = [c for p in pieces for c in p.columns]
    stacked = None
    for p in pieces:
        filled = p.select(*[F.col(c) if c in p.columns else F.lit(None).alias(c) for c in all_cols])
        stacked = filled if stacked is None else stacked.unionByName(filled)
    one = stacked.agg(*[F.max(c).alias(c) for c in all_cols])
    revenue = ["location_revenue", "type_revenue", "user_revenue", "overall_revenue"]
    counts = ["location_transactions", "type_transactions", "user_transactions",
              "overall_transactions"]
    return one.select(
        *[F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c) for c in revenue],
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts],
        ((F.abs(F.coalesce(F.col("location_revenue"), F.lit(0.0))
                - F.coalesce(F.col("type_revenue"), F.lit(0.0))) < 0.01)
         & (F.coalesce(F.col("location_transactions"), F.lit(0))
            == F.coalesce(F.col("type_transactions"), F.lit(0)))).alias("fleet_agrees"),
        ((F.abs(F.coalesce(F.col("user_revenue"), F.lit(0.0))
                - F.coalesce(F.col("overall_revenue"), F.lit(0.0))) < 0.01)
         & (F.coalesce(F.col("user_transactions"), F.lit(0))
            == F.coalesce(F.col("overall_transactions"), F.lit(0)))).alias("customer_agrees"),
        (F.col("top_rows") == F.col("found_rows")).alias("top_subset"),
    )


def location_restatement(before: DataFrame, after: DataFrame) -> DataFrame:
    """How far each location's figures moved between two snapshots of location performance.

    Rows of both snapshots are stacked and summed per location, so null names
    match and a location that only one snapshot holds counts as 0 in the other.
    """
    def side(df: DataFrame, name: str, other: str) -> DataFrame:
        return df.select(*schemas.LOCATION_KEYS, cents("total_revenue_at_location").alias(f"revenue_{name}"),
                         F.col("total_transactions_at_location").alias(f"transactions_{name}"),
                         F.lit(0.0).alias(f"revenue_{other}"), F.lit(0).cast("bigint").alias(f"transactions_{other}"))

    totals = (side(before, "before", "after").unionByName(side(after, "after", "before"))
              .groupBy(*schemas.LOCATION_KEYS)
              .agg(*[F.sum(f"{figure}_{name}").alias(f"{figure}_{name}")
                     for figure in ("revenue", "transactions") for name in ("before", "after")]))
    amounts = {"revenue_before": F.col("revenue_before"), "revenue_after": F.col("revenue_after"),
               "revenue_change": F.col("revenue_after") - F.col("revenue_before")}
    return totals.select(*schemas.LOCATION_KEYS, *[cents_to_double(amount).alias(name) for name, amount in amounts.items()],
                         "transactions_before", "transactions_after")
