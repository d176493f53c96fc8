"""One function per published query, each taking (spark, input folder).

The input folder holds the four tables as ``<folder>/<table>.parquet``.
Every function returns a lazy DataFrame; callers decide when to run it.
``run_date`` defaults to today in UTC and is the only clock reading of a
run.  Queries that publish, register or stream live in
:mod:`hirelens.plans.published` and :mod:`hirelens.streaming.streams`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hirelens.operators import (accounts, audits, charges, demand, enrich, hires, kpis, registry, renters,
                                revenue, stock, validity)
from hirelens.plans.inputs import RunInputs
from hirelens.session import apply_plan_settings, check_run_date, stage
from hirelens.sources import checks
from hirelens.sources.tables import InputPaths


def _inputs(spark: SparkSession, folder: str) -> RunInputs:
    apply_plan_settings(spark)
    return RunInputs.from_folder(spark, folder)


# -- checks before reading data ---------------------------------------------

def input_header_check(spark: SparkSession, folder: str) -> DataFrame:
    """Required columns per job and input, with whether each is present."""
    return checks.header_check_rows(spark, InputPaths.from_folder(folder))


def schema_conformance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Declared columns against the stored columns of the same name."""
    return checks.schema_conformance_rows(spark, InputPaths.from_folder(folder))


# -- parsing and validity -----------------------------------------------------

def rental_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every rental row with parsed start/end timestamps and duration in hours."""
    return enrich.rental_times(_inputs(spark, folder).rentals)


def fleet_rental_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return validity.rejected_rows(_inputs(spark, folder).rentals, validity.FLEET_RENTALS)


def customer_rental_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return validity.rejected_rows(_inputs(spark, folder).rentals, validity.CUSTOMER_RENTALS)


def vehicle_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return validity.rejected_rows(_inputs(spark, folder).vehicles, validity.FLEET_VEHICLES)


def location_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return validity.rejected_rows(_inputs(spark, folder).locations, validity.FLEET_LOCATIONS)


def user_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return validity.rejected_rows(_inputs(spark, folder).renters, validity.CUSTOMER_RENTERS)


def reject_summary(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    """Rows read, kept and set aside per job and input."""
    return audits.reject_summary(_inputs(spark, folder), check_run_date(run_date))


# -- facts ------------------------------------------------------------------------

def fleet_rental_facts(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    t = _inputs(spark, folder)
    return enrich.fleet_facts(t.fleet_rentals, t.vehicles, t.locations, check_run_date(run_date))


def customer_rental_facts(spark: SparkSession, folder: str) -> DataFrame:
    t = _inputs(spark, folder)
    return enrich.customer_facts(t.customer_rentals, t.valid_renters)


# -- KPI tables ---------------------------------------------------------------------

def location_performance(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    t = _inputs(spark, folder)
    return kpis.location_performance(t.fleet_rentals, t.vehicles, t.locations,
                                     check_run_date(run_date))


def dropoff_location_flows(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    """Rentals, revenue and mean hours per pickup and dropoff location pair."""
    t = _inputs(spark, folder)
    return kpis.dropoff_location_flows(t.fleet_rentals, t.vehicles, t.locations,
                                       check_run_date(run_date))


def vehicle_type_performance(spark: SparkSession, folder: str,
                             run_date: str | None = None) -> DataFrame:
    t = _inputs(spark, folder)
    return kpis.vehicle_type_performance(t.fleet_rentals, t.vehicles, t.locations,
                                         check_run_date(run_date))


def user_transaction_summary(spark: SparkSession, folder: str,
                             run_date: str | None = None) -> DataFrame:
    t = _inputs(spark, folder)
    return kpis.user_transaction_summary(t.customer_rentals, t.valid_renters,
                                         check_run_date(run_date))


def renter_monthly_activity(spark: SparkSession, folder: str,
                            run_date: str | None = None) -> DataFrame:
    """Rentals, spending and mean value per renter and start month."""
    t = _inputs(spark, folder)
    return kpis.renter_monthly_activity(t.customer_rentals, t.valid_renters,
                                        check_run_date(run_date))


def overall_transaction_statistics(spark: SparkSession, folder: str,
                                   run_date: str | None = None) -> DataFrame:
    t = _inputs(spark, folder)
    return kpis.overall_transaction_statistics(t.customer_rentals, t.valid_renters,
                                               check_run_date(run_date))


def top_users_by_spending(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    t = _inputs(spark, folder)
    return kpis.top_users_by_spending(t.customer_rentals, t.valid_renters,
                                      check_run_date(run_date))


def monthly_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue in total, by state and by location, with the change on the year before."""
    return revenue.monthly_revenue(fleet_rental_facts(spark, folder))


# -- use of the fleet -------------------------------------------------------------------

def vehicle_double_bookings(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of rentals that hold one vehicle at the same time: wrong vehicle ids or return times."""
    return hires.double_bookings(_inputs(spark, folder).fleet_rentals)


def vehicle_utilization_monthly(spark: SparkSession, folder: str, first_month: str = "2024-01",
                                last_month: str = "2025-12") -> DataFrame:
    """Share of each month that every registered vehicle was on hire."""
    t = _inputs(spark, folder)
    return hires.monthly_utilization(t.fleet_rentals, t.vehicles, first_month, last_month)


def location_vehicle_stock_daily(spark: SparkSession, folder: str, first_day: str = "2024-01-01",
                                 last_day: str = "2025-12-31") -> DataFrame:
    """Vehicles standing at each location at the end of each day, to plan transfers."""
    t = _inputs(spark, folder)
    return stock.standing_vehicles(t.fleet_rentals, t.vehicles, t.locations, first_day, last_day)


def location_demand_forecast(spark: SparkSession, folder: str, first_day: str = "2024-01-01",
                             forecast_start: str = "2025-12-04") -> DataFrame:
    """Rentals to expect at each location on each of the next 28 days, to plan vehicles and staff."""
    t = _inputs(spark, folder)
    daily = stage(demand.daily_rentals(t.rentals), "daily_rentals")
    return demand.forecast_demand(daily, t.locations, first_day, forecast_start)


def rental_vehicle_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each rental with the vehicle type registered when it started, from a stored vehicle history."""
    t = _inputs(spark, folder)
    periods = stage(registry.vehicle_periods(t.vehicles), "vehicle_periods")
    return registry.rentals_with_vehicle_record(t.fleet_rentals, periods)


# -- renters over time ------------------------------------------------------------------

def renter_value_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Renters scored by how recently, how often and for how much they rent."""
    t = _inputs(spark, folder)
    return renters.value_scores(t.customer_rentals, t.valid_renters)


def renter_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Share of renters who rent again, by month of first rental and months since."""
    t = _inputs(spark, folder)
    return renters.retention_cohorts(t.customer_rentals, t.valid_renters)


def linked_renter_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts grouped by shared licence, email or phone number: duplicates and key customers."""
    t = _inputs(spark, folder)
    return accounts.linked_accounts(t.customer_rentals, t.valid_renters)


# -- audits -------------------------------------------------------------------------

def orphan_rental_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Valid rentals dropped by the KPI joins: unknown vehicle or renter."""
    t = _inputs(spark, folder)
    return audits.orphan_rentals(t.fleet_rentals, t.vehicles, t.customer_rentals, t.valid_renters)


def duplicate_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    t = _inputs(spark, folder)
    return audits.duplicate_dimension_keys(t.vehicles, t.locations, t.renters)


def duplicate_rental_ids(spark: SparkSession, folder: str) -> DataFrame:
    return audits.duplicate_rental_ids(_inputs(spark, folder).rentals)


def unusual_rental_charges(spark: SparkSession, folder: str, factor: float = 1.5) -> DataFrame:
    """Rentals charged far more or less than others of the same vehicle type and length."""
    t = _inputs(spark, folder)
    return charges.unusual_charges(t.fleet_rentals, t.vehicles, factor)


def rental_anomaly_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = _inputs(spark, folder)
    return audits.rental_anomaly_counts(t.rentals, t.vehicles, t.locations, t.renters)


# -- approximate counts -------------------------------------------------------------
