"""Declared input schemas, required-column rule sets and published KPI schemas.

Every input column is nullable and no key is declared unique: the jobs must
cope with repeated ids, orphans and missing values.  Columns bind by name.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Input table names, as stored.
RENTALS = "rental_txns"
VEHICLES = "fleet_vehicles"
LOCATIONS = "rental_locations"
RENTERS = "renters"
INPUT_TABLES = (RENTALS, VEHICLES, LOCATIONS, RENTERS)
CHANGES = "rental_changes"  # deliveries of new, corrected and cancelled rentals


_TYPES = {
    "STRING": T.StringType(),
    "INT": T.IntegerType(),
    "BIGINT": T.LongType(),
    "FLOAT": T.FloatType(),
    "DOUBLE": T.DoubleType(),
    "BOOLEAN": T.BooleanType(),
    "DATE": T.DateType(),
}


def _schema(spec: str) -> T.StructType:
    """``"name TYPE, ..."`` -> all-nullable StructType (no session needed)."""
    fields = []
    for item in spec.split(","):
        name, type_name = item.split()
        fields.append(T.StructField(name, _TYPES[type_name], True))
    return T.StructType(fields)


RENTAL_SCHEMA = _schema(
    "rental_id STRING, user_id STRING, vehicle_id STRING, rental_start_time STRING, "
    "rental_end_time STRING, pickup_location BIGINT, dropoff_location BIGINT, "
    "total_amount FLOAT")

VEHICLE_SCHEMA = _schema(
    "active INT, vehicle_license_number STRING, registration_name STRING, "
    "license_type STRING, expiration_date STRING, permit_license_number STRING, "
    "certification_date STRING, vehicle_year INT, base_telephone_number STRING, "
    "base_address STRING, vehicle_id STRING, last_update_timestamp STRING, "
    "brand STRING, vehicle_type STRING")

LOCATION_SCHEMA = _schema(
    "location_id BIGINT, location_name STRING, address STRING, city STRING, "
    "state STRING, zip_code INT, latitude FLOAT, longitude FLOAT")

RENTER_SCHEMA = _schema(
    "user_id STRING, first_name STRING, last_name STRING, email STRING, "
    "phone_number STRING, driver_license_number STRING, driver_license_expiry STRING, "
    "creation_date STRING, is_active INT")

CHANGE_SCHEMA = T.StructType(
    _schema("change_no BIGINT, batch_id BIGINT, received_at STRING, change_type STRING").fields
    + RENTAL_SCHEMA.fields)

DECLARED_SCHEMAS: dict[str, T.StructType] = {
    RENTALS: RENTAL_SCHEMA,
    VEHICLES: VEHICLE_SCHEMA,
    LOCATIONS: LOCATION_SCHEMA,
    RENTERS: RENTER_SCHEMA,
    CHANGES: CHANGE_SCHEMA,
}

# Which columns a row needs to be kept as valid, per job and input.  The two
# jobs validate rentals differently, so a rental can be valid for one job and
# set aside by the other.  The renter rule leaves is_active optional.
FLEET_RENTAL_REQUIRED = ("rental_id", "vehicle_id", "rental_start_time", "rental_end_time",
                         "pickup_location", "dropoff_location", "total_amount")
CUSTOMER_RENTAL_REQUIRED = ("rental_id", "user_id", "vehicle_id", "total_amount")
VEHICLE_REQUIRED = ("vehicle_id", "vehicle_type")
LOCATION_REQUIRED = ("location_id", "location_name", "city", "state")
RENTER_REQUIRED = ("user_id", "first_name", "last_name", "email", "creation_date")

# Columns each job needs in its input tables (checked before any data is
# read).  is_active must exist for the customer job even though it may be null.
HEADER_REQUIREMENTS: dict[str, dict[str, tuple[str, ...]]] = {
    "fleet": {
        VEHICLES: VEHICLE_REQUIRED,
        RENTALS: FLEET_RENTAL_REQUIRED,
        LOCATIONS: LOCATION_REQUIRED,
    },
    "customer": {
        RENTERS: ("user_id", "first_name", "last_name", "email", "is_active", "creation_date"),
        RENTALS: CUSTOMER_RENTAL_REQUIRED,
    },
}

# Published KPI tables and their columns, in order.
LOCATION_PERFORMANCE_SCHEMA = _schema(
    "pickup_state STRING, pickup_city STRING, execution_date STRING, location_id BIGINT, "
    "location_name STRING, total_revenue_at_location DOUBLE, "
    "total_transactions_at_location BIGINT, avg_transaction_amount_at_location DOUBLE, "
    "max_transaction_amount_at_location DOUBLE, min_transaction_amount_at_location DOUBLE, "
    "unique_vehicles_rented_at_location BIGINT, avg_rental_duration_hours_at_location DOUBLE")

VEHICLE_TYPE_PERFORMANCE_SCHEMA = _schema(
    "vehicle_type STRING, execution_date STRING, total_revenue_by_vehicle_type DOUBLE, "
    "total_transactions_by_vehicle_type BIGINT, avg_rental_duration_hours_by_vehicle_type DOUBLE, "
    "avg_transaction_amount_by_vehicle_type DOUBLE")

USER_SUMMARY_SCHEMA = _schema(
    "user_id STRING, first_name STRING, last_name STRING, email STRING, is_active INT, "
    "creation_date STRING, total_rental_transactions BIGINT, total_spending DOUBLE, "
    "average_transaction_value DOUBLE, execution_date STRING")

OVERALL_STATISTICS_SCHEMA = _schema(
    "overall_total_revenue DOUBLE, overall_avg_transaction_value DOUBLE, "
    "overall_total_transactions BIGINT, overall_total_unique_users BIGINT, "
    "overall_total_unique_vehicles_rented BIGINT, execution_date STRING")

LOCATION_KEYS = ("pickup_state", "pickup_city", "location_id", "location_name")
VEHICLE_TYPE_KEYS = ("vehicle_type",)
RENTER_KEYS = ("user_id", "first_name", "last_name", "email", "is_active", "creation_date")

# Folder layout of each published table: the partition columns below the
# table folder, outermost first.
KPI_TABLES: dict[str, dict] = {
    "location_performance": {
        "schema": LOCATION_PERFORMANCE_SCHEMA,
        "partitions": ("execution_date", "pickup_state", "pickup_city"),
        "snapshot_column": "execution_date",
    },
    "vehicle_type_performance": {
        "schema": VEHICLE_TYPE_PERFORMANCE_SCHEMA,
        "partitions": ("execution_date", "vehicle_type"),
        "snapshot_column": "execution_date",
    },
    "user_transaction_summary": {
        "schema": USER_SUMMARY_SCHEMA,
        "partitions": ("date",),
        "snapshot_column": "date",
    },
    "overall_transaction_statistics": {
        "schema": OVERALL_STATISTICS_SCHEMA,
        "partitions": ("date",),
        "snapshot_column": "date",
    },
    "top_users_by_spending": {
        "schema": USER_SUMMARY_SCHEMA,
        "partitions": ("date",),
        "snapshot_column": "date",
    },
}
DATE_PARTITION_SCHEMA = _schema("date DATE")

FLEET_TABLES = ("location_performance", "vehicle_type_performance")
CUSTOMER_TABLES = ("user_transaction_summary", "overall_transaction_statistics",
                   "top_users_by_spending")
