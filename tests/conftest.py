"""Shared fixtures: one local Spark session and the small hand-made rental set."""

from __future__ import annotations

import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))
sys.path.insert(0, str(Path(__file__).resolve().parent))

from hirelens import schemas
from hirelens.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(app_name="hirelens-tests", master="local[4]", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", str(tmp_path_factory.mktemp("work")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


# The golden rental set, made up for the tests.  Columns left out are null.
# Amount None on R9 stands for text that did not parse as a number.
GOLDEN_LOCATIONS = [
    (1, "Airport", "Austin", "TX"),
    (2, "Downtown", "Dallas", "TX"),
    (3, "Depot", None, "NV"),
]
GOLDEN_VEHICLES = [("V1", "suv"), ("V2", "sedan"), ("V3", None)]
GOLDEN_USERS = [
    ("U1", "Ann", "Lee", "u1@example.com", "2023-01-01", 1),
    ("U2", "Bo", "Kim", "u2@example.com", "2023-02-01", None),
    ("U3", "Cy", "Roy", None, "2023-03-01", 1),
]
GOLDEN_RENTALS = [
    ("R1", "U1", "V1", "2024-01-01 10:00:00", "2024-01-01 12:00:00", 1, 2, 100.0),
    ("R2", "U1", "V2", "2024-01-02 10:00:00", "2024-01-02 10:30:00", 1, 1, 50.0),
    ("R3", "U2", "V3", "2024-01-03 00:00:00", "2024-01-04 00:00:00", 3, 1, 150.0),
    ("R4", None, "V1", "2024-01-04 08:00:00", "2024-01-04 09:00:00", 2, 9, 40.0),
    ("R5", "U2", "V1", "2024-01-05 08:00:00", None, 2, 2, 90.0),
    ("R6", "U3", "V2", "2024-01-06 12:00:00", "2024-01-06 10:00:00", 9, 1, -20.0),
    ("R7", "U1", "V9", "2024-01-07 08:00:00", "2024-01-07 09:00:00", 1, 1, 60.0),
    ("R8", "U1", "V1", "2024-01-08 08:00:00", "not-a-time", 1, 2, 30.0),
    ("R9", "U1", "V1", "2024-01-09 08:00:00", "2024-01-09 09:00:00", 1, 1, None),
    ("R9", "U1", "V1", "2024-01-09 08:00:00", "2024-01-09 09:00:00", 1, 1, None),
]


def _widen(rows, names, schema):
    """Place the given columns into full declared rows, others null."""
    idx = {n: i for i, n in enumerate(schema.fieldNames())}
    out = []
    for row in rows:
        full = [None] * len(idx)
        for name, value in zip(names, row):
            full[idx[name]] = value
        out.append(tuple(full))
    return out


@pytest.fixture(scope="session")
def golden(spark):
    """The golden inputs as DataFrames with the declared schemas."""
    def make(rows, names, schema):
        return spark.createDataFrame(_widen(rows, names, schema), schema)

    return {
        schemas.LOCATIONS: make(GOLDEN_LOCATIONS, ["location_id", "location_name", "city", "state"],
                                schemas.LOCATION_SCHEMA),
        schemas.VEHICLES: make(GOLDEN_VEHICLES, ["vehicle_id", "vehicle_type"],
                               schemas.VEHICLE_SCHEMA),
        schemas.RENTERS: make(GOLDEN_USERS, ["user_id", "first_name", "last_name", "email",
                                             "creation_date", "is_active"], schemas.RENTER_SCHEMA),
        schemas.RENTALS: spark.createDataFrame(GOLDEN_RENTALS, schemas.RENTAL_SCHEMA),
    }


@pytest.fixture(scope="session")
def golden_folder(golden, tmp_path_factory) -> str:
    """The golden inputs written as <folder>/<table>.parquet."""
    folder = tmp_path_factory.mktemp("golden")
    for name, df in golden.items():
        df.coalesce(1).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)
