"""Random small tables: the KPI queries equal their DuckDB statements.

Rows are made up for the test, with nulls, empty text, NaN amounts, repeated
keys and unparsable times drawn on purpose.
"""

from __future__ import annotations

import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from hirelens import schemas
from hirelens.plans import queries

IDS = st.sampled_from(["R1", "R2", "R3", "", None])
USERS = st.sampled_from(["U1", "U2", "U3", "", None])
VEHICLES = st.sampled_from(["V1", "V2", "V3", "", None])
LOCS = st.sampled_from([1, 2, 3, 9, None])
TIMES = st.sampled_from(["2024-01-01 10:00:00", "2024-01-01T12:30:00", "2024-01-02 08:00:00.000",
                         "2024-01-01 09:00:00", "not-a-time", "N/A", "", None])
AMOUNTS = st.sampled_from([10.0, 19.99, -5.5, 0.0, 123.45, float("nan"), None])
TYPES = st.sampled_from(["suv", "SUV", " suv", "sedan", "", None])
TEXT = st.sampled_from(["A", "B", " A", "", None])

rental = st.tuples(IDS, USERS, VEHICLES, TIMES, TIMES, LOCS, LOCS, AMOUNTS)
vehicle = st.tuples(VEHICLES, TYPES)
location = st.tuples(LOCS, TEXT, TEXT, TEXT)
renter = st.tuples(USERS, TEXT, TEXT, TEXT, st.sampled_from(["2020-01-01", "", None]),
                   st.sampled_from([0, 1, None]))


def _widen(rows, names, schema):
    idx = {n: i for i, n in enumerate(schema.fieldNames())}
    out = []
    for row in rows:
        full = [None] * len(idx)
        for name, value in zip(names, row):
            full[idx[name]] = value
        out.append(tuple(full))
    return out


NAMES = ["location_performance", "vehicle_type_performance", "user_transaction_summary",
         "overall_transaction_statistics", "top_users_by_spending", "dropoff_location_flows",
         "renter_monthly_activity", "orphan_rental_audit", "duplicate_dimension_keys",
         "fleet_rental_rejects", "reject_summary", "rental_anomaly_counts"]


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(rentals=st.lists(rental, min_size=1, max_size=20), vehicles=st.lists(vehicle, max_size=5),
       locations=st.lists(location, max_size=4), renters=st.lists(renter, max_size=5),
       cut=st.integers(min_value=0, max_value=20))
def test_streams_restarted_midway_equal_batch(spark, tmp_path_factory, rentals, vehicles,
                                              locations, renters, cut):
    from hirelens.operators import kpis, validity
    from hirelens.streaming import streams

    base = tmp_path_factory.mktemp("stream") / uuid.uuid4().hex
    src = base / "arrivals"
    dims = {
        schemas.VEHICLES: spark.createDataFrame(
            _widen(vehicles, ["vehicle_id", "vehicle_type"], schemas.VEHICLE_SCHEMA),
            schemas.VEHICLE_SCHEMA),
        schemas.LOCATIONS: spark.createDataFrame(
            _widen(locations, ["location_id", "location_name", "city", "state"],
                   schemas.LOCATION_SCHEMA), schemas.LOCATION_SCHEMA),
    }
    renter_df = spark.createDataFrame(
        _widen(renters, ["user_id", "first_name", "last_name", "email", "creation_date",
                         "is_active"], schemas.RENTER_SCHEMA), schemas.RENTER_SCHEMA)
    valid_renters = validity.valid_rows(renter_df, validity.CUSTOMER_RENTERS)
    cut = min(cut, len(rentals))
    parts = [rentals[:cut], rentals[cut:]]
    source = streams.StreamSource(str(src), glob="*.parquet", max_files_per_trigger=1)
    for k, part in enumerate(parts):
        spark.createDataFrame(part, schemas.RENTAL_SCHEMA).coalesce(1) \
            .write.parquet(str(src / f"part-{k}"))
        # Move the file up one level so the source sees it as a new arrival.
        for f in (src / f"part-{k}").glob("*.parquet"):
            f.rename(src / f"{k}-{f.name}")
        lp = streams.location_performance_streaming(spark, source, dims[schemas.VEHICLES],
                                                   dims[schemas.LOCATIONS], str(base / "lp"), "2024-01-01")
        ov = streams.overall_statistics_streaming(spark, source, valid_renters, str(base / "ov"),
                                                  "2024-01-01")
    all_rentals = spark.createDataFrame(rentals, schemas.RENTAL_SCHEMA)
    want_lp = kpis.location_performance(validity.valid_rows(all_rentals, validity.FLEET_RENTALS),
                                        dims[schemas.VEHICLES], dims[schemas.LOCATIONS], "2024-01-01")
    want_ov = kpis.overall_transaction_statistics(
        validity.valid_rows(all_rentals, validity.CUSTOMER_RENTALS), valid_renters, "2024-01-01")
    assert sorted(map(repr, lp.select(*want_lp.columns).collect())) == \
        sorted(map(repr, want_lp.collect()))
    assert sorted(map(repr, ov.select(*want_ov.columns).collect())) == \
        sorted(map(repr, want_ov.collect()))
