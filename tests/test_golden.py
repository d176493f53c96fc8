"""KPI values on the small hand-made rental set, one check per edge case."""

from __future__ import annotations

import pytest

from hirelens import schemas
from hirelens.operators import enrich, kpis, validity

RUN_DATE = "2024-02-01"


@pytest.fixture(scope="module")
def fleet(golden):
    return validity.valid_rows(golden[schemas.RENTALS], validity.FLEET_RENTALS)


@pytest.fixture(scope="module")
def customer(golden):
    return validity.valid_rows(golden[schemas.RENTALS], validity.CUSTOMER_RENTALS)


@pytest.fixture(scope="module")
def renters(golden):
    return validity.valid_rows(golden[schemas.RENTERS], validity.CUSTOMER_RENTERS)


def test_location_performance(golden, fleet):
    rows = kpis.location_performance(fleet, golden[schemas.VEHICLES], golden[schemas.LOCATIONS],
                                     RUN_DATE).collect()
    got = {r.location_id: r for r in rows}
    assert set(got) == {1, 2, 3, 9}
    one = got[1]
    assert (one.location_name, one.pickup_city, one.pickup_state) == ("Airport", "Austin", "TX")
    assert one.total_revenue_at_location == 180.0
    assert one.total_transactions_at_location == 3
    assert one.avg_transaction_amount_at_location == 60.0
    assert (one.max_transaction_amount_at_location, one.min_transaction_amount_at_location) == (100.0, 30.0)
    assert one.unique_vehicles_rented_at_location == 2
    # R8's end time does not parse: it counts in revenue, not in mean hours.
    assert one.avg_rental_duration_hours_at_location == 1.25
    # A rejected location still joins; its missing city stays null.
    assert got[3].pickup_city is None and got[3].avg_rental_duration_hours_at_location == 24.0
    # An unknown pickup keeps its id with null attributes; negatives are kept.
    nine = got[9]
    assert (nine.location_name, nine.pickup_city, nine.pickup_state) == (None, None, None)
    assert nine.total_revenue_at_location == -20.0
    assert nine.avg_rental_duration_hours_at_location == -2.0
    assert all(r.execution_date == RUN_DATE for r in rows)


def test_vehicle_type_performance(golden, fleet):
    rows = kpis.vehicle_type_performance(fleet, golden[schemas.VEHICLES],
                                         golden[schemas.LOCATIONS], RUN_DATE).collect()
    got = {r.vehicle_type: r for r in rows}
    assert set(got) == {"sedan", "suv", None}
    assert (got["sedan"].total_revenue_by_vehicle_type, got["sedan"].total_transactions_by_vehicle_type) == (30.0, 2)
    assert got["sedan"].avg_rental_duration_hours_by_vehicle_type == -0.75
    assert got["suv"].total_revenue_by_vehicle_type == 170.0
    assert got["suv"].avg_transaction_amount_by_vehicle_type == pytest.approx(170 / 3, rel=1e-15)
    # The vehicle with no type still joins and forms its own group.
    assert got[None].total_revenue_by_vehicle_type == 150.0


def test_customer_kpis(customer, renters):
    summary = {r.user_id: r for r in
               kpis.user_transaction_summary(customer, renters, RUN_DATE).collect()}
    assert set(summary) == {"U1", "U2"}
    assert (summary["U1"].total_rental_transactions, summary["U1"].total_spending) == (4, 240.0)
    assert summary["U2"].average_transaction_value == 120.0
    assert summary["U2"].is_active is None
    top = kpis.top_users_by_spending(customer, renters, RUN_DATE).collect()
    # Equal spending: the tie is broken by user id.
    assert [r.user_id for r in top] == ["U1", "U2"]
    overall = kpis.overall_transaction_statistics(customer, renters, RUN_DATE).collect()
    assert len(overall) == 1
    o = overall[0]
    assert (o.overall_total_revenue, o.overall_avg_transaction_value) == (480.0, 80.0)
    assert (o.overall_total_transactions, o.overall_total_unique_users,
            o.overall_total_unique_vehicles_rented) == (6, 2, 4)


def test_rejects(golden):
    rentals = golden[schemas.RENTALS]
    fleet = validity.rejected_rows(rentals, validity.FLEET_RENTALS).collect()
    assert sorted(r.rental_id for r in fleet) == ["R5", "R9"]  # two R9 copies give one row
    customer = validity.rejected_rows(rentals, validity.CUSTOMER_RENTALS).collect()
    assert sorted(r.rental_id for r in customer) == ["R4", "R9"]
    vehicles = validity.rejected_rows(golden[schemas.VEHICLES], validity.FLEET_VEHICLES).collect()
    assert [r.vehicle_id for r in vehicles] == ["V3"]
    locations = validity.rejected_rows(golden[schemas.LOCATIONS], validity.FLEET_LOCATIONS).collect()
    assert [r.location_id for r in locations] == [3]
    users = validity.rejected_rows(golden[schemas.RENTERS], validity.CUSTOMER_RENTERS).collect()
    assert [r.user_id for r in users] == ["U3"]


def test_reject_counts_collapse_copies(golden):
    row = validity.rule_counts(golden[schemas.RENTALS], validity.FLEET_RENTALS).collect()[0]
    assert (row.raw_rows, row.valid_rows, row.rejected_rows) == (10, 7, 2)


def test_fleet_facts_multiplicity(spark, golden, fleet):
    # A second location row with id 1 doubles every rental picked up or dropped off there.
    extra = spark.createDataFrame([(1, "Airport B", None, None, "TX", None, None, None)],
                                  schemas.LOCATION_SCHEMA)
    locations = golden[schemas.LOCATIONS].unionByName(extra)
    facts = enrich.fleet_facts(fleet, golden[schemas.VEHICLES], locations, RUN_DATE)
    r1 = facts.where("rental_id = 'R1'").collect()  # pickup 1 (x2), dropoff 2 (x1)
    r2 = facts.where("rental_id = 'R2'").collect()  # pickup 1 (x2), dropoff 1 (x2)
    assert (len(r1), len(r2)) == (2, 4)
    lp = {(r.location_id, r.location_name): r for r in
          kpis.location_performance(fleet, golden[schemas.VEHICLES], locations, RUN_DATE).collect()}
    # Under each name of location 1: R1 once, R2 twice (its dropoff is 1 too), R8 once.
    assert lp[(1, "Airport")].total_transactions_at_location == 4
    assert lp[(1, "Airport B")].total_revenue_at_location == 100 + 2 * 50 + 30
    # R3 and R6 drop off at location 1, so they count twice too.
    assert lp[(3, "Depot")].total_transactions_at_location == 2


def test_empty_input_gives_one_overall_row(spark, renters):
    empty = spark.createDataFrame([], schemas.RENTAL_SCHEMA)
    rows = kpis.overall_transaction_statistics(empty, renters, RUN_DATE).collect()
    assert len(rows) == 1
    r = rows[0]
    assert r.overall_total_revenue is None and r.overall_avg_transaction_value is None
    assert (r.overall_total_transactions, r.overall_total_unique_users,
            r.overall_total_unique_vehicles_rented) == (0, 0, 0)


def test_dropoff_location_flows(golden, fleet):
    rows = kpis.dropoff_location_flows(fleet, golden[schemas.VEHICLES], golden[schemas.LOCATIONS],
                                       RUN_DATE).collect()
    got = {(r.pickup_location, r.dropoff_location): r for r in rows}
    assert set(got) == {(1, 2), (1, 1), (3, 1), (2, 9), (9, 1)}
    # R1 and R8 go from 1 to 2; R8's end does not parse, so only R1's two hours count.
    assert (got[(1, 2)].total_rentals, got[(1, 2)].total_revenue) == (2, 130.0)
    assert got[(1, 2)].avg_rental_duration_hours == 2.0
    # An unknown dropoff keeps its id with null attributes.
    assert got[(2, 9)].dropoff_location_name is None and got[(2, 9)].total_revenue == 40.0


def test_renter_monthly_activity_counts_each_rental_once(spark, golden, customer):
    # A second valid row for U1 (changed email) must not double U1's rentals here.
    extra = spark.createDataFrame([("U1", "Ann", "Lee", "ann@example.com", None, None, None,
                                    "2023-01-01", 1)], schemas.RENTER_SCHEMA)
    renters = validity.valid_rows(golden[schemas.RENTERS].unionByName(extra),
                                  validity.CUSTOMER_RENTERS)
    rows = {(r.user_id, r.start_month): r for r in
            kpis.renter_monthly_activity(customer, renters, RUN_DATE).collect()}
    assert set(rows) == {("U1", "2024-01"), ("U2", "2024-01")}
    assert (rows[("U1", "2024-01")].rentals, rows[("U1", "2024-01")].spending) == (4, 240.0)
    assert rows[("U2", "2024-01")].average_transaction_value == 120.0
