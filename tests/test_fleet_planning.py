"""Charges, revenue, vehicle records, stock, demand and linked accounts on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.operators import accounts, charges, demand, registry, revenue, stock


def _rentals(spark, rows):
    """Complete rentals from (rental id, vehicle, start, end, pickup, dropoff, amount)."""
    return spark.createDataFrame([(r, "U1", *rest) for r, *rest in rows], schemas.RENTAL_SCHEMA)


def _vehicles(spark, rows):
    return spark.createDataFrame(rows, "vehicle_id string, vehicle_type string, last_update_timestamp string")


def test_charges_on_a_limit_are_left_out(spark):
    amounts = [10.0, 20.0, 30.0, 40.0, 70.0, 70.01, -10.0, -10.01]
    rows = [(f"R{i}", "V1", "2024-01-01 00:00:00", "2024-01-01 05:00:00", 1, 1, a) for i, a in enumerate(amounts[:4])]
    # With quartiles 10 and 30 and a factor of 1.5, the limits are -20 and 60.
    at_limit = [("R8", "V1", "2024-01-01 00:00:00", "2024-01-02 00:00:00", 1, 1, 60.0)]
    beyond = [("R9", "V1", "2024-01-01 00:00:00", "2024-01-02 00:00:00", 1, 1, 70.01)]
    vehicles = _vehicles(spark, [("V1", None, None), ("V1", None, "x")])
    for extra, want in ((at_limit, []), (beyond, [("R9", None, 1, 70.01, 30.0)])):
        got = charges.unusual_charges(_rentals(spark, rows + extra + extra), vehicles, 1.5).collect()
        assert [tuple(r) for r in got] == want


def test_quartiles_equal_sorting(spark):
    rng = random.Random(5)
    groups = {(t, d): [rng.choice([100, 5000, 99999, 10_000_000, -300, rng.randrange(10**6)]) for _ in range(rng.randrange(1, 60))]
              for t in ("suv", None) for d in (1, 2)}
    rows = [(t, d, float(c)) for (t, d), values in groups.items() for c in values]
    found = charges.quartiles(spark.createDataFrame(rows, "vehicle_type string, rental_days int, cents double"))
    for row in found.collect():
        values = sorted(groups[row.vehicle_type, row.rental_days])
        assert [row.q1, row.median, row.q3] == [values[-(-len(values) * k // 4) - 1] for k in (1, 2, 3)]


def test_record_in_force_at_the_start(spark):
    periods = registry.vehicle_periods(_vehicles(spark, [
        ("V1", "suv", "2024-02-01 00:00:00"), ("V1", "van", "2024-03-01 00:00:00"), ("V1", "van", "2024-03-01 00:00:00"),
        ("V1", "truck", "2024-03-01T00:00:00"), ("V1", None, "2024-03-01 00:00:00"), ("V2", "old", "no time"),
        ("V2", "new", "2024-03-01 00:00:00"), (None, "x", None)]))
    starts = ["2024-01-01 00:00:00", "2024-02-29 23:59:59", "2024-03-01 00:00:00", "no time"]
    rows = [(f"{v}-{i}", v, s, s, 1, 1, 1.0) for v in ("V1", "V2", "V3") for i, s in enumerate(starts)] * 2
    got = registry.rentals_with_vehicle_record(_rentals(spark, rows), periods).collect()
    assert len(got) == 16
    assert {r.rental_id: r.vehicle_type for r in got} == {
        "V1-0": "suv", "V1-1": "suv", "V1-2": "van", "V1-3": "suv",
        "V2-0": "old", "V2-1": "old", "V2-2": "new", "V2-3": "old"}


def test_stock_equals_brute_force(spark):
    rng, midnight = random.Random(8), dt.datetime(2024, 1, 1)
    rows = []
    for i in range(300):
        start = midnight + dt.timedelta(hours=rng.randrange(0, 24 * 60))
        end = start + dt.timedelta(hours=rng.choice([1, 5, 24, 50, 0]))
        rows.append((f"R{i % 250:03d}", "V1" if i % 2 else f"V{rng.randrange(12)}", str(start), str(end),
                     1, rng.randrange(1, 5), 1.0))
    got = stock.standing_vehicles(_rentals(spark, rows + rows[:9]), _vehicles(spark, [(f"V{i}", None, None) for i in range(9)]),
                                  spark.createDataFrame([(1,), (2,), (2,), (9,), (None,)], "location_id bigint"),
                                  "2024-01-05", "2024-02-10").collect()
    want = defaultdict(int)
    for day in range(4, 41):
        at = str(midnight + dt.timedelta(days=day + 1))
        for vehicle in (f"V{i}" for i in range(9)):
            own = [r for r in rows if r[1] == vehicle and r[2] < r[3]]
            back = [(r[3], r[0], r[5]) for r in own if r[3] <= at]
            if back and not any(r[2] <= at < r[3] for r in own):
                want[max(back)[2], (midnight + dt.timedelta(days=day)).date()] += 1
    assert len(got) == 3 * 37
    assert all(r.vehicles_standing == want[r.location_id, r.day] for r in got)


def test_forecast_learns_weekdays_and_ignores_later_rentals(spark):
    first = dt.date(2024, 1, 1)
    rows = [(1, (first - dt.date(1970, 1, 1)).days + d, 20 if d % 7 == 5 else 2) for d in range(200)]
    locations = spark.createDataFrame([(1,), (2,)], "location_id bigint")
    daily = spark.createDataFrame(rows, "location_id bigint, day bigint, rentals bigint")
    start = str(first + dt.timedelta(days=160))
    got = demand.forecast_demand(daily, locations, str(first), start).collect()
    assert len(got) == 56
    assert all(abs(r.forecast_rentals - r.actual_rentals) < 0.5 for r in got)
    cut = daily.where(F.col("day") < demand.day_number(start))
    again = {(r.location_id, r.day): r.forecast_rentals for r in demand.forecast_demand(cut, locations, str(first), start).collect()}
    assert again == {(r.location_id, r.day): r.forecast_rentals for r in got}
    none = demand.forecast_demand(daily.limit(0), locations, str(first), start)
    assert none.agg(F.sum("forecast_rentals"), F.count("forecast_rentals")).first()[:] == (0.0, 56)


def test_accounts_link_over_chains(spark):
    columns = "user_id string, driver_license_number string, email string, phone_number string"
    order = list(range(60))
    random.Random(2).shuffle(order)
    rows = [(f"U{order[i]:02d}", f" dl{i // 2}", f"É{(i + 1) // 2}@example.com" if i % 4 else f"é{(i + 1) // 2}@EXAMPLE.com ", " ")
            for i in range(60)]
    rows += [("X1", None, "", "  "), ("X1", None, "", "  "), ("X2", "", None, "")]
    rentals = spark.createDataFrame([("R1", u, "V1", None, None, None, None, 1.1) for u in ("U00", "U59", "U59", "X1", "Y")],
                                    schemas.RENTAL_SCHEMA)
    got = {r.user_id: tuple(r)[1:] for r in accounts.linked_accounts(rentals, spark.createDataFrame(rows, columns)).collect()}
    assert len(got) == 62
    assert {got[f"U{i:02d}"][:2] for i in range(60)} == {("U00", 60)}
    assert got["U59"] == ("U00", 60, 2.2, 3.3) and got["X1"] == ("X1", 1, 1.1, 1.1) and got["X2"] == ("X2", 1, 0.0, 0.0)


def test_revenue_levels_and_year_before(spark):
    facts = spark.createDataFrame(
        [("2023-02-01", "V1", None, "a", 1, "x", 5.0), ("2024-02-01", "V1", None, "a", 1, "x", 7.5),
         ("2024-02-09", "V1", None, "b", 2, "y", 1.0), (None, "V1", None, "a", 1, "x", 2.0)],
        "t string, vehicle_id string, pickup_state string, pickup_city string, pickup_location bigint, "
        "pickup_location_name string, total_amount double").withColumn("rental_start_time", F.col("t").cast("timestamp"))
    got = {(r.month, r.level, r.location_id): tuple(r)[6:] for r in revenue.monthly_revenue(facts).collect()}
    assert len(got) == 10
    assert got["2024-02", "total", None] == got["2024-02", "state", None] == (8.5, 2, 1, 5.0, 3.5)
    assert got["2024-02", "location", 2] == (1.0, 1, 1, None, None)
    assert got[None, "total", None] == (2.0, 1, 1, None, None)
