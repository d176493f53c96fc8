"""Double bookings and monthly use of vehicles against brute force, with one very busy vehicle."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.operators import hires

FORMAT = "%Y-%m-%d %H:%M:%S"


def _rentals(spark, rows):
    """Complete rentals from (rental id, vehicle, start, end)."""
    return spark.createDataFrame([(r, "U1", v, s, e, 1, 1, 10.0) for r, v, s, e in rows], schemas.RENTAL_SCHEMA)


def _busy_fleet(seed: int):
    rng = random.Random(seed)
    rows = []
    for i in range(600):
        vehicle = "V1" if i % 3 else f"V{rng.randrange(2, 9)}"
        start = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=rng.randrange(0, 90 * 24 * 60))
        hours = rng.choice([0.5, 2, 30, 24 * 40, 24 * 70, -3])
        rows.append((f"R{rng.randrange(500)}", vehicle, start.strftime(FORMAT),
                     (start + dt.timedelta(hours=hours)).strftime(FORMAT)))
    rows += [("R900", "V2", "2024-02-01 00:00:00", "9999-01-01 00:00:00"),  # a wrong return year
             ("R901", "V2", "not-a-time", "2024-02-01 00:00:00"), rows[0]]
    return rows


def _spans(rows):
    out = set()
    for rental, vehicle, start, end in rows:
        try:
            s, e = dt.datetime.strptime(start, FORMAT), dt.datetime.strptime(end, FORMAT)
        except ValueError:
            continue
        if e > s:
            out.add((rental, vehicle, s, e))
    return out


def test_double_bookings_equal_brute_force(spark):
    rows = _busy_fleet(1)
    want = defaultdict(float)
    spans = _spans(rows)
    for a, va, sa, ea in spans:
        for b, vb, sb, eb in spans:
            if va == vb and a < b and sa < eb and sb < ea:
                hours = (min(ea, eb) - max(sa, sb)).total_seconds() / 3600
                want[va, a, b] = max(want[va, a, b], hours)
    got = hires.double_bookings(_rentals(spark, rows)).collect()
    assert len(got) == len(want)
    assert {tuple(r)[:3]: r.overlap_hours for r in got} == dict(want)


def test_back_to_back_rentals_share_no_time(spark):
    rows = [("R1", "V1", "2024-01-01 10:00:00", "2024-01-01 12:00:00"),
            ("R2", "V1", "2024-01-01T12:00:00.900", "2024-01-01 13:00:00"),
            ("R1", "V1", "2024-01-01 10:00:00", "2024-01-01 12:30:00")]
    assert hires.double_bookings(_rentals(spark, rows[:2])).collect() == []
    assert [tuple(r) for r in hires.double_bookings(_rentals(spark, rows)).collect()] == [("V1", "R1", "R2", 0.5)]


def test_busy_vehicle_spreads_over_blocks(spark):
    """No join key of the busy vehicle holds more than a small share of its rentals."""
    rows = [(f"R{i}", "V1", f"2024-{1 + i % 12:02d}-{1 + i % 28:02d} 10:00:00",
             f"2024-{1 + i % 12:02d}-{1 + i % 28:02d} 11:00:00") for i in range(840)]
    plan = hires.double_bookings(_rentals(spark, rows))._jdf.queryExecution().optimizedPlan().toString()
    join = next(line for line in plan.splitlines() if "Join Inner" in line)
    assert all(key in join for key in ("vehicle_id", "size", "block"))
    assert "cross" not in plan.lower()


def test_monthly_utilization_equals_brute_force(spark):
    rows = _busy_fleet(2)
    vehicles = spark.createDataFrame([("V1",), ("V1",), ("V2",), ("V99",), ("",), (None,)], "vehicle_id string")
    got = {(r.vehicle_id, r.month): (r.rented_hours, r.utilization) for r in
           hires.monthly_utilization(_rentals(spark, rows), vehicles, "2024-02", "2024-04").collect()}
    assert len(got) == 3 * 3
    for month, first, last in (("2024-02", (2024, 2), (2024, 3)), ("2024-03", (2024, 3), (2024, 4)),
                               ("2024-04", (2024, 4), (2024, 5))):
        begin, finish = dt.datetime(*first, 1), dt.datetime(*last, 1)
        for vehicle in ("V1", "V2", "V99"):
            covered, reach = 0.0, begin
            for _, v, s, e in sorted(_spans(rows), key=lambda x: x[2]):
                if v == vehicle and e > reach and s < finish:
                    covered += (min(e, finish) - max(s, reach)).total_seconds()
                    reach = min(e, finish)
            assert got[vehicle, month][0] == covered / 3600
            assert got[vehicle, month][1] == covered / (finish - begin).total_seconds()
    assert got["V99", "2024-03"] == (0.0, 0.0)


def test_no_rentals(spark):
    none = spark.createDataFrame([], schemas.RENTAL_SCHEMA)
    vehicles = spark.createDataFrame([("V1",)], "vehicle_id string")
    assert hires.double_bookings(none).count() == 0
    assert hires.monthly_utilization(none, vehicles, "2024-01", "2024-12").agg(F.sum("rented_hours")).first()[0] == 0
