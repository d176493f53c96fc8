"""Jobs that read headed CSV files: quotes, commas, line breaks, column order, cents and exit status."""

from __future__ import annotations

import os
import subprocess
import sys
from pathlib import Path

import pytest

from hirelens import schemas
from hirelens.plans import daily, jobs
from hirelens.sources.tables import InputPaths, read_table

LOCATIONS = '''location_name,location_id,state,city
"Main ""old"" hall, north",1,TX,Austin
"Two
lines\\",2,TX," Dallas "
,3,NV,
'''
VEHICLES = "vehicle_id,vehicle_type\nV1,suv\nV2,\n"
RENTERS = "user_id,first_name,last_name,email,creation_date,is_active\nU1,Ann,\"O\"\"Neil, Jr\",a@example.com,2023-01-01,1\n"
RENTALS = '''rental_id,user_id,vehicle_id,rental_start_time,rental_end_time,pickup_location,dropoff_location,total_amount
R1,U1,V1,2024-01-01 10:00:00,2024-01-01 12:00:00,1,2,200000.01
R2,U1,V1,2024-01-02 10:00:00,2024-01-02 12:00:00,2,2,NaN
"R
3",U1,V2,2024-01-03 10:00:00,2024-01-03 12:00:00,2,1,0.10
'''


@pytest.fixture()
def raw(tmp_path) -> InputPaths:
    for table, text in ((schemas.LOCATIONS, LOCATIONS), (schemas.VEHICLES, VEHICLES), (schemas.RENTERS, RENTERS),
                        (schemas.RENTALS, RENTALS)):
        (tmp_path / f"{table}.csv").write_text(text, newline="")
    return InputPaths.from_folder(str(tmp_path), "csv")


def test_text_survives(spark, raw):
    rows = read_table(spark, raw.locations, schemas.LOCATIONS, "csv").collect()
    assert [(r.location_id, r.location_name, r.city) for r in rows] == [
        (1, 'Main "old" hall, north', "Austin"), (2, "Two\nlines\\", " Dallas "), (3, None, None)]


def test_both_jobs_run_from_csv(spark, raw, tmp_path):
    layout = daily.RunLayout(str(tmp_path / "out"))
    daily.run_jobs(spark, raw, layout, "2024-02-01")
    got = {(r.job, r.dataset): (r.row_count, r.amount)
           for r in daily.stored_totals(spark, layout, "2024-02-01").collect()}
    assert got == {
        ("fleet", "location_performance"): (2, 200000.11), ("fleet", "vehicle_type_performance"): (2, 200000.11),
        ("fleet", "rejected_rentals"): (1, None), ("fleet", "rejected_vehicles"): (1, None),
        ("fleet", "rejected_locations"): (1, None), ("customer", "user_transaction_summary"): (1, 200000.11),
        ("customer", "overall_transaction_statistics"): (1, 200000.11),
        ("customer", "top_users_by_spending"): (1, 200000.11), ("customer", "rejected_users"): (0, None),
        ("customer", "rejected_rentals"): (1, None)}
    names = {r.location_name for r in jobs.kpi_read_back(spark, layout.kpis, "location_performance").collect()}
    assert names == {'Main "old" hall, north', "Two\nlines\\"}


def test_missing_column_ends_with_status_1(raw, tmp_path):
    path = Path(raw.vehicles)
    path.write_text("vehicle_id\nV1\n")
    run = subprocess.run(
        [sys.executable, "-m", "hirelens.plans.jobs", "fleet", "--vehicles", raw.vehicles, "--locations", raw.locations,
         "--rentals", raw.rentals, "--output", str(tmp_path / "out"), "--rejects", str(tmp_path / "rejects"),
         "--format", "csv"], capture_output=True, text=True, timeout=300,
        env={**os.environ, "PYTHONPATH": str(Path(__file__).resolve().parents[1])})
    assert run.returncode == 1
    assert "missing required column 'vehicle_type' in dataset 'fleet_vehicles'" in run.stderr
    assert not (tmp_path / "out").exists() and not (tmp_path / "rejects").exists()
