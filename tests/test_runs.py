"""Jobs, daily runs, reruns, catalog registration and reports on the golden set."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.plans import daily, jobs, reports
from hirelens.plans.daily import RunLayout
from hirelens.sinks import catalog
from hirelens.sources.tables import InputPaths

D1, D2 = "2024-02-01", "2024-02-02"


@pytest.fixture()
def layout(tmp_path):
    return RunLayout(str(tmp_path / "run"))


def test_daily_run_counts(spark, golden_folder, layout):
    rows = {r.dataset: r.row_count for r in
            daily.daily_kpi_run(spark, InputPaths.from_folder(golden_folder), layout, D1).collect()}
    assert rows == {"location_performance": 4, "vehicle_type_performance": 3,
                    "rejected_rentals": 2, "rejected_vehicles": 1, "rejected_locations": 1,
                    "user_transaction_summary": 2, "overall_transaction_statistics": 1,
                    "top_users_by_spending": 2, "rejected_users": 1}


def test_rerun_replaces_only_its_date(spark, golden_folder, layout):
    inputs = InputPaths.from_folder(golden_folder)
    counts = {(r.table_name, r.snapshot_date): r.row_count for r in
              daily.rerun_same_date(spark, inputs, layout, D1, D2).collect()}
    assert counts[("location_performance", D1)] == counts[("location_performance", D2)] == 4
    assert counts[("user_transaction_summary", D2)] == 2
    assert len(counts) == 10
    # Null partition values read back as null, not as text.
    loc = jobs.kpi_read_back(spark, layout.kpis, "location_performance", D2)
    assert loc.where(F.col("pickup_state").isNull()).count() == 1


def test_catalog_drops_partitions_a_rerun_removed(spark, golden_folder, layout, tmp_path):
    inputs = InputPaths.from_folder(golden_folder)
    daily.run_jobs(spark, inputs, layout, D1)
    db = daily.new_database_name()
    first = {r.table_name: r for r in catalog.register_kpi_tables(spark, db, layout.kpis).collect()}
    assert first["location_performance"].partitions == 4
    # Simulate a rerun whose result lost one city: remove its leaf folder.
    leaf = f"{layout.kpis}/location_performance/execution_date={D1}/pickup_state=NV"
    shutil.rmtree(leaf)
    again = {r.table_name: r for r in catalog.register_kpi_tables(spark, db, layout.kpis).collect()}
    assert again["location_performance"].partitions == 3
    assert again["location_performance"].row_count == 3
    counts = {(r.table_name, r.snapshot_date): r.row_count
              for r in catalog.snapshot_counts(spark, db).collect()}
    assert counts[("user_transaction_summary", D1)] == 2


def test_reports_and_checks(spark, golden_folder, layout):
    inputs = InputPaths.from_folder(golden_folder)
    daily.run_jobs(spark, inputs, layout, D1)
    db = daily.new_database_name()
    catalog.register_kpi_tables(spark, db, layout.kpis).collect()
    top = spark.sql(reports.top_revenue_location_sql(db)).collect()
    assert [(r.location_name, r.city, r.state, r.total_revenue_at_location) for r in top] == \
        [("Airport", "Austin", "TX", 180.0)]
    most = spark.sql(reports.most_rented_vehicle_type_sql(db)).collect()
    assert [(r.vehicle_type, r.total_transactions_by_vehicle_type) for r in most] == [("suv", 3)]
    ten = spark.sql(reports.top_ten_spenders_sql(db)).collect()
    assert [r.first_name for r in ten] == ["Ann", "Bo"]
    preview = reports.overall_statistics_preview(spark, db).collect()
    assert len(preview) == 1 and str(preview[0].date) == D1
    checks = reports.kpi_output_checks(spark, layout.kpis, D1).collect()
    assert len(checks) == 16 and all(r.passed for r in checks)
    checks_missing = reports.kpi_output_checks(spark, layout.kpis, "2030-01-01").collect()
    assert not all(r.passed for r in checks_missing)
    with pytest.raises(reports.OutputCheckFailed):
        reports.require_checks_pass(reports.kpi_output_checks(spark, layout.kpis, "2030-01-01"))


def test_reconciliation_on_stored_tables(spark, golden_folder, layout):
    daily.run_jobs(spark, InputPaths.from_folder(golden_folder), layout, D1)
    t = {name: jobs.kpi_read_back(spark, layout.kpis, name, D1) for name in schemas.KPI_TABLES}
    row = reports.revenue_reconciliation(
        t["location_performance"], t["vehicle_type_performance"], t["user_transaction_summary"],
        t["overall_transaction_statistics"], t["top_users_by_spending"]).collect()[0]
    assert row.fleet_agrees and row.customer_agrees and row.top_subset
    assert (row.location_revenue, row.user_revenue) == (350.0, 480.0)


def test_customer_and_fleet_reject_bases_are_separate(spark, golden_folder, layout):
    daily.run_jobs(spark, InputPaths.from_folder(golden_folder), layout, D1)
    from pathlib import Path
    assert (Path(layout.fleet_rejects) / "rentals" / D1).exists()
    assert (Path(layout.customer_rejects) / "rentals").exists()


def test_previews_are_stored_rows(spark, data_dir):
    from hirelens.plans import published
    folder = str(data_dir / "sf0.001")
    preview = published.user_summary_preview(spark, folder, D1)
    rows = preview.collect()
    assert len(rows) == 10
    summary = {tuple(r)[:10] for r in
               jobs.kpi_read_back(spark, _last_kpi_base(spark, "user_summary_preview"),
                                  "user_transaction_summary", D1).collect()}
    assert all(tuple(r)[:10] in summary for r in rows)
    assert len({tuple(r) for r in rows}) == len(rows)


def _last_kpi_base(spark, purpose):
    from pathlib import Path
    from hirelens.session import work_root
    runs = sorted(Path(work_root(spark), purpose).iterdir(), key=lambda p: p.stat().st_mtime)
    return str(runs[-1] / "kpi")


def test_adhoc_default_matches_brute_force(spark, data_dir):
    from hirelens.plans import published, queries
    folder = str(data_dir / "sf0.01")
    got = {r.pickup_state: r for r in published.adhoc_kpi_sql(spark, folder, D1).collect()}
    per_state = {}
    for r in queries.location_performance(spark, folder, D1).collect():
        rev, n = per_state.get(r.pickup_state, (0.0, 0))
        per_state[r.pickup_state] = (rev + r.total_revenue_at_location,
                                     n + r.total_transactions_at_location)
    total = sum(v[0] for v in per_state.values())
    assert set(got) == set(per_state)
    for state, (rev, n) in per_state.items():
        assert got[state].rentals == n
        assert got[state].revenue == pytest.approx(rev, rel=1e-12)
        assert got[state].revenue_share == pytest.approx(rev / total, rel=1e-9)


def test_reports_read_only_the_latest_snapshot(spark, golden_folder, layout):
    inputs = InputPaths.from_folder(golden_folder)
    daily.run_jobs(spark, inputs, layout, D1)
    daily.run_jobs(spark, inputs, layout, D2)
    db = daily.new_database_name()
    catalog.register_kpi_tables(spark, db, layout.kpis).collect()
    ten = spark.sql(reports.top_ten_spenders_sql(db)).collect()
    assert [r.first_name for r in ten] == ["Ann", "Bo"]  # not four rows from two snapshots
    older = spark.sql(reports.top_ten_spenders_sql(db, D1)).collect()
    assert len(older) == 2


def test_jobs_read_bucketed_dimensions_without_shuffling_them(spark, data_dir, tmp_path):
    from hirelens.operators import kpis
    from hirelens.plans import dimensions
    from hirelens.plans.inputs import RunInputs
    folder = str(data_dir / "sf0.01")
    plain = InputPaths.from_folder(folder)
    names = dimensions.bucket_dimensions(
        spark, {schemas.VEHICLES: plain.vehicles, schemas.RENTERS: plain.renters},
        daily.new_database_name("dims"), str(tmp_path / "dims"), 8)
    bucketed = InputPaths(plain.rentals, names[schemas.VEHICLES], plain.locations,
                          names[schemas.RENTERS])
    a = RunInputs(spark, plain)
    b = RunInputs(spark, bucketed)
    want = sorted(map(repr, kpis.location_performance(a.fleet_rentals, a.vehicles, a.locations, D1).collect()))
    got_df = kpis.location_performance(b.fleet_rentals, b.vehicles, b.locations, D1)
    assert sorted(map(repr, got_df.collect())) == want
    summary = kpis.user_transaction_summary(b.customer_rentals, b.valid_renters, D1)
    assert sorted(map(repr, summary.collect())) == sorted(map(repr, kpis.user_transaction_summary(
        a.customer_rentals, a.valid_renters, D1).collect()))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = kpis.renter_totals(b.customer_rentals, b.valid_renters)._jdf.queryExecution() \
            .executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    scan = [line for line in plan.splitlines() if "renters[" in line and "Bucketed: true" in line]
    assert scan, plan
    # The renters scan feeds the join directly: no exchange sits above it.
    lines = plan.splitlines()
    idx = lines.index(scan[0])
    above = [ln for ln in lines[max(0, idx - 2):idx] if "Exchange" in ln]
    assert not above, plan
