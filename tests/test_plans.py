"""Plan shape: no Python UDFs or cartesian products, pruned scans, bounded top-k."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from hirelens import session
from hirelens.operators import kpis
from hirelens.plans import queries
from hirelens.session import apply_plan_settings


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_users_is_a_bounded_top_k(spark, data_dir):
    df = queries.top_users_by_spending(spark, str(data_dir / "sf0.001"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "Limit 100" in plan or "GlobalLimit 100" in plan
    assert "TakeOrderedAndProject" in _plan(df)
    assert "Window" not in _plan(df)


def test_scan_reads_only_needed_columns(spark, data_dir):
    df = queries.vehicle_type_performance(spark, str(data_dir / "sf0.001"))
    rentals_scan = [line for line in df._jdf.queryExecution().simpleString().splitlines()
                    if "rental_txns" in line]
    assert rentals_scan and all("user_id" not in line for line in rentals_scan)


def test_results_do_not_depend_on_partition_count(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(repr, queries.location_performance(spark, folder, "2024-01-01").collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(repr, queries.location_performance(spark, folder, "2024-01-01").collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_rentals_are_aggregated_before_the_first_shuffle(spark, data_dir):
    """With no automatic broadcasts (as for large dimensions), the rental side is
    partially aggregated before any exchange, and branch lookups stay broadcast."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold",
                                             "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        for name in ("location_performance", "user_transaction_summary"):
            plan = _plan(getattr(queries, name)(spark, str(data_dir / "sf0.001")))
            lines = plan.splitlines()
            scan = max(i for i, ln in enumerate(lines) if "rental_txns" in ln)
            exchanges = [i for i, ln in enumerate(lines[:scan]) if "Exchange hashpartitioning" in ln]
            nearest = max(exchanges)
            assert any("partial_" in ln for ln in lines[nearest:scan]), plan
        lp = _plan(queries.location_performance(spark, str(data_dir / "sf0.001")))
        assert lp.count("BroadcastHashJoin") == 2 and "CartesianProduct" not in lp
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_tasks_get_small_shares_of_files_and_shuffles(spark, tmp_path):
    """A shuffle of about 130 MB of text is read by several tasks, also where few would do."""
    session = spark.newSession()
    apply_plan_settings(session)
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    rows = session.range(2_000_000).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"))
    rows.repartition("id").write.parquet(f"{tmp_path}/rows")
    assert len(list((tmp_path / "rows").glob("*.parquet"))) >= 4


def test_shuffles_over_large_tables_have_small_shares(spark, data_dir, monkeypatch):
    """A task's share doesn't grow with the table when few shuffle partitions are set."""
    monkeypatch.setattr(session, "SHUFFLE_SHARE_BYTES", 1000)
    folder = data_dir / "sf0.001"
    try:
        queries.location_performance(spark, str(folder))
        shares = int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
    assert shares == (folder / "rental_txns.parquet").stat().st_size // 1000


def test_vehicles_are_counted_once_beside_repeated_rows(spark, golden):
    """Made-up repeats: a vehicle with two types and a location listed twice."""
    vehicles = golden["fleet_vehicles"].unionByName(
        golden["fleet_vehicles"].where("vehicle_id = 'V1'").withColumn("vehicle_type", F.lit("van")))
    places = golden["rental_locations"].unionByName(golden["rental_locations"].where("location_id = 1"))
    rentals = golden["rental_txns"].where("pickup_location IS NOT NULL AND vehicle_id IS NOT NULL")
    expected = kpis.location_performance_from(kpis.fleet_partials(rentals, vehicles, places), "2024-01-01")
    result = kpis.location_performance(rentals, vehicles, places, "2024-01-01")
    assert sorted(map(repr, result.collect())) == sorted(map(repr, expected.collect()))
    assert "count(distinct" not in result._jdf.queryExecution().optimizedPlan().toString()
