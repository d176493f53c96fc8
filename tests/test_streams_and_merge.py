"""Streams and batch merges: stopped and restarted, they equal the batch KPIs."""

from __future__ import annotations

import time

from pyspark.sql import functions as F
from pyspark.sql import types as T

from hirelens import schemas
from hirelens.operators import incremental, kpis, validity
from hirelens.plans import incremental as inc
from hirelens.streaming import streams

RUN_DATE = "2024-02-01"


def _rows(df, order):
    return sorted(df.select(*order).collect(), key=lambda r: tuple(str(v) for v in r))


def _split_files(golden, folder, parts=3):
    """Write the rental rows as consecutive files, oldest first."""
    rentals = golden[schemas.RENTALS].withColumn("_i", F.monotonically_increasing_id())
    ids = [r._i for r in rentals.select("_i").orderBy("_i").collect()]
    bounds = [ids[len(ids) * k // parts] for k in range(parts)] + [ids[-1] + 1]
    paths = []
    for k in range(parts):
        part = rentals.where((F.col("_i") >= bounds[k]) & (F.col("_i") < bounds[k + 1])).drop("_i")
        path = f"{folder}/part-{k}"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
        time.sleep(0.01)
    return paths


def test_location_stream_restart_equals_batch(spark, golden, tmp_path):
    src = tmp_path / "arrivals"
    src.mkdir()
    staged = _split_files(golden, str(tmp_path / "staged"))
    work = str(tmp_path / "work")
    source = streams.StreamSource(str(src), glob="*.parquet", max_files_per_trigger=1)
    vehicles, locations = golden[schemas.VEHICLES], golden[schemas.LOCATIONS]

    def arrive(k):
        for f in (tmp_path / "staged" / f"part-{k}").glob("*.parquet"):
            (src / f"{k}-{f.name}").write_bytes(f.read_bytes())

    arrive(0)
    streams.location_performance_streaming(spark, source, vehicles, locations, work, RUN_DATE)
    arrive(1)
    arrive(2)
    # Restart from the saved progress; the first file must not count twice.
    got = streams.location_performance_streaming(spark, source, vehicles, locations, work, RUN_DATE)
    fleet = validity.valid_rows(golden[schemas.RENTALS], validity.FLEET_RENTALS)
    want = kpis.location_performance(fleet, vehicles, locations, RUN_DATE)
    cols = want.columns
    assert _rows(got, cols) == _rows(want, cols)
    assert len(staged) == 3


def test_reject_stream_keeps_one_copy_across_batches(spark, golden, tmp_path):
    src = tmp_path / "arrivals"
    src.mkdir()
    _split_files(golden, str(tmp_path / "staged"), parts=2)
    for k in range(2):
        for f in (tmp_path / "staged" / f"part-{k}").glob("*.parquet"):
            (src / f"{k}-{f.name}").write_bytes(f.read_bytes())
    # The same rows arrive once more in a later file.
    for f in (tmp_path / "staged" / "part-1").glob("*.parquet"):
        (src / f"again-{f.name}").write_bytes(f.read_bytes())
    source = streams.StreamSource(str(src), glob="*.parquet", max_files_per_trigger=1)
    got = streams.reject_streaming(spark, source, str(tmp_path / "work"))
    assert sorted(r.rental_id for r in got.collect()) == ["R5", "R9"]


def test_landing_stream_lands_each_row_once(spark, golden, tmp_path):
    src = tmp_path / "arrivals"
    src.mkdir()
    _split_files(golden, str(tmp_path / "staged"), parts=2)
    work = str(tmp_path / "work")
    source = streams.StreamSource(str(src), glob="*.parquet", max_files_per_trigger=1)
    for k in range(2):
        for f in (tmp_path / "staged" / f"part-{k}").glob("*.parquet"):
            (src / f"{k}-{f.name}").write_bytes(f.read_bytes())
        landed = streams.landing_streaming(spark, source, work)
    assert landed.count() == golden[schemas.RENTALS].count()
    assert landed.where("rental_id = 'R8'").first().end_ts is None


def test_merge_store_skips_replayed_batch(spark, golden, tmp_path):
    store = inc.user_store(spark, str(tmp_path / "state"))
    renters = validity.valid_rows(golden[schemas.RENTERS], validity.CUSTOMER_RENTERS)
    rentals = golden[schemas.RENTALS]
    first, second = rentals.where("rental_id <= 'R4'"), rentals.where("rental_id > 'R4'")
    out = str(tmp_path / "kpi")
    inc.upsert_user_batch(store, 0, first, renters, out, RUN_DATE)
    inc.upsert_user_batch(store, 1, second, renters, out, RUN_DATE)
    got = inc.upsert_user_batch(store, 1, second, renters, out, RUN_DATE)  # replay after restart
    assert store.applied_batches() == [0, 1]
    want = kpis.user_transaction_summary(validity.valid_rows(rentals, validity.CUSTOMER_RENTALS),
                                         renters, RUN_DATE)
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_location_merge_keeps_exact_distinct_and_extremes(spark, golden, tmp_path):
    store = inc.location_store(spark, str(tmp_path / "state"))
    vehicles, locations = golden[schemas.VEHICLES], golden[schemas.LOCATIONS]
    rentals = golden[schemas.RENTALS]
    for i, rid in enumerate(["R1", "R2", "R3", "R4", "R5", "R6", "R7", "R8", "R9"]):
        batch = rentals.where(F.col("rental_id") == rid)
        got = inc.merge_location_batch(store, i, batch, vehicles, locations,
                                       str(tmp_path / "kpi"), RUN_DATE)
    fleet = validity.valid_rows(rentals, validity.FLEET_RENTALS)
    want = kpis.location_performance(fleet, vehicles, locations, RUN_DATE)
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_out_of_order_batch_is_refused(spark, golden, tmp_path):
    store = incremental.MergeStore(spark, str(tmp_path / "s"), incremental.USER_STATE)
    state = incremental.user_batch_state(golden[schemas.RENTALS])
    assert store.apply(5, state)
    try:
        store.apply(3, state)
    except ValueError:
        pass
    else:
        raise AssertionError("an older batch after a newer one must be refused")


def test_customer_streams_restart_keep_exact_distinct(spark, golden, tmp_path):
    src = tmp_path / "arrivals"
    src.mkdir()
    _split_files(golden, str(tmp_path / "staged"))
    renters = validity.valid_rows(golden[schemas.RENTERS], validity.CUSTOMER_RENTERS)
    source = streams.StreamSource(str(src), glob="*.parquet", max_files_per_trigger=1)
    work = str(tmp_path / "work")
    for k in range(3):
        for f in (tmp_path / "staged" / f"part-{k}").glob("*.parquet"):
            (src / f"{k}-{f.name}").write_bytes(f.read_bytes())
        overall = streams.overall_statistics_streaming(spark, source, renters, work, RUN_DATE)
    row = overall.first()
    # V1 arrives in every file, yet counts once; totals equal the batch query.
    assert (row.overall_total_transactions, row.overall_total_unique_users,
            row.overall_total_unique_vehicles_rented) == (6, 2, 4)
    assert row.overall_total_revenue == 480.0
    summary = streams.user_summary_streaming(spark, source, renters, work, RUN_DATE)
    want = kpis.user_transaction_summary(
        validity.valid_rows(golden[schemas.RENTALS], validity.CUSTOMER_RENTALS), renters, RUN_DATE)
    assert _rows(summary, want.columns) == _rows(want, want.columns)


def test_update_log_compaction_keeps_the_newest_rows(spark, golden, tmp_path):
    src = tmp_path / "arrivals"
    src.mkdir()
    _split_files(golden, str(tmp_path / "staged"))
    renters = validity.valid_rows(golden[schemas.RENTERS], validity.CUSTOMER_RENTERS)
    source = streams.StreamSource(str(src), glob="*.parquet", max_files_per_trigger=1)
    work = str(tmp_path / "work")
    for k in range(2):
        for f in (tmp_path / "staged" / f"part-{k}").glob("*.parquet"):
            (src / f"{k}-{f.name}").write_bytes(f.read_bytes())
    streams.user_summary_streaming(spark, source, renters, work, RUN_DATE)
    log = streams.UpdateLog(spark, f"{work}/log/user_totals", ("user_id",),
                            T.StructType.fromJson(spark.read.parquet(f"{work}/log/user_totals")
                                                  .drop("batch_id").schema.jsonValue()))
    before = sorted(log.latest().collect())
    assert log.compact() is not None
    assert sorted(log.latest().collect()) == before
    for f in (tmp_path / "staged" / "part-2").glob("*.parquet"):
        (src / f"2-{f.name}").write_bytes(f.read_bytes())
    got = streams.user_summary_streaming(spark, source, renters, work, RUN_DATE)
    want = kpis.user_transaction_summary(
        validity.valid_rows(golden[schemas.RENTALS], validity.CUSTOMER_RENTALS), renters, RUN_DATE)
    assert _rows(got, want.columns) == _rows(want, want.columns)


def test_merge_rewrites_only_touched_buckets(spark, golden, tmp_path):
    store = incremental.MergeStore(spark, str(tmp_path / "s"), incremental.USER_STATE, buckets=16)
    rentals = golden[schemas.RENTALS]
    store.apply(0, incremental.user_batch_state(rentals))
    first = dict(store._latest())
    store.apply(1, incremental.user_batch_state(rentals.where("user_id = 'U2'")))
    second = dict(store._latest())
    changed = [b for b in second if second[b] != first.get(b)]
    assert len(changed) == 1 and "/v=1/" in second[changed[0]]
    totals = {r.user_id: (r.amount_sum, r.n) for r in store.current().collect()}
    assert totals["U2"] == (2 * (15000 + 9000), 4)  # U2's two rentals, applied twice
    assert totals["U1"][1] == 4  # R1, R2, R7, R8 once; R9 has no amount and is not valid


def test_stored_table_follows_each_micro_batch(spark, golden, tmp_path, monkeypatch):
    _split_files(golden, str(tmp_path / "staged"))
    arrivals = tmp_path / "arrivals"
    arrivals.mkdir()
    for k in range(3):
        for f in (tmp_path / "staged" / f"part-{k}").glob("*.parquet"):
            (arrivals / f"{k}-{f.name}").write_bytes(f.read_bytes())
    stored, write = [], streams._publish

    def watched(session, table, work, name, run_date):
        result = write(session, table, work, name, run_date)
        stored.append(result.agg(F.sum("total_transactions_by_vehicle_type")).first()[0] or 0)
        return result

    monkeypatch.setattr(streams, "_publish", watched)
    source = streams.StreamSource(str(arrivals), glob="*.parquet", max_files_per_trigger=1)
    streams.vehicle_type_performance_streaming(
        spark, source, golden[schemas.VEHICLES], golden[schemas.LOCATIONS], str(tmp_path / "work"), RUN_DATE)
    assert len(stored) == 3 and stored == sorted(stored) and stored[0] < stored[-1]


def test_empty_text_stays_apart_from_null_and_files_are_merged_in_batches(spark, golden, tmp_path):
    # Branches without a city: one holds empty text, one holds null (made up for this test).
    ids = [r[0] for r in golden[schemas.LOCATIONS].select("location_id").orderBy("location_id").limit(2).collect()]
    locations = golden[schemas.LOCATIONS].withColumn(
        "city", F.when(F.col("location_id") == ids[0], "").when(F.col("location_id") != ids[1], F.col("city")))
    golden[schemas.RENTALS].repartition(6).write.parquet(str(tmp_path / f"{schemas.RENTALS}.parquet"))
    locations.write.parquet(str(tmp_path / f"{schemas.LOCATIONS}.parquet"))
    golden[schemas.VEHICLES].write.parquet(str(tmp_path / f"{schemas.VEHICLES}.parquet"))
    fleet = validity.valid_rows(golden[schemas.RENTALS], validity.FLEET_RENTALS)
    want = kpis.location_performance(fleet, golden[schemas.VEHICLES], locations, RUN_DATE)
    cities = {r.pickup_city for r in want.collect()}
    assert "" in cities and None in cities
    for query in (inc.location_kpi_incremental_merge, streams.location_performance_stream):
        assert _rows(query(spark, str(tmp_path), RUN_DATE), want.columns) == _rows(want, want.columns)
    rentals = spark.read.parquet(str(tmp_path / f"{schemas.RENTALS}.parquet"))
    batches = inc.file_batches(rentals)
    assert 1 < len(batches) <= inc.MERGES
    assert sum(b.count() for b in batches) == rentals.count()


def test_single_file_is_merged_in_several_batches(spark, tmp_path):
    rows = [(str(n % 50), str(n % 7)) for n in range(60)]
    spark.createDataFrame(rows, "rental_id string, user_id string").coalesce(1).write.parquet(f"{tmp_path}/rentals")
    rentals = spark.read.parquet(f"{tmp_path}/rentals")
    batches = [[tuple(r) for r in b.collect()] for b in inc.rental_batches(rentals, f"{tmp_path}/work")]
    assert len(batches) == inc.MERGES and all(batches)
    assert sorted(r for b in batches for r in b) == sorted(rows)


def test_merges_start_from_batches_without_usable_rentals(spark, golden, tmp_path):
    vehicles, locations = golden[schemas.VEHICLES], golden[schemas.LOCATIONS]
    renters = validity.valid_rows(golden[schemas.RENTERS], validity.CUSTOMER_RENTERS)
    rentals = golden[schemas.RENTALS]
    places, users = inc.location_store(spark, str(tmp_path / "l")), inc.user_store(spark, str(tmp_path / "u"))
    for batch_id, batch in enumerate([rentals.limit(0), rentals.where("rental_id = 'R9'"), rentals]):
        table = inc.merge_location_batch(places, batch_id, batch, vehicles, locations, str(tmp_path / "kpi"), RUN_DATE)
        summary = inc.upsert_user_batch(users, batch_id, batch, renters, str(tmp_path / "kpi"), RUN_DATE)
        assert (table.count(), summary.count()) == ((4, 2) if batch_id == 2 else (0, 0))


def test_merge_queries_of_an_empty_rental_table(spark, golden, golden_folder, tmp_path):
    for name, df in golden.items():
        (df.limit(0) if name == schemas.RENTALS else df).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert inc.location_kpi_incremental_merge(spark, str(tmp_path), RUN_DATE).count() == 0
    assert inc.user_summary_upsert(spark, str(tmp_path), RUN_DATE).count() == 0
