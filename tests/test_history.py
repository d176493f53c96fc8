"""The stored rental history: any split into deliveries and any replay give the same rows."""

from __future__ import annotations

import pytest

from hirelens import schemas
from hirelens.plans import published, reports
from hirelens.streaming import history, streams

STORED = [("R1", 1.0), ("R2", 2.0), ("R2", 2.0), ("R3", 3.0), (None, 4.0), (None, 4.0), ("r1", 5.0)]
CHANGES = [  # change_no, change_type, rental_id, amount
    (1, "upsert", "R1", 10.0), (2, " Cancel ", "R2", None), (3, "upsert", "R4", 40.0), (4, "cancel", "R4", None),
    (5, "UPSERT", "R4", 41.0), (6, "hold", "R3", 99.0), (7, None, "R3", 99.0), (8, "upsert", None, 99.0),
    (9, "upsert", "", 99.0), (10, "cancel", "R9", None), (11, "upsert", "R1", None)]
EXPECTED = [("R1", None), ("R3", 3.0), ("R4", 41.0), (None, 4.0), (None, 4.0), ("r1", 5.0)]


def _rentals(spark):
    return spark.createDataFrame([(r, None, None, None, None, None, None, a) for r, a in STORED], schemas.RENTAL_SCHEMA)


def _changes(spark, rows):
    return spark.createDataFrame([(n, 1, None, kind, r, None, None, None, None, None, None, a)
                                  for n, kind, r, a in rows], schemas.CHANGE_SCHEMA)


def _rows(df):
    return sorted(((r.rental_id, r.total_amount) for r in df.collect()), key=str)


@pytest.mark.parametrize("sizes", [(11,), (1,) * 11, (4, 7), (3, 0, 8)])
def test_result_does_not_depend_on_the_split(spark, tmp_path, sizes):
    stored = history.RentalHistory(spark, _rentals(spark), str(tmp_path))
    done = 0
    for delivery, size in enumerate(sizes):
        stored.deliver(_changes(spark, CHANGES[done:done + size]), delivery)
        done += size
    assert _rows(stored.current()) == sorted(EXPECTED, key=str)
    assert sorted(r.change_no for r in stored.quarantined().collect()) == [6, 7, 8, 9]


def test_replays_and_compaction_change_nothing(spark, tmp_path):
    stored = history.RentalHistory(spark, _rentals(spark), str(tmp_path))
    stored.deliver(_changes(spark, CHANGES[:6]), 0)
    stored.deliver(_changes(spark, CHANGES[6:]), 1)
    stored.deliver(_changes(spark, CHANGES[6:]), 1)  # stopped before its progress was saved
    stored.changes.compact()
    stored.deliver(_changes(spark, CHANGES[:6]), 2)  # an old delivery sent again
    assert _rows(stored.current()) == sorted(EXPECTED, key=str)


def test_stream_continues_from_saved_progress(spark, tmp_path):
    source = streams.StreamSource(str(tmp_path / "arrivals"), max_files_per_trigger=1, table=schemas.CHANGES)
    for first, last in ((0, 4), (4, 11)):
        _changes(spark, CHANGES[first:last]).coalesce(1).write.mode("append").parquet(source.path)
        stored = history.update_history(spark, _rentals(spark), source, str(tmp_path / "work"))
    assert _rows(stored.current()) == sorted(EXPECTED, key=str)


def test_restated_revenue_adds_up(spark, data_dir):
    report = published.kpi_restatement_report(spark, str(data_dir / "sf0.001"), "2026-01-31", "2026-02-01").collect()
    cents = [[round(r[c] * 100) for r in report] for c in ("revenue_before", "revenue_after", "revenue_change")]
    assert sum(cents[1]) - sum(cents[0]) == sum(cents[2]) != 0


def test_unchanged_and_missing_locations(spark):
    schema = schemas.LOCATION_PERFORMANCE_SCHEMA

    def snapshot(*rows):
        return spark.createDataFrame([(s, None, "d", i, None, a, n) + (None,) * 5 for s, i, a, n in rows], schema)

    got = {(r.pickup_state, r.location_id): tuple(r)[4:] for r in reports.location_restatement(
        snapshot((None, 1, 10.1, 2), ("TX", 2, 5.0, 1)), snapshot((None, 1, 10.1, 2), ("", 1, 0.3, 1))).collect()}
    assert got == {(None, 1): (10.1, 10.1, 0.0, 2, 2), ("TX", 2): (5.0, 0.0, -5.0, 1, 0), ("", 1): (0.0, 0.3, 0.3, 0, 1)}


def test_rows_of_a_delivery_are_dealt_to_tasks_before_they_are_sorted(spark):
    plan = history.newest_changes(_changes(spark, CHANGES))._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.rindex("Exchange hashpartitioning(rental_id"):]
    assert "Aggregate" not in below and "Sort" not in below
