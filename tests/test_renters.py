"""Renter scores and retention: ties, null dates, idle months and plans without single-task windows."""

from __future__ import annotations

import random

from hirelens import schemas
from hirelens.operators import renters


def _rentals(spark, rows):
    """Complete rentals from (user, start, amount)."""
    return spark.createDataFrame([(f"R{i}", u, "V1", s, s, 1, 1, a) for i, (u, s, a) in enumerate(rows)],
                                 schemas.RENTAL_SCHEMA)


def _users(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "user_id string")


def test_scores_equal_their_definition(spark):
    rng = random.Random(3)
    rows = [(f"U{rng.randrange(40)}", f"2024-{rng.randrange(1, 13):02d}-03 10:00:00",
             float(rng.choice([5, 10, 10.01, 250000, -20]))) for _ in range(200)]
    rows += [("U50", "no date", 10.0), ("U51", "no date", 10.0), ("U52", "2024-05-03 10:00:00", 10.0)]
    known = sorted({u for u, _, _ in rows} - {"U7"})
    got = {r.user_id: r for r in renters.value_scores(_rentals(spark, rows), _users(spark, *known, "U1", "U0x")).collect()}
    assert sorted(got) == known
    facts = {}
    for user in known:
        mine = [(s, a) for u, s, a in rows if u == user]
        facts[user] = (max((s[:10] for s, _ in mine if s != "no date"), default=""), len(mine),
                       round(sum(a for _, a in mine) * 100))
    for user in known:
        want = [1 + 5 * sum(f[k] < facts[user][k] for f in facts.values()) // len(known) for k in range(3)]
        row = got[user]
        assert [row.recency_score, row.frequency_score, row.spending_score] == want
        assert (str(row.last_rental_date or ""), row.rental_count, round(row.total_spending * 100)) == facts[user]
    assert got["U50"].recency_score == got["U51"].recency_score == 1


def test_scores_rank_without_a_single_task_window(spark):
    plan = renters.value_scores(_rentals(spark, [("U1", "2024-01-01 00:00:00", 1.0)]), _users(spark, "U1")) \
        ._jdf.queryExecution().executedPlan().toString()
    assert "Window" in plan
    assert "SinglePartition, ENSURE_REQUIREMENTS" not in plan.split("Window")[-1]
    for line in plan.splitlines():
        if "+- Window" in line or ":- Window" in line:
            assert "measure" in line.rsplit("], [", 2)[-2], line


def test_cohorts_list_idle_months(spark):
    rows = [("U1", "2024-01-05 00:00:00", 1.0), ("U1", "2024-03-05 00:00:00", 1.0),
            ("U1", "2024-03-09 00:00:00", 1.0), ("U2", "2024-01-31 23:59:59", 1.0), ("U3", "2023-12-01 00:00:00", 1.0),
            ("U4", "2025-01-01 00:00:00", 1.0), ("U2", "not-a-time", 1.0)]
    got = [tuple(r) for r in renters.retention_cohorts(_rentals(spark, rows), _users(spark, "U1", "U1", "U2", "U3"))
           .orderBy("cohort_month", "months_since_first").collect()]
    assert got == [
        ("2023-12", 0, 1, 1, 1.0), ("2023-12", 1, 1, 0, 0.0), ("2023-12", 2, 1, 0, 0.0), ("2023-12", 3, 1, 0, 0.0),
        ("2024-01", 0, 2, 2, 1.0), ("2024-01", 1, 2, 0, 0.0), ("2024-01", 2, 2, 1, 0.5)]


def test_no_rentals(spark):
    none = spark.createDataFrame([], schemas.RENTAL_SCHEMA)
    assert renters.value_scores(none, _users(spark, "U1")).count() == 0
    assert renters.retention_cohorts(none, _users(spark, "U1")).count() == 0
