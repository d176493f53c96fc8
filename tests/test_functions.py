"""Column functions: presence, time parsing and cents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hirelens import schemas
from hirelens.functions import cents, is_present, parse_rental_time
from hirelens.functions.times import duration_hours
from hirelens.operators import validity


def test_parse_accepts_only_the_rental_time_form(spark):
    # Made-up time texts: valid forms, then forms that must not parse.
    texts = ["2024-03-10 01:30:00", "2024-03-10T03:30:00", "2024-03-10 03:30:00.000",
             "not-a-time", "N/A", "10/03/2024 01:30", "2024-03-10", "2024-02-30 10:00:00",
             " 2024-03-10 01:30:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.ts for r in df.select(parse_rental_time("s").alias("ts")).collect()]
    assert got[:3] != [None, None, None] and all(v is not None for v in got[:3])
    assert all(v is None for v in got[3:])


def test_durations_do_not_depend_on_the_session_zone(spark):
    # Across the US daylight-saving change of 2024-03-10 the wall-clock span is 2 hours.
    df = spark.createDataFrame([("2024-03-10 01:30:00", "2024-03-10 03:30:00")], "a string, b string")
    expr = duration_hours(parse_rental_time("a"), parse_rental_time("b")).alias("h")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        in_new_york = df.select(expr).first().h
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert in_new_york == 2.0 == df.select(expr).first().h


def test_space_only_text_is_present_empty_text_is_not(spark):
    df = spark.createDataFrame([(" ",), ("",), (None,), ("x",)], "v string")
    got = [r.p for r in df.select(is_present("v", schemas.RENTAL_SCHEMA["rental_id"].dataType)
                                  .alias("p")).collect()]
    assert got == [True, False, False, True]


def test_nan_amount_is_rejected_and_cents_round_half_up(spark):
    rows = [("R1", "U1", "V1", "2024-01-01 00:00:00", "2024-01-01 01:00:00", 1, 1, float("nan")),
            ("R2", "U1", "V1", "2024-01-01 00:00:00", "2024-01-01 01:00:00", 1, 1, 19.99)]
    df = spark.createDataFrame(rows, schemas.RENTAL_SCHEMA)
    rejected = validity.rejected_rows(df, validity.FLEET_RENTALS).collect()
    assert [r.rental_id for r in rejected] == ["R1"]
    assert df.where("rental_id = 'R2'").select(cents("total_amount").alias("c")).first().c == 1999
    assert df.select(cents(F.lit(float("inf")).cast("float")).alias("c")).first().c == float("inf")
    assert df.select(cents(F.lit(2e10).cast("double")).alias("c")).first().c == 2e12
    assert df.select(cents(F.lit(float("nan"))).alias("c")).first().c is None


def test_run_date_defaults_to_today_in_utc():
    from hirelens.session import check_run_date
    assert check_run_date(None) == dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d")
    assert check_run_date("2024-02-29") == "2024-02-29"
