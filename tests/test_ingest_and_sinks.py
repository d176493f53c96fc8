"""CSV ingest, required-column checks and reject files read back exactly."""

from __future__ import annotations

from pathlib import Path

import pytest

from hirelens import schemas
from hirelens.operators import validity
from hirelens.plans import jobs
from hirelens.sinks import files
from hirelens.sources import checks
from hirelens.sources.tables import InputPaths, read_table


def _write_text(path, text):
    path.write_text(text)
    return str(path)


def test_csv_binds_columns_by_header_name(spark, tmp_path):
    # Columns in a different order than declared; the amount 'abc' does not parse.
    text = ("total_amount,rental_id,user_id,vehicle_id,rental_start_time,rental_end_time,"
            "pickup_location,dropoff_location\n"
            "12.50,R1,U1,V1,2024-01-01 10:00:00,2024-01-01 11:00:00,1,2\n"
            "abc,R2,U2,V2,2024-01-01 10:00:00,2024-01-01 11:00:00,1,2\n")
    path = _write_text(tmp_path / "rentals.csv", text)
    rows = {r.rental_id: r for r in read_table(spark, path, schemas.RENTALS, "csv").collect()}
    assert rows["R1"].total_amount == pytest.approx(12.5)
    assert rows["R1"].pickup_location == 1 and rows["R1"].user_id == "U1"
    assert rows["R2"].total_amount is None
    assert read_table(spark, path, schemas.RENTALS, "csv").columns == schemas.RENTAL_SCHEMA.fieldNames()


def test_missing_required_column_stops_job_before_writing(spark, tmp_path):
    # The renters file lacks is_active, which the customer job requires.
    renters = _write_text(tmp_path / "renters.csv",
                          "user_id,first_name,last_name,email,creation_date\nU1,A,B,a@x,2020-01-01\n")
    rentals = _write_text(tmp_path / "rentals.csv",
                          "rental_id,user_id,vehicle_id,total_amount\nR1,U1,V1,10.00\n")
    out = tmp_path / "out"
    with pytest.raises(checks.MissingColumnError) as err:
        jobs.customer_kpi_job(spark, jobs.CustomerInputs(renters, rentals, "csv"),
                              str(out), str(tmp_path / "rej"), "2024-02-01")
    assert err.value.dataset == "renters" and err.value.column == "is_active"
    assert not out.exists() and not (tmp_path / "rej").exists()


def test_header_check_rows(spark, golden_folder):
    rows = checks.header_check_rows(spark, InputPaths.from_folder(golden_folder)).collect()
    assert len(rows) == 23 and all(r.present for r in rows)


def test_schema_conformance_reports_retyped_column(spark, tmp_path, golden):
    folder = tmp_path / "inputs"
    for name, df in golden.items():
        if name == schemas.LOCATIONS:
            df = df.withColumn("zip_code", df.zip_code.cast("string"))
        df.write.parquet(str(folder / f"{name}.parquet"))
    rows = {(r.dataset, r.column_name): r for r in
            checks.schema_conformance_rows(spark, InputPaths.from_folder(str(folder))).collect()}
    assert rows[(schemas.LOCATIONS, "zip_code")].found_type == "string"
    assert not rows[(schemas.LOCATIONS, "zip_code")].matches
    assert sum(not r.matches for r in rows.values()) == 1


def test_reject_csv_round_trip_keeps_text(spark, tmp_path):
    # Made-up renter rows with surrounding spaces, an empty email and a null.
    rows = [(" U1", "Ann ", "Lee", "", None, None, None, "2020-01-01", None),
            ("U2", None, "Kim", " x@y ", None, None, None, "2020-01-02", 1)]
    df = spark.createDataFrame(rows, schemas.RENTER_SCHEMA)
    rejects = validity.rejected_rows(df, validity.CUSTOMER_RENTERS)
    path = files.latest_reject_path(str(tmp_path), "users")
    files.write_csv(rejects, path)
    back = files.read_csv(spark, path, schemas.RENTER_SCHEMA)
    assert sorted(back.collect()) == sorted(rejects.collect())


def test_dated_rejects_keep_other_dates(spark, tmp_path, golden):
    base = str(tmp_path / "rejects")
    args = (golden[schemas.RENTALS], golden[schemas.VEHICLES], golden[schemas.LOCATIONS], base)
    jobs.write_fleet_rejects(*args, "2024-01-01")
    jobs.write_fleet_rejects(*args, "2024-01-02")
    jobs.write_fleet_rejects(*args, "2024-01-02")
    for day in ("2024-01-01", "2024-01-02"):
        back = files.read_csv(spark, f"{base}/rentals/{day}", schemas.RENTAL_SCHEMA)
        assert back.count() == 2


def test_rentals_stored_as_several_files_are_streamed(spark, golden, golden_folder, tmp_path):
    from hirelens import schemas
    from hirelens.streaming.streams import table_source

    golden[schemas.RENTALS].repartition(3).write.parquet(str(tmp_path / f"{schemas.RENTALS}.parquet"))
    query = (table_source(str(tmp_path)).read(spark).writeStream.format("memory").queryName("landed")
             .option("checkpointLocation", str(tmp_path / "progress")).trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("landed").count() == golden[schemas.RENTALS].count()


def test_text_with_line_breaks_survives_csv(spark, tmp_path):
    from hirelens.sinks.files import read_csv, write_csv

    rows = spark.createDataFrame([("a\nb", "x"), ("", None)], "one string, two string")
    write_csv(rows, str(tmp_path / "rows"))
    assert sorted(read_csv(spark, str(tmp_path / "rows"), rows.schema).collect(), key=str) == sorted(rows.collect(), key=str)


def test_large_and_infinite_amounts_count(spark, golden):
    from pyspark.sql import functions as F

    from hirelens.functions.money import cents, cents_to_double

    amounts = spark.createDataFrame([(2e10,), (50.0,)], "a double")
    assert amounts.select(cents_to_double(F.sum(cents("a")))).first()[0] == 20000000050.0


def test_csv_amounts_keep_their_cents(spark, tmp_path):
    from hirelens.functions.money import cents
    from hirelens.sources.tables import read_table
    path = tmp_path / "rentals.csv"
    path.write_text("rental_id,total_amount\nR1,200000.01\n")  # made up for this test
    assert read_table(spark, str(path), schemas.RENTALS, "csv").select(cents("total_amount")).first()[0] == 20000001


def test_many_small_folders_are_written_by_several_tasks(spark, tmp_path):
    """Made-up places: little data, but every place is a folder of its own."""
    rows = spark.range(40).selectExpr("concat('S', id % 4) AS state", "concat('C', id) AS city", "id AS amount")
    target = files.write_date_partitioned(rows, str(tmp_path), "execution_date", "2024-01-01", ("state", "city"), True)
    written = [p.name.split("-")[1] for p in Path(target).rglob("part-*.parquet")]
    assert len(written) == 40 and len(set(written)) > 1
