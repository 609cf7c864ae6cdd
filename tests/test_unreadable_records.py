"""CSV files with faulty records. All records below are made up for the test."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from ridefold import jobs
from ridefold.plans import layers
from ridefold.schemas import RIDERS_RAW, TRIP_FILE

RUN = dt.date(2026, 7, 10)
HEADER = ",".join(TRIP_FILE.fieldNames())
GOOD = '1,10,20,"Kochi, ""MG"" Road",HYD,2026-06-01 08:00:00,,10.0,100.0, completed ,UPI,2026-06-01 08:30:00'
FAULTY = {
    "2,10,20,Kochi, MG Road,HYD,2026-06-01 08:00:00,,10.0,100.0,completed,UPI,2026-06-01 08:30:00": "extra_fields",
    GOOD + ",": "extra_fields",
    ',10,20,"a, b",HYD,2026-06-01 08:00:00,,10.0,100.0': "missing_fields",
    "x": "missing_fields",
    '3,10,20,"a, b",HYD,2026-06-01 08:00:00,,1234.5 km,100.0,completed,UPI,': "bad_value",
    "3.5,10,20,é,HYD,,,1,100.0,completed,UPI,": "bad_value",
}


def write(folder, name, *lines):
    (folder / name).write_text("\n".join(lines) + "\n")


def test_a_faulty_record_costs_only_itself(spark, tmp_path):
    tables = jobs.new_tables(spark, "faulty")
    write(tmp_path, "trips_day_1_000.csv", HEADER, GOOD, *FAULTY, GOOD, "x")
    write(tmp_path, "trips_day_2_000.csv", HEADER, GOOD)
    write(tmp_path, "trips_day_3_000.csv", HEADER, "x")
    for _ in range(2):
        rows = layers.ingest_trip_files(tables, str(tmp_path), RUN).collect()
        assert Counter((r.File_Name, r.Trip_ID, r.Pickup_City, r.Fare_Amount, r.Load_Date) for r in rows) == Counter(
            [(f"trips_day_{d}_000.csv", 1, 'Kochi, "MG" Road', 100.0, RUN) for d in (1, 1, 2)])
        aside = Counter(tuple(r) for r in tables.read("bronze", layers.UNREADABLE).select("File_Name", "Reason", "Record").collect())
        assert aside == Counter([*(("trips_day_1_000.csv", why, text) for text, why in FAULTY.items()),
                                 ("trips_day_1_000.csv", "missing_fields", "x"), ("trips_day_3_000.csv", "missing_fields", "x")])


@pytest.mark.parametrize("header", [",".join(reversed(TRIP_FILE.fieldNames())), HEADER.rsplit(",", 1)[0], GOOD])
def test_a_wrong_header_still_fails(spark, tmp_path, header):
    write(tmp_path, "trips_day_1_000.csv", header, GOOD)
    with pytest.raises(Exception, match="CSV header"):
        layers.ingest_trip_files(jobs.new_tables(spark, "header"), str(tmp_path), RUN)


def test_a_new_snapshot_replaces_the_faults_of_the_last_one(spark, tmp_path):
    tables, header = jobs.new_tables(spark, "snapshot"), ",".join(RIDERS_RAW.fieldNames())
    good = "10,Asha,Delhi,4.5,Yes,2023-01-10,2024-01-01 00:00:00"
    load = lambda: layers.ingest_snapshot(tables, str(tmp_path), "riders_full.csv", "riders_raw", RIDERS_RAW, RUN).count()
    write(tmp_path, "riders_full.csv", header, good, good.replace("4.5", "good"))
    assert load() == 1 and tables.read("bronze", layers.UNREADABLE).count() == 1
    write(tmp_path, "riders_full.csv", header, good, good)
    assert load() == 2 and tables.read("bronze", layers.UNREADABLE).count() == 0
