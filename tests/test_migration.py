"""Warehouses of the original layout become warehouses of the present one."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.plans import migration, warehouse
from starmart.plans.arrivals import DIMENSION_NAMES

CLIPPED = 2**31 - 1
# Made-up rows: id, admission number, citizenship, and the late arrival date.
ROWS = [
    (1, CLIPPED, 101.0, dt.date(2016, 12, 31)),
    (1, CLIPPED, 101.0, dt.date(2016, 12, 31)),
    (2, CLIPPED, 101.5, dt.date(2016, 12, 31)),
    (3, CLIPPED, None, dt.date(2017, 1, 1)),
    (4, 77, 103.0, None),
]
RECORDS = [(1.0, 5e10), (1.0, 5e10), (2.0, 6e10), (2.0, 7e10), (4.0, 8e10)]
DIMENSIONS = {
    "demographics": ("demo_state_code string, demo_state string, demo_median_age string", [("NY", "New York", "36.5")]),
    "airports": ("airport_identifiant string, airport_local_code string", [("KJFK", "JFK")]),
    "airlines": ("airline_id int, airline_tata string", [(24, "AA")]),
    "countries": ("country_code string", [("101",), (None,)]),
    "visa": ("visa_code string, visa_name string", [("2", "Pleasure")]),
    "mode": ("mode_code int, mode_name string", [(1, "Air")]),
}


@pytest.fixture()
def old(spark, scratch):
    root = f"{scratch}/old"
    rows = spark.createDataFrame(ROWS, "immigration_id int, immigration_admission_number int, immigration_country_cit double, immigration_arrival_date date")
    departure = F.date_add("immigration_arrival_date", 40)
    fact = rows.select(
        "*",
        F.lit("JFK").alias("immigration_country_port"),
        F.lit("NY").alias("immigration_country_state"),
        F.lit("AA").alias("immigration_airline"),
        F.lit(2).alias("immigration_visa_code"),
        F.lit(1.0).alias("immigration_arrival_mode"),
        F.lit(101.0).alias("immigration_country_origin"),
        F.lit("D/S").alias("immigration_expiration_data"),
        F.lit(1980).alias("bird_year"),
        departure.alias("immigration_departure_date"),
        F.year(departure).alias("immigration_departure_month"),
        F.month(departure).alias("immigration_departure_year"),
    )
    fact.write.partitionBy("immigration_arrival_date").parquet(f"{root}/immigration")
    for name, (schema, values) in DIMENSIONS.items():
        spark.createDataFrame(values, schema).write.parquet(f"{root}/{name}")
    return root


def test_a_stopped_migration_is_repeated_and_ends_once(spark, old, scratch, monkeypatch):
    new = f"{scratch}/new"
    records = spark.createDataFrame(RECORDS, "cicid double, admnum double")
    countries = spark.createDataFrame([(101, "Albania"), (103, "Austria"), (None, "Unknown")], "country_code int, country_name string")
    with monkeypatch.context() as stopped:
        stopped.setattr(warehouse, "audit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            migration.migrate(spark, old, new, records, countries)
    for source in (old, old, new):
        fact = migration.migrate(spark, source, new, records, countries)
        found = fact.select(
            "immigration_id",
            "immigration_admission_number",
            "immigration_country_cit",
            "immigration_arrival_date",
            "immigration_departure_date",
            "immigration_departure_month",
            "immigration_departure_year",
        )
        first, second = dt.date(2016, 4, 1), dt.date(2016, 4, 2)
        left, left_later = dt.date(2016, 5, 11), dt.date(2016, 5, 12)
        assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == [
            (1, 50_000_000_000, 101, first, left, 5, 2016),
            (1, 50_000_000_000, 101, first, left, 5, 2016),
            (2, None, None, first, left, 5, 2016),
            (3, None, None, second, left_later, 5, 2016),
            (4, 77, 103, None, None, None, None),
        ]
        assert {(r.immigration_expiration_raw, r.birth_year) for r in fact.collect()} == {("D/S", 1980)}
    dims = warehouse.read_dimensions(spark, new)
    assert set(dims) == set(DIMENSION_NAMES)
    assert {tuple(r) for r in dims["countries"].collect()} == {(101, "Albania"), (None, "Unknown")}
    assert dims["airports"].first().airport_ident == "KJFK" and dims["airlines"].first().airline_iata == "AA"
    assert dims["demographics"].first().demo_median_age == 36.5


def test_another_warehouse_is_not_overwritten(spark, old, scratch):
    spark.createDataFrame([(1, "Air")], "mode_code int, mode_name string").write.parquet(f"{scratch}/other/mode")
    with pytest.raises(FileExistsError):
        migration.migrate(spark, old, f"{scratch}/other", spark.createDataFrame([], "cicid double, admnum double"), None)
