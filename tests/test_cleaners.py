"""Edge cases of the parsers and the seven cleaners, on small rows built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from starmart.functions import parse
from starmart.plans import arrivals
from starmart.plans.arrivals import ARRIVAL_RECORDS_SCHEMA, LEGACY_EPOCH


def _records(spark, rows: list[dict]):
    """Arrival records with every declared column; unspecified fields are NULL."""
    names = [f.name for f in ARRIVAL_RECORDS_SCHEMA.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ARRIVAL_RECORDS_SCHEMA)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_int_and_decimal_text(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame(
            [(" 12 ",), ("+7",), ("-3",), ("1.5",), ("abc",), ("99999999999",), ("",), (None,), ("1.0",), (".5",), ("1e3",)],
            "s string",
        )
        got = df.select(
            parse.parse_int_text("s").alias("i"),
            parse.parse_decimal_text("s").alias("d"),
            parse.decimal_text_to_int("s").alias("m"),
        ).collect()
        assert [r.i for r in got] == [12, 7, -3, None, None, None, None, None, None, None, None]
        assert [r.d for r in got] == [12.0, 7.0, -3.0, 1.5, None, 99999999999.0, None, None, 1.0, 0.5, None]
        assert [r.m for r in got] == [12, 7, -3, 1, None, None, None, None, 1, 0, None]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_double_casts_never_raise(spark, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = spark.createDataFrame([(55000000000.0,), (float("nan"),), (1e30,), (101.5,), (-3.7,), (None,)], "x double")
        got = df.select(
            parse.truncate_to("x", "bigint").alias("b"),
            parse.truncate_to("x", "int").alias("i"),
            parse.whole_to_int("x").alias("w"),
        ).collect()
        assert [r.b for r in got] == [55000000000, None, None, 101, -3, None]
        assert [r.i for r in got] == [None, None, None, 101, -3, None]
        assert [r.w for r in got] == [None, None, None, None, None, None]
        whole = spark.createDataFrame([(101.0,), (-4.0,)], "x double").select(parse.whole_to_int("x")).collect()
        assert [r[0] for r in whole] == [101, -4]
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")


def test_day_offsets_and_epochs(spark):
    raw = _records(spark, [{"cicid": 1.0, "arrdate": 20545.0, "depdate": 20575.0}, {"cicid": 2.0, "arrdate": 1e12}])
    fixed = arrivals.clean_arrivals(raw).orderBy("immigration_id").collect()
    assert fixed[0].immigration_arrival_date == dt.date(2016, 4, 1)
    assert (fixed[0].immigration_departure_year, fixed[0].immigration_departure_month) == (2016, 5)
    assert fixed[1].immigration_arrival_date is None and fixed[1].immigration_departure_date is None
    legacy = arrivals.clean_arrivals(raw, LEGACY_EPOCH).orderBy("immigration_id").first()
    assert legacy.immigration_arrival_date == dt.date(2016, 12, 31)


def test_clean_arrivals_keeps_every_row_and_nulls_bad_values(spark):
    rows = [
        {"cicid": 7.0, "admnum": 55000000000.0, "i94res": 101.0, "i94visa": 2.0, "i94port": "aoi "},
        {"cicid": 7.0, "admnum": 55000000000.0, "i94res": 101.0, "i94visa": 2.0, "i94port": "aoi "},
        {"cicid": 8.0, "admnum": float("nan"), "i94res": 101.5, "i94mode": 7.0, "count": 1.0},
    ]
    out = arrivals.clean_arrivals(_records(spark, rows))
    assert out.columns == arrivals.FACT_COLUMNS
    got = out.orderBy("immigration_id").collect()
    assert len(got) == 3
    assert got[0].immigration_admission_number == 55000000000
    assert got[0].immigration_country_port == "aoi "
    assert got[2].immigration_admission_number is None
    assert got[2].immigration_country_origin is None
    assert got[2].immigration_arrival_mode == 7


def test_clean_demographics_fill_parse_and_dedup(spark):
    cols = arrivals.CITY_DEMOGRAPHICS_SCHEMA
    base = dict(City="Alpha", State="State A", Median_Age="30.5", Male_Population="10", Female_Population="11",
                Total_Population="100", Number_of_Veterans="1", Foreign_born="2", Average_Household_Size="2.5",
                State_Code="SA", Race="Category A", Count="40")
    rows = [
        base,
        {**base, "Female_Population": "99"},
        {**base, "City": "Beta", "Total_Population": None},
        {**base, "City": "Gamma", "Total_Population": "abc"},
        {**base, "City": "Delta", "Count": "12.5", "Median_Age": None},
    ]
    df = spark.createDataFrame([tuple(r[f.name] for f in cols.fields) for r in rows], cols)
    got = {r.demo_city: r for r in arrivals.clean_demographics(df).collect()}
    assert len(got) == 4
    assert got["Alpha"].demo_other_races_count == 60
    assert got["Beta"].demo_other_races_count == -40
    assert got["Gamma"].demo_total_population is None and got["Gamma"].demo_other_races_count is None
    assert got["Delta"].demo_race_count is None and got["Delta"].demo_median_age == 0.0


def test_clean_airports_filters_and_region(spark):
    cols = arrivals.AIRPORT_CODES_SCHEMA
    def row(ident, typ, country, region, elev="-200"):
        return (ident, typ, "n", elev, "NA", country, region, "m", "g", None, f"L{ident}", "-70.5, 40.25")
    df = spark.createDataFrame(
        [
            row("1", "small_airport", "US", "US-CA"),
            row("2", "large_airport", "US", "US-U-A"),
            row("3", "medium_airport", "US", "US", "x"),
            row("4", "small_airport", "us", "US-CA"),
            row("5", "heliport", "US", "US-CA"),
            row("6", None, "US", "US-CA"),
        ],
        cols,
    )
    got = {r.airport_ident: r for r in arrivals.clean_airports(df).collect()}
    assert set(got) == {"1", "2", "3"}
    assert got["1"].airport_region_country == "CA" and got["1"].airport_elevation_ft == -200.0
    assert got["2"].airport_region_country == "U-"
    assert got["3"].airport_region_country == "" and got["3"].airport_elevation_ft is None


def test_clean_airlines_ids_and_codes(spark):
    df = spark.createDataFrame(
        [(-1, "a", "\\N", "X1", "c", "k", "N", "Y"), (1, "b", "\\N", "X2", "c", "k", "N", "Y"),
         (None, "c", "\\N", "X3", "c", "k", "N", "Y"), (2, "d", "\\N", "", "c", "k", "N", "N"),
         (3, "e", "\\N", None, "c", "k", "N", "Y"), (4, "f", "\\N", "\\N", "c", "k", "N", "Y"),
         (5, "g", "\\N", "-", "c", "k", "N", "Y"), (5, "g", "other alias", "-", "c", "k", "N", "Y")],
        arrivals.AIRLINE_REGISTER_SCHEMA,
    )
    got = sorted((r.airline_id, r.airline_iata) for r in arrivals.clean_airlines(df).collect())
    assert got == [(2, ""), (4, "\\N"), (5, "-")]


def test_small_dimensions(spark):
    countries = spark.createDataFrame([("101", "ALBANIA"), (" 582 ", "MEXICO, NORTH"), ("x", "VOID - A"), ("101", "ALBANIA")], "code string, country_name string")
    assert sorted(arrivals.clean_countries(countries).collect(), key=str) == sorted(
        [Row(country_code=101, country_name="ALBANIA"), Row(country_code=582, country_name="MEXICO, NORTH"),
         Row(country_code=None, country_name="VOID - A")], key=str)
    modes = spark.createDataFrame([("1.0", "Air"), ("9.0", "Unknown"), ("1.0", "Air"), ("n/a", "x")], "cod_mode string, mode_name string")
    assert sorted((r.mode_code or 0, r.mode_name) for r in arrivals.clean_mode(modes).collect()) == [(0, "x"), (1, "Air"), (9, "Unknown")]
    visa = spark.createDataFrame([("1", "Business"), ("2", "Pleasure"), ("2", "Pleasure")], "visa_code string, visa string")
    assert arrivals.clean_visa(visa).count() == 2


def test_double_text_matches_round_trip_form(spark):
    df = spark.createDataFrame([(55000000001.0,), (2016.0,), (101.5,), (float("nan"),), (None,)], "x double")
    got = [r[0] for r in df.select(parse.double_text("x")).collect()]
    assert got == ["55000000001.0", "2016.0", "101.5", "nan", None]
    assert math.isclose(float(got[0]), 55000000001.0)
