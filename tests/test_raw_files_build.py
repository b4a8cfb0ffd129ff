"""A build from sources in their delivered formats equals the build from Parquet tables."""

from __future__ import annotations

import os

from oracle import bag
from starmart.plans import warehouse
from starmart.plans.arrivals import parquet_catalog, raw_files_catalog, read_table

# Header spellings of the delivered demographics file, mapped from the table's column names.
DELIVERED_DEMOGRAPHICS_HEADERS = {
    "Median_Age": "Median Age",
    "Male_Population": "Male Population",
    "Female_Population": "Female Population",
    "Total_Population": "Total Population",
    "Number_of_Veterans": "Number of Veterans",
    "Foreign_born": "Foreign-born",
    "Average_Household_Size": "Average Household Size",
    "State_Code": "State Code",
}


def _text(df, path, sep=",", header=True):
    (
        df.coalesce(1)
        .write.option("header", header)
        .option("sep", sep)
        .option("emptyValue", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def _stage(spark, tables, folder):
    def t(name):
        return read_table(spark, tables, name)

    t("arrival_records").repartition(3).write.parquet(os.path.join(folder, "sas_data"))
    demo = t("city_demographics")
    demo = demo.toDF(*[DELIVERED_DEMOGRAPHICS_HEADERS.get(c, c) for c in demo.columns])
    _text(demo, os.path.join(folder, "us-cities-demographics.csv"), sep=";")
    _text(t("airport_codes"), os.path.join(folder, "airport-codes_csv.csv"))
    _text(t("airline_register"), os.path.join(folder, "airlines.dat"), header=False)
    _text(t("country_codes"), os.path.join(folder, "countries.csv"))
    _text(t("travel_modes").withColumnRenamed("mode_name", " mode_name"), os.path.join(folder, "mode.csv"))
    _text(t("visa_categories"), os.path.join(folder, "visa.csv"))
    _text(t("state_codes"), os.path.join(folder, "us_states.csv"))
    _text(t("state_cities"), os.path.join(folder, "cities.csv"))


def test_build_from_delivered_formats(spark, small_tables, scratch):
    raw = os.path.join(scratch, "raw")
    _stage(spark, small_tables, raw)
    from_files = warehouse.build(spark, raw_files_catalog(raw), os.path.join(scratch, "a"))
    from_tables = warehouse.build(spark, parquet_catalog(small_tables), os.path.join(scratch, "b"))
    assert from_files.fact.count() > 0
    assert bag(from_files.fact.collect()) == bag(from_tables.fact.collect())
    for name in ("demographics", "airports", "airlines", "countries", "visa", "mode"):
        a = warehouse.read_dimension(spark, os.path.join(scratch, "a"), name)
        b = warehouse.read_dimension(spark, os.path.join(scratch, "b"), name)
        assert bag(a.collect()) == bag(b.collect()), name
