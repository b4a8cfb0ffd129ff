"""The traveller-arrivals star schema: sources, cleaners and foreign keys.

The raw sources are one fact source, ``arrival_records``, and eight lookups.
Seven of them are cleaned into an arrivals fact and six dimensions. The fact
refers to the dimensions through six foreign keys. Each cleaner is a
single-pass DataFrame expression that never raises on a bad value: values that
do not parse become NULL.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from starmart.functions.parse import (
    days_after,
    decimal_text_to_int,
    parse_decimal_text,
    parse_int_text,
    truncate_to,
    whole_to_int,
)
from starmart.operators.cleanse import distinct_rows, filled, rename_select
from starmart.operators.conform import ForeignKey
from starmart.sources.catalog import Catalog, SourceSpec

# Day 0 of the day counts in arrdate and depdate.
DEFAULT_EPOCH = dt.date(1960, 1, 1)
# The epoch the original job used by mistake; passing it reproduces its dates.
LEGACY_EPOCH = dt.date(1960, 10, 1)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


# Declared schemas of the nine raw sources, in column order.
ARRIVAL_RECORDS_SCHEMA = StructType(
    [StructField(n, DoubleType()) for n in ("cicid", "i94yr", "i94mon", "i94cit", "i94res")]
    + _strings("i94port")
    + [StructField("arrdate", DoubleType()), StructField("i94mode", DoubleType())]
    + _strings("i94addr")
    + [StructField(n, DoubleType()) for n in ("depdate", "i94bir", "i94visa", "count")]
    + _strings("dtadfile", "visapost", "occup", "entdepa", "entdepd", "entdepu", "matflag")
    + [StructField("biryear", DoubleType())]
    + _strings("dtaddto", "gender", "insnum", "airline")
    + [StructField("admnum", DoubleType())]
    + _strings("fltno", "visatype")
)
CITY_DEMOGRAPHICS_SCHEMA = StructType(
    _strings(
        "City",
        "State",
        "Median_Age",
        "Male_Population",
        "Female_Population",
        "Total_Population",
        "Number_of_Veterans",
        "Foreign_born",
        "Average_Household_Size",
        "State_Code",
        "Race",
        "Count",
    )
)
AIRPORT_CODES_SCHEMA = StructType(
    _strings(
        "ident",
        "type",
        "name",
        "elevation_ft",
        "continent",
        "iso_country",
        "iso_region",
        "municipality",
        "gps_code",
        "iata_code",
        "local_code",
        "coordinates",
    )
)
AIRLINE_REGISTER_SCHEMA = StructType(
    [StructField("Airline_ID", LongType())] + _strings("Name", "Alias", "IATA", "ICAO", "Callsign", "Country", "Active")
)
# The carrier list as headerless text: the id is read as a 32-bit integer.
AIRLINE_DAT_SCHEMA = StructType(
    [StructField("Airline_ID", IntegerType())] + _strings("Name", "Alias", "IATA", "ICAO", "Callsign", "Country", "Active")
)
COUNTRY_CODES_SCHEMA = StructType(_strings("code", "country_name"))
TRAVEL_MODES_SCHEMA = StructType(_strings("cod_mode", "mode_name"))
VISA_CATEGORIES_SCHEMA = StructType(_strings("visa_code", "visa"))
STATE_CODES_SCHEMA = StructType(_strings("State", "Abbreviation"))
STATE_CITIES_SCHEMA = StructType(_strings("abr_city", "City"))

# Source name -> (table name, declared schema, columns its cleaner reads).
SOURCES: dict[str, tuple[str, StructType, tuple[str, ...]]] = {
    "immigration": (
        "arrival_records",
        ARRIVAL_RECORDS_SCHEMA,
        (
            "cicid", "i94yr", "i94mon", "i94cit", "i94res", "i94port", "arrdate", "i94mode", "i94addr",
            "depdate", "i94bir", "i94visa", "count", "visapost", "matflag", "biryear", "dtaddto",
            "gender", "airline", "admnum", "fltno", "visatype",
        ),
    ),
    "demographics": (
        "city_demographics",
        CITY_DEMOGRAPHICS_SCHEMA,
        ("City", "State", "Median_Age", "Male_Population", "Total_Population", "State_Code", "Race", "Count"),
    ),
    "airports": ("airport_codes", AIRPORT_CODES_SCHEMA, tuple(f.name for f in AIRPORT_CODES_SCHEMA.fields)),
    "airlines": (
        "airline_register",
        AIRLINE_REGISTER_SCHEMA,
        ("Airline_ID", "Name", "IATA", "ICAO", "Callsign", "Country", "Active"),
    ),
    "countries": ("country_codes", COUNTRY_CODES_SCHEMA, ("code", "country_name")),
    "mode": ("travel_modes", TRAVEL_MODES_SCHEMA, ("cod_mode", "mode_name")),
    "visa": ("visa_categories", VISA_CATEGORIES_SCHEMA, ("visa_code", "visa")),
    "states": ("state_codes", STATE_CODES_SCHEMA, ()),
    "cities": ("state_cities", STATE_CITIES_SCHEMA, ()),
}

TABLE_SCHEMAS = {table: schema for table, schema, _ in SOURCES.values()}
TABLE_OF_SOURCE = {name: table for name, (table, _, _) in SOURCES.items()}


def parquet_catalog(tables_dir: str) -> Catalog:
    """The nine sources as Parquet tables ``<tables_dir>/<table>.parquet``."""
    return Catalog(
        {
            name: SourceSpec(name, os.path.join(tables_dir, f"{table}.parquet"), "parquet", schema, required)
            for name, (table, schema, required) in SOURCES.items()
        }
    )


def raw_files_catalog(data_dir: str) -> Catalog:
    """The nine sources in their delivered formats under ``data_dir``.

    Arrival records come as a directory of Parquet files, carriers as headerless
    text, demographics as ``;``-separated text and the rest as CSV.
    """
    layout = {
        "immigration": ("sas_data", "parquet", ","),
        "demographics": ("us-cities-demographics.csv", "csv", ";"),
        "airports": ("airport-codes_csv.csv", "csv", ","),
        "airlines": ("airlines.dat", "positional", ","),
        "countries": ("countries.csv", "csv", ","),
        "mode": ("mode.csv", "csv", ","),
        "visa": ("visa.csv", "csv", ","),
        "states": ("us_states.csv", "csv", ","),
        "cities": ("cities.csv", "csv", ","),
    }
    specs = {}
    for name, (rel, fmt, sep) in layout.items():
        _, schema, required = SOURCES[name]
        if name == "airlines":
            schema = AIRLINE_DAT_SCHEMA
        specs[name] = SourceSpec(name, os.path.join(data_dir, rel), fmt, schema, required, sep)
    return Catalog(specs)


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """One raw table from a folder of Parquet tables, read against its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(os.path.join(tables_dir, f"{table}.parquet"))


# ---------------------------------------------------------------- fact


FACT_SCHEMA = StructType(
    [
        StructField("immigration_id", LongType()),
        StructField("immigration_country_port", StringType()),
        StructField("immigration_country_state", StringType()),
        StructField("immigration_visa_post", StringType()),
        StructField("matflag", StringType()),
        StructField("immigration_expiration_raw", StringType()),
        StructField("gender", StringType()),
        StructField("immigration_admission_number", LongType()),
        StructField("immigration_flight_number", StringType()),
        StructField("immigration_visa_type", StringType()),
        StructField("immigration_visa_code", IntegerType()),
        StructField("immigration_arrival_mode", IntegerType()),
        StructField("immigration_country_origin", IntegerType()),
        StructField("immigration_country_cit", IntegerType()),
        StructField("immigration_year", IntegerType()),
        StructField("immigration_month", IntegerType()),
        StructField("birth_year", IntegerType()),
        StructField("age", IntegerType()),
        StructField("immigration_count", IntegerType()),
        StructField("immigration_arrival_date", DateType()),
        StructField("immigration_departure_date", DateType()),
        StructField("immigration_arrival_month", IntegerType()),
        StructField("immigration_departure_month", IntegerType()),
        StructField("immigration_arrival_year", IntegerType()),
        StructField("immigration_departure_year", IntegerType()),
        StructField("immigration_airline", StringType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
PARTITION_COLUMN = "immigration_arrival_date"


def clean_arrivals(raw: DataFrame, epoch: dt.date = DEFAULT_EPOCH) -> DataFrame:
    """Raw arrival records to the typed 26-column arrivals fact.

    One output row per input row: nothing is filtered or deduplicated. Ids are
    truncated to bigint and counts to int. The three country and mode codes
    are kept only when they are whole numbers, so 101.5 never matches code 101.
    Day counts become dates from ``epoch``. Strings are copied unchanged. A
    NULL, NaN or out-of-range input gives NULL in the columns derived from it.
    """
    arrival = days_after(epoch, "arrdate")
    departure = days_after(epoch, "depdate")
    return raw.select(
        truncate_to("cicid", "bigint").alias("immigration_id"),
        F.col("i94port").alias("immigration_country_port"),
        F.col("i94addr").alias("immigration_country_state"),
        F.col("visapost").alias("immigration_visa_post"),
        F.col("matflag"),
        F.col("dtaddto").alias("immigration_expiration_raw"),
        F.col("gender"),
        truncate_to("admnum", "bigint").alias("immigration_admission_number"),
        F.col("fltno").alias("immigration_flight_number"),
        F.col("visatype").alias("immigration_visa_type"),
        truncate_to("i94visa", "int").alias("immigration_visa_code"),
        whole_to_int("i94mode").alias("immigration_arrival_mode"),
        whole_to_int("i94res").alias("immigration_country_origin"),
        whole_to_int("i94cit").alias("immigration_country_cit"),
        truncate_to("i94yr", "int").alias("immigration_year"),
        truncate_to("i94mon", "int").alias("immigration_month"),
        truncate_to("biryear", "int").alias("birth_year"),
        truncate_to("i94bir", "int").alias("age"),
        truncate_to("count", "int").alias("immigration_count"),
        arrival.alias("immigration_arrival_date"),
        departure.alias("immigration_departure_date"),
        F.month(arrival).alias("immigration_arrival_month"),
        F.month(departure).alias("immigration_departure_month"),
        F.year(arrival).alias("immigration_arrival_year"),
        F.year(departure).alias("immigration_departure_year"),
        F.col("airline").alias("immigration_airline"),
    )


# ---------------------------------------------------------- dimensions


def clean_demographics(raw: DataFrame) -> DataFrame:
    """City and population-category rows with typed measures, deduplicated.

    A missing measure counts as 0; text that does not parse becomes NULL. The
    other-races count is the total population minus the category count. The
    dedup runs last, so rows that differed only in dropped columns merge.
    """
    total = parse_int_text(filled("Total_Population", 0), "bigint")
    count = parse_int_text(filled("Count", 0), "bigint")
    return distinct_rows(
        rename_select(
            raw,
            [
                ("State_Code", "demo_state_code"),
                ("State", "demo_state"),
                (parse_decimal_text(filled("Median_Age", 0)), "demo_median_age"),
                (parse_int_text(filled("Male_Population", 0), "bigint"), "demo_male_population"),
                (total, "demo_total_population"),
                ("City", "demo_city"),
                ("Race", "demo_race"),
                (count, "demo_race_count"),
                (F.try_subtract(total, count), "demo_other_races_count"),
            ],
        )
    )


# Landing-site types that count as airports.
AIRPORT_TYPES = ("small_airport", "medium_airport", "large_airport")


def clean_airports(raw: DataFrame) -> DataFrame:
    """United States airports of the three airport sizes, typed and deduplicated.

    The country and type tests are exact and case-sensitive. The region keeps
    the two characters after ``US-``.
    """
    us_airports = raw.where((F.col("iso_country") == "US") & F.col("type").isin(*AIRPORT_TYPES))
    return distinct_rows(
        rename_select(
            us_airports,
            [
                ("ident", "airport_ident"),
                ("type", "airport_type"),
                ("name", "airport_name"),
                (parse_decimal_text("elevation_ft"), "airport_elevation_ft"),
                ("continent", "airport_continent"),
                ("iso_country", "airport_iso_country"),
                (F.substring("iso_region", 4, 2), "airport_region_country"),
                ("municipality", "airport_municipality"),
                ("gps_code", "airport_gps_code"),
                ("iata_code", "airport_iata_code"),
                ("local_code", "airport_local_code"),
                ("coordinates", "airport_coordinates"),
            ],
        )
    )


def clean_airlines(raw: DataFrame) -> DataFrame:
    """Carriers with a carrier code and a real id (above 1), alias dropped.

    ``\\N`` and ``-`` count as present codes. Inactive carriers stay.
    """
    kept = raw.where(F.col("IATA").isNotNull() & (F.col("Airline_ID") > 1))
    return distinct_rows(
        rename_select(
            kept,
            [
                (F.col("Airline_ID").cast("bigint"), "airline_id"),
                ("Name", "airline_name"),
                ("IATA", "airline_iata"),
                ("ICAO", "airline_icao"),
                ("Callsign", "airline_callsign"),
                ("Country", "airline_country"),
                ("Active", "airline_active"),
            ],
        )
    )


def clean_countries(raw: DataFrame) -> DataFrame:
    """Integer country codes with their names; placeholder entries stay."""
    return distinct_rows(rename_select(raw, [(parse_int_text("code"), "country_code"), ("country_name", "country_name")]))


def clean_visa(raw: DataFrame) -> DataFrame:
    """Integer visa codes with their names."""
    return distinct_rows(rename_select(raw, [(parse_int_text("visa_code"), "visa_code"), ("visa", "visa_name")]))


def clean_mode(raw: DataFrame) -> DataFrame:
    """Travel modes; codes written as decimals (``1.0``) truncate to int."""
    return distinct_rows(rename_select(raw, [(decimal_text_to_int("cod_mode"), "mode_code"), ("mode_name", "mode_name")]))


# Dimension name -> (source name, cleaner), in the order checks are reported.
DIMENSIONS = {
    "demographics": ("demographics", clean_demographics),
    "airports": ("airports", clean_airports),
    "airlines": ("airlines", clean_airlines),
    "countries": ("countries", clean_countries),
    "visa": ("visa", clean_visa),
    "mode": ("mode", clean_mode),
}
DIMENSION_NAMES = list(DIMENSIONS)

# The six foreign keys of the fact, in reporting order.
FOREIGN_KEYS = (
    ForeignKey("demographics", "immigration_country_state", "demo_state_code"),
    ForeignKey("airports", "immigration_country_port", "airport_local_code"),
    ForeignKey("airlines", "immigration_airline", "airline_iata"),
    ForeignKey("countries", "immigration_country_origin", "country_code"),
    ForeignKey("visa", "immigration_visa_code", "visa_code"),
    ForeignKey("mode", "immigration_arrival_mode", "mode_code"),
)

# Citizenship refers to the countries dimension too, but conformance leaves it unchecked.
CITIZENSHIP_KEY = ForeignKey("countries", "immigration_country_cit", "country_code")


def clean_dimensions(sources: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The six cleaned dimensions from opened sources (keyed by source name)."""
    return {dim: cleaner(sources[src]) for dim, (src, cleaner) in DIMENSIONS.items()}


# Declared schemas of the six cleaned dimensions, as written to the warehouse.
DIMENSION_SCHEMAS = {
    "demographics": StructType(
        [
            StructField("demo_state_code", StringType()),
            StructField("demo_state", StringType()),
            StructField("demo_median_age", DoubleType()),
            StructField("demo_male_population", LongType()),
            StructField("demo_total_population", LongType()),
            StructField("demo_city", StringType()),
            StructField("demo_race", StringType()),
            StructField("demo_race_count", LongType()),
            StructField("demo_other_races_count", LongType()),
        ]
    ),
    "airports": StructType(
        [
            StructField("airport_ident", StringType()),
            StructField("airport_type", StringType()),
            StructField("airport_name", StringType()),
            StructField("airport_elevation_ft", DoubleType()),
        ]
        + _strings(
            "airport_continent",
            "airport_iso_country",
            "airport_region_country",
            "airport_municipality",
            "airport_gps_code",
            "airport_iata_code",
            "airport_local_code",
            "airport_coordinates",
        )
    ),
    "airlines": StructType(
        [StructField("airline_id", LongType())]
        + _strings(
            "airline_name", "airline_iata", "airline_icao", "airline_callsign", "airline_country", "airline_active"
        )
    ),
    "countries": StructType([StructField("country_code", IntegerType()), StructField("country_name", StringType())]),
    "visa": StructType([StructField("visa_code", IntegerType()), StructField("visa_name", StringType())]),
    "mode": StructType([StructField("mode_code", IntegerType()), StructField("mode_name", StringType())]),
}
