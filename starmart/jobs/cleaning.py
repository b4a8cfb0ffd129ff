"""Jobs that clean one raw source into a warehouse table.

Each job takes a session and a folder of Parquet source tables and returns a
lazy DataFrame. Each ``*_SQL`` constant states the same result in DuckDB SQL
over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.star_sql import (
    CLEAN_AIRLINES_SQL,
    CLEAN_AIRPORTS_SQL,
    CLEAN_ARRIVALS_SQL,
    CLEAN_COUNTRIES_SQL,
    CLEAN_DEMOGRAPHICS_SQL,
    CLEAN_MODE_SQL,
    CLEAN_VISA_SQL,
)
from starmart.plans import arrivals as model
from starmart.plans.arrivals import read_table

__all__ = [
    "CLEAN_AIRLINES_SQL",
    "CLEAN_AIRPORTS_SQL",
    "CLEAN_ARRIVALS_SQL",
    "CLEAN_COUNTRIES_SQL",
    "CLEAN_DEMOGRAPHICS_SQL",
    "CLEAN_MODE_SQL",
    "CLEAN_VISA_SQL",
]


def clean_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw arrival records as the typed 26-column arrivals fact, one row per record."""
    return model.clean_arrivals(read_table(spark, tables_dir, "arrival_records"))


def clean_demographics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demographics dimension: typed city and category rows, duplicates removed."""
    return model.clean_demographics(read_table(spark, tables_dir, "city_demographics"))


def clean_airports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The airports dimension: US airports of the three airport sizes."""
    return model.clean_airports(read_table(spark, tables_dir, "airport_codes"))


def clean_airlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The airlines dimension: carriers with a code and a real id."""
    return model.clean_airlines(read_table(spark, tables_dir, "airline_register"))


def clean_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The countries dimension: integer codes and names."""
    return model.clean_countries(read_table(spark, tables_dir, "country_codes"))


def clean_visa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visa dimension: integer codes and names."""
    return model.clean_visa(read_table(spark, tables_dir, "visa_categories"))


def clean_mode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The travel-mode dimension, codes truncated from decimals."""
    return model.clean_mode(read_table(spark, tables_dir, "travel_modes"))
