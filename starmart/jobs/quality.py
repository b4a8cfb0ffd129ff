"""Data-quality jobs over the raw sources and the warehouse tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.star_sql import STAR_CTES_SQL
from starmart.operators import profile, sampling
from starmart.plans import audit
from starmart.plans.arrivals import (
    DIMENSION_NAMES,
    FOREIGN_KEYS,
    SOURCES,
    TABLE_OF_SOURCE,
    TABLE_SCHEMAS,
    parquet_catalog,
)
from starmart.plans.star import Star
from starmart.sources.catalog import load_report, schema_conformance_frame
from starmart.sources.readers import read_parquet_dataset

# Natural key of each raw table, used to report repeated keys.
NATURAL_KEYS = {
    "arrival_records": ["cicid"],
    "city_demographics": ["City", "State_Code", "Race"],
    "airport_codes": ["ident"],
    "airline_register": ["Airline_ID"],
    "country_codes": ["code"],
    "travel_modes": ["cod_mode"],
    "visa_categories": ["visa_code"],
    "state_codes": ["Abbreviation"],
    "state_cities": ["abr_city"],
}


def _raw_by_table(star: Star) -> dict[str, DataFrame]:
    return {TABLE_OF_SOURCE[name]: df for name, df in star.sources.items()}


def _found_tables(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Every raw table with the columns and names its files hold, declared or not."""
    return {table: read_parquet_dataset(spark, os.path.join(tables_dir, f"{table}.parquet")) for table in TABLE_OF_SOURCE.values()}


def table_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of each warehouse table (six dimensions and the unconformed arrivals) as JSON."""
    star = Star.from_tables(spark, tables_dir)
    return sampling.preview({**star.dims, "arrivals": star.fact})


def table_has_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each dimension and the conformed fact has at least one row."""
    star = Star.from_tables(spark, tables_dir)
    return sampling.has_rows({**star.dims, "fact": star.conformed()})


def table_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of every raw source, every cleaned table and the conformed fact."""
    star = Star.from_sources(parquet_catalog(tables_dir).open(spark))
    tables = {("raw", t): df for t, df in _raw_by_table(star).items()}
    tables.update({("clean", d): df for d, df in star.dims.items()})
    tables[("clean", "arrivals")] = star.fact
    tables[("conformed", "fact")] = star.conformed()
    return sampling.row_counts(tables)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts for every column of every raw source."""
    return profile.null_profile(_found_tables(spark, tables_dir))


def duplicate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated whole rows and repeated natural keys in every raw source."""
    tables = _found_tables(spark, tables_dir)
    spelled = {t: {c.strip().lower(): c for c in df.columns} for t, df in tables.items()}
    keys = {t: [spelled[t][k.lower()] for k in names] for t, names in NATURAL_KEYS.items()}
    return profile.duplicate_profile(tables, keys)


def dimension_key_uniqueness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each cleaned dimension's join key is unique."""
    star = Star.from_tables(spark, tables_dir)
    return profile.key_uniqueness({fk.relation: (star.dims[fk.relation], fk.dim_column) for fk in FOREIGN_KEYS})


def state_lookup_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two state lookups and the demographics state codes checked against each other."""
    star = Star.from_sources(parquet_catalog(tables_dir).open(spark))
    return audit.state_lookup_consistency(star.sources["states"], star.sources["cities"], star.dims["demographics"])


def schema_conformance_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source's columns and types against its declared schema."""
    frames = parquet_catalog(tables_dir).open(spark, declared=False)
    return schema_conformance_frame(
        spark,
        {TABLE_OF_SOURCE[n]: df for n, df in frames.items()},
        TABLE_SCHEMAS,
    )


def source_catalog_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine named sources opened with their declared formats: rows, columns, required columns present."""
    catalog = parquet_catalog(tables_dir)
    return load_report(catalog.open(spark, declared=False), catalog.specs)


# ------------------------------------------------------------------ SQL


def _text_sql(column: str, spark_type: str) -> str:
    c = f'"{column}"'
    if spark_type == "double":
        return (
            f"CASE WHEN {c} IS NULL THEN '' WHEN isnan({c}) THEN 'nan' WHEN {c} = trunc({c}) AND abs({c}) < 1e16 "
            f"THEN CAST(CAST({c} AS HUGEINT) AS VARCHAR) || '.0' ELSE CAST({c} AS VARCHAR) END"
        )
    return f"coalesce(CAST({c} AS VARCHAR), '')"


def _types(table: str) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in TABLE_SCHEMAS[table].fields}


def _dup_sql(table: str, kind: str, columns: list[str]) -> str:
    types = _types(table)
    group = ", ".join(f'"{c}"' for c in columns)
    text = " || '|' || ".join(_text_sql(c, types[c]) for c in columns)
    return (
        f"SELECT '{table}' AS relation, '{kind}' AS kind, {text} AS key_value, count(*) AS n "
        f"FROM {table} GROUP BY {group} HAVING count(*) > 1"
    )


DUPLICATE_PROFILE_SQL = "\nUNION ALL\n".join(
    part
    for table in NATURAL_KEYS
    for part in (
        _dup_sql(table, "row", [f.name for f in TABLE_SCHEMAS[table].fields]),
        _dup_sql(table, "key", NATURAL_KEYS[table]),
    )
)


def _missing_sql(column: str, spark_type: str) -> str:
    c = f'"{column}"'
    return f"{c} IS NULL OR isnan({c})" if spark_type == "double" else f"{c} IS NULL"


NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS relation, '{name}' AS column_name, count(*) AS n_rows, "
    f"count(*) FILTER (WHERE {_missing_sql(name, typ)}) AS n_null, "
    f"count(*) FILTER (WHERE {_missing_sql(name, typ)}) / count(*) AS null_fraction FROM {table}"
    for table in NATURAL_KEYS
    for name, typ in _types(table).items()
)

TABLE_ROW_COUNTS_SQL = (
    STAR_CTES_SQL
    + "\nUNION ALL\n".join(
        [f"SELECT 'raw' AS stage, '{t}' AS relation, count(*) AS n_rows FROM {t}" for t in NATURAL_KEYS]
        + [f"SELECT 'clean', '{d}', count(*) FROM clean_{d}" for d in DIMENSION_NAMES]
        + ["SELECT 'clean', 'arrivals', count(*) FROM clean_arrivals", "SELECT 'conformed', 'fact', count(*) FROM conformed_fact"]
    )
)

TABLE_HAS_ROWS_SQL = (
    STAR_CTES_SQL
    + "\nUNION ALL\n".join(
        [f"SELECT '{d}' AS relation, count(*) > 0 AS has_rows FROM clean_{d}" for d in DIMENSION_NAMES]
        + ["SELECT 'fact', count(*) > 0 FROM conformed_fact"]
    )
)

DIMENSION_KEY_UNIQUENESS_SQL = (
    STAR_CTES_SQL
    + "\nUNION ALL\n".join(
        f"""SELECT '{fk.relation}' AS dimension, CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows,
  count(k) AS n_keys, CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS n_null_keys,
  count(*) FILTER (WHERE k IS NOT NULL AND n > 1) AS n_repeated_keys,
  count(*) FILTER (WHERE k IS NOT NULL AND n > 1) = 0 AS "unique"
FROM (SELECT {fk.dim_column} AS k, count(*) AS n FROM clean_{fk.relation} GROUP BY 1)"""
        for fk in FOREIGN_KEYS
    )
)

SOURCE_CATALOG_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS source, count(*) AS n_rows, CAST({len(schema.fields)} AS INTEGER) AS n_columns, "
    f"true AS required_ok FROM {table}"
    for name, (table, schema, _) in SOURCES.items()
)

# DuckDB type names as Spark's SQL type names.
_DUCK_TO_SPARK_TYPE = "CASE data_type WHEN 'DOUBLE' THEN 'double' WHEN 'VARCHAR' THEN 'string' WHEN 'BIGINT' THEN 'bigint' WHEN 'INTEGER' THEN 'int' ELSE lower(data_type) END"

SCHEMA_CONFORMANCE_CHECK_SQL = (
    "WITH declared(relation, column_name, declared_type) AS (VALUES "
    + ", ".join(f"('{t}', '{f.name}', '{f.dataType.simpleString()}')" for t, s in TABLE_SCHEMAS.items() for f in s.fields)
    + "),\nfound AS (SELECT table_name AS relation, column_name, "
    + _DUCK_TO_SPARK_TYPE
    + " AS found_type FROM information_schema.columns WHERE table_name IN ("
    + ", ".join(f"'{t}'" for t in TABLE_SCHEMAS)
    + "))\nSELECT coalesce(d.relation, f.relation) AS relation, coalesce(d.column_name, f.column_name) AS column_name,"
    + " d.declared_type, f.found_type,\n  CASE WHEN f.found_type IS NULL THEN 'missing' WHEN d.declared_type IS NULL"
    + " THEN 'extra' WHEN d.declared_type = f.found_type THEN 'ok' ELSE 'type_mismatch' END AS status\n"
    + "FROM declared d FULL OUTER JOIN found f ON d.relation = f.relation"
    + " AND lower(trim(d.column_name)) = lower(trim(f.column_name))"
)

STATE_LOOKUP_CONSISTENCY_SQL = (
    STAR_CTES_SQL
    + """SELECT code, state_name, city_name, in_states, in_cities, in_demographics,
  coalesce(upper(trim(state_name)) = upper(trim(city_name)), false) AS names_agree,
  in_states AND in_cities AND in_demographics
    AND coalesce(upper(trim(state_name)) = upper(trim(city_name)), false) AS consistent
FROM (
  SELECT code, min(CASE WHEN src = 'states' THEN name END) AS state_name,
    min(CASE WHEN src = 'cities' THEN name END) AS city_name,
    bool_or(src = 'states') AS in_states, bool_or(src = 'cities') AS in_cities,
    bool_or(src = 'demographics') AS in_demographics
  FROM (SELECT Abbreviation AS code, 'states' AS src, State AS name FROM state_codes
        UNION ALL SELECT abr_city, 'cities', City FROM state_cities
        UNION ALL SELECT demo_state_code, 'demographics', NULL FROM clean_demographics)
  WHERE code IS NOT NULL
  GROUP BY code
)"""
)
