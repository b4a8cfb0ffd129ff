"""Reference SQL (DuckDB dialect) for the cleaned star, shared by the job tests.

Each constant is a ``SELECT`` over the raw tables, registered as views under
their table names. The constants state in plain SQL what the Spark cleaners
compute, so a test can compare the two. DuckDB rounds when it casts a double
to an integer, so truncation is written out with ``trunc``.
"""

from __future__ import annotations

import datetime as dt

from starmart.functions.parse import DECIMAL_TEXT, INT_TEXT, to_epoch_days_range
from starmart.plans.arrivals import DEFAULT_EPOCH


def _int_text(expr: str, sql_type: str = "INTEGER") -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{INT_TEXT}') THEN TRY_CAST(trim({expr}) AS {sql_type}) END"


def _decimal_text(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{DECIMAL_TEXT}') THEN TRY_CAST(trim({expr}) AS DOUBLE) END"


def days_after_sql(epoch: dt.date, column: str) -> str:
    """SQL for ``epoch`` plus ``trunc(column)`` days, NULL when out of range."""
    lo, hi = to_epoch_days_range(epoch)
    return (
        f"CASE WHEN trunc({column}) BETWEEN {lo} AND {hi} "
        f"THEN DATE '{epoch.isoformat()}' + CAST(trunc({column}) AS INTEGER) END"
    )


def _whole_int(column: str) -> str:
    return f"CASE WHEN {column} = trunc({column}) THEN TRY_CAST({column} AS INTEGER) END"


def clean_arrivals_sql(epoch: dt.date = DEFAULT_EPOCH) -> str:
    """The 26-column arrivals fact over ``arrival_records``."""
    return f"""
SELECT
  TRY_CAST(trunc(cicid) AS BIGINT) AS immigration_id,
  i94port AS immigration_country_port,
  i94addr AS immigration_country_state,
  visapost AS immigration_visa_post,
  matflag,
  dtaddto AS immigration_expiration_raw,
  gender,
  TRY_CAST(trunc(admnum) AS BIGINT) AS immigration_admission_number,
  fltno AS immigration_flight_number,
  visatype AS immigration_visa_type,
  TRY_CAST(trunc(i94visa) AS INTEGER) AS immigration_visa_code,
  {_whole_int('i94mode')} AS immigration_arrival_mode,
  {_whole_int('i94res')} AS immigration_country_origin,
  {_whole_int('i94cit')} AS immigration_country_cit,
  TRY_CAST(trunc(i94yr) AS INTEGER) AS immigration_year,
  TRY_CAST(trunc(i94mon) AS INTEGER) AS immigration_month,
  TRY_CAST(trunc(biryear) AS INTEGER) AS birth_year,
  TRY_CAST(trunc(i94bir) AS INTEGER) AS age,
  TRY_CAST(trunc("count") AS INTEGER) AS immigration_count,
  arr AS immigration_arrival_date,
  dep AS immigration_departure_date,
  CAST(month(arr) AS INTEGER) AS immigration_arrival_month,
  CAST(month(dep) AS INTEGER) AS immigration_departure_month,
  CAST(year(arr) AS INTEGER) AS immigration_arrival_year,
  CAST(year(dep) AS INTEGER) AS immigration_departure_year,
  airline AS immigration_airline
FROM (
  SELECT *, {days_after_sql(epoch, 'arrdate')} AS arr, {days_after_sql(epoch, 'depdate')} AS dep
  FROM arrival_records
) r
"""


CLEAN_ARRIVALS_SQL = clean_arrivals_sql()

CLEAN_DEMOGRAPHICS_SQL = f"""
SELECT DISTINCT
  State_Code AS demo_state_code,
  State AS demo_state,
  {_decimal_text("coalesce(Median_Age, '0')")} AS demo_median_age,
  {_int_text("coalesce(Male_Population, '0')", "BIGINT")} AS demo_male_population,
  {_int_text("coalesce(Total_Population, '0')", "BIGINT")} AS demo_total_population,
  City AS demo_city,
  Race AS demo_race,
  {_int_text("coalesce(Count, '0')", "BIGINT")} AS demo_race_count,
  {_int_text("coalesce(Total_Population, '0')", "BIGINT")} - {_int_text("coalesce(Count, '0')", "BIGINT")}
    AS demo_other_races_count
FROM city_demographics
"""

CLEAN_AIRPORTS_SQL = f"""
SELECT DISTINCT
  ident AS airport_ident,
  type AS airport_type,
  name AS airport_name,
  {_decimal_text('elevation_ft')} AS airport_elevation_ft,
  continent AS airport_continent,
  iso_country AS airport_iso_country,
  substring(iso_region, 4, 2) AS airport_region_country,
  municipality AS airport_municipality,
  gps_code AS airport_gps_code,
  iata_code AS airport_iata_code,
  local_code AS airport_local_code,
  coordinates AS airport_coordinates
FROM airport_codes
WHERE iso_country = 'US' AND type IN ('small_airport', 'medium_airport', 'large_airport')
"""

CLEAN_AIRLINES_SQL = """
SELECT DISTINCT
  CAST(Airline_ID AS BIGINT) AS airline_id,
  Name AS airline_name,
  IATA AS airline_iata,
  ICAO AS airline_icao,
  Callsign AS airline_callsign,
  Country AS airline_country,
  Active AS airline_active
FROM airline_register
WHERE IATA IS NOT NULL AND Airline_ID > 1
"""

CLEAN_COUNTRIES_SQL = f"""
SELECT DISTINCT {_int_text('code')} AS country_code, country_name FROM country_codes
"""

CLEAN_VISA_SQL = f"""
SELECT DISTINCT {_int_text('visa_code')} AS visa_code, visa AS visa_name FROM visa_categories
"""

CLEAN_MODE_SQL = f"""
SELECT DISTINCT TRY_CAST(trunc({_decimal_text('cod_mode')}) AS INTEGER) AS mode_code, mode_name FROM travel_modes
"""

# (relation, fact column, dimension CTE, dimension column), in reporting order.
FOREIGN_KEY_SQL = (
    ("demographics", "immigration_country_state", "clean_demographics", "demo_state_code"),
    ("airports", "immigration_country_port", "clean_airports", "airport_local_code"),
    ("airlines", "immigration_airline", "clean_airlines", "airline_iata"),
    ("countries", "immigration_country_origin", "clean_countries", "country_code"),
    ("visa", "immigration_visa_code", "clean_visa", "visa_code"),
    ("mode", "immigration_arrival_mode", "clean_mode", "mode_code"),
)


def _exists(fact_alias: str, fact_col: str, cte: str, dim_col: str) -> str:
    return f"EXISTS (SELECT 1 FROM {cte} d WHERE d.{dim_col} = {fact_alias}.{fact_col})"


CONFORMED_FACT_SELECT_SQL = "SELECT f.* FROM clean_arrivals f WHERE " + "\n  AND ".join(
    _exists("f", fc, cte, dc) for _, fc, cte, dc in FOREIGN_KEY_SQL
)


def star_ctes(epoch: dt.date = DEFAULT_EPOCH) -> str:
    """``WITH`` clause naming the cleaned tables and the conformed fact."""
    parts = {
        "clean_arrivals": clean_arrivals_sql(epoch),
        "clean_demographics": CLEAN_DEMOGRAPHICS_SQL,
        "clean_airports": CLEAN_AIRPORTS_SQL,
        "clean_airlines": CLEAN_AIRLINES_SQL,
        "clean_countries": CLEAN_COUNTRIES_SQL,
        "clean_visa": CLEAN_VISA_SQL,
        "clean_mode": CLEAN_MODE_SQL,
        "conformed_fact": CONFORMED_FACT_SELECT_SQL,
    }
    return "WITH " + ",\n".join(f"{name} AS ({body})" for name, body in parts.items()) + "\n"


STAR_CTES_SQL = star_ctes()
CONFORMED_FACT_SQL = STAR_CTES_SQL + "SELECT * FROM conformed_fact"
