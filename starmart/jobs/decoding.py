"""Jobs that decode or check individual raw records.

Date decoding, admitted-until parsing, overstays, late filings, the malformed
value quarantine, airport coordinates, repeated admissions and the input cap.
Most are map-only over one scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.functions.parse import DECIMAL_TEXT
from starmart.jobs.star_sql import STAR_CTES_SQL, clean_arrivals_sql, days_after_sql
from starmart.operators.sampling import first_rows
from starmart.plans import decode
from starmart.plans.arrivals import DEFAULT_EPOCH, clean_airports, clean_arrivals, read_table


def arrival_date_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival and departure dates, their parts and stay length, from the default epoch."""
    return decode.decode_dates(read_table(spark, tables_dir, "arrival_records"))


def expiration_date_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The admitted-until field parsed, with duration-of-status and unreadable values told apart."""
    return decode.parse_expiration(read_table(spark, tables_dir, "arrival_records"))


def overstay_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travellers who left after, or had not left by, their admitted-until date."""
    return decode.overstay_candidates(read_table(spark, tables_dir, "arrival_records"))


def late_filed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records filed more than a week after arrival, or outside the month of their file."""
    return decode.late_filed_records(read_table(spark, tables_dir, "arrival_records"), 7)


def malformed_value_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw arrival values that cleaning turns into NULL or that fall outside their domain."""
    return decode.malformed_values(read_table(spark, tables_dir, "arrival_records"))


def airport_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric longitude and latitude of the cleaned US airports."""
    return decode.airport_locations(clean_airports(read_table(spark, tables_dir, "airport_codes")))


def repeated_admissions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Travellers (admission numbers) arriving more than once, with first and last arrival."""
    return decode.repeated_admissions(clean_arrivals(read_table(spark, tables_dir, "arrival_records")))


def input_cap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 1000 arrival records by record id, cleaned: a repeatable smoke-run slice."""
    raw = read_table(spark, tables_dir, "arrival_records")
    return clean_arrivals(first_rows(raw, 1000, order_by=["cicid"]))


ARRIVAL_DATE_DECODE_SQL = """
SELECT immigration_id AS record_id, immigration_arrival_date AS arrival_date,
  immigration_departure_date AS departure_date, immigration_arrival_month AS arrival_month,
  immigration_arrival_year AS arrival_year, immigration_departure_month AS departure_month,
  immigration_departure_year AS departure_year,
  CAST(immigration_departure_date - immigration_arrival_date AS INTEGER) AS stay_days
FROM (""" + clean_arrivals_sql() + ")"

_ADMITTED = "CASE WHEN regexp_full_match(dtaddto, '^[0-9]{8}$') THEN CAST(try_strptime(dtaddto, '%m%d%Y') AS DATE) END"

EXPIRATION_DATE_PARSE_SQL = f"""
SELECT TRY_CAST(trunc(cicid) AS BIGINT) AS record_id, dtaddto AS raw,
  CASE WHEN dtaddto IS NULL OR trim(dtaddto) = '' THEN 'missing'
       WHEN trim(dtaddto) = 'D/S' THEN 'ds'
       WHEN {_ADMITTED} IS NOT NULL THEN 'date'
       ELSE 'invalid' END AS status,
  {_ADMITTED} AS admitted_until
FROM arrival_records
"""

_DEP = days_after_sql(DEFAULT_EPOCH, "depdate")
_ARR = days_after_sql(DEFAULT_EPOCH, "arrdate")

OVERSTAY_CANDIDATES_SQL = f"""
SELECT record_id, admitted_until, departure_date,
  CASE WHEN departure_date > admitted_until THEN 'late_departure' ELSE 'no_departure' END AS kind,
  CAST(CASE WHEN departure_date IS NOT NULL THEN departure_date - admitted_until
            ELSE DATE '2016-12-31' - admitted_until END AS INTEGER) AS days_over
FROM (SELECT TRY_CAST(trunc(cicid) AS BIGINT) AS record_id, {_ADMITTED} AS admitted_until, {_DEP} AS departure_date
      FROM arrival_records)
WHERE admitted_until IS NOT NULL
  AND (departure_date > admitted_until OR (departure_date IS NULL AND admitted_until < DATE '2016-12-31'))
"""

_FILED = "CASE WHEN regexp_full_match(dtadfile, '^[0-9]{8}$') THEN CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE) END"

LATE_FILED_RECORDS_SQL = f"""
SELECT record_id, arrival_date, filed_date, CAST(filed_date - arrival_date AS INTEGER) AS lag_days,
  file_year, file_month, outside_file_month
FROM (
  SELECT TRY_CAST(trunc(cicid) AS BIGINT) AS record_id, arrival_date, {_FILED} AS filed_date,
    TRY_CAST(trunc(i94yr) AS INTEGER) AS file_year, TRY_CAST(trunc(i94mon) AS INTEGER) AS file_month,
    NOT (CAST(month(arrival_date) AS INTEGER) IS NOT DISTINCT FROM TRY_CAST(trunc(i94mon) AS INTEGER)
         AND CAST(year(arrival_date) AS INTEGER) IS NOT DISTINCT FROM TRY_CAST(trunc(i94yr) AS INTEGER))
      AS outside_file_month
  FROM (SELECT *, {_ARR} AS arrival_date FROM arrival_records)
)
WHERE arrival_date IS NOT NULL AND filed_date IS NOT NULL
  AND (filed_date - arrival_date > 7 OR outside_file_month)
"""


def _txt(c: str) -> str:
    return (
        f"CASE WHEN isnan({c}) THEN 'nan' WHEN {c} = trunc({c}) AND abs({c}) < 1e16 "
        f"THEN CAST(CAST({c} AS HUGEINT) AS VARCHAR) || '.0' ELSE CAST({c} AS VARCHAR) END"
    )


def _issue_sql(cond: str, field: str, reason: str) -> str:
    return f"SELECT cicid AS record_id, '{field}' AS field, {_txt(field)} AS raw_value, '{reason}' AS reason FROM src WHERE {cond}"


_WHOLE = ("cicid", "admnum", "i94yr", "i94mon", "i94bir", "biryear", "i94visa", "i94cit", "i94res", "i94mode")

MALFORMED_VALUE_QUARANTINE_SQL = (
    "WITH src AS (SELECT *, "
    + f"{_ARR} AS arr_ok, {_DEP} AS dep_ok FROM arrival_records)\n"
    + "\nUNION ALL\n".join(
        [_issue_sql(f"{c} IS NOT NULL AND (isnan({c}) OR {c} <> trunc({c}))", c, "not_whole") for c in _WHOLE]
        + [
            _issue_sql("arrdate IS NOT NULL AND arr_ok IS NULL", "arrdate", "no_date"),
            _issue_sql("depdate IS NOT NULL AND dep_ok IS NULL", "depdate", "no_date"),
            _issue_sql("i94bir < 0", "i94bir", "out_of_domain"),
            _issue_sql("i94mode IS NOT NULL AND i94mode NOT IN (1, 2, 3, 9)", "i94mode", "out_of_domain"),
            _issue_sql("i94visa IS NOT NULL AND i94visa NOT IN (1, 2, 3)", "i94visa", "out_of_domain"),
            _issue_sql("depdate < arrdate", "depdate", "departs_before_arrival"),
        ]
    )
)

_NUM = f"'{DECIMAL_TEXT}'"

AIRPORT_LOCATIONS_SQL = (
    STAR_CTES_SQL
    + f"""SELECT airport_ident, airport_local_code, lon AS longitude, lat AS latitude,
  coalesce(lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90, false) AS valid
FROM (
  SELECT airport_ident, airport_local_code,
    CASE WHEN ok THEN TRY_CAST(trim(p[1]) AS DOUBLE) END AS lon,
    CASE WHEN ok THEN TRY_CAST(trim(p[2]) AS DOUBLE) END AS lat
  FROM (
    SELECT *, coalesce(len(p) = 2 AND regexp_full_match(p[1], {_NUM}) AND regexp_full_match(p[2], {_NUM}), false) AS ok
    FROM (SELECT *, string_split(airport_coordinates, ',') AS p FROM clean_airports)
  )
)"""
)

REPEATED_ADMISSIONS_SQL = (
    STAR_CTES_SQL
    + """SELECT immigration_admission_number, count(DISTINCT immigration_id) AS n_records,
  min(immigration_arrival_date) AS first_arrival, max(immigration_arrival_date) AS last_arrival,
  count(DISTINCT immigration_country_port) AS n_ports
FROM clean_arrivals WHERE immigration_admission_number IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT immigration_id) > 1"""
)

INPUT_CAP_SQL = clean_arrivals_sql().replace(
    "FROM arrival_records\n", "FROM (SELECT * FROM arrival_records ORDER BY cicid LIMIT 1000)\n"
)
