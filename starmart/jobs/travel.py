"""Jobs that report how travellers move."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.cleaning import clean_airports, clean_arrivals
from starmart.jobs.star_sql import STAR_CTES_SQL
from starmart.plans import travel
from starmart.plans.star import Star


def travellers_present_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admitted travellers in each state on each day."""
    return travel.travellers_present_by_day(Star.from_tables(spark, tables_dir).conformed())


def port_volume_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily arrivals of each port against its previous week."""
    return travel.port_volume_trend(Star.from_tables(spark, tables_dir).conformed())


def reentry_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated visits with the time since the previous one."""
    return travel.reentry_intervals(clean_arrivals(spark, tables_dir))


def visa_class_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visa classes recorded under the code of another category."""
    return travel.visa_class_consistency(clean_arrivals(spark, tables_dir))


def flight_passenger_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers per flight and arrival day."""
    return travel.flight_passenger_loads(Star.from_tables(spark, tables_dir).conformed())


def stay_survival_by_visa_class(spark: SparkSession, tables_dir: str, as_of: dt.date = dt.date(2016, 12, 31)) -> DataFrame:
    """Share of admitted travellers still present after each number of days, as known on ``as_of``."""
    return travel.stay_survival_by_visa_class(Star.from_tables(spark, tables_dir).conformed(), as_of)


def port_airport_match_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Airports that each port-of-entry code matches."""
    return travel.port_airport_match_review(clean_arrivals(spark, tables_dir), clean_airports(spark, tables_dir))


TRAVELLERS_PRESENT_BY_DAY_SQL = STAR_CTES_SQL + """,
stays AS (
  SELECT immigration_country_state AS s, immigration_arrival_date AS a, immigration_departure_date AS d FROM conformed_fact
  WHERE immigration_arrival_date IS NOT NULL AND coalesce(immigration_departure_date >= immigration_arrival_date, true)
)
SELECT day, state AS immigration_country_state,
  count(*) FILTER (a <= day AND d >= day) AS n_present,
  count(*) FILTER (a <= day AND d IS NULL) AS n_open,
  count(*) FILTER (a = day) AS n_arrived
FROM (SELECT DISTINCT a AS day FROM stays), (SELECT DISTINCT s AS state FROM stays), stays
WHERE s = state GROUP BY 1, 2
"""

PORT_VOLUME_TREND_SQL = STAR_CTES_SQL + """,
dated AS (SELECT immigration_country_port AS p, immigration_arrival_date AS a FROM conformed_fact WHERE immigration_arrival_date IS NOT NULL),
counted AS (
  SELECT port, day, count(*) FILTER (a = day) AS n, count(*) FILTER (a < day AND a >= day - 7) / 7.0::DOUBLE AS mean
  FROM (SELECT DISTINCT a AS day FROM dated), (SELECT DISTINCT p AS port FROM dated), dated WHERE p = port GROUP BY 1, 2
),
known AS (SELECT port, day, n, CASE WHEN day - (SELECT min(a) FROM dated) >= 7 THEN mean END AS mean FROM counted)
SELECT port AS immigration_country_port, day, n AS n_records, mean AS previous_week_mean, n / nullif(mean, 0) AS ratio FROM known
"""

REENTRY_INTERVALS_SQL = STAR_CTES_SQL + """,
visits AS (
  SELECT DISTINCT immigration_id AS id, immigration_admission_number AS number, immigration_arrival_date AS a, immigration_departure_date AS d
  FROM clean_arrivals WHERE immigration_admission_number IS NOT NULL AND immigration_arrival_date IS NOT NULL
),
placed AS (SELECT *, lag(id) OVER w AS before, lag(a) OVER w AS pa, lag(d) OVER w AS pd FROM visits WINDOW w AS (PARTITION BY number ORDER BY a, id))
SELECT id AS immigration_id, number AS immigration_admission_number, before AS previous_id, a AS arrival_date,
  CAST(a - pa AS INTEGER) AS days_between_arrivals, CAST(a - pd AS INTEGER) AS days_away, a - pd < 0 AS overlaps
FROM placed WHERE before IS NOT NULL
"""

_CATEGORIES = ", ".join(f"('{c}', {code})" for code, classes in travel.VISA_CLASSES.items() for c in classes)
VISA_CLASS_CONSISTENCY_SQL = STAR_CTES_SQL + f"""
SELECT immigration_visa_type, immigration_visa_code, expected AS expected_code, count(*) AS n_records,
  count(*) / (SELECT count(*) FROM clean_arrivals b WHERE b.immigration_visa_type = f.immigration_visa_type)::DOUBLE AS class_share
FROM clean_arrivals f JOIN (VALUES {_CATEGORIES}) c(class, expected) ON immigration_visa_type = class
WHERE immigration_visa_code != expected GROUP BY 1, 2, 3
"""

FLIGHT_PASSENGER_LOADS_SQL = STAR_CTES_SQL + """
SELECT immigration_arrival_date, immigration_airline,
  CASE WHEN ltrim(immigration_flight_number, '0') = '' AND immigration_flight_number != '' THEN '0' ELSE ltrim(immigration_flight_number, '0') END AS flight,
  count(DISTINCT immigration_id) AS n_passengers, count(DISTINCT immigration_country_port) AS n_ports,
  count(DISTINCT immigration_country_origin) AS n_origins
FROM conformed_fact WHERE immigration_arrival_mode = 1 AND immigration_flight_number IS NOT NULL GROUP BY 1, 2, 3
"""

STAY_SURVIVAL_BY_VISA_CLASS_SQL = STAR_CTES_SQL + """,
stays AS (
  SELECT immigration_visa_type AS class, coalesce(immigration_departure_date <= DATE '2016-12-31', false) AS ended,
    least(coalesce(immigration_departure_date, DATE '2016-12-31'), DATE '2016-12-31') - immigration_arrival_date AS days
  FROM conformed_fact
  WHERE immigration_arrival_date <= DATE '2016-12-31' AND coalesce(immigration_departure_date >= immigration_arrival_date, true)
),
lengths AS (SELECT DISTINCT class, days FROM stays WHERE ended),
counted AS (
  SELECT l.class, l.days, count(*) AS at_risk, count(*) FILTER (ended AND s.days = l.days) AS departed
  FROM lengths l JOIN stays s ON s.class IS NOT DISTINCT FROM l.class AND s.days >= l.days GROUP BY 1, 2
)
SELECT class AS immigration_visa_type, CAST(days AS INTEGER) AS stay_days, at_risk AS n_at_risk, departed AS n_departed,
  product(1 - departed / at_risk::DOUBLE) OVER (PARTITION BY class ORDER BY days) AS share_present
FROM counted
"""

PORT_AIRPORT_MATCH_REVIEW_SQL = STAR_CTES_SQL + """,
ports AS (SELECT immigration_country_port AS port, count(*) AS n FROM clean_arrivals GROUP BY 1)
SELECT port AS immigration_country_port, n AS n_records,
  count(DISTINCT airport_ident) FILTER (airport_local_code = port) AS n_local,
  count(DISTINCT airport_ident) FILTER (airport_iata_code = port) AS n_iata,
  count(DISTINCT airport_region_country) FILTER (airport_local_code = port) AS n_regions
FROM ports LEFT JOIN clean_airports ON airport_local_code = port OR airport_iata_code = port GROUP BY 1, 2
"""
