"""Reporting jobs over the conformed arrivals fact.

Each job opens the star over a folder of source tables, conforms the fact and
aggregates it (:mod:`starmart.plans.reports`). Where the result is exact, a
``*_SQL`` constant gives it in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.jobs.star_sql import STAR_CTES_SQL
from starmart.plans import reports
from starmart.plans.star import Star


def star_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The conformed fact with country, visa and mode names attached."""
    star = Star.from_tables(spark, tables_dir)
    return reports.star_view(star.conformed(), star.dims)


def arrivals_by_day_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily arrivals per port of entry: rows and travellers."""
    return reports.arrivals_by_day_port(Star.from_tables(spark, tables_dir).conformed())


def top_ports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten busiest ports of entry, with their share of all conformed arrivals."""
    return reports.top_ports(Star.from_tables(spark, tables_dir).conformed(), 10)


def arrivals_by_origin_visa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals and mean age per residence country and visa category, with names."""
    star = Star.from_tables(spark, tables_dir)
    return reports.arrivals_by_origin_visa(star.conformed(), star.dims)


def stay_length_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Length of stay by visa class."""
    return reports.stay_length_summary(Star.from_tables(spark, tables_dir).conformed())


def approx_stay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of stay by visa class."""
    return reports.approx_stay_quantiles(Star.from_tables(spark, tables_dir).conformed())


def state_population_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The demographics dimension reduced to one row per state code."""
    return reports.state_population_profile(Star.from_tables(spark, tables_dir).dims["demographics"])


def arrivals_by_state_population(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals per state of stay relative to the population of its surveyed cities."""
    star = Star.from_tables(spark, tables_dir)
    profile = reports.state_population_profile(star.dims["demographics"])
    return reports.arrivals_by_state_population(star.conformed(), profile)


def carrier_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrivals, flights, carriers and activity per carrier code."""
    star = Star.from_tables(spark, tables_dir)
    return reports.carrier_activity(star.conformed(), star.dims["airlines"])


def top_carriers_per_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each port's three busiest carriers and their share of the port."""
    return reports.top_carriers_per_port(Star.from_tables(spark, tables_dir).conformed(), 3)


def monthly_arrivals_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly arrivals by residence country, with monthly subtotals and a grand total."""
    return reports.monthly_arrivals_rollup(Star.from_tables(spark, tables_dir).conformed())


def approx_distinct_travellers_by_port(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and estimated distinct travellers per port of entry, over all cleaned arrivals."""
    return reports.approx_distinct_travellers_by_port(Star.from_tables(spark, tables_dir).fact)


def citizenship_residence_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed arrivals whose citizenship and residence countries differ, per pair, with names."""
    star = Star.from_tables(spark, tables_dir)
    return reports.citizenship_residence_mismatch(star.conformed(), star.dims)


def port_day_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How concentrated each arrival day is on its busiest ports."""
    return reports.port_day_concentration(Star.from_tables(spark, tables_dir).conformed())


def arrivals_by_gender_age_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed arrivals per visa category, gender and ten-year age band."""
    return reports.arrivals_by_gender_age_band(Star.from_tables(spark, tables_dir).conformed())


_MIN_NAME = "(SELECT {key}, min({name}) AS {alias} FROM {cte} GROUP BY {key})"

STAR_VIEW_SQL = (
    STAR_CTES_SQL
    + """SELECT f.*, oc.origin_country_name, cc.citizenship_country_name, v.visa_name, m.mode_name
FROM conformed_fact f
LEFT JOIN """
    + _MIN_NAME.format(key="country_code", name="country_name", alias="origin_country_name", cte="clean_countries")
    + """ oc ON oc.country_code = f.immigration_country_origin
LEFT JOIN """
    + _MIN_NAME.format(key="country_code", name="country_name", alias="citizenship_country_name", cte="clean_countries")
    + """ cc ON cc.country_code = f.immigration_country_cit
LEFT JOIN """
    + _MIN_NAME.format(key="visa_code", name="visa_name", alias="visa_name", cte="clean_visa")
    + """ v ON v.visa_code = f.immigration_visa_code
LEFT JOIN """
    + _MIN_NAME.format(key="mode_code", name="mode_name", alias="mode_name", cte="clean_mode")
    + " m ON m.mode_code = f.immigration_arrival_mode"
)

ARRIVALS_BY_DAY_PORT_SQL = (
    STAR_CTES_SQL
    + """SELECT immigration_arrival_date, immigration_country_port, count(*) AS n_records,
  CAST(sum(immigration_count) AS BIGINT) AS n_travellers
FROM conformed_fact GROUP BY immigration_arrival_date, immigration_country_port"""
)

TOP_PORTS_SQL = (
    STAR_CTES_SQL
    + """SELECT CAST(row_number() OVER (ORDER BY n_records DESC, immigration_country_port) AS INTEGER) AS rank,
  immigration_country_port, n_records, n_records / sum(n_records) OVER () AS share
FROM (SELECT immigration_country_port, count(*) AS n_records FROM conformed_fact GROUP BY 1)
QUALIFY rank <= 10"""
)

ARRIVALS_BY_ORIGIN_VISA_SQL = (
    STAR_CTES_SQL
    + """SELECT g.immigration_country_origin, oc.origin_country_name, g.visa_code, v.visa_name, g.n_records, g.mean_age
FROM (SELECT immigration_country_origin, immigration_visa_code AS visa_code, count(*) AS n_records,
             avg(age) AS mean_age
      FROM conformed_fact GROUP BY 1, 2) g
LEFT JOIN """
    + _MIN_NAME.format(key="country_code", name="country_name", alias="origin_country_name", cte="clean_countries")
    + """ oc ON oc.country_code = g.immigration_country_origin
LEFT JOIN """
    + _MIN_NAME.format(key="visa_code", name="visa_name", alias="visa_name", cte="clean_visa")
    + " v ON v.visa_code = g.visa_code"
)

STAY_LENGTH_SUMMARY_SQL = (
    STAR_CTES_SQL
    + """SELECT immigration_visa_type, count(*) AS n_records, count(s) AS n_with_stay, avg(s) AS mean_stay,
  CAST(min(s) AS INTEGER) AS min_stay, CAST(max(s) AS INTEGER) AS max_stay
FROM (SELECT *, CASE WHEN immigration_departure_date - immigration_arrival_date >= 0
                     THEN immigration_departure_date - immigration_arrival_date END AS s
      FROM conformed_fact)
GROUP BY immigration_visa_type"""
)

STATE_POPULATION_PROFILE_SELECT_SQL = """SELECT demo_state_code, min(state_name) AS state_name, count(demo_city) AS n_cities,
  CAST(sum(city_total) AS BIGINT) AS total_population
FROM (SELECT demo_state_code, demo_city, max(demo_total_population) AS city_total, min(demo_state) AS state_name
      FROM clean_demographics GROUP BY demo_state_code, demo_city)
GROUP BY demo_state_code"""

STATE_POPULATION_PROFILE_SQL = STAR_CTES_SQL + STATE_POPULATION_PROFILE_SELECT_SQL

ARRIVALS_BY_STATE_POPULATION_SQL = (
    STAR_CTES_SQL
    + "SELECT a.immigration_country_state, a.n_records, p.total_population,\n"
    + "  CASE WHEN p.total_population <> 0 THEN a.n_records * 100000.0 / p.total_population END AS arrivals_per_100k\n"
    + "FROM (SELECT immigration_country_state, count(*) AS n_records FROM conformed_fact GROUP BY 1) a\n"
    + "LEFT JOIN ("
    + STATE_POPULATION_PROFILE_SELECT_SQL
    + ") p ON p.demo_state_code = a.immigration_country_state"
)

CARRIER_ACTIVITY_SQL = (
    STAR_CTES_SQL
    + """SELECT a.immigration_airline, a.n_records, a.n_flights, coalesce(h.n_carriers, 0) AS n_carriers,
  coalesce(h.any_active, false) AS any_active
FROM (SELECT immigration_airline, count(*) AS n_records, count(DISTINCT immigration_flight_number) AS n_flights
      FROM conformed_fact GROUP BY 1) a
LEFT JOIN (SELECT airline_iata, count(*) AS n_carriers, coalesce(bool_or(airline_active = 'Y'), false) AS any_active
           FROM clean_airlines GROUP BY 1) h
  ON h.airline_iata = a.immigration_airline"""
)

TOP_CARRIERS_PER_PORT_SQL = (
    STAR_CTES_SQL
    + """SELECT immigration_country_port,
  CAST(row_number() OVER (PARTITION BY immigration_country_port ORDER BY n_records DESC, immigration_airline)
       AS INTEGER) AS rank,
  immigration_airline, n_records,
  n_records / sum(n_records) OVER (PARTITION BY immigration_country_port) AS port_share
FROM (SELECT immigration_country_port, immigration_airline, count(*) AS n_records FROM conformed_fact GROUP BY 1, 2)
QUALIFY rank <= 3"""
)

MONTHLY_ARRIVALS_ROLLUP_SQL = (
    STAR_CTES_SQL
    + """SELECT CAST(CASE GROUPING(immigration_arrival_year, immigration_arrival_month, immigration_country_origin)
            WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
  immigration_arrival_year, immigration_arrival_month, immigration_country_origin, count(*) AS n_records
FROM conformed_fact
GROUP BY GROUPING SETS ((immigration_arrival_year, immigration_arrival_month, immigration_country_origin),
                        (immigration_arrival_year, immigration_arrival_month), ())"""
)

DAY_PARTITION_COUNTS_SQL = (
    STAR_CTES_SQL
    + """SELECT immigration_arrival_date AS arrival_date, count(*) AS n_rows,
  count(DISTINCT immigration_country_port) AS n_ports, count(*) / sum(count(*)) OVER () AS share
FROM conformed_fact GROUP BY 1"""
)

CITIZENSHIP_RESIDENCE_MISMATCH_SQL = (
    STAR_CTES_SQL
    + """SELECT p.immigration_country_cit, cc.citizenship_country_name, p.immigration_country_origin,
  oc.origin_country_name, p.n_records
FROM (SELECT immigration_country_cit, immigration_country_origin, count(*) AS n_records FROM conformed_fact
      WHERE immigration_country_cit IS NOT NULL AND immigration_country_origin IS NOT NULL
        AND immigration_country_cit <> immigration_country_origin
      GROUP BY 1, 2) p
LEFT JOIN """
    + _MIN_NAME.format(key="country_code", name="country_name", alias="citizenship_country_name", cte="clean_countries")
    + """ cc ON cc.country_code = p.immigration_country_cit
LEFT JOIN """
    + _MIN_NAME.format(key="country_code", name="country_name", alias="origin_country_name", cte="clean_countries")
    + " oc ON oc.country_code = p.immigration_country_origin"
)

PORT_DAY_CONCENTRATION_SQL = (
    STAR_CTES_SQL
    + """SELECT immigration_arrival_date AS arrival_date, CAST(sum(n) AS BIGINT) AS n_records, count(*) AS n_ports,
  arg_min(immigration_country_port, rank) AS top_port, max(n) / sum(n) AS top_port_share,
  CAST(min(CASE WHEN running * 2 >= day_total THEN rank END) AS INTEGER) AS ports_for_half
FROM (
  SELECT immigration_arrival_date, immigration_country_port, n,
    row_number() OVER w AS rank,
    sum(n) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running,
    sum(n) OVER (PARTITION BY immigration_arrival_date) AS day_total
  FROM (SELECT immigration_arrival_date, immigration_country_port, count(*) AS n FROM conformed_fact GROUP BY 1, 2)
  WINDOW w AS (PARTITION BY immigration_arrival_date ORDER BY n DESC, immigration_country_port)
)
GROUP BY immigration_arrival_date"""
)

ARRIVALS_BY_GENDER_AGE_BAND_SQL = (
    STAR_CTES_SQL
    + """SELECT immigration_visa_code AS visa_code, gender,
  CASE WHEN age IS NULL THEN NULL WHEN age < 0 THEN 'negative'
       ELSE CAST(CAST(floor(age / 10) * 10 AS BIGINT) AS VARCHAR) || '-' || CAST(CAST(floor(age / 10) * 10 + 9 AS BIGINT) AS VARCHAR)
  END AS age_band,
  count(*) AS n_records
FROM conformed_fact GROUP BY 1, 2, 3"""
)
