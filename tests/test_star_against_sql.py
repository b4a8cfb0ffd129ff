"""Cleaned tables and conformance checks agree with their reference SQL."""

from __future__ import annotations

import pytest

from oracle import assert_matches_sql
from starmart.jobs import cleaning, conformance, decoding, quality, reports

CASES = [
    (cleaning.clean_arrivals, cleaning.CLEAN_ARRIVALS_SQL),
    (cleaning.clean_demographics, cleaning.CLEAN_DEMOGRAPHICS_SQL),
    (cleaning.clean_airports, cleaning.CLEAN_AIRPORTS_SQL),
    (cleaning.clean_airlines, cleaning.CLEAN_AIRLINES_SQL),
    (cleaning.clean_countries, cleaning.CLEAN_COUNTRIES_SQL),
    (cleaning.clean_visa, cleaning.CLEAN_VISA_SQL),
    (cleaning.clean_mode, cleaning.CLEAN_MODE_SQL),
    (conformance.conformed_fact, conformance.CONFORMED_FACT_SQL),
    (conformance.rejected_arrivals, conformance.REJECTED_ARRIVALS_SQL),
    (conformance.orphans_demographics, conformance.ORPHANS_DEMOGRAPHICS_SQL),
    (conformance.orphans_airports, conformance.ORPHANS_AIRPORTS_SQL),
    (conformance.orphans_airlines, conformance.ORPHANS_AIRLINES_SQL),
    (conformance.orphans_countries, conformance.ORPHANS_COUNTRIES_SQL),
    (conformance.orphans_visa, conformance.ORPHANS_VISA_SQL),
    (conformance.orphans_mode, conformance.ORPHANS_MODE_SQL),
    (conformance.orphans_citizenship, conformance.ORPHANS_CITIZENSHIP_SQL),
    (conformance.integrity_before_conform, conformance.INTEGRITY_BEFORE_CONFORM_SQL),
    (conformance.fact_row_accounting, conformance.FACT_ROW_ACCOUNTING_SQL),
    (reports.star_view, reports.STAR_VIEW_SQL),
    (reports.arrivals_by_day_port, reports.ARRIVALS_BY_DAY_PORT_SQL),
    (reports.top_ports, reports.TOP_PORTS_SQL),
    (reports.arrivals_by_origin_visa, reports.ARRIVALS_BY_ORIGIN_VISA_SQL),
    (reports.stay_length_summary, reports.STAY_LENGTH_SUMMARY_SQL),
    (reports.state_population_profile, reports.STATE_POPULATION_PROFILE_SQL),
    (reports.arrivals_by_state_population, reports.ARRIVALS_BY_STATE_POPULATION_SQL),
    (reports.carrier_activity, reports.CARRIER_ACTIVITY_SQL),
    (reports.top_carriers_per_port, reports.TOP_CARRIERS_PER_PORT_SQL),
    (reports.monthly_arrivals_rollup, reports.MONTHLY_ARRIVALS_ROLLUP_SQL),
    (reports.citizenship_residence_mismatch, reports.CITIZENSHIP_RESIDENCE_MISMATCH_SQL),
    (reports.port_day_concentration, reports.PORT_DAY_CONCENTRATION_SQL),
    (reports.arrivals_by_gender_age_band, reports.ARRIVALS_BY_GENDER_AGE_BAND_SQL),
    (quality.state_lookup_consistency, quality.STATE_LOOKUP_CONSISTENCY_SQL),
    (decoding.arrival_date_decode, decoding.ARRIVAL_DATE_DECODE_SQL),
    (decoding.expiration_date_parse, decoding.EXPIRATION_DATE_PARSE_SQL),
    (decoding.overstay_candidates, decoding.OVERSTAY_CANDIDATES_SQL),
    (decoding.late_filed_records, decoding.LATE_FILED_RECORDS_SQL),
    (decoding.malformed_value_quarantine, decoding.MALFORMED_VALUE_QUARANTINE_SQL),
    (decoding.airport_locations, decoding.AIRPORT_LOCATIONS_SQL),
    (decoding.repeated_admissions, decoding.REPEATED_ADMISSIONS_SQL),
    (decoding.input_cap, decoding.INPUT_CAP_SQL),
    (quality.table_row_counts, quality.TABLE_ROW_COUNTS_SQL),
    (quality.table_has_rows, quality.TABLE_HAS_ROWS_SQL),
    (quality.null_profile, quality.NULL_PROFILE_SQL),
    (quality.duplicate_profile, quality.DUPLICATE_PROFILE_SQL),
    (quality.dimension_key_uniqueness, quality.DIMENSION_KEY_UNIQUENESS_SQL),
    (quality.source_catalog_load, quality.SOURCE_CATALOG_LOAD_SQL),
    (quality.schema_conformance_check, quality.SCHEMA_CONFORMANCE_CHECK_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables", "odd_tables"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_matches_sql(job(spark, folder), folder, sql)
