"""Travel reports against their SQL, and repeated visits under one number that many records share."""

from __future__ import annotations

import datetime as dt

import pytest

from oracle import assert_matches_sql
from starmart.jobs import travel as jobs
from starmart.plans import travel

NAMES = [
    "travellers_present_by_day", "port_volume_trend", "reentry_intervals", "visa_class_consistency", "flight_passenger_loads",
    "stay_survival_by_visa_class", "port_airport_match_review",
]


@pytest.mark.parametrize("name", NAMES)
def test_reports_match_sql(spark, odd_tables, name):
    assert_matches_sql(getattr(jobs, name)(spark, odd_tables), odd_tables, getattr(jobs, f"{name.upper()}_SQL"))


def test_visits_are_linked_across_months(spark):
    # Made-up visits: (record, number, arrival, departure), one of them delivered twice.
    visits = [
        (1, 7, "2016-04-30", "2016-05-02"), (2, 7, "2016-05-01", None), (3, 7, "2016-05-01", "2016-05-03"), (4, 7, "2016-08-01", None),
        (4, 7, "2016-08-01", None), (5, 8, "2016-05-01", None), (6, None, "2016-05-01", None), (7, 7, None, None),
    ]
    names = "immigration_id long, immigration_admission_number long, arrived string, departed string"
    arrivals = spark.createDataFrame(visits, names).selectExpr(
        "*", "date(arrived) AS immigration_arrival_date", "date(departed) AS immigration_departure_date"
    )
    rows = travel.reentry_intervals(arrivals).orderBy("immigration_id").collect()
    assert [(r.immigration_id, r.previous_id, r.days_between_arrivals, r.days_away, r.overlaps) for r in rows] == [
        (2, 1, 1, -1, True), (3, 2, 0, None, None), (4, 3, 92, 90, False),
    ]


def test_open_stays_count_as_present_for_as_long_as_they_are_known(spark):
    # Made-up stays: (class, arrival, departure). The third leaves only after the day of the estimate.
    stays = [("B2", 1, 3), ("B2", 1, 5), ("B2", 1, 30), ("B2", 8, None), ("B2", 9, 8), ("B2", 25, None), (None, 1, 1)]
    fact = spark.createDataFrame(stays, "immigration_visa_type string, a int, d int").selectExpr(
        "*", "make_date(2016, 5, a) AS immigration_arrival_date", "make_date(2016, 5, d) AS immigration_departure_date"
    )
    rows = travel.stay_survival_by_visa_class(fact, dt.date(2016, 5, 11)).orderBy("immigration_visa_type", "stay_days").collect()
    assert [tuple(r) for r in rows] == [(None, 0, 1, 1, 0.0), ("B2", 2, 4, 1, 0.75), ("B2", 4, 2, 1, 0.375)]
