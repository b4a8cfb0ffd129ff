"""Reports on how travellers move: presence by day, port trends, repeated visits, flights and visa classes.

Arrivals are reduced to one row per key and day before any window runs, so a
window sees at most one row per calendar day of its key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE = "immigration_country_state"
PORT = "immigration_country_port"
ARRIVED, LEFT = "immigration_arrival_date", "immigration_departure_date"
# Visa classes of each visa category code.
VISA_CLASSES = {
    1: ("B1", "E1", "E2", "GMB", "I", "I1", "WB"),
    2: ("B2", "CP", "CPL", "GMT", "SBP", "WT"),
    3: ("F1", "F2", "M1", "M2"),
}


def _grid(fact: DataFrame, key: str) -> DataFrame:
    """Every value of ``key`` with every arrival date: code lists and a calendar, both short."""
    return fact.select(key).distinct().crossJoin(F.broadcast(fact.select(F.col(ARRIVED).alias("day")).distinct()))


def travellers_present_by_day(fact: DataFrame) -> DataFrame:
    """Travellers in each state on each arrival date.

    ``n_present`` counts those whose stay covers the day, ``n_open`` those
    without a recorded departure and ``n_arrived`` the day's arrivals. Each stay
    becomes an event at its start and one after its end; running sums over the
    events give the counts, so a long stay costs no more than a short one.
    Stays that end before they begin are left out.
    """
    stays = fact.where(F.col(ARRIVED).isNotNull() & F.coalesce(F.col(LEFT) >= F.col(ARRIVED), F.lit(True)))
    known = F.col(LEFT).isNotNull().cast("int")
    start = F.struct(F.col(ARRIVED).alias("day"), known.alias("present"), (1 - known).alias("open"), F.lit(1).alias("arrived"))
    end = F.struct(F.date_add(LEFT, 1).alias("day"), (-known).alias("present"), F.lit(0).alias("open"), F.lit(0).alias("arrived"))
    events = stays.select(STATE, F.inline(F.array(start, end))).where("day IS NOT NULL")
    events = events.groupBy(STATE, "day").agg(*[F.sum(c).alias(c) for c in ("present", "open", "arrived")])
    days = _grid(stays, STATE).withColumn("listed", F.lit(True))
    until = Window.partitionBy(STATE).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def so_far(name: str):
        return F.coalesce(F.sum(name).over(until), F.lit(0)).alias(f"n_{name}")

    counted = events.join(days, [STATE, "day"], "full").select(
        "day", STATE, "listed", so_far("present"), so_far("open"), F.coalesce("arrived", F.lit(0)).alias("n_arrived")
    )
    return counted.where("listed").drop("listed")


def port_volume_trend(fact: DataFrame) -> DataFrame:
    """Each port's arrivals per day against the mean of the seven calendar days before.

    The mean is NULL in the first week of the data, and the ratio also where the mean is 0.
    """
    dated = fact.where(F.col(ARRIVED).isNotNull())
    counts = dated.groupBy(PORT, F.col(ARRIVED).alias("day")).agg(F.count(F.lit(1)).alias("n"))
    first = dated.agg(F.min(ARRIVED).alias("first"))
    week = Window.partitionBy(PORT).orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    daily = _grid(dated, PORT).join(counts, [PORT, "day"], "left").crossJoin(F.broadcast(first))
    mean = F.when(F.datediff("day", "first") >= 7, F.coalesce(F.sum("n").over(week), F.lit(0)) / 7)
    rows = daily.select(PORT, "day", F.coalesce("n", F.lit(0)).alias("n_records"), mean.alias("previous_week_mean"))
    return rows.withColumn("ratio", F.col("n_records") / F.nullif("previous_week_mean", F.lit(0.0)))


def reentry_intervals(arrivals: DataFrame) -> DataFrame:
    """Each repeated visit of a traveller with the visit before it.

    Copies of a record count once. Visits are put in order within each month
    first, and the first visit of a month then meets the last one before it. So
    a number that many records share is not sorted in one task.
    """
    visits = (
        arrivals.where(F.col(ARRIVED).isNotNull() & F.col("immigration_admission_number").isNotNull())
        .select("immigration_id", F.col("immigration_admission_number").alias("number"), F.struct(ARRIVED, "immigration_id", LEFT).alias("visit"))
        .dropDuplicates(["immigration_id"])
        .withColumn("month", F.trunc(F.col(f"visit.{ARRIVED}"), "month"))
    )
    in_month = visits.withColumn("previous", F.lag("visit").over(Window.partitionBy("number", "month").orderBy("visit")))
    months = visits.groupBy("number", "month").agg(F.max("visit").alias("last"))
    earlier = months.select("number", "month", F.lag("last").over(Window.partitionBy("number").orderBy("month")).alias("before"))
    linked = in_month.join(earlier, ["number", "month"]).withColumn("previous", F.coalesce("previous", "before")).where("previous IS NOT NULL")
    away = F.datediff(f"visit.{ARRIVED}", f"previous.{LEFT}")
    return linked.select(
        "immigration_id",
        F.col("number").alias("immigration_admission_number"),
        F.col("previous.immigration_id").alias("previous_id"),
        F.col(f"visit.{ARRIVED}").alias("arrival_date"),
        F.datediff(f"visit.{ARRIVED}", f"previous.{ARRIVED}").alias("days_between_arrivals"),
        away.alias("days_away"),
        (away < 0).alias("overlaps"),
    )


def visa_class_consistency(arrivals: DataFrame) -> DataFrame:
    """Arrivals whose visa class belongs to another category than their visa code, per class and code."""
    category = F.create_map(*[F.lit(x) for code, classes in VISA_CLASSES.items() for c in classes for x in (c, code)])
    counts = arrivals.groupBy("immigration_visa_type", "immigration_visa_code").agg(F.count(F.lit(1)).alias("n_records"))
    known = counts.where(F.col("immigration_visa_type").isNotNull()).withColumn("expected_code", F.try_element_at(category, "immigration_visa_type"))
    share = F.col("n_records") / F.sum("n_records").over(Window.partitionBy("immigration_visa_type"))
    rows = known.select("immigration_visa_type", "immigration_visa_code", "expected_code", "n_records", share.alias("class_share"))
    return rows.where("immigration_visa_code != expected_code")


def flight_passenger_loads(fact: DataFrame) -> DataFrame:
    """Passengers, ports of entry and origins of each flight and arrival day; leading zeros of flight numbers do not count."""
    by_air = fact.where((F.col("immigration_arrival_mode") == 1) & F.col("immigration_flight_number").isNotNull())
    flight = F.regexp_replace("immigration_flight_number", "^0+(?=.)", "").alias("flight")
    return by_air.groupBy(ARRIVED, "immigration_airline", flight).agg(
        F.count_distinct("immigration_id").alias("n_passengers"),
        F.count_distinct(PORT).alias("n_ports"),
        F.count_distinct("immigration_country_origin").alias("n_origins"),
    )


def stay_survival_by_visa_class(fact: DataFrame, as_of: dt.date) -> DataFrame:
    """Per visa class, the share of travellers still present after each number of days at which some left.

    This is the product-limit estimate. A stay without a departure up to
    ``as_of`` counts among those present for as long as it is known to have
    lasted, and never as a departure. Stays are counted per class and length
    first, so the running product sees one row per length.
    """
    until = F.lit(as_of)
    ended = F.coalesce(F.col(LEFT) <= until, F.lit(False))
    stays = fact.where((F.col(ARRIVED) <= until) & F.coalesce(F.col(LEFT) >= F.col(ARRIVED), F.lit(True)))
    days = F.datediff(F.when(ended, F.col(LEFT)).otherwise(until), ARRIVED).alias("stay_days")
    lengths = stays.groupBy("immigration_visa_type", days).agg(F.count(F.lit(1)).alias("n"), F.count_if(ended).alias("n_departed"))
    by_length = Window.partitionBy("immigration_visa_type").orderBy("stay_days")
    longer = by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    shorter = by_length.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = lengths.withColumn("n_at_risk", F.sum("n").over(longer))
    share = F.product(1 - F.col("n_departed") / F.col("n_at_risk")).over(shorter)
    rows = at_risk.withColumn("share_present", share).where("n_departed > 0")
    return rows.select("immigration_visa_type", "stay_days", "n_at_risk", "n_departed", "share_present")


def port_airport_match_review(arrivals: DataFrame, airports: DataFrame) -> DataFrame:
    """Each port of entry with its records and the airports that share its code.

    ``n_local`` counts the airports by local code, on which conformance rests,
    and ``n_iata`` those by IATA code. ``n_regions`` above 1 means that the
    local code belongs to airports far apart.
    """
    ports = arrivals.groupBy(PORT).agg(F.count(F.lit(1)).alias("n_records"))
    found = F.count_distinct("airport_ident")
    regions = F.count_distinct("airport_region_country").alias("n_regions")
    local = airports.groupBy(F.col("airport_local_code").alias(PORT)).agg(found.alias("n_local"), regions)
    iata = airports.groupBy(F.col("airport_iata_code").alias(PORT)).agg(found.alias("n_iata"))
    matched = ports.join(local, PORT, "left").join(iata, PORT, "left").na.fill(0, ["n_local", "n_iata", "n_regions"])
    return matched.select(PORT, "n_records", "n_local", "n_iata", "n_regions")
