"""Row-level decodings and checks of raw arrival records and airports.

All of these are map-only plans over a single scan (no shuffle), except
:func:`repeated_admissions`, which groups by admission number.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.parse import (
    days_after,
    double_text,
    is_whole,
    parse_decimal_text,
    parse_packed_date,
    truncate_to,
)
from starmart.plans.arrivals import DEFAULT_EPOCH

# Date the overstay check runs against unless another is given.
DEFAULT_AS_OF = dt.date(2016, 12, 31)


def decode_dates(raw: DataFrame, epoch: dt.date = DEFAULT_EPOCH) -> DataFrame:
    """Arrival and departure dates from day counts, their parts and the stay length."""
    arr = days_after(epoch, "arrdate")
    dep = days_after(epoch, "depdate")
    return raw.select(
        truncate_to("cicid", "bigint").alias("record_id"),
        arr.alias("arrival_date"),
        dep.alias("departure_date"),
        F.month(arr).alias("arrival_month"),
        F.year(arr).alias("arrival_year"),
        F.month(dep).alias("departure_month"),
        F.year(dep).alias("departure_year"),
        F.datediff(dep, arr).alias("stay_days"),
    )


def expiration_status(raw: Column) -> Column:
    """``missing``, ``ds`` (duration of status), ``date`` or ``invalid``."""
    return (
        F.when(raw.isNull() | (F.trim(raw) == ""), F.lit("missing"))
        .when(F.trim(raw) == "D/S", F.lit("ds"))
        .when(parse_packed_date(raw, "MMddyyyy").isNotNull(), F.lit("date"))
        .otherwise(F.lit("invalid"))
    )


def admitted_until(raw: Column) -> Column:
    """The admitted-until date when the field is a valid ``MMddyyyy`` date, else NULL."""
    return parse_packed_date(raw, "MMddyyyy")


def parse_expiration(raw: DataFrame) -> DataFrame:
    """The admitted-until field of every record, classified and parsed."""
    d = F.col("dtaddto")
    return raw.select(
        truncate_to("cicid", "bigint").alias("record_id"),
        d.alias("raw"),
        expiration_status(d).alias("status"),
        admitted_until(d).alias("admitted_until"),
    )


def overstay_candidates(raw: DataFrame, as_of: dt.date = DEFAULT_AS_OF, epoch: dt.date = DEFAULT_EPOCH) -> DataFrame:
    """Records that left after their admitted-until date, or had not left by ``as_of``.

    ``kind`` is ``late_departure`` (``days_over`` counts from the admitted-until
    date to departure) or ``no_departure`` (from that date to ``as_of``).
    """
    dated = raw.select(
        truncate_to("cicid", "bigint").alias("record_id"),
        admitted_until(F.col("dtaddto")).alias("admitted_until"),
        days_after(epoch, "depdate").alias("departure_date"),
    )
    until, dep, cutoff = F.col("admitted_until"), F.col("departure_date"), F.lit(as_of)
    kind = F.when(dep > until, F.lit("late_departure")).when(dep.isNull() & (until < cutoff), F.lit("no_departure"))
    days_over = F.when(dep.isNotNull(), F.datediff(dep, until)).otherwise(F.datediff(cutoff, until))
    return dated.where(until.isNotNull() & kind.isNotNull()).select(
        "record_id", "admitted_until", "departure_date", kind.alias("kind"), days_over.alias("days_over")
    )


def late_filed_records(raw: DataFrame, max_lag_days: int = 7, epoch: dt.date = DEFAULT_EPOCH) -> DataFrame:
    """Records filed more than ``max_lag_days`` after arrival, or outside their file's month."""
    arr = days_after(epoch, "arrdate")
    filed = parse_packed_date(F.col("dtadfile"), "yyyyMMdd")
    year_f, month_f = truncate_to("i94yr", "int"), truncate_to("i94mon", "int")
    outside = ~(F.month(arr).eqNullSafe(month_f) & F.year(arr).eqNullSafe(year_f))
    lag = F.datediff(filed, arr)
    return raw.where(arr.isNotNull() & filed.isNotNull() & ((lag > max_lag_days) | outside)).select(
        truncate_to("cicid", "bigint").alias("record_id"),
        arr.alias("arrival_date"),
        filed.alias("filed_date"),
        lag.alias("lag_days"),
        year_f.alias("file_year"),
        month_f.alias("file_month"),
        outside.alias("outside_file_month"),
    )


# Raw numeric fields that must hold whole numbers.
WHOLE_FIELDS = ("cicid", "admnum", "i94yr", "i94mon", "i94bir", "biryear", "i94visa", "i94cit", "i94res", "i94mode")
# Codes allowed for travel mode and visa category.
MODE_DOMAIN = (1.0, 2.0, 3.0, 9.0)
VISA_DOMAIN = (1.0, 2.0, 3.0)


def _issue(cond: Column, field: str, reason: str) -> Column:
    return F.when(
        cond,
        F.struct(F.lit(field).alias("field"), double_text(F.col(field)).alias("raw_value"), F.lit(reason).alias("reason")),
    )


def malformed_values(raw: DataFrame, epoch: dt.date = DEFAULT_EPOCH) -> DataFrame:
    """One row per (record, field, reason) for raw values cleaning nulls or that break their domain.

    Only non-NULL values are tested. A record with several problems gives
    several rows, and a repeated record repeats its rows.
    """
    issues = [_issue(F.col(c).isNotNull() & ~is_whole(c), c, "not_whole") for c in WHOLE_FIELDS]
    issues += [
        _issue(F.col(c).isNotNull() & days_after(epoch, c).isNull(), c, "no_date") for c in ("arrdate", "depdate")
    ]
    issues += [
        _issue(F.col("i94bir") < 0, "i94bir", "out_of_domain"),
        _issue(F.col("i94mode").isNotNull() & ~F.col("i94mode").isin(*MODE_DOMAIN), "i94mode", "out_of_domain"),
        _issue(F.col("i94visa").isNotNull() & ~F.col("i94visa").isin(*VISA_DOMAIN), "i94visa", "out_of_domain"),
        _issue(F.col("depdate") < F.col("arrdate"), "depdate", "departs_before_arrival"),
    ]
    found = raw.select(F.col("cicid").alias("record_id"), F.array_compact(F.array(*issues)).alias("issues"))
    return found.select("record_id", F.inline("issues"))


def airport_locations(airports: DataFrame) -> DataFrame:
    """Longitude and latitude split from ``'lon, lat'`` text, and whether they are in range."""
    parts = F.split(F.col("airport_coordinates"), ",", -1)
    two = F.coalesce(F.size(parts) == 2, F.lit(False))
    lon = parse_decimal_text(F.get(parts, 0))
    lat = parse_decimal_text(F.get(parts, 1))
    ok = two & lon.isNotNull() & lat.isNotNull()
    located = airports.select(
        "airport_ident",
        "airport_local_code",
        F.when(ok, lon).alias("longitude"),
        F.when(ok, lat).alias("latitude"),
    )
    return located.withColumn(
        "valid",
        F.coalesce(F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90), F.lit(False)),
    )


def repeated_admissions(fact: DataFrame, record_id: str = "immigration_id") -> DataFrame:
    """Admission numbers held by more than one distinct record, with first and last arrival.

    Exact copies (same record id) count once, because records are counted
    distinct; min, max and distinct ports ignore copies anyway. Spark expands
    the two distinct counts and aggregates on (admission number, value) before
    it aggregates on the admission number, so a traveller with a huge number
    of records is spread over many tasks.
    """
    return (
        fact.where(F.col("immigration_admission_number").isNotNull())
        .groupBy("immigration_admission_number")
        .agg(
            F.count_distinct(record_id).alias("n_records"),
            F.min("immigration_arrival_date").alias("first_arrival"),
            F.max("immigration_arrival_date").alias("last_arrival"),
            F.count_distinct("immigration_country_port").alias("n_ports"),
        )
        .where(F.col("n_records") > 1)
    )
