"""Reports over the arrivals fact.

Every report aggregates the fact first and joins only the small aggregate to
lookups. Each aggregate is a two-phase hash aggregate: a partial aggregate on
the map side collapses each key to one row per task, so a hot key (a port with
a third of all arrivals, for example) adds no shuffle volume. Windows and
top-k steps run on the aggregated rows only. Their size is bounded by the
number of keys, not by the number of arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.lookup import attach, one_row_per_key

PORT = "immigration_country_port"
DAY = "immigration_arrival_date"


def star_view(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The fact with country (residence and citizenship), visa and mode names.

    Each lookup is reduced to one row per code (the smallest name), so rows
    never multiply. Demographics, airports and airlines are not attached,
    because their keys repeat.
    """
    countries = one_row_per_key(dims["countries"], "country_code", {"country_name": "origin_country_name"})
    citizenship = one_row_per_key(dims["countries"], "country_code", {"country_name": "citizenship_country_name"})
    visa = one_row_per_key(dims["visa"], "visa_code", {"visa_name": "visa_name"})
    mode = one_row_per_key(dims["mode"], "mode_code", {"mode_name": "mode_name"})
    return attach(
        fact,
        [
            ("immigration_country_origin", countries),
            ("immigration_country_cit", citizenship),
            ("immigration_visa_code", visa),
            ("immigration_arrival_mode", mode),
        ],
    )


def arrivals_by_day_port(fact: DataFrame) -> DataFrame:
    """Rows and travellers per (arrival date, port); a NULL date is one group."""
    return fact.groupBy(DAY, PORT).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum("immigration_count").cast("bigint").alias("n_travellers"),
    )


def port_counts(fact: DataFrame) -> DataFrame:
    return fact.groupBy(PORT).agg(F.count(F.lit(1)).alias("n_records"))


def share_of_total(column: str) -> F.Column:
    """``column`` over its total across all rows of a per-key aggregate.

    The total is a window over the aggregate, so the fact is scanned once. The
    window brings every per-key row into one task, which suits keys from a
    bounded code list (ports, days), not keys that grow with the data.
    """
    return F.col(column) / F.sum(column).over(Window.partitionBy())


def top_ports(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest ports, ties by port code; share of all rows.

    One scan of the fact: per-port counts (a partial aggregate on the map
    side), the share over their total, then a top-k of ``n`` rows.
    """
    order = [F.col("n_records").desc(), F.col(PORT).asc()]
    counts = port_counts(fact)
    shared = counts.withColumn("share", share_of_total("n_records"))
    top = shared.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        F.col(PORT),
        F.col("n_records"),
        F.col("share"),
    )


def arrivals_by_origin_visa(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Rows and mean age per (residence country, visa code), with both names.

    Grouped on the codes first. The names attach to the small result.
    """
    grouped = fact.groupBy(
        F.col("immigration_country_origin"), F.col("immigration_visa_code").alias("visa_code")
    ).agg(F.count(F.lit(1)).alias("n_records"), F.avg("age").alias("mean_age"))
    named = attach(
        grouped,
        [
            ("immigration_country_origin", one_row_per_key(dims["countries"], "country_code", {"country_name": "origin_country_name"})),
            ("visa_code", one_row_per_key(dims["visa"], "visa_code", {"visa_name": "visa_name"})),
        ],
    )
    return named.select(
        "immigration_country_origin", "origin_country_name", "visa_code", "visa_name", "n_records", "mean_age"
    )


def stay_days() -> F.Column:
    return F.datediff("immigration_departure_date", "immigration_arrival_date")


def counted_stay() -> F.Column:
    """Stay length when both dates are known and the stay is not negative, else NULL."""
    s = stay_days()
    return F.when(s >= 0, s)


def stay_length_summary(fact: DataFrame) -> DataFrame:
    """Per visa class: rows, rows with a usable stay, and mean, min and max stay."""
    stay = counted_stay()
    return fact.groupBy("immigration_visa_type").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count(stay).alias("n_with_stay"),
        F.avg(stay).alias("mean_stay"),
        F.min(stay).cast("int").alias("min_stay"),
        F.max(stay).cast("int").alias("max_stay"),
    )


def approx_stay_quantiles(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of stay per visa class.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so a
    visa class with a third of all rows costs one summary per task. Rank error
    is at most ``1 / accuracy`` of the group's size.
    """
    stay = counted_stay()
    q = F.percentile_approx(stay, [0.5, 0.9], accuracy)
    return (
        fact.where(stay.isNotNull())
        .groupBy("immigration_visa_type")
        .agg(F.count(F.lit(1)).alias("n_with_stay"), q.alias("q"))
        .select(
            "immigration_visa_type",
            "n_with_stay",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
        )
    )


def state_population_profile(demographics: DataFrame) -> DataFrame:
    """One row per state code: smallest state name, surveyed cities, their population.

    A city's total repeats on each of its category rows, so each city counts
    once: the largest total per (state code, city) is taken before summing.
    """
    per_city = demographics.groupBy("demo_state_code", "demo_city").agg(
        F.max("demo_total_population").alias("city_total"), F.min("demo_state").alias("state_name")
    )
    return per_city.groupBy("demo_state_code").agg(
        F.min("state_name").alias("state_name"),
        F.count("demo_city").alias("n_cities"),
        F.sum("city_total").cast("bigint").alias("total_population"),
    )


def arrivals_by_state_population(fact: DataFrame, profile: DataFrame) -> DataFrame:
    """Arrivals per state of stay, with the state's surveyed population and rate per 100k."""
    per_state = fact.groupBy("immigration_country_state").agg(F.count(F.lit(1)).alias("n_records"))
    joined = per_state.join(
        profile.select(F.col("demo_state_code"), F.col("total_population")),
        F.col("immigration_country_state") == F.col("demo_state_code"),
        "left",
    )
    pop = F.col("total_population")
    return joined.select(
        "immigration_country_state",
        "n_records",
        pop,
        F.when(pop.isNotNull() & (pop != 0), F.col("n_records") * F.lit(100000.0) / pop).alias("arrivals_per_100k"),
    )


def carrier_activity(fact: DataFrame, airlines: DataFrame) -> DataFrame:
    """Per carrier code: rows, distinct flight numbers, carriers holding the code, any active."""
    per_code = fact.groupBy("immigration_airline").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("immigration_flight_number").alias("n_flights"),
    )
    holders = airlines.groupBy(F.col("airline_iata")).agg(
        F.count(F.lit(1)).alias("n_carriers"),
        F.coalesce(F.bool_or(F.col("airline_active") == "Y"), F.lit(False)).alias("any_active"),
    )
    joined = per_code.join(holders, F.col("immigration_airline") == F.col("airline_iata"), "left")
    return joined.select(
        "immigration_airline",
        "n_records",
        "n_flights",
        F.coalesce("n_carriers", F.lit(0)).cast("bigint").alias("n_carriers"),
        F.coalesce("any_active", F.lit(False)).alias("any_active"),
    )


def top_carriers_per_port(fact: DataFrame, k: int = 3) -> DataFrame:
    """Per port, its ``k`` busiest carriers (ties by code) and their share of the port.

    The windows run on per-(port, carrier) counts, so a port's partition holds
    one row per carrier however many arrivals it has.
    """
    counts = fact.groupBy(PORT, "immigration_airline").agg(F.count(F.lit(1)).alias("n_records"))
    by_port = Window.partitionBy(PORT)
    ranked = counts.select(
        PORT,
        F.row_number()
        .over(by_port.orderBy(F.col("n_records").desc(), F.col("immigration_airline").asc()))
        .alias("rank"),
        "immigration_airline",
        "n_records",
        (F.col("n_records") / F.sum("n_records").over(by_port)).alias("port_share"),
    )
    return ranked.where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast("int"))


def monthly_arrivals_rollup(fact: DataFrame) -> DataFrame:
    """Rows per (year, month, residence country), per (year, month), and overall.

    ``level`` is 2, 1 and 0 for the three grouping sets, so a NULL arrival
    date group stays apart from a subtotal.
    """
    y, m, o = "immigration_arrival_year", "immigration_arrival_month", "immigration_country_origin"
    grouped = fact.groupingSets([[y, m, o], [y, m], []], y, m, o).agg(
        F.count(F.lit(1)).alias("n_records"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0).cast("int")
    return grouped.select(level.alias("level"), y, m, o, "n_records")


def approx_distinct_travellers_by_port(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows per port and an estimate of distinct admission numbers (HyperLogLog++).

    The sketch merges across tasks, so the distinct count needs no shuffle of
    admission numbers. Relative standard deviation is ``rsd``.
    """
    return fact.groupBy(PORT).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.approx_count_distinct("immigration_admission_number", rsd).alias("approx_travellers"),
    )


def day_partition_counts(fact: DataFrame) -> DataFrame:
    """Rows and distinct ports per arrival date, and each day's share of all rows."""
    per_day = fact.groupBy(F.col(DAY).alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct(PORT).alias("n_ports")
    )
    return per_day.withColumn("share", share_of_total("n_rows"))


def citizenship_residence_mismatch(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Arrivals whose citizenship country differs from the residence country, per pair, with names.

    Only rows where both codes are known count. The pairs are aggregated
    first; the country names attach to the small result.
    """
    cit, res = F.col("immigration_country_cit"), F.col("immigration_country_origin")
    pairs = (
        fact.where(cit.isNotNull() & res.isNotNull() & (cit != res))
        .groupBy(cit, res)
        .agg(F.count(F.lit(1)).alias("n_records"))
    )
    named = attach(
        pairs,
        [
            ("immigration_country_cit", one_row_per_key(dims["countries"], "country_code", {"country_name": "citizenship_country_name"})),
            ("immigration_country_origin", one_row_per_key(dims["countries"], "country_code", {"country_name": "origin_country_name"})),
        ],
    )
    return named.select(
        "immigration_country_cit", "citizenship_country_name", "immigration_country_origin", "origin_country_name", "n_records"
    )


def port_day_concentration(fact: DataFrame) -> DataFrame:
    """Per arrival day: rows, ports, the busiest port and its share, ports covering half the rows.

    Ports are ranked by rows (ties by code) within each day over per-(day, port)
    counts. A day's window partition therefore holds one row per port, however
    heavy the day is.
    """
    counts = fact.groupBy(DAY, PORT).agg(F.count(F.lit(1)).alias("n"))
    ranked_by = Window.partitionBy(DAY).orderBy(F.col("n").desc(), F.col(PORT).asc())
    ranked = counts.select(
        DAY,
        PORT,
        "n",
        F.row_number().over(ranked_by).alias("rank"),
        F.sum("n").over(ranked_by.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("running"),
        F.sum("n").over(Window.partitionBy(DAY)).alias("day_total"),
    )
    return ranked.groupBy(F.col(DAY).alias("arrival_date")).agg(
        F.sum("n").alias("n_records"),
        F.count(F.lit(1)).alias("n_ports"),
        F.min_by(PORT, "rank").alias("top_port"),
        (F.max("n") / F.sum("n")).alias("top_port_share"),
        F.min(F.when(F.col("running") * 2 >= F.col("day_total"), F.col("rank"))).cast("int").alias("ports_for_half"),
    )


def age_band() -> F.Column:
    """Ten-year band of ``age`` as text (``30-39``); ``negative`` below 0, NULL when age is NULL."""
    low = F.floor(F.col("age") / 10) * 10
    return (
        F.when(F.col("age").isNull(), F.lit(None).cast("string"))
        .when(F.col("age") < 0, F.lit("negative"))
        .otherwise(F.concat(low.cast("string"), F.lit("-"), (low + 9).cast("string")))
    )


def arrivals_by_gender_age_band(fact: DataFrame) -> DataFrame:
    """Arrivals per visa category, gender and ten-year age band.

    A negative age and a missing age form their own groups, so bad ages stay
    visible instead of falling into a band.
    """
    return fact.groupBy(
        F.col("immigration_visa_code").alias("visa_code"), F.col("gender"), age_band().alias("age_band")
    ).agg(F.count(F.lit(1)).alias("n_records"))
