"""Audits of the arrivals star that need more than one generic operator."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.conform import all_ok, ok_column
from starmart.plans.arrivals import FOREIGN_KEYS, PARTITION_COLUMN
from starmart.plans.star import Star


def row_accounting(star: Star) -> DataFrame:
    """Per arrival day (NULL one group): input, kept and rejected rows, and failures per relation.

    One pass over the flagged fact and one partial aggregate per day. The law
    ``n_input = n_kept + n_rejected`` holds by construction.
    """
    flagged = star.flagged()
    ok = all_ok(FOREIGN_KEYS)
    return flagged.groupBy(F.col(PARTITION_COLUMN).alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("n_input"),
        F.count_if(ok).alias("n_kept"),
        F.count_if(~ok).alias("n_rejected"),
        *[F.count_if(~F.col(ok_column(fk.relation))).alias(f"n_fail_{fk.relation}") for fk in FOREIGN_KEYS],
    )


def state_lookup_consistency(states: DataFrame, cities: DataFrame, demographics: DataFrame) -> DataFrame:
    """Every state code of the two state lookups and the demographics, with where it appears.

    ``names_agree`` compares the state lookup's name with the city lookup's name
    for the code, ignoring case and surrounding spaces. ``consistent`` is true
    when the code is in all three and the names agree. The three inputs are
    stacked and grouped once by code; no outer joins.
    """
    tagged = (
        states.select(F.col("Abbreviation").alias("code"), F.lit("states").alias("src"), F.col("State").alias("name"))
        .unionByName(cities.select(F.col("abr_city").alias("code"), F.lit("cities").alias("src"), F.col("City").alias("name")))
        .unionByName(
            demographics.select(
                F.col("demo_state_code").alias("code"), F.lit("demographics").alias("src"), F.lit(None).cast("string").alias("name")
            )
        )
    )
    per_code = tagged.where(F.col("code").isNotNull()).groupBy("code").agg(
        F.min(F.when(F.col("src") == "states", F.col("name"))).alias("state_name"),
        F.min(F.when(F.col("src") == "cities", F.col("name"))).alias("city_name"),
        F.bool_or(F.col("src") == "states").alias("in_states"),
        F.bool_or(F.col("src") == "cities").alias("in_cities"),
        F.bool_or(F.col("src") == "demographics").alias("in_demographics"),
    )
    agree = F.coalesce(F.upper(F.trim("state_name")) == F.upper(F.trim("city_name")), F.lit(False))
    return per_code.select(
        "code",
        "state_name",
        "city_name",
        "in_states",
        "in_cities",
        "in_demographics",
        agree.alias("names_agree"),
        (F.col("in_states") & F.col("in_cities") & F.col("in_demographics") & agree).alias("consistent"),
    )
