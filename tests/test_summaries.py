"""The stored monthly summary after day loads: equal to one computed anew, with untouched months left alone."""

from __future__ import annotations

import datetime as dt
import glob

from pyspark.sql import functions as F

from oracle import bag
from starmart.plans import summaries, warehouse
from starmart.plans.arrivals import parquet_catalog
from starmart.plans.star import Star


def month_files(root: str, month: str) -> list[str]:
    return sorted(glob.glob(f"{root}/{summaries.SUMMARY_DIR}/{summaries.MONTH}={month}/*.parquet"))


def test_refresh_follows_loaded_days(spark, odd_tables, scratch):
    star = Star.open(spark, parquet_catalog(odd_tables))
    raw = star.sources["immigration"]
    warehouse.write_dimensions(star.dims, scratch)
    # The first fact lacks one day, and has another one moved into a month without arrivals.
    missing, moved, wrong = dt.date(2016, 5, 15), dt.date(2016, 6, 30), dt.date(2017, 3, 1)
    fact, day = star.conformed(), F.col("immigration_arrival_date")
    early = fact.where(F.coalesce(day != F.lit(missing), F.lit(True))).withColumn(
        "immigration_arrival_date", F.when(day == F.lit(moved), F.lit(wrong)).otherwise(day)
    )
    warehouse.write_fact(early, f"{scratch}/fact")
    summaries.store_port_months(spark, scratch)
    assert early.where(day == F.lit(wrong)).count() > 0 and month_files(scratch, "2017-03-01")
    april, june = month_files(scratch, "2016-04-01"), month_files(scratch, "2016-06-01")

    days = [missing, moved, wrong, None]
    warehouse.load_days(spark, raw, scratch, days)
    for _ in range(2):  # refreshing again changes nothing
        refreshed = summaries.refresh_port_months(spark, scratch, days)
        assert refreshed == [dt.date(2016, 5, 1), dt.date(2016, 6, 1), dt.date(2017, 3, 1), None]
        expected = summaries.port_months(fact).select(F.year("arrival_month"), F.month("arrival_month"), *summaries._DATA_SCHEMA.fieldNames())
        assert bag(summaries.read_port_months(spark, scratch).collect()) == bag(expected.collect())
    assert month_files(scratch, "2016-04-01") == april and month_files(scratch, "2016-06-01") != june
