"""Deliveries that hold part of a day's records: monthly files, corrections and streams, also when they stop part-way."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import bag
from starmart.operators.conform import verdict
from starmart.plans import warehouse
from starmart.plans.arrivals import clean_arrivals, parquet_catalog
from starmart.plans.star import Star
from starmart.streaming import arrivals as streams


@pytest.fixture(scope="module")
def star(spark, small_tables):
    return Star.open(spark, parquet_catalog(small_tables))


@pytest.fixture(scope="module")
def raw(spark, star, tmp_path_factory):
    """Records of a few arrival days, of two monthly files, and without a date."""
    day = F.col("arrdate")
    some = star.sources["immigration"].where(day.isNull() | day.isin(20560.0, 20573.0, 20574.0, 20610.0))
    path = str(tmp_path_factory.mktemp("records"))
    some.withColumn("i94mon", F.when(F.col("cicid") % 3 == 0, 5.0).otherwise(4.0)).write.mode("overwrite").parquet(path)
    return spark.read.schema(some.schema).parquet(path)


@pytest.fixture()
def root(star, scratch):
    warehouse.write_dimensions(star.dims, scratch)
    return scratch


def assert_holds(spark, star, root, records):
    """The warehouse holds exactly these records, the conformed ones as its fact."""
    cleaned = clean_arrivals(records)
    fact = warehouse.read_fact(spark, f"{root}/fact")
    rejected = warehouse.read_rejected(spark, f"{root}/rejected")
    assert bag(fact.collect()) == bag(star.conformed(cleaned).collect())
    assert bag(rejected.collect()) == bag(star.rejected(cleaned).collect())
    assert verdict(warehouse.audit(spark, root))


def files(root: str, day: str) -> set[str]:
    folder = f"{root}/fact/immigration_arrival_date={day}"
    return {f for f in os.listdir(folder) if f.endswith(".parquet")}


def test_a_repeated_backfill_ends_with_its_own_input(spark, star, raw, root):
    fewer = raw.where("arrdate IS NULL OR arrdate != 20573")
    for records in (raw, fewer, raw, raw):
        warehouse.backfill(spark, records, root)
        assert_holds(spark, star, root, records)
