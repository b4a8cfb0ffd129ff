"""The history of a dimension over several deliveries."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import bag
from starmart.plans import history

DAYS = [dt.date(2020, 1, d) for d in (1, 5, 9, 20)]
# Made-up deliveries: b changes and changes back, c is missing for a while, d has only NULLs beside its key.
DELIVERIES = [
    [("a", "x", 1.0), ("b", "x", None), ("c", "x", 3.0), ("d", None, None)],
    [("a", "x", 1.0), ("b", "X", None), ("d", None, None), ("d", None, None)],
    [],
    [("a", "x", 1.0), ("b", "x", None), ("c", "x", 3.0)],
]


def load(spark, path, n):
    delivered = spark.createDataFrame(DELIVERIES[n], "code string, name string, size double")
    history.load_delivery(spark, path, delivered, DAYS[n])
    return delivered


def test_versions_follow_the_deliveries(spark, scratch):
    loaded = [load(spark, scratch, n) for n in range(4)]
    versions = history.read_history(spark, scratch, loaded[0].schema)
    first, second, third, last = DAYS
    assert bag(versions.collect()) == bag(
        [
            ("a", "x", 1.0, first, third),
            ("a", "x", 1.0, last, None),
            ("b", "x", None, first, second),
            ("b", "X", None, second, third),
            ("b", "x", None, last, None),
            ("c", "x", 3.0, first, second),
            ("c", "x", 3.0, last, None),
            ("d", None, None, first, third),
        ]
    )
    for delivered, day in zip(loaded, DAYS, strict=True):
        valid = versions.where(history.valid_on(F.lit(day))).drop("valid_from", "valid_to")
        assert bag(valid.collect()) == bag(delivered.distinct().collect())


def test_only_the_last_delivery_can_be_loaded_again(spark, scratch):
    schema = load(spark, scratch, 0).schema
    load(spark, scratch, 1)
    before = bag(history.read_history(spark, scratch, schema).collect())
    load(spark, scratch, 1)
    assert bag(history.read_history(spark, scratch, schema).collect()) == before
    with pytest.raises(ValueError, match="too late"):
        load(spark, scratch, 0)


def test_a_delivery_that_stopped_is_not_seen(spark, scratch):
    schema = load(spark, scratch, 0).schema
    before = bag(history.read_history(spark, scratch, schema).collect())
    broken = spark.createDataFrame(DELIVERIES[1], schema).withColumn("name", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        history.load_delivery(spark, scratch, broken, DAYS[1])
    assert bag(history.read_history(spark, scratch, schema).collect()) == before


def test_no_delivery_is_an_empty_history(spark, scratch):
    assert history.read_history(spark, scratch, spark.createDataFrame([], "code string").schema).count() == 0
