"""Laws of conformance, rejection, orphans and the integrity report."""

from __future__ import annotations

import itertools

from pyspark.sql import functions as F

from oracle import bag
from starmart.operators.conform import (
    ForeignKey,
    conform,
    integrity_report,
    key_sets,
    orphans,
    reject,
)
from starmart.operators.lookup import attach, one_row_per_key
from starmart.plans.arrivals import FOREIGN_KEYS
from starmart.plans.star import Star

FKS = [ForeignKey("colour", "c", "code"), ForeignKey("size", "s", "code")]


def _toy(spark):
    fact = spark.createDataFrame(
        [(1, "red", 1), (1, "red", 1), (2, "blue", 2), (3, None, 1), (4, "red", None), (5, "green", 1), (6, "red", 3)],
        "id int, c string, s int",
    )
    dims = {
        # "red" is listed twice and a NULL code exists: neither may change the result.
        "colour": spark.createDataFrame([("red", "x"), ("red", "y"), ("blue", "z"), (None, "n")], "code string, label string"),
        "size": spark.createDataFrame([(1, "S"), (2, "M"), (None, "?")], "code int, label string"),
    }
    return fact, dims


def test_semi_join_keeps_repeats_and_never_multiplies(spark):
    fact, dims = _toy(spark)
    keys = key_sets(dims, FKS)
    got = sorted(r.id for r in conform(fact, keys, FKS).collect())
    assert got == [1, 1, 2]


def test_order_of_checks_and_idempotence(spark):
    fact, dims = _toy(spark)
    keys = key_sets(dims, FKS)
    results = [bag(conform(fact, keys, list(order)).collect()) for order in itertools.permutations(FKS)]
    assert all(r == results[0] for r in results)
    once = conform(fact, keys, FKS)
    assert bag(conform(once, keys, FKS).collect()) == bag(once.collect())


def test_rejected_plus_conformed_is_the_input(spark):
    fact, dims = _toy(spark)
    keys = key_sets(dims, FKS)
    kept = conform(fact, keys, FKS)
    rejected = reject(fact, keys, FKS)
    reasons = {r.id: r.failed_relations for r in rejected.collect()}
    assert reasons == {3: ["colour"], 4: ["size"], 5: ["colour"], 6: ["size"]}
    assert bag(kept.collect()) + bag(rejected.drop("failed_relations").collect()) == bag(fact.collect())


def test_orphans_count_null_once(spark):
    fact, dims = _toy(spark)
    keys = key_sets(dims, FKS)
    got = {r.orphan_key: r.n_rows for r in orphans(fact, FKS[0], keys).collect()}
    assert got == {None: 1, "green": 1}


def test_integrity_report_and_empty_fact(spark):
    fact, dims = _toy(spark)
    keys = key_sets(dims, FKS)
    report = {r.relation: (r.orphan_keys, r.orphan_rows, r.passed) for r in integrity_report(fact, keys, FKS).collect()}
    assert report == {"colour": (2, 2, False), "size": (2, 2, False)}
    empty = fact.where(F.lit(False))
    report = {r.relation: (r.orphan_keys, r.orphan_rows, r.passed) for r in integrity_report(empty, keys, FKS).collect()}
    assert report == {"colour": (0, 0, True), "size": (0, 0, True)}
    conformed = conform(fact, keys, FKS)
    assert all(r.passed for r in integrity_report(conformed, keys, FKS).collect())


def test_large_key_set_falls_back_to_shuffle_join(spark):
    fact, dims = _toy(spark)
    keys = key_sets(dims, FKS, max_broadcast_rows=0)
    assert not any(keys.broadcastable.values())
    assert sorted(r.id for r in conform(fact, keys, FKS).collect()) == [1, 1, 2]


def test_arrivals_integrity_fails_before_and_passes_after(spark, tables):
    star = Star.from_tables(spark, tables)
    before = integrity_report(star.fact, star.keys, FOREIGN_KEYS).collect()
    after = integrity_report(star.conformed(), star.keys, FOREIGN_KEYS).collect()
    assert not all(r.passed for r in before)
    assert all(r.passed for r in after) and len(after) == 6


def test_attach_without_broadcast_matches(spark, tables):
    star = Star.from_tables(spark, tables)
    names = one_row_per_key(star.dims["countries"], "country_code", {"country_name": "origin_country_name"})
    small = attach(star.fact, [("immigration_country_origin", names)])
    big = attach(star.fact, [("immigration_country_origin", names)], max_broadcast_rows=0)
    assert bag(small.collect()) == bag(big.collect())
    assert small.count() == star.fact.count()


def test_kept_key_sets_are_broadcast_by_one_task(spark):
    dims = {"visa": spark.createDataFrame([(i % 50,) for i in range(200)], "visa_code int")}
    keys = key_sets(dims, [ForeignKey("visa", "immigration_visa_code", "visa_code")]).persist()
    try:
        assert keys.frames["visa"].rdd.getNumPartitions() == 1
        assert sorted(r[0] for r in keys.frames["visa"].collect()) == list(range(50))
    finally:
        keys.unpersist()
