"""Physical plans: no Python evaluation, no Cartesian products, filters and pruning reach the scan."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starmart.jobs import conformance, quality, reports
from starmart.plans import warehouse
from starmart.operators.conform import conform, key_sets
from starmart.plans.arrivals import DEFAULT_EPOCH, FOREIGN_KEYS, PARTITION_COLUMN, read_table
from starmart.plans.star import Star


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        conformance.conformed_fact,
        conformance.rejected_arrivals,
        conformance.integrity_before_conform,
        conformance.fact_row_accounting,
        reports.star_view,
        reports.top_ports,
        reports.top_carriers_per_port,
        reports.monthly_arrivals_rollup,
        quality.duplicate_profile,
    ],
    ids=lambda j: j.__name__,
)
def test_no_python_or_cartesian(spark, small_tables, job):
    plan = _plan(job(spark, small_tables))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_conformance_broadcasts_dimension_keys_and_never_shuffles_the_fact(spark, small_tables):
    df = conformance.conformed_fact(spark, small_tables)
    plan = _plan(df)
    assert plan.count("BroadcastHashJoin") == 6
    assert "LeftSemi" in plan
    # Only the small dimension sides are shuffled (for their distinct keys); the fact never is.
    assert "Exchange hashpartitioning(immigration_" not in plan


def test_scan_prunes_columns(spark, small_tables):
    df = reports.top_ports(spark, small_tables)
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "arrival_records" in line and "ReadSchema" in line]
    assert scan and all("visatype" not in line and "occup" not in line for line in scan)


def test_arrival_date_filter_prunes_partitions(spark, small_tables, scratch):
    path = os.path.join(scratch, "fact")
    warehouse.write_fact(Star.from_tables(spark, small_tables).conformed(), path)
    day = warehouse.read_fact(spark, path).select(PARTITION_COLUMN).where(F.col(PARTITION_COLUMN).isNotNull()).first()[0]
    df = warehouse.read_fact(spark, path).where(F.col(PARTITION_COLUMN) == F.lit(day))
    line = next(x for x in _plan(df).splitlines() if "PartitionFilters" in x)
    pruning = line.split("PartitionFilters: ")[1].split("]")[0]
    assert PARTITION_COLUMN in pruning


def test_raw_day_filter_reaches_parquet(spark, small_tables):
    raw = read_table(spark, small_tables, "arrival_records")
    df = raw.where(warehouse.raw_day_filter(DEFAULT_EPOCH, [dt.date(2016, 4, 1)]))
    assert "PushedFilters: [IsNotNull(arrdate), GreaterThanOrEqual(arrdate" in _plan(df)


SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_hot_key_is_split_when_key_sets_are_not_broadcast(spark, tables):
    previous = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    for k, v in SKEW_SETTINGS.items():
        spark.conf.set(k, v)
    try:
        star = Star.from_tables(spark, tables)
        port = "immigration_country_port"
        # Half the rows moved onto one port, spread over many map tasks as a large input would be.
        hot = star.fact.repartition(40).withColumn(
            port, F.when(F.xxhash64("immigration_id") % 2 == 0, F.lit("AOI")).otherwise(F.col(port))
        )
        fks = [fk for fk in FOREIGN_KEYS if fk.relation == "airports"]
        keys = key_sets(star.dims, fks, max_broadcast_rows=0)
        out = conform(hot, keys, fks)
        rows = out.collect()
        plan = _plan(out)
        assert "SortMergeJoin" in plan and "skew" in plan.lower()
        expected = conform(hot, key_sets(star.dims, fks), fks).count()
        assert len(rows) == expected
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_heavy_day_is_spread_over_several_files(spark, tables, scratch):
    previous = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    try:
        # A large input arrives as many files; adaptive execution splits a heavy day along them.
        many = os.path.join(scratch, "many-files")
        Star.from_tables(spark, tables).conformed().repartition(16).write.parquet(many)
        fact = spark.read.parquet(many)
        path = os.path.join(scratch, "fact")
        warehouse.write_fact(fact, path)
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", previous)
    heaviest = fact.groupBy(PARTITION_COLUMN).count().orderBy(F.desc("count")).first()[0]
    day_dir = warehouse.partition_dir(path, heaviest)
    files = [f for f in os.listdir(day_dir) if f.endswith(".parquet")]
    assert len(files) > 1
    assert warehouse.read_fact(spark, path).count() == fact.count()
