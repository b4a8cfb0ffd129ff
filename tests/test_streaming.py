"""Streams over record files that land in two waves, with a restart between waves."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from oracle import bag
from starmart.operators.conform import integrity_report
from starmart.plans import reports, warehouse
from starmart.plans.arrivals import FOREIGN_KEYS, clean_arrivals, read_table
from starmart.plans.star import Star
from starmart.streaming import arrivals as streams


def _waves(spark, tables, folder):
    raw = read_table(spark, tables, "arrival_records")
    first = raw.where(F.col("cicid") % 3 != 0)
    second = raw.where(F.col("cicid") % 3 == 0)
    return raw, [lambda: first.repartition(4).write.mode("append").parquet(folder),
                 lambda: second.repartition(3).write.mode("append").parquet(folder)]


def test_conformed_append_survives_restart(spark, small_tables, scratch):
    star = Star.from_tables(spark, small_tables)
    root = os.path.join(scratch, "wh")
    warehouse.write_dimensions(star.dims, root)
    incoming = os.path.join(scratch, "incoming")
    raw, waves = _waves(spark, small_tables, incoming)
    fact, quarantine, ckpt = (os.path.join(scratch, x) for x in ("fact", "quarantine", "ckpt"))
    for wave in waves:
        wave()
        streams.run_to_end(streams.conformed_append(spark, incoming, root, fact, quarantine, ckpt, files_per_batch=2))
    # A restart with nothing new changes nothing.
    streams.run_to_end(streams.conformed_append(spark, incoming, root, fact, quarantine, ckpt, files_per_batch=2))
    assert bag(streams.read_stream_fact(spark, fact).collect()) == bag(star.conformed().collect())
    rejected = spark.read.parquet(quarantine)
    assert rejected.count() == star.fact.count() - star.conformed().count()
    assert rejected.where(F.size("failed_relations") == 0).count() == 0


def test_running_counts_dedup_and_orphans(spark, small_tables, scratch):
    star = Star.from_tables(spark, small_tables)
    root = os.path.join(scratch, "wh")
    warehouse.write_dimensions(star.dims, root)
    incoming = os.path.join(scratch, "incoming")
    raw, waves = _waves(spark, small_tables, incoming)
    counts_out, dedup_out, orphan_out = (os.path.join(scratch, x) for x in ("counts", "dedup", "orphans"))
    for wave in waves:
        wave()
        streams.run_to_end(
            [
                streams.daily_counts(spark, incoming, root, counts_out, os.path.join(scratch, "c1"), files_per_batch=2),
                streams.record_dedup(spark, incoming, dedup_out, os.path.join(scratch, "c2"), files_per_batch=2),
                streams.orphan_monitor(spark, incoming, root, orphan_out, os.path.join(scratch, "c3"), files_per_batch=2),
            ]
        )
    expected_counts = reports.arrivals_by_day_port(star.conformed()).drop("n_travellers")
    assert bag(streams.read_daily_counts(spark, counts_out).collect()) == bag(expected_counts.collect())
    deduped = streams.read_dedup_output(spark, dedup_out)
    assert deduped.count() == raw.select("cicid").distinct().count()
    assert bag(deduped.collect()) == bag(clean_arrivals(raw.dropDuplicates(["cicid"])).collect())
    batch = integrity_report(star.fact, star.keys, FOREIGN_KEYS).drop("passed")
    assert bag(streams.read_orphan_monitor(spark, orphan_out).collect()) == bag(batch.collect())


def test_append_to_a_built_fact_is_refused(spark, small_tables, scratch):
    fact = os.path.join(scratch, "fact")
    Star.from_tables(spark, small_tables).conformed().write.parquet(fact)
    with pytest.raises(ValueError, match="not written by a stream"):
        streams.conformed_append(spark, scratch, scratch, fact, f"{scratch}/rejected", f"{scratch}/progress")


def test_a_file_that_is_not_parquet_fails_the_stream(spark, small_tables, scratch):
    star = Star.from_tables(spark, small_tables)
    root = os.path.join(scratch, "wh")
    warehouse.write_dimensions(star.dims, root)
    incoming = os.path.join(scratch, "incoming")
    read_table(spark, small_tables, "arrival_records").write.parquet(incoming)
    with open(os.path.join(incoming, "stray.csv"), "w", encoding="utf-8") as fh:
        fh.write("cicid,i94port\n1,AOI\n")
    queries = streams.conformed_append(
        spark, incoming, root, os.path.join(scratch, "fact"), os.path.join(scratch, "q"), os.path.join(scratch, "ckpt")
    )
    try:
        streams.run_to_end(queries)
        failed = False
    except Exception:
        failed = True
    finally:
        for q in queries:
            q.stop()
    assert failed


def test_dedup_with_watermark_keeps_one_row_per_record(spark, small_tables, scratch):
    incoming = os.path.join(scratch, "incoming")
    raw, waves = _waves(spark, small_tables, incoming)
    out, ckpt = os.path.join(scratch, "dedup"), os.path.join(scratch, "ckpt")
    for wave in waves:
        wave()
        streams.run_to_end([streams.record_dedup(spark, incoming, out, ckpt, files_per_batch=2, dedup_watermark="400 days")])
    deduped = streams.read_dedup_output(spark, out)
    assert deduped.count() == raw.select("cicid").distinct().count()


def test_dedup_of_a_hot_record(spark, small_tables, scratch):
    raw = read_table(spark, small_tables, "arrival_records")
    one = raw.where(F.col("cicid").isNotNull()).limit(1)
    incoming = os.path.join(scratch, "incoming")
    # One record delivered 3,000 times across six files, beside the ordinary records.
    hot = one.withColumn("__x", F.explode(F.sequence(F.lit(1), F.lit(3000)))).drop("__x")
    out, ckpt = os.path.join(scratch, "dedup"), os.path.join(scratch, "ckpt")
    raw.unionByName(hot).repartition(6).write.parquet(incoming)
    streams.run_to_end([streams.record_dedup(spark, incoming, out, ckpt, files_per_batch=2)])
    deduped = streams.read_dedup_output(spark, out)
    assert deduped.count() == raw.select("cicid").distinct().count()
    hot_id = one.first()["cicid"]
    assert deduped.where(F.col("immigration_id") == int(hot_id)).count() == 1


def test_seen_record_ids_are_kept_once_and_on_disk(spark, small_tables, scratch):
    incoming, ckpt = os.path.join(scratch, "incoming"), os.path.join(scratch, "ckpt")
    read_table(spark, small_tables, "arrival_records").write.parquet(incoming)
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    query = streams.record_dedup(spark, incoming, os.path.join(scratch, "dedup"), ckpt)
    streams.run_to_end([query])
    with open(os.path.join(ckpt, "offsets", "0"), encoding="utf-8") as fh:
        assert "RocksDBStateStoreProvider" in fh.read()
    assert len(os.listdir(os.path.join(ckpt, "state"))) == 1
    assert spark.conf.get(provider, None) == before


def test_compacted_running_counts_read_the_same(spark, small_tables, scratch):
    star = Star.from_tables(spark, small_tables)
    root = os.path.join(scratch, "wh")
    warehouse.write_dimensions(star.dims, root)
    incoming = os.path.join(scratch, "incoming")
    raw, waves = _waves(spark, small_tables, incoming)
    out, ckpt = os.path.join(scratch, "counts"), os.path.join(scratch, "ckpt")
    keys = ["immigration_arrival_date", "immigration_country_port"]
    waves[0]()
    streams.run_to_end([streams.daily_counts(spark, incoming, root, out, ckpt, files_per_batch=2)])
    snapshot = os.path.join(scratch, "snapshot")
    last = streams.compact_running(spark, out, keys, "n_records", snapshot)
    waves[1]()
    streams.run_to_end([streams.daily_counts(spark, incoming, root, out, ckpt, files_per_batch=2)])
    compacted = streams.read_running(spark, out, keys, "n_records", snapshot, last)
    assert bag(compacted.collect()) == bag(streams.read_daily_counts(spark, out).collect())
    plan = compacted._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch_id" in plan
