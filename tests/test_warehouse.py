"""Warehouse writes, read-back, full builds, daily loads, backfills and resumed builds."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import threading

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from oracle import bag
from starmart.sources.readers import read_parquet_dataset
from starmart.functions.parse import days_after
from starmart.plans import warehouse
from starmart.plans.arrivals import DEFAULT_EPOCH, PARTITION_COLUMN, SOURCES, parquet_catalog
from starmart.plans.star import Star
from starmart.sources.catalog import Catalog, SourceSpec


def _files(folder: str) -> dict[str, float]:
    out = {}
    for base, _, names in os.walk(folder):
        for n in names:
            p = os.path.join(base, n)
            out[p] = os.path.getmtime(p)
    return out


def _decoded_day(raw):
    return days_after(DEFAULT_EPOCH, "arrdate")


def test_build_matches_conformed_fact_and_refuses_existing_output(spark, small_tables, scratch):
    catalog = parquet_catalog(small_tables)
    result = warehouse.build(spark, catalog, scratch)
    expected = Star.from_tables(spark, small_tables).conformed()
    assert bag(result.fact.collect()) == bag(expected.collect())
    assert result.passed and result.report.count() == 6
    rejected = warehouse.read_rejected(spark, os.path.join(scratch, "rejected"))
    star = Star.from_tables(spark, small_tables)
    assert bag(rejected.collect()) == bag(star.rejected().collect())
    assert bag(result.fact.collect()) + bag(rejected.drop("failed_relations").collect()) == bag(star.fact.collect())
    with pytest.raises(FileExistsError):
        warehouse.build(spark, catalog, scratch)
    again = warehouse.build(spark, catalog, scratch, mode="overwrite")
    assert bag(again.fact.collect()) == bag(expected.collect())
    days = {d.name for d in os.scandir(os.path.join(scratch, "fact")) if d.is_dir()}
    assert all(name.startswith(PARTITION_COLUMN + "=") for name in days)


def test_missing_source_path_fails(spark, small_tables, scratch):
    specs = dict(parquet_catalog(small_tables).specs)
    table, schema, required = SOURCES["visa"]
    specs["visa"] = SourceSpec("visa", os.path.join(scratch, "no-such-table.parquet"), "parquet", schema, required)
    with pytest.raises(AnalysisException):
        warehouse.build(spark, Catalog(specs), os.path.join(scratch, "out"))


def test_empty_and_null_dated_facts_round_trip(spark, small_tables, scratch):
    fact = Star.from_tables(spark, small_tables).conformed()
    empty_path = os.path.join(scratch, "empty")
    warehouse.write_fact(fact.where(F.lit(False)), empty_path)
    assert warehouse.read_fact(spark, empty_path).count() == 0
    nulls = fact.limit(5).withColumn(PARTITION_COLUMN, F.lit(None).cast("date"))
    null_path = os.path.join(scratch, "nulls")
    warehouse.write_fact(nulls, null_path)
    back = warehouse.read_fact(spark, null_path)
    assert back.count() == 5 and back.where(F.col(PARTITION_COLUMN).isNull()).count() == 5
    assert os.path.isdir(os.path.join(null_path, f"{PARTITION_COLUMN}={warehouse.NULL_PARTITION}"))


def test_daily_load_replaces_only_its_days(spark, small_tables, scratch):
    sources = parquet_catalog(small_tables).open_checked(spark)
    raw = sources["immigration"]
    counted = raw.select(_decoded_day(raw).alias("d")).groupBy("d").count().orderBy(F.desc("count")).collect()
    heavy, other = counted[0]["d"], counted[1]["d"]
    days = [heavy, None]
    decoded = _decoded_day(raw)
    outside = raw.where(~(decoded.isin(heavy) | decoded.isNull()))
    warehouse.build_from_sources(spark, {**sources, "immigration": outside}, scratch)
    fact_path = os.path.join(scratch, "fact")
    other_dir = warehouse.partition_dir(fact_path, other)
    before = _files(other_dir)
    warehouse.load_days(spark, raw, scratch, days)
    report = warehouse.load_days(spark, raw, scratch, days)
    assert {r.arrival_date for r in report.collect()} == set(days)
    assert _files(other_dir) == before
    full_star = Star.from_tables(spark, small_tables)
    full = full_star.conformed()
    assert bag(warehouse.read_fact(spark, fact_path).collect()) == bag(full.collect())
    stored_rejected = warehouse.read_rejected(spark, os.path.join(scratch, "rejected"))
    assert bag(stored_rejected.collect()) == bag(full_star.rejected().collect())
    # A day whose batch rows all fail conformance ends empty (visa code 4 matches no visa).
    failing = raw.withColumn("i94visa", F.lit(4.0))
    report = {r.arrival_date: r.n_rows for r in warehouse.load_days(spark, failing, scratch, [heavy]).collect()}
    assert report == {heavy: 0}
    stored = warehouse.read_fact(spark, fact_path)
    assert stored.where(F.col(PARTITION_COLUMN) == heavy).count() == 0
    assert stored.where(F.col(PARTITION_COLUMN) == other).count() > 0


def test_backfill_equals_build_and_resumes(spark, small_tables, scratch, monkeypatch):
    sources = parquet_catalog(small_tables).open_checked(spark)
    raw = sources["immigration"]
    day = _decoded_day(raw)
    picked = [r[0] for r in raw.select(day.alias("d")).where("d is not null").distinct().orderBy("d").limit(3).collect()]
    subset = raw.where(day.isin(*picked) | day.isNull())
    root = os.path.join(scratch, "backfill")
    star = Star.from_sources({**sources, "immigration": subset})
    warehouse.write_dimensions(star.dims, root)
    load_days = warehouse.load_days

    def stop_at_last_day(*args, **options):
        if args[3] == [picked[-1]]:
            raise InterruptedError
        return load_days(*args, **options)

    with monkeypatch.context() as stopped:
        stopped.setattr(warehouse, "load_days", stop_at_last_day)
        with pytest.raises(InterruptedError):
            warehouse.backfill(spark, subset, root)
    finished = [warehouse.partition_dir(os.path.join(root, "fact"), d) for d in picked[:-1]]
    before = [_files(d) for d in finished]
    fact = warehouse.backfill(spark, subset, root)
    assert [_files(d) for d in finished] == before
    assert bag(fact.collect()) == bag(star.conformed().collect())
    progress = spark.read.parquet(os.path.join(root, "backfill_progress", "*"))
    assert progress.count() == 4
    # Once a backfill has finished, the same input is loaded anew.
    again = warehouse.backfill(spark, subset, root)
    assert bag(again.collect()) == bag(star.conformed().collect())


def test_resume_after_partial_build(spark, small_tables, scratch):
    catalog = parquet_catalog(small_tables)
    star = Star.open(spark, catalog)
    warehouse.write_dimension(star.dims["demographics"], os.path.join(scratch, "demographics"))
    partial = os.path.join(scratch, "airlines")
    warehouse.write_dimension(star.dims["airlines"].limit(3), partial)
    # This test wrote the marker itself a moment ago; removing it leaves a table that looks cut off.
    os.remove(os.path.join(partial, "_SUCCESS"))
    warehouse.write_fact(star.fact.limit(50), os.path.join(scratch, "fact"))
    result = warehouse.resume(spark, catalog, scratch)
    expected = bag(star.conformed().collect())
    assert bag(result.fact.collect()) == expected
    assert warehouse.read_dimension(spark, scratch, "airlines").count() == star.dims["airlines"].count()
    assert bag(warehouse.resume(spark, catalog, scratch).fact.collect()) == expected


def test_partition_counts_sum_to_fact(spark, small_tables, scratch):
    fact = Star.from_tables(spark, small_tables).conformed()
    path = os.path.join(scratch, "fact")
    warehouse.write_fact(fact, path)
    counts = warehouse.partition_counts(spark, path)
    assert counts.agg(F.sum("n_rows")).first()[0] == fact.count()
    wrong = (
        spark.read.parquet(path)
        .withColumn("file", F.input_file_name())
        .where(
            ~F.coalesce(
                F.col("file").contains(F.concat(F.lit(PARTITION_COLUMN + "="), F.col(PARTITION_COLUMN).cast("string"))),
                F.col(PARTITION_COLUMN).isNull() & F.col("file").contains(warehouse.NULL_PARTITION),
            )
        )
    )
    assert wrong.count() == 0


def test_raw_day_filter_is_exact(spark):
    values = [20544.0, 20544.99, 20545.0, 20545.5, 20546.0, -0.5, 0.5, -1.0, None]
    df = spark.createDataFrame([(v,) for v in values], "arrdate double")
    for day in (dt.date(2016, 4, 1), dt.date(1960, 1, 1), dt.date(1959, 12, 31)):
        pushed = {r[0] for r in df.where(warehouse.raw_day_filter(DEFAULT_EPOCH, [day])).collect()}
        exact = {r[0] for r in df.where(days_after(DEFAULT_EPOCH, "arrdate") == F.lit(day)).collect()}
        assert pushed == exact, day


def test_build_with_reused_flags_matches(spark, small_tables, scratch):
    result = warehouse.build(spark, parquet_catalog(small_tables), scratch, reuse_flags=True)
    star = Star.from_tables(spark, small_tables)
    assert bag(result.fact.collect()) == bag(star.conformed().collect())
    rejected = warehouse.read_rejected(spark, os.path.join(scratch, "rejected"))
    assert bag(rejected.collect()) == bag(star.rejected().collect())
    assert not spark.sparkContext._jsc.getPersistentRDDs()


def test_a_batch_without_a_column_raises_and_changes_nothing(spark, small_tables, scratch):
    sources = parquet_catalog(small_tables).open_checked(spark)
    warehouse.build_from_sources(spark, sources, scratch)
    before = _files(os.path.join(scratch, "fact"))
    faulty = sources["immigration"].drop("airline")
    for load in (lambda: warehouse.load_days(spark, faulty, scratch, [None]), lambda: warehouse.backfill(spark, faulty, scratch)):
        with pytest.raises(ValueError, match="airline: missing"):
            load()
    assert _files(os.path.join(scratch, "fact")) == before


def test_opening_a_source_without_a_declared_column_raises(spark, small_tables, scratch):
    catalog = parquet_catalog(scratch)
    records = parquet_catalog(small_tables).open(spark, ["immigration"])["immigration"]
    records.drop("airline").write.parquet(catalog.specs["immigration"].path)
    with pytest.raises(ValueError, match="airline"):
        catalog.open(spark, ["immigration"])


def test_full_overwrite_leaves_no_old_day_in_a_dynamic_session(spark, small_tables, scratch):
    fact = Star.from_tables(spark, small_tables).conformed()
    path = os.path.join(scratch, "fact")
    warehouse.write_fact(fact, path)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        warehouse.write_fact(fact.where(F.col(PARTITION_COLUMN).isNull()), path, "overwrite")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert warehouse.read_fact(spark, path).where(F.col(PARTITION_COLUMN).isNotNull()).count() == 0


def test_backfill_of_more_days_loads_them_and_keeps_rejected_rows(spark, small_tables, scratch):
    sources = parquet_catalog(small_tables).open_checked(spark)
    raw = sources["immigration"]
    day = _decoded_day(raw)
    days = [r[0] for r in raw.select(day.alias("d")).where("d is not null").distinct().orderBy(F.desc("d")).limit(3).collect()]
    warehouse.write_dimensions(Star.from_sources(sources).dims, scratch)
    for picked in (days[:1], days):
        subset = raw.where(day.isin(*picked))
        star = Star.from_sources({**sources, "immigration": subset})
        assert bag(warehouse.backfill(spark, subset, scratch).collect()) == bag(star.conformed().collect())
        rejected = warehouse.read_rejected(spark, os.path.join(scratch, "rejected"))
        assert bag(rejected.collect()) == bag(star.rejected().collect())


def test_parquet_input_is_never_silently_empty(spark, small_tables, scratch):
    records = parquet_catalog(small_tables).open(spark, ["immigration"])["immigration"]
    file = os.path.join(scratch, "records")
    shutil.copy(os.path.join(small_tables, "arrival_records.parquet"), file)
    assert read_parquet_dataset(spark, file, records.schema).count() == records.count()
    os.makedirs(os.path.join(scratch, "folder"))
    shutil.copy(file, os.path.join(scratch, "folder", "data.bin"))
    with pytest.raises(FileNotFoundError):
        read_parquet_dataset(spark, os.path.join(scratch, "folder"), records.schema)


def test_a_backfill_loads_days_side_by_side(spark, small_tables, scratch, monkeypatch):
    sources = parquet_catalog(small_tables).open_checked(spark)
    day = _decoded_day(sources["immigration"])
    two = [r[0] for r in sources["immigration"].select(day.alias("d")).where("d is not null").distinct().orderBy("d").limit(2).collect()]
    subset = sources["immigration"].where(day.isin(*two))
    star = Star.from_sources({**sources, "immigration": subset})
    warehouse.write_dimensions(star.dims, scratch)
    load_days, both = warehouse.load_days, threading.Barrier(2, timeout=60)

    def load_with_the_other(*args, **options):
        both.wait()
        return load_days(*args, **options)

    monkeypatch.setattr(warehouse, "load_days", load_with_the_other)
    assert bag(warehouse.backfill(spark, subset, scratch).collect()) == bag(star.conformed().collect())
