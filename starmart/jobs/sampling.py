"""Sampling jobs: sample exports and random samples of the arrivals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.operators.sampling import bernoulli, export_sample, read_text_sample, stratified_keep_one, with_draw
from starmart.plans.arrivals import ARRIVAL_RECORDS_SCHEMA, PARTITION_COLUMN, read_table
from starmart.plans.star import Star
from starmart.session import fresh_folder

SAMPLE_SIZE = 1000
SAMPLE_SEED = 42
SAMPLE_FRACTION = 0.01


def sample_export_parquet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1000 arrival records of smallest record id exported as Parquet, read back."""
    path = fresh_folder(spark, "sample-parquet")
    export_sample(read_table(spark, tables_dir, "arrival_records"), path, SAMPLE_SIZE, ["cicid"], "parquet")
    return spark.read.schema(ARRIVAL_RECORDS_SCHEMA).parquet(path)


def sample_export_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 1000 arrival records of smallest record id exported as headerless CSV, read back."""
    path = fresh_folder(spark, "sample-csv")
    export_sample(read_table(spark, tables_dir, "arrival_records"), path, SAMPLE_SIZE, ["cicid"], "csv", header=False)
    return read_text_sample(spark, path, ARRIVAL_RECORDS_SCHEMA)


def bernoulli_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival records each kept with probability 0.01, reproducible by seed."""
    return bernoulli(read_table(spark, tables_dir, "arrival_records"), SAMPLE_FRACTION, SAMPLE_SEED)


def stratified_day_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conformed arrivals sampled at 0.01 per arrival day, every day keeping at least one row.

    The draws are taken as the arrivals are read, before conformance, so they
    do not depend on how the conformance joins are executed.
    """
    star = Star.from_tables(spark, tables_dir)
    conformed = star.conformed(with_draw(star.fact, SAMPLE_SEED, "draw"))
    return stratified_keep_one(conformed, PARTITION_COLUMN, SAMPLE_FRACTION, SAMPLE_SEED, draw="draw")


SAMPLE_EXPORT_PARQUET_SQL = "SELECT * FROM arrival_records ORDER BY cicid LIMIT 1000"
SAMPLE_EXPORT_CSV_SQL = SAMPLE_EXPORT_PARQUET_SQL
