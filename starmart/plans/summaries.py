"""A stored monthly summary per port of entry, kept up to date after day loads.

The summary lies beside the fact, one directory per month. After a load, only
the months of the loaded days are computed again, each from that month's
partitions of the fact; all other months keep their files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from starmart.plans.arrivals import PARTITION_COLUMN
from starmart.plans.warehouse import FACT_DIR, NULL_PARTITION, in_days, read_fact, table_path

SUMMARY_DIR = "port_months"
PORT = "immigration_country_port"
# First day of a summary's month; NULL for arrivals without a date.
MONTH = "arrival_month"
_DATA_SCHEMA = StructType(
    [StructField(PORT, StringType())] + [StructField(name, LongType()) for name in ("n_records", "n_travellers", "n_days")]
)


def port_months(fact: DataFrame) -> DataFrame:
    """Records, distinct travellers and days with arrivals, per month and port."""
    return fact.groupBy(F.trunc(PARTITION_COLUMN, "month").alias(MONTH), PORT).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("immigration_admission_number").alias("n_travellers"),
        F.count_distinct(PARTITION_COLUMN).alias("n_days"),
    )


def store_port_months(spark: SparkSession, root: str, mode: str = "error") -> None:
    """Write the summary of the whole stored fact."""
    rows = port_months(read_fact(spark, table_path(root, FACT_DIR)))
    writer = rows.hint("rebalance", MONTH).write.mode(mode).option("partitionOverwriteMode", "static")
    writer.partitionBy(MONTH).parquet(table_path(root, SUMMARY_DIR))


def refresh_port_months(spark: SparkSession, root: str, days: list[dt.date | None]) -> list[dt.date | None]:
    """Bring the summary up to date after ``days`` were loaded (``None`` stands for the NULL date).

    A month without arrivals left loses its rows. A stopped refresh can be
    repeated with the same days. Returns the first days of the refreshed months.
    """
    months = sorted({day and day.replace(day=1) for day in days}, key=lambda m: (m is None, m or dt.date.min))
    path = table_path(root, SUMMARY_DIR)
    # The month follows from the partition column, so Spark lists and reads the touched months alone.
    month = F.trunc(PARTITION_COLUMN, "month")
    touched = read_fact(spark, table_path(root, FACT_DIR)).withColumn("__month", month).where(in_days("__month", months))
    rows = port_months(touched).hint("rebalance", MONTH)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH).parquet(path)
    # At most one row per touched month.
    filled = {row[0] for row in touched.select("__month").distinct().collect()}
    for empty in set(months) - filled:
        none = spark.createDataFrame([], _DATA_SCHEMA)
        none.write.mode("overwrite").parquet(f"{path}/{MONTH}={empty or NULL_PARTITION}")
    return months


def read_port_months(spark: SparkSession, root: str) -> DataFrame:
    """The stored summary: one row per year, month and port."""
    schema = StructType([*_DATA_SCHEMA.fields, StructField(MONTH, DateType())])
    return spark.read.schema(schema).parquet(table_path(root, SUMMARY_DIR)).select(
        F.year(MONTH).alias("immigration_arrival_year"),
        F.month(MONTH).alias("immigration_arrival_month"),
        *_DATA_SCHEMA.fieldNames(),
    )
