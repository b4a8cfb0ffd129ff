"""The history of a dimension over successive full deliveries.

Every delivery is stored in a folder of its own, named for its date::

    <path>/delivery=<date>/is_open=true     versions that are valid from this delivery on
    <path>/delivery=<date>/is_open=false    versions that ended with it

The history is the last delivery's open versions and all ended ones. A delivery
is computed from the one before it and counts only once its write committed, so
readers never see half of it, and a stopped or repeated load gives the same
history. The open versions of older deliveries are not read again, except when
the last delivery is loaded once more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from starmart.plans.warehouse import complete_folders

_SPAN = [StructField("valid_from", DateType()), StructField("valid_to", DateType())]
_OPEN, _DELIVERY = "is_open", "delivery"


def _read(spark: SparkSession, path: str, schema: StructType, deliveries: list[str]) -> DataFrame:
    stored = StructType([*schema.fields, *_SPAN, StructField(_DELIVERY, DateType()), StructField(_OPEN, BooleanType())])
    return spark.read.schema(stored).option("basePath", path).parquet(*[f"{path}/{name}" for name in deliveries])


def load_delivery(spark: SparkSession, path: str, delivered: DataFrame, day: dt.date) -> None:
    """Bring the history at ``path`` up to date with all rows of a dimension as ``delivered`` on ``day``.

    A row that is unchanged in every column keeps its version; text is compared
    exactly and NULLs are equal. A changed or missing row ends its version on
    ``day``. A row that returns starts a new version. Repeated rows count once.
    Loading the last delivery again replaces it. One that is older than the
    last raises, since later versions build on it.
    """
    earlier = complete_folders(spark, path)
    name = f"{_DELIVERY}={day.isoformat()}"
    if earlier and name < earlier[-1]:
        raise ValueError(f"{earlier[-1]} is already loaded; the delivery of {day} comes too late")
    columns = delivered.columns
    rows = delivered.select(*columns, F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("here"))
    before = [other for other in earlier if other != name]
    if before:
        open_rows = _read(spark, path, delivered.schema, before[-1:]).where(_OPEN)
        rows = rows.unionByName(open_rows.select(*columns, "valid_from", F.lit(False).alias("here")))
    versions = rows.groupBy(*columns).agg(F.min("valid_from").alias("valid_from"), F.bool_or("here").alias(_OPEN))
    versions = versions.select(
        *columns,
        F.coalesce("valid_from", F.lit(day)).alias("valid_from"),
        F.when(~F.col(_OPEN), F.lit(day)).alias("valid_to"),
        _OPEN,
    )
    writer = versions.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(_OPEN).parquet(f"{path}/{name}")


def read_history(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All versions with ``valid_from`` and ``valid_to`` (excluded; NULL while the version is valid)."""
    found = complete_folders(spark, path)
    if not found:
        return spark.createDataFrame([], StructType([*schema.fields, *_SPAN]))
    last = F.lit(found[-1].removeprefix(f"{_DELIVERY}=")).cast("date")
    # Both conditions are on partition columns, so only the folders that hold the history are read.
    history = _read(spark, path, schema, found).where(~F.col(_OPEN) | (F.col(_DELIVERY) == last))
    return history.select(*schema.fieldNames(), "valid_from", "valid_to")


def valid_on(day: Column) -> Column:
    """Whether a version is valid on ``day``: a filter for one date, or a join condition for a date column."""
    return (F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (day < F.col("valid_to")))
