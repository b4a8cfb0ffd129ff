"""Helpers for keyed work on tables in which one key may hold a large share of the rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.conform import DEFAULT_MAX_BROADCAST_ROWS
from starmart.session import fresh_folder

# A key counts as hot from this share of all rows on, so there are at most this many hot keys.
HOT_SHARE = 1000
# Rows numbered together in one sorted run.
RUN_ROWS = 50_000


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder as Parquet and read back.

    Later steps then read only the columns they need, do not repeat the work
    behind ``df``, and survive the loss of executors.
    """
    path = fresh_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffled(table: DataFrame) -> DataFrame:
    """``table`` as the side of a join that must not be broadcast, since it grows with the documents.

    Spark would broadcast it while its files are small. Each such table then takes
    many times their size of the driver's memory.
    """
    return table.hint("merge")


def attach_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, many: bool = False) -> DataFrame:
    """Left-join ``groups`` (one row per ``key``, with its number of rows in ``size``) to ``rows``.

    Hot keys, of which there are at most ``HOT_SHARE``, are broadcast, so their
    rows stay where they are. The other rows meet their group in a shuffle in
    which no key stands out. Rows without a key keep NULLs. ``many`` says that
    there may be nearly as many groups as rows, too many for a broadcast.
    """
    total = rows.count()
    hot = groups.where(F.col(size) * HOT_SHARE > total)
    keyed = rows.where(F.col(key).isNotNull())
    few = F.broadcast(hot)
    return (
        keyed.join(few, key)
        .unionByName(keyed.join(F.broadcast(hot.select(key)), key, "left_anti").join(shuffled(groups) if many else groups, key, "left"))
        .unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True)
    )


def numbered(rows: DataFrame, group: str, order: Column, name: str = "slot") -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in a fixed but arbitrary order.

    Each group is dealt into runs of about ``RUN_ROWS`` rows by a hash of
    ``order``. A run is sorted and numbered by itself and starts where the
    earlier runs of its group end, so no group has to fit one task.
    """
    runs = max(1, math.ceil(rows.count() / RUN_ROWS))
    dealt = rows.withColumn("__run", F.pmod(F.xxhash64(order), F.lit(runs)))
    sizes = dealt.groupBy(group, "__run").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(group).orderBy("__run").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "__run", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    place = F.row_number().over(Window.partitionBy(group, "__run").orderBy(order))
    return (
        dealt.withColumn("__in_run", place)
        .join(starts, [group, "__run"])
        .withColumn(name, F.col("__start") + F.col("__in_run") - 1)
        .drop("__run", "__in_run", "__start")
    )


def checked_side(table: DataFrame) -> DataFrame:
    """``table`` as a join side: broadcast if its counted rows are within the library's bound."""
    return F.broadcast(table) if table.count() <= DEFAULT_MAX_BROADCAST_ROWS else table
