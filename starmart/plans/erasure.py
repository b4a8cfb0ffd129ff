"""Erasing travellers from a warehouse for good.

The admission numbers are first added to a list in the warehouse, which every
later build, load, backfill and stream into it leaves out. Then the days that
hold rows of these travellers are written anew without them. All other days
keep their files. A run that stops anywhere is repeated with the same numbers.

Erased rows can remain outside the fact and the rejected rows: in the sources,
in the staged records of earlier backfills, and in the aside-written days of
runs that stopped. Whoever owns those folders drops them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.reuse import run_together
from starmart.plans import warehouse
from starmart.plans.arrivals import PARTITION_COLUMN
from starmart.plans.warehouse import ERASED_DIR, ERASED_SCHEMA, FACT_DIR, REJECTED_DIR

REPORT_SCHEMA = "arrival_date date, n_fact_removed bigint, n_rejected_removed bigint, n_fact_left bigint"


def _list_numbers(spark: SparkSession, root: str, numbers: DataFrame) -> None:
    path = warehouse.table_path(root, ERASED_DIR)
    new = numbers.select(F.col(numbers.columns[0]).cast("bigint").alias("admission_number")).where("admission_number IS NOT NULL")
    if warehouse.is_complete(spark, path):
        new = new.join(spark.read.schema(ERASED_SCHEMA).parquet(path), "admission_number", "left_anti")
    new.distinct().write.mode("append").parquet(path)


def erase_travellers(spark: SparkSession, root: str, numbers: DataFrame) -> DataFrame:
    """Remove every stored arrival, kept or rejected, of the travellers in ``numbers``.

    ``numbers`` has one column of admission numbers; repeated and NULL entries
    count for nothing, and arrivals without a number always stay. Returns one
    row per arrival date that lost rows (NULL is one date): the rows removed
    from the fact and from the rejected rows, and the fact rows left.
    """
    warehouse.finish_swaps(spark, root)
    _list_numbers(spark, root, numbers)
    tables = (FACT_DIR, REJECTED_DIR)
    marked = {table: warehouse.mark_erased(spark, root, warehouse.stored_rows(spark, root, table)) for table in tables}

    def per_day(table: str) -> dict:
        """Removed and remaining rows of each calendar day."""
        gone = F.col("__erased")
        days = marked[table].groupBy(PARTITION_COLUMN).agg(F.count_if(gone), F.count_if(~gone)).collect()
        return {day: (removed, left) for day, removed, left in days}

    fact, rejected = run_together([lambda t=t: per_day(t) for t in tables])
    contents = {}
    for table, counts in zip(tables, (fact, rejected), strict=True):
        days = [day for day, (removed, _) in counts.items() if removed]
        if days:
            stay = marked[table].where(warehouse.in_days(PARTITION_COLUMN, days) & ~F.col("__erased")).drop("__erased")
            contents[table] = (stay, days)
    if contents:
        warehouse.swap_days(spark, root, contents)
    none = (0, 0)
    report = [
        (day, fact.get(day, none)[0], rejected.get(day, none)[0], fact.get(day, none)[1])
        for day in {day for _, days in contents.values() for day in days}
    ]
    return spark.createDataFrame(report, REPORT_SCHEMA)
