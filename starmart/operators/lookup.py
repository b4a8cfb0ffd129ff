"""Attach lookup values (names, labels) to a large table without multiplying rows.

A lookup whose key repeats would multiply rows in a plain join. So the lookup
is first reduced to exactly one row per key, taking the smallest value of each
attached column. Then it is left-joined. The reduced lookup is broadcast only
when its measured row count is within a bound. Above the bound it is
checkpointed and joined with a shuffle join, in which adaptive execution can
split a hot key of the large table or still turn the join into a broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.conform import DEFAULT_MAX_BROADCAST_ROWS, count_together
from starmart.session import shared_root


def one_row_per_key(lookup: DataFrame, key: str, values: dict[str, str]) -> DataFrame:
    """``key`` and, per key, the smallest of each source column renamed as given.

    ``values`` maps source column to output name. NULL keys are dropped, since
    they never match.
    """
    return (
        lookup.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("__lookup_key"))
        .agg(*[F.min(src).alias(dst) for src, dst in values.items()])
    )


def attach(
    table: DataFrame,
    attachments: list[tuple[str, DataFrame]],
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left-join each reduced lookup on ``table[column] == lookup key``.

    ``attachments`` lists ``(table column, reduced lookup)`` pairs, where each
    lookup comes from :func:`one_row_per_key`. All lookups are measured in one
    Spark job. The attached columns come last, in the order given.
    """
    sizes = count_together({str(i): lk for i, (_, lk) in enumerate(attachments)})
    out = table
    for i, (column, lookup) in enumerate(attachments):
        k = f"__lookup_key_{i}"
        if sizes[str(i)] <= max_broadcast_rows:
            side = F.broadcast(lookup.withColumnRenamed("__lookup_key", k))
        else:
            # Read back from a checkpoint, so adaptive execution can split a hot key of ``table``.
            shared_root(lookup.sparkSession)
            side = lookup.checkpoint(eager=True).withColumnRenamed("__lookup_key", k)
        out = out.join(side, F.col(column) == F.col(k), "left").drop(k)
    return out
