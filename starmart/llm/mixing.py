"""Mixing sources in a fixed proportion with a proportionate-fair schedule.

Each source's documents form blocks of equal size. A source of weight ``w``
(its share of all blocks) should have placed ``w * t`` blocks after ``t`` slots.
So its block ``k`` is released at slot ``floor(k / w)`` and due by slot
``ceil((k + 1) / w)``. Giving each slot to the released block that is due first
keeps every source less than one block away from its share at every point.

Weights are whole numbers of parts, so the schedule repeats after as many slots
as there are parts. One period is worked out once. Every block then finds its
slot from its own number, and no task ever walks through the whole mix. Weights
that follow from the sources' sizes are rounded to parts of a period that grows
with the number of sources.

When a source runs out, its slots stay empty and the others keep their
proportions. No document is dropped or repeated.

Defined cases: a NULL source is a source of its own. A source without given
parts shares those of the rest, ``REST``; one that a table of parts lacks is an
error.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import attach_groups, checked_side, numbered, stored
from starmart.operators.conform import DEFAULT_MAX_BROADCAST_ROWS

REST = "\x00rest"
# Parts of one period when weights follow from sizes: so many in all, and on average at least so many for a source.
PERIOD, SOURCE_PARTS = 1 << 16, 16


def schedule(parts: list[int]) -> Iterator[tuple[int, int]]:
    """For each slot of one period, the source (its place in ``parts``) and the number of its block."""
    period = sum(parts)
    released: list[tuple[int, int, int]] = []
    waiting = [(0, source, 0) for source, p in enumerate(parts) if p > 0]
    heapify(waiting)
    for slot in range(period):
        while waiting and waiting[0][0] <= slot:
            _, source, k = heappop(waiting)
            heappush(released, (-(-(k + 1) * period // parts[source]), source, k))
        _, source, k = heappop(released)
        yield source, k
        if k + 1 < parts[source]:
            heappush(waiting, ((k + 1) * period // parts[source], source, k + 1))


def tempered_parts(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Target weights that favour small sources: each source's row count to the power ``exponent``.

    Returns ``source``, its number of rows ``size`` and its ``parts``, for every source.
    """
    counts = docs.groupBy(F.coalesce("source", F.lit("")).alias("source")).agg(F.count(F.lit(1)).alias("size"))
    counts = stored(counts, "source-sizes")
    weight = F.pow("size", F.lit(exponent))
    # Decimals add up to the same sum in any order.
    n_sources, total = counts.agg(F.count(F.lit(1)), F.sum(weight.cast("decimal(38, 9)"))).first()
    share = max(PERIOD, SOURCE_PARTS * n_sources) / float(total or 1)
    return counts.withColumn("parts", F.greatest(F.lit(1.0), F.round(weight * share)).cast("long"))


def _slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sources = sorted(pair for b in batches for pair in zip(b["__first"].to_pylist(), b["parts"].to_pylist(), strict=True))
    order, slot = schedule([p for _, p in sources]), 0
    while some := list(islice(order, 1 << 16)):
        places = pa.array([sources[i][0] + k for i, k in some], pa.int64())
        yield pa.RecordBatch.from_arrays([places, pa.array(range(slot, slot + len(some)), pa.int64())], names=["__place", "__slot"])
        slot += len(some)


def _in_blocks(rows: DataFrame, block_rows: int, prefix: str) -> DataFrame:
    # With the text, documents that share an identifier find the same place whenever the mix is worked out again.
    order = F.struct("doc_id", F.xxhash64("text")) if "text" in rows.columns else F.col("doc_id")
    place = F.col("__place")
    return (
        numbered(rows, f"{prefix}source", order, "__place")
        .withColumn(f"{prefix}block", F.floor(place / block_rows))
        .withColumn(f"{prefix}row", (place % block_rows).cast("int"))
        .drop("__place")
    )


def mix_sources(docs: DataFrame, parts: dict[str, int] | DataFrame, block_rows: int = 16, prefix: str = "mix_") -> DataFrame:
    """Add each document's place in the mix to ``docs``.

    ``parts`` are whole numbers by source, or those of all sources as from ``tempered_parts``.
    ``mix_source`` is the source it counts for, ``mix_block`` the number of its
    block there, ``mix_slot`` the block's slot and ``mix_row`` the row's place
    in the block. Sorting by ``mix_slot, mix_row`` gives the mixed order.
    Columns of ``docs`` with these names are replaced; another ``prefix`` keeps them.
    """
    source = F.coalesce("source", F.lit(""))
    if isinstance(parts, dict):
        given = {REST: 1} | {s: p for s, p in parts.items() if p > 0}
        source = F.when(source.isin([s for s in given if s != REST]), source).otherwise(F.lit(REST))
        parts = docs.sparkSession.createDataFrame([(s, 0, p) for s, p in given.items()], "source string, size long, parts long")
    # One row per source. Its blocks of a period have the places from __first on.
    before = Window.orderBy("source").rowsBetween(Window.unboundedPreceding, -1)
    sources = stored(parts.select("source", "size", "parts", F.coalesce(F.sum("parts").over(before), F.lit(0)).alias("__first")), "mixed-sources")
    slots = stored(sources.coalesce(1).mapInArrow(_slots, "__place long, __slot long"), "slots")
    n_sources, period = sources.agg(F.count(F.lit(1)), F.coalesce(F.sum("parts"), F.lit(0))).first()

    key = f"{prefix}source"
    rows = _in_blocks(docs.withColumn(key, source), block_rows, prefix)
    sources = sources.select(F.col("source").alias(key), F.col("size").alias("__size"), F.col("parts").alias("__parts"), "__first")
    if n_sources <= DEFAULT_MAX_BROADCAST_ROWS:
        rows = rows.join(F.broadcast(sources), key, "left")
    else:
        rows = attach_groups(rows, sources, key, "__size")
    block, own = F.col(f"{prefix}block"), F.coalesce("__parts", F.raise_error(F.lit("a source has no parts")).cast("long"))
    rows = rows.withColumn("__place", F.col("__first") + block % own).join(checked_side(slots), "__place")
    slot = F.floor(block / F.col("__parts")) * period + F.col("__slot")
    return rows.withColumn(f"{prefix}slot", slot).drop("__size", "__parts", "__first", "__place", "__slot")


def in_mixed_order(docs: DataFrame, parts: dict[str, int] | DataFrame, block_rows: int = 16) -> DataFrame:
    """``docs`` sorted into the mixed order, columns unchanged."""
    mixed = mix_sources(docs, parts, block_rows, "__mix_")
    return mixed.orderBy("__mix_slot", "__mix_row").select(*docs.columns)
