"""Referential conformance of a fact table against its dimensions.

A fact row *conforms* when each of its foreign keys equals at least one key of
the matching dimension. Equality is exact and a NULL key never matches.

Every check joins the fact to the dimension's *distinct, non-NULL key set*
rather than to the dimension itself. That has two effects:

* rows never multiply, however often a key repeats in the dimension;
* the build side of each join is as small as it can be.

A key set is broadcast only after its row count has been measured and found
within ``max_broadcast_rows``. That way the fact is never shuffled for a
dimension of bounded size. A larger key set is checkpointed and gets no hint,
so Spark plans a shuffle join. With adaptive execution that join can still
become a broadcast at run time, and a hot fact key is split across tasks by the
skew-join rule, which covers left semi, left anti and left outer joins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import shared_root

# Largest key set broadcast without a shuffle. At a few dozen bytes per key
# this keeps a broadcast hash relation in the tens of megabytes.
DEFAULT_MAX_BROADCAST_ROWS = 1_000_000

KEY = "_key"


@dataclass(frozen=True)
class ForeignKey:
    """``fact_column`` of the fact refers to ``dim_column`` of dimension ``relation``."""

    relation: str
    fact_column: str
    dim_column: str


def key_set(dim: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL values of a dimension key, in one column named ``_key``."""
    return dim.select(F.col(column).alias(KEY)).where(F.col(KEY).isNotNull()).distinct()


def count_together(frames: dict[str, DataFrame]) -> dict[str, int]:
    """Row counts of several DataFrames, computed in a single Spark job."""
    if not frames:
        return {}
    parts = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(name).alias("name"), "n") for name, df in frames.items()]
    return {r["name"]: r["n"] for r in reduce(DataFrame.unionByName, parts).collect()}


@dataclass
class KeySets:
    """Key sets of the dimensions and, for each, whether it may be broadcast."""

    frames: dict[str, DataFrame]
    broadcastable: dict[str, bool]
    sizes: dict[str, int]

    def side(self, relation: str) -> DataFrame:
        """The key set ready to be a join's build side."""
        df = self.frames[relation]
        return F.broadcast(df) if self.broadcastable[relation] else df

    def persist(self) -> "KeySets":
        """Keep the broadcastable key sets (bounded by the size check) for repeated use.

        Each is kept as one partition, so a broadcast takes one task and not one per shuffle partition.
        """
        for relation, df in self.frames.items():
            if self.broadcastable[relation]:
                self.frames[relation] = df.coalesce(1).persist(StorageLevel.MEMORY_AND_DISK)
        return self

    def unpersist(self) -> None:
        for relation, df in self.frames.items():
            if self.broadcastable[relation]:
                df.unpersist()


def key_sets(
    dims: dict[str, DataFrame],
    foreign_keys: list[ForeignKey] | tuple[ForeignKey, ...],
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> KeySets:
    """Build and measure the key set of every dimension named by ``foreign_keys``.

    A key set over the broadcast bound is checkpointed to the session's shared
    checkpoint folder. Its ``distinct`` would otherwise hand the join a side
    that is already hash-partitioned, which Spark reuses, and adaptive
    execution splits skewed partitions only when both join sides come straight
    from a shuffle. Read back from the checkpoint, the key set is shuffled like
    the fact, so a hot fact key gets split across tasks.
    """
    frames = {fk.relation: key_set(dims[fk.relation], fk.dim_column) for fk in foreign_keys}
    sizes = count_together(frames)
    broadcastable = {r: sizes[r] <= max_broadcast_rows for r in frames}
    for relation, ok in broadcastable.items():
        if not ok:
            shared_root(frames[relation].sparkSession)
            frames[relation] = frames[relation].checkpoint(eager=True)
    return KeySets(frames, broadcastable, sizes)


def conform(fact: DataFrame, keys: KeySets, foreign_keys) -> DataFrame:
    """Fact rows whose every foreign key resolves: a chain of left semi joins.

    Adds no columns, keeps repeated fact rows as often as they occur, and gives
    the same rows in any order of the checks.
    """
    out = fact
    for fk in foreign_keys:
        side = keys.side(fk.relation)
        out = out.join(side, out[fk.fact_column] == side[KEY], "left_semi")
    return out


def ok_column(relation: str) -> str:
    return f"ok_{relation}"


def flag_conformance(fact: DataFrame, keys: KeySets, foreign_keys) -> DataFrame:
    """The fact with one boolean ``ok_<relation>`` column per foreign key.

    Each check is a left outer join to the key set with a marker column. The
    key set is distinct, so rows never multiply.
    """
    out = fact
    markers = []
    for fk in foreign_keys:
        k, m = f"__k_{fk.relation}", f"__m_{fk.relation}"
        side = keys.frames[fk.relation].select(F.col(KEY).alias(k), F.lit(True).alias(m))
        if keys.broadcastable[fk.relation]:
            side = F.broadcast(side)
        out = out.join(side, out[fk.fact_column] == side[k], "left")
        markers.append((fk.relation, m))
    return out.select(
        *[F.col(c) for c in fact.columns],
        *[F.coalesce(F.col(m), F.lit(False)).alias(ok_column(r)) for r, m in markers],
    )


def all_ok(foreign_keys) -> Column:
    return reduce(lambda a, b: a & b, [F.col(ok_column(fk.relation)) for fk in foreign_keys])


def failed_relations(foreign_keys) -> Column:
    """Names of the failed checks, in foreign-key order (an empty array if none)."""
    return F.array_compact(
        F.array(*[F.when(~F.col(ok_column(fk.relation)), F.lit(fk.relation)) for fk in foreign_keys])
    )


def reject(fact: DataFrame, keys: KeySets, foreign_keys) -> DataFrame:
    """Fact rows failing at least one check, with ``failed_relations``."""
    flagged = flag_conformance(fact, keys, foreign_keys)
    return flagged.where(~all_ok(foreign_keys)).select(
        *[F.col(c) for c in fact.columns], failed_relations(foreign_keys).alias("failed_relations")
    )


def orphans(fact: DataFrame, fk: ForeignKey, keys: KeySets) -> DataFrame:
    """Distinct fact key values with no dimension match, with the rows carrying each.

    The fact is first reduced to one row per key value (a partial aggregate on
    the map side, so a hot key costs one row per task), then anti-joined to the
    key set. NULL is one value and is always an orphan.
    """
    counted = fact.groupBy(F.col(fk.fact_column).alias("orphan_key")).agg(F.count(F.lit(1)).alias("n_rows"))
    side = keys.side(fk.relation)
    return counted.join(side, counted["orphan_key"] == side[KEY], "left_anti")


def integrity_report(fact: DataFrame, keys: KeySets, foreign_keys) -> DataFrame:
    """Per relation: orphan key values, rows carrying them, and a verdict.

    Runs in one scan of the fact. Every row is unpivoted into one (relation, key
    text) pair per foreign key and reduced by a partial aggregate to distinct
    pairs. Those pairs are anti-joined to the union of all key sets. The result
    has one row per relation even when the fact is empty, in which case every
    relation passes.
    """
    rels = [fk.relation for fk in foreign_keys]
    pairs = fact.select(
        *[F.col(fk.fact_column).cast("string").alias(fk.relation) for fk in foreign_keys]
    ).unpivot([], rels, "relation", "key")
    counted = pairs.groupBy("relation", "key").agg(F.count(F.lit(1)).alias("n"))
    dim_keys = reduce(
        DataFrame.unionByName,
        [keys.frames[r].select(F.lit(r).alias("relation"), F.col(KEY).cast("string").alias("key")) for r in rels],
    )
    if all(keys.broadcastable[r] for r in rels):
        dim_keys = F.broadcast(dim_keys)
    orphan = counted.join(
        dim_keys, (counted["relation"] == dim_keys["relation"]) & (counted["key"] == dim_keys["key"]), "left_anti"
    )
    totals = orphan.agg(
        *[F.count_if(F.col("relation") == r).alias(f"k_{i}") for i, r in enumerate(rels)],
        *[F.coalesce(F.sum(F.when(F.col("relation") == r, F.col("n"))), F.lit(0)).alias(f"r_{i}") for i, r in enumerate(rels)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(r).alias("relation"),
                F.col(f"k_{i}").cast("bigint").alias("orphan_keys"),
                F.col(f"r_{i}").cast("bigint").alias("orphan_rows"),
            )
            for i, r in enumerate(rels)
        ]
    )
    return totals.select(F.inline(rows)).withColumn("passed", F.col("orphan_rows") == 0)


def verdict(report: DataFrame) -> bool:
    """True when every relation of an integrity report passed."""
    return bool(report.agg(F.coalesce(F.bool_and("passed"), F.lit(True))).first()[0])
