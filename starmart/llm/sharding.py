"""Packing documents into shards of equal load.

Each group of equal texts has a load vector: bytes, tokens and rows. Groups are
placed from the largest down, each into the shard whose remaining capacity
points most in the same direction, that is, where the dot product of the two
vectors is highest. So all three totals stay balanced at once.

Only a bounded number of items is placed one by one. Groups too small to matter
alone are bundled by hash, and a group larger than a shard is split into pieces
that fit.

Defined cases: a NULL text counts as empty. Rows that repeat are packed like
any others.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import numbered, stored

# Bytes that a document takes besides its text.
ROW_BYTES = 8
# Bundles of small groups per shard. A group above that share of a shard is placed by itself.
BUNDLES = 256
# Bytes count this much more than tokens or rows when directions are compared.
BYTES_WEIGHT = 10.0
_LOADS = ["size", "tokens", "rows"]


def place_by_dot_product(loads: np.ndarray, n_shards: int) -> np.ndarray:
    """The shard of each load vector. Every column of ``loads`` is a share of the average shard."""
    free = np.ones((n_shards, loads.shape[1]))
    weight = np.array([BYTES_WEIGHT] + [1.0] * (loads.shape[1] - 1))
    shard = np.zeros(len(loads), dtype=np.int64)
    for i in np.argsort(-loads[:, 0], kind="stable"):
        fits = (free >= loads[i]).all(axis=1)
        match = (free * weight) @ loads[i]
        shard[i] = np.argmax(np.where(fits, match, match - 1e6) if fits.any() else match)
        free[shard[i]] -= loads[i]
    return shard


def pack_shards(docs: DataFrame, n_shards: int) -> DataFrame:
    """Assign every row to a shard.

    Returns ``doc_id``, ``size`` (text bytes plus ``ROW_BYTES``), ``tokens``
    (words), ``text_crc32``, ``shard`` (from 0) and ``slot``, the row's place
    in its shard (from 0, without gaps). The items placed on the driver number
    at most ``4 * BUNDLES`` for each shard, whatever the input.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("tokens"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("text_group"),
        ),
        "document-loads",
    )
    groups = rows.groupBy("text_group").agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("rows"))
    groups = stored(groups, "group-loads")
    totals = groups.agg(*[F.sum(c) for c in _LOADS]).first()
    shares = [F.col(c) * n_shards / F.lit(float(t or 1)) for c, t in zip(_LOADS, totals, strict=True)]
    alone = F.greatest(*shares) * BUNDLES > 1
    bundle = F.pmod("text_group", F.lit(n_shards * BUNDLES))
    large = groups.where(alone).select("text_group", F.lit(None).cast("long").alias("bundle"), *_LOADS)
    small = groups.where(~alone).groupBy(bundle.alias("bundle")).agg(*[F.sum(c).alias(c) for c in _LOADS])
    items = [r.asDict() for r in large.unionByName(small, allowMissingColumns=True).collect()]
    items.sort(key=lambda r: (r["text_group"] is None, r["text_group"] or 0, r["bundle"] or 0))

    average = np.array([float(t or 1) for t in totals]) / n_shards
    pieces, loads = [], []
    for item in items:
        load = np.array([float(item[c]) for c in _LOADS]) / average
        n = max(1, int(np.ceil(load.max() - 1e-9)))
        for piece in range(n):
            pieces.append((item["text_group"], item["bundle"], n, piece))
            loads.append(load / n)
    shard = place_by_dot_product(np.array(loads).reshape(-1, len(_LOADS)), n_shards)
    spark = docs.sparkSession
    placed = [(*p, int(s)) for p, s in zip(pieces, shard, strict=True)]
    kinds = "text_group long, bundle long, pieces int, piece int, shard int"
    table = F.broadcast(spark.createDataFrame(placed, kinds))  # at most the bound above
    split = F.broadcast(spark.createDataFrame([p[:3] for p in placed if p[0] is not None and p[3] == 0], "text_group long, bundle long, pieces int").drop("bundle"))
    keyed = (
        rows.join(split, "text_group", "left")
        .withColumn("bundle", F.when(F.col("pieces").isNull(), bundle))
        .withColumn("text_group", F.when(F.col("pieces").isNotNull(), F.col("text_group")))
        .withColumn("piece", F.coalesce(F.pmod(F.xxhash64("doc_id", F.lit("piece")), F.col("pieces")), F.lit(0)).cast("int"))
        .drop("pieces")
    )
    same = [keyed[c].eqNullSafe(table[c]) for c in ("text_group", "bundle", "piece")]
    found = keyed.join(table, same).select(*[keyed[c] for c in ("doc_id", "size", "tokens", "text_crc32")], table["shard"])
    return numbered(stored(found, "packed"), "shard", F.col("doc_id"))
