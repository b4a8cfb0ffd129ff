"""Exact similarity join of documents on their word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold. The join looks up an inverted index rather than comparing
pairs, and it skips work in two ways.

*Index skipping.* Shingles have one global order, rare ones first. Two similar
sets must share a shingle near the start of both, so only those starts are
indexed. Each index list is sorted by set size and position. A set is compared
with the next entries only while their sizes are close enough, and an entry
whose position leaves too few shingles to share is passed over.

*Answer skipping.* Sets that the index connects, directly or through others,
are compared together, unless short sketches of two sets already show too many
differences. The overlaps of a set with all others are derived from
those of a very similar set, by reading the index lists of only the shingles in
which the two differ.

Identical sets count once throughout, so copies are never paired with each
other. A shingle of a widespread passage has a long list, whose sets are mostly
not similar. They are looked up in a second index: each set is dealt into cells
by hash, more cells than two similar sets can have different shingles, so such
sets agree in a whole cell. Sets that agree in one are chained, not paired; the
comparison that follows is exact, and a large group is compared in blocks.

Defined cases: a NULL, empty or blank text has no shingles and is linked with
nothing. A text shorter than a shingle is one shingle by itself.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.graph import connected_components
from starmart.llm.tables import attach_groups, shuffled, stored
from starmart.llm.words import U, chunks, mix, shingle_sets
from starmart.session import shared_root

# Shingles fall into this many classes of equal hash; the classes' loads give the global order.
LOAD_CLASSES = 1 << 16
# Entries of an index list compared pair by pair; the sets of longer lists go to the second index.
LIST_REACH = 32
# The same for the second index, in which the sets of longer lists are chained.
CELL_REACH = 2
# Bits of a small set's sketch. A larger set has at least one bit per shingle; a shorter sketch would say nothing.
SKETCH_BITS = 1024
# Sets and shingles compared in one task.
BLOCK_SETS, BLOCK_SHINGLES = 2000, 800_000
# Most document numbers broadcast to pick texts; for more, the texts are shuffled.
BROADCAST_IDS = 100_000
# Blocks of a component whose largest families are compared together, through one set of each.
JOINED_BLOCKS = 64


def _set_code(codes: np.ndarray) -> int:
    return int(mix(np.array([mix(codes ^ U(0x5851F42D4C957F2D)).sum(dtype=U) + U(len(codes))], dtype=U)).view(np.int64)[0])


def _load_class(codes: np.ndarray) -> np.ndarray:
    return (codes >> U(48)).astype(np.int64)


def _describe(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """A row per document, and a last row with how often the task met each load class."""
    load = np.zeros(LOAD_CLASSES, dtype=np.int64)
    longs = pa.list_(pa.int64())
    schema = pa.schema([("doc_id", pa.int64()), ("text_code", pa.int64()), ("n_shingles", pa.int64()), ("node", pa.int64()), ("sketch", longs), ("load", longs)])
    for batch in batches:
        for part in chunks(batch, "text"):
            sizes, nodes, sketches = [], [], []
            found = list(shingle_sets(part.column("text"), width))
            for codes in found:
                sizes.append(len(codes))
                nodes.append(_set_code(codes) if len(codes) else None)
                bits = max(SKETCH_BITS, 1 << len(codes).bit_length())
                odd = np.bincount((codes & U(bits - 1)).astype(np.int64), minlength=bits) & 1
                sketches.append(np.packbits(odd.astype(np.uint8)).view(np.int64))
            load += np.bincount(_load_class(np.concatenate(found)), minlength=LOAD_CLASSES)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("text_code"),
                    pa.array(sizes, pa.int64()),
                    pa.array(nodes, pa.int64()),
                    pa.array(sketches, longs),
                    pa.nulls(len(sizes), longs),
                ],
                schema=schema,
            )
    yield pa.RecordBatch.from_pylist([{"load": load.tolist()}], schema=schema)


def _index(batches: Iterator[pa.RecordBatch], width: int, percent: int, load: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Index entries ``(shingle, place, node)``; ``place`` holds set size and position."""
    for batch in batches:
        for part in chunks(batch, "text"):
            seen, shingles, places, nodes = set(), [], [], []
            for codes in shingle_sets(part.column("text"), width):
                n = len(codes)
                node = _set_code(codes) if n else None
                if node is None or node in seen:
                    continue
                seen.add(node)
                first = n + (-percent * n) // 100 + 1
                order = np.argsort(load[_load_class(codes)], kind="stable")[:first]
                shingles.append(codes[order])
                places.append((n << 32) + np.arange(first))
                nodes.append(np.full(first, node))
            if nodes:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(shingles).view(np.int64)), pa.array(np.concatenate(places)), pa.array(np.concatenate(nodes))],
                    names=["shingle", "place", "node"],
                )


def _cells(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Entries of the second index: one for each cell of a set, with the sum of its shingles' codes as key.

    Two similar sets differ in at most ``apart`` shingles, each of which spoils
    one cell, so more than ``cells - apart`` others are equal. The number of
    cells depends on the sets' size. Sizes fall into classes, and a set is
    entered for its own class and for the next one, where a larger partner may
    lie. Only if no more than ``apart`` cells are filled could all equal cells
    be empty; such sets of a class share an entry instead.
    """
    growth = 1.001 * 100 / percent
    for batch in batches:
        for part in chunks(batch, "text"):
            keys, places, nodes = [], [], []
            for codes in shingle_sets(part.column("text"), width):
                if not len(codes):
                    continue
                own, before = int(math.log(len(codes)) / math.log(growth)), len(keys)
                spread = mix(codes ^ U(0xD1B54A32D192ED03))
                for size_class in (own, own + 1):
                    apart = 2 * (100 - percent) * math.ceil(growth ** (size_class + 1)) // (100 + percent)
                    cell = spread % U(apart + apart // 7 + 3)
                    order = np.argsort(cell, kind="stable")
                    cell = cell[order]
                    first = np.flatnonzero(np.append(True, cell[1:] != cell[:-1]))
                    name = mix(cell[first] + U(size_class << 40))
                    keys.append(mix(np.add.reduceat(codes[order], first) ^ name))
                    if len(first) <= apart:
                        keys.append(mix(np.array([size_class], dtype=U)))
                n = sum(map(len, keys[before:]))
                places.append(np.full(n, len(codes) << 32))
                nodes.append(np.full(n, _set_code(codes)))
            if nodes:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(places)), pa.array(np.concatenate(nodes))],
                    names=["shingle", "place", "node"],
                )


def _candidates(batches: Iterator[pa.RecordBatch], percent: int, most: int) -> Iterator[pa.RecordBatch]:
    """Pairs of sets from index entries sorted by shingle and place, in bounded memory.

    Where a list goes on past ``most`` entries of similar size, its sets are
    tied together unseen (``tied``).
    """
    held = np.zeros((3, 0), dtype=np.int64)
    for batch in batches:
        rows = np.concatenate([held, np.stack([c.to_numpy() for c in batch.columns])], axis=1)
        held = rows[:, -most:]
        shingle, place, node = rows
        size, rest = place >> 32, (place >> 32) - (place & 0xFFFFFFFF)
        left, right = [], []
        chained = np.zeros(rows.shape[1] + 1, dtype=np.int64)
        for reach in range(1, most + 1):
            near = (shingle[reach:] == shingle[:-reach]) & (size[:-reach] * 100 >= size[reach:] * percent)
            at = np.flatnonzero(near)
            if not len(at):
                break
            need = (size[at] + size[at + reach]) * percent
            fits = at[np.minimum(rest[at], rest[at + reach]) * (100 + percent) >= need]
            left.append(node[fits])
            right.append(node[fits + reach])
            if reach == most:
                np.add.at(chained, at + 1, 1)
                np.add.at(chained, at + reach + 1, -1)
        on = np.flatnonzero(np.cumsum(chained)[:-1] > 0)
        opens = np.flatnonzero(np.diff(on, prepend=-2) > 1)
        heads = np.repeat(on[opens] - 1, np.diff(np.append(opens, len(on))))
        tied = np.repeat([0, 1], [sum(map(len, left)), len(on)])
        a, b = np.concatenate([*left, node[heads]]), np.concatenate([*right, node[on]])
        pairs = np.stack([np.minimum(a, b), np.maximum(a, b), tied])[:, a != b]
        a, b, tied = np.unique(pairs, axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(tied)], names=["a", "b", "tied"])


def _may_match(pairs: DataFrame, described: DataFrame, percent: int) -> DataFrame:
    """Pairs whose sketches leave room for the similarity.

    A sketch bit is the parity of a set's shingles in one class. Each bit in
    which two sketches differ stands for a different shingle of the two sets. A
    longer sketch folds to the length of a shorter one.
    """
    sets = described.where("node IS NOT NULL").groupBy("node").agg(F.first("sketch").alias("sketch"), F.first("n_shingles").alias("n"))
    sides = [sets.select(F.col("node").alias(k), F.col("sketch").alias(f"{k}_sketch"), F.col("n").alias(f"{k}_n")) for k in "ab"]

    def folded(sketch: str, other: str) -> str:
        fold = f"aggregate(sequence(i, size({sketch}) - 1, size({other})), 0L, (bits, j) -> bits ^ {sketch}[j])"
        return f"IF(size({sketch}) > size({other}), transform({other}, (_, i) -> {fold}), {sketch})"

    both = f"zip_with({folded('a_sketch', 'b_sketch')}, {folded('b_sketch', 'a_sketch')}, (x, y) -> bit_count(x ^ y))"
    differ = F.expr(f"aggregate({both}, 0, (n, x) -> n + x)")
    close = differ * (100 + percent) <= (F.col("a_n") + F.col("b_n")) * (100 - percent)
    loose = pairs.groupBy("a", "b").agg(F.max("tied").alias("tied"))
    return loose.join(shuffled(sides[0]), "a").join(shuffled(sides[1]), "b").where((F.col("tied") == 1) | close).select("a", "b")


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            found = [codes for codes in shingle_sets(part.column("text"), width) if len(codes)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([_set_code(c) for c in found], pa.int64()), pa.array([c.tobytes() for c in found], pa.binary())],
                names=["node", "shingles"],
            )


def _linked(table: pa.Table, percent: int) -> pa.Table:
    """Links that join every group of similar sets in the table, one per set but the first."""
    sets = {n: np.frombuffer(s, dtype=U) for n, s in zip(table["node"].to_pylist(), table["shingles"].to_pylist(), strict=True)}
    nodes = np.array(sorted(sets, key=lambda n: len(sets[n])), dtype=np.int64)
    sizes = np.array([len(sets[n]) for n in nodes.tolist()])
    codes = np.concatenate([sets[n] for n in nodes.tolist()])
    owner = np.repeat(np.arange(len(nodes)), sizes)
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    opens = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
    lengths = np.diff(np.append(opens, len(codes)))
    shared = np.repeat(lengths > 1, lengths)  # a shingle of one set links nothing
    number = np.repeat(np.arange(len(opens)), lengths)
    by_set = np.argsort(owner[shared], kind="stable")
    lists = np.split(number[shared][by_set], np.cumsum(np.bincount(owner[shared], minlength=len(nodes)))[:-1])

    def count(wanted: np.ndarray) -> np.ndarray:
        n = lengths[wanted]
        at = np.repeat(opens[wanted] - np.cumsum(n) + n, n) + np.arange(n.sum())
        return np.bincount(owner[at], minlength=len(nodes))

    group = np.arange(len(nodes))
    last, overlaps = np.zeros(0, dtype=np.int64), np.zeros(len(nodes), dtype=np.int64)
    # Similar sets tend to share their first list, so they come one after the other.
    for x in sorted((i for i in range(len(nodes)) if len(lists[i])), key=lambda i: lists[i][0]):
        new = np.setdiff1d(lists[x], last, assume_unique=True)
        gone = np.setdiff1d(last, lists[x], assume_unique=True)
        if len(new) + len(gone) < len(lists[x]):
            overlaps = overlaps + count(new) - count(gone)
        else:
            overlaps = count(lists[x])
        last = lists[x]
        near = group[np.flatnonzero(overlaps * (100 + percent) >= (sizes + sizes[x]) * percent)]
        joined = np.unique(np.append(near, group[x]))
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    apart = np.flatnonzero(group != np.arange(len(nodes)))
    return pa.table({"a": nodes[apart], "b": nodes[group[apart]]})


def _links(wanted: DataFrame, shingles_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame:
    """Links that join every family of similar sets; sets are compared only within their ``component``.

    A component too large for one task is compared block by block. The largest
    families of its blocks mostly turn out to be one family, through one set of
    each. What then still has to be compared across blocks are the other sets,
    with each other and with that family. So sets that are already known to
    belong together are not compared again, and few of them are sent twice.
    """

    def compare(placed: DataFrame) -> DataFrame:
        sets = shingles_of(placed).join(shuffled(placed.select("node", "place")), "node")
        return stored(sets.groupBy("place").applyInArrow(lambda table: _linked(table, percent), "a long, b long"), "set-links")

    def place(component: Column | str, one: Column | int, other: Column | int = 0, kind: str = "") -> Column:
        return F.concat_ws("/", component, *(F.lit(x).cast("string") if isinstance(x, int) else x.cast("string") for x in (one, other)), F.lit(kind))

    def blocks_of(rows: DataFrame, name: str) -> DataFrame:
        """How many tasks the sets of each component need."""
        size = F.greatest(F.count(F.lit(1)) / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)
        return rows.groupBy("component").agg(F.ceil(size).cast("int").alias(name))

    n_sets, n_shingles = wanted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    bins = max(1, math.ceil(max(2 * n_sets / BLOCK_SETS, 2 * n_shingles / BLOCK_SHINGLES)))
    dealt = wanted.join(shuffled(blocks_of(wanted, "blocks")), "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    together = place(F.lit("small"), F.pmod(F.xxhash64("component"), F.lit(bins)))
    links = compare(dealt.withColumn("place", F.when(F.col("blocks") > 1, place("component", F.col("block"))).otherwise(together)))
    split = stored(dealt.where("blocks > 1"), "split-components")
    most = split.agg(F.max("blocks")).first()[0] or 0

    def with_families() -> DataFrame:
        found = connected_components(links).withColumnRenamed("component", "family")
        return stored(split.join(shuffled(found), "node", "left").withColumn("family", F.coalesce("family", "node")), "split-families")

    span, families = 1, with_families() if most else None
    while span < most:
        near = families.withColumn("near", F.floor(F.col("block") / span))
        sized = near.groupBy("component", "near", "family").agg(F.count(F.lit(1)).alias("size"), F.min(F.struct("node", "doc_id")).alias("one"))
        chosen = sized.groupBy("component", "near").agg(F.max_by("one", "size").alias("one"))
        chosen = chosen.select("one.*", place("component", F.floor(F.col("near") / JOINED_BLOCKS)).alias("place"))
        links = links.unionByName(compare(stored(chosen, "one-per-block")))
        families, span = with_families(), span * JOINED_BLOCKS
    if not most:
        return links

    largest = families.groupBy("component", "family").agg(F.count(F.lit(1)).alias("size"))
    largest = largest.groupBy("component").agg(F.max_by("family", "size").alias("largest"))
    sorted_out = stored(families.join(largest, "component").withColumn("other", F.col("family") != F.col("largest")), "split-families")
    others = blocks_of(sorted_out.where("other"), "parts")
    rest = sorted_out.join(others, "component").withColumn("part", F.pmod(F.xxhash64("node", F.lit(1)), F.col("parts")).cast("int"))
    parts, blocks = F.sequence(F.lit(0), F.col("parts") - 1), F.sequence(F.lit(0), F.col("blocks") - 1)
    among = F.transform(parts, lambda p: place("component", F.least(p, "part"), F.greatest(p, "part"), "others"))
    with_largest = F.transform(blocks, lambda b: place("component", F.col("part"), b, "largest"))
    places = F.when(F.col("other"), F.concat(among, with_largest)).otherwise(
        F.transform(parts, lambda p: place("component", p, F.col("block"), "largest"))
    )
    return links.unionByName(compare(rest.select("node", "doc_id", F.explode(places).alias("place"))))


def _text_code() -> Column:
    return F.xxhash64("text")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose ``width``-word shingle sets have a Jaccard similarity of ``percent`` / 100.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (size of the set),
    ``component_id`` (smallest ``doc_id`` reachable over links, itself
    included) and ``set_code`` (equal for equal sets). Words are separated by
    ASCII white space and A-Z count as a-z. Rows with a NULL ``doc_id`` are
    linked too, but give no component its name.
    """
    return _grouped(docs, width, percent).select("doc_id", "n_shingles", "component_id", "set_code")


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``similar_groups`` with each row's ``text_code`` and ``first``, the row that stands for its component.

    ``first`` holds the smallest ``doc_id`` and, of the rows that share it, the
    smallest ``text_code``. It is NULL for texts without words.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = stored(
        texts.withColumn("text_code", _text_code()).mapInArrow(
            partial(_describe, width=width), "doc_id long, text_code long, n_shingles long, node long, sketch array<long>, load array<long>"
        ),
        "shingle-sets",
    )
    described = found.where("load IS NULL").drop("load")
    load = np.zeros(LOAD_CLASSES, dtype=np.int64)
    for row in found.where("load IS NOT NULL").select(F.posexplode("load")).groupBy("pos").agg(F.sum("col").alias("n")).collect():
        load[row.pos] = row.n
    order = spark.sparkContext.broadcast(load)

    entries = texts.select("text").mapInArrow(
        lambda batches: _index(batches, width, percent, order.value), "shingle long, place long, node long"
    )

    def candidates(index: DataFrame, most: int) -> DataFrame:
        in_order = index.repartition("shingle").sortWithinPartitions("shingle", "place")
        return in_order.mapInArrow(partial(_candidates, percent=percent, most=most), "a long, b long, tied long")

    def texts_of(sets: DataFrame) -> DataFrame:
        """Texts of the documents that stand for the sets (``doc_id``)."""
        ids = sets.select(F.col("doc_id").alias("__id")).distinct()
        ids = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids.hint("shuffle_hash")
        return texts.join(ids, F.col("doc_id").eqNullSafe(F.col("__id")), "left_semi").select("text")

    pairs = stored(candidates(entries, LIST_REACH), "possible-pairs")
    crowded = pairs.where("tied = 1").select(F.explode(F.array("a", "b")).alias("node")).distinct()
    crowded = stored(described.groupBy("node").agg(F.min("doc_id").alias("doc_id")).join(shuffled(crowded), "node"), "crowded-sets")
    cells = texts_of(crowded).mapInArrow(partial(_cells, width=width, percent=percent), "shingle long, place long, node long")
    pairs = pairs.where("tied = 0").unionByName(candidates(cells, CELL_REACH))
    worlds = connected_components(_may_match(pairs, described, percent))

    # One document stands for each set that has a possible partner.
    stand_in = described.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n")).join(shuffled(worlds), "node")
    wanted = stored(stand_in.select("node", "doc_id", "component", "n"), "compared-sets")
    families = connected_components(
        _links(wanted, lambda sets: texts_of(sets).mapInArrow(partial(_sets, width=width), "node long, shingles binary"), percent)
    )

    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_code")
    nodes = described.where("node IS NOT NULL").groupBy("node").agg(F.min(row).alias("first"), F.count(F.lit(1)).alias("copies"))
    nodes = stored(
        nodes.join(shuffled(families), "node", "left").withColumn("component", F.coalesce("component", "node")), "set-families"
    )
    named = nodes.groupBy("component").agg(F.min("first").alias("first"), F.count(F.lit(1)).alias("members"))
    named = attach_groups(nodes.drop("first"), named, "component", "members", many=True).select("node", "first", "copies")
    return attach_groups(described, named, "node", "copies", many=True).select(
        "doc_id", "text_code", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"), F.col("node").alias("set_code"), "first"
    )


def one_per_group(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Keep one row of each group of similar documents, that with the smallest ``doc_id``.

    The columns of ``docs`` stay as they are. Documents without words all stay.
    Rows are told apart by ``doc_id`` and text, so a repeated or missing
    ``doc_id`` neither drops nor saves another row.
    """
    shared_root(docs.sparkSession)
    groups = stored(_grouped(docs, width, percent).where("first IS NOT NULL").select("doc_id", "text_code", "first"), "similar-rows")
    stays = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_code") == F.col("first.text_code"))
    names = [F.col("doc_id").alias("__id"), F.col("text_code").alias("__code")]
    key = F.col("doc_id").cast("long").eqNullSafe(F.col("__id")) & (_text_code() == F.col("__code"))
    left = docs.join(groups.where(~stays).select(*names).distinct(), key, "left_anti")
    again = groups.where(stays).groupBy(*names).count().where("count > 1").drop("count")
    if again.isEmpty():
        return left
    # Of rows that agree in both, one stays.
    repeated = left.join(again, key, "left_semi").withColumn("__code", _text_code()).dropDuplicates(["doc_id", "__code"])
    return left.join(again, key, "left_anti").unionByName(repeated.drop("__code"))
