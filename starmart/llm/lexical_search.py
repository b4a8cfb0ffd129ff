"""Ranked lexical search of a set of items in all documents, without an index of the documents.

The items' terms form one Aho-Corasick automaton that every task holds. Each
term stands between two boundary marks, and a text is read with every character
that belongs to no term turned into that mark, so only whole terms are found.
One walk over a text yields the frequency of every term in it.

Documents are read twice. The first pass counts in how many documents each term
occurs, and how long documents are; these give the weights. The second pass
scores each document against the items that its terms belong to, and each task
keeps only the best documents of every item. The lists of all tasks are merged
in two levels, so no task merges them all.

Items are taken in blocks whose terms fit ``BLOCK_BYTES``, so what is broadcast
stays bounded however many items there are. The score is whole-number
arithmetic, the same on every machine.

Defined cases: a NULL text has no terms and a NULL item is searched for
nothing. Rows that share an item identifier are one item. Of equal scores the
smaller ``doc_id`` comes first, a missing one last. Repeated documents rank each.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import partial, reduce
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.words import LOWER

# Bytes of the distinct terms per item that are searched for together.
BLOCK_BYTES = 16 << 20
# Parts whose best documents are merged first.
MERGE_PARTS = 64
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_READ_AS = bytes(int(LOWER[b]) if b > 127 or chr(b).isalnum() else 32 for b in range(256))


class Wanted(NamedTuple):
    """Terms, and for each of them the numbers of the items that hold it, end to end."""

    terms: list[str]
    starts: np.ndarray
    items: np.ndarray
    n_items: int


def _automaton(terms: list[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        found.add_word(f" {term} ".encode().decode("latin-1"), number)
    if terms:
        found.make_automaton()
    return found


def _frequencies(batches: Iterator[pa.RecordBatch], terms: list[str]) -> Iterator[tuple[object, int, Counter]]:
    """Every document that holds a term at all: its identifier, number of terms, and frequency of wanted ones."""
    automaton = _automaton(terms)
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()), strict=True):
            line = b" %b " % (text.as_py() or b"").translate(_READ_AS)
            length = len(line.split())
            if length:
                matches = automaton.iter(line.decode("latin-1")) if terms else ()
                yield doc_id, length, Counter(map(itemgetter(1), matches))


def _statistics(batches: Iterator[pa.RecordBatch], terms: list[str]) -> Iterator[pa.RecordBatch]:
    """One row per task: its documents, their terms, and how many documents hold each wanted term."""
    documents, length, holding = 0, 0, np.zeros(len(terms), dtype=np.int64)
    for _, n, found in _frequencies(batches, terms):
        documents += 1
        length += n
        holding[list(found)] += 1
    yield pa.RecordBatch.from_pydict(
        {"documents": [documents], "length": [length], "holding": pa.array([holding.tolist()], pa.list_(pa.int64()))}
    )


def _best(batches: Iterator[pa.RecordBatch], wanted: Wanted, weights: np.ndarray, documents: int, length: int, top: int) -> Iterator[pa.RecordBatch]:
    """The ``top`` best documents of every item among those of the task."""
    best: list[list[tuple]] = [[] for _ in range(wanted.n_items)]
    least = np.ones(wanted.n_items)  # the score that a document has to reach
    per_term = np.diff(wanted.starts)
    for doc_id, n, found in _frequencies(batches, wanted.terms):
        if not found:
            continue
        terms, times = np.array(list(found)), np.array(list(found.values()))
        size = 10 + 90 * n * documents // length
        values = weights[terms] * (1_000_000_000 * times // (1000 * times + 8 * size))
        held = per_term[terms]
        at = np.repeat(wanted.starts[terms] - np.cumsum(held) + held, held) + np.arange(held.sum())
        # Sums stay below 2**53, so they are exact.
        scores = np.bincount(wanted.items[at], weights=np.repeat(values, held), minlength=wanted.n_items)
        order = -math.inf if doc_id is None else -doc_id
        for item in np.flatnonzero(scores >= least).tolist():
            entry, kept = (int(scores[item]), order), best[item]
            if len(kept) < top:
                heapq.heappush(kept, entry)
            elif entry > kept[0]:
                heapq.heapreplace(kept, entry)
            if len(kept) == top:
                least[item] = max(1, kept[0][0])
    rows = [(item, None if order == -math.inf else -order, score) for item, kept in enumerate(best) for score, order in kept]
    item, doc_id, score = zip(*rows, strict=True) if rows else ((), (), ())
    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (item, doc_id, score)], names=["item", "doc_id", "score"])


def _ranked(rows: DataFrame, within: list[str], top: int) -> DataFrame:
    order = Window.partitionBy(*within).orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)


def _search(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    """Rank the documents for one block of items: rows of an item and its different ``terms``."""
    spark = docs.sparkSession
    names = items.select("item_id").toArrow()["item_id"].combine_chunks()
    held = items.select("terms").toArrow()["terms"].to_pylist()
    terms = sorted(set().union(*held))
    number = {term: i for i, term in enumerate(terms)}
    pairs = sorted((number[term], item) for item, mine in enumerate(held) for term in mine)
    of_term, of_item = np.array(pairs, dtype=np.int64).reshape(-1, 2).T
    wanted = Wanted(terms, np.searchsorted(of_term, np.arange(len(terms) + 1)), of_item, len(held))

    counted = docs.mapInArrow(partial(_statistics, terms=terms), "documents long, length long, holding array<long>")
    totals = counted.select("documents", "length", F.posexplode_outer("holding")).groupBy("pos").agg(
        F.sum("documents").alias("documents"), F.sum("length").alias("length"), F.sum("col").alias("holding")
    )
    rows = totals.collect()
    if not terms or not rows or not rows[0].documents:
        return None
    documents, length = rows[0].documents, rows[0].length
    weights = np.zeros(len(terms), dtype=np.int64)
    for row in rows:
        weights[row.pos] = math.floor(1000 * math.log((2 * documents + 2) / (2 * row.holding + 1)))
    shared = spark.sparkContext.broadcast((wanted, weights))
    found = docs.mapInArrow(
        lambda batches: _best(batches, *shared.value, documents, length, top), "item long, doc_id long, score long"
    )
    merged = _ranked(found.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_PARTS))), ["item", "part"], top)
    named = spark.createDataFrame(pa.table({"item": pa.array(range(len(names)), pa.int64()), "item_id": names}))
    return _ranked(merged.drop("part", "rank"), ["item"], top).join(F.broadcast(named), "item")


def item_terms(text: Column) -> Column:
    """The different terms of a text, with A-Z lower-cased."""
    return F.array_distinct(F.regexp_extract_all(F.translate(text, _UPPER, _UPPER.lower()), F.lit(TERM), F.lit(0)))


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` documents with the highest score for every item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``;
    documents without a term of the item are not listed. A term counts for an
    item once, with a weight that falls with the number of documents that hold
    it, and counts less in long documents.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    terms = items.groupBy("item_id").agg(F.array_distinct(F.flatten(F.collect_set(item_terms(F.col("text"))))).alias("terms"))
    terms = terms.where(F.size("terms") > 0).withColumn("bytes", F.octet_length(F.array_join("terms", " ")))
    blocks = math.ceil((terms.agg(F.sum("bytes")).first()[0] or 0) / BLOCK_BYTES)
    dealt = terms.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(max(1, blocks))))
    found = [_search(texts, dealt.where(F.col("block") == block).select("item_id", "terms"), top) for block in range(blocks)]
    found = [part.select("item_id", "rank", "doc_id", "score") for part in found if part is not None]
    if not found:
        return docs.sparkSession.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, found)
