"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words with smallest period ``q`` that holds
at least ``min_words`` words and ``min_periods`` periods, and that no
neighbouring word extends. It is found by its diagonal: with lag ``q``, all but
its last ``q`` words equal the word ``q`` further on.

*Seeds.* A run of period ``q`` guarantees an overlap of so many equal words with
its own copy at lag ``q``. Lags are taken in classes, and each class indexes
the word sequences of the shortest overlap that its lags guarantee. That is at
least two periods, so inside a run the next occurrence of such a sequence lies
exactly one period on. A lookup of next occurrences within the same document
therefore meets every run, at its first word.

*Extension.* Each lag remembers how far it is covered. A seed that lies in the
covered part extends it, and only a seed beyond it begins a new stretch, so a
stretch is walked once however many seeds it holds.

A sequence that occurs once cannot be part of a longer one that occurs twice,
so each class looks only at what repeated in the class before. Documents stay
in one task and nothing is shuffled.

Defined cases: a NULL, empty or blank text has no words and no runs. Words are
separated by ASCII white space and compared as they are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.words import U, Words, chunks, find_words, gather, joined_bytes, mix


def lag_classes(longest: int, min_words: int, min_periods: int) -> Iterator[tuple[int, int, int]]:
    """Classes of lags up to ``longest`` as (guaranteed overlap, lowest lag, highest lag)."""

    def overlap(lag: int) -> int:
        return max(min_words, min_periods * lag) - lag

    low = 1
    while low <= longest:
        high, shared = low, overlap(low)
        while high < longest and min(shared, overlap(high + 1)) >= 2 * (high + 1):
            high += 1
            shared = min(shared, overlap(high))
        yield shared, low, high
        low = high + 1


def _repeated(keys: np.ndarray, places: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number equal keys: per place the number of its key, or -1 where the key occurs once.

    Also each repeated place but the last of its key, with the distance to the next one.
    """
    order = np.argsort(keys, kind="stable")
    keys, places = keys[order], places[order]
    same = keys[1:] == keys[:-1]
    again = np.zeros(len(keys), dtype=bool)
    again[1:] |= same
    again[:-1] |= same
    key_number = np.zeros(len(keys), dtype=np.int64)
    np.cumsum(~same, out=key_number[1:])
    numbers = np.full(size, -1, dtype=np.int64)
    numbers[places[again]] = key_number[again]
    return numbers, places[:-1][same], np.diff(places)[same]


def _runs(words: Words, min_words: int, min_periods: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start (counted over all texts), length and period of every run."""
    size = len(words.code)
    found = [np.zeros((3, 0), dtype=np.int64)]
    own = words.code ^ mix(words.text.astype(U) + U(1))  # sequences of different texts never agree
    numbers, places, gaps = _repeated(own, np.arange(size), size)
    width = 1
    longest = int(np.bincount(words.text).max(initial=0)) // min_periods
    for overlap, low, high in lag_classes(longest, min_words, min_periods):
        while width < overlap:
            # A longer sequence is told by the two shorter ones that begin and end it.
            further = min(width, overlap - width)
            both = np.flatnonzero((numbers[:-further] >= 0) & (numbers[further:] >= 0))
            keys = numbers[both] * (size + 1) + numbers[both + further]
            numbers, places, gaps = _repeated(keys, both, max(0, len(numbers) - further))
            width += further
        if not len(places):
            break
        seeds = (gaps >= low) & (gaps <= high)
        order = np.lexsort((places[seeds], gaps[seeds]))
        place, lag = places[seeds][order], gaps[seeds][order]
        if not len(place):
            continue
        covered = np.append(False, (lag[1:] == lag[:-1]) & (place[1:] <= place[:-1] + width))
        first = np.flatnonzero(~covered)
        last = np.append(first[1:], len(place)) - 1
        length = place[last] + width + lag[first] - place[first]
        enough = length >= np.maximum(min_words, min_periods * lag[first])
        found.append(np.stack([place[first], length, lag[first]])[:, enough])
    start, length, period = np.concatenate(found, axis=1)
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _kept_text(words: Words, start: np.ndarray, length: np.ndarray, period: np.ndarray) -> pa.Array:
    """Each text's words outside the repeated parts of its runs, joined by one space."""
    depth = np.zeros(len(words.code) + 1, dtype=np.int64)
    np.add.at(depth, start + period, 1)
    np.add.at(depth, start + length, -1)
    stays = np.cumsum(depth)[:-1] == 0
    first, sizes = words.start[stays], (words.end - words.start)[stays] + 1
    ends = np.append(0, np.cumsum(sizes))
    spaced = joined_bytes(np.append(words.data, np.uint8(32)), first, sizes)
    spaced[ends[1:] - 1] = 32
    to = ends[np.append(0, np.cumsum(np.bincount(words.text[stays], minlength=words.n_texts)))]
    return gather(spaced, to[:-1], np.maximum(to[:-1], to[1:] - 1))


def _describe(batches: Iterator[pa.RecordBatch], min_words: int, min_periods: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            words = find_words(part.column("text"), lower=False)
            counts = np.bincount(words.text, minlength=words.n_texts)
            start, length, period = _runs(words, min_words, min_periods)
            text = words.text[start]
            in_text = start - (np.cumsum(counts) - counts)[text]
            ends = np.append(0, np.cumsum(np.bincount(text, minlength=words.n_texts)))
            runs = pa.StructArray.from_arrays([pa.array(in_text), pa.array(length), pa.array(period)], names=["start", "length", "period"])
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(counts),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), runs),
                    _kept_text(words, start, length, period).cast(pa.string()),
                ],
                names=["doc_id", "n_words", "runs", "collapsed"],
            )


def find_runs(docs: DataFrame, min_words: int = 6, min_periods: int = 4) -> DataFrame:
    """Find every periodic run of each document's text.

    Returns one row per input row: ``doc_id``, ``n_words``, ``runs`` (``start``,
    the number of its first word, ``length`` and ``period``, all in words,
    sorted by start and period) and ``collapsed``, the text's words joined by
    one space without those that lie in a run after its first period.
    """
    if min_periods < 3:
        raise ValueError("runs of fewer than three periods are not found")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_describe, min_words=min_words, min_periods=min_periods),
        f"doc_id {kind}, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string",
    )
