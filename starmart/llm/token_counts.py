"""Token counts of documents, without encoding them.

A SentencePiece vocabulary whose pieces hold spaces only at their start never
joins text across the start of a run of spaces. So a text falls into
*pre-tokens*, each a run of spaces with the characters up to the next one, and
its token count is the sum of theirs. The encoder sees every different
pre-token once for the whole corpus. Token numbers are never kept.

Pre-tokens that occur often are sent to every task, at most ``COMMON`` of them.
The others stay next to their document as a code and a number of occurrences,
and meet their counts in a shuffle in which no pre-token stands out. Two
pre-tokens get the same 64-bit code with a chance of about one in 2**64.

Defined cases: a NULL text counts as empty and has no tokens. Repeated rows are
counted each. Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored
from starmart.llm.vocabulary import SPACE
from starmart.llm.words import chunks, gather, range_codes, text_buffer

# Most frequent pre-tokens whose counts every task holds, at 12 bytes each.
COMMON = 500_000
# Text counted at once in a task.
_COUNT_BYTES = 12 << 20


def _pre_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, start, end and code of every pre-token of marked texts, and the texts' bytes."""
    data, bounds = text_buffer(column)
    space = data == 32
    opens = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    begins = bounds[:-1][bounds[1:] > bounds[:-1]]
    start = np.union1d(opens, begins)
    end = np.append(start[1:], len(data))[: len(start)]
    return np.searchsorted(bounds[1:], start, side="right"), start, end, range_codes(data, start, end), data


def _different(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Different pre-tokens of each part of the input and how often they occur."""
    for batch in batches:
        for part in chunks(batch, "text", _COUNT_BYTES):
            _, start, end, code, data = _pre_tokens(part.column("text"))
            codes, first, times = np.unique(code, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes.view(np.int64)), gather(data, start[first], end[first]), pa.array(times)], names=["code", "pre_token", "times"]
            )


def _count_pieces(batches: Iterator[pa.RecordBatch], vocabulary: bytes) -> Iterator[pa.RecordBatch]:
    """Tokens of each pre-token; the encoder itself adds one leading space."""
    model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    # The encoder takes a lone space for an empty text, though it counts at the end of a text.
    lone = len(model.encode("a ")) - len(model.encode("a"))
    for batch in batches:
        for part in chunks(batch, "pre_token"):
            texts = [t[1:].decode() for t in part.column("pre_token").to_pylist()]
            tokens = [len(x) if t else lone for t, x in zip(texts, model.encode(texts, num_threads=1), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [part.column("code"), part.column("times"), pa.array(tokens, pa.int64())], names=["code", "times", "tokens"]
            )


def _add_common(batches: Iterator[pa.RecordBatch], common: tuple[np.ndarray, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Tokens of each text's common pre-tokens, and its other pre-tokens with their frequencies."""
    codes, tokens = common
    fields = [pa.field("code", pa.int64()), pa.field("n", pa.int64())]
    for batch in batches:
        for part in chunks(batch, "text"):
            text, _, _, code, _ = _pre_tokens(part.column("text"))
            code = code.view(np.int64)
            at = np.minimum(np.searchsorted(codes, code), max(len(codes) - 1, 0))
            hit = codes[at] == code if len(codes) else np.zeros(len(code), dtype=bool)
            known = np.bincount(text[hit], weights=tokens[at[hit]], minlength=part.num_rows).astype(np.int64)
            text, code = text[~hit], code[~hit]
            order = np.lexsort((code, text))
            text, code = text[order], code[order]
            new = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (code[1:] != code[:-1]))[: len(text)])
            entries = pa.StructArray.from_arrays([pa.array(code[new]), pa.array(np.diff(np.append(new, len(text))))], fields=fields)
            ends = np.append(0, np.cumsum(np.bincount(text[new], minlength=part.num_rows)))
            yield pa.RecordBatch.from_arrays(
                [*part.drop_columns(["text"]).columns, pa.array(known), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries)],
                names=["row", "doc_id", "n_bytes", "known", "rare"],
            )


def count_tokens(docs: DataFrame, vocabulary_file: str, limit: int = 4096) -> DataFrame:
    """Tokens of every document as the vocabulary's own encoder counts them, without start or end tokens.

    Returns one row per input row: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``
    and ``over_limit`` (more than ``limit`` tokens).
    """
    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_file)
    if any(SPACE in model.id_to_piece(i).lstrip(SPACE) for i in range(model.get_piece_size())):
        raise ValueError(f"{vocabulary_file} has pieces that reach over a space")
    text = F.coalesce("text", F.lit(""))
    # The encoder writes spaces as U+2581 and puts one before the text.
    marked = F.when(text != "", F.concat(F.lit(" "), F.replace(text, F.lit(SPACE), F.lit(" ")))).otherwise("")
    texts = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), marked.alias("text"))

    found = texts.select("text").mapInArrow(_different, "code long, pre_token binary, times long")
    different = found.groupBy("code", "pre_token").agg(F.sum("times").alias("times"))
    counting = partial(_count_pieces, vocabulary=model.serialized_model_proto())
    counts = stored(different.mapInArrow(counting, "code long, times long, tokens long"), "pre-token-counts")

    # The lowest frequency at which no more than COMMON pre-tokens are left.
    left, least = 0, None
    for row in counts.groupBy("times").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("times")).toLocalIterator():
        left += row.n
        if left > COMMON:
            break
        least = row.times
    often = F.coalesce(F.col("times") >= F.lit(least).cast("long"), F.lit(False))
    table = counts.where(often).select("code", "tokens").toArrow().sort_by("code")
    common = docs.sparkSession.sparkContext.broadcast((table["code"].to_numpy(), table["tokens"].to_numpy().astype(np.int32)))

    kind = docs.schema["doc_id"].dataType.simpleString()
    partly = stored(
        texts.select(F.monotonically_increasing_id().alias("row"), "doc_id", "n_bytes", "text").mapInArrow(
            lambda batches: _add_common(batches, common.value),
            f"row long, doc_id {kind}, n_bytes long, known long, rare array<struct<code:long,n:long>>",
        ),
        "common-tokens",
    )
    rare = partly.select("row", F.inline("rare")).join(counts.where(~often), "code")
    rare = rare.groupBy("row").agg(F.sum(F.col("n") * F.col("tokens")).alias("others"))
    n_tokens = F.col("known") + F.coalesce("others", F.lit(0))
    counted = partly.select("row", "doc_id", "n_bytes", "known").join(rare, "row", "left")
    return counted.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"))
