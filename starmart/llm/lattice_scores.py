"""Language-model scores of documents over all segmentations into subword pieces.

The model is a unigram distribution over the pieces of an existing vocabulary.
Its probabilities come from the training documents, by counting how the
vocabulary's own encoder splits their words. A text's probability is the sum
over every way to split it into pieces, found by a forward recursion in log
space. Spaces separate pieces, so a text's probability is the product of its
words'. Each different word is worked out once for the whole corpus.

A plain word model with add-one smoothing is scored alongside, for comparison.

Words that occur often are sent to every task; their number is bounded by
``COMMON_WORDS``. The remaining words of each document meet their scores in a
shuffle, where no word stands out.

Defined cases: a NULL text counts as empty and holds only the end token. Without
training documents, every piece is equally likely.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored
from starmart.llm.vocabulary import SPACE
from starmart.llm.words import chunks, find_words, gather

# Most frequent words whose scores every task holds, at 24 bytes each.
COMMON_WORDS = 1_000_000
# Text counted at once; more text means fewer repeated entries.
_COUNT_BYTES = 24 << 20
# Added to each piece's count, so that no piece is impossible.
PIECE_PRIOR = 0.1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Different words of each part of the input, with occurrences in all and in training texts."""
    for batch in batches:
        for part in chunks(batch, "text", _COUNT_BYTES):
            words = find_words(part.column("text"))
            training = part.column("training").to_numpy(zero_copy_only=False)[words.text]
            codes, first, which, total = np.unique(words.code, return_index=True, return_inverse=True, return_counts=True)
            trained = np.bincount(which[training], minlength=len(codes))
            text = gather(words.data, words.start[first], words.end[first])
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes.view(np.int64)), text, pa.array(total), pa.array(trained)], names=["code", "word", "total", "trained"]
            )


def _count_pieces(batches: Iterator[pa.RecordBatch], vocabulary: bytes) -> Iterator[pa.RecordBatch]:
    model = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    counts = np.zeros(model.get_piece_size())
    for batch in batches:
        split = model.encode([w.decode(errors="replace") for w in batch.column("word").to_pylist()], num_threads=1)
        weights = np.repeat(batch.column("trained").to_numpy(), [len(s) for s in split])
        counts += np.bincount(np.array([i for s in split for i in s], dtype=np.int64), weights, minlength=len(counts))
    yield pa.RecordBatch.from_arrays([pa.array([counts.tolist()], pa.list_(pa.float64()))], names=["counts"])


def word_log_probability(word: str, pieces: dict[str, float], single: list[float], longest: int) -> float:
    """Natural log of the summed probability of all segmentations of one word.

    ``pieces`` maps pieces to log probabilities and ``single`` gives those of
    single bytes, in which any character can be spelled.
    """
    text = SPACE + word
    forward = [0.0]
    for j in range(1, len(text) + 1):
        paths = []
        for i in range(max(0, j - longest), j):
            piece = pieces.get(text[i:j])
            if piece is not None:
                paths.append(forward[i] + piece)
        paths.append(forward[j - 1] + sum(single[b] for b in text[j - 1].encode()))
        top = max(paths)
        forward.append(top if len(paths) == 1 else top + math.log(sum([math.exp(p - top) for p in paths])))
    return forward[-1]


def _score_words(batches: Iterator[pa.RecordBatch], pieces: dict, single: list, longest: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column("word").to_pylist()
        scores = [word_log_probability(w.decode(errors="replace"), pieces, single, longest) / math.log(10) for w in words]
        trained = batch.column("trained").to_numpy()
        yield pa.RecordBatch.from_arrays(
            [batch.column("code"), batch.column("total"), batch.column("trained"), pa.array(np.log10(trained + 1.0)), pa.array(scores, pa.float64())],
            names=["code", "total", "trained", "base", "lattice"],
        )


def _score_texts(batches: Iterator[pa.RecordBatch], common: tuple[np.ndarray, ...]) -> Iterator[pa.RecordBatch]:
    """Sums over each text's common words, and the other words with how often they occur."""
    codes, known, base, lattice = common
    entry = pa.struct([("code", pa.int64()), ("n", pa.int64())])
    for batch in batches:
        for part in chunks(batch, "text"):
            words = find_words(part.column("text"))
            n = words.n_texts
            word = words.code.view(np.int64)
            at = np.minimum(np.searchsorted(codes, word), max(len(codes) - 1, 0))
            hit = codes[at] == word if len(codes) else np.zeros(len(word), dtype=bool)
            text, at = words.text[hit], at[hit]
            # Without any common word, numpy would return whole numbers.
            sums = [np.bincount(text, weights=x[at], minlength=n).astype(float) for x in (known, base, lattice)]
            rest, other = words.text[~hit], word[~hit]
            order = np.lexsort((other, rest))
            rest, other = rest[order], other[order]
            new = np.flatnonzero(np.concatenate([[True], (rest[1:] != rest[:-1]) | (other[1:] != other[:-1])])[: len(rest)])
            entries = pa.StructArray.from_arrays([pa.array(other[new]), pa.array(np.diff(np.append(new, len(rest))))], fields=list(entry))
            ends = np.append(0, np.cumsum(np.bincount(rest[new], minlength=n)))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("row"),
                    part.column("doc_id"),
                    pc.invert(part.column("training")),
                    pa.array(np.bincount(words.text, minlength=n)),
                    pa.array(sums[0].astype(np.int64)),
                    pa.array(sums[1]),
                    pa.array(sums[2]),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), entries),
                ],
                names=["row", "doc_id", "held_out", "n_words", "known", "base", "lattice", "rare"],
            )


def score_documents(docs: DataFrame, held_out: Column, vocabulary_file: str) -> DataFrame:
    """Score every document; those for which ``held_out`` is true are not learned from.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end token),
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
    (log10 probability under the smoothed word model) and ``score`` (log10
    probability of the text, its white space aside, under the piece model).
    Words are separated by ASCII white space and A-Z count as a-z.
    """
    texts = docs.select("doc_id", "text", (~F.coalesce(held_out, F.lit(False))).alias("training"))
    counted = texts.select("text", "training").mapInArrow(_count_words, "code long, word binary, total long, trained long")
    words = counted.groupBy("code", "word").agg(F.sum("total").alias("total"), F.sum("trained").alias("trained"))
    words = stored(words, "corpus-words")
    ends = texts.where("training").count()
    tokens, kinds = words.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(F.col("trained") > 0)).first()
    tokens, kinds = tokens + ends, kinds + (ends > 0)

    model = sentencepiece.SentencePieceProcessor(model_file=vocabulary_file)
    counts = np.zeros(model.get_piece_size())
    per_task = words.where("trained > 0").select("word", "trained").mapInArrow(
        partial(_count_pieces, vocabulary=model.serialized_model_proto()), "counts array<double>"
    )
    for row in per_task.select(F.posexplode("counts")).where("col > 0").groupBy("pos").agg(F.sum("col").alias("n")).collect():
        counts[row.pos] = row.n
    counts[model.eos_id()] = ends
    logs = np.log(counts + PIECE_PRIOR) - math.log((counts + PIECE_PRIOR).sum())
    names = [model.id_to_piece(i) for i in range(len(counts))]
    byte = {int(p[1:-1], 16): float(x) for i, (p, x) in enumerate(zip(names, logs, strict=True)) if model.is_byte(i)}
    special = [model.is_byte(i) or model.is_control(i) or model.is_unknown(i) for i in range(len(counts))]
    pieces = {p: float(x) for p, x, s in zip(names, logs, special, strict=True) if not s}
    scoring = partial(_score_words, pieces=pieces, single=[byte[b] for b in range(256)], longest=max(map(len, pieces)))
    scored = stored(
        words.select("code", "word", "total", "trained").mapInArrow(scoring, "code long, total long, trained long, base double, lattice double"),
        "word-scores",
    )

    # The lowest count at which no more than COMMON_WORDS words are left.
    left, least = 0, None
    for row in scored.groupBy("total").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("total")).toLocalIterator():
        left += row.n
        if left > COMMON_WORDS:
            break
        least = row.total
    often = F.col("total") >= F.lit(least).cast("long")
    table = scored.where(often).select("code", (F.col("trained") > 0).alias("known"), "base", "lattice").toArrow().sort_by("code")
    common = tuple(table[c].to_numpy() for c in ("code", "known", "base", "lattice"))
    shared = docs.sparkSession.sparkContext.broadcast(common)

    partly = stored(
        texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
            lambda batches: _score_texts(batches, shared.value),
            f"row long, doc_id {docs.schema['doc_id'].dataType.simpleString()}, held_out boolean, n_words long, known long,"
            " base double, lattice double, rare array<struct<code:long,n:long>>",
        ),
        "common-word-scores",
    )
    rare = partly.select("row", F.inline("rare")).join(scored.where(~F.coalesce(often, F.lit(False))), "code")
    rare = rare.groupBy("row").agg(
        F.sum(F.when(F.col("trained") > 0, F.col("n"))).alias("rare_known"),
        F.sum(F.col("n") * F.col("base")).alias("rare_base"),
        F.sum(F.col("n") * F.col("lattice")).alias("rare_lattice"),
    )

    def both(name: str) -> Column:
        return F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))

    n_tokens = F.col("n_words") + 1
    return partly.drop("rare").join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        n_tokens.alias("n_tokens"),
        (both("known") + int(ends > 0)).cast("long").alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (both("base") + math.log10(ends + 1) - n_tokens * math.log10(tokens + kinds + 1)).alias("base_score"),
        (both("lattice") + float(logs[model.eos_id()]) / math.log(10)).alias("score"),
    )
