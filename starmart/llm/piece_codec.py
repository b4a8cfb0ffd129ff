"""Encoding texts into the pieces of an existing vocabulary, and decoding them.

The encoding of a text is its segmentation with the highest sum of piece scores,
as for a unigram vocabulary. Words are independent, because no piece reaches
over a space, so a task works out each different word once.

A giant text would keep one task busy for long. It is cut into chunks instead,
at a space if one is near, and chunks are solved at the same time:

1. For each way a piece can reach in from the previous chunk, and out into the
   next, the best score of what lies between: a transfer matrix. A cut before a
   space allows only one way, so chunks of whole words have a single entry.
2. Matrices multiply associatively, with max for plus and plus for times. Their
   running products give the best state at every cut.
3. With both of its states known, each chunk traces its own pieces.

The result is the same as for the uncut text. Characters that are no piece are
spelled in bytes, so decoding restores every text exactly, except that U+2581,
the vocabulary's mark for a space, comes back as a space.

Defined cases: NULL stays NULL, and an empty text has no pieces. A column named
``pieces`` in the input is replaced.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored
from starmart.llm.vocabulary import SPACE, Vocabulary, read_vocabulary
from starmart.llm.words import chunks, gather, joined_bytes, row_ranges

# Texts with more characters are cut into chunks of this many.
GIANT_CHARS = 32_768
# SentencePiece adds scores as 32-bit floats. That is exact for words of up to this many characters
# of which at most so many are no piece. Other words are solved here.
SHORT_WORD, FOREIGN_CHARS = 150, 10
# Characters of the different words that a task remembers.
MEMORY = 4_000_000
# Pieces decoded at once.
DECODED_PIECES = 500_000
# Text encoded at once.
_TEXT_BYTES = 1 << 20
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+$")
_NO = float("-inf")
# Numbers giant texts, beside whatever columns the documents have.
_ROW = "__giant_row"


def _best(text: str, start: int, stop: int, words: Vocabulary) -> tuple[list[float], list[int]]:
    """Best score of ``text[start:j]`` for each ``j``, and where its last piece begins.

    Pieces begin before ``stop``. From ``stop`` on, a score is that of reaching
    out with a last piece.
    """
    score, back = [_NO] * (len(text) + 1), [-1] * (len(text) + 1)
    score[start] = 0.0
    pieces, longest = words.scores, words.longest
    for i in range(start, stop):
        so_far = score[i]
        if so_far == _NO:
            continue
        if text[i] not in pieces and so_far + words.unknown > score[i + 1]:
            score[i + 1], back[i + 1] = so_far + words.unknown, i
        for j in range(i + 1, min(i + longest, len(text)) + 1):
            found = pieces.get(text[i:j])
            if found and so_far + found[1] > score[j]:
                score[j], back[j] = so_far + found[1], i
    return score, back


def _trace(text: str, start: int, end: int, back: list[int], words: Vocabulary) -> array:
    cuts = [end]
    while cuts[-1] > start:
        cuts.append(back[cuts[-1]])
    out = array("i")
    for i, j in zip(cuts[:0:-1], cuts[-2::-1], strict=True):
        found = words.scores.get(text[i:j])
        if found:
            out.append(found[0])
        else:
            out.extend(words.single[b] for b in text[i:j].encode())
    return out


def best_pieces(text: str, words: Vocabulary) -> array:
    """Numbers of the best segmentation's pieces for a text whose spaces are already marked."""
    _, back = _best(text, 0, len(text), words)
    return _trace(text, 0, len(text), back, words)


def _marked(text: str) -> str:
    return SPACE + text.replace(" ", SPACE)


def _word_encoder(words: Vocabulary) -> Callable[[list[str | None]], list[bytes]]:
    """A function that gives marked texts' pieces as 32-bit numbers and remembers the words it has met."""
    model = sentencepiece.SentencePieceProcessor(model_proto=words.unigram)
    known: dict[str, bytes] = {}
    held = 0

    def foreign(word: str) -> int:
        return sum(letter not in words.scores for letter in word)

    def encode_texts(texts: list[str | None]) -> list[bytes]:
        nonlocal held
        found = [_WORD.findall(text) if text else [] for text in texts]
        different = set().union(*found)
        new = different.difference(known)
        held += sum(map(len, new))
        if held > MEMORY:
            known.clear()
            new, held = different, sum(map(len, different))
        # A lone space is left out: SentencePiece takes it for an empty text.
        short = [w for w in new - {SPACE} if len(w) <= SHORT_WORD and (len(w) <= FOREIGN_CHARS or foreign(w) <= FOREIGN_CHARS)]
        plain = [word[1:].replace(SPACE, " ") for word in short]
        for word, numbers in zip(short, model.encode(plain, num_threads=1), strict=True):
            known[word] = array("i", numbers).tobytes()
        for word in new.difference(short):
            known[word] = best_pieces(word, words).tobytes()
        return [b"".join(map(known.__getitem__, text)) for text in found]

    return encode_texts


def _lists(pieces: list[bytes], missing: pa.Array | None = None) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, pieces)]) // 4
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(pieces), dtype=np.int32)), mask=missing)


def _encode(batches: Iterator[pa.RecordBatch], words: Vocabulary) -> Iterator[pa.RecordBatch]:
    encode_texts = _word_encoder(words)
    for batch in batches:
        for part in chunks(batch, "text", _TEXT_BYTES):
            texts = part.column("text")
            pieces = encode_texts([_marked(text) if text else None for text in texts.to_pylist()])
            yield pa.RecordBatch.from_arrays([*part.columns, _lists(pieces, texts.is_null())], names=[*part.schema.names, "pieces"])


def _word_start(text: str, low: int, high: int) -> int:
    """The last place in a range where a word with its spaces begins, or -1."""
    at = text.rfind(SPACE, low, high)
    while at >= low and text[at - 1] == SPACE:
        at -= 1
    return at if at >= low else -1


def _cut(batches: Iterator[pa.RecordBatch], size: int, reach: int) -> Iterator[pa.RecordBatch]:
    """Chunks of marked texts; where a cut falls inside a word, with the few characters beyond it."""
    schema = pa.schema([("row", pa.int64()), ("n", pa.int32()), ("before", pa.string()), ("body", pa.string()), ("after", pa.string())])
    for batch in batches:
        for row, text in zip(batch.column("row").to_pylist(), batch.column("text").to_pylist(), strict=True):
            text, at, n, before = _marked(text), 0, 0, ""
            while at < len(text):
                end, after = at + size, ""
                if end < len(text):
                    word = _word_start(text, at + size // 2 + 1, end + 1)
                    end, after = (word, "") if word > 0 else (end, text[end : end + reach])
                yield pa.RecordBatch.from_pylist([{"row": row, "n": n, "before": before, "body": text[at:end], "after": after}], schema=schema)
                before = text[max(0, end - reach) : end] if after else ""
                at, n = end, n + 1


def _transfer(batches: Iterator[pa.RecordBatch], words: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Each chunk's matrix as (characters taken by the previous chunk, by this one of the next, score).

    A chunk of whole words has one state on either side. Every path takes its
    one entry, so its score decides nothing and is left at zero.
    """
    schema = pa.schema([("row", pa.int64()), ("n", pa.int32()), ("came", pa.int32()), ("went", pa.int32()), ("score", pa.float64())])
    for batch in batches:
        out = []
        for c in batch.to_pylist():
            before, body = c["before"], c["body"]
            if not before and not c["after"]:
                out.append({"row": c["row"], "n": c["n"], "came": 0, "went": 0, "score": 0.0})
                continue
            text = body + c["after"]
            entries = [0] + [
                s
                for s in range(1, min(len(body), words.longest - 1) + 1)
                if any(before[-k:] + body[:s] in words.scores for k in range(1, min(len(before), words.longest - s) + 1))
            ]
            for came in entries:
                score, _ = _best(text, came, len(body), words)
                out += [
                    {"row": c["row"], "n": c["n"], "came": came, "went": j - len(body), "score": score[j]}
                    for j in range(len(body), len(text) + 1)
                    if score[j] > _NO
                ]
        yield pa.RecordBatch.from_pylist(out, schema=schema)


def _times(a: dict, b: dict) -> dict:
    """Max-plus product of sparse matrices: ``{(from, to): (score, state between)}``."""
    out: dict = {}
    for (i, j), (x, _) in a.items():
        for (k, m), (y, _) in b.items():
            if j == k and x + y > out.get((i, m), (_NO, 0))[0]:
                out[i, m] = (x + y, j)
    return out


def _states(table: pa.Table) -> pa.Table:
    """The best state on both sides of each chunk of one text."""
    matrices: dict[int, dict] = {}
    for r in table.to_pylist():
        matrices.setdefault(r["n"], {})[r["came"], r["went"]] = (r["score"], 0)
    products = [matrices[0]]
    for n in range(1, len(matrices)):
        products.append(_times(products[-1], matrices[n]))
    went = [0] * len(matrices)
    for n in range(len(matrices) - 1, 0, -1):
        went[n - 1] = products[n][0, went[n]][1]
    n = len(went)
    return pa.table(
        {"row": pa.array([table["row"][0].as_py()] * n, pa.int64()), "n": pa.array(range(n), pa.int32()), "came": pa.array([0, *went[:-1]], pa.int32()), "went": pa.array(went, pa.int32())}
    )


def _trace_chunks(batches: Iterator[pa.RecordBatch], words: Vocabulary) -> Iterator[pa.RecordBatch]:
    encode_texts = _word_encoder(words)
    for batch in batches:
        pieces = []
        for c in batch.to_pylist():
            text = c["body"] + c["after"]
            if c["before"] or c["after"]:
                _, back = _best(text, c["came"], len(c["body"]), words)
                pieces.append(_trace(text, c["came"], len(c["body"]) + c["went"], back, words).tobytes())
            else:
                pieces += encode_texts([text])
        yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("n"), _lists(pieces)], names=["row", "n", "part"])


def encode(docs: DataFrame, vocabulary_file: str, giant_chars: int = GIANT_CHARS) -> DataFrame:
    """Add ``pieces``, the numbers of the pieces of ``text``, to every row."""
    words = read_vocabulary(vocabulary_file)
    docs = docs.drop("pieces")
    plain = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    giant = F.coalesce(F.length("text") > giant_chars, F.lit(False))
    usual = docs.where(~giant).mapInArrow(partial(_encode, words=words), f"{plain}, pieces array<int>")

    giants = stored(docs.where(giant).withColumn(_ROW, F.monotonically_increasing_id()), "giant-texts")
    reach = words.longest - 1
    cut = giants.select(F.col(_ROW).alias("row"), "text").mapInArrow(
        partial(_cut, size=giant_chars, reach=reach), "row long, n int, before string, body string, after string"
    )
    cut = stored(cut.repartition("row", "n"), "text-chunks")
    steps = cut.mapInArrow(partial(_transfer, words=words), "row long, n int, came int, went int, score double")
    states = steps.groupBy("row").applyInArrow(lambda t: _states(t), "row long, n int, came int, went int")
    parts = cut.join(states, ["row", "n"]).mapInArrow(partial(_trace_chunks, words=words), "row long, n int, part array<int>")
    whole = parts.groupBy("row").agg(F.flatten(F.sort_array(F.collect_list(F.struct("n", "part"))).part).alias("pieces"))
    return usual.unionByName(giants.join(whole.withColumnRenamed("row", _ROW), _ROW).drop(_ROW))


def _decode(batches: Iterator[pa.RecordBatch], words: Vocabulary) -> Iterator[pa.RecordBatch]:
    data = np.frombuffer(b"".join(words.texts), dtype=np.uint8)
    lengths = np.array([len(t) for t in words.texts])
    starts = np.cumsum(lengths) - lengths
    for batch in batches:
        sizes = pc.fill_null(pc.list_value_length(batch.column("pieces")), 0).to_numpy(zero_copy_only=False)
        for part in row_ranges(batch, sizes, DECODED_PIECES):
            column = part.column("pieces")
            numbers = column.flatten().to_numpy(zero_copy_only=False)
            n_pieces = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
            ends = np.append(0, np.cumsum(n_pieces))
            bytes_to = np.append(0, np.cumsum(lengths[numbers]))[ends]
            text = joined_bytes(data, starts[numbers], lengths[numbers])
            first = np.minimum(bytes_to[:-1] + 1, bytes_to[1:])  # without the mark before the first word
            restored = pc.if_else(column.is_valid(), gather(text, first, bytes_to[1:]), None)
            yield pa.RecordBatch.from_arrays([*part.columns, restored], names=[*part.schema.names, "decoded"])


def decode(encoded: DataFrame, vocabulary_file: str) -> DataFrame:
    """Add ``decoded``, the text that ``pieces`` stand for, to every row."""
    words = read_vocabulary(vocabulary_file)
    encoded = encoded.drop("decoded")
    plain = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    raw = encoded.mapInArrow(partial(_decode, words=words), f"{plain}, decoded binary")
    return raw.withColumn("decoded", F.col("decoded").cast("string"))
