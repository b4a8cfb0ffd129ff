"""Token counts against encoding each whole text."""

from __future__ import annotations

import random

import sentencepiece

from starmart.llm import jobs, token_counts

# Invented texts with odd white space, rare characters and marks that the vocabulary uses itself.
TEXTS = [
    None, "", " ", "  ", "a", " a", "a ", "a  ", "a  b", "\n", " \n ", "a\nb  \n\n c", "▁", "a▁▁b ▁", "<s> </s> <unk> <0x0A>", "é" * 50,
    "東京 タワー😀😀", "x" * 5000, "the cat  the cat " * 400, " 　 \x00 \x01", "def f(x):\n    return x\n\n\tpass  ",
]


def test_counts_match_encoding_whole_texts(spark, monkeypatch):
    draw = random.Random(3)
    texts = TEXTS + ["".join(draw.choices(["a", "the", " ", "  ", "\n", "é", "tion", "▁", "9", "\t", "ß", "😀"], k=draw.randint(1, 200))) for _ in range(300)]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(0, "again", "x"), (None, "no number", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    model = sentencepiece.SentencePieceProcessor(model_file=jobs.vocabulary_file())
    expected = sorted(
        (i is None, i or 0, len((t or "").encode()), len(model.encode(t or "")), len(model.encode(t or "")) > 100) for i, t, _ in rows
    )
    for common in (token_counts.COMMON, 20, 0):
        monkeypatch.setattr(token_counts, "COMMON", common)
        found = token_counts.count_tokens(docs, jobs.vocabulary_file(), limit=100).collect()
        assert sorted((r.doc_id is None, r.doc_id or 0, *r[1:]) for r in found) == expected


def test_no_documents(spark):
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id long, text string"), jobs.vocabulary_file()).count() == 0
