"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re

import pytest

from starmart.llm import lexical_search

TERM = re.compile(lexical_search.TERM)


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranking(docs, items, top):
    held = [(i, terms(text)) for i, text in docs]
    full = [words for _, words in held if words]
    n_docs, total = len(full), sum(map(len, full))
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms(text))
    rows = set()
    for item, mine in wanted.items():
        weight = {t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(t in words for words in full) + 1))) for t in mine}
        scored = []
        for doc, words in held:
            if words:
                m = 10 + 90 * len(words) * n_docs // total
                tf = {t: words.count(t) for t in mine if t in words}
                score = sum(weight[t] * (1_000_000_000 * n // (1000 * n + 8 * m)) for t, n in tf.items())
                scored += [(-score, doc is None, doc or 0)] if score > 0 else []
        rows |= {(item, rank, None if none else doc, -score) for rank, (score, none, doc) in enumerate(sorted(scored)[:top], 1)}
    return rows


@pytest.mark.parametrize("block_bytes", [lexical_search.BLOCK_BYTES, 40])
def test_ranking_matches_scoring_all_pairs(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    draw = random.Random(5)
    words = ["the", "The", "THE", "cat", "cats", "éa", "ÉA", "東京", "a1", "x"]

    def text(most):
        return "".join(draw.choice(words) + draw.choice([" ", "-", "_", "\n", ", "]) for _ in range(draw.randint(0, most)))

    docs = [(i, text(60)) for i in range(300)] + [(400 + i, "the cat sat") for i in range(15)]  # ties
    docs += [(500, None), (501, ""), (502, "..."), (None, "cats of 東京"), (3, "cats of 東京")]
    items = [(i, text(6)) for i in range(12)] + [(1, "cat"), (20, None), (21, "!"), (22, "unknown"), (None, "cat x")]
    found = lexical_search.rank_documents(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5),
        spark.createDataFrame(items, "item_id long, text string"),
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == ranking(docs, items, 10)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "cat")], "item_id long, text string")
    assert lexical_search.rank_documents(none, items).count() == 0
    docs = spark.createDataFrame([(1, "cat")], "doc_id long, text string")
    assert lexical_search.rank_documents(docs, items.where("false")).count() == 0
