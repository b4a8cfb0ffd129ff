"""Similar documents among many that share long passages, against comparing all pairs."""

from __future__ import annotations

import random

import pytest

from starmart.llm import graph, similar_sets, tables


def components(texts: list[str], width: int, percent: int) -> list[int]:
    def shingles(text):
        words = text.split()
        return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return group


def passages() -> list[str]:
    """Invented texts: most hold one of two passages, some are near copies, a few are short."""
    draw = random.Random(11)
    words = [f"w{i}" for i in range(3000)]
    common = [draw.choices(words, k=n) for n in (60, 150)]
    texts = []
    for i in range(260):
        own = draw.choices(words, k=draw.choice([0, 3, 10, 40, 80]))
        text = own[: len(own) // 2] + common[i % 2] + own[len(own) // 2 :]
        if i % 13 == 0:
            text = own
        texts.append(text)
        if i % 3 == 0:  # a near copy at about the limit
            copy = list(text)
            for _ in range(draw.randint(0, 1 + len(copy) // 40)):
                copy[draw.randrange(len(copy) or 1) if copy else 0 : 1] = draw.choices(words, k=1)
            texts.append(copy)
    return [" ".join(t) for t in texts]


@pytest.mark.parametrize(
    "width,percent,reach,block,joined", [(5, 80, 32, 800_000, 64), (3, 90, 2, 2000, 64), (2, 60, 1, 800_000, 64), (1, 30, 2, 700, 2)]
)
def test_shared_passages_lose_and_add_no_link(spark, monkeypatch, width, percent, reach, block, joined):
    monkeypatch.setattr(similar_sets, "LIST_REACH", reach)
    monkeypatch.setattr(similar_sets, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(similar_sets, "JOINED_BLOCKS", joined)
    monkeypatch.setattr(similar_sets, "SKETCH_BITS", 64)
    texts = passages()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in similar_sets.similar_groups(docs, width, percent).collect()}
    expected = components(texts, width, percent)
    assert [found[i] for i in range(len(texts))] == expected
    assert len(set(expected)) < len(texts)


def test_tables_as_long_as_the_documents_are_not_broadcast(spark, monkeypatch):
    plans = []

    def noted(df, label):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return tables.stored(df, label)

    monkeypatch.setattr(graph, "stored", noted)
    edges = spark.createDataFrame([(i, i + 1) for i in range(0, 40, 2)] + [(1, 2)], "a long, b long")
    found = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert found == {i: 0 if i < 4 else i - i % 2 for i in range(40)}
    assert any("SortMergeJoin" in p for p in plans)
    assert not any("BroadcastHashJoin" in p for p in plans)


def test_texts_are_found_alike_by_broadcast_and_by_shuffle(spark, monkeypatch):
    docs = spark.createDataFrame([*enumerate(passages()), (None, "a b c d e f g")], "doc_id long, text string")
    found = [sorted(map(str, similar_sets.similar_groups(docs).collect()))]
    monkeypatch.setattr(similar_sets, "BROADCAST_IDS", 0)
    found.append(sorted(map(str, similar_sets.similar_groups(docs).collect())))
    assert found[0] == found[1]
