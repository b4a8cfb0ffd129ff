"""Periodic runs against a plain search for every period."""

from __future__ import annotations

import random

import pytest

from starmart.llm.periodic_runs import find_runs


def every_run(words: list[str], min_words: int, min_periods: int) -> list[tuple[int, int, int]]:
    found = []
    for q in range(1, len(words) // min_periods + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            stretch = words[i : j + q]
            smaller = any(all(stretch[k] == stretch[k + p] for k in range(len(stretch) - p)) for p in range(1, q))
            if len(stretch) >= max(min_words, min_periods * q) and j > i and not smaller:
                found.append((i, len(stretch), q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def texts() -> list[str | None]:
    """Invented texts of few different words, so that they hold many runs of all periods."""
    draw = random.Random(7)
    out: list[str | None] = [None, "", " \n\t", "a", "a a a a a a", "a b c " * 30, "A a " * 9, "né 東京 " * 8 + "x"]
    for n in range(250):
        parts = []
        for _ in range(draw.randint(1, 4)):
            unit = [draw.choice("ab" if n % 2 else "abcdef") for _ in range(draw.choice([1, 2, 3, 5, 8, 13, 21, 34]))]
            parts += unit * draw.randint(1, 7) + unit[: draw.randint(0, len(unit))]
        out.append(draw.choice([" ", "\n", "  "]).join(parts))
    return out + ["a b " * 20, "a b " * 20, "b a " * 20]  # the same sequences in neighbouring texts


@pytest.mark.parametrize("min_words,min_periods", [(6, 4), (20, 3), (1, 5)])
def test_runs_match_trying_every_period(spark, min_words, min_periods):
    rows = list(enumerate(texts()))
    found = find_runs(spark.createDataFrame(rows, "doc_id long, text string").coalesce(2), min_words, min_periods).collect()
    assert len(found) == len(rows)
    for r in found:
        words = (rows[r.doc_id][1] or "").split()
        runs = every_run(words, min_words, min_periods)
        assert (r.n_words, [tuple(x) for x in r.runs]) == (len(words), runs), words
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_a_long_text_with_a_long_period(spark):
    unit = [f"w{i}" for i in range(30_000)]
    text = " ".join(["start", *unit * 5, "end"])
    (row,) = find_runs(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [tuple(x) for x in row.runs] == [(1, 150_000, 30_000)] and row.collapsed.split() == ["start", *unit, "end"]


def test_no_documents(spark):
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
