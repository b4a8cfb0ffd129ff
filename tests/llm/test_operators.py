"""The training-data operators on small rows, against plain-Python versions of the same results."""

from __future__ import annotations

import gzip
import hashlib
import itertools
import math
import re
import textwrap
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starmart.llm import (
    exact_dedup, jobs, lattice_scores, licence_rules, mixing, page_text, piece_codec, quality_rules, sharding, similar_sets, warc,
)
from starmart.llm.vocabulary import read_vocabulary

LONG = " ".join(f"word{i} of the text" for i in range(40))
# Invented texts: copies, near copies, repeats, and odd rows.
TEXTS = [
    LONG, LONG, LONG + " more", LONG.replace("word7 ", "WORD7 "), None, None, "", " \n\t", "one", "one two", "One TWO",
    "a b c " * 30, "same line\nsame line\nother", "né à ▁ 東京 😀\r\nx", "x" * 500, "all Rights-Reserved; CC BY 4.0", "#$ <b>|</b>",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 5 == 4 else f"s{i % 2}", len(t or ""), "extra") for i, t in enumerate(TEXTS)]
    rows += [rows[0], (None, LONG, None, None, None, None)]  # a repeated row and one without values
    # Extra columns whose names the operators also use.
    made = spark.createDataFrame([(*r, "row") for r in rows], "doc_id long, text string, lang string, source string, n_chars long, kept string, row string")
    yield made.cache()
    made.unpersist()


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.vocabulary_file()


def test_packing_fills_shards_evenly_and_numbers_slots(docs, spark):
    rows = sharding.pack_shards(docs, 3).collect()
    assert len(rows) == docs.count()
    for shard in {r.shard for r in rows}:
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    even = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab "), (F.col("id") % 90 + 1).cast("int")).alias("text"))
    loads = [r[0] for r in sharding.pack_shards(even, 4).groupBy("shard").agg(F.sum("size")).select("sum(size)").collect()]
    assert max(loads) < 1.01 * min(loads)


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80)])
def test_similar_groups_match_comparing_all_pairs(docs, width, percent):
    def shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()

    sets = {i: shingles(t) for i, t in enumerate(TEXTS)}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = similar_sets.similar_groups(docs, width, percent).where("doc_id IS NOT NULL").collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(i, len(sets[i]), group[i]) for i in sets}


def test_one_row_of_each_similar_group_stays_whatever_its_identifiers(spark):
    other, third = LONG.replace("text", "page"), LONG.replace("text", "book")
    rows = [
        (1, LONG), (2, LONG + " more"), (2, "a clean text"),  # an identifier of two texts
        (None, other), (None, other + " more"), (7, third), (7, third + " more"), (7, third.upper()),
        (8, "twice the same"), (8, "twice the same"), (None, None), (None, None), (9, ""),
    ]
    left = similar_sets.one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(r.doc_id for r in left) == Counter([1, 2, None, 7, 8, None, None, 9])
    assert (2, "a clean text") in left and len({r.text for r in left if r.text}) == 5


@pytest.mark.parametrize("keep,best", [("largest", max), ("smallest", min)])
def test_one_row_of_each_text_stays(docs, keep, best):
    rows = exact_dedup.find_copies(docs, keep).collect()
    texts = Counter((t or "") for t in [*TEXTS, LONG, LONG])
    assert len(rows) == docs.count() and sum(r.kept for r in rows) == len(texts)
    for r in rows:
        text = TEXTS[r.doc_id] or "" if r.doc_id is not None else LONG
        assert r.text_sha256 == hashlib.sha256(text.encode()).hexdigest() and r.group_size == texts[text]
        assert r.keep_id == best(i for i, t in enumerate(TEXTS) if (t or "") == text)
    left = exact_dedup.drop_copies(docs, keep)
    assert left.columns == docs.columns and left.count() == len(texts)


def test_quality_measures_match_counting(docs):
    for r in quality_rules.judge_documents(docs).where("doc_id IS NOT NULL").collect():
        text = TEXTS[r.doc_id] or ""
        words = [w.decode() for w in text.encode().split()]
        seen = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        again = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text) and r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(words) < 50 or 2 * len(again) > len(words))


def test_a_host_with_mostly_failures_fails(spark):
    rows = [(i, f"h{i % 10}", i % 10 == 0 and i % 50 != 0) for i in range(1000)]
    hosts = quality_rules.host_verdicts(spark.createDataFrame(rows, "doc_id long, host string, failed boolean"), "host", "failed")
    assert [r.host for r in hosts.where("host_failed").collect()] == ["h0"]


def test_hosts_stay_where_most_documents_fail_evenly(spark):
    rows = [(i, f"h{i % 10}", i // 10 % 5 < 3) for i in range(1000)]
    uneven = [*rows, *((i, "good", False) for i in range(3)), *((i, "bad", True) for i in range(100))]
    for found, failed in ((rows, []), (uneven, ["bad"])):
        hosts = quality_rules.host_verdicts(spark.createDataFrame(found, "doc_id long, host string, failed boolean"), "host", "failed")
        assert [r.host for r in hosts.where("host_failed").collect()] == failed


@pytest.mark.parametrize("parts", [[5, 3, 1, 1], [1] * 7, [1000, 1, 1], [2 + i % 5 for i in range(2000)], [7]])
def test_mix_stays_within_one_block_of_the_weights(parts):
    period, placed = sum(parts), [0] * len(parts)
    for t, (source, k) in enumerate(mixing.schedule(parts)):
        assert k == placed[source]
        # A source's distance from its share peaks right before and right after its own slots.
        assert abs(parts[source] * t - k * period) < period and abs(parts[source] * (t + 1) - (k + 1) * period) < period
        placed[source] += 1
    assert placed == parts


def test_every_source_keeps_its_own_share(spark):
    sizes = {f"s{i}": 4 for i in range(1500)} | {"big": 2500, "middle": 100}
    rows = [(i, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n))]
    docs = spark.createDataFrame(rows, "doc_id long, source string")
    weights = mixing.tempered_parts(docs)
    parts = {r.source: r.parts for r in weights.collect()}
    period, total = sum(parts.values()), sum(n**0.5 for n in sizes.values())
    placed = mixing.mix_sources(docs, weights, block_rows=1).collect()
    assert len({r.mix_slot for r in placed}) == len(rows)
    for r in placed:
        share = parts[r.mix_source] / period
        assert abs(share * total - sizes[r.mix_source] ** 0.5) < 0.02 * sizes[r.mix_source] ** 0.5
        assert abs(r.mix_block - share * r.mix_slot) < 1 and abs(r.mix_block + 1 - share * (r.mix_slot + 1)) < 1


def test_mixed_order_keeps_columns_named_like_its_own(spark):
    docs = spark.createDataFrame([(i, "ab"[i % 2], -i) for i in range(40)], "doc_id long, source string, mix_slot long")
    mixed = mixing.in_mixed_order(docs, {"a": 3, "b": 1}, block_rows=2)
    assert sorted(mixed.collect()) == sorted(docs.collect())


def test_mixing_keeps_all_rows(docs):
    mixed = mixing.in_mixed_order(docs, mixing.tempered_parts(docs))
    assert mixed.columns == docs.columns and mixed.count() == docs.count()


def test_codec_round_trip_and_chunks(docs, vocabulary):
    whole = {r.doc_id: r for r in piece_codec.decode(piece_codec.encode(docs, vocabulary), vocabulary).collect()}
    cut = {r.doc_id: r.pieces for r in piece_codec.encode(docs, vocabulary, giant_chars=40).collect()}
    words = read_vocabulary(vocabulary)
    for i, text in enumerate(TEXTS):
        assert whole[i].decoded == (text and text.replace("▁", " ")) and whole[i].pieces == cut[i]
        if text:
            assert whole[i].pieces == piece_codec.best_pieces(piece_codec._marked(text), words).tolist()


def test_word_probability_sums_over_all_segmentations():
    pieces = {p: math.log(x) for p, x in {"▁": 0.1, "▁a": 0.2, "a": 0.1, "b": 0.2, "ab": 0.3, "▁ab": 0.05}.items()}
    expected = 0.05 + 0.2 * 0.2 + 0.1 * 0.3 + 0.1 * 0.1 * 0.2
    score = lattice_scores.word_log_probability("ab", pieces, [-1e9] * 256, 3)
    assert math.exp(score) == pytest.approx(expected)


def test_document_scores(docs, vocabulary):
    held_out = F.col("doc_id") % 3 == 0
    rows = lattice_scores.score_documents(docs, held_out, vocabulary).where("doc_id IS NOT NULL").collect()
    seen = Counter()
    for i, text in [*enumerate(TEXTS), (None, LONG)]:
        if i is None or i % 3:
            seen.update([*(text or "").encode().lower().split(), None])
    total = sum(seen.values())
    for r in rows:
        tokens = [*(TEXTS[r.doc_id] or "").encode().lower().split(), None]
        base = sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in tokens)
        assert r.base_score == pytest.approx(base) and r.score < 0 and r.train_tokens == total
        assert (r.n_tokens, r.n_known) == (len(tokens), sum(seen[t] > 0 for t in tokens))


def test_archives_refer_to_shared_payloads_and_skip_by_header(spark, scratch):
    pages = [(1, "u1", LONG * 2), (2, "u2", LONG * 2), (3, None, None), (4, "u4", "short"), (5, "u5", "short"), (6, "u6", "WARC/1.1\r\n\r\n é")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    rows = {r.page_id: r for r in warc.archived_pages(df).collect()}
    assert rows[1].record_type == "revisit" and rows[1].refers_to == 2
    assert {i for i, r in rows.items() if r.record_type == "response"} == {2, 3, 4, 5, 6}
    for i, _, html in pages:
        data = (html or "").encode()
        assert (rows[i].payload_bytes, rows[i].payload_digest) == (len(data), hashlib.sha1(data).hexdigest())
    warc.write_archives(df, f"{scratch}/archives")
    for pushdown in ("true", "false"):
        spark.conf.set("spark.sql.python.filterPushdown.enabled", pushdown)
        found = warc.read_archives(spark, f"{scratch}/archives").where("record_type = 'revisit'").collect()
        assert [r.target_uri for r in found] == ["u1"]
        assert {r.payload for r in warc.read_archives(spark, f"{scratch}/archives", with_payload=False).collect()} == {None}
    spark.conf.unset("spark.sql.python.filterPushdown.enabled")
    assert warc.archived_pages(df.where("false")).count() == 0


@pytest.mark.parametrize("packed", [False, True])
def test_archives_written_by_others_can_be_read(spark, scratch, packed):
    # Records made up for this test, with header spellings and payload bytes that the format allows.
    payload = bytes(range(256))
    records = [
        b"WARC/1.0\r\nwarc-type:warcinfo\r\nContent-Length:3\r\n\r\na\nb\r\n\r\n",
        b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI:  http://x/?a: b\r\nContent-Length: 256\r\n\r\n" + payload + b"\r\n\r\n",
    ]
    with open(f"{scratch}/a.warc" + ".gz" * packed, "wb") as file:
        file.write(b"".join(gzip.compress(r) if packed else r for r in records))
    rows = warc.read_archives(spark, scratch).collect()
    assert [(r.record_type, r.target_uri, bytes(r.payload)) for r in rows] == [("warcinfo", None, b"a\nb"), ("response", "http://x/?a: b", payload)]


def test_main_text_leaves_out_everything_around_the_article():
    html = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>Menu</a></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>Big &amp; <i>b</i>old</h1><p>First<br>part. <p>Se<b>cond</b>
    <aside>Related</aside><div id="comments">Nice!</div></article><form>Name</form><script>var a="<p>no</p>"</script><footer>(c)</footer>"""
    assert page_text.main_text(html) == "Big & bold First part. Second"
    assert page_text.main_text(None) == page_text.main_text("") == page_text.main_text("<p></p>") == ""


@pytest.mark.parametrize(
    "before", ["<form><select>" + "<option>Country" * 249 + "</select></form>", "<div class=menu><ul>" + "<li>Entry" * 250 + "</ul></div>"]
)
def test_elements_without_end_tags_hide_no_article(before):
    assert page_text.main_text(f"<head><title>T</title><body>{before}<article><p>The text<p>goes on</article>") == "The text goes on"


@pytest.mark.parametrize("part", ["<a ", "<a x='", "<!-- ", "<![ x", "<li>", "</p ", "<p x=\">"])
def test_broken_tags_cost_no_more_than_their_length(part):
    start = time.perf_counter()
    page_text.main_text("<article><p>Text " + part * (1_000_000 // len(part)))
    assert time.perf_counter() - start < 30  # minutes if each tag were searched to the page's end
    assert page_text.main_text(f"<article><p>Before<![if !IE]> and<![x[y]]> after<![endif]--></article>{part}") == "Before and after"


def test_articles_keep_linked_text_and_words_that_only_look_like_marks():
    html = "<article><p><a href=x>All of it is linked</a></p><section id=search>How to search.</section><ul><li>One<li><a href=y>Two</a></ul>"
    assert page_text.main_text(html + "<p class=share><a href=x>Tweet</a></article>") == "All of it is linked How to search. One Two"


def test_marked_wrappers_keep_the_article():
    words = "It was the first of the days that they had for the work on the house. " * 5
    for page in (
        "<div id=page class=has-header><div class=sidebar>Other</div><article>{}</article></div>",
        "<article><div class='content no-sidebar'>{}</div><div class=comments>Nice!</div></article>",
        "<form><div class='content no-sidebar'><p>{}</div><div class=comments>Nice!</div></form>",
        f"<article>{{}}</article><div id=comments>{words * 2}</div>",
    ):
        assert page_text.main_text(page.format(words)) == words.strip()
    assert page_text.main_text("<article>Wo<span class=ad>Buy</span>rd and more</article>") == "Word and more"


@pytest.mark.parametrize(
    "text",
    [
        "Вчера в городе открылась новая библиотека, и многие жители пришли посмотреть на её залы и книги. Она работает каждый день.",
        "昨天城里新开了一座图书馆，许多居民前来参观它的大厅和藏书，孩子们也很喜欢这里。",
        "Wczoraj w mieście otwarto nową bibliotekę i wielu mieszkańców przyszło zobaczyć jej sale oraz książki.",
        "It was the first of the days that they had for the work on the house, and it was a good day for all of them.",
    ],
)
def test_pages_without_article_markup_keep_text_of_any_language(text):
    links = "<p>" + "<a href=x>Menu entry</a> " * 12
    assert page_text.main_text(f"<body>{links}<div><p>{text}<p>{text}</div>{links}") == f"{text} {text}"


def test_licence_phrases_and_rules(docs):
    rows = {r.doc_id: r for r in licence_rules.scan_licences(docs).collect()}
    r = rows[TEXTS.index("all Rights-Reserved; CC BY 4.0")]
    assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (7, 2, 0, 3, "cc-by,reserved")
    assert r.labels == "cc-by,cc-by-4.0,reserved" and 0 < r.score <= 1
    assert rows[4].n_words == 0 and rows[4].labels == "" and rows[4].first_word is None


# Invented statements, and sentences that only look like one.
STATEMENTS = {
    "Released under Apache 2.0": "apache-2.0", "© 2021 Acme": "copyright", "Released under MIT": "mit", "License: MIT": "mit",
    "Without warranties of any kind": "no-warranty", "Creative Commons Zero": "cc0-1.0", "CC-BY-SA-4.0": "cc-by,cc-by-sa-4.0",
    "subject to the GPL v3": "gpl-3.0", "covered by the FreeBSD license": "bsd-2-clause", "SPDX-License-Identifier: ISC": "isc",
    "available under the GNU General Public License, version 2": "gpl,gpl-2.0", "Provided under Zlib": "zlib",
    "Er kam mit dem Rad": "", "Released under mitigating circumstances": "",
}


def test_keywords_hide_no_licence(spark):
    rules = licence_rules.signature_rules()
    compiled = [(r, re.compile(r.pattern, re.MULTILINE)) for r in rules]
    found = licence_rules.scan_licences(spark.createDataFrame(list(enumerate(STATEMENTS)), "doc_id long, text string"))
    for r, (text, labels) in zip(found.orderBy("doc_id").collect(), STATEMENTS.items(), strict=True):
        every = {rule.label for rule, _, _ in licence_rules.detect(text.lower(), compiled)}
        assert set(r.labels.split(",")) - {""} == every | set(r.base_labels.split(",")) - {""}
        assert r.labels == labels and (r.score > 0) == bool(labels)


# Opening sentences of published licence notices, with the label each must give.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance": "apache-2.0",
    "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software "
    "Foundation, either version 3 of the License, or (at your option) any later version": "gpl-3.0",
    "modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either "
    "version 2.1 of the License": "lgpl-2.1",
    "under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3": "agpl-3.0",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
    "Redistributions of source code must retain the above copyright notice, this list of conditions": "bsd",
    "This software is provided 'as-is', without any express or implied warranty": "zlib",
    "Distributed under the Boost Software License, Version 1.0": "boost-1.0",
}


@pytest.mark.parametrize("mark", ["", "# ", " * ", "//  ", ";; "])
def test_wrapped_notices_are_found(spark, mark):
    rows = [(w, t, textwrap.indent(textwrap.fill(t, w, break_long_words=False), mark, lambda _: True)) for t in NOTICES for w in (12, 30, 47, 70)]
    docs = spark.createDataFrame([(i, text) for i, (_, _, text) in enumerate(rows)], "doc_id long, text string")
    for r in licence_rules.scan_licences(docs).collect():
        assert NOTICES[rows[r.doc_id][1]] in r.labels.split(","), rows[r.doc_id]


def test_many_notices_in_one_text_take_linear_time():
    rules = licence_rules.by_keywords(licence_rules.signature_rules())
    text = licence_rules.unwrapped("copyright (c) 2020 somebody\n" * 50_000)
    start = time.perf_counter()
    found = licence_rules.detect(text, licence_rules.worth_trying(text.replace("\n", " "), rules))
    assert len(found) == 50_000 and time.perf_counter() - start < 20


def test_operators_accept_empty_tables(docs, vocabulary):
    none = docs.where("false")
    for result in (
        sharding.pack_shards(none, 2), similar_sets.similar_groups(none), exact_dedup.drop_copies(none), quality_rules.keep_good(none),
        lattice_scores.score_documents(none, F.lit(False), vocabulary), mixing.in_mixed_order(none, {}), piece_codec.encode(none, vocabulary),
        licence_rules.scan_licences(none),
    ):
        assert result.count() == 0


def test_pipeline_keeps_one_clean_copy(spark, small_tables):
    kept = corpus_pipeline.run(spark, small_tables)
    assert 0 < kept.count() < spark.read.parquet(f"{small_tables}/documents.parquet").count()
    assert kept.select("text").distinct().count() == kept.count() and "pieces" in kept.columns


def test_pipeline_result_keeps_the_mixed_order(spark, small_tables, scratch):
    spark.read.parquet(f"{small_tables}/documents.parquet").repartition(4).write.parquet(f"{scratch}/documents.parquet")
    kept = corpus_pipeline.run(spark, scratch)
    found = [r.doc_id for r in kept.orderBy("mix_slot", "mix_row").collect()]
    assert kept.select("mix_slot", "mix_row").distinct().count() == len(found)
    assert found == [r.doc_id for r in mixing.in_mixed_order(kept, mixing.tempered_parts(kept)).collect()]
