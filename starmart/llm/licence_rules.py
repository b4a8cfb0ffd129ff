"""Licence statements in documents, found by ordered signature rules.

A rule is a regular expression with a label, a priority and the keywords that
each of its matches contains. It is tried only on texts that hold them, which
changes no result. Most texts hold none, so most texts meet no expression at
all. Where detections overlap, the rule with the higher priority wins, then the
longer match; a detection inside an accepted one is suppressed. Notices may be
wrapped and stand in comments: line breaks, comment marks and repeated spaces
count as one space.

Three fixed phrases are looked up besides, by their words: ``cc by``, ``general
public license`` and ``all rights reserved``. They are always reported.

Defined cases: a NULL or empty text has no words and no labels.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.words import chunks, find_words

# Words are runs of ASCII letters and digits and of all characters outside ASCII.
LETTERS = np.zeros(256, dtype=bool)
LETTERS[48:58] = LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Characters before and after the lines of a comment. A hyphen at a line's end may belong to its last word.
COMMENT_STARTS, COMMENT_ENDS = " \t\r#*/;%|<!-", " \t\r#*/|>"

# Between the name of a GNU licence and its version.
_GNU = r"(?:,? as published by the free software foundation)?[,;]? ?(?:either )?(?:version|v\.?)? ?"
# Label, how the licence is named, in lower case, and keywords as in ``Rule``.
NAMES = [
    ("mit", r"mit(?: \(?expat\)?)?", "mit"),
    ("apache-2.0", r"apache(?: software)?(?: license)?,? ?(?:version|v\.?)? ?2(?:\.0)?", "apache"),
    ("apache-1.1", r"apache(?: software)? license,? ?(?:version|v\.?)? ?1\.1", "apache"),
    ("bsd-2-clause", r"(?:simplified bsd|bsd[- ]2[- ]clause|2[- ]clause bsd|freebsd)", "bsd"),
    ("bsd-3-clause", r"(?:new bsd|modified bsd|revised bsd|bsd[- ]3[- ]clause|3[- ]clause bsd)", "bsd"),
    ("bsd-4-clause", r"(?:original bsd|bsd[- ]4[- ]clause|4[- ]clause bsd)", "bsd"),
    ("bsd", r"bsd", "bsd"),
    ("isc", r"isc", "isc"),
    ("zlib", r"zlib(?:/libpng)?", "zlib"),
    ("boost-1.0", r"boost software(?: license)?,?(?: version)? ?1\.0", "boost software"),
    ("mpl-1.1", r"mozilla public license,? ?(?:version|v\.?)? ?1\.1", "mozilla public license"),
    ("mpl-2.0", r"mozilla public license,? ?(?:version|v\.?)? ?2(?:\.0)?", "mozilla public license"),
    ("epl-1.0", r"eclipse public license,? ?(?:version|v\.?|-)? ?1(?:\.0)?", "eclipse public license"),
    ("epl-2.0", r"eclipse public license,? ?(?:version|v\.?|-)? ?2(?:\.0)?", "eclipse public license"),
    ("eupl-1.2", r"european union public licen[cs]e,? ?(?:version|v\.?)? ?1\.2", "european union public licen"),
    ("cddl-1.0", r"common development and distribution license,? ?(?:version|v\.?)? ?1(?:\.0)?", "common development and distribution license"),
    ("agpl-3.0", rf"(?:gnu )?affero general public license{_GNU}3(?:\.0)?", "affero general public license"),
    ("lgpl-2.1", rf"(?:gnu )?(?:lesser|library) general public license{_GNU}2\.1", "general public license"),
    ("lgpl-3.0", rf"(?:gnu )?lesser general public license{_GNU}3(?:\.0)?", "lesser general public license"),
    ("gpl-2.0", rf"(?:gnu )?(?:general public license|gpl){_GNU}2(?:\.0)?", "general public license|gpl"),
    ("gpl-3.0", rf"(?:gnu )?(?:general public license|gpl){_GNU}3(?:\.0)?", "general public license|gpl"),
    ("gfdl-1.3", r"gnu free documentation license,? ?(?:version|v\.?)? ?1\.3", "gnu free documentation license"),
    ("artistic-2.0", r"artistic license,? ?(?:version|v\.?)? ?2(?:\.0)?", "artistic license"),
    ("wtfpl", r"do what the fuck you want to public license", "do what the fuck you want to public license"),
    ("unlicense", r"unlicense", "unlicense"),
    ("ms-pl", r"microsoft public license", "microsoft public license"),
    ("ofl-1.1", r"sil open font license,? ?(?:version|v\.?)? ?1\.1", "sil open font license"),
    ("odbl-1.0", r"open (?:data commons open )?database license", "database license"),
    ("postgresql", r"postgresql", "postgresql"),
    ("psf-2.0", r"python software foundation", "python software foundation"),
]
# Creative Commons conditions by their short form, with the long one.
CREATIVE_COMMONS = [
    ("by", "attribution"),
    ("by-sa", "attribution[- ]share ?-?alike"),
    ("by-nd", "attribution[- ]no ?-?deriv(?:ative)?s"),
    ("by-nc", "attribution[- ]non ?-?commercial"),
    ("by-nc-sa", "attribution[- ]non ?-?commercial[- ]share ?-?alike"),
    ("by-nc-nd", "attribution[- ]non ?-?commercial[- ]no ?-?deriv(?:ative)?s"),
]
CC_VERSIONS = ["1.0", "2.0", "2.5", "3.0", "4.0"]
# Ways to grant a licence, with keywords; each goes with every name.
GRANTS = [
    (r"(?:licensed|released|distributed|published|available|provided|redistributed) under (?:the )?(?:terms of (?:the )?)?{}(?: license)?", "d under|available under"),
    (r"under the terms (?:and conditions )?of the {}(?: license)?", "under the terms"),
    (r"(?:subject to|governed by|covered by) the (?:terms of the )?{}(?: license)?", "subject to the|ed by the"),
    (r"license: ?{}(?: license)?\s*$", "license:"),
    (r"the {} license(?: \(|,? applies| text| below)", " license"),
]
# Sentences that belong to one licence, or to none in particular.
SENTENCES = [
    ("mit", r"permission is hereby granted, free of charge, to any person obtaining a copy", "permission is hereby granted"),
    ("isc", r"permission to use, copy, modify, and(?:/or)? distribute this software for any purpose", "permission to use"),
    ("bsd", r"redistributions? (?:of source code must|in binary form must) (?:retain|reproduce) the above copyright", "redistribution"),
    ("zlib", r"this software is provided 'as-? ?is', without any express or implied warranty", "without any express"),
    ("unlicense", r"this is free and unencumbered software released into the public domain", "unencumbered"),
    ("public-domain", r"(?:released|placed|dedicated) (?:in)?to the public domain", "to the public domain"),
    ("cc0-1.0", r"(?:cc0|creative commons zero)(?: 1\.0)?(?: universal)?", "cc0|creative commons zero"),
    ("copyright", r"copyright (?:\(c\)|©)?\s*(?:19|20)\d\d", "copyright"),
    ("copyright", r"(?:\(c\)|©) ?(?:copyright )?(?:19|20)\d\d(?:[-,] ?(?:19|20)\d\d)*", "(c)|©"),
    ("no-warranty", r"without warrant(?:y|ies) (?:or conditions )?of any kind", "without warrant"),
    ("proprietary", r"(?:proprietary and confidential|confidential and proprietary)", "proprietary"),
]


class Rule(NamedTuple):
    """Every match of ``pattern`` contains one of the alternatives, parted by ``|``, of each of ``keywords``."""

    label: str
    priority: int
    weight: float
    keywords: tuple[str, ...]
    pattern: str


def signature_rules() -> list[Rule]:
    """All rules, most specific first: identifiers, grants by name, Creative Commons, sentences."""
    rules = []
    for label, name, word in NAMES:
        spdx = rf"spdx-license-identifier: ?{re.escape(label)}(?:-only|-or-later)?\b"
        rules.append(Rule(label, 90, 1.0, ("spdx-license-identifier",), spdx))
        for grant, phrase in GRANTS:
            # A version makes a name more specific than the family it belongs to.
            # A name ends with its word: "under mitigating circumstances" grants nothing.
            pattern = r"\b" + grant.format(rf"{name}(?!\w)")
            rules.append(Rule(label, 80 if re.search(r"\d", label) else 70, 0.95, (word, phrase), pattern))
    for short, long in CREATIVE_COMMONS:
        for version in CC_VERSIONS:
            label, number = f"cc-{short}-{version}", re.escape(version)
            rules.append(Rule(label, 85, 0.95, ("cc by|cc-by",), rf"\bcc[- ]{short}[- ]{number}\b"))
            rules.append(Rule(label, 85, 0.95, ("creative commons attribution",), rf"creative commons {long}(?: license)?,? ?{number}"))
            rules.append(Rule(label, 85, 0.9, ("creativecommons.org/licenses/",), rf"creativecommons\.org/licenses/{short}/{number}"))
    rules += [Rule(label, 60, 0.6, (word,), pattern) for label, pattern, word in SENTENCES]
    return [rule._replace(pattern=rule.pattern.replace(" ", r"\s")) for rule in rules]


def unwrapped(text: str) -> str:
    """``text`` with single spaces and single line breaks, and without the comment marks around its lines."""
    lines = (" ".join(line.lstrip(COMMENT_STARTS).rstrip(COMMENT_ENDS).split()) for line in text.split("\n"))
    return "\n".join(filter(None, lines))


def detect(text: str, rules: list[tuple[Rule, re.Pattern]]) -> list[tuple[Rule, int, int]]:
    """Detections left after overlaps are resolved, best first. ``text`` is lower-case."""
    found = [(rule, m.start(), m.end()) for rule, pattern in rules for m in pattern.finditer(text)]
    found.sort(key=lambda d: (-d[0].priority, d[1] - d[2], d[1], d[0].label))
    accepted: list[tuple[Rule, int, int]] = []
    # Accepted intervals that lie in no other one, so both lists ascend.
    starts: list[int] = []
    ends: list[int] = []
    for rule, start, end in found:
        i = bisect_right(starts, start)
        if i == 0 or ends[i - 1] < end:
            accepted.append((rule, start, end))
            inside = slice(bisect_left(starts, start), bisect_right(ends, end))
            starts[inside], ends[inside] = [start], [end]
    return accepted


def by_keywords(rules: list[Rule]) -> dict[str, dict[str, list[tuple[Rule, re.Pattern]]]]:
    """Compiled rules under their first and their last keywords."""
    tree: dict[str, dict[str, list[tuple[Rule, re.Pattern]]]] = {}
    for rule in rules:
        group = tree.setdefault(rule.keywords[0], {}).setdefault(rule.keywords[-1], [])
        group.append((rule, re.compile(rule.pattern, re.MULTILINE)))
    return tree


def worth_trying(text: str, tree: dict[str, dict[str, list[tuple[Rule, re.Pattern]]]]) -> list[tuple[Rule, re.Pattern]]:
    """The rules whose keywords ``text``, in lower case, holds; no other rule can match."""

    def holds(keywords: str) -> bool:
        return any(word in text for word in keywords.split("|"))

    groups = [(last, group) for first, below in tree.items() if holds(first) for last, group in below.items()]
    held = {last: holds(last) for last in {last for last, _ in groups}}
    return [pair for last, group in groups if held[last] for pair in group]


def _code(word: str) -> np.uint64:
    return find_words(pa.array([word]), LETTERS).code[0]


def _scan(batches: Iterator[pa.RecordBatch], rules: list[Rule]) -> Iterator[pa.RecordBatch]:
    tree = by_keywords(rules)
    phrases = [([_code(w) for w in phrase.split()], label) for phrase, label in PHRASES.items()]
    for batch in batches:
        for part in chunks(batch, "text"):
            words = find_words(part.column("text"), LETTERS)
            n = words.n_texts
            counts = np.bincount(words.text, minlength=n)
            before = np.cumsum(counts) - counts
            base = [set() for _ in range(n)]
            places = []
            for codes, label in phrases:
                m = max(0, len(words.code) - len(codes) + 1)
                hit = words.text[:m] == words.text[len(words.text) - m :]
                for k, code in enumerate(codes):
                    hit = hit & (words.code[k : k + m] == code)
                at = np.flatnonzero(hit)
                places.append(at)
                for t in np.unique(words.text[at]).tolist():
                    base[t].add(label)
            place = np.sort(np.concatenate(places))
            owner = words.text[place]
            n_base = np.bincount(owner, minlength=n)
            to = np.cumsum(n_base)
            labels, scores = [set(b) for b in base], np.where(n_base > 0, 0.5, 0.0)
            for t, text in enumerate(part.column("text")):
                text = unwrapped((text.as_py() or "").lower())
                detections = detect(text, worth_trying(text.replace("\n", " "), tree))
                labels[t].update(r.label for r, _, _ in detections)
                missed = math.prod(1 - r.weight for r, _, _ in detections)
                scores[t] = 1 - (1 - scores[t]) * missed
            first = [int(place[e - c] - b) if c else None for e, c, b in zip(to, n_base, before, strict=True)]
            last = [int(place[e - 1] - b) if c else None for e, c, b in zip(to, n_base, before, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(counts),
                    pa.array(n_base),
                    pa.array(first, pa.int64()),
                    pa.array(last, pa.int64()),
                    pa.array([",".join(sorted(b)) for b in base], pa.string()),
                    pa.array([",".join(sorted(x)) for x in labels], pa.string()),
                    pa.array(scores),
                ],
                names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"],
            )


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence statements of every document.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the fixed phrases),
    ``first_word`` and ``last_word`` (their smallest and largest start, in words
    from 0), ``base_labels`` and ``labels`` (sorted, comma-joined; the latter
    with the rules' labels) and ``score``, the chance that the text states a
    licence if each detection were wrong by itself.
    """
    rules = signature_rules()
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _scan(batches, rules),
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )
