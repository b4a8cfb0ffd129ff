"""Main text of web pages by two passes of block rules.

A page falls into blocks, the text between block-level tags. Parts that are
never content are left out at once, such as scripts and menus. Forms, page
headers and elements whose class or id names an advert, a notice, a sidebar or
comments are marked. A marked element is left out too, unless it is a wrapper:
it holds an article, or most of the text of the article or page around it.

The first pass judges each remaining block by its length, by the share of its
characters inside links and by the share of stop words. Running text has many
stop words and few links. Blocks of a marked article count as content unless
links make up most of them. Where the page's long blocks have too few known stop
words, its language is not a known one, and length and links decide alone. The
second pass gives each short undecided block the label of its nearest decided
neighbours: content if both sides are, or if the nearer one is.

Defined cases: a NULL or empty page has empty text. Elements whose end tag HTML
lets authors leave out, such as list items, close where the next one starts.
Other tags left open close with the element around them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from starmart.llm.words import chunks

LONG_BLOCK, SHORT_BLOCK = 200, 70
MANY_STOP_WORDS, SOME_STOP_WORDS = 0.3, 0.2
MANY_LINKS = 0.5
# A character of these scripts says about as much as three letters.
_DENSE = re.compile("[\u2e80-\u9fff\uac00-\ud7af\uf900-\ufaff\U00020000-\U0003ffff]")

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset(
    """a an and are as at be by for from has have he in is it its not of on or that the this to was were which will with you
    als auch auf aus bei das dem den der des die ein eine er es für im ist mit nach nicht sich sie und von war wie zu zum
    au aux avec ce dans de du elle en est et il la le les mais ne nous ou par pas pour que qui se son sur un une vous
    al como con del el ella entre lo los más no para pero por se sin sobre su sus una y""".split()
)
# Elements without readable content, or with content that is not the page's own.
_LEFT_OUT = frozenset(
    "script style head title template noscript iframe object svg math canvas audio video nav footer aside button select textarea menu dialog".split()
)
_EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Words in a class or id that mark an element as something other than content.
_MARKS = frozenset(
    """ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion sidebar widget cookie cookies
    consent notice notices alert popup modal overlay newsletter subscribe signup menu navigation navbar nav breadcrumb breadcrumbs
    pagination pager footer header masthead toolbar comment comments reply replies disqus discussion respond login""".split()
)
# Words that mark an element only if links make up most of its text; an article may also write about these.
_LINK_MARKS = frozenset("related recommended share sharing social search".split())


# Start tags that end other elements: those they end, and the elements beyond which they end nothing.
_CELLS, _ROW_GROUPS = ("td", "th"), ("thead", "tbody", "tfoot")
_ENDS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    "option": (("option",), ("select", "datalist")),
    "optgroup": (("option", "optgroup"), ("select",)),
    **dict.fromkeys(_CELLS, (_CELLS, ("table", "tr"))),
    "tr": (("tr", *_CELLS), ("table",)),
    **dict.fromkeys(_ROW_GROUPS, ((*_ROW_GROUPS, "tr", *_CELLS), ("table",))),
    "body": (("head",), ()),
}
# A paragraph ends where one of these starts, and so does a head left open.
_AFTER_PARAGRAPH = frozenset(
    """address article aside blockquote details dialog dd div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header
    hr li main menu nav ol p pre section table ul""".split()
)
_AROUND_PARAGRAPH = ("button", "caption", "object", "table", "td", "th")


class _Blocks(HTMLParser):
    """Collects ``(text parts, characters in links, article, mark, block)``, one for each marked element in a block.

    Articles and marked elements are numbered from 1 in page order; 0 stands for none.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, bool, int, int]] = []  # tag, left out, article, mark
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where each tag is open
        self.parts: list[tuple[list[str], list[int], int, int, int]] = []
        self.block = 0
        self.articles = 0
        # The marked element and the article around each marked element, and whether only its links can mark it.
        self.marks = [(0, 0, False)]
        self.wrappers: set[int] = set()  # marked elements that hold an article
        self.new = True

    def _last(self, tags) -> int:
        return max((self.places[t][-1] for t in tags if self.places[t]), default=-1)

    def _cut(self, at: int) -> None:
        """Close the open element at ``at`` with all it holds."""
        for tag, *_ in reversed(self.open[at:]):
            self.places[tag].pop()
        del self.open[at:]

    def _close(self, tags, within) -> None:
        """Close all ``tags`` inside the last open element of ``within``."""
        edge = self._last(within)
        while (at := self._last(tags)) > edge:
            self._cut(at)

    def handle_starttag(self, tag, attrs):
        if tag not in _INLINE:
            self.new = True
        if tag in _AFTER_PARAGRAPH:
            self._close(("p", "head"), _AROUND_PARAGRAPH)
        if tag in _ENDS:
            self._close(*_ENDS[tag])
        if tag in _EMPTY:
            return
        _, out, article, mark = self.open[-1] if self.open else ("", False, 0, 0)
        out = out or tag in _LEFT_OUT
        if not out and tag in ("article", "main"):
            self.articles += 1
            article, around = self.articles, mark
            while around and around not in self.wrappers:
                self.wrappers.add(around)
                around = self.marks[around][0]
        elif not out and tag not in ("html", "body"):
            names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower()
            words = names.replace("-", " ").replace("_", " ").split()
            certain = tag == "form" or not _MARKS.isdisjoint(words) or (tag == "header" and not article)
            if certain or not _LINK_MARKS.isdisjoint(words):
                self.marks.append((mark, article, not certain))
                mark = len(self.marks) - 1
        self.places[tag].append(len(self.open))
        self.open.append((tag, out, article, mark))

    def handle_endtag(self, tag):
        if tag not in _INLINE:
            self.new = True
        if self.places[tag]:
            self._cut(self.places[tag][-1])

    def parse_html_declaration(self, i):
        """Whatever else begins with ``<!`` is a comment up to the next ``>``, as in browsers."""
        if self.rawdata.startswith("<!--", i):
            return self.parse_comment(i)
        end = self.rawdata.find(">", i)
        return len(self.rawdata) if end < 0 else end + 1

    def handle_data(self, data):
        _, out, article, mark = self.open[-1] if self.open else ("", False, 0, 0)
        if out:
            return
        last = self.parts[-1] if self.parts else None
        self.block += self.new or last[2] != article
        self.new = False
        if not last or last[2:] != (article, mark, self.block):
            last = ([], [0], article, mark, self.block)
            self.parts.append(last)
        parts, linked, *_ = last
        parts.append(data)
        linked[0] += len(data) if self.places["a"] else 0


def _parsed(html: str) -> _Blocks:
    """Parse a whole page in time proportional to its length, however broken its tags are.

    A tag whose quotes never close ends at its next ``>``. Without one, it ends
    the page, and so does a comment left open.
    """
    parser = _Blocks()
    parser.feed(html)
    while parser.rawdata.startswith("<") and len(parser.rawdata) > 1 and not parser.cdata_elem:
        rest, parser.rawdata = parser.rawdata, ""
        end = -1 if rest.startswith("<!--") else rest.find(">")
        if end >= 0:
            parser.feed(rest[end + 1 :])
    parser.close()
    return parser


def _left_out(parser: _Blocks) -> list[bool]:
    """For each marked element, whether its text is left out."""
    held, links, sizes = [0] * len(parser.marks), [0] * len(parser.marks), [0] * (parser.articles + 1)
    for parts, linked, article, mark, _ in parser.parts:
        size = max(0, len(" ".join("".join(parts).split())) - linked[0])
        held[mark] += size
        links[mark] += linked[0]
        sizes[article] += size
    # Elements come after those around them.
    for mark in range(len(held) - 1, 0, -1):
        held[parser.marks[mark][0]] += held[mark]
        links[parser.marks[mark][0]] += links[mark]
    found = any(sizes[1:])
    out = [False]
    for mark, (around, article, by_links) in enumerate(parser.marks[1:], 1):
        # Beside an article, even a long marked element is not the page's content.
        most = 2 * held[mark] > sizes[article] and (article > 0 or not found)
        own_text = by_links and held[mark] > links[mark]
        out.append(out[around] or not (most or own_text or mark in parser.wrappers))
    return out


def _length(text: str) -> int:
    return len(text) + 2 * len(_DENSE.findall(text))


def _stop_words(text: str) -> tuple[int, int]:
    """Stop words and all words."""
    words = text.lower().split()
    return sum(w in STOP_WORDS for w in words), len(words)


def _language_known(blocks: list[tuple[str, int, bool]]) -> bool:
    """Whether stop words are as frequent in the page's long blocks as in running text."""
    counts = [_stop_words(text) for text, linked, _ in blocks if linked <= MANY_LINKS * len(text) and _length(text) >= SHORT_BLOCK]
    return sum(n for n, _ in counts) >= SOME_STOP_WORDS * sum(n for _, n in counts)


def _judge(text: str, linked: int, article: bool, known: bool) -> bool | None:
    """Content, not content, or undecided."""
    if article:
        return True
    if linked > MANY_LINKS * len(text):
        return False
    if _length(text) < SHORT_BLOCK:
        return None
    if not known:
        return True
    stops, words = _stop_words(text)
    if stops >= MANY_STOP_WORDS * words or (stops >= SOME_STOP_WORDS * words and len(text) > LONG_BLOCK):
        return True
    return None if stops >= SOME_STOP_WORDS * words else False


def main_text(html: str | None) -> str:
    """The page's main text: blocks in page order, joined by one space."""
    if not html:
        return ""
    parser = _parsed(html)
    out = _left_out(parser)
    blocks: dict[int, tuple[list[str], list[int], bool]] = {}
    for parts, linked, article, mark, block in parser.parts:
        if not out[mark]:
            texts, links, _ = blocks.setdefault(block, ([], [], article > 0))
            texts += parts
            links += linked
    found = [(" ".join("".join(texts).split()), sum(links), article) for texts, links, article in blocks.values()]
    found = [b for b in found if b[0]]
    known = all(article for *_, article in found) or _language_known(found)
    labels = [_judge(*b, known) for b in found]
    before: list[tuple[int, bool]] = []
    last = (-len(found) - 1, False)
    for i, label in enumerate(labels):
        last = (i, label) if label is not None else last
        before.append(last)
    kept, after = [], (2 * len(found) + 1, False)
    for i in range(len(found) - 1, -1, -1):
        if labels[i] is not None:
            after = (i, labels[i])
        near = before[i] if i - before[i][0] <= after[0] - i else after
        if near[1]:
            kept.append(found[i][0])
    return " ".join(reversed(kept))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "html"):
            texts = [main_text(html) for html in part.column("html").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` of every page."""
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", "url", "html").mapInArrow(_extract, f"page_id {kind}, url string, text string, n_chars long")
