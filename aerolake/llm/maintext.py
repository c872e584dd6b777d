"""The main text of web pages.

A page becomes text blocks.  Each block has a score: how much speaks for content rather than
boilerplate.  It sums the landmarks around the block (tags such as ``article`` or ``nav``, and
telling words in class names and ids) and a linear classifier of its shape (length, links, marks),
which is trained on the blocks of pages whose landmarks are clear.  A minimum cut then labels all
blocks of the page together: blocks that are neighbours, or close in the document tree, are drawn
to the same label.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html.parser import HTMLParser
from math import log1p

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.llm.logistic import fit_logistic
from aerolake.llm.mincut import smooth_labels
from aerolake.llm.words import hash_share

#: Pages that the classifier learns from.
SAMPLE_PAGES = 1500

#: Elements whose text is never shown as text of the page.
_HIDDEN = frozenset("script style template noscript title svg math iframe object select button textarea datalist canvas audio video".split())
#: Elements that start and end a block of text.
_BLOCKS = frozenset(
    "html body head main article section nav aside header footer form fieldset legend menu dialog div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd"
    " table caption thead tbody tfoot tr td th blockquote pre figure figcaption address details summary center hgroup search".split()
)
#: Open elements that the start of another one closes.
_CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th"}, "th": {"td", "th"}, "tr": {"td", "th", "tr"}, "body": {"head"},
}

#: ``BESIDE``: sidebars, reader comments and what is marked inside an article; these can hold long running text.
CONTENT, LIKELY, FORM, BOILERPLATE, BESIDE = 2, 1, -1, -2, -3
_LANDMARKS = {
    "article": CONTENT, "main": CONTENT, "nav": BOILERPLATE, "aside": BESIDE, "footer": BOILERPLATE, "menu": BOILERPLATE,
    "dialog": BOILERPLATE, "search": BOILERPLATE, "form": FORM,
}
#: Class names, ids and roles of these words mark what is not the article.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices"
    " alert warning disclaimer popup modal overlay newsletter subscribe subscription signup login register share sharing social follow related"
    " recommended recommendations sidebar widget widgets menu menus nav navbar navigation breadcrumb breadcrumbs pagination pager toolbar footer"
    " copyright comment comments commentlist respond reply replies disqus discussion feedback search complementary contentinfo".split()
)
_BESIDE_WORDS = frozenset("comment comments commentlist respond reply replies disqus".split())
#: Those that can also be what a part of an article is about.  Inside one they mark nothing on their own.
_TOPIC_WORDS = frozenset(
    "alert banner consent cookie cookies copyright discussion disclaimer feedback follow navigation promotion register related"
    " search social warning".split()
)
#: Words that may stand beside them in a name.  Any other one, as in ``has-sidebar`` or ``comments-open``, makes
#: the name say something about the element instead of what it is.
_PLACE_WORDS = frozenset(
    "site page global top bottom main primary secondary post posts article articles entry story list links link buttons button box bar block"
    " item items area section form container wrapper inner slot unit zone reader readers user users visitor visitors".split()
)
#: Words that mark the top of a page, but inside an article only its own heading.
_HEADER_WORDS = frozenset("header masthead topbar".split())
_CONTENT_WORDS = frozenset("article content main post entry story maincontent articlebody".split())
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")

#: What landmarks add to the score of the blocks below them.  Long running text, or content all around, outweighs
#: boilerplate, but not what stands beside the article.
_WEIGHT = {CONTENT: 6.0, LIKELY: 3.0, 0: 0.0, FORM: -3.0, BOILERPLATE: -3.5, BESIDE: -12.0}
#: The classifier without training: long text with sentence marks speaks for content, links against it.
#: (log of letters, sentence marks for each word, share of linked text, list item, heading, intercept)
_USUAL = np.array([1.0, 3.0, -5.0, -0.5, 0.5, -3.5])
_MOST = 4.0
_NEIGHBOURS, _SIBLINGS = 1.5, 0.75


@dataclass
class Block:
    text: str
    linked: int
    mark: int
    #: Number of open elements, how many of them the block before shares, and the number of the parent.
    depth: int
    shared: int
    parent: int
    tag: str

    def shape(self) -> list[float]:
        marks = sum(map(self.text.count, ".!?,;:"))
        return [
            log1p(len(self.text)), marks / (1 + self.text.count(" ")), min(1.0, self.linked / len(self.text)), float(self.tag == "li"),
            float(len(self.tag) == 2 and self.tag[0] == "h" and self.tag[1].isdigit()),
        ]


class PageBlocks(HTMLParser):
    """Text blocks of a page in order, with character references decoded and white space folded."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        #: Open elements: tag, number, landmark in force (None hides the text), and whether one of them is content.
        self.open: list[tuple[str, int, int | None, bool]] = [("", 0, 0, False)]
        #: How often each tag is open, and the fewest elements that were open since the last block.
        self.count, self.fewest = Counter(), 1
        self.elements, self.text, self.linked, self.link = 0, [], 0, None
        self.feed(html)
        self.close()
        self._end_block()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCKS or tag in _HIDDEN:
            if tag in _BLOCKS:
                self._end_block()
                if self.open[-1][0] == "p":
                    self._close(len(self.open) - 1)
                while self.open[-1][0] in _CLOSED_BY.get(tag, ()):
                    self._close(len(self.open) - 1)
            self.elements += 1
            mark = self._mark(tag, attrs)
            self.open.append((tag, self.elements, mark, self.open[-1][3] or (mark or 0) > 0))
            self.count[tag] += 1
        elif tag == "br":
            self.text.append(" ")
        elif tag == "hr":
            self._end_block()
        elif tag == "a":
            self.link = len(self.open)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.link = None
        elif tag in _BLOCKS or tag in _HIDDEN:
            if tag in _BLOCKS:
                self._end_block()
            if self.count[tag]:
                self._close(next(k for k in range(len(self.open) - 1, 0, -1) if self.open[k][0] == tag))
            if self.link and self.link > len(self.open):
                self.link = None

    def _close(self, k: int) -> None:
        """Close the open elements from the one at ``k`` on."""
        self.count.subtract(e[0] for e in self.open[k:])
        del self.open[k:]
        self.fewest = min(self.fewest, k)

    def handle_data(self, data: str) -> None:
        if self.open[-1][2] is not None:
            self.text.append(data)
            if self.link:
                self.linked += len(data)

    def _end_block(self) -> None:
        if self.text and (text := " ".join("".join(self.text).split())):
            tag, _, mark, _ = self.open[-1]
            self.blocks.append(Block(text, self.linked, mark or 0, len(self.open), self.fewest, self.open[-2:][0][1], tag))
            self.fewest = len(self.open)
        self.text, self.linked = [], 0

    def _mark(self, tag: str, attrs: list[tuple[str, str | None]]) -> int | None:
        """The landmark in force inside the element: its own, or that of its parent."""
        above = self.open[-1][2]
        if above is None or tag in _HIDDEN:
            return None
        if tag in ("html", "body"):
            return above
        names = [{w.lower() for w in _WORD.findall(n)} for key, value in attrs if value and key in ("class", "id", "role") for n in value.split()]
        marked = [name for name in names if _is_boilerplate(name, above > 0)]
        if above == BESIDE or any(name & _BESIDE_WORDS for name in marked):
            return BESIDE
        if marked or (above <= 0 and tag == "header"):
            # A marked wrapper can hold the article, but what is marked within it is no part of it.
            return BESIDE if tag == "aside" or above > 0 else BOILERPLATE
        if above == BOILERPLATE:
            # The main element is content wherever it stands.  An article is likely what the marked wrapper
            # is around, but can be a teaser; within another article it is a comment.
            return CONTENT if tag == "main" else LIKELY if tag == "article" and not self.open[-1][3] else min(above, _LANDMARKS.get(tag, 0))
        return _LANDMARKS.get(tag) or (CONTENT if any(name & _CONTENT_WORDS for name in names) else above)


def _is_boilerplate(name: set[str], in_content: bool) -> bool:
    """Whether a whole class name, id or role, given by its words, marks boilerplate."""
    telling = name & (_BOILERPLATE_WORDS if in_content else _BOILERPLATE_WORDS | _HEADER_WORDS)
    if not telling or name - telling - _PLACE_WORDS:
        return False
    return not in_content or len(telling) > 1 or not telling <= _TOPIC_WORDS


def main_blocks(html: str | None, classifier: np.ndarray = _USUAL) -> list[str]:
    """The blocks of a page that belong to its main text."""
    blocks = PageBlocks(html or "").blocks
    if not blocks:
        return []
    shapes = np.array([b.shape() for b in blocks])
    scores = np.clip(shapes @ classifier[:-1] + classifier[-1], -_MOST, _MOST) + [_WEIGHT[b.mark] for b in blocks]
    edges, last = {}, {}
    for k, b in enumerate(blocks):
        if k:
            edges[k - 1, k] = _NEIGHBOURS / max(1, blocks[k - 1].depth + b.depth - 2 * b.shared - 1)
        if last.get(b.parent, k - 1) < k - 1:
            edges[last[b.parent], k] = _SIBLINGS
        last[b.parent] = k
    return [b.text for b, content in zip(blocks, smooth_labels(scores.tolist(), edges)) if content]


def train(pages: DataFrame, most: int = SAMPLE_PAGES) -> np.ndarray:
    """Weights of the block classifier, from the blocks with a clear landmark on about ``most`` pages."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [b for html in batch["html"] for b in PageBlocks(html).blocks if b.mark == CONTENT or b.mark <= BOILERPLATE]
            yield pd.DataFrame({"shape": [b.shape() for b in found], "content": [b.mark == CONTENT for b in found]}, dtype=object)

    some = pages.filter("html IS NOT NULL").filter(hash_share("page_id", most, pages.count())).select("html")
    rows = some.mapInPandas(describe, "shape array<double>, content boolean").groupBy("shape", "content").count().collect()
    x = np.array([r["shape"] for r in rows]).reshape(-1, len(_USUAL) - 1)
    return fit_logistic(x, np.array([r["content"] for r in rows], float), np.array([r["count"] for r in rows], float), 30.0, _USUAL)


def main_text(pages: DataFrame, classifier: np.ndarray) -> DataFrame:
    """``page_id``, ``url`` and ``text`` for each row of ``pages``: the page's main blocks, each on
    a line.  A null or empty page, or one that holds only boilerplate, has an empty text."""
    shared = pages.sparkSession.sparkContext.broadcast(classifier)

    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for some in pages:
            yield pd.Series(["\n".join(main_blocks(html, shared.value)) for html in some], dtype=object)

    return pages.select("page_id", "url", F.pandas_udf(extract, "string")("html").alias("text"))
