"""Main text of web pages by a minimum cut.

A page becomes its blocks of text, in order. Each block has a cost of being called
content and a cost of being called boilerplate, from its elements, their names, its links
and its sentences. Neighbours on the page, and neighbours within one element, pay for
being told apart, and so do a heading and the text below it. The cheapest labelling is a minimum
cut between the two sides, found by maximum flow.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A comment, a tag (a quoted value may hold ``>``), or text.
TOKEN = re.compile(r"""<!--.*?(?:-->|$)|<[/!?a-zA-Z](?:=\s*(?:"[^"]*"|'[^']*')|[^>])*+>?|[^<]+|<""", re.S)
TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*)")
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements whose content is never shown as text.
HIDDEN = {"script", "style", "noscript", "template", "title", "svg", "textarea", "select", "iframe", "object"}
#: Those that hold no markup: all up to their end tag is theirs, even what looks like a comment.
RAW = {"script", "style", "title", "textarea", "iframe", "noscript"}
#: Elements that stay inside a line of text.
INLINE = set("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements around the page's content, and words in names of elements that are not part of it.
CHROME = {"nav", "footer", "aside", "menu", "dialog", "button", "header"}
CHROME_WORDS = set(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer "
    "form header menu modal nav navbar navigation newsletter notice pagination popup promo promoted related replies search "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Names of what readers never come for; sentences don't make up for these.
ADVERT_WORDS = set(
    "ad ads advert advertisement advertising comment comments consent cookie cookies disqus newsletter popup promo promoted "
    "sponsor sponsored subscribe".split()
)
#: A form with one of these stands around a page or its content; any other is a form to fill in.
PAGE_PARTS = {"article", "main", "nav", "header", "footer", "h1"}
ARTICLE = {"article", "main"}
ARTICLE_WORDS = {"article", "content", "entry", "main", "post", "story"}
#: Words that add nothing to a name, and those that make it tell what an element stands beside.
PLAIN_WORDS = set("area bar block body box container inner item items links list posts section site wrap wrapper".split())
BESIDE_WORDS = {"has", "no", "with", "without"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

#: Costs of a wrong label, by evidence, and of telling neighbours apart.
CHROME_COST, ARTICLE_COST, LINK_COST, SENTENCE_COST = 12.0, 4.0, 3.0, 1.0
#: Most names are weaker evidence than elements: sentences in an article outweigh them.
NAME_COST, PART_NAME_COST = 6.0, 1.0
BESIDE, SAME_PARENT, HEADING = 0.3, 0.7, 3.0


def judge_names(tag: str, in_article: bool) -> tuple[float, bool]:
    """What an element's names cost its text, and whether they call it an article."""
    cost, article = 0.0, False
    for name in " ".join("".join(m) for m in NAMES.findall(tag)).lower().split():
        words = set(re.findall("[a-z]+", name))
        chrome = set() if words & BESIDE_WORDS else words & CHROME_WORDS
        if in_article:  # a header inside the article is its heading
            chrome.discard("header")
        if chrome:
            whole = words <= CHROME_WORDS | ARTICLE_WORDS | PLAIN_WORDS
            cost = max(cost, PART_NAME_COST if not whole else CHROME_COST if chrome & ADVERT_WORDS else NAME_COST)
        elif words & ARTICLE_WORDS:
            article = True
    return (min(cost, PART_NAME_COST) if article else cost), article


RAW_END = {name: re.compile(rf"</{name}\b[^>]*>?", re.I) for name in RAW}


@dataclass
class Block:
    text: str
    parent: int
    linked: int
    chrome: float
    article: bool
    headed: bool
    forms: tuple[int, ...]


@dataclass
class Page:
    """Blocks of a page, gathered from its markup."""

    blocks: list[Block] = field(default_factory=list)
    #: Forms around a page or its content.
    wide_forms: set[int] = field(default_factory=set)

    @classmethod
    def of(cls, html: str) -> Page:
        page, open_, made = cls(), [("", 0, 0.0, False)], 0
        text: list[str] = []
        linked = links = 0
        hidden = ""
        heading = None  # the element around the last block, if that is a heading

        def close_block() -> None:
            nonlocal linked, heading
            words = " ".join(unescape("".join(text)).split())
            if words:
                name, parent, chrome, article = open_[-1]
                headed = heading is not None and any(e[1] == heading for e in open_)
                forms = tuple(e[1] for e in open_ if e[0] == "form")
                page.blocks.append(Block(words, parent, linked, chrome, article, headed, forms))
                heading = open_[-2][1] if name in HEADINGS else None
            text.clear()
            linked = 0

        at = 0
        while at < len(html):
            token = TOKEN.match(html, at)[0]
            at += len(token)
            tag = TAG.match(token)
            if hidden:
                if tag and tag[1] and tag[2].lower() == hidden:
                    hidden = ""
                continue
            if not tag:
                if not token.startswith(("<!", "<?", "</")):
                    text.append(token)
                    linked += len(token) if links else 0
                continue
            closing, name = tag[1], tag[2].lower()
            if name in INLINE:
                if name == "a":
                    links = 0 if closing else 1
                if name == "br":
                    text.append(" ")
                continue
            close_block()
            links = 0
            if name in HIDDEN:
                if name in RAW and not closing:
                    end = RAW_END[name].search(html, at)
                    at = end.end() if end else len(html)
                elif not closing and not token.endswith("/>"):
                    hidden = name
            elif closing:
                depth = next((k for k in range(len(open_) - 1, 0, -1) if open_[k][0] == name), 0)
                if depth:
                    del open_[depth:]
            elif name not in VOID:
                if name == "p" and open_[-1][0] == "p":  # a paragraph ends the one before it
                    open_.pop()
                made += 1
                _, _, chrome, article = open_[-1]
                cost, called = (0.0, False) if name in ("html", "body") else judge_names(token, article)
                starts = called or (name in ARTICLE and cost < NAME_COST)
                if name in ARTICLE and starts:  # may stand in an element that is named after something else
                    chrome /= 2
                if name in CHROME and not (name == "header" and article):
                    cost = CHROME_COST
                if name in PAGE_PARTS:
                    page.wide_forms.update(e[1] for e in open_ if e[0] == "form")
                open_.append((name, made, max(chrome, cost), article or starts))
        close_block()
        return page

    def costs(self) -> list[tuple[float, float]]:
        """For each block the cost of dropping it and that of keeping it."""
        has_article = any(b.article and b.chrome < NAME_COST for b in self.blocks)
        out = []
        for b in self.blocks:
            drop = SENTENCE_COST * min(3, len(re.findall(r"[.!?…](?:\s|$)", b.text)))
            keep = LINK_COST * b.linked / len(b.text) + b.chrome
            if not self.wide_forms.issuperset(b.forms):
                keep += CHROME_COST
            if b.article:
                drop += ARTICLE_COST
            elif has_article:
                keep += ARTICLE_COST
            out.append((drop + 0.01 * min(100, len(b.text)), keep + 0.5))
        return out

    def edges(self) -> list[tuple[int, int, float]]:
        """Neighbours on the page, headings with what follows, and the next block of the same element."""
        last: dict[int, int] = {}
        out = []
        for k, b in enumerate(self.blocks):
            if k:
                out.append((k - 1, k, BESIDE + HEADING * b.headed))
            if b.parent in last:
                out.append((last[b.parent], k, SAME_PARENT))
            last[b.parent] = k
        return out


def minimum_cut(costs: list[tuple[float, float]], edges: list[tuple[int, int, float]]) -> list[bool]:
    """For each node whether it is on the source's side of the cheapest cut.

    ``costs`` are the capacities from the source and to the sink; ``edges`` join nodes both ways.
    Flow goes along all shortest paths at once, then along all of the next length, so a long page
    is searched a few times instead of once for each path."""
    n = len(costs)
    source, sink = n, n + 1
    to: list[int] = []
    room: list[float] = []  # edge e goes back as e ^ 1
    out: list[list[int]] = [[] for _ in range(n + 2)]

    def join(a: int, b: int, there: float, back: float) -> None:
        for start, end, capacity in ((a, b, there), (b, a, back)):
            out[start].append(len(to))
            to.append(end)
            room.append(capacity)

    for k, (a, b) in enumerate(costs):
        direct = min(a, b)  # flows straight through
        join(source, k, a - direct, 0.0)
        join(k, sink, b - direct, 0.0)
    for a, b, capacity in edges:
        join(a, b, capacity, capacity)
    while True:
        far = [-1] * (n + 2)
        far[source] = 0
        queue = [source]
        for at in queue:
            for e in out[at]:
                if room[e] > 1e-9 and far[to[e]] < 0:
                    far[to[e]] = far[at] + 1
                    queue.append(to[e])
        if far[sink] < 0:
            return [far[k] >= 0 for k in range(n)]
        tried, path, at = [0] * (n + 2), [], source
        while True:
            if at == sink:
                flow = min(room[e] for e in path)
                for e in path:
                    room[e] -= flow
                    room[e ^ 1] += flow
                full = next(k for k, e in enumerate(path) if room[e] <= 1e-9)
                at = to[path[full] ^ 1]
                del path[full:]
            while tried[at] < len(out[at]):
                e = out[at][tried[at]]
                if room[e] > 1e-9 and far[to[e]] == far[at] + 1:
                    path.append(e)
                    at = to[e]
                    break
                tried[at] += 1
            else:
                if not path:
                    break
                at = to[path.pop() ^ 1]
                tried[at] += 1


def main_text(html: str | None) -> str:
    """The blocks of ``html`` that are its content, one per line; empty if there are none.

    Character references are decoded, and white space inside a block is one space."""
    page = Page.of(html or "")
    kept = minimum_cut(page.costs(), page.edges())
    return "\n".join(b.text for b, keep in zip(page.blocks, kept) if keep)


def with_main_text(pages: DataFrame, html: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of ``html`` in column ``name``, replacing any such column.

    Null and empty pages give an empty text; every row is kept."""

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)

    return pages.withColumn(name, extract(F.col(html)))


def run_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
