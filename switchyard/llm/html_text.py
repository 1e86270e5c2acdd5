"""Main text of web pages by consensus of each host's pages.

Every page scores its containers by the share of readable text they hold and
votes for the deepest one that holds nearly all of it.  A container is named by
its path of tags and classes with the digits taken out, so pages of one template vote
for the same path.  Spark adds up the votes per host; each page is then
extracted again from the containers on its host's winning paths, or from its
own choice where those hold too little of its text.  What is extracted reaches
out to the enclosing main or article element, or to the outermost container of
the page's body, so a headline or a section beside the chosen one is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from switchyard.llm.corpus import read

#: Share of a page's readable text that the container it votes for must hold.
MAIN_SHARE = 0.85
#: Share that a host's path must hold to be used for a page.
PATH_SHARE = 0.5
PATHS_PER_HOST = 3

RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "object", "canvas", "select",
       "annotation", "annotation-xml"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
          "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
          "math", "semantics", "mrow", "mi", "mn", "mo", "ms", "mtext", "mspace", "mstyle", "mpadded", "msup", "msub", "msubsup", "mfrac",
          "msqrt", "mroot", "mover", "munder", "munderover"}
ASIDE = {"nav", "footer", "aside", "form", "button", "dialog", "menu", "head", "fieldset"}
#: Elements that a sibling of the same name closes.
CLOSING = {"li", "td", "th", "tr", "dt", "dd", "option"}
#: Elements that hold the whole page.
OUTER = {"", "html", "body"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "search", "complementary", "form", "dialog", "alert", "menu"}
ASIDE_NAME = re.compile(
    r"(?<![a-z])(?:ads?|adverts?|advertisements?|advertising|adsense|banners?|promos?|promotions?|sponsors?|sponsored|menus?|nav|"
    r"navbar|navigation|breadcrumbs?|sidebars?|widgets?|footer|masthead|cookies?|consent|gdpr|notices?|alerts?|popup|modal|newsletter|"
    r"subscribe|subscription|share|sharing|social|related|recommended|recommendations|comments?|disqus|respond|replies|login|signup|"
    r"searchbox|toolbar|pagination|pager|skip-link)(?![a-z])")
HEADER_NAME = re.compile(r"(?<![a-z])(?:header|topbar)(?![a-z])")
TOKEN = re.compile(r"<!--|<!\[CDATA\[|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']++|\"[^\"]*\"|'[^']*')*+)>")
ATTRIBUTE = re.compile(r"(?:^|\s)(class|id|role|hidden|aria-hidden|style)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?", re.I)
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)


class Page:
    """Blocks of readable text and the containers that hold them."""

    def __init__(self, html: str | None):
        self.parents, self.paths, self.tags = [-1], [0], [""]
        self.blocks: list[tuple[int, str]] = []
        self._read(html or "")

    def _read(self, html: str) -> None:
        stack: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, container, set aside
        opened: Counter[str] = Counter()
        text: list[str] = []
        unclosed: set[str] = set()
        at, end = 0, len(html)

        def flush() -> None:
            if text:
                block = " ".join(unescape("".join(text)).split())
                if block:
                    self.blocks.append((stack[-1][1], block))
                text.clear()

        def push(tag: str, container: int, aside: bool) -> None:
            stack.append((tag, container, aside))
            opened[tag] += 1

        def close_to(depth: int) -> None:
            opened.subtract(tag for tag, _, _ in stack[depth:])
            del stack[depth:]

        while at < end:
            token = TOKEN.search(html, at)
            stop = token.start() if token else end
            if stop > at and not stack[-1][2]:
                text.append(html[at:stop])
            if not token:
                break
            at = token.end()
            name = (token[2] or "").lower()
            if not name:
                if token[0] == "<!--":
                    close = html.find("-->", at)
                    at = end if close < 0 else close + 3
                elif token[0] == "<![CDATA[":
                    close = html.find("]]>", at)
                    at = end if close < 0 else close + 3
                continue
            if token[1]:
                if name in INLINE and stack[-1][0] != name:
                    continue
                flush()
                if opened[name]:
                    close_to(next(k for k in range(len(stack) - 1, 0, -1) if stack[k][0] == name))
                continue
            if name in ("svg", "math") and token[3].endswith("/"):
                continue
            if name in RAW:
                close = None if name in unclosed else re.compile(rf"</{re.escape(name)}\s*>", re.I).search(html, at)
                if close:
                    at = close.end()
                elif name == "svg":
                    unclosed.add(name)  # The page goes on behind a drawing that never ends.
                else:
                    at = end
                if name not in ("noscript", "svg", "annotation", "annotation-xml"):
                    flush()
                continue
            if name in VOID:
                if name == "hr":
                    flush()
                elif name == "br":
                    text.append(" ")
                continue
            found = {m[1].lower(): next((v for v in m.groups()[1:] if v is not None), "") for m in ATTRIBUTE.finditer(token[3])}
            aside = stack[-1][2] or self._aside(name, found, opened["article"] > 0)
            if name in INLINE:
                if aside and not stack[-1][2]:
                    push(name, stack[-1][1], True)
                continue
            flush()
            if name == "p":
                continue
            if name in CLOSING and stack[-1][0] == name:
                close_to(len(stack) - 1)
            if aside:
                push(name, stack[-1][1], True)
                continue
            label = f"{name}.{re.sub(r'[0-9]+', '#', ' '.join(sorted(found.get('class', '').lower().split())))}"
            parent = stack[-1][1]
            self.parents.append(parent)
            self.tags.append(name)
            self.paths.append(xxhash.xxh3_64_intdigest(label.encode("utf-8", "replace"), self.paths[parent]))
            push(name, len(self.parents) - 1, False)
        flush()

    @staticmethod
    def _aside(name: str, found: dict[str, str], inside: bool) -> bool:
        if name in ("html", "body", "main", "article"):
            # A comment may be an article, but the page's own text never hides in its outermost elements.
            return name == "article" and bool(ASIDE_NAME.search(found.get("class", "").lower()))
        if name in ASIDE or "hidden" in found or found.get("aria-hidden") == "true" or HIDDEN.search(found.get("style", "")):
            return True
        names = f"{found.get('class', '')} {found.get('id', '')}".lower().replace("_", "-")
        if found.get("role", "").lower() in ASIDE_ROLES or ASIDE_NAME.search(names):
            return True
        return not inside and (name == "header" or bool(HEADER_NAME.search(names)))

    def sizes(self) -> np.ndarray:
        """Characters of readable text in each container and all it holds."""
        size = np.zeros(len(self.parents))
        for node, block in self.blocks:
            size[node] += len(block)
        for node in range(len(size) - 1, 0, -1):
            size[self.parents[node]] += size[node]
        return size

    def main(self) -> int:
        """The deepest container that holds ``MAIN_SHARE`` of the readable text."""
        size = self.sizes()
        return int(np.flatnonzero(size >= MAIN_SHARE * size[0])[-1]) if size[0] else 0

    def _wholes(self) -> list[int]:
        """For each container the one that holds the whole of its text: the
        outermost main element around it, else the outermost article, else the
        outermost container inside the body."""
        wholes = [0]
        for node in range(1, len(self.tags)):
            whole = wholes[self.parents[node]]
            tag, around = self.tags[node], self.tags[whole]
            inner = around in OUTER or around != "main" and (tag == "main" or tag == "article" != around)
            wholes.append(node if inner else whole)
        return wholes

    def _loose(self) -> list[int]:
        """Headlines, and on pages without a main or article element also the
        text and headings that stand directly in the body."""
        marked = not {"main", "article"}.isdisjoint(self.tags)
        return [node for node, tag in enumerate(self.tags) if tag == "h1" or not marked and (
            tag in OUTER or tag in HEADINGS and self.tags[self.parents[node]] in OUTER)]

    def text(self, paths: list[int]) -> str:
        """Text around the first of the paths that holds enough of it, else around the page's own choice."""
        size, path = self.sizes(), np.array(self.paths, np.uint64)
        chosen = np.zeros(len(path), bool)
        for wanted in paths:
            chosen = path == np.uint64(wanted)
            if size[chosen].sum() >= max(1.0, PATH_SHARE * size[0]):
                break
        else:
            chosen = np.arange(len(path)) == self.main()
        chosen[np.array(self._wholes())[chosen]] = True
        for node in range(1, len(path)):
            chosen[node] |= chosen[self.parents[node]]
        chosen[self._loose()] = True
        return " ".join([block for node, block in self.blocks if chosen[node]])


def _votes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for host, html in zip(batch["host"], batch["html"]):
            page = Page(html)
            node = page.main()
            rows.append((host, np.uint64(page.paths[node]).astype(np.int64), page.sizes()[node]))
        yield pd.DataFrame(rows, columns=["host", "path", "votes"])


def main_text(pages: DataFrame) -> DataFrame:
    """``pages(page_id, url, html)`` with the main text of each page.

    Blocks are joined by one space in page order.  A page without readable
    text, an empty page and a null page give an empty text.  Pages without a
    URL form one host.
    """
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[^/?#]*//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    votes = pages.select("host", "html").mapInPandas(_votes, "host string, path long, votes double")
    best = Window.partitionBy("host").orderBy(F.desc("votes"), "path")
    paths = (votes.groupBy("host", "path").agg(F.sum("votes").alias("votes")).where("votes > 0")
             .withColumn("place", F.row_number().over(best)).where(F.col("place") <= PATHS_PER_HOST)
             .groupBy("host").agg(F.sort_array(F.collect_list(F.struct("place", "path"))).alias("found"))
             .select("host", F.col("found.path").alias("paths")))

    @F.pandas_udf("string")
    def extract(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for html, wanted in batches:
            yield pd.Series([Page(h).text([] if w is None else [int(p) & (2 ** 64 - 1) for p in w])
                             for h, w in zip(html, wanted)], dtype="object")

    return pages.join(paths, "host", "left").select("page_id", "url", extract("html", "paths").alias("text"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length in characters."""
    return main_text(read(spark, root, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
