"""Main text of web pages by consensus of the pages of a host.

A single page may mislead: a short article can have a long discussion below it.
Pages of one host share templates, though.  Each page scores its containers and
votes for the path of the best one, written as tags and classes without numbers.
Every page has one vote.  The votes are added up per host, and every page is then read again at its host's
winning path.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeflow.llm.storage import small_side, stored
from gaugeflow.llm.url_filter import host_of

TAG = re.compile(r"""<!--.*?(?:-->|\Z)
                   | <(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+'|["'])*+)>
                   | <[!?/][^>]*+>""", re.S | re.X)
CLASSES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
CLASS = re.compile(r"""(?:^|\s)class\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN = re.compile(r"(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none", re.I)
#: Elements whose content is text for the browser, not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "xmp"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span",
          "strike", "strong", "sub", "sup", "td", "th", "time", "tt", "u", "var", "wbr", "br"}
#: Elements that end an open paragraph or one of their own kind.
CLOSES = {"li": {"li", "p"}, "dt": {"dt", "dd", "p"}, "dd": {"dt", "dd", "p"}, "tr": {"tr", "td", "th", "p"},
          "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
SCOPES = {"ul", "ol", "dl", "table", "div", "article", "section", "main", "body", "blockquote"}
BOILERPLATE_TAGS = {"nav", "header", "footer", "aside", "form", "head", "button", "select", "dialog", "menu",
                    "svg", "object", "audio", "video", "canvas"}
#: Class, id and role names, or last parts of them, that mark menus, notices, adverts and reader comments.
BOILERPLATE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "copyright", "discussion", "disqus",
    "footer", "gdpr", "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "pager", "pagination", "popup", "promo", "promoted", "related", "replies", "search", "share", "sharing",
    "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "topbar", "widget"}
#: Those of reader comments, notices and adverts, which are never the article.
NEVER_ARTICLE = {"ad", "ads", "advert", "adverts", "advertisement", "comment", "comments", "consent", "cookie", "cookies",
                 "discussion", "disqus", "gdpr", "notice", "replies", "sponsor", "sponsored"}
#: Last parts of names that say how something is held, not what it is.
HOLDERS = {"area", "bar", "block", "box", "button", "buttons", "container", "content", "form", "holder", "inner", "item",
           "items", "list", "panel", "section", "slot", "unit", "wrap", "wrapper"}
#: First parts of names that tell what an element has, not what it is.
STATES = {"has", "no", "with", "without"}
#: Elements that are part of a text, never the container of all of it.
TEXT_PARTS = {"blockquote", "ul", "ol", "li", "dl", "dt", "dd", "table", "caption", "thead", "tbody", "tfoot", "tr",
              "h1", "h2", "h3", "h4", "h5", "h6", "hgroup", "pre", "figure", "figcaption", "details", "summary"}
MOST = 0.6
NEARLY_ALL = 0.95
WANTED, UNWANTED = 0, -1


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Returns ``page_id``, ``url`` and ``text`` for every page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by an empty line.  A page without its host's
    winning container is read at its own best one.  Pages without a host vote
    together.  Null and empty pages have an empty text; an empty table gives no
    rows.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).alias("html"), host_of(F.col(url_col)).alias("host"))
    votes = (rows.select("host", "html").mapInArrow(vote, "host string, path string, weight long")
             .groupBy("host", "path")
             .agg(F.count(F.lit(1)).alias("votes"), F.sum("weight").alias("weight")))
    # the most votes win, among equals the longer texts, then the first path
    winners = stored(votes.groupBy("host").agg(F.min_by("path", F.struct(-F.col("votes"), -F.col("weight"), "path")).alias("path")))
    return (rows.join(small_side(winners), "host", "left").select("page_id", "url", "html", "path")
            .mapInArrow(extract, "page_id long, url string, text string"))


def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for host, source in zip(batch["host"].to_pylist(), batch["html"].to_pylist(), strict=True):
            page = Page(source)
            if (best := page.best()) is not None:
                found.append((host, page.paths[best], page.weight[best]))
        columns = zip(*found, strict=True) if found else ([], [], [])
        yield pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(columns, (pa.string(), pa.string(), pa.int64()), strict=True)],
            ["host", "path", "weight"])


def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [Page(source).text(path) for source, path in
                 zip(batch["html"].to_pylist(), batch["path"].to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


class Page:
    """Text blocks of a page and the containers that hold them."""

    def __init__(self, source: str):
        self.read(source, set())
        if misnamed := self.misnamed():
            self.read(source, misnamed)

    def read(self, source: str, misnamed: set[int]) -> None:
        """Reads the page; the names of the elements with these numbers do not count."""
        self.paths, self.parents, self.weight = [""], [-1], [0]
        self.blocks: list[tuple[int, str]] = []
        # open elements: tag, container, and WANTED, UNWANTED or the number of the element whose name drops the text
        self.open: list[tuple[str, int, int]] = [("", 0, WANTED)]
        self.pending: list[str] = []
        self.number, self.ignored = 0, misnamed
        # elements dropped by name: the one around it and the share of the page's text that overrules the name
        self.named: dict[int, tuple[int, float]] = {}
        self.named_size: dict[int, int] = {WANTED: 0}
        at = 0
        while found := TAG.search(source, at):
            self.take(source[at:found.start()])
            at = found.end()
            closing, tag, attributes = found.groups()
            if tag is None:
                continue
            tag = tag.lower()
            if closing:
                self.close(tag)
            elif tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>", re.I).search(source, at)
                at = end.end() if end else len(source)
            elif tag in VOID:
                if tag == "br":
                    self.pending.append(" ")
                elif tag not in INLINE:
                    self.end_block()
            else:
                self.start(tag, attributes)
        self.take(source[at:])
        self.end_block()

    def take(self, text: str) -> None:
        state = self.open[-1][2]
        if state == WANTED:
            self.pending.append(text)
        elif state != UNWANTED:
            size = len(" ".join(text.split()))
            while state != WANTED:
                self.named_size[state] += size
                state = self.named[state][0]
            self.named_size[WANTED] += size

    def misnamed(self) -> set[int]:
        """Elements that were dropped by name but hold too much of the page's text for that."""
        total = self.weight[0] + self.named_size[WANTED]
        return {number for number, (_, share) in self.named.items() if self.named_size[number] > share * total}

    def end_block(self) -> None:
        text = " ".join(html.unescape("".join(self.pending)).split())
        self.pending.clear()
        if text:
            container = self.open[-1][1]
            self.blocks.append((container, text))
            while container >= 0:
                self.weight[container] += len(text)
                container = self.parents[container]

    def start(self, tag: str, attributes: str) -> None:
        self.number += 1
        _, container, state = self.open[-1]
        if tag not in INLINE or tag in CLOSES:
            if tag in ("td", "th"):
                self.pending.append(" ")
            else:
                self.end_block()
            self.end_open(CLOSES.get(tag, {"p"}))
            _, container, state = self.open[-1]
        if state != UNWANTED:
            if tag in BOILERPLATE_TAGS or hidden(tag, attributes):
                state = UNWANTED
            elif self.number not in self.ignored and (share := overruling_share(tag, attributes)):
                self.named[self.number], self.named_size[self.number] = (state, share), 0
                state = self.number
        if tag not in INLINE and tag != "p" and state == WANTED:
            self.paths.append(f"{self.paths[container]}/{tag}{general_class(attributes)}")
            self.parents.append(container)
            self.weight.append(0)
            container = len(self.paths) - 1
        self.open.append((tag, container, state))

    def end_open(self, tags: set[str]) -> None:
        """Closes the outermost open element of these kinds, if no container lies between."""
        outermost = None
        for k in range(len(self.open) - 1, 0, -1):
            tag = self.open[k][0]
            if tag in tags:
                outermost = k
            elif tag in SCOPES:
                break
        if outermost:
            del self.open[outermost:]

    def close(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        for k in range(len(self.open) - 1, 0, -1):
            if self.open[k][0] == tag:
                del self.open[k:]
                return
            if tag in INLINE and self.open[k][0] not in INLINE:
                return

    def best(self) -> int | None:
        """The innermost article with most of the page's text, else the innermost container of nearly all of it."""
        best = article = None
        parts = set()
        for container, weight in enumerate(self.weight):
            tag = self.paths[container].rpartition("/")[2].partition(".")[0]
            if tag in TEXT_PARTS or self.parents[container] in parts:
                parts.add(container)
            if weight and weight >= MOST * self.weight[0] and tag in ("article", "main"):
                article = container
            if weight and weight >= NEARLY_ALL * self.weight[0] and container not in parts:
                best = container
        return best if article is None else article

    def text(self, path: str | None) -> str:
        chosen = {container for container, own in enumerate(self.paths) if own == path and self.weight[container]}
        if not chosen:
            chosen = {self.best()}
        # containers are numbered from the outside in
        inside = set()
        for container, parent in enumerate(self.parents):
            if container in chosen or parent in inside:
                inside.add(container)
        return "\n\n".join(text for container, text in self.blocks if container in inside)


def hidden(tag: str, attributes: str) -> bool:
    return bool(attributes) and tag not in ("html", "body", "main") and HIDDEN.search(attributes) is not None


def overruling_share(tag: str, attributes: str) -> float:
    """0 if no name marks the element as boilerplate, else the share of the page's text that overrules the name.

    A name that is boilerplate as a whole is surer than one that only ends so.  Names of
    reader comments, notices and adverts are overruled by nothing.
    """
    if not attributes or tag in ("html", "body", "main", "article"):
        return 0
    share = 0
    for name in " ".join("".join(found) for found in CLASSES.findall(attributes)).split():
        parts = [part.lower() for part in NAME_PART.findall(name)]
        if not parts or parts[0] in STATES:
            continue
        whole = all(part in HOLDERS for part in parts[1:])
        kind = parts[0] if whole else parts[-1]
        if kind in BOILERPLATE_NAMES:
            share = max(share, 1 if kind in NEVER_ARTICLE else NEARLY_ALL if whole else MOST)
    return share


def general_class(attributes: str) -> str:
    """The classes of an element without their numbers, as part of a path."""
    found = CLASS.search(attributes) if attributes else None
    names = re.sub(r"\d+", "", "".join(filter(None, found.groups()))).split() if found else []
    return "".join(f".{name}" for name in sorted(set(names)))
