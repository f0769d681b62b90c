"""Main text of web pages, from markup and from what a host repeats.

Markup settles most of a page: text inside the declared article is kept, text
in menus, footers, adverts and the like is dropped.  What stands elsewhere is
decided by a host's suffix array: each page gives one token stream, all that
stands outside its article, across the borders of blocks.  Suffixes that start
alike on distinct pages of the host reveal long repeated substrings, and text
covered by them is boilerplate.  Only the unique runs stay.

A repeated substring of at least ``run`` tokens is found as soon as suffixes
are ordered by their first ``run`` tokens; ordering them further would change
no covered token.  So suffixes are grouped by that beginning, which Spark
combines in each task before the shuffle, and neither a huge host nor a very
common passage meets in one task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableprep.llm.url_rules import host_of
from tableprep.session import cut_lineage

# What a block of text belongs to.
ARTICLE, OPEN, CHROME = 0, 1, 2

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt "
                   "ruby s samp small span strike strong sub sup time tt u var wbr".split())
HIDDEN = frozenset("script style template noscript iframe object svg canvas head title select button textarea "
                   "form dialog datalist audio video".split())
FRAME = frozenset("nav header footer aside menu".split())
# Words in class, id and role that mark a part as not belonging to the article.
MARKS = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie "
                  "cookies consent gdpr notice alert sidebar menu nav navbar navigation breadcrumb breadcrumbs header "
                  "footer comment comments disqus reply replies share sharing social related recommended newsletter "
                  "subscribe popup modal complementary contentinfo search pagination pager toolbar widget".split())
# Names that tell what a page has or lacks, such as "has-comments" or "no-sidebar".
ABOUT = re.compile(r"(?<![\w-])(?:has|no|not|with|without|hide)[-_][\w-]+")
# An open element ends where one of these begins beside it.
CLOSED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
             "th": {"td", "th", "tr"}, "option": {"option"}}
BLOCK = "array<struct<kind:int,text:string>>"


class _Blocks(HTMLParser):
    """Splits a page into blocks of text with their kind, in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int]] = []
        self.opened: Counter[str] = Counter()
        self.kind = OPEN
        self.parts: list[str] = []
        self.blocks: list[tuple[int, str]] = []

    def flush(self) -> None:
        if self.parts:
            text = " ".join("".join(self.parts).split())
            if text:
                self.blocks.append((self.kind, text))
            self.parts = []

    def leave(self, place: int) -> None:
        self.flush()
        self.kind = self.open[place][1]
        self.opened.subtract(name for name, _ in self.open[place:])
        del self.open[place:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            if tag not in INLINE:
                self.parts.append(" ")
            return
        if tag not in INLINE:
            for place in range(len(self.open) - 1, -1, -1):
                name = self.open[place][0]
                if name == "p" or tag in CLOSED_BY.get(name, ()):
                    self.leave(place)
                    break
                if name not in INLINE:
                    break
        named = dict(attrs)
        names = " ".join(named.get(n) or "" for n in ("class", "id", "role")).lower()
        words = set(re.findall(r"[a-z]+", ABOUT.sub(" ", names)))
        kind = self.kind
        if tag in ("article", "main") or named.get("role") == "main" or named.get("itemprop") == "articleBody":
            # an unclosed menu or advert must not swallow the article
            nested = self.opened[tag] > 0
            kind = ARTICLE if not words & MARKS and not (nested and kind == CHROME) else CHROME
        elif tag in HIDDEN or tag in FRAME or words & MARKS and tag not in ("html", "body") or "hidden" in named:
            kind = CHROME
        if tag not in INLINE or kind != self.kind:
            self.flush()
        self.open.append((tag, self.kind))
        self.opened[tag] += 1
        self.kind = kind

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if not self.opened[tag]:
            return  # a stray end: pages may hold very many
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                if tag in INLINE and self.open[place][1] == self.kind:
                    del self.open[place]
                    self.opened[tag] -= 1
                else:
                    self.leave(place)
                return

    def handle_data(self, data: str) -> None:
        if not (self.kind == CHROME and self.open and self.open[-1][0] in ("script", "style")):
            self.parts.append(data)


def page_blocks(html: str | None) -> list[tuple[int, str]]:
    """``(kind, text)`` of every block; white space becomes single blanks."""
    if not html:
        return []
    page = _Blocks()
    page.feed(html)
    page.close()
    page.flush()
    return page.blocks


def _blocks_of(pages: pd.Series) -> pd.Series:
    return pd.Series([[{"kind": k, "text": t} for k, t in page_blocks(p)] for p in pages], dtype=object)


def repeated_runs(streams: DataFrame, run: int, pages: int) -> DataFrame:
    """``(page, place)`` of every token in a repeated substring.

    ``streams(host, page, content, open, tokens)`` has one token stream for
    each page; ``content`` identifies a page's whole text, article included, so
    that copies of one page count once.  A substring counts from ``run`` tokens
    on ``pages`` distinct pages; a shorter stream counts as a whole.  Only
    places of pages marked ``open`` are returned.
    """
    starts = F.sequence(F.lit(0), F.greatest(F.size("tokens") - run, F.lit(0)))
    # hashed before they become rows, so that no row carries the whole stream
    beginnings = F.transform(starts, lambda at: F.xxhash64("host", F.slice("tokens", at + 1, run)))
    suffixes = streams.select("page", "content", "open", F.least(F.size("tokens"), F.lit(run)).alias("length"),
                              F.posexplode(beginnings).alias("at", "beginning"))
    common = (suffixes.groupBy("beginning", "content").agg(F.lit(1).alias("one")).groupBy("beginning").count()
              .where(F.col("count") >= pages).select("beginning"))
    covered = suffixes.where("open").join(common, "beginning", "left_semi")
    return covered.select("page", F.explode(F.sequence(F.col("at"), F.col("at") + F.col("length") - 1))
                          .alias("place")).distinct()


def main_text(pages: DataFrame, key: str = "page_id", url: str = "url", html: str = "html", run: int = 6,
              min_pages: int = 2) -> DataFrame:
    """``(page_id, url, text)`` for every row of ``pages``.

    The article's blocks are joined in page order by one blank.  Passages that
    several articles share stay: only text outside a declared article can be
    boilerplate by repetition.  Null, empty and broken pages give the text that
    can be read, empty if there is none.  Repeated rows are each answered;
    copies of one page count as one page.
    """
    parsed = cut_lineage(
        pages.select(F.col(key).alias("page_id"), F.col(url).alias("url"), F.pandas_udf(_blocks_of, BLOCK)(F.col(html)).alias("blocks"))
        .withColumn("page", F.monotonically_increasing_id())
        .withColumn("article", F.array_join(F.filter("blocks", lambda b: b["kind"] == ARTICLE)["text"], " "))
        .withColumn("others", F.array_join(F.filter("blocks", lambda b: b["kind"] != ARTICLE)["text"], " "))
        # pages of one template differ in their articles alone
        .withColumn("content", F.xxhash64("blocks"))
        .withColumn("open", F.exists("blocks", lambda b: b["kind"] == OPEN))
        # the whole list is only needed where an open block is to be put in its place
        .withColumn("blocks", F.when(F.col("open"), F.col("blocks")))
        .withColumn("article", F.when(~F.col("open"), F.col("article"))), "parsed-pages")
    settled = parsed.where(~F.col("open")).select("page_id", "url", F.col("article").alias("text"))
    unsettled = parsed.where("open")
    streams = parsed.where("others <> ''").select("page", host_of(F.col("url")).alias("host"), "content", "open",
                                                  F.split("others", " ").alias("tokens"))
    covered = cut_lineage(repeated_runs(streams, run, min_pages), "repeated-runs")
    places = covered.groupBy("page").agg(F.collect_set("place").alias("places"))
    unique_runs = F.pandas_udf(_unique_runs, "string")
    kept = unsettled.join(places, "page", "left").select("page_id", "url", unique_runs("blocks", "places").alias("text"))
    return settled.unionByName(kept)


def _unique_runs(pages: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
    """A page's text: article blocks whole, open blocks without covered tokens."""

    def text(blocks: list[dict], places: list[int] | None) -> str:
        covered, at, kept = set(() if places is None else places), 0, []
        for block in blocks:
            tokens = block["text"].split(" ")
            if block["kind"] == ARTICLE:
                kept.append(block["text"])
                continue
            if block["kind"] == OPEN:
                kept += [t for i, t in enumerate(tokens, at) if i not in covered]
            at += len(tokens)
        return " ".join(kept)

    for blocks, places in pages:
        yield pd.Series([text(b, p) for b, p in zip(blocks, places)], dtype=object)
