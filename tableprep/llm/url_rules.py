"""Allow and block rules for page addresses, carried over to their aliases.

A rule such as ``example.org/es/`` holds for a host, its subdomains and every
path that starts with the rule's path; the longest rule that fits wins.
Redirects and canonical links join addresses into groups of aliases.  A page
without a rule of its own takes the decision of its group: allowed if an
alias is explicitly allowed, else blocked if an alias is blocked, else
allowed.
"""

from __future__ import annotations

import string
from urllib.parse import urljoin

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableprep.llm.components import connected_components
from tableprep.session import cut_lineage

CANONICAL = r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
REFRESH = (r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\bcontent\s*=\s*"""
           r"""(?:"[^">]*?url\s*=\s*'?|'[^'>]*?url\s*=\s*"?)([^"'\s>]+)""")
BASE = r"""(?is)<base\b[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z in
    lower case; empty for a null or an address without ``://``."""
    return F.translate(F.regexp_extract(_rest(url), "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """The part after the host up to ``?`` or ``#``, as it is written."""
    return F.regexp_extract(_rest(url), "^[^/?#]*([^?#]*)", 1)


def _rest(url: Column) -> Column:
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def address_of(url: Column) -> Column:
    """What two spellings of one address share: no scheme, fragment, final
    slash or campaign parameters."""
    query = F.regexp_extract(_rest(url), r"^[^?#]*\?([^#]*)", 1)
    kept = F.array_join(F.filter(F.split(query, "&"), lambda x: (x != "") & ~x.startswith("utm_")), "&")
    return F.concat(host_of(url), F.regexp_replace(path_of(url), "/$", ""),
                    F.when(kept != "", F.concat(F.lit("?"), kept)).otherwise(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (rule -> verdict) that fits, with its verdict."""
    longest_first = sorted(rules.items(), key=lambda r: (-len(r[0]), r[0]))
    known = F.array(*[F.struct(F.lit(rule.partition("/")[0]).alias("host"),
                               F.lit("".join(rule.partition("/")[1:])).alias("path"),
                               F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
                      for rule, verdict in longest_first])
    return F.get(F.filter(known, lambda r: ((host == r["host"]) | host.endswith(F.concat(F.lit("."), r["host"])))
                          & path.startswith(r["path"])), 0)


def page_links(url: Column, html: Column) -> Column:
    """Full addresses that the page names as its canonical one or sends its
    readers to; relative ones start from the page's base address."""
    named = [F.regexp_replace(F.regexp_extract(html, p, 1), "&amp;", "&") for p in (BASE, CANONICAL, REFRESH)]
    return F.pandas_udf(_full_addresses, "array<string>")(url, *named)


def _full_addresses(urls: pd.Series, bases: pd.Series, canonicals: pd.Series, refreshes: pd.Series) -> pd.Series:
    def full(url: str | None, base: str | None, *targets: str | None) -> list[str]:
        found = []
        for target in filter(None, targets):
            try:
                address = urljoin(urljoin(url or "", base or ""), target)
            except ValueError:  # not an address, such as http://[
                continue
            if "://" in address.partition("?")[0]:
                found.append(address)
        return found

    return pd.Series([full(*row) for row in zip(urls, bases, canonicals, refreshes)], dtype=object)


def judge_pages(pages: DataFrame, rules: dict[str, str], key: str = "page_id", url: str = "url",
                html: str = "html", redirects: DataFrame | None = None) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for every row of ``pages``.

    ``rules`` maps rules to ``allow`` or ``block``; they travel with the plan
    and are meant to be written by hand.  ``redirects(source, target)`` may
    add links known from crawling.  ``rule`` is null where none fits.  A null
    url or one without ``://`` has an empty host and path, fits no rule and is
    allowed.  Repeated rows are each judged.
    """
    if not rules:
        raise ValueError("no rules given")
    own = pages.select(F.col(key).alias("page_id"), host_of(F.col(url)).alias("host"),
                       path_of(F.col(url)).alias("path"), address_of(F.col(url)).alias("address"),
                       page_links(F.col(url), F.col(html)).alias("links"))
    own = cut_lineage(own.withColumn("fits", fitting_rule(F.col("host"), F.col("path"), rules)), "judged-pages")
    links = own.where("host <> ''").select("address", F.explode("links").alias("target"))
    if redirects is not None:
        links = links.unionByName(redirects.select(address_of(F.col("source")).alias("address"), "target"))
    links = cut_lineage(links, "page-links")
    target = F.col("target")
    ends = links.select(address_of(target).alias("address"),
                        fitting_rule(host_of(target), path_of(target), rules)["verdict"].alias("verdict"))
    groups = connected_components(links.select(F.col("address").alias("a"), address_of(target).alias("b"))) \
        .withColumnRenamed("node", "address")
    # one row for each verdict on an address, written before it meets the pages
    said = (own.where("host <> ''").select("address", "fits.verdict").unionByName(ends).where("verdict is not null").distinct()
            .join(groups, "address", "left").groupBy(F.coalesce("component", "address").alias("component"))
            .agg(F.when(F.bool_or(F.col("verdict") == "allow"), "allow").otherwise("block").alias("said")))
    said = cut_lineage(said, "group-verdicts")
    ruled = own.where("fits is not null").select("page_id", "host", "path", "fits.rule", "fits.verdict")
    others = (own.where("fits is null").join(groups, "address", "left")
              .withColumn("component", F.coalesce("component", "address")).join(said, "component", "left")
              .select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"),
                      F.coalesce("said", F.lit("allow")).alias("verdict")))
    return ruled.unionByName(others)
