"""Judge URLs by pattern rules, looked up through their rarest literal token.

A rule is a regular expression over ``host + path`` and the words that every
URL it fits must hold.  Running every expression on every URL costs rules x
URLs.  Instead each rule is filed under the one of its words that fewest URLs
hold; the words of a URL fetch the rules filed under them, and only those run.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattframe.llm.common import ascii_lower

TOKEN = "[a-z0-9]+"
ANY = ""  # the token of rules that have no literal; they run on every URL


@dataclass(frozen=True)
class UrlRule:
    """``pattern`` is matched from the start of host + path; ``tokens`` are whole words of everything it fits."""

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]


def host_rule(place: str, verdict: str) -> UrlRule:
    """A rule for a host, all its subdomains and, after the first slash, the start of a path: ``example.org/es/``."""
    host, slash, path = place.partition("/")
    end = "" if slash else "(?:/|$)"
    # the last word of a path may go on in the URL, so it is no whole word unless something closes it
    closed = re.sub(r"[A-Za-z0-9]+$", "", path)
    words = re.findall(TOKEN, host) + [w for w in re.findall("[A-Za-z0-9]+", closed) if re.fullmatch(TOKEN, w)]
    return UrlRule(place, verdict, rf"(?:[^/]*\.)?{re.escape(host)}{re.escape(slash + path)}{end}", tuple(words))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lowered) and path of ``url``; both empty if it is null or has no ``://``."""
    parts = "://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(url, parts, 1)), F.regexp_extract(url, parts, 2)


def token_counts(places: DataFrame, rules: list[UrlRule]) -> dict[str, int]:
    """In how many URLs each literal of the rules occurs: one row a literal, so its size depends on the rules alone."""
    wanted = sorted({t for r in rules for t in r.tokens})
    words = F.explode(F.array_distinct(F.regexp_extract_all(F.concat("host", "path"), F.lit(f"({TOKEN})"), F.lit(1))))
    rows = places.select(words.alias("token")).where(F.col("token").isin(wanted)).groupBy("token").count().collect()
    return {t: 0 for t in wanted} | {r["token"]: r["count"] for r in rows}


def file_rules(rules: list[UrlRule], counts: dict[str, int]) -> dict[str, list[UrlRule]]:
    """Each rule under its rarest literal, the alphabetically first of equally rare ones."""
    index: dict[str, list[UrlRule]] = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default=ANY)].append(rule)
    return dict(index)


def judge_urls(pages: DataFrame, rules: list[UrlRule], default: str, key: str = "page_id", url: str = "url") -> DataFrame:
    """``key``, host, path, rule and verdict of every row of ``pages``.

    Of several rules that fit, the one with the longest name decides, of equally
    long ones the alphabetically first.  URLs that no rule fits, among them null
    and malformed ones, have a null rule and the verdict ``default``.  Repeated
    rows are judged each.
    """
    host, path = host_and_path(F.col(url))
    places = pages.select(F.col(key).alias("page_key"), host.alias("host"), path.alias("path"))
    index = file_rules(rules, token_counts(places, rules) if rules else {})

    def judge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        filed = {t: [(re.compile(r.pattern), r) for r in own] for t, own in index.items()}
        tokens = re.compile(TOKEN)
        for batch in batches:
            best = []
            for place in batch["host"] + batch["path"]:
                fits = [r for t in {ANY, *tokens.findall(place)} for p, r in filed.get(t, ()) if p.match(place)]
                best.append(min(fits, key=lambda r: (-len(r.name), r.name), default=None))
            yield batch.assign(rule=[r and r.name for r in best], verdict=[r.verdict if r else default for r in best])

    kind = places.schema["page_key"].dataType.simpleString()
    judged = places.mapInPandas(judge, f"page_key {kind}, host string, path string, rule string, verdict string")
    return judged.withColumnRenamed("page_key", key)
