"""URL filtering with rules indexed by their rarest literal token.

A rule is a regular expression over ``host + path``. Running every rule on
every URL does not scale with the rule list, so each rule is filed under one
word that any URL it matches must contain: the word that fewest URLs have. A
URL then runs only the rules filed under its own words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOKEN = r"[A-Za-z0-9]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RESULT = "rule string, pattern string, verdict string"

#: Host words that mark spam and adult sites.
SPAM_WORDS = ["adult", "casino", "escort", "pills", "porn", "spam", "torrent", "viagra", "warez", "xxx"]


@dataclass(frozen=True)
class Rule:
    """``tokens``: words that every matching URL holds in full; ``weight``: the heaviest match decides."""

    name: str
    regex: str
    verdict: str
    tokens: tuple[str, ...]
    weight: int = 0
    site: bool = False


def site_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for a host, its subdomains and the paths that start with ``path``; the longest one wins."""
    tokens = re.findall(TOKEN, host)
    # the path's last word may go on in the URL, unless something ends it here
    tokens += re.findall(TOKEN + r"(?=[^A-Za-z0-9])", path)
    regex = r"(?:[^/]*\.)?" + re.escape(host) + re.escape(path)
    return Rule(host + path, regex, verdict, tuple(tokens), 1 + len(host + path), True)


def word_rule(word: str, verdict: str = "block") -> Rule:
    """A rule for hosts that hold a word between dots or hyphens."""
    return Rule(word, rf"(?:[^/]*[.-])?{re.escape(word)}(?=[.:/-]|$)", verdict, (word,))


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (ASCII lower case) and path of a URL; both empty without ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://(.*)\z", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"\A([^/?#]*)", 1), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"\A[^/?#]*([^?#]*)", 1)


def index_rules(urls: DataFrame, rules: list[Rule]) -> dict[str, list[Rule]]:
    """File each rule under the one of its words that fewest URLs hold; ``urls`` has ``host`` and ``path``.

    Only the rules' own words are counted, so what reaches the driver is bounded
    by the rule list. Rules without a word are filed under the empty string and run on every URL.
    """
    words = sorted({t for r in rules if len(r.tokens) > 1 for t in r.tokens})
    seen: dict[str, int] = {}
    if words:
        found = F.regexp_extract_all(F.concat("host", "path"), F.lit(f"({TOKEN})"), 1)
        held = F.array_intersect(found, F.array(*map(F.lit, words)))
        seen = {w: n for w, n in urls.select(F.explode(held).alias("w")).groupBy("w").count().collect()}
    index = defaultdict(list)
    for rule in rules:
        index[min(rule.tokens, key=lambda t: (seen.get(t, 0), t), default="")].append(rule)
    return dict(index)


def judge(address: str, index: dict[str, list[Rule]], tokens: re.Pattern, compiled: dict[str, re.Pattern]) -> tuple:
    """The heaviest site rule that fits, else any word rule that fits, else allow."""
    candidates = {r for t in {"", *tokens.findall(address)} for r in index.get(t, ())}
    fits = [r for r in candidates if compiled[r.regex].match(address)]
    site = max((r for r in fits if r.site), key=lambda r: (r.weight, r.name), default=None)
    word = max((r for r in fits if not r.site), key=lambda r: (r.verdict == "block", r.name), default=None)
    verdict = (site or word).verdict if site or word else "allow"
    return site and site.name, word and word.name, verdict


def filter_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Judge every URL: id, host, path, the site rule that decided, a word rule that fits, the verdict.

    Null URLs, URLs without ``://`` and empty hosts match no rule and are allowed. Repeated
    rows are judged alike. Other columns of ``pages`` are not read.
    """
    host, path = host_and_path(F.col(url_col))
    urls = pages.select(F.col(id_col), host.alias("host"), path.alias("path"))
    index = index_rules(urls, rules)
    regexes = {r.regex for r in rules}

    @F.pandas_udf(RESULT)
    def verdicts(addresses: pd.Series) -> pd.DataFrame:
        tokens, compiled = re.compile(TOKEN), {x: re.compile(x) for x in regexes}
        rows = [judge(a, index, tokens, compiled) for a in addresses]
        return pd.DataFrame(rows, columns=["rule", "pattern", "verdict"], dtype=object)

    judged = urls.withColumn("judged", verdicts(F.concat("host", "path")))
    return judged.select(id_col, "host", "path", "judged.*").select(id_col, "host", "path", "rule", "verdict", "pattern")
