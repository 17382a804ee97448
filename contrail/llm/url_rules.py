"""Allow and block rules for URLs.

A rule is a regular expression together with literal tokens (runs of letters and
digits) that every URL it fits must contain. Rules are indexed by the one of their
tokens that is rarest among the URLs at hand. A URL's own tokens fetch
its candidate rules, and only those expressions run on it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.storage import stored

ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class UrlRule(NamedTuple):
    name: str
    pattern: str  # searched for in the host, lower-cased, followed by the path
    tokens: tuple[str, ...]  # lower-case; each is a whole token of every URL that the pattern fits
    verdict: str
    rank: int  # the fitting rule of the highest rank wins


def prefix_rule(host: str, path: str, verdict: str) -> UrlRule:
    """Fits a host and its subdomains where the path starts with ``path``; longer rules rank higher."""
    last = len(path) if re.search(r"[^A-Za-z0-9]$", path) else re.search(r"[A-Za-z0-9]*$", path).start()
    tokens = tuple(re.findall("[a-z0-9]+", f"{host}{path[:last]}".lower()))
    return UrlRule(host + path, rf"^([^/]*\.)?{re.escape(host + path)}", tokens, verdict, 1000 + len(host + path))


def phrase_rule(phrase: str, verdict: str = "block") -> UrlRule:
    """Fits URLs that hold the words of ``phrase`` one after the other, with one separator between each two."""
    words = tuple(phrase.lower().split())
    joined = "[^A-Za-z0-9]".join(words)
    return UrlRule(phrase, rf"(?i)(^|[^A-Za-z0-9]){joined}($|[^A-Za-z0-9])", words, verdict, len(phrase))


# Gambling, pharmacy and loan spam, adult pages, link farms and trackers.
UNWANTED = tuple(map(phrase_rule, (
    "casino", "poker", "free bets", "sports betting", "cheap pills", "online pharmacy", "viagra", "payday loans",
    "porn", "xxx", "escorts", "spam farm", "link farm", "ads track", "ad click", "free download crack",
)))


def address_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both are empty if it is null or has no ``://``."""
    part = lambda k: F.coalesce(F.regexp_extract(url, ADDRESS, k), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def judge_urls(pages: DataFrame, rules: Iterable[UrlRule], url_col: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule (name of the winning rule, else null) and verdict added.

    Every different address is judged once, however many rows have it. Columns
    of ``pages`` with the same names are replaced. Rules must have a token.
    """
    spark = pages.sparkSession
    host, path = address_parts(F.col(url_col))
    addresses = pages.select(F.concat(host, path).alias("address")).distinct()
    words = F.array_distinct(F.split(F.translate("address", UPPER, LOWER), "[^a-z0-9]+"))
    tokens = stored(addresses.select("address", F.explode(words).alias("token")).filter("token <> ''"), "url-tokens")
    # As many rows as the caller gave rules, whatever the number of URLs.
    table = F.broadcast(spark.createDataFrame(list(rules), "name string, pattern string, tokens array<string>, verdict string, rank int"))
    needed = table.select("name", "pattern", "verdict", "rank", F.explode("tokens").alias("token"))
    counts = tokens.join(F.broadcast(needed.select("token").distinct()), "token", "left_semi").groupBy("token").count()
    index = needed.join(counts, "token", "left").groupBy("name", "pattern", "verdict", "rank").agg(
        F.min_by("token", F.struct(F.coalesce("count", F.lit(0)), "token")).alias("token"))
    fits = tokens.join(F.broadcast(index), "token").filter(F.rlike("address", F.col("pattern")))
    best = fits.groupBy("address").agg(F.max(F.struct("rank", "name", "verdict")).alias("best of rules"))
    judged = stored(best.withColumnRenamed("address", "judged address"), "url-verdicts")
    found = pages.join(judged, F.concat(host, path) == F.col("judged address"), "left")
    return found.withColumns({
        "host": host, "path": path, "rule": F.col("`best of rules`")["name"],
        "verdict": F.coalesce(F.col("`best of rules`")["verdict"], F.lit(default)),
    }).drop("judged address", "best of rules")
