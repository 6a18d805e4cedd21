"""Allowing and blocking pages by patterns over their URLs.

A filter list can hold many thousands of patterns, and a crawl billions of URLs,
so no URL is tried against every pattern.  Each pattern is filed under one word
that any URL it fits must hold: of its words, the one that fewest URLs have.  A
URL looks up its own words, and only the patterns found there run as regular
expressions.

Patterns are plain text with three signs:

* ``||`` at the start: what follows begins at the host or at one of its parents,
  so ``||example.org/shop/`` also fits ``www.example.org/shop/1``;
* ``*``: any text;
* ``^``: the end of the URL, or any character but a letter, a digit or one of ``_-.%``.

Other patterns fit anywhere in the address from the host on.  Hosts are compared
in lower case, the rest as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Pages that rarely hold text worth training on: accounts, baskets, searches, printed and shared copies.
PAGE_PATTERNS = [
    ("block", "/login^"), ("block", "/signup^"), ("block", "/cart^"), ("block", "/checkout^"),
    ("block", "/search?"), ("block", "/wp-admin/"), ("block", "/tag/"), ("block", "/feed^"),
    ("block", "?replytocom="), ("block", "&replytocom="), ("block", "?sessionid="), ("block", "&sessionid="),
    ("block", "?print="), ("block", "&print="), ("block", "?share="), ("block", "&share="),
    ("block", "?page=*&ref="), ("allow", "/search/about^"),
]
#: Up to so many patterns are sent to every worker; a longer list is joined by a shuffle.
BROADCAST_PATTERNS = 200_000
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
WORDS = "[A-Za-z0-9]+"
#: Words of a pattern that are whole words of every URL it fits: no open end or ``*`` touches them.
WHOLE_WORDS = "(?<![A-Za-z0-9*])[A-Za-z0-9]+(?![A-Za-z0-9*])"


def rule_table(spark: SparkSession, rules: list[tuple[str, str]]) -> DataFrame:
    """``verdict`` and ``pattern`` of a list of rules."""
    return spark.createDataFrame(rules, "verdict string, pattern string")


def host_of(url: Column) -> Column:
    """What lies between the first ``://`` and the path, in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), CAPITALS, SMALL), F.lit(""))


def after_host(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1), F.lit(""))


def path_of(url: Column) -> Column:
    """What lies between the host and ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(after_host(url), "^[^?#]*", 0)


def pattern_regex(pattern: Column) -> Column:
    """The regular expression that a pattern stands for, over ``//host/path?query``."""
    body = F.regexp_replace(pattern, r"^\|\|", "")
    body = F.regexp_replace(body, r"([^A-Za-z0-9*^])", r"\\$1")
    body = F.replace(body, F.lit("*"), F.lit(".*"))
    body = F.replace(body, F.lit("^"), F.lit(r"(?:[^A-Za-z0-9_.%-]|$)"))
    return F.concat(F.lit("(?s)"), F.when(pattern.startswith("||"), r"^//(?:[^/?#]*\.)?").otherwise(""), body)


def broadcast_if(few: bool, df: DataFrame) -> DataFrame:
    return F.broadcast(df) if few else df


def indexed(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """Every rule with the ``word`` it is filed under, or an empty word where it has none.

    ``addresses`` holds each ``address`` once.  Only words of patterns are counted.
    The result is marked for broadcasting if the rules are few enough.
    """
    few = rules.count() <= BROADCAST_PATTERNS
    # Both open ends of a pattern may continue a word, so they count as ``*``.
    ends = F.when(F.col("pattern").startswith("||"), F.col("pattern")).otherwise(F.concat(F.lit("*"), "pattern"))
    words = rules.select("pattern", F.explode(F.array_distinct(
        F.regexp_extract_all(F.concat(ends, F.lit("*")), F.lit(WHOLE_WORDS), F.lit(0)))).alias("word"))
    counts = (addresses.select(F.explode(F.array_distinct(F.regexp_extract_all("address", F.lit(WORDS), F.lit(0)))).alias("word"))
              .join(broadcast_if(few, words.select("word").distinct()), "word", "left_semi").groupBy("word").count())
    rarest = words.join(counts, "word", "left").groupBy("pattern").agg(
        F.min(F.struct(F.coalesce("count", F.lit(0)).alias("urls"), -F.length("word"), "word")).alias("best"))
    return broadcast_if(few, rules.join(rarest, "pattern", "left").select(
        "verdict", "pattern", F.coalesce("best.word", F.lit("")).alias("word"), pattern_regex(F.col("pattern")).alias("regex")))


def judge(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url") -> DataFrame:
    """All columns of ``pages``, with ``host``, ``path``, ``pattern`` and ``verdict``.

    ``rules`` has the columns ``verdict`` and ``pattern``.  Of the patterns that fit,
    one that names a host comes before others, then the longest decides, then
    the first in the alphabet.  A rule that repeats a pattern with another verdict
    loses to the lower verdict; rules without a pattern count for nothing.

    URLs that no pattern fits get the ``default`` and a null pattern.  So do missing
    URLs and those without ``://``, whose host and path are empty.  Repeated rows each
    get their verdict.  Columns of ``pages`` named like the new ones are replaced.
    """
    rules = rules.where("pattern <> ''").groupBy("pattern").agg(F.min("verdict").alias("verdict"))
    pages = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    # A URL's verdict depends on nothing else, so each different one is judged once.
    addresses = pages.select(F.col(url).alias("address_url")).where("address_url like '%://%'").distinct().select(
        "address_url", F.concat(F.lit("//"), host_of(F.col("address_url")), after_host(F.col("address_url"))).alias("address"))
    index = indexed(rules, addresses)
    # The empty word fetches the patterns that are filed under none.
    looked_up = addresses.select("address_url", "address", F.explode(F.array_distinct(F.concat(
        F.array(F.lit("")), F.regexp_extract_all("address", F.lit(WORDS), F.lit(0))))).alias("word"))
    order = F.struct((~F.col("pattern").startswith("||")).alias("anywhere"), -F.length("pattern"), "pattern", "verdict")
    decided = (looked_up.join(index, "word").where(F.regexp_like("address", F.col("regex")))
               .groupBy("address_url").agg(F.min(order).alias("first"))
               .select("address_url", F.col("first.pattern").alias("pattern"), F.col("first.verdict").alias("verdict")))
    kept = [c for c in pages.columns if c not in ("pattern", "verdict", "address_url")]
    return (pages.select(*kept).join(decided, F.col(url) == F.col("address_url"), "left")
            .select(*kept, "pattern", F.coalesce("verdict", F.lit(default)).alias("verdict")))
