"""URL filter: split run-together host and path names into words, and score the words with naive Bayes."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm.tables import written

# Example names of sites as their words, one site each: those to block, then those to allow.
BLOCKED_SITES = (
    "malware host", "phishing bank login", "escort girls", "torrent movies", "casino bonus", "online casino", "buy pills online",
    "sex cams", "free porn videos", "adult dating", "hot singles", "payday loans", "fast cash loans", "click ads",
    "ad server", "track clicks", "link farm", "seo links cheap", "win free prizes", "slots jackpot", "poker bets",
    "replica watches", "cheap viagra", "weight loss pills", "crack keygen", "free download warez", "pop under ads",
    "spam mail blast", "gambling odds", "xxx tube",
)
ALLOWED_SITES = (
    "city library", "daily news", "science journal", "open courses", "university press", "weather report",
    "cooking recipes", "garden blog", "history museum", "travel guide", "health service", "public school",
    "research institute", "music review", "photo club", "book shop", "local sports", "developer docs", "wiki help",
    "art gallery", "bike repair", "family doctor", "language lessons", "film archive", "free software", "online maps",
    "train times", "job board", "math forum", "nature park",
)
LONGEST_WORD = 24
_NAME = r"[a-z]+"


@dataclass
class SiteModel:
    """Log-odds of blocking for each known word, and those of a site without known words."""

    words: dict[str, float]
    prior: float


def learn_sites(blocked: Sequence[str] = BLOCKED_SITES, allowed: Sequence[str] = ALLOWED_SITES) -> SiteModel:
    """Multinomial naive Bayes over the words of example sites, with one added to every count."""
    bad, good = (Counter(word for site in sites for word in site.split()) for sites in (blocked, allowed))
    known = bad | good
    bad_total, good_total = bad.total() + len(known), good.total() + len(known)
    odds = {word: math.log((bad[word] + 1) / bad_total) - math.log((good[word] + 1) / good_total) for word in known}
    return SiteModel(odds, math.log(len(blocked) / len(allowed)))


def segment(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The most probable split of ``name`` into words of up to ``LONGEST_WORD`` letters under their unigram counts
    (Viterbi).

    A run of letters that is no word costs ten times more with each letter, so known words win where they fit.
    """
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        choices = []
        for start in range(max(0, end - LONGEST_WORD), end):
            count = counts.get(name[start:end])
            cost = math.log(total / count) if count else math.log(total) + (end - start) * math.log(10)
            choices.append((best[start][0] + cost, start))
        best.append(min(choices))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL; both empty if it is null or has no ``://``."""
    url = F.coalesce(url, F.lit(""))
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.regexp_extract(url, pattern, 1), upper, upper.lower()), F.regexp_extract(url, pattern, 2)


def fitting_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``; null if none does.

    A rule is a host, a slash and the start of a path, with the verdict for that host and all its subdomains.
    """
    fitting = []
    for rule, verdict in rules:
        rule_host, slash, rule_path = rule.partition("/")
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(slash + rule_path)
        fitting.append(F.when(fits, F.struct(F.lit(len(rule)), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.array_max(F.array(*fitting)) if fitting else F.lit(None).cast("struct<length:int,rule:string,verdict:string>")


def _name_odds(names: DataFrame, corpus_words: DataFrame, model: SiteModel) -> DataFrame:
    """(name, odds): each distinct name's summed word log-odds, after its split into words.

    Every part of a name looks up its corpus count by a join, so no task needs the whole vocabulary.
    """
    total = (corpus_words.agg(F.sum("count")).first()[0] or 0) + len(model.words)

    @F.pandas_udf("double")
    def odds(name: pd.Series, parts: pd.Series) -> pd.Series:
        def score(name: str, parts) -> float:
            counts = dict.fromkeys(model.words, max(1, total // 10_000)) | {part["part"]: part["count"] for part in parts}
            return sum(model.words.get(word, 0.0) for word in segment(name, counts, total))

        return pd.Series([score(n, p) for n, p in zip(name, parts)], dtype="float64")

    starts = F.explode(F.sequence(F.lit(1), F.length("name"))).alias("start")
    lengths = F.explode(F.sequence(F.lit(1), F.least(F.length("name") - F.col("start") + 1, F.lit(LONGEST_WORD))))
    parts = names.select("name", starts).select("name", "start", lengths.alias("length"))
    parts = parts.select("name", F.col("name").substr(F.col("start"), F.col("length")).alias("part")).distinct()
    known = parts.join(corpus_words.withColumnRenamed("word", "part"), "part", "left")
    known = known.groupBy("name").agg(F.collect_list(F.when(F.col("count").isNotNull(), F.struct("part", "count"))).alias("parts"))
    return known.select("name", odds("name", "parts").alias("odds"))


def judge_urls(
    pages: DataFrame, corpus_words: DataFrame, model: SiteModel, rules: Sequence[tuple[str, str]] = (), url_col: str = "url",
) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``verdict`` (allow or block) and ``block_odds``.

    The longest fitting rule decides. Without one, the names in host and path are split into words with the unigram
    counts of ``corpus_words`` (word, count), and the URL is blocked if its words' log-odds sum to over zero. Names are
    split and scored once each, however many URLs hold them; digits count for nothing. A null URL, or one without
    ``://``, has an empty host and path, no odds beyond the prior, and is allowed. Repeated rows stay; columns that
    have the new names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict", "block_odds")
    host, path = host_and_path(F.col(url_col))
    pages = pages.withColumn("host", host).withColumn("path", path)
    site = F.concat_ws("/", "host", "path")
    sites = pages.select(site.alias("_site")).distinct()
    names = sites.select("_site", F.explode(F.regexp_extract_all(F.lower("_site"), F.lit(f"({_NAME})"), 1)).alias("name"))
    name_odds = written(_name_odds(names.select("name").distinct(), corpus_words, model), "name-odds")
    site_odds = names.join(name_odds, "name").groupBy("_site").agg(F.sum("odds").alias("_odds"))
    judged = pages.withColumn("_site", site).join(site_odds, "_site", "left").drop("_site")
    judged = judged.withColumn("block_odds", F.coalesce("_odds", F.lit(0.0)) + model.prior).drop("_odds")
    ruled = fitting_rule(F.col("host"), F.col("path"), rules)
    scored = F.when(F.col("block_odds") > 1e-9, "block").otherwise("allow")
    return judged.withColumn("rule", ruled["rule"]).withColumn("verdict", F.coalesce(ruled["verdict"], scored))


def page_words(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """(word, count) of the visible text of web pages, lower-cased letters a-z only, for words of up to ``LONGEST_WORD``
    letters: longer ones can't be part of a split."""
    text = F.regexp_replace(html_col, r"(?s)<(script|style)\b.*?</\1>|<[^>]*>", " ")
    words = pages.select(F.explode(F.regexp_extract_all(F.lower(text), F.lit(f"({_NAME})"), 1)).alias("word"))
    return words.where(F.length("word") <= LONGEST_WORD).groupBy("word").agg(F.count("*").alias("count"))
