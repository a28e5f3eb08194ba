"""URL filtering by listed rules, and by association rules mined from what those decide.

Listed rules allow or block a host with its subdomains under a path.  The
pages that they decide are the labels from which FP-growth mines token
combinations that speak for a verdict; the best of these that fits decides
the other pages.
"""

from __future__ import annotations

import json
import math
import string
from collections.abc import Sequence
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelight.plans.tables import table_path

#: (verdict, host and path) of the listed rules.
LISTED = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"), ("block", "com/de/"))
#: Share of the labelled pages that a token combination needs, and share of those with it that have the verdict.
MIN_SUPPORT, MIN_CONFIDENCE = 0.01, 0.6
#: Names whose combinations are listed at once; URLs with more common names are first taken apart by their rarest ones.
MOST_NAMES = 8
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """Host after the first ``://``, its letters A to Z in lower case; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: Column) -> Column:
    """Path after the host, without query and fragment; empty without a host's ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def listed_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Struct ``verdict``, ``rule`` of the longest rule that fits the host or a domain above it and the path's start."""
    found = F.lit(None)
    for verdict, rule in sorted(rules, key=lambda r: len(r[1])):
        domain, _, start = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith("/" + start)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct names in the host and the path, marked by where they stand."""
    named = lambda text, at, mark: F.transform(F.filter(F.split(text, at), lambda t: t != ""), lambda t: F.concat(F.lit(mark), t))
    return F.array_distinct(F.concat(named(host, r"\.", "."), named(path, "/", "/")))


def _transactions(labelled: DataFrame, least: int) -> DataFrame:
    """``items`` to mine from ``tokens`` and ``verdict``, few in each row, in which no combination is lost.

    Pages that share a deep path have a combination for every subset of its
    names.  So a page with many names becomes one row for each name, which
    holds it as found and only the commoner names as open.  A name that all
    pages with the found ones have adds nothing to them and goes, which leaves
    little of a shared path.  Each combination stays in the rows of one found
    part, so it occurs as often as before.
    """
    found, names = F.col("found"), F.col("names")
    rows, parts = labelled.select(F.lit("").alias("found"), F.col("tokens").alias("names"), "verdict"), []
    while True:
        counts = rows.select("found", F.explode(F.array_append(names, "")).alias("name")).groupBy("found", "name").count()
        common: dict[str, dict[str, int]] = {}
        for row in counts.where(F.col("count") >= least).collect():
            common.setdefault(row.found, {})[row.name] = row["count"]
        rising = {key: sorted((name for name in own if name and (not key or own[name] < own[""])), key=lambda name: (own[name], name))
                  for key, own in common.items()}
        order = F.from_json(F.lit(json.dumps(rising)), "map<string,array<string>>")
        rows = rows.withColumn("names", F.array_intersect(order[found], names)).where(names.isNotNull())
        deep = [row.found for row in rows.where(F.size(names) > MOST_NAMES).select("found").distinct().collect()]
        # What is found so far is a combination too, whatever is open.
        parts.append(rows.withColumn("names", F.when(found.isin(deep), F.array().cast("array<string>")).otherwise(names)))
        if not deep:
            break
        apart = F.transform(names, lambda name, at: F.struct(F.concat(found, name, F.lit("#")).alias("found"),
                                                             F.slice(names, at + 2, F.size(names)).alias("names")))
        rows = rows.where(found.isin(deep)).select(F.explode(apart).alias("part"), "verdict").select("part.*", "verdict")
    items = F.concat(F.when(found != "", F.array(found)).otherwise(F.array().cast("array<string>")),
                     F.transform(names, lambda name: F.concat(found, name)), F.array(F.concat(F.lit("="), "verdict")))
    return reduce(DataFrame.union, parts).select(items.alias("items"))


def mine_rules(labelled: DataFrame) -> list[dict]:
    """Association rules from ``tokens`` to ``verdict``, the most reliable first.

    Each has its ``tokens``, ``verdict``, ``confidence`` and ``support``.  A
    rule that fits only where a better one does is left out.  How many there
    are depends on the names that many pages share, not on the number of pages.
    """
    pages = labelled.count()
    least = math.ceil(MIN_SUPPORT * pages)
    transactions = _transactions(labelled, least)
    size = transactions.count()
    if size < max(least, 1):
        return []
    model = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / size, minConfidence=MIN_CONFIDENCE).fit(transactions)
    verdict = F.col("consequent")[0]
    tokens = F.array_remove(F.flatten(F.transform("antecedent", lambda item: F.split(item, "#"))), "")
    rules = model.associationRules.where(verdict.startswith("=")).select(
        F.array_sort(F.array_distinct(tokens)).alias("tokens"), F.substring(verdict, 2, 9).alias("verdict"), "confidence",
        (F.col("support") * size / pages).alias("support"))
    kept: dict[str, list[dict]] = {}
    for row in sorted(rules.collect(), key=lambda r: (-r.confidence, -r.support, r.verdict != "block", len(r.tokens), r.tokens)):
        own = set(row.tokens)
        if not any(own.issuperset(rule["tokens"]) for token in row.tokens for rule in kept.get(token, ())):
            kept.setdefault(row.tokens[0], []).append(row.asDict())
    return [rule for same_start in kept.values() for rule in same_start]


def mined_verdict(tokens: Column, rules: list[dict]) -> Column:
    """Verdict of the most reliable rule whose tokens the URL all has, found by an index of the rules' first tokens."""
    index: dict[str, list[dict]] = {}
    for rule in rules:
        index.setdefault(rule["tokens"][0], []).append(rule)
    entry = "array<struct<confidence:double,support:double,verdict:string,tokens:array<string>>>"
    by_token = F.from_json(F.lit(json.dumps(index)), f"map<string,{entry}>")
    near = F.flatten(F.transform(tokens, lambda token: F.coalesce(by_token[token], F.array().cast(entry))))
    fitting = F.filter(near, lambda rule: F.size(F.array_except(rule.tokens, tokens)) == 0)
    return F.array_max(fitting).verdict


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = LISTED) -> DataFrame:
    """``page_id``, ``host``, ``path``, the listed ``rule`` that fits or null, and the ``verdict`` of every page.

    Pages that no rule of either kind fits get the commoner verdict of the
    listed rules, or ``allow`` if these decide no page.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    host, path = F.col("host"), F.col("path")
    judged = parts.withColumns({"listed": listed_rule(host, path, rules), "tokens": url_tokens(host, path)})
    labelled = judged.where("listed is not null").select("tokens", "listed.verdict")
    counts = {row.verdict: row["count"] for row in labelled.groupBy("verdict").count().collect()}
    usual = max(sorted(counts), key=counts.get, default="allow")
    mined = mined_verdict(F.col("tokens"), mine_rules(labelled)) if counts else F.lit(None)
    return judged.select("page_id", "host", "path", F.col("listed.rule").alias("rule"),
                         F.coalesce("listed.verdict", mined, F.lit(usual)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return judge_urls(spark.read.parquet(table_path(folder, "pages")))
