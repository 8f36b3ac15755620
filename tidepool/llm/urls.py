"""Judging URLs by a rule list, and by association rules mined from what the list decides.

A rule list never covers all hosts. The URLs that it does decide are labelled examples: frequent
combinations of their tokens that nearly always go with one verdict become rules of their own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.llm.tables import store

ALLOW, BLOCK = "allow", "block"

#: Verdict, and host with path prefix. A rule holds for the host and all its subdomains.
RULES = ((BLOCK, "net/"), (ALLOW, "example.net/en/"), (BLOCK, "example.com/de/"), (ALLOW, "org/fr/"))

#: Marks verdicts among the tokens; no token of a URL contains it.
_MARK = "="


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/ ? #``, with ``A``-``Z`` in lower case; else empty."""
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``? #``; else empty."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def _listed(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as ``struct<verdict, rule>``, or null."""
    found = F.lit(None).cast("struct<verdict: string, rule: string>")
    for verdict, rule in sorted(rules, key=lambda r: (len(r[1]), r[1])):
        host, _, path = rule.partition("/")
        fits = (F.concat(F.lit("."), "host").endswith("." + host)) & F.col("path").startswith("/" + path)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(rule).alias("rule"))).otherwise(found)
    return found


def _tokens() -> Column:
    """Distinct parts of host and path between punctuation, sorted, without numbers."""
    parts = F.split(F.concat_ws("/", "host", "path"), r"[^\p{L}\p{N}]+")
    return F.array_sort(F.array_distinct(F.filter(parts, lambda p: p.rlike(r"\p{L}"))))


def mine_rules(examples: DataFrame, min_support: float, min_confidence: float, min_sets: int = 3
               ) -> tuple[DataFrame, DataFrame]:
    """Token combinations that foretell a verdict, and which tokens stand for each other in them.

    ``examples`` has ``tokens`` and ``verdict``. A site that repeats the same tokens counts once, and a combination needs
    at least ``min_sets`` different sets of tokens, so no single URL makes all its combinations frequent. Tokens that occur
    in the same sets are one item for the same reason: any of them foretells what all do.

    Returns ``token, item`` of the frequent tokens, and rules as ``item`` (the rarest), ``together`` (all items), ``verdict,
    confidence, support``.
    """
    sets = store(examples.select("tokens", "verdict").distinct().withColumn("row", F.monotonically_increasing_id()), "url-sets")
    count = max(1, sets.count())
    least = min(1.0, max(min_support, min_sets / count))
    tokens = sets.select("row", "verdict", F.explode("tokens").alias("token"))
    where = tokens.groupBy("token").agg(F.count("*").alias("freq"), F.bit_xor(F.xxhash64("row")).alias("a"),
                                        F.bit_xor(F.xxhash64("row", F.lit(1))).alias("b"))
    same = where.where(F.col("freq") >= least * count - 0.5).groupBy("freq", "a", "b").agg(F.collect_list("token").alias("token"))
    items = store(same.select(F.explode("token").alias("token"), F.array_min("token").alias("item"), "freq"), "url-items")
    baskets = tokens.join(items, "token").groupBy("row", "verdict").agg(F.collect_set("item").alias("items"))
    model = FPGrowth(minSupport=least, minConfidence=min_confidence).fit(
        baskets.select(F.concat("items", F.array(F.concat(F.lit(_MARK), "verdict"))).alias("items")))
    # Sets without a frequent token aren't in the baskets, but they count.
    whole = baskets.count() / count
    rules = model.associationRules.where(F.col("consequent")[0].startswith(_MARK)).select(
        F.array_sort("antecedent").alias("together"), F.substring(F.col("consequent")[0], 2, 100).alias("verdict"),
        "confidence", (F.col("support") * whole).alias("support")).where(F.col("support") >= least - 0.5 / count)
    filed = rules.withColumn("item", F.explode("together")).join(items.select("item", "freq").distinct(), "item")
    return items.select("token", "item"), filed.groupBy("together", "verdict", "confidence", "support").agg(
        F.min(F.struct("freq", "item"))["item"].alias("item"))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, min_support: float = 0.002,
               min_confidence: float = 0.9) -> DataFrame:
    """A verdict for every page's URL.

    The longest rule of the list that fits decides. For all other URLs, the mined combination with the
    highest confidence does (then the highest support); without one, the URL is allowed.
    ``min_support`` is a share of the different sets of tokens among the URLs that the list decides.

    Returns one row per page: ``page_id, host, path, rule`` (null if the list doesn't decide),
    ``verdict``, and the mined combination that decided as ``together`` with its ``confidence``. A missing
    URL, or one without ``://``, has an empty host and path and is allowed.
    """
    parts = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    parts = parts.withColumns({"listed": _listed(rules), "tokens": _tokens()})
    items, mined = mine_rules(parts.where("listed IS NOT NULL").select("tokens", "listed.verdict"), min_support,
                              min_confidence)
    # Sites repeat their tokens: each distinct set is matched once.
    open_rows = parts.where("listed IS NULL")
    sets = open_rows.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token")).join(
        items, "token").groupBy("tokens").agg(F.collect_list(F.struct("token", "item")).alias("held"))
    fitting = sets.withColumn("item", F.explode(F.array_distinct("held.item"))).join(mined, "item").where(
        F.size(F.array_except("together", "held.item")) == 0)
    tokens = F.array_sort(F.transform(F.filter("held", lambda h: F.array_contains("together", h["item"])), lambda h: h["token"]))
    best = fitting.groupBy("tokens").agg(
        F.max(F.struct("confidence", "support", "verdict", tokens.alias("together"))).alias("mined"))
    columns = ["page_id", "host", "path"]
    judged = open_rows.join(best, "tokens", "left").select(
        *columns, F.lit(None).cast("string").alias("rule"), F.coalesce("mined.verdict", F.lit(ALLOW)).alias("verdict"),
        "mined.together", "mined.confidence")
    # URLs that the list decides need no join.
    decided = parts.where("listed IS NOT NULL").select(
        *columns, "listed.rule", "listed.verdict", F.lit(None).cast("array<string>").alias("together"),
        F.lit(None).cast("double").alias("confidence"))
    return decided.union(judged)
