"""URL filters: a list of host and path rules, extended by mined associations.

Pages that a listed rule covers are labelled by it. From them, association rules
are mined: combinations of URL tokens that go with blocked pages. They judge the
pages that no rule covers. Everything runs on Spark's own operators.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.frames import stored
from courtside.operators.lookups import broadcast_lookup, computed_lookup

ALLOW, BLOCK = "allow", "block"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """A verdict on a host with its subdomains, where the path starts with
    ``path``."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end,
    with A-Z in lower case; empty for null and for text without ``://``."""
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), letters, letters.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def listed_rule(rules: list[UrlRule], host: Column, path: Column) -> Column:
    """Name and verdict of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<name:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Sorted distinct tokens of a URL: the words of its host, its top-level
    domain, and the words of its path. Numbers are left out, since they name
    single pages."""
    words = lambda text, kind: F.transform(
        F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: (w != "") & ~w.rlike(r"^\p{N}+$")),
        lambda w: F.concat(F.lit(kind), w))
    top = F.array(F.concat(F.lit("top:"), F.substring_index(host, ".", -1)))
    names = F.regexp_replace(host, r"\.?[^.]*$", "")
    return F.sort_array(F.array_distinct(F.concat(top, words(names, "host:"), words(F.lower(path), "path:"))))


def token_groups(labelled: DataFrame, least: float) -> DataFrame:
    """``token, name`` of the tokens found on at least ``least`` blocked pages.
    Tokens that always occur together share the name of the first: a
    combination with several of them says no more than one with one."""
    sets = labelled.groupBy("tokens").agg(F.count("verdict").alias("n"), F.count_if(F.col("verdict") == BLOCK).alias("b"))
    where = [F.sum(F.pmod(F.xxhash64("tokens", F.lit(i)), F.lit(1 << 40))).alias(f"where_{i}") for i in (0, 1)]
    tokens = (sets.select(F.explode("tokens").alias("token"), "tokens", "n", "b").groupBy("token")
              .agg(F.sum("n").alias("n"), F.sum("b").alias("b"), *where).where(F.col("b") >= least))
    return tokens.select("token", F.min("token").over(Window.partitionBy("n", "where_0", "where_1")).alias("name"))


def named_sets(token_sets: DataFrame, groups: DataFrame) -> DataFrame:
    """The distinct ``tokens`` of ``token_sets`` with the sorted ``names`` of
    their groups; sets without any are left out."""
    return (token_sets.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
            .join(broadcast_lookup(groups), "token").groupBy("tokens").agg(F.sort_array(F.collect_set("name")).alias("names")))


def mine_blocking(sets: DataFrame, least: float, min_confidence: float) -> DataFrame:
    """The token combinations (``antecedent``) that go with blocked pages, from
    distinct sets of ``names`` with their number of pages ``n`` and of blocked
    pages ``b``.

    A combination is a rule if at least ``least`` blocked pages have it and
    ``min_confidence`` of the pages that have it are blocked. Combinations grow
    by one token at a time, whatever their length. Those that are rules do not
    grow, since longer ones judge no further page, nor do those on the same
    pages as without their last token. What is left out is thereby implied by
    a rule that is found.
    """
    confident = F.col("b") / F.col("n") >= min_confidence
    single = stored(sets.select(F.explode("names").alias("token"), "n", "b").groupBy("token")
                    .agg(F.sum("n").alias("n"), F.sum("b").alias("b")), "url-single-tokens")
    rules = [single.where(confident).select(F.array("token").alias("antecedent"))]
    unsure = broadcast_lookup(single.where(~confident).select("token"))
    # ``rest`` are the tokens after the last of ``part``, and ``seen`` the pages that have ``part``
    grown = (sets.select("names", "n", "b", F.explode("names").alias("token")).join(unsure, "token")
             .groupBy("names", "n", "b").agg(F.sort_array(F.collect_set("token")).alias("rest"))
             .select(F.array().cast("array<string>").alias("part"), F.lit(1 << 62).alias("seen"), "rest", "n", "b"))
    while True:
        longer = grown.select("part", "seen", "rest", "n", "b", F.posexplode("rest").alias("i", "token")).select(
            F.concat("part", F.array("token")).alias("part"), "seen",
            F.slice("rest", F.col("i") + 2, F.size("rest")).alias("rest"), "n", "b")
        longer = stored(longer.groupBy("part", "seen", "rest").agg(F.sum("n").alias("n"), F.sum("b").alias("b")), "url-combinations")
        counts = stored(longer.groupBy("part", "seen").agg(F.sum("n").alias("n"), F.sum("b").alias("b"))
                        .where((F.col("b") >= least) & (F.col("n") < F.col("seen"))), "url-counts")
        rules.append(counts.where(confident).select(F.col("part").alias("antecedent")))
        growing = counts.where(~confident).select("part", F.col("n").alias("seen"))
        if growing.isEmpty():
            return reduce(DataFrame.unionByName, rules)
        grown = longer.where(F.size("rest") > 0).drop("seen").join(broadcast_lookup(growing), "part")


def blocked_tokens(token_sets: DataFrame, mined: DataFrame) -> DataFrame:
    """The ``tokens`` that contain a mined combination. The combinations are
    posted in an inverted index under their first token, so each set of tokens
    only meets those that can fit."""
    postings = mined.select(F.col("antecedent")[0].alias("token"), "antecedent")
    met = token_sets.select("tokens", F.explode("tokens").alias("token")).join(broadcast_lookup(postings), "token")
    return met.where(F.size(F.array_except("antecedent", "tokens")) == 0).select("tokens").distinct()


def filter_urls(pages: DataFrame, rules: list[UrlRule], key: str = "page_id", url: str = "url",
                min_support: float = 0.005, min_pages: int = 10, min_confidence: float = 0.9) -> DataFrame:
    """``key, host, path, rule, verdict`` for every page.

    ``rule`` is the longest listed rule that fits, and its verdict stands.
    Other pages have a null rule; they are blocked if their URL contains a
    mined combination, else allowed. Pages are judged by their set of tokens,
    so a host with a third of all pages is judged once. A null or malformed
    URL has an empty host and path and is allowed; repeated rows are judged
    alike. Without pages that a rule covers nothing is mined.
    """
    parts = pages.select(F.col(key).alias("key"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    judged = stored(parts.withColumns({"listed": listed_rule(rules, F.col("host"), F.col("path")),
                                       "tokens": url_tokens(F.col("host"), F.col("path"))}), "urls")
    labelled = judged.where("listed IS NOT NULL").select("tokens", F.col("listed.verdict").alias("verdict"))
    names = [F.col("key").alias(key), "host", "path", F.col("listed.name").alias("rule")]
    if labelled.isEmpty():
        return judged.select(*names, F.lit(ALLOW).alias("verdict"))
    pages_labelled = labelled.count()
    # at least this many blocked pages, less what rounding may add
    least = min(pages_labelled, max(min_support * pages_labelled, min_pages)) - 1e-6
    groups = stored(token_groups(labelled, least), "url-tokens")
    sets = stored(labelled.join(computed_lookup(named_sets(labelled, groups)), "tokens").groupBy("names")
                  .agg(F.count("verdict").alias("n"), F.count_if(F.col("verdict") == BLOCK).alias("b")), "url-labelled-sets")
    mined = mine_blocking(sets, least, min_confidence)
    open_sets = stored(named_sets(judged.where("listed IS NULL AND host <> ''"), groups), "url-sets")
    fitting = blocked_tokens(open_sets.select(F.col("names").alias("tokens")).distinct(), mined)
    blocked = computed_lookup(open_sets.join(fitting.withColumnRenamed("tokens", "names"), "names").select(
        "tokens", F.lit(BLOCK).alias("mined")))
    return judged.join(blocked, "tokens", "left").select(
        *names, F.coalesce("listed.verdict", "mined", F.lit(ALLOW)).alias("verdict"))
