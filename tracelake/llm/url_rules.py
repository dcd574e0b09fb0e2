"""Judge URLs by many pattern rules while trying only a few rules on each.

A rule is `host/path`: it fits the host and its subdomains if the path begins with
the rule's path; `*` stands for any characters. Each rule is filed under the token
(run of letters and digits) that must occur whole in every URL it fits and that is
rarest in the URLs at hand. The tokens of a URL fetch the rules filed under them, and
only those run their regular expression. Rules that have no such token are filed
under the empty token, which every URL has.

Among the rules that fit, those without `*` go first, then the longest, then the
first in text order. Host: after the first `://` up to `/`, `?`, `#` or the end, with
A-Z in lower case; path: from there to `?`, `#` or the end. A null URL or one without
`://` has an empty host and path and fits no rule. Rows are kept as they are, repeated
ones too; an empty table gives an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

OUTPUT = ["host", "path", "pattern", "verdict"]


class UrlRule(NamedTuple):
    pattern: str
    action: str


SITE_RULES = [
    UrlRule("net/", "block"),
    UrlRule("example.net/en/", "allow"),
    UrlRule("example.com/de/", "block"),
    UrlRule("org/fr/", "allow"),
]
#: Kinds of hosts and paths that carry no text worth keeping.
JUNK_RULES = [UrlRule(p, "block") for p in (
    "ads-*", "ads.*", "ad-track*", "adult-*", "adult.*", "casino-*", "casino.*", "cheap-pills*", "free-bets*", "spam-*", "spam.*", "*/casino/*", "*/ads/*", "*/doubleclick/*",
)]


def url_host(url: Column) -> Column:
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def _rule_table(spark: SparkSession, rules: list[UrlRule] | DataFrame) -> DataFrame:
    """pattern, action, the regular expression over host and path, and the tokens a fitting URL must have."""
    table = rules
    if isinstance(rules, list):
        listed = F.array(*[F.struct(F.lit(r.pattern).alias("pattern"), F.lit(r.action).alias("action")) for r in rules])
        table = spark.range(1).select(F.inline(listed))
    literal = F.regexp_replace("pattern", r"([.+?^$(){}|\[\]\\])", r"\\$1")
    # The text before `*` and the pattern's end can continue in the URL, so a token there isn't whole.
    whole = F.regexp_extract_all(F.lower("pattern"), F.lit(r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])(?!$)"), F.lit(0))
    return table.select(
        "pattern", "action", F.concat(F.lit(r"(?s)^([^/]*\.)?"), F.replace(literal, F.lit("*"), F.lit(".*")), F.lit(".*$")).alias("regex"),
        F.when(F.size(whole) > 0, F.array_distinct(whole)).otherwise(F.array(F.lit(""))).alias("tokens"),
    )


def judge_urls(pages: DataFrame, url: str = "url", rules: list[UrlRule] | DataFrame = SITE_RULES + JUNK_RULES, default: str = "allow") -> DataFrame:
    """`pages` with host, path, pattern (of the deciding rule, else null) and verdict; input columns of these names are replaced.

    Long lists of rules belong in a table with `pattern` and `action`; short ones can be written here.
    """
    spark = pages.sparkSession
    bounded = F.broadcast if isinstance(rules, list) else lambda df: df
    kept = F.struct(*[F.col(f"`{c}`") for c in pages.columns if c not in OUTPUT])
    split = pages.select(kept.alias("page"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    places = split.select("host", "path").where("host != ''").distinct()
    own = F.array_distinct(F.concat(F.split(F.lower(F.concat("host", "path")), "[^a-z0-9]+"), F.array(F.lit(""))))
    tokens = places.select("host", "path", F.explode(own).alias("token"))

    table = _rule_table(spark, rules)
    offered = table.select("pattern", "action", "regex", F.explode("tokens").alias("token"))
    seen = tokens.join(bounded(offered.select("token").distinct()), "token").groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)), "token"))["token"]
    index = offered.join(seen, "token", "left").groupBy("pattern", "action", "regex").agg(rarest.alias("token"))

    fits = tokens.join(bounded(index), "token").where(F.rlike(F.concat("host", "path"), F.col("regex")))
    order = F.struct(F.col("pattern").contains("*"), -F.length("pattern"), F.col("pattern"))
    judged = fits.groupBy("host", "path").agg(F.min_by(F.struct("pattern", "action"), order).alias("rule"))
    joined = split.join(judged, ["host", "path"], "left")
    return joined.select("page.*", "host", "path", F.col("rule.pattern").alias("pattern"), F.coalesce("rule.action", F.lit(default)).alias("verdict"))
