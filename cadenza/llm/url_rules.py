"""Allow and block rules for URLs, fetched by their rarest token before any pattern runs.

A rule is either a site rule, ``host/path-prefix`` (the host and all its
subdomains, the longest one wins), or a wildcard rule with ``*`` over host and
path.  Every rule is filed under the one of its literal tokens that is rarest
among the URLs at hand.  A URL fetches the rules filed under its own tokens,
and only those are matched as regular expressions, so the cost does not grow
with the number of rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.text import ascii_lower

TOKEN_BREAK = "[^0-9a-z]+"


def _listed(spark: SparkSession, rules: Sequence[tuple[str, str]]) -> DataFrame:
    rows = [F.struct(F.lit(p).alias("rule"), F.lit(v).alias("verdict")) for p, v in dict.fromkeys(rules)]
    return spark.range(1).select(F.inline(F.array(*rows)))


def _literally(text: Column) -> Column:
    """A regular expression that fits just this text."""
    return F.regexp_replace(text, r"([\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F])", r"\\$1")


def _rule_table(rules: DataFrame) -> DataFrame:
    """One row per rule and whole literal token, with the rule's regular expression; an empty token if it has none."""
    rule, site = F.col("rule"), ~F.contains("rule", F.lit("*"))
    host = F.substring_index(rule, "/", 1)
    path = F.substr(rule, F.length(host) + F.lit(1))
    regex = F.when(site, F.concat(
        F.lit(r"^(?:[^/]*\.)?"), _literally(ascii_lower(host)), F.lit("(?=/|$)"), _literally(path)
    )).otherwise(F.concat(F.lit("(?s)^"), F.replace(_literally(rule), F.lit(r"\*"), F.lit(".*")), F.lit("$")))
    bounded = F.concat(F.lit("/"), ascii_lower(rule), F.when(site, "").otherwise("/"))
    # A token counts only if the pattern also fixes what stands on both sides of it.
    tokens = F.regexp_extract_all(bounded, F.lit("(?<=[^0-9a-z*])[0-9a-z]+(?=[^0-9a-z*])"), F.lit(0))
    return rules.where("rule is not null").select(
        "rule", "verdict", site.alias("site"), regex.alias("regex"),
        F.explode(F.when(F.size(tokens) > 0, F.array_distinct(tokens)).otherwise(F.array(F.lit("")))).alias("token"),
    )


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]] | DataFrame, url_col: str = "url", default: str = "allow"
) -> DataFrame:
    """Host, path, deciding rule and verdict of every row's URL.

    ``rules`` is a short list of (rule, verdict), or a table of any size with
    these two columns, such as a public blocklist; its null rules are ignored.

    Returns the input's columns and one struct column ``judged`` with the
    fields ``host, path, rule, pattern, verdict`` (an input column of that name
    is replaced).  ``host`` runs from after the first ``://`` to ``/``, ``?``, ``#``
    or the end, ``path`` from there to ``?``, ``#`` or the end.  A null URL and
    one without ``://`` have an empty host and path.  ``rule`` is the longest
    fitting site rule (ties: the smaller text); without one ``rule`` is null,
    ``pattern`` is the fitting wildcard rule if any, and a URL that nothing
    fits gets ``default``.  Repeated rows are judged alike.  Without rules
    every URL gets ``default``.
    """
    url = pages[url_col]
    rest = F.when(F.contains(url, F.lit("://")), F.substr(url, F.locate("://", url) + F.lit(3))).otherwise(F.lit(""))
    host = F.coalesce(F.regexp_extract(rest, "^[^/?#]*", 0), F.lit(""))
    path = F.coalesce(F.regexp_extract(F.substr(rest, F.length(host) + F.lit(1)), "^[^?#]*", 0), F.lit(""))
    listed = not isinstance(rules, DataFrame)
    if listed and not rules:
        none = F.lit(None).cast("string")
        return pages.withColumn("judged", F.struct(
            ascii_lower(host).alias("host"), path.alias("path"), none.alias("rule"), none.alias("pattern"),
            F.lit(default).alias("verdict"),
        ))

    keys = pages.select(url.alias("_url"), F.concat(ascii_lower(host), path).alias("_key")).where(F.col("_key") != "")
    tokens = keys.select(
        "_url", "_key",
        F.explode(F.array_distinct(F.concat(F.split(ascii_lower("_key"), TOKEN_BREAK), F.array(F.lit(""))))).alias("token"),
    )
    # A list written by hand fits every task; how to join a table is left to its size.
    small = F.broadcast if listed else lambda found: found
    table = _rule_table(_listed(pages.sparkSession, rules) if listed else rules.select("rule", "verdict"))
    seen = tokens.join(small(table.select("token").distinct()), "token").groupBy("token").agg(F.count("*").alias("n"))
    index = (
        small(table).join(seen, "token", "left")
        .groupBy("rule", "verdict", "site", "regex")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token")).alias("rarest"))
        .select("rule", "verdict", "site", "regex", F.col("rarest.token").alias("token"))
    )
    best = (
        tokens.join(small(index), "token")
        .where(F.rlike("_key", F.col("regex")))
        .groupBy("_url")
        .agg(F.min(F.struct(~F.col("site"), -F.length("rule"), "rule", "verdict", "site")).alias("_best"))
    )
    judged = F.struct(
        ascii_lower(host).alias("host"),
        path.alias("path"),
        F.when(F.col("_best.site"), F.col("_best.rule")).alias("rule"),
        F.when(~F.col("_best.site"), F.col("_best.rule")).alias("pattern"),
        F.coalesce("_best.verdict", F.lit(default)).alias("verdict"),
    )
    columns = [pages[c] for c in pages.columns if c != "judged"]
    return pages.join(best, url == best["_url"], "left").select(*columns, judged.alias("judged"))
