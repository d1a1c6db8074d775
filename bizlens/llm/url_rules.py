"""Allow and block rules for URLs, matched by hashed host suffixes and path prefixes.

Every URL is expanded into the expressions a rule could have (each suffix of its
host with each prefix of its path), the expressions meet the rules in an
equi-join on a short prefix of their digest, and the full digest confirms a match.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (after the first ``://``, A-Z lower-cased) and path; both empty for null or no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def judge_urls(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow", digest_digits: int = 8
) -> DataFrame:
    """``pages`` with host, path, the winning rule (null without one) and its verdict.

    ``rules`` has host, path and verdict.  A rule fits its host and all
    subdomains when the path starts with the rule's; the longest rule wins, among
    equally long ones the longer host, then the verdict that sorts last (block over
    allow).  Pages without a rule get ``default``.  Columns of ``pages`` named
    host, path, rule or verdict are replaced; rules with a null part never fit.
    """
    rule = F.concat("host", "path")
    rules = rules.dropna(subset=["host", "path", "verdict"]).select(
        rule.alias("rule"),
        F.length("host").alias("host_length"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("path_length"),
        "verdict",
        F.sha2(rule, 256).alias("rule_digest"),
    )
    rules = rules.withColumn("digest_prefix", F.substring("rule_digest", 1, digest_digits))
    # Distinct label and character counts: bounded by the longest rule, not by the number of rules.
    shapes = rules.agg(
        F.sort_array(F.collect_set("labels")).alias("labels"), F.sort_array(F.collect_set("path_length")).alias("paths")
    ).first()

    host, path = url_parts(F.col(url))
    pages = pages.withColumns({"host": host, "path": path})
    parts = F.split("host", r"\.")
    suffixes = F.transform(
        F.filter(_numbers(shapes.labels), lambda n: n <= F.size(parts)),
        lambda n: F.array_join(F.slice(parts, F.size(parts) - n + 1, n), "."),
    )
    prefixes = F.transform(
        F.filter(_numbers(shapes.paths), lambda n: n <= F.length("path")), lambda n: F.substring(F.col("path"), F.lit(1), n)
    )
    expressions = F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat(s, p))))
    # A page's verdict depends on its host and path alone, so each pair is judged once.
    judged = (
        pages.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(expressions).alias("expression"))
        .withColumn("digest", F.sha2("expression", 256))
        .withColumn("digest_prefix", F.substring("digest", 1, digest_digits))
        .join(rules, "digest_prefix")
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule"), "host_length", "verdict", "rule")).alias("best"))
        .select("host", "path", F.col("best.rule").alias("rule"), F.col("best.verdict").alias("verdict"))
    )
    return (
        pages.drop("rule", "verdict")
        .join(judged, ["host", "path"], "left")
        .withColumn("verdict", F.coalesce("verdict", F.lit(default)))
    )


def _numbers(values: list[int]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<int>")
