"""Allowing and blocking pages by their address.

Site rules name a host (with its subdomains) and the start of a path; the
longest that fits decides. Addresses that no site rule knows are judged by
pattern rules. Each pattern is filed under one of its literal tokens, the one
that the table's addresses hold least often; an address looks up only the rules
filed under its own tokens, and only those run their regular expression.

Pattern syntax: ``*`` stands for anything, ``^`` for a separator (no letter or
digit) or the end, ``||`` at the start for the start of a host or of one of its
parent domains, whose ``^`` is the end of the host. A leading ``@@`` makes an exception, which lifts any block.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from importlib.resources import files

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barspark.llm.common import ascii_lower, literal_table

PATTERN_FILE = files(__package__) / "url_patterns.txt"


def read_patterns(text: str) -> list[str]:
    """The patterns of a rule list, one a line; empty lines and remarks, which start with ``!``, are left out."""
    lines = map(str.strip, text.splitlines())
    return [line for line in lines if line and not line.startswith("!")]


def _pattern_row(number: int, pattern: str) -> dict:
    """A pattern's regular expression and the tokens that every address it fits must hold."""
    allow = pattern.startswith("@@")
    body = pattern.removeprefix("@@").lower()
    host = body.startswith("||")
    body = body.removeprefix("||")
    separator, regex = "(?:[:/?#]|$)" if host else "(?:[^a-z0-9]|$)", ""
    for char in body:
        regex += ".*" if char == "*" else separator if char == "^" else re.escape(char)
        if char == "^":
            separator = "(?:[^a-z0-9]|$)"
    regex = (r"^[^:/?#]*://(?:[^/?#]*\.)?" if host else "") + regex
    # A token is certain only if the pattern also fixes what stands on both of its sides.
    bounded = ("|" if host else "*") + body + "*"
    tokens = re.findall(r"(?<![a-z0-9*])[a-z0-9]+(?![a-z0-9*])", bounded)
    return {"rule_no": number, "regex": "(?s)" + regex, "verdict": "allow" if allow else "block", "tokens": tokens}


def filter_urls(pages: DataFrame, site_rules: Sequence[tuple[str, str, str]],
                patterns: Sequence[str] | None = None) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url).

    ``site_rules`` are (verdict, host, path); ``patterns`` are those of
    ``url_patterns.txt`` unless given. Returns page_id, url, host, path,
    rule (host and path of the deciding site rule, else null) and verdict.
    Addresses that are null or have no ``://`` have an empty host and path; they
    and all that no rule fits are allowed. Of site rules of equal length the one
    that sorts last decides. Equal rows are judged alike, an empty table gives no rows.
    """
    spark = pages.sparkSession
    patterns = read_patterns(PATTERN_FILE.read_text()) if patterns is None else patterns
    address = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    urls = pages.select("url").where("url is not null").distinct().select(
        "url", ascii_lower(F.regexp_extract("url", address, 1)).alias("host"),
        F.regexp_extract("url", address, 2).alias("path"), ascii_lower(F.col("url")).alias("low"))

    tokens = F.array_distinct(F.regexp_extract_all("low", F.lit("[a-z0-9]+"), F.lit(0)))
    filed = _file_patterns(spark, urls.select(F.explode(tokens).alias("token")), patterns)
    sites = literal_table(spark, [{"filed_under": "." + h, "starts": p, "verdict": v, "rule": h + p}
                                  for v, h, p in site_rules],
                          "filed_under string, starts string, verdict string, rule string")
    index = filed.unionByName(sites, allowMissingColumns=True)

    # A host's parent domains, no longer than the longest host of a rule.
    depth = max((h.count(".") + 1 for _, h, _ in site_rules), default=1)
    labels = F.split("host", r"\.")
    domains = [F.concat(F.lit("."), F.array_join(F.slice(labels, -n, n), ".")) for n in range(1, depth + 1)]
    domains = [F.when(F.size(labels) >= n, d) for n, d in enumerate(domains, 1)]
    keys = F.array_compact(F.array_distinct(F.concat(tokens, F.array(F.lit(""), *domains))))
    tried = urls.withColumn("filed_under", F.explode(keys)).join(index, "filed_under")
    site_fits = F.col("rule").isNotNull() & F.startswith("path", "starts")
    fits = F.col("regex").isNotNull() & F.expr("low rlike regex")
    judged = tried.groupBy("url").agg(
        F.max(F.when(site_fits, F.struct(F.length("rule").alias("n"), "rule", "verdict"))).alias("site"),
        F.max(F.when(fits, F.col("verdict") == "block")).alias("blocked"),
        F.max(F.when(fits, F.col("verdict") == "allow")).alias("excepted"))

    by_pattern = F.when(F.col("blocked") & ~F.col("excepted"), "block").otherwise("allow")
    return (pages.select("page_id", "url").join(judged, "url", "left")
            .select("page_id", "url",
                    F.coalesce(ascii_lower(F.regexp_extract("url", address, 1)), F.lit("")).alias("host"),
                    F.coalesce(F.regexp_extract("url", address, 2), F.lit("")).alias("path"),
                    F.col("site.rule").alias("rule"), F.coalesce("site.verdict", by_pattern).alias("verdict")))


def _file_patterns(spark, url_tokens: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Each pattern with the token it is filed under: its rarest, or '' (looked up by all) if it has none."""
    rules = literal_table(spark, [_pattern_row(i, p) for i, p in enumerate(patterns)],
                          "rule_no int, regex string, verdict string, tokens array<string>")
    own = rules.select("rule_no", F.explode("tokens").alias("token"))
    seen = url_tokens.join(own.select("token").distinct(), "token", "left_semi").groupBy("token").count()
    rarest = (own.join(seen, "token", "left")
              .groupBy("rule_no").agg(F.min(F.struct(F.coalesce("count", F.lit(0)), "token"))["token"].alias("token")))
    return rules.join(rarest, "rule_no", "left").select(
        F.coalesce("token", F.lit("")).alias("filed_under"), "regex", "verdict")
