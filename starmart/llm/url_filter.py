"""Allow and block rules for URLs, matched by hashed host and path expressions.

A rule (host, path) fits its host and all subdomains if the URL's path starts
with the rule's path. Each URL is expanded into the host suffixes and path
prefixes that a rule could have. They are joined with the rules on a short hash
prefix; the full digest confirms a hit, and the longest rule wins.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import staged


def url_host(url: str) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, with A-Z in lower case; empty if there is none."""
    host = F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def url_path(url: str) -> Column:
    """What follows the host up to `?` or `#`; empty if there is no `://`."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: str) -> Column:
    at = F.instr(F.col(url), "://")
    return F.when(at > 0, F.col(url).substr(at + 3, F.length(url))).otherwise(F.lit(""))


def _digest(host: Column, path: Column) -> dict[str, Column]:
    full = F.sha2(F.concat(host, F.lit("\n"), path), 256)
    return {"digest": full, "short": F.substring(full, 1, 8)}


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add `host`, `path`, `rule` (null if none fits) and `verdict` to every row.

    `rules` has the columns host, path and action (allow or block). Of several
    fitting rules the longest host plus path wins, then the longer host, then
    block. URLs without a fitting rule get `default`. Repeated rows are judged alike.
    """
    directory = F.regexp_extract("path", "^(.*/)?", 0)
    rules = rules.where("host is not null and path is not null and action is not null").withColumns(_digest(F.col("host"), F.col("path")))
    most = rules.agg(
        F.max(F.size(F.split("host", r"\."))), F.max(F.length(F.regexp_replace("path", "[^/]", ""))), F.collect_set(F.length("path") - F.length(directory))
    ).first()
    labels_most, depth_most, tails = most[0] or 0, most[1] or 0, sorted(most[2])  # a rule's last path part is no longer than a URL
    judged = pages.withColumns({"host": url_host(url), "path": url_path(url)})
    places = judged.select("host", "path").where("host <> ''").distinct()
    labels, depth = F.split("host", r"\."), F.length(F.regexp_replace("path", "[^/]", ""))
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max(1, labels_most)))), lambda n: F.array_join(F.slice(labels, -n, n), "."))
    prefixes = F.transform(F.sequence(F.lit(0), F.least(depth, F.lit(depth_most))), lambda n: F.when(n == 0, 0).otherwise(F.length(F.call_function("substring_index", F.col("path"), F.lit("/"), n)) + 1))
    lengths = F.filter(F.flatten(F.transform(prefixes, lambda p: F.transform(F.array(*[F.lit(t) for t in tails or [0]]), lambda t: p + t))), lambda n: n <= F.length("path"))
    expressions = places.select("host", "path", F.explode(hosts).alias("rule_host"), lengths.alias("lengths"))
    expressions = expressions.select("host", "path", "rule_host", F.explode(F.array_distinct("lengths")).alias("n"))
    expressions = expressions.withColumns(_digest(F.col("rule_host"), F.col("path").substr(F.lit(1), F.col("n"))))
    own = rules.select("short", F.col("digest").alias("rule_digest"), "action", F.concat("host", "path").alias("rule"), F.length("host").alias("host_length"))
    hits = expressions.join(own, "short").where("digest = rule_digest")
    rank = F.struct(F.length("rule"), "host_length", F.col("action") == "block")
    decided = staged(hits.groupBy("host", "path").agg(F.max_by(F.struct("rule", "action"), rank).alias("best")), "url-rules")
    old = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("host", "path", "rule", "verdict")]
    return judged.join(decided, ["host", "path"], "left").select(*old, "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.action", F.lit(default)).alias("verdict"))
