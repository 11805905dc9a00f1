"""URL allowlist and blocklist filtering by host and path rules, using only DataFrame operations.

Each URL is expanded into a few candidate expressions: every host suffix combined with every path
prefix. Candidates are equi-joined to the rules on a prefix of their SHA-256 digests. The full digest
then confirms each match, and the longest matching rule determines the verdict. The cost per URL
depends on the number of distinct rule lengths, not on the number of rules.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayframe.llm.columns import column, sanitise_text
from stayframe.operators.skew import KeyCounts
from stayframe.workspace import fits_broadcast, materialize_with_metrics

RULE_SCHEMA = "verdict string, host string, path string"
VERDICTS = ("allow", "block")

# Per-rule overhead in a broadcast table, excluding the rule's text.
_BYTES_PER_RULE = 160


def url_host(url: Column) -> Column:
    """Extract the host and any port: from the first `://` up to `/`, `?`, `#` or the end, with A-Z lower-cased."""
    return _lower_ascii(F.regexp_extract(sanitise_text(url), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path: everything after the host up to `?`, `#` or the end."""
    return F.regexp_extract(sanitise_text(url), "://[^/?#]*([^?#]*)", 1)


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    *,
    default: str = "allow",
    prefix_bytes: int = 4,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Return the id, `host`, `path`, matched `rule` and `verdict` for each row of `pages`.

    `rules` must follow `RULE_SCHEMA`. A rule matches its host and all subdomains if the URL's path starts
    with the rule's path. The longest match wins; ties are broken by block over allow, and then by the
    longer host. If no rule matches, `rule` is null and the verdict is `default`.

    A null URL, or one without `://`, has an empty host and path. Null ids and duplicate rows are
    preserved and evaluated normally. A rule without a host is ignored, a rule without a path matches
    every path, and an unknown verdict raises `ValueError`.
    """
    if default not in VERDICTS or not 1 <= prefix_bytes <= 7:
        raise ValueError(
            f"default must be one of {VERDICTS}, and prefix_bytes from 1 to 7."
        )
    hashed_rules, metrics = _materialise_rules(rules)
    rules_by_prefix = hashed_rules.groupBy(_digest_prefix(prefix_bytes)).agg(
        F.collect_list(F.struct("digest", "ranked")).alias("rules")
    )

    url = column(url_col)
    candidates = (
        pages.select(
            column(id_col).alias("page"),
            url_host(url).alias("host"),
            url_path(url).alias("path"),
        )
        .select(
            "*",
            F.posexplode_outer(
                _candidate_digests(metrics["depths"], metrics["lengths"])
            ).alias("number", "digest"),
        )
        .select("*", _digest_prefix(prefix_bytes))
    )
    if fits_broadcast(pages.sparkSession, metrics["size_bytes"] or 0):
        joined = candidates.join(F.broadcast(rules_by_prefix), "prefix", "left")
    else:
        key_counts = KeyCounts.of(candidates, ["prefix"])
        joined = key_counts.join(
            candidates, rules_by_prefix, F.struct("page", "host", "path"), "left"
        )

    matched_rule = F.get(
        F.filter("rules", lambda rule: rule["digest"] == F.col("digest")), 0
    )["ranked"]
    is_first_candidate = F.coalesce("number", F.lit(0)) == 0
    return (
        joined.select(
            "page",
            "host",
            "path",
            matched_rule.alias("ranked"),
            is_first_candidate.alias("first"),
        )
        .groupBy("page", "host", "path")
        .agg(F.max("ranked").alias("winner"), F.count_if("first").alias("copies"))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(
            F.col("page").alias(id_col),
            "host",
            "path",
            "winner.rule",
            F.coalesce("winner.verdict", F.lit(default)).alias("verdict"),
        )
    )


def _materialise_rules(rules: DataFrame) -> tuple[DataFrame, dict]:
    """Deduplicate, hash and validate the rules.

    Returns one row per host and path with its `digest` and `ranked` precedence struct, along with
    metrics: the distinct host depths and path lengths, and the estimated size in bytes.
    """
    host = _lower_ascii(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    rule = F.concat("host", "path")
    depth = _host_depth(F.col("host"))
    # Structs compare field by field, and "block" sorts after "allow".
    precedence = F.struct(
        F.length(rule).alias("length"),
        "verdict",
        depth.alias("depth"),
        rule.alias("rule"),
    )
    distinct_rules = (
        rules.filter(F.length("host") > 0)
        .groupBy(host.alias("host"), path.alias("path"))
        .agg(
            F.max("verdict").alias("verdict"),
            F.every(sanitise_text(F.col("verdict")).isin(*VERDICTS)).alias("valid"),
        )
    )
    hashed_rules, metrics = materialize_with_metrics(
        distinct_rules.select(
            _digest(F.col("host"), F.col("path")).alias("digest"),
            precedence.alias("ranked"),
            "path",
            "valid",
        ),
        F.collect_set("ranked.depth").alias("depths"),
        F.collect_set(F.length("path")).alias("lengths"),
        F.sum(F.octet_length("ranked.rule") + _BYTES_PER_RULE).alias("size_bytes"),
        F.count_if(~F.col("valid")).alias("invalid"),
    )
    if metrics["invalid"]:
        raise ValueError(
            f"{metrics['invalid']} URL rules have a verdict other than {VERDICTS}."
        )
    return hashed_rules, metrics


def _candidate_digests(depths: list[int], lengths: list[int]) -> Column:
    """Hash every combination of a host suffix of `depths` labels and a path prefix of `lengths` characters."""
    host, path = F.col("host"), F.col("path")

    def values_up_to(values: list[int], limit: Column) -> Column:
        return F.filter(
            F.lit(sorted(values)).cast("array<int>"), lambda value: value <= limit
        )

    def digests_for_depth(depth: Column) -> Column:
        suffix = F.call_function("substring_index", host, F.lit("."), -depth)
        return F.transform(
            values_up_to(lengths, F.length(path)),
            lambda length: _digest(suffix, F.left(path, length)),
        )

    return F.flatten(
        F.transform(values_up_to(depths, _host_depth(host)), digests_for_depth)
    )


def _digest(host: Column, path: Column) -> Column:
    # "#" never appears in a URL's host or path, so it is an unambiguous separator.
    return F.unhex(F.sha2(F.concat(host, F.lit("#"), path), 256))


def _digest_prefix(prefix_bytes: int) -> Column:
    """Return the join key: the leading bytes of `digest` as a long, or -1 if the URL is too short for any rule."""
    prefix = F.conv(F.hex(F.substring("digest", 1, prefix_bytes)), 16, 10).cast("long")
    return F.coalesce(prefix, F.lit(-1)).alias("prefix")


def _host_depth(host: Column) -> Column:
    return F.regexp_count(host, F.lit(r"\.")) + 1


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
