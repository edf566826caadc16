"""Filter pages with allow and block rules on URL hosts and paths.

A blocklist can have as many rules as a crawl has sites, so it uses a shuffle join rather than a
broadcast. Reversing a host's labels makes each parent domain a prefix: `com.example.www.` starts
with `com.`. One `prefix_join` finds each URL's domains that have rules, and a second finds the
longest matching path prefix within each of those domains.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barvault.llm.documents import digest, exclude_rows
from barvault.llm.prefix_join import prefix_join
from barvault.llm.url_spelling import (
    normal_escapes,
    normal_host,
    normal_path,
    apply_normalizer,
)
from barvault.llm.workspace import workspace
from barvault.operators.joins import splittable_join
from barvault.scratch import ScratchTables

ALLOW, BLOCK = "allow", "block"
_AFTER_SCHEME = "://([^/?#]*+)([^?#]*+)"


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, normalize: bool = False
) -> DataFrame:
    """Return `page_id`, `host`, `path`, `rule` and `verdict` for each page (`page_id`, `url`).

    The host runs from the first `://` to the next `/`, `?` or `#`, and is ASCII-lowercased. The
    path follows it, up to `?` or `#`. A row of `rules` (`host`, `path`, `verdict`) matches its host
    and all subdomains by path prefix. The longest match (host plus path) takes precedence, with
    ties broken by the longer host. If no rule matches, `rule` is null and the verdict is `default`.

    With `normalize`, URLs and rules are compared and returned in normalized form (see
    `url_spelling`), so ports, userinfo, percent-encoding and `..` cannot bypass a rule. An empty
    path then becomes `/`.

    A null URL, or one without `://`, has an empty host and path. Long URLs are not truncated. Null
    ids and duplicate pages are preserved. A rule with a null path matches all paths, and one with a
    null host matches nothing. Any verdict other than `allow` blocks, as does a rule listed with
    conflicting verdicts. Other columns are ignored. Either input may be empty.
    """
    verdict = F.coalesce("verdict", F.lit(_validate_verdict(default))).alias("verdict")
    host, path = _parse_host_and_path(normalize)
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    keyed = urls.withColumn("key", _key(F.col("host"), F.col("path")))
    with workspace(pages.sparkSession) as scratch:
        matches = scratch.result(
            _match_rules(keyed, _canonicalize_rules(rules, normalize), scratch)
        )
    # Both sides grow with the crawl, so use a sort-merge join rather than a broadcast.
    classified = splittable_join(keyed, matches.hint("merge"), ["key"], "left")
    return classified.select("page_id", "host", "path", "rule", verdict)


def drop_blocked(
    pages: DataFrame, rules: DataFrame, normalize: bool = False
) -> DataFrame:
    """Drop pages blocked by a rule, keeping all columns. See `classify_urls` for matching."""
    key = _key(*_parse_host_and_path(normalize))
    with workspace(pages.sparkSession) as scratch:
        matches = _match_rules(
            pages.select(key.alias("key")),
            _canonicalize_rules(rules, normalize),
            scratch,
        )
        blocked = matches.filter(F.col("verdict") == BLOCK)
        blocked_keys = scratch.result(
            blocked.select(digest(F.col("key")).alias("row_key"))
        )
    return exclude_rows(pages, blocked_keys, digest(key))


def _validate_verdict(verdict: str) -> str:
    if verdict not in (ALLOW, BLOCK):
        raise ValueError(f"the default must be {ALLOW!r} or {BLOCK!r}")
    return verdict


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _parse_host_and_path(normalize: bool) -> tuple[Column, Column]:
    """Extract the host and path from the `url` column."""
    url = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(url, _AFTER_SCHEME, group) for group in (1, 2))
    if normalize:
        return apply_normalizer(host, normal_host), apply_normalizer(path, normal_path)
    return _ascii_lower(host), path


def _key(host: Column, path: Column) -> Column:
    """Build the join key `com.example.www.?/path`. Hosts and paths never contain `?` or `#`."""
    return F.concat(
        F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit(".?"), path
    )


def _extract_domain(key: str) -> Column:
    return F.substring_index(key, "?", 1)


def _extract_path(key: Column | str) -> Column:
    return F.substring_index(key, "?", -1)


def _canonicalize_rules(rules: DataFrame, normalize: bool) -> DataFrame:
    """Return deduplicated valid rules as `prefix` (the join key), `rule` and `verdict`."""
    host = _ascii_lower(F.col("host"))
    path = F.coalesce("path", F.lit(""))
    valid_rules = rules.filter(~F.concat(host, path).rlike("[?#]"))
    if normalize:
        # Keep dot segments: a rule's path is a prefix, so a trailing `.` may match `.git`.
        host = apply_normalizer(host, normal_host)
        path = apply_normalizer(path, normal_escapes)
    valid_rules = valid_rules.select(
        _key(host, path).alias("prefix"), F.concat(host, path).alias("rule"), "verdict"
    )
    verdict = F.when(F.bool_and(F.col("verdict").eqNullSafe(ALLOW)), ALLOW).otherwise(
        BLOCK
    )
    return valid_rules.groupBy("prefix", "rule").agg(verdict.alias("verdict"))


def _match_rules(
    urls: DataFrame, rules: DataFrame, scratch: ScratchTables
) -> DataFrame:
    """Return `rule` and `verdict` for each distinct `key` that matches a canonicalized rule."""
    rules = scratch.table(rules)
    keys = scratch.table(urls.select("key").distinct())
    domains = scratch.table(
        rules.select(_extract_domain("prefix").alias("prefix")).distinct()
    )
    # Re-key each URL under every matching rule domain. The original host is appended after the
    # path, which also keeps the home pages of many subdomains from forming one skewed key.
    probe_key = F.concat(
        "prefix", F.lit("?"), _extract_path("key"), F.lit("#"), _extract_domain("key")
    )
    probes = scratch.table(prefix_join(keys, domains).select(probe_key.alias("key")))
    original_host, domain_and_path = F.substring_index(
        "key", "#", -1
    ), F.substring_index("key", "#", 1)
    rank = F.struct(F.length("prefix"), F.length(_extract_domain("prefix")), "prefix")
    longest_matches = (
        prefix_join(probes, rules, longest_only=True)
        .groupBy(
            F.concat(original_host, F.lit("?"), _extract_path(domain_and_path)).alias(
                "key"
            )
        )
        .agg(F.max(rank)["prefix"].alias("prefix"))
    )
    return splittable_join(longest_matches, rules, ["prefix"]).drop("prefix")
