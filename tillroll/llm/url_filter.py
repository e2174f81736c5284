"""URL filtering with a small set of override rules and an arbitrarily large blocklist.

Each URL expands to lookup keys for its parent domains and path prefixes. The keys of all pages form
the universe of a Bloom filter cascade over the blocklist. The cascade is much smaller than the
blocklist and has no false positives on these pages, so each page is checked without a join.
"""

import string
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bloom_cascade import cascade_contains_any, build_bloom_cascade
from tillroll.llm.documents import materialise

ALLOW, BLOCK = "allow", "block"
MAX_CASCADE_BYTES = 2**26

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
# Matches the userinfo prefix, trailing dot and port around a hostname.
_HOST_STRIP_PATTERN = r"^.*@|\.?(:\d*)?$"
_MIN_CASCADE_BYTES = 256
_MAX_KEY_SHAPES = 1_000


def filter_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Mapping[str, str] | None = None,
    max_cascade_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Classify each `url`, adding `host`, `path`, `rule`, `listed` and `verdict` columns.

    `rules` maps a host and path prefix, such as `example.org/fr/`, to allow or block. Rules also
    match subdomains. The longest match takes precedence, with ties broken lexicographically. If no
    rule matches, a page is blocked when it matches `blocklist`, a single-column table of domains
    with optional path prefixes. Null and blank entries are ignored.

    If the cascade would exceed `max_cascade_bytes`, the blocklist is applied one shard at a time.

    All rows are preserved, including duplicates. URLs that are null or lack `://` get an empty host
    and path and are allowed. An empty blocklist blocks nothing, and empty input returns no rows.
    """
    rules = rules or {}
    if not set(rules.values()) <= {ALLOW, BLOCK}:
        raise ValueError(f"a rule must say {ALLOW} or {BLOCK}")
    host, path = (
        F.regexp_extract(_string_or_empty(F.col("url")), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed = pages.withColumns(
        {"host": _ascii_lower(host), "path": path, "listed": F.lit(False)}
    )
    flagged = _flag_blocklisted(
        parsed, blocklist, max(max_cascade_bytes, _MIN_CASCADE_BYTES)
    )

    rules_by_priority = sorted(rules, key=lambda rule: (-len(rule), rule))
    rule = F.coalesce(*map(_match_rule, rules_by_priority), F.lit(None).cast("string"))
    block_rules = [name for name in rules if rules[name] == BLOCK]
    is_blocked = F.nvl2("rule", F.col("rule").isin(block_rules), "listed")
    verdict = F.when(is_blocked, BLOCK).otherwise(ALLOW)
    return flagged.withColumn("rule", rule).withColumn("verdict", verdict)


def _string_or_empty(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(""))


def _ascii_lower(host: Column) -> Column:
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def _match_rule(rule: str) -> Column:
    domain, slash, path_prefix = rule.partition("/")
    matches_domain = F.concat(F.lit("."), "host").endswith(f".{domain.lower()}")
    return F.when(matches_domain & F.col("path").startswith(slash + path_prefix), rule)


def _flag_blocklisted(
    pages: DataFrame, blocklist: DataFrame, max_bytes: int
) -> DataFrame:
    blocked_keys = _blocklist_keys(blocklist)
    lookup_keys = _page_lookup_keys(blocked_keys)
    # Each (remainder, modulus) shard holds the keys where hash % modulus == remainder.
    pending_shards = [(0, 1)] if lookup_keys else []
    while pending_shards:
        remainder, modulus = pending_shards.pop()
        shard_keys = blocked_keys.filter(
            F.pmod(F.xxhash64("key"), modulus) == remainder
        )
        universe = pages.select(F.explode(F.array(*lookup_keys)).alias("key"))
        cascade = build_bloom_cascade(shard_keys, universe, max_bytes)
        if cascade is None:
            pending_shards += [
                (remainder, 2 * modulus),
                (remainder + modulus, 2 * modulus),
            ]
            continue
        has_match = cascade_contains_any(
            pages.sparkSession, cascade, F.array(*lookup_keys)
        )
        pages = pages.withColumn("listed", F.col("listed") | has_match)
        if pending_shards:
            # Materialise between shards so that no task has to load more than one cascade.
            pages = materialise(pages)
    return pages


def _blocklist_keys(blocklist: DataFrame) -> DataFrame:
    """Normalise each entry to a `key`: lowercase domain, path prefix and trailing slash."""
    entry = F.regexp_replace(_string_or_empty(F.col("entry")), r"^\s+|[/\s]+$", "")
    domain = F.substring_index(entry, "/", 1)
    key = F.concat(
        _ascii_lower(domain), F.substr(entry, F.length(domain) + 1), F.lit("/")
    )
    return blocklist.toDF("entry").filter(domain != "").select(key.alias("key"))


def _page_lookup_keys(blocked_keys: DataFrame) -> list[Column]:
    """Build one lookup key expression per distinct (domain depth, path depth) in the blocklist."""
    n_labels = F.size(F.split(F.substring_index("key", "/", 1), r"\."))
    n_slashes = F.size(F.split("key", "/")) - 1
    key_shapes = (
        blocked_keys.select(n_labels, n_slashes).distinct().take(_MAX_KEY_SHAPES + 1)
    )
    if len(key_shapes) > _MAX_KEY_SHAPES:
        raise ValueError(
            f"the entries have over {_MAX_KEY_SHAPES} depths of domains and folders"
        )
    host = F.regexp_replace("host", _HOST_STRIP_PATTERN, "")
    path = F.concat("path", F.lit("/"))
    truncate = F.substring_index
    return [
        F.concat(
            truncate(host, ".", -domain_depth),
            truncate(path, "/", path_depth),
            F.lit("/"),
        )
        for domain_depth, path_depth in key_shapes
    ]
