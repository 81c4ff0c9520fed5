"""URL filtering based on a small set of manual rules and an arbitrarily large blocklist.

Rules are compiled into a single column expression. A blocked Bloom filter built from the blocklist rules out most
URLs without a shuffle; only candidate matches go through the exact hash join that removes false positives.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from segue.llm.bloom import MAX_BLOCKS, BloomFilter
from segue.operators.joins import SkewedJoinSide
from segue.workspace import materialize

VERDICTS = ("allow", "block")

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Tracking query parameters, which do not affect which page a URL points to.
_TRACKING_PARAM_PATTERN = r"(?i)^(?:(?:utm_[a-z]+|ref|gclid|fbclid)(?:=|\z)|\z)"


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased text from the first ``://`` up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return F.translate(
        _extract_url_part(url, 1),
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        "abcdefghijklmnopqrstuvwxyz",
    )


def extract_path(url: Column) -> Column:
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalize a URL to its canonical form, or return null if it has no host.

    Strips the scheme, credentials, default ports, ``www.`` or ``m.``, duplicate and trailing slashes,
    tracking parameters and the fragment, and sorts the remaining query parameters.
    """
    host = F.regexp_replace(
        extract_host(url),
        r"(?s)^(?:.*@)?(?:(?:www|m)\.(?=.+\..))?|\.?(?::(?:80|443))?\z",
        "",
    )
    path = F.regexp_replace(extract_path(url), r"/(?=/|\z)", "")
    parameters = F.filter(
        F.split(_extract_url_part(url, 3), "&"),
        lambda parameter: ~parameter.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = F.regexp_replace(
        F.array_join(F.sort_array(parameters), "&"), r"(?s)^(?=.)", "?"
    )
    return F.when(host != "", F.concat(host, path, query))


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str],
    blocklist: DataFrame,
    bloom_blocks: int = MAX_BLOCKS,
) -> DataFrame:
    """Classify each ``url``, adding ``host``, ``path``, ``canonical_url``, ``listed``, ``rule`` and ``verdict``.

    ``rules`` maps patterns such as ``example.org/es/`` to ``allow`` or ``block``. A rule matches by path prefix
    on its host and all subdomains. The longest matching rule takes precedence, with ties broken by the longer host.
    If no rule matches, a page is blocked if it is ``listed``, meaning that a ``url`` in ``blocklist`` has the same
    canonical form.

    A null URL, or one without ``://``, has an empty host and path, is never listed, and is allowed. Duplicate
    blocklist entries are ignored. ``bloom_blocks`` caps the Bloom filter size (eight bytes per block) and does not
    affect the result.
    """
    if not set(rules.values()) <= set(VERDICTS) or not all(
        rule.find("/") > 0 for rule in rules
    ):
        raise ValueError(
            "a rule is a host and a path, and its verdict is allow or block"
        )
    url = F.col("url")
    listed_urls = materialize(
        blocklist.select(canonical_url(url).alias("canonical_url")).dropna().distinct()
    )
    url_hash = F.xxhash64("canonical_url")
    is_candidate = BloomFilter(
        listed_urls.select(url_hash.alias("hash")), bloom_blocks
    ).might_contain(url_hash)

    url_columns = {
        "host": extract_host(url),
        "path": extract_path(url),
        "canonical_url": canonical_url(url),
    }
    parsed = pages.drop("listed", *url_columns).withColumns(url_columns)
    # Give the caller's columns temporary positional names to avoid name collisions in the join.
    candidates = parsed.filter(is_candidate).toDF(
        *(f"c{i}" for i in range(len(parsed.columns) - 1)), "canonical_url"
    )
    joined = SkewedJoinSide(candidates, "canonical_url").join(
        listed_urls.withColumn("listed", F.lit(True)), "left", "shuffle_hash"
    )
    checked_candidates = joined.select(*candidates.columns, F.col("listed").isNotNull())
    checked_pages = (
        parsed.filter(~is_candidate)
        .withColumn("listed", F.lit(False))
        .union(checked_candidates)
    )

    with_rule = checked_pages.withColumn("rule", _longest_matching_rule(rules))
    block_rules = [rule for rule, verdict in rules.items() if verdict == "block"]
    is_blocked = F.when(F.col("rule").isNull(), F.col("listed")).otherwise(
        F.col("rule").isin(block_rules)
    )
    return with_rule.withColumn(
        "verdict", F.when(is_blocked, "block").otherwise("allow")
    )


def _longest_matching_rule(rules: Mapping[str, str]) -> Column:
    def match_rule(rule: str) -> Column:
        host, slash, path = rule.partition("/")
        host_matches = F.concat(F.lit("."), "host").endswith(f".{host.lower()}")
        return F.when(host_matches & F.col("path").startswith(slash + path), rule)

    rules_by_priority = sorted(
        rules, key=lambda rule: (-len(rule), -rule.index("/"), rule)
    )
    return F.coalesce(*map(match_rule, rules_by_priority), F.lit(None).cast("string"))


def _extract_url_part(url: Column, group_index: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PARTS_PATTERN, group_index)
