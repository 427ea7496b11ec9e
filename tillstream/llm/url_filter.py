"""Filter the pages of a corpus using host and path rules and a URL blocklist.

The rule set is small and compiles to a single expression. The blocklist may be too large to
broadcast, so only its Bloom filter is broadcast. This rules out nearly all pages map-side, and only
the possible matches are shuffled into an exact hash join that removes the false positives.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from tillstream.llm.bloom import BlockedBloomFilter
from tillstream.storage import materialize

ALLOW = "allow"
BLOCK = "block"

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_\w*|fbclid|gclid|msclkid|ref)(=|$)"


class UrlRule(NamedTuple):
    """A `verdict` for URLs on a lowercase `host` or its subdomains that have the prefix `path`."""

    verdict: str
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text after the first `://` up to `/`, `?` or `#`, or empty."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Return the text after the host up to `?` or `#`, or an empty string."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, `www.`, default port, trailing dot or slash, fragment and tracking
    parameters, and sorts the remaining query parameters.
    """
    host = regexp_replace(extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(params), "&"), lit(""))
    base_url = concat(host, rtrim(extract_path(url), lit("/")))
    return when(host != "", concat_ws("?", base_url, query))


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: int = 12,
) -> DataFrame:
    """Classify each row's `url`, adding `host`, `path`, `rule`, `listed` and `verdict`.

    `listed` is true if `blocklist` has a `url` with the same canonical form. `rule` is the host and
    path of the longest matching rule, which determines the verdict; blocking rules win ties. If no
    rule matches, a page is blocked when it is listed.

    A URL that is null or has no `://` gets an empty host and path and is allowed. Such URLs are
    ignored in the blocklist, as are duplicates. Each row of `pages` is returned exactly once.
    """
    url = col("url")
    blocked_keys = materialize(
        blocklist.select(canonicalize_url(url).alias("key")).dropna().distinct()
    )
    keyed = pages.select(struct("*").alias("page"), canonicalize_url(url).alias("key"))
    flagged = BlockedBloomFilter.of(blocked_keys, bits_per_url).flag(
        keyed, col("key"), "possible"
    )
    blocklist_entries = blocked_keys.withColumn("listed", lit(True)).hint(
        "shuffle_hash"
    )
    verified = flagged.filter("possible").join(blocklist_entries, "key", "left")
    combined = verified.unionByName(
        flagged.filter("not possible"), allowMissingColumns=True
    )

    page = col("page").withField("listed", col("listed").isNotNull())
    annotated = combined.select(page.alias("page")).select("page.*")
    rule = _find_longest_matching_rule(rules, col("host"), col("path"))
    blocklist_verdict = when(col("listed"), BLOCK).otherwise(ALLOW)
    return annotated.withColumns(
        {"host": extract_host(url), "path": extract_path(url)}
    ).withColumns(
        {"rule": rule["name"], "verdict": coalesce(rule["verdict"], blocklist_verdict)}
    )


def _extract_url_part(url: Column, group_idx: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group_idx)


def _find_longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    best_match = when(lit(False), lit(None).cast("struct<name:string,verdict:string>"))
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK)
    ):
        matches = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        best_match = best_match.when(
            matches, struct(name.alias("name"), verdict.alias("verdict"))
        )
    return best_match
