"""Allow or block pages by URL, using a few explicit rules and then a blocklist of any size."""

import re
import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewrank.llm.bloom_cascade import MAX_CASCADE_BYTES, build_cascades
from viewrank.llm.frames import let, store, text_or_empty

# Keywords typical of gambling, pharmacy, loan and adult domain names.
SPAM_WORDS = (
    "bets",
    "betting",
    "casino",
    "loans",
    "pills",
    "poker",
    "porn",
    "viagra",
    "xxx",
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Maximum number of labels in a domain name (RFC 1035).
_MAX_LABELS = 127


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = ""


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[Rule] = (),
    cascade_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` for each row of ``pages``.

    The longest matching rule applies, with ties going to the first. If none matches, ``rule`` is
    null and the page is blocked if its host or a parent domain is a ``domain`` in the blocklist.
    The lookup uses a Bloom filter cascade built over every domain of these pages, so it is exact and
    the pages are neither joined nor shuffled. A blocklist that needs more than ``cascade_bytes``
    is split into several cascades, each requiring one pass over the hosts and paths.

    A null URL, or one without ``://``, has an empty host and path and is allowed. Duplicate rows
    are preserved, ``page_id`` is passed through, and other columns are ignored.
    """
    parsed = _parse_urls(pages)
    blocked_keys = blocklist.select(_ascii_lower(F.col("domain")).alias("key"))
    cascades = build_cascades(
        _extract_corpus_domains(parsed).toDF("key"), blocked_keys, cascade_bytes
    )
    flagged = parsed.withColumn("listed", F.lit(False))
    for index, cascade in enumerate(cascades):
        if index:
            flagged = store(flagged, "looked-up")
        is_listed = F.exists(_domain_suffixes(F.col("host")), cascade.contains)
        flagged = flagged.withColumn("listed", F.col("listed") | is_listed)

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    blocklist_decision = _decision_struct(
        None, F.when(F.col("listed"), "block").otherwise("allow")
    )
    decision = F.coalesce(*map(_match_rule, sorted_rules), blocklist_decision)
    return flagged.select(*parsed.columns, F.inline(F.array(decision)))


def find_suspect_domains(
    pages: DataFrame, terms: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Build a blocklist of each page ``domain`` whose first label has one of ``terms`` as a word."""
    terms_regex = "|".join(map(re.escape, terms)) or "(?!)"
    domains = _extract_corpus_domains(_parse_urls(pages))
    return domains.filter(
        F.col("domain").rlike(f"^[^.]*(?<![a-z])({terms_regex})(?![a-z])")
    ).distinct()


def _parse_urls(pages: DataFrame) -> DataFrame:
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return pages.select("page_id", _ascii_lower(host).alias("host"), path.alias("path"))


def _extract_corpus_domains(parsed: DataFrame) -> DataFrame:
    hosts = parsed.select("host").distinct()
    return hosts.select(F.explode(_domain_suffixes(F.col("host"))).alias("domain"))


def _domain_suffixes(host: Column) -> Column:
    """Return the hostname, without user info, port or trailing dot, and all its parent domains."""

    def build_suffixes(labels: Column) -> Column:
        lengths = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(_MAX_LABELS)))
        return F.transform(lengths, lambda n: F.array_join(F.slice(labels, -n, n), "."))

    hostname = F.regexp_replace(F.substring_index(host, "@", -1), r"\.?(:\d*)?\z", "")
    return F.array_remove(let(F.split(hostname, r"\."), build_suffixes), "")


def _match_rule(rule: Rule) -> Column:
    host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
        f".{rule.host}"
    )
    decision = _decision_struct(rule.host + rule.path, F.lit(rule.verdict))
    return F.when(host_matches & F.col("path").startswith(rule.path), decision)


def _decision_struct(rule: str | None, verdict: Column) -> Column:
    return F.struct(F.lit(rule).cast("string").alias("rule"), verdict.alias("verdict"))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
