"""Allow or block URLs by the longest matching rule.

A rule has a `host`, a `path` prefix and a `verdict`. It matches URLs on that host or any subdomain
whose path starts with the prefix. Rules are stored in a trie keyed by reversed host labels and then
path segments, so a lookup takes one step per label and segment regardless of the number of rules.
"""

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimsieve.llm.tasks import broadcast, sanitize_text
from claimsieve.operators.skew import salted_join
from claimsieve.session import materialize

RULE_SCHEMA = "host string, path string, verdict string"
VERDICTS = ("allow", "block")
MAX_TRIE_CHARS = 4_000_000

# A matching rule, as a tuple that sorts by precedence; "block" sorts after "allow".
_Match = tuple[int, int, str, str]
_MATCH_TYPE = "struct<length:long, host_length:long, verdict:string, rule:string>"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = "allow",
    url: str = "url",
    max_trie_chars: int = MAX_TRIE_CHARS,
) -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` columns, replacing any with the same names.

    The matching rule with the longest combined host and path takes precedence. Ties go to the
    longer host, then to `block`. If no rule matches, `rule` is null and the verdict is `default`.
    A URL that is null or lacks `://` has an empty host and path. Hosts are ASCII case-insensitive;
    paths are case-sensitive. A rule without a path matches every path. A rule with a missing host
    or an unknown verdict raises ValueError.

    Rules are broadcast to avoid shuffling the pages. If they exceed `max_trie_chars` characters,
    matching falls back to a join on host, which gives the same result.
    """
    rules = rules.select(
        _lowercase_host("host"), sanitize_text("path"), sanitize_text("verdict")
    )
    rules = rules.toDF("host", "path", "verdict")
    is_invalid = (F.col("host") == "") | ~F.col("verdict").isin(*VERDICTS)
    length_sum = F.sum(F.length("host") + F.length("path"))
    total_chars, invalid_count = rules.agg(length_sum, F.count_if(is_invalid)).first()
    if invalid_count or default not in VERDICTS:
        raise ValueError(
            f"every rule needs a host, and every verdict must be one of {VERDICTS}"
        )

    host, path = (
        F.regexp_extract(sanitize_text(url), _URL_PATTERN, group) for group in (1, 2)
    )
    pages = pages.withColumns({"host": _lowercase_host(host), "path": path})
    match_rules = (
        _match_in_trie if (total_chars or 0) <= max_trie_chars else _match_by_join
    )
    return match_rules(pages, rules).withColumns(
        {
            "rule": F.col("rule.rule"),
            "verdict": F.coalesce("rule.verdict", F.lit(default)),
        }
    )


@dataclass
class _PathNode:
    children: dict[str, "_PathNode"] = field(default_factory=dict)
    # A rule's path may end mid-segment, so final segments are indexed by length and then by text.
    endings: dict[int, dict[str, _Match]] = field(default_factory=dict)


@dataclass
class _HostNode:
    children: dict[str, "_HostNode"] = field(default_factory=dict)
    paths: _PathNode | None = None


class RuleTrie:
    """Trie of URL rules keyed by reversed host labels and then by path segments."""

    def __init__(self, rules: Iterable[tuple[str, str, str]]):
        self.root = _HostNode()
        for host, path, verdict in rules:
            host_node = self.root
            for label in reversed(host.split(".")):
                host_node = host_node.children.setdefault(label, _HostNode())
            path_node = host_node.paths = host_node.paths or _PathNode()
            *segments, last_segment = path.split("/")
            for segment in segments:
                path_node = path_node.children.setdefault(segment, _PathNode())
            match = (len(host + path), len(host), verdict, host + path)
            rules_by_prefix = path_node.endings.setdefault(len(last_segment), {})
            rules_by_prefix[last_segment] = max(
                match, rules_by_prefix.get(last_segment, match)
            )

    def matches(self, host: str, path: str) -> Iterator[_Match]:
        """Yield all rules that match `host` and `path`."""
        host_node, segments = self.root, path.split("/")
        for label in reversed(host.split(".")):
            if (host_node := host_node.children.get(label)) is None:
                return
            path_node = host_node.paths
            for segment in segments:
                if path_node is None:
                    break
                for length, rules_by_prefix in path_node.endings.items():
                    if match := rules_by_prefix.get(segment[:length]):
                        yield match
                path_node = path_node.children.get(segment)


def _match_in_trie(pages: DataFrame, rules: DataFrame) -> DataFrame:
    trie = broadcast(pages.sparkSession, RuleTrie(rules.collect()))
    int64, utf8 = pa.int64(), pa.string()
    match_type = pa.struct(
        {"length": int64, "host_length": int64, "verdict": utf8, "rule": utf8}
    )

    @F.arrow_udf(_MATCH_TYPE)
    def find_longest_match(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        matches_per_url = map(trie.value.matches, hosts.to_pylist(), paths.to_pylist())
        return pa.array(
            [max(matches, default=None) for matches in matches_per_url], match_type
        )

    return pages.withColumn("rule", find_longest_match("host", "path"))


def _match_by_join(pages: DataFrame, rules: DataFrame) -> DataFrame:
    pages = materialize(pages.drop("rule"))
    label_counts = F.sequence(F.lit(1), F.size(F.split("host", r"\.")))
    domains = F.transform(
        label_counts,
        lambda count: F.call_function("substring_index", "host", F.lit("."), -count),
    )
    urls = (
        pages.select("host", "path").distinct().withColumn("domain", F.explode(domains))
    )
    rule = F.concat("host", "path")
    match = F.struct(F.length(rule), F.length("host"), "verdict", rule).cast(
        _MATCH_TYPE
    )
    rules_by_domain = rules.select("host", "path", match).toDF(
        "domain", "prefix", "rule"
    )
    longest_matches = (
        salted_join(materialize(urls), rules_by_domain, ["domain"])
        .filter(F.startswith("path", "prefix"))
        .groupBy("host", "path")
        .agg(F.max("rule").alias("rule"))
    )
    packed = pages.select("host", "path", F.struct("*").alias("page"))
    return salted_join(packed, longest_matches, ["host", "path"], "left").select(
        "page.*", "rule"
    )


def _lowercase_host(host: Column | str) -> Column:
    return F.translate(
        sanitize_text(host), string.ascii_uppercase, string.ascii_lowercase
    )
