"""URL filtering with allow/block rules and link-based trust and distrust propagation.

Trust propagates from trusted hosts along outgoing links, as in TrustRank. Distrust propagates from
blocked hosts along reversed links, to the hosts that link to them. Uses only Spark SQL.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode_outer,
    greatest,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    translate,
    when,
)

from topicmill.errors import InvalidSettings
from topicmill.llm.frames import MaterializedTable, group_size, skew_join
from topicmill.llm.link_graph import personalised_pagerank
from topicmill.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_COMMENT_OR_SCRIPT = r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z))"
_ANCHOR = r"(?i)<a\s[^<>]*"
_LINKED_HOST = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#\s"']+)"""
_NOFOLLOW_REL = r"""(?i)\srel\s*=\s*(?:["'][^"']*)?\b(?:nofollow|sponsored|ugc)\b"""


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and its subdomains, matching ``path`` as a prefix."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self) -> None:
        if (
            self.verdict not in (ALLOW, BLOCK)
            or not self.host
            or self.host != self.host.lower()
        ):
            raise InvalidSettings(
                "a rule needs a host in lower case, and allow or block"
            )

    @property
    def name(self) -> str:
        """The rule name shown in the output."""
        return self.host + self.path


@dataclass(frozen=True)
class PropagationSettings:
    """Settings for reputation propagation and the blocking threshold.

    Scores are scaled so that a uniform distribution gives every host 1. A host is blocked if its
    distrust exceeds both its trust and ``min_distrust``. Iteration continues while any score
    changes by ``tolerance``.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    min_distrust: float = 1.0


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host (first ``://`` to ``/``, ``?`` or ``#``); empty if none."""
    return _lower_ascii(regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1))


def url_path(url: Column) -> Column:
    """Extract the path, without query or fragment; empty if the URL has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def extract_links(pages: DataFrame) -> DataFrame:
    """Return ``host, target`` per absolute link in ``html``, except nofollow, sponsored and ugc."""
    anchors = regexp_extract_all(
        regexp_replace("html", _COMMENT_OR_SCRIPT, ""), lit(_ANCHOR), 0
    )
    page_anchors = pages.select(
        url_host(col("url")).alias("host"), anchors.alias("anchors")
    )
    exploded = page_anchors.select("host", explode_outer("anchors").alias("anchor"))
    absolute_links = exploded.where(
        col("anchor").contains("//") & ~col("anchor").rlike(_NOFOLLOW_REL)
    )
    target = _lower_ascii(regexp_extract("anchor", _LINKED_HOST, 1))
    return absolute_links.select("host", target.alias("target")).where(
        col("target") != ""
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return ``rule, verdict`` for the longest rule matching the host and path, or null."""
    best_match = when(
        lit(False), lit(None).cast("STRUCT<rule: STRING, verdict: STRING>")
    )
    dotted_host = concat(lit("."), "host")
    for rule in sorted(
        rules, key=lambda r: (-len(r.name), r.verdict == ALLOW, -len(r.host))
    ):
        is_match = dotted_host.endswith(f".{rule.host}") & col("path").startswith(
            rule.path
        )
        outcome = struct(
            lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        best_match = best_match.when(is_match, outcome)
    return best_match


def compute_host_reputations(
    hosts: MaterializedTable, links: DataFrame, settings: PropagationSettings
) -> DataFrame:
    """Add ``trust`` and ``distrust`` to hosts, using ``allow`` and ``block`` as seed weights."""
    host, target = col("host"), col("target")
    cross_host_links = links.select(host, target).where(
        (host != target) & (host != "") & (target != "")
    )
    edges = materialize(cross_host_links.distinct(), "edges")
    forward_edges = edges.select(lit(ALLOW).alias("walk"), host, target)
    walk_edges = forward_edges.union(edges.select(lit(BLOCK), target, host))
    seeds = hosts.rows.unpivot("host", [ALLOW, BLOCK], "walk", "weight").where(
        "weight > 0"
    )
    ranks = personalised_pagerank(
        walk_edges,
        seeds,
        [ALLOW, BLOCK],
        settings.damping,
        settings.tolerance,
        hosts.n_rows,
    )
    scores = (
        ranks.groupBy("host")
        .pivot("walk", [ALLOW, BLOCK])
        .agg(F.sum("rank") * hosts.n_rows)
    )
    reputations = scores.toDF("host", "trust", "distrust")
    return hosts.rows.join(reputations, "host", "left").fillna(
        0.0, ["trust", "distrust"]
    )


def classify_pages(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    links: DataFrame | None = None,
    settings: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Return ``page_id, host, path, rule, verdict`` and the host's ``trust`` and ``distrust``.

    The longest matching rule applies, and block rules win ties. A page with no matching rule falls
    back to its host's verdict. A host's trust and distrust seed weights are the fractions of its
    pages that the rules allow and block. Both propagate over ``links`` (``host, target``), which
    defaults to ``extract_links(pages)``. A host with neither trust nor distrust is allowed.

    A URL that is null or has no ``://`` has an empty host and path, and is allowed. Null HTML has
    no links, long HTML is not truncated, and links are deduplicated. Every row is returned, even
    with a null or duplicate ID. Other columns are ignored, and empty input returns no rows.
    """
    url = col("url")
    parsed = pages.select(
        "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    with_rules = parsed.withColumn("by", _match_longest_rule(rules)).select(
        *parsed.columns, "by.*"
    )
    seed_weights = [
        (count_if(col("verdict") == v) / count("*")).alias(v) for v in (ALLOW, BLOCK)
    ]
    hosts = MaterializedTable(
        with_rules.groupBy("host").agg(group_size(), *seed_weights), "hosts"
    )
    reputations = compute_host_reputations(
        hosts, extract_links(pages) if links is None else links, settings
    )
    is_distrusted = col("distrust") > greatest("trust", lit(settings.min_distrust))
    verdict = coalesce("verdict", when(is_distrusted, BLOCK).otherwise(ALLOW))
    joined = skew_join(
        with_rules, MaterializedTable(reputations, "reputations"), ["host"]
    )
    return joined.select(
        *parsed.columns, "rule", verdict.alias("verdict"), "trust", "distrust"
    )
