"""Filter URLs using only built-in Spark functions: apply rules first, and fall back to the link graph if none match.

Trust propagates along links between hosts as personalized PageRank from trusted seeds. Distrust propagates in reverse
from blocked seeds, because a host is responsible for its outbound links but not for its inbound links.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    sequence,
    struct,
    substr,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from shelfmark.llm.corpus import text_or_empty
from shelfmark.operators import skew
from shelfmark.sources.buckets import bucketed_writer, reading_buckets
from shelfmark.sources.storage import materialize, create_scratch_folder

ALLOW, BLOCK = "allow", "block"

# Hostname keywords that indicate gambling, adult, pharma and spam sites.
BLOCKED_HOST_WORDS = (
    "bets",
    "betting",
    "casino",
    "escort",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

_HOPS_PER_PLAN = 4
_EDGES_SCHEMA = "lane string, next string, next_lanes bigint, weight double"
_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = r"""(?i)<a(?=\s)(?![^<>]*nofollow)[^<>]*?\shref\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""


@dataclass(frozen=True)
class Rule:
    """An allow or block rule for URLs on a host or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @classmethod
    def parse(cls, verdict: str, name: str) -> Rule:
        """Parse a rule from a ``HOST/PATH`` string."""
        host, slash, path = name.partition("/")
        return cls(verdict, host, slash + path)

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class Propagation:
    """Settings for reputation propagation and the threshold for blocking a host. Each seed starts with a score of 1.

    ``tolerance`` is the maximum underestimate of a score, as a fraction of ``min_distrust``. Propagation runs until
    it converges to that tolerance, and raises an error if ``max_hops`` is set and more hops are needed.
    """

    damping: float = 0.85
    max_hops: int | None = None
    tolerance: float = 0.01
    min_distrust: float = 0.01

    def __post_init__(self) -> None:
        if not (0 <= self.damping < 1 and self.tolerance > 0 and self.min_distrust > 0):
            raise ValueError(
                "damping must be from 0 to below 1, and tolerance and min_distrust above 0"
            )
        if self.max_hops is not None and self.max_hops < 0:
            raise ValueError("max_hops must be at least 0")


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    blocked_words: Sequence[str] = BLOCKED_HOST_WORDS,
    propagation: Propagation = Propagation(),
) -> DataFrame:
    """Return page_id, host, path, rule, verdict, trust and distrust for each row of ``pages`` (page_id, url, html).

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path runs from
    there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. The longest matching rule applies,
    with ties going to block rules. If no rule matches, the host is blocked when its distrust is at least
    ``min_distrust`` and exceeds its trust. Hosts absent from the graph are allowed.

    Seed hosts come from, in order of precedence: ``seeds`` (host, verdict), a blocked word in the hostname, or a
    rule verdict shared by the majority of the host's pages.

    Duplicate rows each get a verdict, and long URLs and pages are not truncated. Empty input returns no rows, and
    other columns are ignored regardless of their names.
    """
    urls = _with_matching_rule(pages, rules)
    reputation = compute_host_reputation(
        extract_host_links(pages),
        _select_seed_hosts(urls, seeds, blocked_words),
        propagation,
    )
    scored_urls = skew.look_up(
        urls, materialize(reputation), "host", "left", salt_by="page_id"
    )
    trust = zeroifnull("trust")
    distrust = zeroifnull("distrust")
    graph_verdict = when(
        (distrust >= propagation.min_distrust) & (distrust > trust), BLOCK
    ).otherwise(ALLOW)
    verdict = coalesce("verdict", graph_verdict).alias("verdict")
    return scored_urls.select(
        "page_id",
        "host",
        "path",
        "rule",
        verdict,
        trust.alias("trust"),
        distrust.alias("distrust"),
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Return distinct (source, target) pairs of linked hosts, excluding self-links and ``nofollow`` links."""
    targets = array_distinct(
        regexp_extract_all(text_or_empty("html"), lit(_LINKED_HOST_PATTERN))
    )
    links = pages.select(
        _extract_host().alias("source"), explode(targets).alias("target")
    )
    return (
        links.withColumn("target", _ascii_lower(col("target")))
        .filter("source NOT IN ('', target)")
        .distinct()
    )


def compute_host_reputation(
    links: DataFrame, seeds: DataFrame, propagation: Propagation = Propagation()
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each host reachable from ``seeds`` (host, verdict) via distinct ``links``.

    Both are personalized PageRank scores, accumulated per hop: a host retains ``1 - damping`` of its incoming mass and
    distributes the rest evenly over its links. Outgoing mass from dangling nodes is dropped, which scales all ranks
    equally. Iteration stops when the residual mass across all hosts is below ``tolerance * min_distrust`` for both
    scores, regardless of the number of seeds.

    Edges are weighted and bucketed once, with a hub's edges salted across many keys (lanes). Hops shuffle only hosts.
    """
    forward = links.select(
        _node_key(lit(ALLOW), "source").alias("node"),
        _node_key(lit(ALLOW), "target").alias("next"),
    )
    backward = links.select(
        _node_key(lit(BLOCK), "target"), _node_key(lit(BLOCK), "source")
    )
    edges = materialize(forward.union(backward))
    n_tasks = skew.task_count(links.sparkSession)
    n_salts = least(ceil(count("*") / skew.ROWS_PER_SALT), lit(n_tasks))
    degrees = materialize(
        edges.groupBy("node").agg(count("*").alias("degree"), n_salts.alias("n_lanes"))
    )
    seed_nodes = seeds.select(_node_key(col("verdict"), "host").alias("node")).join(
        degrees, "node", "left"
    )
    scores = materialize(
        seed_nodes.selectExpr(
            "node", "coalesce(n_lanes, 1) AS n_lanes", "1D AS moving", "1D AS total"
        )
    )
    if not edges.isEmpty():
        path = f"{create_scratch_folder(links.sparkSession, 'host-edges')}/rows"
        bucketed_writer(
            _build_weighted_edges(edges, degrees, propagation.damping), "lane", n_tasks
        )(path)
        with reading_buckets(
            links.sparkSession, [path], _EDGES_SCHEMA, "lane", n_tasks
        ) as bucketed_edges:
            scores = _propagate_scores(scores, bucketed_edges, propagation)

    def compute_rank(verdict: str) -> Column:
        return (1 - propagation.damping) * _sum_for_verdict(verdict, "total")

    by_host = scores.groupBy(substr("node", lit(len(ALLOW) + 1)).alias("host"))
    return by_host.agg(
        compute_rank(ALLOW).alias("trust"), compute_rank(BLOCK).alias("distrust")
    )


def _build_weighted_edges(
    edges: DataFrame, degrees: DataFrame, damping: float
) -> DataFrame:
    """Return each edge with its salted join key, its weight and the salt count of its destination node."""
    hubs = degrees.filter("n_lanes > 1").selectExpr(
        "node AS next", "n_lanes AS next_lanes"
    )
    edges_with_degrees = skew.look_up(
        skew.look_up(edges, hubs, "next", "left", salt_by="node"),
        degrees,
        "node",
        salt_by="next",
    )
    salted_key = _salted_key(pmod(xxhash64("next"), "n_lanes"))
    weight = damping / col("degree")
    return edges_with_degrees.select(
        salted_key, "next", coalesce("next_lanes", lit(1)), weight
    ).toDF("lane", "next", "next_lanes", "weight")


def _propagate_scores(
    seed_scores: DataFrame, edges: DataFrame, propagation: Propagation
) -> DataFrame:
    """Iterate until the ``moving`` mass is within tolerance, and return each node with its accumulated ``total``.

    The checkpoint interval doubles up to a limit, so shallow graphs finish after only a few hops.
    """
    state = seed_scores
    n_hops = 0
    convergence_threshold = propagation.tolerance * propagation.min_distrust
    while True:
        max_moving_mass = state.agg(
            greatest(
                _sum_for_verdict(ALLOW, "moving"), _sum_for_verdict(BLOCK, "moving")
            )
        ).first()[0]
        residual = propagation.damping * (max_moving_mass or 0.0)
        if residual < convergence_threshold:
            return state
        if n_hops == propagation.max_hops:
            raise ValueError(
                f"standing has not settled after {n_hops} hops; raise max_hops or leave it out"
            )
        hops_to_converge = (
            math.floor(math.log(convergence_threshold / residual, propagation.damping))
            + 1
        )
        remaining_hops = (
            hops_to_converge
            if propagation.max_hops is None
            else propagation.max_hops - n_hops
        )
        for _ in range(
            min(n_hops + 2, _HOPS_PER_PLAN, hops_to_converge, remaining_hops)
        ):
            state = _propagate_one_hop(state, seed_scores, edges)
            n_hops = n_hops + 1
        state = materialize(state)


def _propagate_one_hop(
    state: DataFrame, seed_scores: DataFrame, edges: DataFrame
) -> DataFrame:
    """Run one power iteration step. ``state`` is referenced only once to keep multi-step query plans small."""
    salted_keys = transform(sequence(lit(0), col("n_lanes") - 1), _salted_key)
    outgoing = state.select(explode(salted_keys).alias("lane"), "moving", "total")
    contributions = edges.join(outgoing.hint("merge"), "lane").selectExpr(
        "next", "next_lanes", "weight * moving", "weight * total"
    )
    by_node = (
        seed_scores.withColumn("moving", lit(0.0))
        .union(contributions)
        .groupBy("node", "n_lanes")
    )
    return by_node.agg(F.sum("moving").alias("moving"), F.sum("total").alias("total"))


def _salted_key(number: Column) -> Column:
    return concat_ws(" ", number, "node")


def _sum_for_verdict(verdict: str, column: str) -> Column:
    return F.sum(when(col("node").startswith(verdict), col(column)).otherwise(0.0))


def _node_key(verdict: Column, host: str) -> Column:
    """Build a node key per verdict and host, so one join propagates both scores. Verdicts have the same length."""
    return concat(verdict, host)


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _extract_host() -> Column:
    return _ascii_lower(regexp_extract(text_or_empty("url"), _URL_PATTERN, 1))


def _with_matching_rule(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    def match_rule(rule: Rule) -> Column:
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        return when(
            is_match,
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )

    rules_by_priority = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    best_match = coalesce(
        *map(match_rule, rules_by_priority),
        lit(None).cast("struct<rule:string,verdict:string>"),
    )
    path = regexp_extract(text_or_empty("url"), _URL_PATTERN, 2)
    urls = pages.select("page_id", _extract_host().alias("host"), path.alias("path"))
    return urls.withColumn("winner", best_match).select(*urls.columns, "winner.*")


def _select_seed_hosts(
    urls: DataFrame, explicit_seeds: DataFrame | None, blocked_words: Sequence[str]
) -> DataFrame:
    def verdict_if_majority(verdict: str) -> Column:
        return when(2 * count_if(col("verdict") == verdict) > count("*"), verdict)

    keyword_pattern = "|".join(map(re.escape, blocked_words)) or "(?!)"
    keyword_verdict = when(
        col("host").rlike(f"(?<![a-z])(?:{keyword_pattern})(?![a-z])"), BLOCK
    )
    verdict = coalesce(
        keyword_verdict, verdict_if_majority(BLOCK), verdict_if_majority(ALLOW)
    )
    seeds = urls.groupBy("host").agg(verdict.alias("verdict"))
    if explicit_seeds is not None:
        valid_seeds = explicit_seeds.filter(col("verdict").isin(ALLOW, BLOCK))
        strictest_verdicts = valid_seeds.groupBy(
            _ascii_lower(col("host")).alias("host")
        ).agg(F.max("verdict").alias("listed"))
        seeds = seeds.join(strictest_verdicts, "host", "full").select(
            "host", coalesce("listed", "verdict").alias("verdict")
        )
    return seeds.filter("verdict IS NOT NULL AND host != ''")
