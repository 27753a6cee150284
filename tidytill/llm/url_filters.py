"""Page filtering by URL rules, falling back to host reputation when no rule matches.

Trust propagates from trusted seeds along links, as in personalized PageRank. Distrust propagates
from blocked seeds along reversed links, so a host is penalized for outbound links, not inbound
ones. A seed's distrust is split among the hosts linking to it, so exposure is computed as well: the
probability that following a host's links reaches a blocked seed, whatever that seed's in-degree.
The implementation uses only DataFrame operations.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    greatest,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from tidytill.llm.urls import ascii_lower, extract_host, extract_path
from tidytill.scale.scratch import IterationCheckpoint, materialize
from tidytill.scale.skew import join_lookup

ALLOW, BLOCK = "allow", "block"
# A host becomes a blocked seed if any dot- or hyphen-delimited part of its name is listed here.
BLOCKED_HOST_WORDS = tuple(
    "adult porn xxx escort casino poker bets betting pills viagra spam phishing warez ads".split()
)
_LINK_HOST_PATTERN = (
    r"""(?i)<a\s(?:[^<>]*?\s)?href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]++)"""
)
# Iterations in the same query plan reuse one shuffle of the links; only the last is checkpointed.
_CHECKPOINT_INTERVAL = 4
_SCORE_EDGES_EXPR = """stack(
    3, 'trust', source, target, 'distrust', target, source, 'exposure', target, source
) AS (kind, host, next)"""


@dataclass(frozen=True)
class PropagationConfig:
    """Settings for score propagation and the host blocking threshold.

    Each seed starts with a score of 1. A host multiplies the trust and distrust it receives by
    ``damping`` and splits them evenly among its neighbors. Exposure is 1 for a blocked seed, and
    otherwise ``damping`` times the mean exposure of the host's link targets. Propagation converges
    when no score grows by more than ``tolerance`` in an iteration. The tolerance is relative for
    scores above 1, so hubs, whose scores grow with the graph, need no extra iterations. A host is
    blocked if its distrust or exposure is at least ``least_distrust`` and exceeds its trust.
    """

    damping: float = 0.85
    tolerance: float = 1e-3
    least_distrust: float = 0.1

    def __post_init__(self):
        if not 0 < self.damping < 1 or self.tolerance <= 0:
            raise ValueError("damping must lie between 0 and 1, and tolerance above 0")


def match_url_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """Return a struct of the longest matching ``rule`` and its ``verdict``, or null if none match.

    A rule such as ``example.com/en/`` matches that host and its subdomains by path prefix. Ties
    are broken in favor of the rule with the longer host.
    """
    if set(rules.values()) - {ALLOW, BLOCK}:
        raise ValueError(f"a rule's verdict must be {ALLOW!r} or {BLOCK!r}")
    match_exprs = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), -len(rule.partition("/")[0]))
    ):
        domain, slash, path_prefix = rule.partition("/")
        host_matches = (host == domain.lower()) | host.endswith(f".{domain.lower()}")
        rule_struct = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        match_exprs.append(
            when(host_matches & path.startswith(slash + path_prefix), rule_struct)
        )
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )


def extract_host_links(pages_df: DataFrame) -> DataFrame:
    """Extract distinct ``source`` and ``target`` hosts from anchor tags, excluding self-links."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINK_HOST_PATTERN)))
    return (
        pages_df.select(
            extract_host(col("url")).alias("source"), explode(targets).alias("target")
        )
        .withColumn("target", ascii_lower(col("target")))
        .filter((col("source") != "") & (col("source") != col("target")))
        .distinct()
    )


def _build_node_key(host_col: str) -> Column:
    """Hash the host and score kind into a node key, so all kinds propagate in a single graph."""
    return xxhash64(host_col, "kind").alias("node")


def _build_adjacency_lists(
    edges_df: DataFrame, list_size: int
) -> tuple[DataFrame, DataFrame]:
    """Return adjacency lists in chunks of about ``list_size``, and the hubs with multiple chunks.

    A node propagates its score divided by ``degree``. An exposure node stores the sum over its
    host's outbound links, so its divisor is the host's out-degree, not the number of receivers.
    """
    is_exposure = col("kind") == "exposure"
    edges_df = edges_df.select(
        "kind", _build_node_key("host"), _build_node_key("next").alias("next")
    )
    outlink_counts_df = (
        edges_df.filter(is_exposure).groupBy(col("next").alias("node")).count()
    )
    divisor = when(is_exposure, coalesce("count", lit(1))).otherwise(col("degree"))
    degrees_df = edges_df.groupBy("node").agg(count("*").alias("degree"))
    hubs_df = degrees_df.withColumn("pieces", ceil(col("degree") / list_size)).filter(
        "pieces > 1"
    )
    hubs_df = materialize(hubs_df, "hubs")
    adjacency_df = (
        join_lookup(edges_df, hubs_df, ["node"])
        .groupBy(
            "kind", "node", pmod("next", coalesce("pieces", lit(1))).alias("piece")
        )
        .agg(
            collect_list("next").alias("next"),
            coalesce(F.max("degree"), count("*")).alias("degree"),
        )
        .join(outlink_counts_df, "node", "left")
        .select("node", "piece", "next", divisor.alias("degree"))
    )
    return materialize(adjacency_df, "lists"), hubs_df.drop("degree")


def _propagate_scores(
    scores_df: DataFrame, adjacency_df: DataFrame, initial_df: DataFrame, damping: float
) -> DataFrame:
    """Run one power iteration step. ``fresh`` holds the score delta added by this step."""
    chunk_id = explode(sequence(lit(0), col("pieces") - 1))
    contributions = (
        (damping * col(name) / col("degree")).alias(name) for name in ("score", "fresh")
    )
    contributions_df = (
        scores_df.withColumn("piece", chunk_id)
        .join(adjacency_df, ["node", "piece"])
        .select(explode("next").alias("node"), *contributions, lit(1).alias("pieces"))
    )
    return _sum_scores_by_node(
        contributions_df.unionByName(initial_df.withColumn("fresh", lit(0.0)))
    )


def _sum_scores_by_node(contributions_df: DataFrame) -> DataFrame:
    totals = (F.sum(name).alias(name) for name in ("score", "fresh"))
    return (
        contributions_df.groupBy("node")
        .agg(*totals, F.max("pieces").alias("pieces"))
        .filter("score > 0")
    )


def compute_host_reputation(
    links_df: DataFrame,
    seeds_df: DataFrame,
    config: PropagationConfig = PropagationConfig(),
    list_size: int = 1024,
) -> DataFrame:
    """Compute ``trust``, ``distrust``, ``exposure`` and ``is_blocked`` per ``host`` a seed reaches.

    ``links_df`` must be deduplicated, as returned by :func:`extract_host_links`. ``seeds_df`` has
    ``host`` and ``is_trusted`` columns. Rows with nulls are ignored, and a host listed as both
    trusted and blocked is a blocked seed. Hosts with more than ``list_size`` links are split across
    tasks, which does not affect the result.
    """
    seeds_df = seeds_df.select("host", "is_trusted").dropna()
    seeds_df = materialize(
        seeds_df.groupBy("host").agg(F.min("is_trusted").alias("is_trusted")), "seeds"
    )

    # Drop exposure edges into blocked seeds so that exposure never exceeds 1.
    edges_df = (
        join_lookup(
            materialize(links_df, "links"),
            seeds_df.withColumnRenamed("host", "source"),
            ["source"],
        )
        .selectExpr(_SCORE_EDGES_EXPR, "is_trusted")
        .filter("kind != 'exposure' OR is_trusted IS NOT FALSE")
    )
    edges_df = materialize(edges_df.drop("is_trusted"), "edges")
    adjacency_df, hubs_df = _build_adjacency_lists(edges_df, list_size)

    kinds_expr = (
        "explode(if(is_trusted, array('trust'), array('distrust', 'exposure'))) AS kind"
    )
    seeds_df = seeds_df.selectExpr("host", kinds_expr)
    # Hubs are added with a zero score so that every iteration has their adjacency chunk count.
    initial_df = seeds_df.select(
        _build_node_key("host"), lit(1).alias("pieces"), lit(1.0).alias("score")
    )
    initial_df = initial_df.unionByName(hubs_df.withColumn("score", lit(0.0)))

    scores_df = _sum_scores_by_node(initial_df.withColumn("fresh", col("score")))
    checkpoint = IterationCheckpoint("reputation")
    delta = col("fresh") / greatest("score", lit(1.0))
    should_continue = not adjacency_df.isEmpty()
    while should_continue:
        for _ in range(_CHECKPOINT_INTERVAL):
            scores_df = _propagate_scores(
                scores_df, adjacency_df, initial_df, config.damping
            )
        observation = Observation()
        scores_df = checkpoint.store(
            scores_df.observe(observation, F.max(delta).alias("largest"))
        )
        should_continue = (observation.get["largest"] or 0.0) > config.tolerance

    receivers_df = edges_df.selectExpr("next AS host", "kind").unionByName(seeds_df)
    hosts_df = receivers_df.groupBy("host", "kind").count()

    def sum_scores(kind: str, score: Column) -> Column:
        return F.round(F.sum(when(col("kind") == kind, score).otherwise(0.0)), 9).alias(
            kind
        )

    score = col("score")
    risk = greatest("distrust", "exposure")
    exposure = sum_scores("exposure", score / col("count"))
    return (
        hosts_df.withColumn("node", _build_node_key("host"))
        .join(scores_df, "node")
        .groupBy("host")
        .agg(sum_scores("trust", score), sum_scores("distrust", score), exposure)
        .withColumn(
            "is_blocked", (risk >= config.least_distrust) & (risk > col("trust"))
        )
    )


def build_seeds_from_rules(
    rule_matches_df: DataFrame, blocked_words: Sequence[str] = BLOCKED_HOST_WORDS
) -> DataFrame:
    """Derive seed hosts from each page's ``host`` and rule ``verdict``.

    A host is blocked if its name contains a blocked word or the rules block most of its pages.
    Otherwise, it is trusted if the rules allow most of its pages.
    """

    def is_majority(verdict: str) -> Column:
        return 2 * count_if(col("verdict") == verdict) > count("*")

    has_blocked_word = exists(
        split("host", "[.-]"), lambda word: word.isin(*blocked_words)
    )
    is_trusted = when(has_blocked_word | is_majority(BLOCK), False).when(
        is_majority(ALLOW), True
    )
    return rule_matches_df.groupBy("host").agg(is_trusted.alias("is_trusted"))


def classify_urls(
    pages_df: DataFrame,
    rules: Mapping[str, str],
    seeds_df: DataFrame | None = None,
    config: PropagationConfig = PropagationConfig(),
) -> DataFrame:
    """Return each page's id, ``host``, ``path``, ``rule``, ``verdict`` and host scores.

    ``rules`` maps a small number of ``host/path`` prefixes to ``allow`` or ``block``. Pass large
    host lists in ``seeds_df``, which defaults to the output of :func:`build_seeds_from_rules`.

    A null URL, or one without ``://``, has an empty host and path and is allowed, as are hosts that
    are unreachable from any seed or whose scores tie. Null ``html`` has no links, and long pages
    are not truncated. Duplicate rows each produce a result but add no links, and ids may be null.
    Extra columns are ignored, and empty input returns no rows.
    """
    url = col("url")
    rule_matches_df = (
        pages_df.select(
            "page_id", extract_host(url).alias("host"), extract_path(url).alias("path")
        )
        .withColumn("match", match_url_rule(col("host"), col("path"), rules))
        .select("page_id", "host", "path", "match.*")
    )
    seeds_df = build_seeds_from_rules(rule_matches_df) if seeds_df is None else seeds_df
    reputation_df = compute_host_reputation(
        extract_host_links(pages_df), seeds_df, config
    )
    reputation_verdict = when(col("is_blocked"), BLOCK).otherwise(ALLOW)
    return (
        join_lookup(rule_matches_df, reputation_df, ["host"])
        .withColumn("verdict", coalesce("verdict", reputation_verdict))
        .fillna(0.0, ["trust", "distrust"])
        .drop("exposure", "is_blocked")
    )
