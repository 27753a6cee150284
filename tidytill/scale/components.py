"""Connected components of members joined by shared links, over paths of any length.

This is the alternating large-star and small-star algorithm of Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never increases, and the number of
iterations grows logarithmically with the length of the longest path.
"""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, count_if, lit, when

from tidytill.scale.scratch import IterationCheckpoint, materialize
from tidytill.scale.skew import Aggregate, join_lookup


def _select_parents(edges: DataFrame, best: Aggregate) -> DataFrame:
    return edges.groupBy("member").agg(best("leader").alias("parent"))


def _contract_edges(
    edges: DataFrame, best: Aggregate, progress: Observation
) -> DataFrame:
    """Run one contraction iteration and record the number of changed edges in ``progress``.

    Each edge must point from a member to one that ``best`` ranks ahead of it.
    """
    parents = _select_parents(edges, best).withColumnRenamed("member", "leader")
    large_star = join_lookup(edges, parents, ["leader"]).select(
        "member",
        coalesce("parent", "leader").alias("leader"),
        col("leader").alias("via"),
    )

    is_non_parent = col("leader") != col("parent")
    small_star = join_lookup(
        large_star, _select_parents(large_star, best), ["member"]
    ).select(
        when(is_non_parent, col("leader")).otherwise(col("member")).alias("member"),
        col("parent").alias("leader"),
        (col("via") != col("parent")).alias("moved"),
    )
    deduplicated = small_star.groupBy("member", "leader").agg(
        bool_or("moved").alias("moved")
    )
    return deduplicated.observe(progress, count_if("moved").alias("moved")).drop(
        "moved"
    )


def find_connected_components(links: DataFrame, best: Aggregate = F.min) -> DataFrame:
    """Find connected components from non-null ``member`` and ``link`` pairs.

    Return ``member``, ``leader`` and ``group_size``. ``best`` is ``F.min`` or ``F.max`` and selects
    each component's leader. Members that share a link are connected only to the member selected
    by ``best``, so a link shared by n members produces O(n) edges rather than O(n^2).
    """
    links = materialize(links.select("member", "link").distinct(), "links")
    link_leaders = (
        links.groupBy("link")
        .agg(best("member").alias("leader"), count("*").alias("members"))
        .filter(col("members") > 1)
        .drop("members")
    )
    edges = join_lookup(links, link_leaders, ["link"]).filter(
        col("member") != col("leader")
    )
    checkpoint = IterationCheckpoint("edges")
    edges = checkpoint.store(edges.select("member", "leader").distinct())

    has_changes = not edges.isEmpty()
    while has_changes:
        progress = Observation()
        edges = checkpoint.advance(_contract_edges, edges, best, progress)
        has_changes = progress.get["moved"] > 0

    members = links.select("member").distinct().join(edges, "member", "left")
    members = members.withColumn("leader", coalesce("leader", "member"))
    follower_counts = edges.groupBy("leader").agg(count("*").alias("followers"))
    return join_lookup(members, follower_counts, ["leader"]).select(
        "member", "leader", (coalesce("followers", lit(0)) + 1).alias("group_size")
    )
