"""Near-duplicate clustering with b-bit MinHash LSH and exact Jaccard verification.

1. Deduplicate documents with identical shingle sets, keeping one representative.
2. Treat representatives that share an LSH bucket as candidates. Similar documents share many
   buckets, so buckets with the same minimum document ID are merged and keyed by that ID.
3. Partition candidates into bounded blocks by their minimum bucket key and link them within each
   block. This takes linear time and resolves nearly every group.
4. Screen buckets that still contain multiple components in bounded tiles, using signatures only.
   A component's members in one block are then replicated together for comparison with each block
   that contains a likely match. Singletons get separate blocks, so a large component needs few
   replicas to be compared with all of its outliers.
5. Boilerplate can skew a bucket with documents below the similarity threshold, and screening them
   takes quadratic time. Compare these documents within exact rare-shingle buckets instead.

Candidate pairs are never materialized as rows. Each task compares signatures by popcount, verifies
likely matches and returns one row per linked document. Bucket size is not capped, so this finds
every link that an all-pairs comparison within each bucket would find.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tidytill.llm.batches import iter_chunks, select_id_and_text, map_chunks, map_groups
from tidytill.llm.minhash import MinHash
from tidytill.llm.rare_shingles import build_rare_shingle_buckets
from tidytill.scale.components import find_connected_components
from tidytill.scale.scratch import materialize
from tidytill.scale.skew import join_lookup

# Each document uses one slot in a block, plus one per this many shingles.
_SHINGLES_PER_SLOT = 2000
_REPLICATE_ONE_IN = 4
# Above this many splits outside a bucket's largest component, counting shingles is cheaper than
# screening signatures.
_MAX_SCREENED_SPLITS = 8


def near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = 256
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the minimum ID in the connected component, and that document is kept. Null
    or blank text has no shingles and is never linked. Rows with a null ID are never linked and are
    always kept. Text is never truncated. Rows with the same ID are treated as one document, but
    each gets a result row. Extra columns are ignored, and empty input returns no rows.
    ``block_size`` limits how many documents a task holds at once and does not affect the result.
    """
    texts = select_id_and_text(docs)
    sketches = materialize(
        map_chunks(
            texts,
            partial(_compute_sketches, minhash),
            "doc_id long, n_shingles long, content binary, signature binary, buckets array<long>",
        ),
        "sketches",
    )
    is_linkable = (col("n_shingles") > 0) & col("doc_id").isNotNull()
    linkable = sketches.filter(is_linkable)
    # Spark applies the rank filter map-side before this shuffle, so duplicates cannot cause skew.
    rank = row_number().over(Window.partitionBy("content").orderBy("doc_id"))
    representatives = materialize(
        linkable.withColumn("rank", rank).filter("rank = 1"), "sets"
    )

    banded = representatives.select("doc_id", explode("buckets").alias("bucket"))
    entries = materialize(_shared_buckets(banded), "buckets")
    candidate_sketches = materialize(
        _assign_families(entries, representatives), "anchors"
    )
    candidates = candidate_sketches.select("doc_id", "signature").join(texts, "doc_id")
    candidates = materialize(
        candidates.filter(col("text").rlike(r"\S")).distinct(), "texts"
    )

    components = _connected_components(
        _link_tiles(
            _assign_initial_tiles(candidate_sketches, block_size), candidates, minhash
        )
    )
    members = materialize(
        _reassign_blocks(candidate_sketches, components, block_size), "members"
    )
    entries = materialize(_labelled(entries, members), "labelled")
    unresolved_buckets = _unresolved_buckets(entries, block_size)
    oversized_buckets = unresolved_buckets.filter(
        col("other_pieces") > _MAX_SCREENED_SPLITS
    )
    if not oversized_buckets.isEmpty():
        entries = materialize(
            _rebucket_oversized(
                entries, oversized_buckets, members, candidates, minhash
            ),
            "spread",
        )
        unresolved_buckets = _unresolved_buckets(entries, block_size)
    tile_assignments = _screen_unresolved_buckets(entries, unresolved_buckets, minhash)
    tile_members = members.select("doc_id", "leader", "block").join(
        tile_assignments, ["leader", "block"]
    )
    new_edges = materialize(_link_tiles(tile_members, candidates, minhash), "links")
    if not new_edges.isEmpty():
        components = _connected_components(new_edges.union(components))

    components_by_content = representatives.join(components, "doc_id", "left").select(
        "content", coalesce("leader", "doc_id").alias("leader")
    )
    component_id = when(is_linkable, col("leader")).otherwise(col("doc_id"))
    return join_lookup(
        sketches.drop("signature", "buckets"), components_by_content, ["content"]
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return one row per document kept by :func:`near_duplicate_groups`, with all input columns.

    For duplicate IDs, the row whose text sorts first is kept. All rows with a null ID are kept.
    """
    duplicate_ids = (
        near_duplicate_groups(docs, minhash).filter(~col("kept")).select("doc_id")
    )
    rank = row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    deduplicated = (
        docs.filter(col("doc_id").isNotNull())
        .select("doc_id", struct("*").alias("row"))
        .withColumn("rank", rank)
        .filter(col("rank") == 1)
        .join(duplicate_ids, "doc_id", "anti")
    )
    return deduplicated.select("row.*").union(docs.filter(col("doc_id").isNull()))


def _compute_sketches(minhash: MinHash, docs: pa.RecordBatch) -> tuple:
    shingle_sets = minhash.shingle_sets(docs["text"])
    minima = minhash.minima(shingle_sets)
    return (
        docs["doc_id"],
        [len(shingles) for shingles in shingle_sets],
        [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
        minhash.pack(minima),
        list(minhash.buckets(minima)),
    )


def _shared_buckets(entries: DataFrame) -> DataFrame:
    """Return entries of multi-document buckets, rekeying each ``bucket`` by its minimum ID."""
    shared = (
        entries.groupBy("bucket")
        .agg(F.min("doc_id").alias("anchor"), F.max("doc_id").alias("last"))
        .filter(col("anchor") < col("last"))
        .drop("last")
    )
    merged = join_lookup(entries, shared, ["bucket"]).select(
        "doc_id", col("anchor").alias("bucket")
    )
    return merged.filter(col("bucket").isNotNull()).distinct()


def _piece(num_splits: Column | str, salt: int = 0) -> Column:
    return pmod(xxhash64("doc_id", lit(salt)), num_splits)


def _assign_families(entries: DataFrame, sketches: DataFrame) -> DataFrame:
    """Return each candidate's sketch with its minimum bucket key as ``family``."""
    return (
        entries.groupBy("doc_id")
        .agg(F.min("bucket").alias("family"))
        .join(sketches.select("doc_id", "n_shingles", "signature"), "doc_id")
        .distinct()
    )


def _with_split_counts(docs: DataFrame, block_size: int) -> DataFrame:
    """Add each family's block count as ``pieces`` and, if split, its ``shortest`` document's ID."""
    num_slots = count("*") + F.sum("n_shingles") / _SHINGLES_PER_SLOT
    family_stats = docs.groupBy("family").agg(
        ceil(num_slots / block_size).alias("pieces"),
        F.min(struct("n_shingles", "doc_id"))["doc_id"].alias("shortest"),
    )
    return join_lookup(docs, family_stats.filter(col("pieces") > 1), ["family"]).fillna(
        1, "pieces"
    )


def _block_id(salt: int = 0) -> Column:
    return xxhash64("family", _piece("pieces", salt))


def _assign_initial_tiles(candidate_sketches: DataFrame, block_size: int) -> DataFrame:
    """Assign candidates to blocks, replicating some to a second one to connect a family's blocks.

    The shortest document is replicated to all of its family's blocks. It adds the least to their
    shared content, so it has the most matches.
    """
    replica_block = when(
        _piece(lit(_REPLICATE_ONE_IN), salt=2) == 0, _block_id(salt=1)
    ).otherwise(_block_id())
    splits = sequence(lit(0), col("pieces") - 1)
    all_blocks = transform(splits, lambda split: xxhash64("family", split))
    tiles = when(col("doc_id") == col("shortest"), all_blocks)
    tile = explode(
        tiles.otherwise(array_distinct(array(_block_id(), replica_block)))
    ).alias("tile")
    with_splits = _with_split_counts(candidate_sketches, block_size)
    return with_splits.select("doc_id", col("doc_id").alias("leader"), tile)


def _reassign_blocks(
    candidate_sketches: DataFrame, components: DataFrame, block_size: int
) -> DataFrame:
    """Assign each candidate a ``leader`` and ``block``, separating singletons from linked ones."""
    labelled = candidate_sketches.join(components, "doc_id", "left")
    labelled = labelled.withColumn("family", xxhash64("family", col("leader").isNull()))
    return _with_split_counts(labelled, block_size).select(
        "doc_id",
        coalesce("leader", "doc_id").alias("leader"),
        _block_id().alias("block"),
        "signature",
    )


def _link_tiles(
    members: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    tiles = members.join(candidates, "doc_id").select(
        "tile", "leader", "signature", "text"
    )
    return map_groups(
        tiles,
        ["tile"],
        partial(_merge_tile_components, minhash),
        "member long, link long",
    )


def _merge_tile_components(
    minhash: MinHash, tile: list[tuple]
) -> Iterator[tuple[int, int]]:
    """Merge matching components in a tile and yield an edge from each to its new minimum ID."""
    component_ids, signatures, texts = zip(*tile)
    signatures, texts = minhash.unpack(signatures), pa.array(texts, pa.large_string())
    labels, shingle_sets = np.array(component_ids), []
    for i in range(len(tile) - 1):
        candidates = i + np.flatnonzero(labels[i:] != labels[i])
        estimates = minhash.estimate(signatures[i], signatures[candidates])
        candidates = candidates[estimates >= minhash.least_estimate]
        if not len(candidates):
            continue
        shingle_sets = shingle_sets or [
            shingles
            for chunk in iter_chunks(texts)
            for shingles in minhash.shingle_sets(texts[chunk])
        ]
        confirmed = candidates[
            minhash.confirm(shingle_sets[i], [shingle_sets[j] for j in candidates])
        ]
        merged_labels = np.append(labels[confirmed], labels[i])
        labels[np.isin(labels, merged_labels)] = merged_labels.min()
    edges = {
        (old, new) for old, new in zip(component_ids, labels.tolist()) if old != new
    }
    yield from edges | {(new, new) for _, new in edges}


def _connected_components(edges: DataFrame) -> DataFrame:
    components = find_connected_components(edges).select(
        col("member").alias("doc_id"), "leader"
    )
    return materialize(components, "components")


def _labelled(entries: DataFrame, members: DataFrame) -> DataFrame:
    """Join entries to members and add a ``circle`` group key. Rows sharing it are not compared."""
    return entries.join(members, "doc_id").withColumn("circle", xxhash64("leader"))


def _unresolved_buckets(entries: DataFrame, block_size: int) -> DataFrame:
    """Return buckets that contain multiple ``circle`` groups.

    Each row has the largest group as ``main``, its split count and the split count for the rest.
    """
    bucket_size = F.sum("count")
    max_group_size = F.max("count")
    unresolved_buckets = (
        entries.groupBy("bucket", "circle")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "circle"))["circle"].alias("main"),
            ceil(max_group_size / block_size).alias("main_pieces"),
            ceil((bucket_size - max_group_size) / block_size).alias("other_pieces"),
        )
        .filter(col("other_pieces") > 0)
    )
    return materialize(unresolved_buckets, "open")


def _rebucket_oversized(
    entries: DataFrame,
    oversized_buckets: DataFrame,
    members: DataFrame,
    candidates: DataFrame,
    minhash: MinHash,
) -> DataFrame:
    """Add rare-shingle buckets for documents in oversized buckets.

    These documents share one ``circle`` in all their original buckets, so they are not compared
    with each other there.
    """
    flagged = join_lookup(
        entries.select("doc_id", "bucket"), oversized_buckets, ["bucket"]
    )
    rebucket_ids = flagged.filter(col("main").isNotNull()).selectExpr(
        "doc_id", "true AS in_crowd"
    )
    rebucket_ids = materialize(rebucket_ids.distinct(), "crowd")
    rare_buckets = materialize(
        build_rare_shingle_buckets(candidates.join(rebucket_ids, "doc_id"), minhash),
        "rare",
    )
    new_entries = _shared_buckets(rare_buckets).withColumn("bucket", xxhash64("bucket"))
    group_key = when(col("in_crowd"), 0).otherwise(col("circle"))
    existing_entries = (
        entries.join(rebucket_ids, "doc_id", "left")
        .withColumn("circle", group_key)
        .drop("in_crowd")
    )
    return existing_entries.unionByName(_labelled(new_entries, members))


def _screen_unresolved_buckets(
    entries: DataFrame, buckets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return each ``leader`` and ``block`` with a likely match, and the ``tile`` to verify it in.

    A bucket's largest ``circle`` group and its remaining members are split separately. Every pair
    of splits is screened unless both belong to the largest group, which needs no more comparisons.
    """
    is_main = col("circle") == col("main")
    num_other_splits = col("other_pieces")
    split = when(is_main, num_other_splits + _piece("main_pieces")).otherwise(
        _piece(num_other_splits)
    )
    num_replicas = num_other_splits + when(is_main, 0).otherwise(col("main_pieces"))
    tiles = (
        join_lookup(entries, buckets, ["bucket"])
        .filter(col("main").isNotNull())
        .withColumns(
            {"piece": split, "meets": explode(sequence(lit(0), num_replicas - 1))}
        )
        .select(
            "bucket",
            least("piece", "meets").alias("low"),
            greatest("piece", "meets").alias("high"),
            (col("piece") <= col("meets")).alias("is_low"),
            (col("piece") >= col("meets")).alias("is_high"),
            *("circle", "leader", "block", "signature"),
        )
    )
    screen = partial(_screen_tile, minhash)
    schema = "leader long, block long, partner long"
    block_pairs = map_groups(tiles, ["bucket", "low", "high"], screen, schema)
    tile = xxhash64(least("block", "partner"), greatest("block", "partner"))
    return block_pairs.select("leader", "block", tile.alias("tile")).distinct()


def _screen_tile(minhash: MinHash, tile: list[tuple]) -> Iterator[tuple]:
    """Yield distinct (component ID, block, candidate block) tuples for a tile's likely matches."""
    *columns, signatures = zip(*tile)
    is_low, is_high, group_keys, component_ids, blocks = map(np.array, columns)
    low_idx, high_idx = np.nonzero(
        (group_keys[:, None] != group_keys) & is_low[:, None] & is_high
    )
    if not len(low_idx):
        return
    signatures = minhash.unpack(signatures)
    is_candidate = (
        minhash.estimate(signatures[low_idx], signatures[high_idx])
        >= minhash.least_estimate
    )
    src_idx = np.append(low_idx[is_candidate], high_idx[is_candidate])
    dst_idx = np.append(high_idx[is_candidate], low_idx[is_candidate])
    output_columns = (component_ids[src_idx], blocks[src_idx], blocks[dst_idx])
    yield from set(zip(*(column.tolist() for column in output_columns)))
