"""Near-duplicate clustering using bottom-k sketches, an inverted index and exact Jaccard similarity.

1. Deduplicate identical shingle sets, keeping one representative of each.
2. Build posting lists from sketch values and apply prefix filtering. A true pair shares many values, so each document
   can skip nearly that many of its longest lists without missing a match. This removes most boilerplate from the search.
3. Pack the candidate documents into bounded blocks. Each task compares one tile of at most two blocks and returns
   at most one edge per document, so candidate pairs are never materialized as rows.
4. In the first pass, compare each block with its most central neighbouring document, typically the original that the
   copies were edited from. This connects a group of any size in linear time.
5. In the second pass, compare each document outside a list's largest cluster with every document on that list,
   unless it has too many unique shingles to reach the similarity threshold.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.llm.components import EDGE_SCHEMA, connected_components
from tierforge.llm.frames import broadcast_if_small
from tierforge.llm.sketches import (
    SKETCH_SCHEMA,
    SimilarityRule,
    validate_similarity_rule,
    find_tile_edges,
)
from tierforge.llm.words import apply_text_udf
from tierforge.tables.scratch import materialize, scratch_tables

# Average size of a full block. Long documents reach the shingle limit first.
BLOCK_DOCUMENTS = 128
BLOCK_SHINGLES = 1 << 18

CheckpointFn = Callable[[DataFrame], DataFrame]


def cluster_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id, n_shingles, component_id, kept`` for each input row.

    ``component_id`` is the minimum id in a connected component of near duplicates, and only that document is kept.
    A text that is null or has no words has no shingles and matches nothing. A text shorter than the shingle width is a
    single shingle. Texts are never truncated. Rows that share an id count as one document, which can match through any
    of its texts. A row with a null id matches nothing, has no component and is kept.
    """
    validate_similarity_rule(rule)
    texts_df = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    with scratch_tables(docs.sparkSession) as save:
        sketches_df = save(
            texts_df.select(
                "doc_id", apply_text_udf(rule.sketch, SKETCH_SCHEMA).alias("s")
            ).select("doc_id", "s.*")
        )
        by_fingerprint = sketches_df.filter(
            "doc_id IS NOT NULL AND n_shingles > 0"
        ).groupBy("fingerprint", "n_shingles")
        sets_df = save(
            by_fingerprint.agg(
                F.min("doc_id").alias("doc_id"), F.first("sketch").alias("sketch")
            )
        )
        clusters_df = _cluster_shingle_sets(sets_df, texts_df, rule, save)

        cluster_lookup_df = sets_df.join(clusters_df, "doc_id", "left").select(
            "fingerprint", F.coalesce("node", "doc_id").alias("node")
        )
        component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("node", "doc_id"))
        rows = sketches_df.join(cluster_lookup_df, "fingerprint", "left").select(
            "doc_id", "n_shingles", component_id.alias("node")
        )
        rows = _merge_clusters_by_doc_id(save(rows), save)
        is_canonical = F.col("doc_id").eqNullSafe(F.col("node"))
        return materialize(
            rows.select(
                "doc_id",
                "n_shingles",
                F.col("node").alias("component_id"),
                is_canonical.alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return the rows of documents kept by ``cluster_near_duplicates``, deduplicated by id and text."""
    clusters_df = cluster_near_duplicates(docs, rule).filter(
        F.col("doc_id").isNotNull()
    )
    duplicates_df = materialize(
        clusters_df.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    single_row_df = docs.join(
        broadcast_if_small(duplicates_df.select("doc_id")), "doc_id", "left_anti"
    )
    multi_row_df = docs.join(
        broadcast_if_small(duplicates_df.filter("kept").select("doc_id")),
        "doc_id",
        "left_semi",
    )
    return single_row_df.unionByName(
        multi_row_df.dropDuplicates(["doc_id", "text"])
    ).to(docs.schema)


def _cluster_shingle_sets(
    sets_df: DataFrame, texts_df: DataFrame, rule: SimilarityRule, save: CheckpointFn
) -> DataFrame:
    """Return ``doc_id, node`` for each representative on a posting list, where ``node`` is its cluster's minimum id."""
    candidates_df = save(_get_posting_list_memberships(sets_df, rule))
    texts_df = save(
        texts_df.join(
            broadcast_if_small(candidates_df.select("doc_id")), "doc_id", "left_semi"
        ).distinct()
    )

    members_df = save(
        _assign_blocks(
            candidates_df.withColumn("node", F.col("doc_id")), F.col("lists")[0]
        )
    )
    edges_df = _compare_tiles(_build_hub_tiles(members_df), texts_df, rule)
    candidates_df = save(
        _map_to_component_roots(
            members_df.drop("block", "centrality"), connected_components(edges_df, save)
        )
    )

    unresolved_df = save(_filter_unresolved_lists(candidates_df))
    if not unresolved_df.isEmpty():
        unresolved_df = save(_filter_by_shared_shingles(unresolved_df, texts_df, rule))
    if not unresolved_df.isEmpty():
        members_df = save(
            _assign_blocks(
                unresolved_df, "nearest_class", "is_core", F.size("outside") > 0
            )
        )
        edges_df = _compare_tiles(_build_remaining_tiles(members_df), texts_df, rule)
        candidates_df = _map_to_component_roots(
            candidates_df, connected_components(edges_df, save)
        )
    return candidates_df.select("doc_id", "node")


def _get_posting_list_memberships(
    sets_df: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return ``doc_id, n_shingles, centrality, lists`` with the posting lists to search per document, longest first.

    A true pair shares ``min_overlap`` sketch values, so it still shares one after each document drops its
    ``min_overlap - 1`` longest lists. If a set is small enough that its union with any match fits in a sketch, the exact
    percentage applies. ``centrality`` is the total length of the document's lists before any are dropped.
    """
    postings_df = sets_df.select("doc_id", F.explode("sketch").alias("list"))
    lengths_df = (
        postings_df.groupBy("list")
        .agg(F.count("*").alias("length"))
        .filter("length > 1")
    )
    sorted_lists = F.sort_array(F.collect_list(F.struct("length", "list")), asc=False)[
        "list"
    ]
    lists_by_doc = postings_df.join(lengths_df, "list").groupBy("doc_id")
    lists_by_doc = lists_by_doc.agg(
        sorted_lists.alias("lists"), F.sum("length").alias("centrality")
    )
    sizes_df = sets_df.groupBy("doc_id").agg(
        F.min("n_shingles").alias("fewest"), F.max("n_shingles").alias("n_shingles")
    )
    exact_overlap = F.ceil(F.col("fewest") * rule.percent / 100)
    fits_in_sketch = 100 * F.col("n_shingles") <= rule.percent * rule.sketch_size
    min_overlap = (
        F.when(fits_in_sketch, exact_overlap)
        .otherwise(F.least(exact_overlap, F.lit(rule.least_shared)))
        .cast("int")
    )
    lists = F.slice("lists", min_overlap, F.size("lists")).alias("lists")
    return (
        lists_by_doc.join(sizes_df, "doc_id")
        .select("doc_id", "n_shingles", "centrality", lists)
        .filter(F.size("lists") > 0)
    )


def _assign_blocks(candidates_df: DataFrame, *blocking_keys: Column | str) -> DataFrame:
    """Add a ``block`` column, grouping documents by ``blocking_keys`` and salting groups that exceed the block size."""
    keyed_df = candidates_df.withColumn("kind", F.xxhash64(*blocking_keys))
    load = F.sum(F.greatest("n_shingles", F.lit(BLOCK_SHINGLES // BLOCK_DOCUMENTS)))
    block_counts_df = keyed_df.groupBy("kind").agg(
        F.ceil(load / BLOCK_SHINGLES).alias("blocks")
    )
    block_id = F.xxhash64("kind", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
    return keyed_df.join(block_counts_df, "kind").select(
        *candidates_df.columns, block_id.alias("block")
    )


def _build_hub_tiles(members_df: DataFrame) -> DataFrame:
    """Return ``tile, doc_id, node``, pairing each block with its hub: the most central document on most of its lists."""
    postings_df = members_df.select(
        F.explode("lists").alias("list"), "block", "doc_id", "centrality"
    )
    list_hubs_df = postings_df.groupBy("list").agg(
        F.max(F.struct("centrality", "doc_id"))["doc_id"].alias("hub")
    )
    hub_counts_df = (
        postings_df.join(list_hubs_df, "list")
        .filter("doc_id != hub")
        .groupBy("block", "hub")
        .count()
    )
    block_hubs_df = hub_counts_df.groupBy("block").agg(
        F.max(F.struct("count", "hub"))["hub"].alias("hub")
    )
    tiles_df = members_df.join(block_hubs_df, "block").select(
        F.array("block").alias("tile"), F.explode(F.array("doc_id", "hub"))
    )
    return tiles_df.distinct().selectExpr("tile", "col AS doc_id", "col AS node")


def _filter_unresolved_lists(candidates_df: DataFrame) -> DataFrame:
    """Keep only the posting lists that span multiple clusters.

    ``outside`` holds the lists where the document is not in the largest cluster. ``nearest_class`` is the largest
    cluster on any of the document's remaining lists.
    """
    other_cols = candidates_df.drop("lists").columns
    postings_df = candidates_df.select(
        *other_cols, F.posexplode("lists").alias("place", "list")
    )
    cluster_sizes_df = postings_df.groupBy("list", "node").count()
    largest_cluster = F.max(F.struct("count", "node")).alias("largest")
    unresolved_df = (
        cluster_sizes_df.groupBy("list")
        .agg(largest_cluster, F.count("*").alias("classes"))
        .filter("classes > 1")
    )
    lists = F.sort_array(F.collect_list(F.struct("place", "list")))["list"].alias(
        "lists"
    )
    outside_lists = F.collect_list(
        F.when(F.col("node") != F.col("largest.node"), F.col("list"))
    ).alias("outside")
    nearest_cluster = F.max("largest")["node"].alias("nearest_class")
    return (
        postings_df.join(unresolved_df, "list")
        .groupBy(*other_cols)
        .agg(lists, outside_lists, nearest_cluster)
    )


def _filter_by_shared_shingles(
    candidates_df: DataFrame, texts_df: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Drop documents with too many unique shingles (found in no other candidate) to match, and add ``is_core``.

    Unique shingles on both sides lower a pair's similarity, so at least one side of a match uses at most half of its
    allowance. Such documents are marked as core.
    """
    shingles = apply_text_udf(
        lambda batch: rule.shingle_sets(batch).to_arrow(), "array<long>"
    )
    shingles_df = texts_df.join(candidates_df, "doc_id", "left_semi").select(
        "doc_id", shingles.alias("shingles")
    )
    text_key = F.xxhash64("doc_id", "shingles").alias("holder")
    shingles_df = shingles_df.select(
        "doc_id", text_key, F.size("shingles").cast("long").alias("size"), "shingles"
    )
    by_shingle = shingles_df.select(
        "doc_id", "holder", "size", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    frequencies_df = by_shingle.agg(
        *(F.min(name).alias(name) for name in ("doc_id", "holder", "size")),
        F.count("*").alias("n")
    )
    unique_counts_df = (
        frequencies_df.filter("n = 1")
        .groupBy("doc_id", "holder", "size")
        .agg(F.count("*").alias("own"))
    )
    cost = rule.percent * F.col("own")
    allowance = (100 - rule.percent) * (F.col("size") - F.col("own"))
    violations_df = unique_counts_df.groupBy("doc_id").agg(
        F.count_if(cost > allowance).alias("hopeless"),
        F.count_if(2 * cost > allowance).alias("fringe"),
    )
    eligible_df = (
        texts_df.groupBy("doc_id")
        .count()
        .join(violations_df, "doc_id", "left")
        .fillna(0)
        .filter("hopeless < count")
    )
    return candidates_df.join(
        eligible_df.select("doc_id", F.expr("fringe < count").alias("is_core")),
        "doc_id",
    )


def _build_remaining_tiles(members_df: DataFrame) -> DataFrame:
    """Pair each block that has a document outside a list's largest cluster with every block on that list.

    At least one block in each pair must contain core documents.
    """
    minority_blocks_df = members_df.select(
        F.explode("outside").alias("list"), "block", "is_core"
    ).distinct()
    all_blocks_df = (
        members_df.select(F.explode("lists"), "block", "is_core")
        .distinct()
        .toDF("list", "other", "other_is_core")
    )
    block_pairs_df = minority_blocks_df.join(all_blocks_df, "list").filter(
        "is_core OR other_is_core"
    )
    tiles_df = block_pairs_df.select(
        F.sort_array(F.array_distinct(F.array("block", "other"))).alias("tile")
    ).distinct()
    return (
        tiles_df.withColumn("block", F.explode("tile"))
        .join(members_df, "block")
        .select("tile", "doc_id", "node")
    )


def _compare_tiles(
    tiles_df: DataFrame, texts_df: DataFrame, rule: SimilarityRule
) -> DataFrame:
    min_shared = rule.least_shared

    def compare_tile(tile: pa.Table) -> pa.Table:
        return pa.table(
            find_tile_edges(
                tile["text"].combine_chunks(), tile["node"].to_numpy(), rule, min_shared
            )
        )

    return (
        tiles_df.join(texts_df, "doc_id")
        .drop("doc_id")
        .groupBy("tile")
        .applyInArrow(compare_tile, EDGE_SCHEMA)
    )


def _map_to_component_roots(rows: DataFrame, components_df: DataFrame) -> DataFrame:
    """Replace each ``node`` with the minimum id in its connected component."""
    return (
        rows.join(components_df, "node", "left")
        .withColumn("node", F.coalesce("parent", "node"))
        .drop("parent")
    )


def _merge_clusters_by_doc_id(rows: DataFrame, save: CheckpointFn) -> DataFrame:
    """Merge clusters that contain different texts with the same ``doc_id``."""
    node_ranges_df = rows.groupBy("doc_id").agg(
        F.min("node").alias("parent"), F.max("node").alias("last")
    )
    multi_cluster_df = save(node_ranges_df.filter("parent < last"))
    if multi_cluster_df.isEmpty():
        return rows
    edges_df = (
        rows.join(multi_cluster_df, "doc_id")
        .filter("parent < node")
        .select("node", "parent")
    )
    return _map_to_component_roots(rows, connected_components(edges_df, save))
