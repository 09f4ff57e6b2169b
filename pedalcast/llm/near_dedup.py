"""Near-duplicate detection with bottom-k MinHash sketches.

A document's sketch is the k smallest values of one hash function over its shingles. Documents whose
sketches share a value appear in that value's posting list. Their similarity is estimated from the
sketch of their union, and the remaining candidate pairs are verified on their full shingle sets.

Posting lists are never truncated or expanded into all pairs. Four techniques keep long lists cheap:

- Exact duplicates are collapsed to one representative.
- Near-duplicates share many sketch values, so they also share one outside their most frequent ones.
  Prefix filtering therefore skips those frequent values, which is where boilerplate ends up.
- A list's members are first compared only with its leader, which resolves clusters of
  near-duplicates in linear time. Members still unconnected are then compared in bounded-size tiles.
- A sketch is too coarse to filter out texts that are half boilerplate. When many of them skew a
  list, they are reindexed with their full shingle sets as sketches, which removes estimation error.
"""

import sys
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from pedalcast.llm import corpus, ragged
from pedalcast.llm.components import (
    EDGE_SCHEMA,
    to_star_edges,
    connected_components,
    with_component,
)
from pedalcast.llm.shingles import ShingleSets, SimilarityConfig
from pedalcast.llm.tasks import Columns, batch_to_columns, map_groups, map_texts
from pedalcast.runtime import broadcast_if_small, checkpoint_reliably

# When sizing tiles, each document counts as one unit, plus one unit per this many shingles.
_SHINGLES_PER_WEIGHT = 1_000
_SHORT_LISTS_PER_BLOCK = 4
_SKEW_THRESHOLD_BLOCKS = 4
_SKETCH_SCHEMA = (
    "doc_id long, digest binary, n_shingles long, least_shared int, sketch array<long>"
)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_size: int = 400,
) -> DataFrame:
    """Cluster documents into connected components by the Jaccard similarity of word shingles.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its component) and ``kept``. A text that is null or has no words has no shingles and matches
    nothing. Rows with a null id are dropped, and the rest are deduplicated by id. ``block_size``
    limits the short documents on each side of a task's comparison; it does not affect the result.
    """
    texts = corpus.select_texts(docs)
    sketches = checkpoint_reliably(_compute_sketches(texts, similarity))
    exact_duplicates = _find_exact_copies(sketches)
    originals = sketches.join(exact_duplicates.select("doc_id"), "doc_id", "left_anti")
    postings = checkpoint_reliably(_build_postings(originals))

    candidate_ids = checkpoint_reliably(postings.select("doc_id").distinct())
    texts = checkpoint_reliably(
        texts.join(
            broadcast_if_small(candidate_ids, candidate_ids.count()),
            "doc_id",
            "left_semi",
        )
    )
    initial_components = connected_components(
        _link_to_representatives(postings, texts, similarity)
    )
    cross_edges = _find_cross_component_edges(
        postings, initial_components, texts, similarity, block_size
    )
    components = connected_components(cross_edges.union(initial_components))

    docs_with_original = sketches.join(exact_duplicates, "doc_id", "left").select(
        "doc_id", "n_shingles", coalesce("original", "doc_id").alias("original")
    )
    return with_component(docs_with_original, components, "original").select(
        "doc_id",
        "n_shingles",
        "component_id",
        expr("doc_id = component_id").alias("kept"),
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> Columns:
        shingle_sets = ShingleSets(batch["text"], similarity)
        return batch_to_columns(batch) | {
            "n_shingles": shingle_sets.sizes,
            "least_shared": shingle_sets.least_shared,
            "sketch": ragged.to_lists(shingle_sets.retained, shingle_sets.n_retained),
        }

    return map_texts(
        texts.withColumn("digest", unhex(sha2("text", 256))),
        sketch_batch,
        _SKETCH_SCHEMA,
    )


def _find_exact_copies(sketches: DataFrame) -> DataFrame:
    """Map each exact duplicate to its earliest ``original``, skipping texts without words."""
    non_empty = sketches.filter("n_shingles > 0").select("doc_id", "digest")
    digest_groups = non_empty.groupBy("digest").agg(
        F.min("doc_id").alias("original"), count("*").alias("n")
    )
    duplicates = non_empty.join(
        checkpoint_reliably(digest_groups.filter("n > 1")), "digest"
    )
    return checkpoint_reliably(
        duplicates.filter("doc_id > original").select("doc_id", "original")
    )


def _build_postings(sketches: DataFrame) -> DataFrame:
    """Build the inverted index, with one row per document and indexed sketch ``value``.

    Two sketches that share ``least_shared`` values still share one after each drops its
    ``least_shared - 1`` most frequent. ``slack`` is how many more a document could have dropped.
    """
    sketch_values = sketches.select("doc_id", explode("sketch").alias("value"))
    frequencies = checkpoint_reliably(
        sketch_values.groupBy("value").count().filter("count > 1")
    )
    by_frequency_desc = sort_array(collect_list(struct("count", "value")), asc=False)
    indexed_values = F.slice("shared", col("least_shared"), size("shared"))
    return (
        sketch_values.join(frequencies, "value")
        .groupBy("doc_id")
        .agg(by_frequency_desc["value"].alias("shared"))
        .join(sketches.select("doc_id", "n_shingles", "least_shared"), "doc_id")
        .select(
            "doc_id", "n_shingles", posexplode(indexed_values).alias("slack", "value")
        )
    )


def _link_to_representatives(
    postings: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Compare each posting list's members with its leader, the one with the least unique text."""

    def verify_pairs(batch: pa.RecordBatch) -> Columns:
        ids = np.concatenate([batch["doc_id"], batch["leader"]])
        ids, first_indices, inverse_indices = np.unique(
            ids, return_index=True, return_inverse=True
        )
        pair_texts = pa.concat_arrays([batch["text"], batch["leader_text"]])
        verified_pairs = ShingleSets(
            pair_texts.take(first_indices), similarity
        ).near_copies(inverse_indices.reshape(2, -1).T)
        return to_star_edges(*ids[verified_pairs].T)

    leader = F.min(struct(-col("slack"), "n_shingles", "doc_id"))
    leaders = postings.groupBy("value").agg(
        leader["doc_id"].alias("leader"), leader["n_shingles"].alias("leader_shingles")
    )
    size_cols = "n_shingles", "leader_shingles"
    candidate_pairs = (
        postings.join(checkpoint_reliably(leaders), "value")
        .filter("doc_id != leader")
        .filter(100 * least(*size_cols) >= similarity.percent * greatest(*size_cols))
        .select("doc_id", "leader")
        .distinct()
        .join(texts, "doc_id")
        .join(texts.toDF("leader", "leader_text"), "leader")
    )
    return map_texts(candidate_pairs, verify_pairs, EDGE_SCHEMA)


def _find_cross_component_edges(
    postings: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Find near-duplicate edges between distinct ``components`` that share a posting list."""
    block_weight = block_size * _SHINGLES_PER_WEIGHT
    members, list_stats = _find_multi_component_lists(
        with_component(postings, components, "doc_id")
    )

    is_skewed = (
        col("weight") - col("largest_weight") > _SKEW_THRESHOLD_BLOCKS * block_weight
    )
    if list_stats.filter(is_skewed).count():
        skewed_ids = (
            members.join(list_stats.filter(is_skewed), "value")
            .select("doc_id")
            .distinct()
        )
        exact_similarity = replace(similarity, sketch_size=sys.maxsize)
        reindexed = _build_postings(
            checkpoint_reliably(
                _compute_sketches(texts.join(skewed_ids, "doc_id"), exact_similarity)
            )
        )
        reindexed = with_component(reindexed.drop("slack"), components, "doc_id")
        unskewed_members = members.join(
            list_stats.filter(~is_skewed), "value", "left_semi"
        )
        members, list_stats = _find_multi_component_lists(
            unskewed_members.unionByName(reindexed)
        )

    return _find_edges_in_tiles(
        _build_tiles(members, list_stats, block_weight).join(texts, "doc_id"),
        similarity,
    )


def _find_multi_component_lists(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the members and weights of the posting lists that span multiple components.

    A cluster of similar texts shares dozens of lists, most of which have the same first document.
    These lists are merged, with that document's id as their ``value``, so they are compared once.
    """
    postings = checkpoint_reliably(postings)
    is_mixed = (F.min("component_id") < F.max("component_id")).alias("is_mixed")
    first_docs = postings.groupBy("value").agg(F.min("doc_id").alias("first"), is_mixed)
    members = checkpoint_reliably(
        postings.join(checkpoint_reliably(first_docs.filter("is_mixed")), "value")
        .select(col("first").alias("value"), "doc_id", "n_shingles", "component_id")
        .distinct()
    )
    component_weights = members.groupBy("value", "component_id").agg(
        F.sum(col("n_shingles") + _SHINGLES_PER_WEIGHT).alias("weight")
    )
    list_stats = component_weights.groupBy("value").agg(
        F.max(struct("weight", "component_id"))["component_id"].alias("largest"),
        F.max("weight").alias("largest_weight"),
        F.sum("weight").alias("weight"),
    )
    return members, checkpoint_reliably(list_stats)


def _build_tiles(
    members: DataFrame, list_stats: DataFrame, block_weight: int
) -> DataFrame:
    """Split the unresolved posting lists into tiles that cover every cross-component pair.

    A tile is two blocks of a list, ``low`` and ``high``. The list's largest component gets its own
    blocks, which are never paired together. Short lists are pooled into tiles of one block, -1.
    """
    is_short = col("weight") <= block_weight // _SHORT_LISTS_PER_BLOCK
    n_pools = (
        list_stats.filter(is_short).agg(F.sum("weight")).first()[0] or 0
    ) // block_weight + 1
    pool_key = when(is_short, pmod(xxhash64("value"), n_pools)).otherwise(col("value"))

    is_outside_largest = col("component_id") != col("largest")
    doc_hash = xxhash64("doc_id")
    n_other_blocks = ceil((col("weight") - col("largest_weight")) / block_weight)
    n_largest_blocks = ceil(col("largest_weight") / block_weight)
    block = when(is_short, -1).when(is_outside_largest, pmod(doc_hash, n_other_blocks))
    block = block.otherwise(n_other_blocks + pmod(doc_hash, n_largest_blocks))
    partner_blocks = sequence(
        lit(0),
        n_other_blocks + when(is_outside_largest, n_largest_blocks).otherwise(0) - 1,
    )
    partner_blocks = when(is_short, array(block)).otherwise(partner_blocks)
    return (
        members.join(list_stats, "value")
        .withColumns({"block": block, "partner": explode(partner_blocks)})
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .select(
            pool_key.alias("value"), "low", "high", "block", "doc_id", "component_id"
        )
    )


def _find_edges_in_tiles(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def find_tile_edges(tile: pa.RecordBatch) -> Columns:
        component_ids = tile["component_id"].to_numpy()
        block_ids = tile["block"].to_numpy()
        shingle_sets = ShingleSets(tile["text"], similarity)
        is_candidate = shingle_sets.overlaps() & np.less.outer(
            component_ids, component_ids
        )
        if tile["low"][0] != tile["high"][0]:
            is_candidate &= np.not_equal.outer(block_ids, block_ids)
        return to_star_edges(
            *component_ids[shingle_sets.near_copies(np.argwhere(is_candidate))].T
        )

    return map_groups(tiles, ["value", "low", "high"], find_tile_edges, EDGE_SCHEMA)
