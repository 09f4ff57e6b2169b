"""Near-duplicate embedding detection using an inverted file index with product quantisation (IVF-PQ).

Each vector is stored as PQ codes in the inverted list of its nearest centroid and probes its
nearest lists. Approximate distances come from lookup tables. Each code is stored with its
quantisation error, so triangle-inequality pruning never discards a true match. The remaining
candidates are verified by exact cosine similarity. Tasks emit counts and spanning edges rather
than all matching pairs.

Large clusters avoid pairwise comparisons. Identical vectors collapse to one representative.
Vectors within half the distance threshold of a centroid (its *core*) all match each other, so they
only need to be counted.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from pedalcast.llm import corpus, ragged
from pedalcast.llm.components import (
    EDGE_SCHEMA,
    to_star_edges,
    connected_components,
    with_component,
)
from pedalcast.llm.quantizer import IndexConfig, Quantizer
from pedalcast.llm.tasks import Columns, batch_to_columns, map_groups, map_partitions
from pedalcast.runtime import broadcast_if_small, checkpoint_reliably, create_empty_df

_INVERTED_LIST_KEY = ["label", "width", "list"]
_QUANTIZED_SCHEMA = "probes array<int>, codes binary, error float, core int"
_MATCH_SCHEMA = f"{EDGE_SCHEMA}, n_links long"
# Allow for rounding error in the single-precision lookup tables.
_ROUNDING_TOLERANCE = 1e-4


def find_embedding_duplicates(
    vectors_df: DataFrame,
    cosine: float = 0.93,
    plan: IndexConfig = IndexConfig(),
    block_size: int = 1024,
) -> DataFrame:
    """Match rows with the same ``label`` whose ``embedding`` similarity is at least ``cosine``.

    Returns every ``vec_id`` with ``n_links`` (direct matches), ``component_id`` (the smallest id in
    its connected component) and ``kept``. A row has no matches if its label is null, or its vector
    is null, empty or zero, or contains a null or non-finite value. Vectors of different dimensions
    never match. Rows with a null id are dropped, and the rest are deduplicated by id. ``block_size``
    limits the number of vectors on each side of a comparison; it does not affect the result.
    """
    columns = col("vec_id").cast("long"), "label", "embedding"
    vectors_df = corpus.deduplicate_by_key(
        vectors_df.select(*columns), "vec_id", "embedding"
    )
    valid_df = vectors_df.filter(
        col("label").isNotNull() & _is_finite_nonzero("embedding")
    )
    distinct_df = checkpoint_reliably(
        valid_df.groupBy("label", "embedding")
        .agg(F.min("vec_id").alias("node"), count("*").alias("n_copies"))
        .withColumn("width", size("embedding"))
    )
    matches_df = checkpoint_reliably(
        _find_similar_vectors(distinct_df, cosine, plan, block_size)
    )
    degrees_df = checkpoint_reliably(
        matches_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    )
    components_df = connected_components(matches_df.filter("node != parent"))

    duplicates_df = valid_df.join(
        distinct_df.filter("n_copies > 1"), ["label", "embedding"]
    )
    assignments_df = (
        vectors_df.select("vec_id")
        .join(duplicates_df.select("vec_id", "node", "n_copies"), "vec_id", "left")
        .withColumn("node", coalesce("node", "vec_id"))
        .join(
            checkpoint_reliably(with_component(degrees_df, components_df, "node")),
            "node",
            "left",
        )
        .fillna({"n_links": 0, "n_copies": 1})
    )
    component_id = coalesce("component_id", "node")
    return assignments_df.select(
        "vec_id",
        expr("n_links + n_copies - 1").alias("n_links"),
        component_id.alias("component_id"),
        (col("vec_id") == component_id).alias("kept"),
    )


def _is_finite_nonzero(vector_col: str) -> Column:
    is_finite = forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return is_finite & exists(vector_col, lambda x: x != 0)


def _normalize_vectors(embeddings: pa.Array, width: int) -> np.ndarray:
    """Return L2-normalised float64 vectors, zero-padded to ``width``."""
    values, widths = ragged.from_lists(embeddings)
    matrix = np.zeros((len(widths), width))
    matrix[np.arange(width) < widths[:, None]] = values.to_numpy()
    # Rescale first so that squaring extreme values cannot overflow or underflow.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _find_similar_vectors(
    distinct_df: DataFrame, cosine: float, plan: IndexConfig, block_size: int
) -> DataFrame:
    group_sizes_df = distinct_df.groupBy("label", "width").count()
    n_rows, max_group_size, width = group_sizes_df.agg(
        F.sum("count"), F.max("count"), F.max("width")
    ).first()
    if not n_rows:
        return create_empty_df(
            distinct_df.sparkSession, StructType.fromDDL(_MATCH_SCHEMA)
        )
    width += -width % plan.subspace_width
    sample = corpus.bounded_sample(
        distinct_df, "node", n_rows, plan.sample_rows
    ).toArrow()
    sample = _normalize_vectors(sample["embedding"].combine_chunks(), width)
    quantizer = Quantizer.fit(sample, max_group_size, cosine, plan)

    schema = StructType([*distinct_df.schema, *StructType.fromDDL(_QUANTIZED_SCHEMA)])
    quantize = partial(_quantize_batch, quantizer, cosine)
    index_df = checkpoint_reliably(
        map_partitions(distinct_df, partial(map, quantize), schema)
    )
    tile_key = [*_INVERTED_LIST_KEY, "query_block", "held_block"]
    compare = partial(_compare_tile, quantizer, cosine)
    return map_groups(
        _build_tiles(index_df, block_size), tile_key, compare, _MATCH_SCHEMA
    ).union(_build_core_edges(index_df))


def _quantize_batch(
    quantizer: Quantizer, cosine: float, batch: pa.RecordBatch
) -> Columns:
    vectors = _normalize_vectors(batch["embedding"], quantizer.centroids.shape[1])
    probes = quantizer.probes(vectors.astype(np.float32))
    codes, errors = quantizer.encode(vectors, probes[:, 0])
    return batch_to_columns(batch) | {
        "probes": ragged.to_lists(
            probes.ravel(), np.full(len(probes), probes.shape[1])
        ),
        "codes": ragged.to_binaries(
            codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
        ),
        "error": errors,
        "core": quantizer.cores(vectors, cosine),
    }


def _build_core_edges(index_df: DataFrame) -> DataFrame:
    core_key = ["label", "width", "core"]
    members_df = index_df.filter("core >= 0").select(*core_key, "node", "n_copies")
    cores_df = members_df.groupBy(core_key).agg(
        F.min("node").alias("parent"), F.sum("n_copies").alias("n")
    )
    return members_df.join(checkpoint_reliably(cores_df), core_key).selectExpr(
        "node", "parent", "n - n_copies"
    )


def _build_tiles(index_df: DataFrame, block_size: int) -> DataFrame:
    """Split each list's query and indexed vectors into blocks, and build a tile per block pair.

    A list's oversized core (``crowd``) gets separate blocks with negative ids. These are never
    paired with each other.
    """
    probes_df = index_df.select("*", posexplode("probes").alias("rank", "list"))
    block_counts_df = checkpoint_reliably(_count_blocks(probes_df, block_size))
    probes_df = probes_df.join(
        broadcast_if_small(block_counts_df, block_counts_df.count()), _INVERTED_LIST_KEY
    )
    in_oversized_core = col("core").eqNullSafe(col("crowd"))

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        row_hash = xxhash64("node", "list")
        core_block = when(
            in_oversized_core, -1 - pmod(row_hash, f"crowd_{side}_blocks")
        )
        first_block = when(in_oversized_core, 0).otherwise(
            -col(f"crowd_{other_side}_blocks")
        )
        last_block = col(f"{other_side}_blocks") - 1
        return df.filter(first_block <= last_block).select(
            *index_df.columns,
            "list",
            lit(side == "held").alias("held"),
            core_block.otherwise(pmod(row_hash, f"{side}_blocks")).alias(
                f"{side}_block"
            ),
            explode(sequence(first_block, last_block)).alias(f"{other_side}_block"),
        )

    indexed_tiles_df = assign_tiles(probes_df.filter("rank = 0"), "held", "query")
    return indexed_tiles_df.unionByName(assign_tiles(probes_df, "query", "held"))


def _count_blocks(probes_df: DataFrame, block_size: int) -> DataFrame:
    """Find each list's largest oversized core (``crowd``), if any, and count blocks in and outside it."""
    core_counts_df = probes_df.groupBy(*_INVERTED_LIST_KEY, "core").agg(
        count_if(col("rank") == 0).alias("held"), count("*").alias("query")
    )
    is_oversized = (col("core") >= 0) & (col("query") > block_size)
    oversized_core = F.max(when(is_oversized, struct("query", "held", "core")))
    block_counts = []
    for side in ("held", "query"):
        core_size = coalesce(oversized_core[side], lit(0))
        block_counts.append(ceil(core_size / block_size).alias(f"crowd_{side}_blocks"))
        block_counts.append(
            ceil((F.sum(side) - core_size) / block_size).alias(f"{side}_blocks")
        )
    return core_counts_df.groupBy(*_INVERTED_LIST_KEY).agg(
        oversized_core["core"].alias("crowd"), *block_counts
    )


def _compare_tile(quantizer: Quantizer, cosine: float, tile: pa.RecordBatch) -> Columns:
    """Return a tile's matches as star edges, plus a match count for each matched vector."""
    is_indexed = tile["held"].to_numpy(zero_copy_only=False)
    indexed = np.flatnonzero(is_indexed)
    queries = np.flatnonzero(~is_indexed)
    ids, n_copies, cores = (
        tile[name].to_numpy() for name in ("node", "n_copies", "core")
    )
    vectors = _normalize_vectors(tile["embedding"], quantizer.centroids.shape[1])
    codes = ragged.from_binaries(tile["codes"])[0].reshape(len(ids), -1)
    probes = tile["probes"].flatten().to_numpy().reshape(len(ids), -1)

    search_radius = np.sqrt(2 - 2 * cosine) + tile["error"].to_numpy()[indexed, None]
    distances = quantizer.squared_distances(
        vectors[queries], tile["list"][0].as_py(), codes[indexed]
    )
    # Vectors that probe each other's lists are paired twice; count only the smaller id's query.
    probe_mask = np.zeros((len(indexed), len(quantizer.centroids)), bool)
    np.put_along_axis(probe_mask, probes[indexed], True, axis=1)
    eligible = ~probe_mask[:, probes[queries, 0]] | np.greater.outer(
        ids[indexed], ids[queries]
    )
    eligible &= np.not_equal.outer(cores[indexed], cores[queries]) | (
        cores[queries] < 0
    )
    candidates = eligible & (
        distances <= np.square(search_radius) + _ROUNDING_TOLERANCE
    )

    row_mask = candidates.any(axis=1)
    column_mask = candidates.any(axis=0)
    indexed = indexed[row_mask]
    queries = queries[column_mask]
    is_similar = vectors[indexed] @ vectors[queries].T >= cosine
    left, right = np.nonzero(is_similar & candidates[np.ix_(row_mask, column_mask)])
    left, right = indexed[left], queries[right]

    n_links = sum(
        np.bincount(a, n_copies[b], len(ids)) for a, b in ((left, right), (right, left))
    )
    star_edges = to_star_edges(ids[left], ids[right])
    has_links = n_links > 0
    return {
        endpoint: np.concatenate([ids[has_links], star_edges[endpoint]])
        for endpoint in star_edges
    } | {
        "n_links": np.pad(
            n_links[has_links].astype(np.int64), (0, len(star_edges["node"]))
        )
    }
