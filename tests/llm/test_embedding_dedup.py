import numpy as np
import pyarrow as pa

from pedalcast.llm import queries
from pedalcast.llm.embedding_dedup import find_embedding_duplicates
from pedalcast.llm.quantizer import IndexConfig, Quantizer
from pedalcast.llm.statements import EMBEDDING_DEDUP_SQL
from tests.builders import collect_sorted_tuples
from tests.comparison import assert_same_table
from tests.llm.builders import run_sql, read_sample_table, write_tables


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def random_vectors(n, seed):
    return l2_normalize(np.random.default_rng(seed).standard_normal((n, 64)))


def rotate_vectors(vectors, cosine, seed):
    orthogonal = random_vectors(len(vectors), seed)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def make_embeddings_table(vectors, labels):
    embedding = pa.array(
        [v if v is None else list(v) for v in vectors], pa.list_(pa.float32())
    )
    ids = pa.array(range(len(labels)), pa.int64())
    labels = pa.array(labels, pa.int32())
    return pa.table({"vec_id": ids, "embedding": embedding, "label": labels})


def test_groups_match_brute_force_with_duplicate_and_degenerate_vectors(
    spark, sample_dir, tmp_path
):
    sample = read_sample_table(sample_dir, "embeddings")
    vectors = np.array(sample["embedding"].to_pylist())
    labels = sample["label"].to_pylist()
    similar_vectors = [
        *rotate_vectors(vectors[:20], 0.97, 1),
        *rotate_vectors(vectors[:20], 0.929, 2),
        *9 * vectors[:20],
    ]
    degenerate_vectors = [
        None,
        [],
        [0.0] * 64,
        [None] + [1.0] * 63,
        [np.nan] * 64,
        [np.inf] * 64,
        [1.0, 2.0],
    ] * 2
    embeddings = make_embeddings_table(
        [*vectors, *similar_vectors, *[vectors[0]] * 6, *degenerate_vectors],
        [
            *labels,
            *labels[:20] * 3,
            *labels[:1] * 3,
            99,
            None,
            None,
            *[1] * len(degenerate_vectors),
        ],
    )
    result_df = queries.embedding_dedup(
        spark, write_tables(tmp_path, embeddings=embeddings)
    )
    assert_same_table(
        result_df.toArrow(), run_sql(EMBEDDING_DEDUP_SQL, embeddings=embeddings)
    )


def test_recall_near_threshold_with_skewed_cluster(spark):
    base = random_vectors(600, 0)
    cluster = rotate_vectors(np.repeat(random_vectors(1, 1), 600, axis=0), 0.99, 2)
    vectors = np.vstack([base, rotate_vectors(base, 0.9305, 3), cluster])
    df = spark.createDataFrame(make_embeddings_table(vectors, [0] * len(vectors)))
    n_links = np.array(
        [
            n
            for _, n, *_ in collect_sorted_tuples(
                find_embedding_duplicates(df, block_size=150)
            )
        ]
    )

    exact_n_links = (vectors @ vectors.T >= 0.93).sum(axis=1) - 1
    assert (n_links <= exact_n_links).all()
    assert n_links[:1200].sum() >= 0.98 * exact_n_links[:1200].sum()
    assert (n_links[1200:] == exact_n_links[1200:]).all()


def test_counts_each_edge_once_in_cluster_of_varying_density(spark):
    centroid = np.repeat(random_vectors(1, 0), 60, axis=0)
    vector_groups = [
        rotate_vectors(centroid, cosine, seed)
        for seed, cosine in enumerate((0.999, 0.99, 0.98, 0.96), 1)
    ]
    embeddings = make_embeddings_table(np.vstack(vector_groups), [0] * 240)
    single_list_config = IndexConfig(sample_rows=31)
    result_df = find_embedding_duplicates(
        spark.createDataFrame(embeddings), plan=single_list_config, block_size=25
    )
    assert_same_table(
        result_df.toArrow(), run_sql(EMBEDDING_DEDUP_SQL, embeddings=embeddings)
    )


def test_approximate_distances_are_within_quantization_error_and_prune_most_pairs():
    vectors = random_vectors(1000, 0)
    query_vectors = random_vectors(50, 1)
    quantizer = Quantizer.fit(vectors, 1000, 0.93, IndexConfig())
    codes, errors = quantizer.encode(vectors, np.full(1000, 3))
    approx_distances = np.sqrt(quantizer.squared_distances(query_vectors, 3, codes))
    exact_distances = np.linalg.norm(vectors[:, None] - query_vectors, axis=2)
    assert (np.abs(approx_distances - exact_distances) <= errors[:, None] + 1e-4).all()
    assert (approx_distances > errors[:, None] + 0.375).mean() > 0.99
    assert quantizer.n_probes < len(quantizer.centroids) / 2


def test_handles_duplicate_and_null_ids_column_collisions_and_empty_input(spark):
    rows = [
        (1, [1e200, 0.0]),
        (1, [1e200, 0.0]),
        (2, [1e-200, 0.0]),
        (None, [1.0, 0.0]),
    ]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    df = df.selectExpr("*", "'a' AS label", "0 AS node", "0 AS kept", "0 AS n_links")
    assert collect_sorted_tuples(find_embedding_duplicates(df)) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]
    assert collect_sorted_tuples(find_embedding_duplicates(df.limit(0))) == []
