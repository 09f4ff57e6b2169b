"""Feature importance: split counts, permutation importance and per-prediction Shapley values."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    desc,
    explode_outer,
    expr,
    lit,
    pmod,
    posexplode,
)

from pedalcast.functions.arrays import posexplode_non_empty
from pedalcast.functions.serving import DEFAULT_SEED, seeded_hash
from pedalcast.models.ensemble import (
    Ensemble,
    Tree,
    select_child,
    to_input_matrix,
    leaf_values,
    matrix_to_list_array,
)
from pedalcast.models.evaluation import (
    ERROR_SUMS_SCHEMA,
    compute_error_sums,
    aggregate_errors,
)
from pedalcast.operators.ranking import top_n_per_group, get_latest_per_location
from pedalcast.operators.splitting import filter_complete_rows, has_all_inputs
from pedalcast.runtime import checkpoint_reliably, spread
from pedalcast.schemas import (
    FEATURE_KEY,
    INPUT_COLUMNS,
    LABEL_COL,
    LOCATION_COL,
    MODEL_KEY,
)

TOP_N_FEATURES = 10
# Expected size of the random groups within which feature values are permuted.
_SHUFFLE_GROUP_ROWS = 10_000


def _feature_name(index: Column) -> Column:
    return lit(list(INPUT_COLUMNS))[index].alias("feature")


def get_top_features(trees: DataFrame, n: int = TOP_N_FEATURES) -> DataFrame:
    """Return each model version's top ``n`` features by split count; ties go to the lower index.

    ``importance`` is the split count. ``position`` numbers the selected features from 1 in
    ascending order of importance, which is the plotting order for a bar chart.
    """
    n = min(n, len(INPUT_COLUMNS))
    split_count_sql = "count_if(node.leaf_value IS NULL AND node.input_index = {})"
    split_counts = array(
        *[expr(split_count_sql.format(index)) for index in range(len(INPUT_COLUMNS))]
    )
    importances = (
        trees.select(*MODEL_KEY, explode_outer("nodes").alias("node"))
        .groupBy(*MODEL_KEY)
        .agg(split_counts.alias("counts"))
        .select(*MODEL_KEY, posexplode("counts").alias("index", "importance"))
    )
    return top_n_per_group(
        importances, MODEL_KEY, [desc("importance"), "index"], n, "rank"
    ).select(
        *MODEL_KEY,
        _feature_name(col("index")),
        "importance",
        (n + 1 - col("rank")).alias("position"),
    )


def compute_permutation_importance(
    features: DataFrame, model: Ensemble, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Compute the increase in MAE when each feature's values are permuted across all rows.

    Rows are hashed into random groups of bounded size, randomly ordered, and their values rotated
    by one row. Each value is used once and is equally likely to move to any other row of the
    table. This evaluates all features with a single shuffle and no global sort.
    """
    complete_df = filter_complete_rows(features)
    n_groups = max(math.ceil(complete_df.count() / _SHUFFLE_GROUP_ROWS), 1)
    n_partitions = max(
        min(n_groups, complete_df.sparkSession.sparkContext.defaultParallelism),
        n_groups // 100,
    )

    def evaluate_group(group: pa.Table) -> pa.Table:
        values = to_input_matrix(
            group.sort_by("seat").select([*INPUT_COLUMNS, LABEL_COL]).columns
        )
        return pa.Table.from_batches(
            [compute_error_sums(_score_permutations(model, values[:-1]), values[-1])]
        )

    def hash_row_key(purpose: str) -> Column:
        return seeded_hash(*FEATURE_KEY, seed=seed, purpose=purpose)

    hashed_df = complete_df.select(
        *INPUT_COLUMNS,
        LABEL_COL,
        pmod(hash_row_key("group"), n_groups).cast("int").alias("group"),
        hash_row_key("seat").alias("seat"),
    )
    sums = (
        hashed_df.repartitionById(n_partitions, "group")
        .groupBy("group")
        .applyInArrow(evaluate_group, ERROR_SUMS_SCHEMA)
    )
    errors = checkpoint_reliably(aggregate_errors(sums))
    base_mae = errors.filter(col("forecast_no") == 0).select("mae").scalar()
    return (
        errors.filter(col("forecast_no") > 0)
        .withColumn("base_mae", base_mae)
        .withColumn("mae_increase", col("mae") - col("base_mae"))
        .select(
            _feature_name(col("forecast_no") - 1), "n_rows", "base_mae", "mae_increase"
        )
    )


def _score_permutations(model: Ensemble, inputs: np.ndarray) -> np.ndarray:
    """Return the baseline scores, then the scores with each feature in turn rotated by one sample."""
    permuted_inputs = np.roll(inputs, 1, axis=1)
    base_scores = np.zeros(inputs.shape[1])
    deltas = np.zeros_like(inputs)
    for tree in model.trees:
        values = leaf_values(tree)
        leaves_by_feature = _find_permuted_leaves(tree, inputs, permuted_inputs)
        tree_scores = values.take(leaves_by_feature.pop(None))
        base_scores += tree_scores
        for index, leaves in leaves_by_feature.items():
            deltas[index] += values.take(leaves) - tree_scores
    return np.vstack([base_scores, base_scores + deltas])


def _find_permuted_leaves(
    tree: Tree, inputs: np.ndarray, permuted_inputs: np.ndarray
) -> dict:
    """Return leaf indices keyed by the one feature permuted; ``None`` maps to the unpermuted leaves.

    A subtree that does not split on a feature reuses its unpermuted result.
    """
    index_type = np.min_scalar_type(len(tree)).type

    def find_leaves(node_index: int) -> dict:
        node = tree[node_index]
        if node.is_leaf:
            return {None: index_type(node_index)}
        left = find_leaves(node.left_child)
        right = find_leaves(node.right_child)
        base_mask, permuted_mask = (
            matrix[node.input_index] <= node.threshold
            for matrix in (inputs, permuted_inputs)
        )
        return {
            index: select_child(
                permuted_mask if index == node.input_index else base_mask,
                left.get(index, left[None]),
                right.get(index, right[None]),
            )
            for index in {node.input_index, *left, *right}
        }

    return find_leaves(0)


def explain_newest_scores(features: DataFrame, model: Ensemble) -> DataFrame:
    """Decompose the score of each location's latest row into a Shapley ``contribution`` per feature.

    An excluded feature is marginalized by following both branches of its splits, weighted by their
    training row counts. ``base_value`` is the score with all features excluded; adding the
    contributions gives ``score``. Locations whose latest row has a missing feature are skipped.
    """

    @arrow_udf("array<double>")
    def compute_contributions(*columns: pa.Array) -> pa.Array:
        return matrix_to_list_array(
            compute_shapley_values(model, to_input_matrix(columns))
        )

    return (
        get_latest_per_location(features)
        .filter(has_all_inputs())
        .transform(spread, *FEATURE_KEY)
        .select(
            LOCATION_COL,
            model.score().alias("score"),
            compute_contributions(*INPUT_COLUMNS).alias("parts"),
        )
        .select(
            LOCATION_COL,
            "score",
            posexplode_non_empty("parts", "index", "contribution"),
        )
        .select(
            col(LOCATION_COL).alias("location_id"),
            _feature_name(col("index")),
            "contribution",
            lit(base_value(model)).alias("base_value"),
            "score",
        )
    )


def base_value(model: Ensemble) -> float:
    """Return the model's expected score with all features marginalized."""
    return sum(
        leaf_value * math.prod(fraction for _, _, fraction in conditions.values())
        for tree in model.trees
        for leaf_value, conditions in _iter_leaf_paths(tree)
    )


def compute_shapley_values(model: Ensemble, inputs: np.ndarray) -> np.ndarray:
    """Compute exact Shapley values, with the same shape as the input matrix.

    If each feature is included with probability ``t``, a leaf's weight is a product of one linear
    factor per feature on its path. A feature's Shapley value is the integral over ``t`` of that
    product's partial derivative for the feature (Owen, "Multilinear extensions of games", 1972).
    The integrand is a polynomial, so Gauss-Legendre quadrature is exact with a few points.
    """
    quadrature_rules = {
        n: np.polynomial.legendre.leggauss(n) for n in range(1, len(inputs) // 2 + 2)
    }
    shapley_values = np.zeros_like(inputs)
    for tree in model.trees:
        for leaf_value, conditions in _iter_leaf_paths(tree):
            if not conditions:
                continue
            path_features = list(conditions)
            low, high, fraction = np.array(list(conditions.values())).T[:, :, None]
            slope = (
                (inputs[path_features] > low) & (inputs[path_features] <= high)
            ) - fraction
            points, weights = quadrature_rules[(len(path_features) + 1) // 2]
            factors = fraction + slope * ((points + 1) / 2)[:, None, None]
            products = (
                factors.prod(axis=1, keepdims=True) * (weights / 2)[:, None, None]
            )
            shapley_values[path_features] += (
                leaf_value * slope * (products / factors).sum(axis=0)
            )
    return shapley_values


def _iter_leaf_paths(
    tree: Tree,
) -> Iterator[tuple[float, dict[int, tuple[float, float, float]]]]:
    """Yield each leaf's value with ``(low, high, fraction)`` for every feature on its path.

    A row reaches the leaf if each of these features lies in ``(low, high]``. ``fraction`` is the
    product of the fractions of training rows that the feature's splits sent along this path.
    """
    stack = [(tree[0], {})]
    while stack:
        node, conditions = stack.pop()
        if node.is_leaf:
            yield node.leaf_value, conditions
            continue
        left = tree[node.left_child]
        right = tree[node.right_child]
        low, high, fraction = conditions.get(
            node.input_index, (-math.inf, math.inf, 1.0)
        )
        row_weight = fraction / (left.train_rows + right.train_rows)
        left_condition = low, min(high, node.threshold), row_weight * left.train_rows
        right_condition = max(low, node.threshold), high, row_weight * right.train_rows
        stack.append((left, {**conditions, node.input_index: left_condition}))
        stack.append((right, {**conditions, node.input_index: right_condition}))
