"""Load and score published models: tree ensembles whose leaf values sum to a score.

Model size depends on hyperparameters, not data volume, so the model is shipped to the executors and
rows are scored without a shuffle. Scoring uses Arrow batches because thousands of nested ``CASE``
branches take Spark seconds to compile for each query and run only slightly faster.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from pedalcast.errors import MissingInputError
from pedalcast.schemas import INPUT_COLUMNS, MODEL_KEY

DEMAND_MODEL = "demand_full"
FIRST_VERSION = 1


class Node(NamedTuple):
    """A split or leaf node. A split sends a row left if its input is at most the threshold."""

    input_index: int | None
    threshold: float | None
    left_child: int | None
    right_child: int | None
    leaf_value: float | None
    train_rows: int

    @property
    def is_leaf(self) -> bool:
        return self.leaf_value is not None


Tree = Sequence[Node]


def to_input_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    """Stack Arrow columns as the rows of a float matrix, converting nulls to NaN."""
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], np.float64
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix in :func:`to_input_matrix` layout to one Arrow list per matrix column."""
    list_size, n_rows = matrix.shape
    offsets = np.arange(n_rows + 1, dtype=np.int32) * list_size
    return pa.ListArray.from_arrays(offsets, matrix.T.ravel())


def select_child(
    left_mask: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Select the left or right node index. Much faster than ``np.where`` on small integer dtypes."""
    return right ^ (left_mask * (left ^ right))


def leaf_values(tree: Tree) -> np.ndarray:
    """Return the leaf value at each node index, with 0 for split nodes."""
    return np.array([node.leaf_value or 0.0 for node in tree])


def score_tree(tree: Tree, inputs: np.ndarray) -> np.ndarray:
    """Return the predicted leaf value for each sample (column) of ``inputs``."""
    index_type = np.min_scalar_type(len(tree)).type

    def find_leaves(node_index: int) -> np.ndarray:
        node = tree[node_index]
        if node.is_leaf:
            return index_type(node_index)
        left_mask = inputs[node.input_index] <= node.threshold
        return select_child(
            left_mask, find_leaves(node.left_child), find_leaves(node.right_child)
        )

    return np.broadcast_to(leaf_values(tree).take(find_leaves(0)), inputs.shape[1:])


@dataclass(frozen=True)
class Ensemble:
    """Trees in boosting order, each a list of nodes with the root first."""

    trees: Sequence[Tree]

    def staged_scores(self, inputs: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cumulative scores of an input matrix after each boosting iteration."""
        total = 0.0
        for tree in self.trees:
            total = total + score_tree(tree, inputs)
            yield total

    def scores(self, inputs: np.ndarray) -> np.ndarray:
        """Return the score of each sample in an input matrix."""
        return sum(score_tree(tree, inputs) for tree in self.trees)

    def score(self) -> Column:
        """Return a column that scores each feature row. The score is null if any input is missing."""

        @arrow_udf("double")
        def score(*columns: pa.Array) -> pa.Array:
            inputs = to_input_matrix(columns)
            return pa.array(self.scores(inputs), mask=np.isnan(inputs).any(axis=0))

        return score(*INPUT_COLUMNS)


def matches_model_version(name: str, version: int) -> Column:
    """Return a predicate that matches registry or tree rows for the given model version."""
    return (col("model_name") == name) & (col("model_version") == version)


def load_ensembles(trees: DataFrame) -> dict[tuple[str, int], Ensemble]:
    """Collect rows of the tree table into ensembles, keyed by model name and version."""
    rows = trees.select(*MODEL_KEY, "tree_index", "nodes").toArrow()
    trees_by_model: dict[tuple[str, int], list[Tree]] = {}
    for row in rows.sort_by("tree_index").to_pylist():
        tree = [Node(**node) for node in row["nodes"]]
        trees_by_model.setdefault((row["model_name"], row["model_version"]), []).append(
            tree
        )
    return {key: Ensemble(model_trees) for key, model_trees in trees_by_model.items()}


def load_ensemble(
    trees: DataFrame, name: str = DEMAND_MODEL, version: int = FIRST_VERSION
) -> Ensemble:
    """Load one model version from the tree table. Raise ``MissingInputError`` if it has no trees."""
    models = load_ensembles(trees.filter(matches_model_version(name, version)))
    if not models:
        raise MissingInputError(f"version {version} of model {name} has no saved trees")
    return models[name, version]
