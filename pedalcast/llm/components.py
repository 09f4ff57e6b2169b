"""Connected components of a graph that stays spread over the cluster."""

import math
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from pedalcast.llm.tasks import Batches, Columns, map_partitions, coalesce_batches
from pedalcast.runtime import checkpoint_reliably

EDGE_SCHEMA = "node long, parent long"


def connected_components(links: DataFrame, links_per_task: int = 250_000) -> DataFrame:
    """``node`` and ``component_id``, the smallest id it can reach, wherever the two differ.

    ``links`` has the columns ``node`` and ``parent``, in any direction and with any repeats. In
    turn, tasks reduce a bounded number of links to stars, and joins attach stars to each other and
    halve their depth. Links never grow in number, and no task needs all the links of one node.
    """
    links = checkpoint_reliably(links.select("node", "parent"))
    n_links = links.count()
    while True:
        n_tasks = max(math.ceil(n_links / links_per_task), 1)
        stars = checkpoint_reliably(
            _contract_edges(links.coalesce(n_tasks), links_per_task)
        )
        # Read from a checkpoint, this is an ordinary join side, so a hub's links can be split.
        least = checkpoint_reliably(
            stars.groupBy("node").agg(F.min("parent").alias("least"))
        )
        links = checkpoint_reliably(_hook_to_grandparents(stars, least))
        n_links, n_moved = links.agg(count("*"), count_if("moved")).first()
        if not n_moved:
            return least.withColumnRenamed("least", "component_id")


def with_component(rows: DataFrame, components: DataFrame, node: str) -> DataFrame:
    """Add the ``component_id`` of the column ``node``; a node without links is its own."""
    joined = rows.join(components.withColumnRenamed("node", node), node, "left")
    return joined.withColumn("component_id", coalesce("component_id", node))


def to_star_edges(left: np.ndarray, right: np.ndarray) -> dict[str, np.ndarray]:
    """The fewest links that connect what the given ones do: each node to the least it reaches."""
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    ends = ends.reshape(2, -1)
    root = np.arange(len(nodes))
    while ends.size:
        np.minimum.at(root, ends.max(axis=0), ends.min(axis=0))
        while not np.array_equal(jumped := root[root], root):
            root = jumped
        ends = root[ends]
        ends = ends[:, ends[0] != ends[1]]
    leaves = root != np.arange(len(nodes))
    return {"node": nodes[leaves], "parent": nodes[root[leaves]]}


def _contract_edges(links: DataFrame, links_per_task: int) -> DataFrame:
    def contract(batches: Batches) -> Iterator[Columns]:
        for batch in coalesce_batches(batches, links_per_task):
            yield to_star_edges(batch["node"].to_numpy(), batch["parent"].to_numpy())

    return map_partitions(links.select("node", "parent"), contract, EDGE_SCHEMA)


def _hook_to_grandparents(stars: DataFrame, least: DataFrame) -> DataFrame:
    """Move a node's least link up to its grandparent, and its other links over to that parent."""
    joined = stars.join(least, "node").join(
        least.toDF("parent", "above"), "parent", "left"
    )
    is_least = col("parent") == col("least")
    return joined.select(
        when(is_least, col("node")).otherwise(col("least")).alias("node"),
        coalesce("above", "parent").alias("parent"),
        (~is_least | col("above").isNotNull()).alias("moved"),
    )
