"""Connected components using distributed union-find.

Each task runs union-find on a bounded subset of the links. When tasks assign different roots to the same node, those
roots are linked to form a much smaller input for the next iteration. This repeats until no conflicts remain.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    pmod,
    size,
    xxhash64,
)

from tickframe.llm.batches import splitmix64_finalize
from tickframe.operators.lookup import lookup_join
from tickframe.workspace import materialize_with_metric

LINKS_SCHEMA = "src long, dst long"


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each ``(left, right)`` pair. ``roots`` maps each element to the smallest index in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = left[is_disjoint]
        right = right[is_disjoint]
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(links: DataFrame, links_per_task: int = 500_000) -> DataFrame:
    """Label each ``node`` in ``links`` (``LINKS_SCHEMA``) with its ``component``, the id of a representative node."""
    label_history = []
    while True:
        local_union_find = partial(
            _union_partition, seed=len(label_history), limit=2 * links_per_task
        )
        by_node = links.mapInArrow(local_union_find, "node long, root long").groupBy(
            "node"
        )
        roots_df = by_node.agg(
            F.min("root").alias("component"), collect_set("root").alias("roots")
        )
        roots_df, num_conflicts = materialize_with_metric(
            roots_df, F.sum(size("roots") - 1)
        )
        label_history.append(roots_df.drop("roots"))
        if not num_conflicts:
            break
        links = roots_df.select(
            "component", explode(array_remove("roots", col("component")))
        ).toDF("src", "dst")
        num_tasks = math.ceil(num_conflicts / links_per_task)
        links = links.repartition(pmod(xxhash64("src", "dst"), num_tasks))
    labels_df = label_history.pop()
    for previous_df in reversed(label_history):
        merged_df = lookup_join(
            previous_df,
            labels_df.toDF("component", "merged_into"),
            ["component"],
            ["node"],
            "left",
        )
        labels_df = merged_df.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return labels_df


def _union_partition(
    batches: Iterator[pa.RecordBatch], seed: int, limit: int
) -> Iterator[pa.RecordBatch]:
    buffer, num_links = [], 0
    for batch in batches:
        buffer.append(np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()]))
        num_links += len(batch)
        if num_links >= limit:
            yield _link_to_roots(np.hstack(buffer).ravel(), seed)
            buffer, num_links = [], 0
    if buffer:
        yield _link_to_roots(np.hstack(buffer).ravel(), seed)


def _link_to_roots(endpoints: np.ndarray, seed: int) -> pa.RecordBatch:
    """Map each node to the root of its local component.

    Roots are chosen by a hash that is reseeded each iteration, so even long chains shrink by a constant factor.
    """
    priority = splitmix64_finalize(
        splitmix64_finalize(endpoints.view(np.uint64)) + np.uint64(seed)
    )
    _, first_indices, node_indices = np.unique(
        priority, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = union_sets(np.arange(len(nodes)), *node_indices.reshape(2, -1))
    return pa.record_batch({"node": nodes, "root": nodes[roots]})
