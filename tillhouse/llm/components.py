"""Connected components of a document graph."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.operators.graph import contract_graph, propagate_labels
from tillhouse.scratch import materialize

MAX_EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, max_task_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in the (``a``, ``b``) edge list with a ``component``, a member's id.

    Distributed graph contraction runs until at most ``max_task_edges`` edges remain. A single task
    then runs union-find on those, which avoids many nearly empty final contraction rounds.
    """
    merges, remaining_df = contract_graph(edges_df, max_task_edges)
    labels_df = remaining_df.coalesce(1).mapInArrow(
        _union_find, "node bigint, component bigint"
    )
    return materialize(propagate_labels(labels_df, merges))


def _union_find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each root to its smallest adjacent root and compress paths until convergence."""
    edge_arrays = [np.stack([batch["a"], batch["b"]]) for batch in batches]
    nodes, edge_index = np.unique(
        np.hstack([np.empty((2, 0), np.int64), *edge_arrays]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while edge_index.size:
        low, high = np.sort(edge_index, axis=0)
        np.minimum.at(roots, high, low)
        while (roots != roots[roots]).any():
            roots = roots[roots]
        edge_index = roots[edge_index]
        edge_index = edge_index[:, edge_index[0] != edge_index[1]]
    yield pa.record_batch([nodes, nodes[roots]], ["node", "component"])
