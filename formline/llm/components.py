"""Connected components using union-find within tasks and pointer jumping across tasks."""

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    size,
)

from formline.llm.arrays import factorize
from formline.llm.runtime import map_batches, stored
from formline.sources.scratch import ScratchTable

# Arrow batches per union-find call: one million edges at Spark's default batch size.
_BATCHES_PER_CHUNK = 100


def union_find(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and the smallest node in each one's component."""
    nodes, indices = factorize(np.concatenate([src, dst]))
    endpoints = indices.reshape(2, -1)
    parents = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    return nodes, nodes[parents]


def _find_local_roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in batched(batches, _BATCHES_PER_CHUNK):
        nodes, roots = union_find(
            *(column.to_numpy() for column in pa.Table.from_batches(chunk).columns)
        )
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Map each node to its smallest local ``root`` across tasks, collecting its other local roots in ``rivals``."""
    local_roots = map_batches(edges, _find_local_roots, "node bigint, root bigint")
    return local_roots.groupBy("node").agg(
        F.min("root").alias("root"),
        array_remove(collect_set("root"), F.min("root")).alias("rivals"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two bigint columns. Each task holds a bounded number of edges, regardless of component size.
    """
    forest_table = ScratchTable()
    jump_table = ScratchTable()
    while True:
        forest = stored(_contract_edges(edges), forest_table)
        grandparents = forest.select(
            col("node").alias("root"), col("root").alias("above")
        )
        with_grandparents = stored(
            forest.join(grandparents, "root", "left"), jump_table
        )
        if not with_grandparents.filter(
            col("above").isNotNull() | (size("rivals") > 0)
        ).count():
            return with_grandparents.select("node", "root")
        connected_node = explode(concat(array("node", "root"), "rivals"))
        edges = with_grandparents.select(
            connected_node.alias("first"), coalesce("above", "root").alias("second")
        )
