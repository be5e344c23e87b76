"""Connected components of similarity graphs, which are mostly small stars and so contract well in memory."""

from collections.abc import Iterable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollvault.llm.frames import write_stage
from rollvault.operators.graphs import connected_components

LINKS_PER_TASK = 1_000_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a materialized edge list with its ``component``, the smallest node id in it.

    Each task contracts a bounded partition of the edges into star graphs. Stars from different tasks are then
    merged by distributed pointer jumping.
    """
    num_partitions = max(1, ceil(edges.count() / LINKS_PER_TASK))
    stars = write_stage(
        edges.repartition(num_partitions).mapInArrow(
            _contract_edges, "node long, component long"
        )
    )
    return stars if num_partitions == 1 else connected_components(stars)


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = np.hstack(
        [np.empty((2, 0), np.int64), *(np.array(batch.columns) for batch in batches)]
    )
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    parent = np.arange(len(nodes))
    while endpoints.size:
        endpoints = endpoints.reshape(2, -1)
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent != (grandparent := parent[parent])).any():
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield pa.record_batch({"node": nodes, "component": nodes[parent]})
