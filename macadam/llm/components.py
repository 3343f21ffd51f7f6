"""Distributed connected components using graph contraction."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from macadam.llm.steps import stored, materialize_arrow_map

MAX_EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Label each vertex (``item``) of the materialized ``edges`` (``a``, ``b``) by ``component``.

    A component's ID is one of its vertices. While the graph has more than ``max_edges_per_task``
    edges, each vertex is mapped to the lowest-hash vertex among itself and its neighbours, and
    vertices with the same target are merged. Each contraction removes a constant fraction of the
    vertices, regardless of graph topology.
    """
    mappings = []
    while edges.count() > max_edges_per_task:
        mappings.append(_find_min_hash_neighbours(edges, salt=len(mappings)))
        for endpoint in ("a", "b"):
            edges = edges.join(mappings[-1].toDF(endpoint, "moved"), endpoint)
            edges = edges.drop(endpoint).withColumnRenamed("moved", endpoint)
        endpoints = least("a", "b").alias("a"), greatest("a", "b").alias("b")
        edges = stored(
            edges.filter(col("a") != col("b")).select(*endpoints).distinct(), "links"
        )

    labels = materialize_arrow_map(
        edges.coalesce(1),
        _label_components,
        "item bigint, component bigint",
        "components",
    )
    for mapping in reversed(mappings):
        joined = mapping.join(labels.toDF("moved", "component"), "moved", "left")
        component = coalesce("component", "moved").alias("component")
        labels = stored(joined.select("item", component), "components")
    return labels


def _find_min_hash_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    """Map each vertex to the lowest-hash vertex among itself and its neighbours."""
    hash_a, hash_b = (xxhash64(endpoint, lit(salt)) for endpoint in ("a", "b"))
    min_hash_vertex = when(hash_a < hash_b, col("a")).otherwise(col("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("item"),
        min_hash_vertex.alias("to"),
        least(hash_a, hash_b).alias("rank"),
    )
    return stored(
        candidates.groupBy("item").agg(min_by("to", "rank").alias("moved")), "moves"
    )


def _label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if not edge_arrays:
        return
    vertices, vertex_indices = np.unique(
        np.concatenate(edge_arrays, axis=1), return_inverse=True
    )
    a, b = vertex_indices.reshape(2, -1)
    parent = np.arange(len(vertices))
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        is_unmerged = parent[a] != parent[b]
        a = parent[a[is_unmerged]]
        b = parent[b[is_unmerged]]
    yield pa.record_batch({"item": vertices, "component": vertices[parent]})
