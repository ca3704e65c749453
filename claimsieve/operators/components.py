"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al.,
"Connected Components in MapReduce and Beyond" (2014).

The graph is stored as edges from a `node` to a smaller `parent`. Each step preserves connectivity
and redirects edges towards each component's smallest node, until all of them point to it. The
edge count never grows, and long chains shrink by a factor in each iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimsieve.operators.skew import salted_join
from claimsieve.session import materialize

EDGES_PER_CHUNK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Label each `node` in a two-column edge list with `component`, its component's smallest node.

    Isolated nodes are omitted. Duplicate edges, self-loops and null endpoints are ignored.
    """
    src, dst = edges.columns
    parent_edges = (
        edges.filter(F.col(src) != F.col(dst))
        .select(F.greatest(src, dst).alias("node"), F.least(src, dst).alias("parent"))
        .distinct()
    )
    while True:
        parent_edges = materialize(
            _small_star(_contract_chunks(parent_edges, edges_per_chunk))
        )
        if _has_converged(parent_edges):
            break
        parent_edges = _large_star(parent_edges)
    roots = parent_edges.select(F.col("parent").alias("node"), "parent").distinct()
    return parent_edges.unionByName(roots).withColumnRenamed("parent", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's smallest parent. Salting handles high-degree nodes."""
    min_parents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined = salted_join(edges, min_parents, ["parent"], "left")
    return joined.select("node", F.coalesce("grandparent", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent.

    After `_contract_chunks`, a node has at most one parent per chunk, which bounds `collect_set`.
    """
    parents = edges.groupBy("node").agg(F.collect_set("parent").alias("parents"))
    return (
        parents.withColumn("parent", F.array_min("parents"))
        .select(
            F.explode(F.array_append("parents", F.col("node"))).alias("node"), "parent"
        )
        .filter(F.col("node") != F.col("parent"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node with a parent appears in exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("end", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.count("*").alias("links"), F.min("end").alias("end")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("links") > 1)).isEmpty()


def _contract_chunks(edges: DataFrame, edges_per_chunk: int) -> DataFrame:
    """Map-side combiner: connect each node to the smallest node reachable within its chunk.

    The helpers are nested so they are serialized with the task and need no install on executors.
    """

    def contract_chunk(chunk: pa.Table) -> pa.RecordBatch:
        nodes = pc.unique(
            pa.chunked_array(chunk["node"].chunks + chunk["parent"].chunks)
        ).sort()
        src, dst = (pc.index_in(column, nodes).to_numpy() for column in chunk.columns)
        root = np.arange(len(nodes))
        while (root[src] != root[dst]).any():
            endpoint_roots = root[src], root[dst]
            np.minimum.at(
                root, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while (root[root] != root).any():
                root = root[root]
        non_roots = np.flatnonzero(root != np.arange(len(nodes)))
        return pa.record_batch(
            [nodes.take(non_roots), nodes.take(root[non_roots])], schema=chunk.schema
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, n_rows = [], 0
        for batch in batches:
            chunk.append(batch)
            n_rows += batch.num_rows
            if n_rows >= edges_per_chunk:
                yield contract_chunk(pa.Table.from_batches(chunk))
                chunk, n_rows = [], 0
        if n_rows:
            yield contract_chunk(pa.Table.from_batches(chunk))

    return edges.mapInArrow(contract_partition, edges.schema)
