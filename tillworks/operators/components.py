"""Find the connected components of a graph by iterative randomized contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tillworks.sources.scratch import materialize, materialize_with_count

log = logging.getLogger(__name__)


def find_connected_components(edge_list: DataFrame) -> DataFrame:
    """Return the connected component of each ``node`` in a two-column edge list, ignoring self-loops.

    ``component`` is the lowest node id in the component and ``size`` is its node count.
    """
    labels = find_component_representatives(edge_list)
    components = labels.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return labels.join(materialize(components), "leader").select(
        "node", "component", "size"
    )


def find_component_representatives(edge_list: DataFrame) -> DataFrame:
    """Map each non-isolated ``node`` to the representative node (``leader``) of its component.

    Each iteration maps every node to the first-ranked among itself and its neighbours, then contracts the
    edges onto those representatives, until no edges remain. The first iteration ranks by id, which collapses
    cliques immediately. Later ones rank by a reseeded hash, which shrinks a graph of any shape, including
    long chains, by a constant fraction.
    """
    edges, edge_count = materialize_with_count(
        edge_list.toDF("a", "b").filter("a != b")
    )
    mappings = []
    while edge_count:
        mappings.append(materialize(_choose_representatives(edges, len(mappings))))
        edges, edge_count = materialize_with_count(_contract_edges(edges, mappings[-1]))
        log.info("%d links are left after pass %d", edge_count, len(mappings))
    if len(mappings) < 2:
        return mappings[0] if mappings else edges.toDF("node", "leader")

    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = mapping.join(
            labels.toDF("leader", "later"), "leader", "left"
        ).selectExpr("node", "coalesce(later, leader) AS leader")
    return materialize(labels)


def preaggregate_edges(edge_list: DataFrame) -> DataFrame:
    """Partially aggregate edges ahead of ``find_component_representatives``.

    Within each Arrow batch, every node is connected directly to the lowest id in its batch-local component.
    This preserves the components, never increases the edge count and needs no shuffle. It saves iterations
    on dense graphs.
    """

    def build_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.concat_arrays(batch.columns)
            nodes = ids.unique().sort()
            endpoints = pc.index_in(ids, nodes).to_numpy().reshape(2, len(batch))
            parents = np.arange(len(nodes))
            while np.diff(roots := np.sort(parents[endpoints], axis=0), axis=0).any():
                np.minimum.at(parents, roots[1], roots[0])
                while (parents[parents] != parents).any():
                    parents = parents[parents]
            non_roots = np.flatnonzero(parents != np.arange(len(nodes)))
            yield pa.record_batch(
                [nodes.take(parents[non_roots]), nodes.take(non_roots)],
                schema=batch.schema,
            )

    edges = edge_list.toDF("a", "b").filter("a != b")
    return edges.mapInArrow(build_star_edges, edges.schema)


def _choose_representatives(edges: DataFrame, step: int) -> DataFrame:
    def build_priority_sql(node_col: str) -> str:
        return f"xxhash64({step}, {node_col})" if step else node_col

    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node",
        f"if({build_priority_sql('a')} < {build_priority_sql('b')}, a, b) AS candidate",
    )
    return candidates.groupBy("node").agg(
        expr(f"min_by(candidate, {build_priority_sql('candidate')}) AS leader")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    return (
        edges.join(representatives.toDF("a", "leader_a"), "a")
        .join(representatives.toDF("b", "leader_b"), "b")
        .filter("leader_a != leader_b")
        .selectExpr(
            "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
        )
        .distinct()
    )
