"""Connected components of graphs of any size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, posexplode

from touchline.operators.batches import iter_keyed_rows, to_batches, values
from touchline.operators.skew import (
    transform_by_group_size,
    group_limit,
    skew_aware_join,
)
from touchline.session import save_step, scratch_steps


def connected_components(links: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` of each graph with its ``component``: the smallest node it is connected to.

    ``links`` is an edge list with string or long endpoints ``high`` >= ``low``. The string columns ``keys``
    identify the graph. Graphs within the group limit use union-find in one task; larger ones use iterative joins.
    Without keys, all edges form one graph: each partition is contracted locally, then joins merge the results.
    """
    if not keys:
        return _contract(
            save_step(
                _contract_within_partitions(links.select("high", "low")).distinct()
            ),
            keys,
        )
    return transform_by_group_size(
        links.select(*keys, "high", "low").distinct(),
        keys,
        lambda small_graphs: _union_find(small_graphs, keys),
        lambda large_graphs: _contract(large_graphs, keys),
    )


def _union_find(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for key, rows in groupby(
            iter_keyed_rows(batches, keys, ("high", "low")), itemgetter(0)
        ):
            for star_edge in _iter_star_edges((high, low) for _, high, low in rows):
                yield *key, *star_edge

    schema = links.toDF(*keys, "node", "component").schema
    return (
        links.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(
            lambda batches: to_batches(label_components(batches), schema.names), schema
        )
    )


def _contract_within_partitions(links: DataFrame) -> DataFrame:
    """Contract edges into stars without a shuffle, preserving connected components.

    Each task processes edges in chunks no larger than the group limit to bound memory use.
    """
    limit = group_limit(links.sparkSession)

    def contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        pairs = chain.from_iterable(
            zip(values(batch, "high"), values(batch, "low")) for batch in batches
        )
        for first_pair in pairs:
            yield from _iter_star_edges(chain([first_pair], islice(pairs, limit - 1)))

    return links.mapInArrow(
        lambda batches: to_batches(contract_partition(batches), ("high", "low")),
        links.schema,
    )


def _iter_star_edges(pairs: Iterable[tuple]) -> Iterator[tuple]:
    """Run union-find over ``pairs`` and pair each node with the smallest node in its component."""
    parent: dict = {}
    for high, low in pairs:
        min_root, max_root = sorted((_find_root(parent, high), _find_root(parent, low)))
        parent[max_root] = min_root
    return ((node, _find_root(parent, node)) for node in parent)


def _find_root(parent: dict, node: str | int) -> str | int:
    while (parent_node := parent.setdefault(node, node)) != node:
        parent[node] = parent[parent_node]
        node = parent_node
    return node


def _contract(links: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Alternate large-star and small-star steps until every component is a star rooted at its smallest node.

    Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
    iterations grows logarithmically with component size, regardless of diameter.
    """
    nodes = links.select(*keys, explode(array("high", "low")).alias("node")).distinct()
    edges = links.filter(col("high") != col("low"))
    with scratch_steps(links.sparkSession) as checkpoint:
        while not _is_star_forest(edges, keys):
            edges = checkpoint(_small_star(checkpoint(_large_star(edges, keys)), keys))
        node_roots = save_step(edges.withColumnRenamed("high", "node"))
    labelled = nodes.join(node_roots, [*keys, "node"], "left")
    return labelled.select(*keys, "node", coalesce("low", "node").alias("component"))


def _lowest_neighbours(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    return edges.groupBy(*keys, "high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace each edge's lower endpoint with that node's lowest neighbour, if it has a lower one."""
    min_neighbours = _lowest_neighbours(edges, keys).withColumnRenamed("high", "low")
    joined = skew_aware_join(edges, min_neighbours, [*keys, "low"], "left")
    return joined.select(
        *keys, "high", coalesce("lowest", "low").alias("low")
    ).distinct()


def _small_star(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Connect each node and its lower neighbours to the lowest of them."""
    new_edges = skew_aware_join(
        edges, _lowest_neighbours(edges, keys), [*keys, "high"]
    ).select(
        *keys, explode(array("high", "low")).alias("high"), col("lowest").alias("low")
    )
    return new_edges.filter(col("high") != col("low")).distinct()


def _is_star_forest(edges: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every node with a lower neighbour has degree 1."""
    endpoints = edges.select(
        *keys, posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy(*keys, "node").agg(
        count("*").alias("edges"), F.max("is_high").alias("is_high")
    )
    return degrees.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()
