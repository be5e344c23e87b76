"""Root finding and connected components in a logarithmic number of passes."""

from collections.abc import Sequence
from itertools import count
from math import inf

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollvault.operators.joins import skew_join
from rollvault.sources.scratch import materialize

_JUMPS_PER_PASS = 3


def find_roots(
    forest: DataFrame, summed: Sequence[str] = (), max_depth: float = inf
) -> DataFrame:
    """Replace each ``node``'s ``parent`` with its root: the first ancestor that has no row of its own.

    Columns in ``summed`` are accumulated along the path. Each pointer-jumping pass quadruples the distance a
    pointer spans. Set ``max_depth`` if the input may contain cycles; nodes deeper than that may then be left
    pointing at a non-root ancestor.
    """
    columns = forest.columns
    ancestor = F.col("_above")
    for n_passes in count(1):
        parent_lookup = forest.select(
            F.col("node").alias("parent"), F.struct("parent", *summed).alias("_above")
        )
        for _ in range(_JUMPS_PER_PASS):
            forest = skew_join(
                forest.select(columns), parent_lookup, "parent"
            ).withColumns(
                {"parent": F.coalesce(ancestor["parent"], "parent")}
                | {
                    name: F.col(name) + F.coalesce(ancestor[name], F.lit(0))
                    for name in summed
                }
            )
        forest = materialize(
            forest.select(*columns, ancestor.isNotNull().alias("_climbing"))
        )
        if (_JUMPS_PER_PASS + 1) ** n_passes >= max_depth or forest.where(
            "_climbing"
        ).isEmpty():
            return forest.select(columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` in two-column ``edges`` with the smallest node in its ``component``.

    Each iteration links every node to its smallest neighbour and contracts the resulting trees, until no
    edges remain. Every two iterations at least halve the number of nodes.
    """
    edges = materialize(_orient_edges(edges))
    labels = edges.limit(0)
    while not edges.isEmpty():
        parent_links = edges.groupBy("node").agg(F.min("parent").alias("parent"))
        labels = find_roots(labels.unionByName(parent_links))
        for endpoint in ("node", "parent"):
            edges = skew_join(edges, labels.toDF(endpoint, "root"), endpoint)
            edges = edges.withColumn(endpoint, F.coalesce("root", endpoint)).drop(
                "root"
            )
        edges = materialize(_orient_edges(edges))
    roots = labels.select("parent", "parent").distinct()
    return labels.union(roots).toDF("node", "component")


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    oriented = edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )
    return oriented.where("node != parent").distinct()
