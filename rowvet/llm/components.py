"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replaces the links of one partition by links to the smallest node of each group."""
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        root = x
        while (up := parent.setdefault(root, root)) != root:
            root = up
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist()):
            a, b = find(a), find(b)
            parent[max(a, b)] = min(a, b)
    nodes = [x for x in parent if find(x) != x]
    yield pd.DataFrame({"a": nodes, "b": [find(x) for x in nodes]}, dtype="int64")


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("m"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every linked node that is not the smallest of its component.

    ``links`` has two columns of node numbers.  Each partition first reduces its links by
    union-find.  Partitions are then connected by star steps: every node's larger
    neighbours, then its smaller ones, are linked to its smallest neighbour, until each
    node has one root and no root has another.  Needs a checkpoint folder.
    """
    forest = links.toDF("a", "b").where("a != b").mapInPandas(_union_find, "a long, b long")
    while True:
        forest = forest.repartition("b").mapInPandas(_union_find, "a long, b long").distinct().checkpoint()
        roots = forest.groupBy("a").agg(F.count("*").alias("n"))
        if roots.where("n > 1").isEmpty() and forest.join(roots.select(F.col("a").alias("b")), "b").isEmpty():
            return forest.toDF("node", "root")
        both = forest.union(forest.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.join(_lowest(both), "a").where("b > a")
        larger = larger.select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        smaller = larger.join(_lowest(larger), "a")
        forest = smaller.select(F.greatest("b", "m").alias("a"), F.col("m").alias("b")).where("a != b")
        forest = forest.union(_lowest(larger))
