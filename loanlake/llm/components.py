"""Connected components of large graphs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.llm.staging import staged


#: Links that one task solves by itself: about 100 MB of working memory.
LINKS_PER_TASK = 1_000_000


def solved_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of one partition as stars around the smallest node of each of its components."""
    parts = [np.stack([batch.column(name).to_numpy() for name in ("a", "b")]) for batch in batches if len(batch)]
    if parts:
        nodes, ends = np.unique(np.concatenate(parts, axis=1), return_inverse=True)
        a, b = ends.reshape(2, -1)
        low = np.arange(len(nodes))
        while True:
            lowest = np.minimum(low[a], low[b])
            lower = low.copy()
            for end in (a, b, low[a], low[b]):
                np.minimum.at(lower, end, lowest)
            lower = lower[lower]
            if (lower == low).all():
                break
            low = lower
        others = low != np.arange(len(nodes))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[others]), pa.array(nodes[low[others]])], ["a", "b"])


def _are_stars(links: DataFrame) -> bool:
    """Whether every node is either a centre or has one link, to a centre."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                                          F.struct(F.col("b").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("end"))
    roles = ends.select("end.*").groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return roles.where("up > 1 or up = 1 and down = 1").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    The links are dealt to as many tasks as their number needs, and each turns its part into stars. If
    there are several parts, every node's neighbours are then hung on its smallest neighbour, first the
    larger ones, then the smaller ones; this repeats until all components are stars. Rounds grow with the
    logarithm of the longest path. Minima are stored before they are joined, so that Spark can split a
    node with very many links.
    """
    down = lambda table: table.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = staged(down(links), "links")
    while True:
        parts = 1 + links.count() // LINKS_PER_TASK
        links = staged(links.repartition(parts).mapInArrow(solved_part, "a long, b long"), "links")
        if parts == 1 or _are_stars(links):
            break
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = staged(both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low")), "minima")
        links = staged(down(both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))), "links")
        smallest = staged(links.groupBy("a").agg(F.min("b").alias("low")), "minima")
        links = staged(down(links.join(smallest, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
            .select("link.*")), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
