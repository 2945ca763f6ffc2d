"""Merkle manifest of a dataset: one digest for all rows, and for every row the proof that it is part of it.

Rows are leaves of one tree for each group (such as a language); the groups' roots are leaves of a tree above
them. Up to RADIX neighbours make their parent: the SHA-256 of their digests, written as hexadecimal text.

Each node has a rank among the nodes of its tree. The rank's digits in base RADIX name its place on every level.
Grouping the digit columns away, one after the other, nests child structs in their parents, until a row holds a
block of at most RADIX ** BLOCK_DIGITS nodes. Blocks are the nodes of the next tier, so no row grows with the data.
From the top tier down, exploding the blocks level by level then gives each node its siblings, without joins.

A null group is a group of its own and comes first. Rows that are equal in group and id are ordered by digest, so
equal rows share their places. An empty table has no manifest rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.llm.staging import staged

RADIX = 8
BLOCK_DIGITS = 4
BLOCK = RADIX ** BLOCK_DIGITS


def digest(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """Digest of a row. Each value enters with its length in bytes, so no two different rows look alike."""
    texts = [value.cast("string") for value in values]
    return digest(F.concat(*[F.when(t.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t))
                             for t in texts]))


def ranked(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Nodes (tree, digest and more) with their rank in their tree, from 0, and the tree's number of nodes.

    Rows are sorted over the cluster; the rows of a tree in earlier partitions then count before those of a
    later one, so a tree may span any number of tasks.
    """
    by = ["tree", *order, "digest"]
    sorted_nodes = staged(nodes.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("place", F.monotonically_increasing_id()),
                          "sorted-nodes").withColumn("part", F.shiftright("place", 33))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = staged(sorted_nodes.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count("*").alias("n")).select(
        F.col("tree").alias("run_tree"), F.col("part").alias("run_part"),
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("size")), "runs")
    found = sorted_nodes.join(runs, F.col("tree").eqNullSafe(F.col("run_tree")) & (F.col("part") == F.col("run_part")))
    return found.withColumn("rank", F.col("place") + F.col("shift")).drop("place", "part", "shift", "run_tree", "run_part")


def nested_blocks(nodes: DataFrame) -> DataFrame:
    """One row per block: tree, size, block (its number in the tree), digest and the nested nodes.

    A level takes part only while its tree has several nodes left; below that, the only node moves up as it is.
    """
    level = nodes.select("tree", "size", F.floor(F.col("rank") / BLOCK).alias("block"), "digest", F.struct("item").alias("node"),
                         *[(F.floor(F.col("rank") / RADIX ** k) % RADIX).cast("int").alias(f"digit{k}") for k in range(BLOCK_DIGITS)])
    level = level.repartition("tree", "block")  # serves all the groupings below
    for k in range(BLOCK_DIGITS):
        keys = ["tree", "size", "block", *[f"digit{i}" for i in range(k + 1, BLOCK_DIGITS)]]
        children = F.array_sort(F.collect_list(F.struct(F.col(f"digit{k}").alias("digit"), "digest", "node")))
        joined = F.array_join(F.transform("children", lambda child: child["digest"]), "")
        level = level.groupBy(*keys).agg(children.alias("children")).select(
            *keys, F.when(F.col("size") > RADIX ** k, digest(joined)).otherwise(joined).alias("digest"), F.struct("children").alias("node"))
    return level


def tiers(nodes: DataFrame) -> list[DataFrame]:
    """Stored blocks from the nodes up to the tier in which every tree fits into one block."""
    found = []
    while not found or not found[-1].where(F.col("size") > BLOCK).isEmpty():
        if found:
            nodes = found[-1].select("tree", F.col("block").alias("rank"), F.ceil(F.col("size") / BLOCK).alias("size"), "digest",
                                     F.struct("tree", "block").alias("item"))
        found.append(staged(nested_blocks(nodes), "blocks"))
    return found


def unfolded(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """The nodes of all blocks: item, digest, path and the other columns of `above`.

    `above` has the path of each block by tree and block. Path steps lead upwards; each holds the joined digests of
    the siblings before and after the node.
    """
    carried = [c for c in above.columns if c not in ("tree", "block")]
    rows = blocks.select("tree", "size", "block", "node").unionByName(above, allowMissingColumns=True).groupBy("tree", "block").agg(
        *[F.any_value(c, ignoreNulls=True).alias(c) for c in ("size", "node", *carried)])
    for k in reversed(range(BLOCK_DIGITS)):
        rows = rows.select("size", *carried, F.transform("node.children", lambda child: child["digest"]).alias("digests"),
                           F.posexplode("node.children").alias("i", "child"))
        step = F.struct(F.array_join(F.slice("digests", F.lit(1), F.col("i")), "").alias("before"),
                        F.array_join(F.slice("digests", F.col("i") + 2, F.lit(RADIX)), "").alias("after"))
        path = F.when(F.col("size") > RADIX ** k, F.concat(F.array(step), "path")).otherwise(F.col("path"))
        rows = rows.select("size", *[path.alias(c) if c == "path" else c for c in carried], "child.digest", "child.node")
    return rows.select("node.item", "digest", *carried)


def manifest(rows: DataFrame, group_col: str, id_col: str, digest_col: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per row: the id, `carry` columns, leaf (its digest), subroot (of its group), root and path.

    The rows' digests are given in `digest_col`, for example by `row_digest`.
    """
    leaves = staged(rows.select(F.col(group_col).cast("string").alias("tree"), F.col(digest_col).alias("digest"),
                                F.struct(id_col, *carry).alias("item"), F.col(id_col).alias("order")), "leaves")
    below = tiers(ranked(leaves, ["order"]))
    # One block per group is left; these blocks are the leaves of a single tree, in the order of their groups.
    groups = below[-1].select(F.lit("").alias("tree"), "digest", F.struct("tree", "block").alias("item"), F.struct("tree").alias("order"))
    above = tiers(ranked(groups, ["order"]))
    nodes = above[-1].select(F.struct("tree", "block").alias("item"), F.col("digest").alias("root"),
                             F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    for blocks in reversed(above):
        nodes = unfolded(blocks, nodes.select("item.*", "root", "path"))
    nodes = nodes.withColumn("subroot", F.col("digest"))
    for blocks in reversed(below):
        nodes = unfolded(blocks, nodes.select("item.*", "root", "path", "subroot"))
    return nodes.select("item.*", F.col("digest").alias("leaf"), "subroot", "root", "path")


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path; another one than the manifest's if the row was changed."""
    return F.aggregate(path, leaf, lambda node, step: digest(F.concat(step["before"], node, step["after"])))


def proof_text(path: Column) -> Column:
    """All siblings along a path, from the leaf upwards, left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")
