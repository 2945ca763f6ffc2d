"""Near-duplicate embeddings by iterative quantisation and multi-index Hamming tables.

A rotation is learned so that the signs of a vector's rotated coordinates form a balanced binary code
that loses little. Codes are cut into pieces, and every piece is a table of its own: vectors that agree
in a whole piece meet there and are compared by their original coordinates. The width of a piece grows
with the logarithm of the number of vectors, so that buckets stay small, and as many rotations are
learned as the wanted recall needs at the cosine limit. Codes are taken from centred vectors; where all
vectors share a direction, centring widens the angles between them, and more rotations are learned. Where
comparing all pairs costs less than that, all are compared.

Vectors that are null, zero, or hold null or non-finite components link with nothing. Vectors link with
those of their own length; each length has its own rotations, or, if it has few vectors, a single table
with one key for all. Equal vectors are compared once and counted as often as they
occur. An empty table gives no rows.
"""

from __future__ import annotations

import math
from bisect import bisect_left

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from loanlake.llm.components import connected_components
from loanlake.llm.staging import staged

LEAST_COSINE = 0.9
WANTED_RECALL = 0.995
FIT_VECTORS = 10_000
FIT_ROUNDS = 30
CODE_BITS = 64
VECTORS_PER_BUCKET = 64
BLOCK_VECTORS = 512


def normalised(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def principal_directions(centred: np.ndarray) -> np.ndarray:
    """The directions, one in each column, in which the vectors vary most; one for each code bit."""
    _, _, directions = np.linalg.svd(centred.T @ centred)
    return directions[:CODE_BITS].T


def learned_rotation(reduced: np.ndarray, seed: int) -> np.ndarray:
    """Rotation to code bits whose signs stay closest to the rotated values.

    Starts from a random rotation; then codes and rotation are fitted to each other in turns.
    """
    n_bits = reduced.shape[1]
    rotation, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(n_bits, n_bits)))
    for _ in range(FIT_ROUNDS):
        left, _, right = np.linalg.svd(np.sign(reduced @ rotation).T @ reduced)
        rotation = (left @ right).T
    return rotation


def bit_agreement(centred: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """For each vector, the probability that one bit of its code agrees with that of a vector at the cosine limit.

    The other vector is as far from the mean and lies towards another vector of the sample. Two vectors
    agree in one bit with probability 1 - angle / pi, where the angle is that of what codes are taken from.
    """
    length = np.maximum(np.linalg.norm(centred, axis=1, keepdims=True), 1e-9)
    ahead = centred / length
    aside = np.roll(ahead, 1, axis=0)
    aside = aside - (aside * ahead).sum(axis=1, keepdims=True) * ahead
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-9)
    cosine = np.clip(1 - (1 - LEAST_COSINE) / length ** 2, -1, 1)
    left, right = ahead @ directions, (cosine * ahead + np.sqrt(1 - cosine ** 2) * aside) @ directions
    norms = np.maximum(np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1), 1e-9)
    return 1 - np.arccos(np.clip((left * right).sum(axis=1) / norms, -1, 1)) / math.pi


def table_layout(n_vectors: int, n_bits: int, agreement: np.ndarray) -> tuple[int, int]:
    """Bits of a table's key, and the number of rotations that reach the wanted recall; none if comparing all
    pairs costs less.

    A vector costs its bucket's size and VECTORS_PER_BUCKET more in every table.
    """
    widest = min(n_bits, max(4, math.ceil(math.log2(max(2, n_vectors / VECTORS_PER_BUCKET)))))
    least_cost, layout = n_vectors + VECTORS_PER_BUCKET, (0, 0)
    for width in range(1, widest + 1):
        table_cost = n_vectors / 2 ** width + VECTORS_PER_BUCKET
        most = int(least_cost / table_cost)
        tables = 1 + bisect_left(range(1, most + 1), WANTED_RECALL, key=lambda n: 1 - np.mean((1 - agreement ** width) ** n))
        if tables <= most:
            least_cost, layout = tables * table_cost, (width, math.ceil(tables / (n_bits // width)))
    return layout


def table_keys(vectors: np.ndarray, mean: np.ndarray, rotations: list[np.ndarray], width: int) -> np.ndarray:
    """The key of every vector in every table; without rotations, one key for all in a single table."""
    if not rotations:
        return np.zeros((len(vectors), 1), np.int64)
    weights = np.int64(1) << np.arange(width, dtype=np.int64)
    keys = []
    for rotation in rotations:
        bits = (normalised(vectors) - mean) @ rotation > 0
        keys += [bits[:, at:at + width] @ weights for at in range(0, bits.shape[1] - width + 1, width)]
    return np.stack(keys, axis=1)


LINKS = ArrayType(StructType().add("id", LongType()).add("n", LongType()).add("low", LongType()))
LINKS_ARROW = pa.list_(pa.struct([("id", pa.int64()), ("n", pa.int64()), ("low", pa.int64())]))


def linked_vectors(table: int, ids: np.ndarray, copies: np.ndarray, blocks: np.ndarray, keys: np.ndarray,
                   vectors: np.ndarray) -> list[dict]:
    """Links inside a cell of a table: per vector, how many vectors it newly links with, and the smallest id
    that links lead to.

    A pair counts in the first table in which its keys agree. A cell of two blocks counts pairs across them.
    """
    unit = normalised(vectors)
    near = unit @ unit.T >= LEAST_COSINE
    np.fill_diagonal(near, False)
    if blocks.min() < blocks.max():
        near &= blocks[:, None] != blocks[None, :]
    left, right = np.nonzero(near)
    if not len(left):
        return []
    first = np.argmax(keys[left] == keys[right], axis=1) == table
    counts = np.bincount(left[first], weights=copies[right[first]], minlength=len(ids)).astype(np.int64)
    low = ids.copy()
    while True:
        lower = low.copy()
        np.minimum.at(lower, left, low[right])
        if (lower == low).all():
            break
        low = lower
    return [{"id": i, "n": n, "low": b} for i, n, b in zip(ids.tolist(), counts.tolist(), low.tolist()) if n or b != i]


@F.arrow_udf(LINKS)
def cell_links(tables: pa.Array, cells: pa.Array) -> pa.Array:
    found = []
    for table, cell in zip(tables.to_pylist(), cells):
        members = cell.values
        column = lambda name: members.field(name).to_numpy(zero_copy_only=False)
        matrix = lambda name: members.field(name).flatten().to_numpy(zero_copy_only=False).reshape(len(members), -1)
        found.append(linked_vectors(table, column("id"), column("copies"), column("block"), matrix("keys"), matrix("vector")))
    return pa.array(found, LINKS_ARROW)


def _fitted_model(vectors: DataFrame, n_vectors: int) -> tuple[np.ndarray, list[np.ndarray], int]:
    """Mean, rotations and key width for vectors of one length, fitted on a sample spread over all of them."""
    share = min(1.0, FIT_VECTORS / n_vectors)
    spread = F.pmod(F.xxhash64("id", F.lit(11)), F.lit(1 << 30)) < int(share * (1 << 30)) + 1
    sample = np.array([row[0] for row in vectors.where(spread).select("vector").limit(2 * FIT_VECTORS).collect()])
    unit = normalised(sample)
    mean = unit.mean(axis=0)
    directions = principal_directions(unit - mean)
    width, n_rotations = table_layout(n_vectors, directions.shape[1], bit_agreement(unit - mean, directions))
    reduced = (unit - mean) @ directions
    return mean, [directions @ learned_rotation(reduced, seed) for seed in range(n_rotations)], width


def _fitted_keys(vectors: DataFrame, counts: dict[int, int]):
    """A function from vectors to table keys, fitted for every length that fills more than one block."""
    models = vectors.sparkSession.sparkContext.broadcast({
        length: _fitted_model(vectors.where(F.col("length") == length), n) for length, n in counts.items() if n > BLOCK_VECTORS})

    @F.arrow_udf(ArrayType(LongType()))
    def keys(batch: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(batch).to_numpy(zero_copy_only=False)
        found: list = [None] * len(batch)
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            matrix = batch.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
            for row, key in zip(rows.tolist(), table_keys(matrix, *models.value.get(length, (None, [], 0)))):
                found[row] = key
        return pa.array(found, pa.list_(pa.int64()))

    return keys


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """id and vector of the rows that can link."""
    return table.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).where(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("vector", lambda x: x != 0))


def link_vectors(table: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per input row: vec_id, n_links (other vectors linked directly) and component_id (the smallest
    id that links lead to)."""
    usable = usable_vectors(table, id_col, vector_col)
    distinct = staged(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
                      .withColumn("length", F.size("vector")), "distinct-vectors")
    counts_by_length = {row["length"]: row["count"] for row in distinct.groupBy("length").count().collect()}
    everything = table.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("vector"))
    if not counts_by_length:
        return everything.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    keyed = staged(distinct.withColumn("keys", _fitted_keys(distinct, counts_by_length)("vector")), "vector-keys")
    placed = keyed.select("length", F.posexplode("keys").alias("table", "key"))
    buckets = staged(placed.groupBy("length", "table", "key").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    blocks = F.ceil(F.col("n") / BLOCK_VECTORS)
    members = (keyed.select("*", F.posexplode("keys").alias("table", "key")).join(buckets, ["length", "table", "key"])
               .withColumn("block", F.pmod(F.xxhash64("id"), blocks))
               .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))))
    cells = members.groupBy("length", "table", "key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).agg(
        F.collect_list(F.struct("id", "copies", "block", "keys", "vector")).alias("members"))
    links = staged(cells.select(F.inline(cell_links("table", "members"))), "vector-links")
    counts = links.groupBy("id").agg(F.sum("n").alias("n"))
    components = connected_components(links.where("id <> low").select(F.col("id").alias("a"), F.col("low").alias("b")))
    found = staged(distinct.join(counts, "id", "left").join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")),
        "vector-components")
    return everything.join(found, "vector", "left").select(
        "vec_id", F.when(F.col("vec_id").isNotNull(), F.coalesce("n_links", F.lit(0))).otherwise(0).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id")).alias("component_id"))
