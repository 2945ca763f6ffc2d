"""Near-duplicate documents by b-bit MinHash.

A document is the set of its five-word shingles. Minima under 128 hash functions give 32 band keys,
and of each minimum only the two lowest bits are kept. Documents that share a band key are candidates.
Inside a group of candidates, similarity is estimated by counting equal bit pairs, corrected for the
quarter that agree by chance; promising pairs are confirmed on the full sets. Two documents link if their
sets' intersection is at least 0.75 of the union; a pair right at that limit escapes all bands once in
200,000 times.

Documents with equal sets are handled as one. Large groups are split into blocks: each block is solved
together with a few documents that all blocks see, and only blocks that then still belong to different
components are compared with each other. Links inside one component add nothing and are not made.

A null text, or one without words, has an empty set and links with nothing. With fewer than five words
the whole sequence is one shingle. Rows without id are never linked. Rows that share an id count as one
document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from loanlake.llm.components import connected_components
from loanlake.llm.rolling import mixed, release_memory, text_blocks, window_hashes, word_hashes
from loanlake.llm.staging import staged

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75
N_MINIMA = 128
ROWS_PER_BAND = 4
#: Pairs below this estimate are not confirmed: over four standard errors under the limit.
LEAST_ESTIMATE = 0.55
BLOCK_DOCUMENTS = 256
BLOCK_SHINGLES = 2_000_000
SHARED_DOCUMENTS = 32

IS_WORD = np.ones(256, bool)
IS_WORD[[32, 9, 10, 11, 12, 13]] = False
_random = np.random.default_rng(7)
MASKS = _random.integers(0, 1 << 63, N_MINIMA, dtype=np.uint64)
FACTORS = _random.integers(0, 1 << 63, N_MINIMA, dtype=np.uint64) | np.uint64(1)

SIGNED = (StructType().add("n_shingles", LongType()).add("digest", LongType()).add("bits", BinaryType())
          .add("bands", ArrayType(LongType())))
SIGNED_ARROW = pa.struct([("n_shingles", pa.int64()), ("digest", pa.int64()), ("bits", pa.binary()), ("bands", pa.list_(pa.int64()))])


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words, firsts = word_hashes(texts, IS_WORD)
    shingles = window_hashes(words, SHINGLE_WORDS)
    sets = []
    for first, end in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
        if end - first >= SHINGLE_WORDS:
            sets.append(np.unique(shingles[first:end - SHINGLE_WORDS + 1]))
        else:
            sets.append(window_hashes(words[first:end], end - first) + np.uint64(end - first) if end > first else words[:0])
    return sets


def signatures(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Packed low bits of the minima, and the band keys, of sets that aren't empty."""
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    minima = np.stack([np.minimum.reduceat((values ^ mask) * factor, starts) for mask, factor in zip(MASKS, FACTORS)], axis=1)
    low = minima.astype(np.uint8) & 3
    bits = low[:, 0::4] | low[:, 1::4] << 2 | low[:, 2::4] << 4 | low[:, 3::4] << 6
    rows = minima.reshape(len(sets), -1, ROWS_PER_BAND)
    bands = np.zeros(rows.shape[:2], np.uint64) + np.arange(rows.shape[1], dtype=np.uint64)
    for row in range(ROWS_PER_BAND):
        bands = mixed(bands * np.uint64(31) + rows[:, :, row])
    return np.ascontiguousarray(bits), bands.view(np.int64)


@F.arrow_udf(SIGNED)
def signed_sets(texts: pa.Array) -> pa.Array:
    """Size, digest, packed bits and band keys of each text's shingle set; null bits and bands if empty."""
    rows = []
    for block in text_blocks(texts):
        sets = shingle_sets(block)
        full = [s for s in sets if len(s)]
        made = zip(*signatures(full)) if full else iter(())
        for members in sets:
            bits, bands = next(made) if len(members) else (None, None)
            digest = int(mixed(np.bitwise_xor.reduce(mixed(members))[None] + np.uint64(len(members))).view(np.int64)[0]) \
                if len(members) else 0
            rows.append({"n_shingles": len(members), "digest": digest, "bits": bits.tobytes() if len(members) else None,
                         "bands": bands if len(members) else None})
    return pa.array(rows, SIGNED_ARROW)


@F.arrow_udf(BinaryType())
def packed_sets(texts: pa.Array) -> pa.Array:
    return pa.array([s.tobytes() for block in text_blocks(texts) for s in shingle_sets(block)], pa.binary())


def estimated_similarity(bits: np.ndarray) -> np.ndarray:
    """Similarity of all pairs of signatures, corrected for bit pairs that agree by chance."""
    words = bits.view(np.uint64)
    pairs = np.uint64(0x5555555555555555)
    differing = np.zeros((len(bits), len(bits)), np.int64)
    for column in words.T:
        apart = column[:, None] ^ column[None, :]
        differing += np.bitwise_count((apart | apart >> np.uint64(1)) & pairs)
    return 1 - differing / N_MINIMA / 0.75


def linked_members(ids: list[int], bits: list[bytes], sets: list[bytes]) -> list[int]:
    """For each member of a block, the smallest member that links lead to inside the block.

    The most similar pairs are confirmed first, and pairs that are already connected are skipped.
    """
    order = np.argsort(ids, kind="stable")
    parents = list(range(len(ids)))

    def root(i: int) -> int:
        while parents[i] != i:
            parents[i] = i = parents[parents[i]]
        return i

    likeness = estimated_similarity(np.frombuffer(b"".join(bits[i] for i in order), np.uint8).reshape(len(ids), -1))
    left, right = np.nonzero(np.triu(likeness >= LEAST_ESTIMATE, 1))
    best_first = np.argsort(-likeness[left, right], kind="stable")
    members = [np.frombuffer(sets[i], np.uint64) for i in order]
    for i, j in zip(left[best_first].tolist(), right[best_first].tolist()):
        a, b = root(i), root(j)
        if a != b:
            common = len(members[i]) + len(members[j]) - len(np.union1d(members[i], members[j]))
            if 100 * common >= SIMILARITY_PERCENT * (len(members[i]) + len(members[j]) - common):
                parents[max(a, b)] = min(a, b)
    result = [0] * len(ids)
    for place, i in enumerate(order.tolist()):
        result[i] = ids[order[root(place)]]
    return result


@F.arrow_udf(ArrayType(StructType().add("a", LongType()).add("b", LongType())))
def block_links(blocks: pa.Array) -> pa.Array:
    """Links (member, smallest connected member) of each block of (id, bits, shingles)."""
    found = []
    for block in blocks:
        ids, bits, sets = (block.values.field(name).to_pylist() for name in ("id", "bits", "shingles"))
        found.append([{"a": a, "b": b} for a, b in zip(ids, linked_members(ids, bits, sets))])
        del ids, bits, sets
        release_memory()
    return pa.array(found, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))


def _solved(members: DataFrame, *block: str) -> DataFrame:
    """Links inside every block of members."""
    blocks = members.groupBy(*block).agg(F.collect_list(F.struct("id", "bits", "shingles")).alias("members"))
    return blocks.where(F.size("members") > 1).select(F.inline(block_links("members")))


def _part(seed: int, parts: Column) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(seed)), parts)


def confirmed_components(members: DataFrame) -> DataFrame:
    """(node, component) of the members (id, n_shingles, bits, shingles) of all groups that link with another."""
    sizes = staged(members.groupBy("group").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"),
        F.count("*").alias("documents")), "group-sizes")
    members = members.join(sizes, "group")
    shared = _part(1, F.col("documents")) < SHARED_DOCUMENTS
    everywhere = F.when(shared & (F.col("blocks") > 1), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    placed = members.withColumn("block", F.explode(F.coalesce(everywhere, F.array(_part(2, F.col("blocks"))))))
    components = connected_components(_solved(placed, "group", "block"))
    if sizes.where("blocks > 1").isEmpty():
        return components
    more = _links_between_blocks(members.where("blocks > 1"), components)
    if more.isEmpty():
        return components
    return connected_components(components.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))


def _links_between_blocks(members: DataFrame, components: DataFrame) -> DataFrame:
    """Links between members of split groups whose components differ so far.

    The largest component of a group is the main one. All other members are compared with each other and
    with the main component, block by block.
    """
    named = members.select("group", "id", "n_shingles").join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "group", "id", "n_shingles", F.coalesce("component", "id").alias("component"))
    counts = named.groupBy("group", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("s"))
    main = staged(counts.groupBy("group").agg(F.max_by("component", "n").alias("main"), F.sum("n").alias("all"),
                                              F.max("n").alias("largest"), F.sum("s").alias("s")).where("all > largest").select(
        "group", "main", F.greatest(F.ceil((F.col("all") - F.col("largest")) / BLOCK_DOCUMENTS),
                                    F.ceil(F.col("s") / BLOCK_SHINGLES)).alias("rest_blocks")), "main-components")
    rest = staged(named.join(main, "group").where("component <> main").select("group", "id", F.lit(True).alias("is_rest")), "rest-members")
    members = members.join(main, "group").join(rest, ["group", "id"], "left")
    others = F.sequence(F.lit(0).cast("long"), F.col("rest_blocks") - 1)
    all_main = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda i: -1 - i)
    pairs = members.withColumn("own", F.when(F.col("is_rest"), _part(4, F.col("rest_blocks"))).otherwise(-1 - _part(3, F.col("blocks"))))
    pairs = pairs.withColumn("partner", F.explode(F.when(F.col("is_rest"), F.concat(others, all_main)).otherwise(others))).withColumns(
        {"low": F.least("own", "partner"), "high": F.greatest("own", "partner")})
    return staged(_solved(pairs, "group", "low", "high").where("a <> b"), "links-between-blocks")


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, n_shingles, and component_id, the smallest id that links lead to."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    signed = staged(texts.select("doc_id", signed_sets("text").alias("s")).select("doc_id", "s.*"), "signatures")
    sets = staged(signed.where("n_shingles > 0 and doc_id is not null").groupBy("digest", "n_shingles").agg(
        F.min("doc_id").alias("id"), F.min_by(F.struct("bits", "bands"), "doc_id").alias("s"))
        .select("digest", "n_shingles", "id", "s.*"), "distinct-sets")
    keys = sets.select("id", F.explode("bands").alias("band"))
    buckets = keys.groupBy("band").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("band", "first")
    groups = connected_components(keys.join(staged(buckets, "buckets"), "band").select(F.col("id").alias("a"), F.col("first").alias("b")))
    groups = staged(groups.select(F.col("node").alias("id"), F.col("component").alias("group")), "candidate-groups")
    members = texts.withColumnRenamed("doc_id", "id").join(
        sets.select("id", "n_shingles", "bits").join(groups, "id"), "id").withColumn("shingles", packed_sets("text")).drop("text")
    components = confirmed_components(staged(members, "candidates"))
    names = staged(sets.join(components.withColumnRenamed("node", "id"), "id", "left").select(
        "digest", "n_shingles", F.coalesce("component", "id").alias("component")), "set-components")
    return signed.select("doc_id", "n_shingles", "digest").join(names, ["digest", "n_shingles"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"))


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The first document of every component, and all rows without id; columns stay as they are."""
    later = near_duplicate_components(docs, id_col).where("doc_id <> component_id").select(F.col("doc_id").alias(id_col))
    return docs.join(staged(later, "later-copies"), id_col, "left_anti").select(docs.columns)
