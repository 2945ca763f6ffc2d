"""Exact histogram of encoded lengths, and the token budget of every context limit.

Documents are counted by length in tokens. Sums over the counts from a length upwards then answer,
for any context limit: how many documents exceed it, how many tokens remain if longer documents are
cut there, and how many are lost. Quantiles of length come from the same sums.

A null or empty text has length 0. An empty table has no rows.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlake.llm.byte_bpe import ship_rank_file, shipped_codec
from loanlake.llm.rolling import text_blocks

LENGTHS_PER_BLOCK = 1024
#: Bytes of text whose tokens are counted at a time; pieces that repeat among them are looked up once.
COUNTED_BYTES = 1 << 21


def length_histogram(docs: DataFrame, rank_file: str, text_col: str = "text") -> DataFrame:
    """n_tokens and the number of documents of that length."""
    name = ship_rank_file(docs.sparkSession, rank_file)

    @F.arrow_udf("long")
    def length(texts: pa.Array) -> pa.Array:
        codec = shipped_codec(name)
        return pa.array([n for block in text_blocks(texts, COUNTED_BYTES) for n in codec.count_tokens(block).tolist()], pa.int64())

    return docs.select(length(F.col(text_col)).alias("n_tokens")).groupBy("n_tokens").agg(F.count("*").alias("documents"))


def context_totals(histogram: DataFrame) -> DataFrame:
    """Per length that occurs, taken as a context limit.

    tokens: in documents of this length; longer_documents and longer_tokens: in longer ones;
    kept_tokens: in the corpus if every document is cut at this length; lost_tokens: the rest;
    quantile: share of documents that are no longer than this.

    Sums run inside blocks of neighbouring lengths and over the blocks' totals, so no task holds all
    lengths.
    """
    lengths = histogram.withColumn("tokens", F.col("n_tokens") * F.col("documents")).withColumn(
        "block", F.floor(F.col("n_tokens") / LENGTHS_PER_BLOCK))
    above = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    total = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    blocks = lengths.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t")).select(
        "block", total("d", above).alias("d_above"), total("t", above).alias("t_above"),
        total("d", everything).alias("d_all"), total("t", everything).alias("t_all"))
    longer = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, -1)
    return (lengths.join(blocks, "block")
            .withColumn("longer_documents", total("documents", longer) + F.col("d_above"))
            .withColumn("longer_tokens", total("tokens", longer) + F.col("t_above"))
            .withColumn("kept_tokens", F.col("t_all") - F.col("longer_tokens") + F.col("longer_documents") * F.col("n_tokens"))
            .select("n_tokens", "documents", "tokens", "longer_documents", "longer_tokens", "kept_tokens",
                    (F.col("t_all") - F.col("kept_tokens")).alias("lost_tokens"),
                    (1 - F.col("longer_documents") / F.col("d_all")).alias("quantile")))
