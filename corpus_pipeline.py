"""Preparation of a text corpus for training a language model, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents that go on, with the columns of the
`documents` table; the last one returns their token ids. `data_dir` also holds the `benchmark` items.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm import byte_bpe, decontamination, languages, near_duplicates, secrets
from loanlake.llm.queries import rank_file
from loanlake.llm.staging import staged


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts in no recognisable language; fill in missing labels of the others."""
    return languages.with_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    return decontamination.without_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask secrets inside the texts; every document stays."""
    return secrets.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document."""
    coded = byte_bpe.encode_documents(docs, rank_file())
    return coded.select("doc_id", "lang", "source", "n_tokens",
                        F.when(F.col("ids") == "", F.array().cast("array<int>")).otherwise(
                            F.split("ids", ",").cast("array<int>")).alias("ids"), "decodes_to_text")


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret masking", mask_secrets),
    ("token encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the `documents` of a folder; each stage's result is stored before the next begins."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
