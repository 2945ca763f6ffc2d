"""The operators of this package applied to the tables of a folder.

Every function takes (spark, data_dir), where data_dir holds `documents`, `pages`, `embeddings` and
`benchmark` as Parquet, and returns one row per input row unless it says otherwise.
"""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm import (byte_bpe, decontamination, embedding_links, languages, merkle, near_duplicates, page_text,
                          repeated_text, secrets, sharding, token_alignment, token_lengths, toxicity)
from loanlake.llm.staging import new_folder, staged

N_SHARDS = 24


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def rank_file() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE)


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents to 24 shards of nearly equal bytes, each document with its place there."""
    records = staged(sharding.measured_records(_table(spark, data_dir, "documents")), "records")
    totals = staged(sharding.slot_totals(records), "slot-totals")
    maps = new_folder(spark, "slot-map")
    sharding.save_slot_map(sharding.first_slot_map(spark, N_SHARDS), maps, 0)
    sharding.save_slot_map(sharding.rebalanced_slot_map(sharding.read_slot_map(spark, maps, 0), totals, N_SHARDS), maps, 1)
    return (sharding.assign_shards(records, sharding.read_slot_map(spark, maps, 1), totals)
            .select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                    F.lit(None).cast("int").alias("grown_shard"), "virtual_slot"))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in all documents: counts and a digest of the known kinds, and all spans as text."""
    found = secrets.find_secrets(_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind, *_ in secrets.KNOWN_KINDS],
        F.sha2(secrets.spans_text(F.col("known")), 256).alias("base_sha256"),
        secrets.spans_text(F.array_sort(F.concat("known", "random"))).alias("spans"))


def encode_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents to token ids and decode them again: counts and digests of both."""
    coded = byte_bpe.encode_documents(_table(spark, data_dir, "documents").select("doc_id", "text"), rank_file(),
                                      keep_decoded=True)
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens per encoded length, with what every context limit would keep and cut.

    One row per length that occurs.
    """
    return token_lengths.context_totals(staged(
        token_lengths.length_histogram(_table(spark, data_dir, "documents"), rank_file()), "token-lengths"))


def match_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look for benchmark passages in all documents: words hit, items found, and the verdict."""
    match = F.col("benchmark_match")
    matched = decontamination.match_benchmark(_table(spark, data_dir, "documents").select("doc_id", "text"),
                                              _table(spark, data_dir, "benchmark")).drop("text")
    return matched.select(
        "doc_id", match["n_words"].alias("n_words"), decontamination.hit_words(match).alias("n_hit"),
        F.size(match["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(match["items"], ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(match).alias("contaminated"))


def link_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents that near-duplicate links connect; the first of each group is kept."""
    return near_duplicates.near_duplicate_components(_table(spark, data_dir, "documents")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id"))


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all embeddings with a cosine of at least 0.9, whatever their labels."""
    return embedding_links.link_vectors(_table(spark, data_dir, "embeddings")).withColumn(
        "kept", F.col("vec_id") == F.col("component_id"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language; a third of them, drawn by id, takes no part in learning."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = languages.fit_language_model(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), languages.predicted_language(docs, model, F.col("text")).alias("p")).select(
        "doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of all pages by their hosts' wrappers."""
    pages = page_text.extract_main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from all documents every string of 400 bytes that occurs more than once, all copies of it."""
    cut = repeated_text.without_repeats(_table(spark, data_dir, "documents"), keep_first=False)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def prove_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents under one Merkle root, and check each against it after changing the text of some.

    A third of the documents, drawn by id, arrive with their letters A to Z in lower case: their proof fails, unless
    the text had no such letter.
    """
    docs = _table(spark, data_dir, "documents")
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    lowered = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    changed = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    rows = docs.select("doc_id", "lang", merkle.row_digest(*others, F.col("text")).alias("digest"),
                       F.when(changed, merkle.row_digest(*others, lowered)).alias("received"))
    proofs = merkle.manifest(rows, "lang", "doc_id", "digest", carry=("received",))
    checked = proofs.withColumn("folded_root", merkle.folded_root(F.coalesce("received", "leaf"), F.col("path")))
    return checked.select("doc_id", "leaf", "subroot", "root", F.sha2(merkle.proof_text(F.col("path")), 256).alias("proof_sha256"),
                          "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity; a fifth of them, drawn by id, takes no part in learning."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = toxicity.fit_toxicity_model(toxicity.labelled_sample(docs, _table(spark, data_dir, "labels").where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), toxicity.toxicity(docs, model, F.col("text")).alias("read")).select(
        "doc_id", "held_out", F.col("read.score").alias("score"), (F.col("read.score") >= 0.5).cast("int").alias("predicted"))


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align the tokens that an English byte-level BPE and a SentencePiece model make of all documents."""
    folder = os.environ["TOKENIZER_DIR"]
    aligned = token_alignment.align_documents(_table(spark, data_dir, "documents"), os.path.join(folder, token_alignment.RANK_FILE),
                                              os.path.join(folder, token_alignment.MODEL_FILE))
    digest = F.when(F.col("groups") == "", F.lit("")).otherwise(F.sha2("groups", 256))
    found = token_alignment.with_support(staged(aligned.withColumn("groups_sha256", digest).drop("groups"), "aligned-tokens"))
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", F.col("support_sum").alias("count_sum"), "groups_sha256")
