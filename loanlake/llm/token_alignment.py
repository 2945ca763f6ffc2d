"""Alignment of two tokenizers: which tokens of one cover the same bytes as tokens of the other.

Both encode the same bytes, a space and the text: A is a byte-level BPE given by its ranks, B a SentencePiece model,
which adds the space itself. The start of every token finds the other side's token that covers it (an as-of merge
of a batch's tokens, keyed by document); both directions together give all overlaps. Where tokens of both sides end
at the same byte, a group of aligned tokens ends.

The support of a pair of ids is the number of documents in which it is linked. Tokens are aligned in batches of
documents, each with a dictionary of its pairs. Only dictionaries are counted over the cluster, so a pair that
occurs in every document gives one row for each batch.

A text that is null or empty, or that either tokenizer does not give back byte by byte, has no tokens. Every row
counts as a document, repeated ones too. An empty table has no rows.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain, compress

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from loanlake.llm.byte_bpe import SPLIT_PATTERN, read_ranks, ship_rank_file

#: Characters that are aligned at once, and characters of the documents that share a dictionary.
MERGE_CHARACTERS = 1 << 20
BATCH_CHARACTERS = 1 << 23
SEPARATORS = ",|;"
RANK_FILE = "byte_bpe_50k.tiktoken"
MODEL_FILE = "piece_bpe_32k.model"
#: A pair of ids is one number: the id of A before so many bits for that of B.
B_BITS = 20
PAIR_BITS = 40
# Both tokenizers begin a new token at a single space before a visible character.
_word_start = re.compile(r"(?<=[^ ]) (?=\S)").search


class Tokenizers:
    """Both tokenizers with the bytes of their tokens."""

    def __init__(self, rank_file: str, model_file: str):
        ranks = read_ranks(rank_file)
        self.a = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.a_bytes = pa.array([token for token, _ in sorted(ranks.items(), key=lambda item: item[1])], pa.large_binary())
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = pa.array([bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                                 for i, piece in enumerate(pieces)], pa.large_binary())
        self.numbers = pa.array([f"{i}{mark}" for i in range(max(len(ranks), len(pieces))) for mark in SEPARATORS], pa.large_string())


@lru_cache(maxsize=1)
def shipped_tokenizers(rank_file: str, model_file: str) -> Tokenizers:
    return Tokenizers(SparkFiles.get(rank_file), SparkFiles.get(model_file))


def parts_of(text: str) -> Iterator[str]:
    """A long text in parts that both tokenizers encode as they would the whole; the space between two is left out."""
    start = 0
    while len(text) - start > MERGE_CHARACTERS:
        cut = _word_start(text, start + MERGE_CHARACTERS)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.end()
    yield text[start:]


def laid_out(encoded: list[list[int]], token_bytes: pa.Array) -> tuple[pd.DataFrame, memoryview]:
    """Tokens of several parts in a row (part, id, first and end byte), and all their bytes."""
    sizes = list(map(len, encoded))
    ids = np.fromiter(chain.from_iterable(encoded), np.int64, sum(sizes))
    _, offsets, data = token_bytes.take(pa.array(ids)).buffers()
    bounds = np.frombuffer(offsets, np.int64)[:len(ids) + 1]
    return (pd.DataFrame({"part": np.repeat(np.arange(len(encoded)), sizes), "id": ids, "at": bounds[:-1], "end": bounds[1:]}),
            memoryview(data).cast("B")[:bounds[-1]])


def gives_back(encoded: list[list[int]], tokens: pd.DataFrame, data: memoryview, wanted: list[bytes]) -> list[bool]:
    """Whether the tokens of each part have the wanted bytes."""
    ends = np.concatenate([[0], tokens["end"]])[np.cumsum([0, *map(len, encoded)])]
    return [data[a:b] == part for a, b, part in zip(ends[:-1], ends[1:], wanted)]


@dataclass
class Alignment:
    """Aligned tokens of a document, or of a part: counts, groups as text, and linked pairs with their numbers."""

    n_a: int = 0
    n_b: int = 0
    n_groups: int = 0
    n_links: int = 0
    groups: list[str] = field(default_factory=list)
    pairs: list[np.ndarray] = field(default_factory=list)
    times: list[np.ndarray] = field(default_factory=list)

    def add(self, part: Alignment) -> None:
        for name in self.__dataclass_fields__:
            setattr(self, name, getattr(self, name) + getattr(part, name))


def aligned_parts(texts: list[str], tokenizers: Tokenizers) -> list[Alignment | None]:
    """Align the tokens of each part; None stands for one that a tokenizer does not give back."""
    wanted = [b" " + text.encode() for text in texts]
    both = [([tokenizers.a.encode_ordinary(" " + text) for text in texts], tokenizers.a_bytes),
            (tokenizers.b.encode(texts, num_threads=1), tokenizers.b_bytes)]
    sides = [laid_out(*side) for side in both]
    exact = [all(part) for part in zip(*(gives_back(encoded, *side, wanted) for (encoded, _), side in zip(both, sides)))]
    if not any(exact):
        return [None] * len(texts)
    if not all(exact):
        sides = [laid_out(list(compress(encoded, exact)), token_bytes) for encoded, token_bytes in both]
    a, b = (tokens for tokens, _ in sides)

    covering = pd.merge_asof(a, b[["part", "id", "at"]], on="at", by="part", suffixes=("_a", "_b"))
    covered = pd.merge_asof(b, a[["part", "id", "at"]].assign(start=a["at"]), on="at", by="part", suffixes=("_b", "_a"))
    links = pd.concat([covering, covered[covered["start"] != covered["at"]]])  # equal starts were found before
    pairs = links["id_a"].to_numpy() << B_BITS | links["id_b"].to_numpy()
    keys, times = np.unique(links["part"].to_numpy() << PAIR_BITS | pairs, return_counts=True)

    group_ends = np.intersect1d(a["end"], b["end"], assume_unique=True)
    a_group, b_group = (np.searchsorted(group_ends, side["end"]) for side in (a, b))
    codes = np.empty(len(a) + len(b), np.int64)  # of each group the tokens of A, then those of B
    a_last, b_last = (np.append(np.diff(group) > 0, True) for group in (a_group, b_group))
    codes[np.arange(len(a)) + np.searchsorted(b_group, a_group)] = a["id"] * len(SEPARATORS) + a_last
    codes[np.arange(len(b)) + np.searchsorted(a_group, b_group, side="right")] = b["id"] * len(SEPARATORS) + 2 * b_last
    _, offsets, numbers = tokenizers.numbers.take(pa.array(codes)).buffers()
    offsets, numbers = np.frombuffer(offsets, np.int64), memoryview(numbers)

    found, edges = [], np.arange(sum(exact) + 1)
    a_at, b_at = (np.searchsorted(side["part"], edges) for side in (a, b))
    keys_at, links_at = np.searchsorted(keys, edges << PAIR_BITS), np.concatenate([[0], np.cumsum(np.bincount(links["part"], minlength=len(edges) - 1))])
    groups_at = np.searchsorted(group_ends, np.append(a["at"].to_numpy()[a_at[:-1]], group_ends[-1]), side="right")
    for i in edges[:-1]:
        text = bytes(numbers[offsets[a_at[i] + b_at[i]]:offsets[a_at[i + 1] + b_at[i + 1]] - 1]).decode()
        at = slice(keys_at[i], keys_at[i + 1])
        found.append(Alignment(*(int(x[i + 1] - x[i]) for x in (a_at, b_at, groups_at, links_at)), [text], [keys[at] - (i << PAIR_BITS)], [times[at]]))
    aligned = iter(found)
    return [next(aligned) if fits else None for fits in exact]


def _rows(batch: str, ids: list, documents: list[Alignment | None], schema: pa.Schema) -> pa.RecordBatch:
    """One row per document; the first also has the batch's dictionary: its pairs, and the documents that link each."""
    nothing = Alignment(pairs=[np.zeros(0, np.int64)], times=[np.zeros(0, np.int64)])
    documents = [document if document and document.pairs else nothing for document in documents]
    pairs, times = [], []
    for document in documents:
        found, at = np.unique(np.concatenate(document.pairs), return_inverse=True)
        pairs.append(found)
        times.append(np.bincount(at, np.concatenate(document.times), minlength=len(found)).astype(np.int32))
    dictionary, places, in_documents = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
    bounds = np.cumsum([0, *map(len, pairs)]).astype(np.int32)
    lists = lambda values: pa.ListArray.from_arrays(pa.array(bounds), pa.array(values.astype(np.int32)))
    first_only = lambda values: [values] + [None] * (len(documents) - 1)
    columns = [ids, *([getattr(d, name) for d in documents] for name in ("n_a", "n_b", "n_groups", "n_links")),
               [";".join(d.groups) for d in documents], [batch] * len(documents), lists(places), lists(np.concatenate(times)),
               first_only(dictionary), first_only(in_documents)]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def align_documents(docs: DataFrame, rank_file: str, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id, n_a and n_b (tokens), n_groups, n_links and groups, the aligned ids as text: in each group those
    of A, a bar and those of B, with commas between ids and semicolons between groups.

    The other columns (batch, places, times, pairs, documents) are for `with_support`.
    """
    names = [ship_rank_file(docs.sparkSession, path) for path in (rank_file, model_file)]
    integers = ArrayType(IntegerType())
    schema = StructType([StructField("id", docs.schema[id_col].dataType), *[StructField(c, LongType()) for c in ("n_a", "n_b", "n_groups", "n_links")],
                         StructField("groups", StringType()), StructField("batch", StringType()), StructField("places", integers),
                         StructField("times", integers), StructField("pairs", ArrayType(LongType())), StructField("documents", ArrayType(LongType()))])
    arrow = to_arrow_schema(schema)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers, task, number = shipped_tokenizers(*names), TaskContext.get().partitionId(), 0
        ids, documents, waiting, waiting_size, size = [], [], [], 0, 0

        def merge_waiting() -> None:
            for (document, _), part in zip(waiting, aligned_parts([text for _, text in waiting], tokenizers) if waiting else []):
                if part is None:
                    documents[document] = None
                elif documents[document] is not None:
                    documents[document].add(part)
            waiting.clear()

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(doc_id)
                documents.append(Alignment())
                for part in parts_of(text.as_py() or ""):
                    if part:
                        waiting.append((len(documents) - 1, part))
                        waiting_size, size = waiting_size + len(part), size + len(part)
                    if waiting_size >= MERGE_CHARACTERS:
                        merge_waiting()
                        waiting_size = 0
                if size >= BATCH_CHARACTERS:
                    merge_waiting()
                    yield _rows(f"{task}-{number}", ids, documents, arrow)
                    ids, documents, waiting_size, size, number = [], [], 0, 0, number + 1
        if documents:
            merge_waiting()
            yield _rows(f"{task}-{number}", ids, documents, arrow)

    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(align, schema).withColumnRenamed("id", id_col)


def with_support(aligned: DataFrame) -> DataFrame:
    """The documents of `align_documents` (stored, since they are read twice) with two more columns.

    support_sum: the support of the pair, summed over the document's links; n_best: its links whose support is the
    highest that their id of A has with any id of B.
    """
    first_rows = aligned.where(F.col("pairs").isNotNull()).select(
        F.col("batch").alias("of_batch"), F.posexplode(F.arrays_zip("pairs", "documents")).alias("place", "entry"))
    entries = first_rows.select("of_batch", "place", F.col("entry.pairs").alias("pair"), F.col("entry.documents").alias("documents"))
    support = entries.groupBy("pair").agg(F.sum("documents").alias("support"))
    of_a = Window.partitionBy(F.shiftright("pair", B_BITS))  # as many rows as B has ids, at most
    support = support.withColumn("best", F.col("support") == F.max("support").over(of_a))
    dictionaries = entries.join(support, "pair").select("of_batch", "place", "support", "best")
    kept = [c for c in aligned.columns if c not in ("batch", "places", "times", "pairs", "documents", "groups")]
    schema = StructType([aligned.schema[c] for c in kept] + [StructField("n_best", LongType()), StructField("support_sum", LongType())])
    arrow = to_arrow_schema(schema)

    def look_up(documents: pa.Table, dictionary: pa.Table) -> pa.Table:
        support, best = np.zeros((2, len(dictionary)), np.int64)
        place = dictionary["place"].to_numpy()
        support[place], best[place] = dictionary["support"].to_numpy(), dictionary["best"].to_numpy()
        places, times = (documents[c].combine_chunks() for c in ("places", "times"))
        at, times = places.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
        ends = np.cumsum(places.value_lengths().to_numpy(zero_copy_only=False))
        total = lambda values: np.diff(np.concatenate([[0], np.cumsum(values * times)])[np.concatenate([[0], ends])])
        return pa.Table.from_arrays([*(documents[c] for c in kept), pa.array(total(best[at])), pa.array(total(support[at]))], schema=arrow)

    rows = aligned.select(*kept, "batch", "places", "times")
    return rows.groupBy("batch").cogroup(dictionaries.groupBy("of_batch")).applyInArrow(look_up, schema)
