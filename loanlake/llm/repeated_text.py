"""Removal of long repeated byte strings with longest-previous-factor arrays.

A position of a text repeats if the string of MIN_LENGTH bytes that starts there starts somewhere else as
well. In the suffix array, cut to that length and with ties ordered by position, the previous smaller
position stands right before a suffix and the next one right after it; so a suffix has an earlier match if
the suffix before it begins alike, and a later one if the suffix after it does.

Suffixes are spread over the cluster by the smallest hash among the short strings inside their first
MIN_LENGTH bytes, which equal strings share. Neighbouring suffixes mostly share it too, so what travels is
one row for such a run. Runs without a partner are done. Runs that occur twice as a whole repeat as a
whole. Only what is left, where copies begin to differ, needs suffix arrays, in blocks of bounded size.

Texts are UTF-8 bytes, and a cut may fall inside a character. A null text is empty. Matches never cross
texts; equal texts of at least MIN_LENGTH bytes repeat entirely. The first occurrence is the one in the row
with the smallest id, rows without id before all others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructType

from loanlake.llm.rolling import prefix_sums, span_hashes, text_blocks, utf8_bytes, window_hashes
from loanlake.llm.staging import staged

MIN_LENGTH = 400
#: Length of the short strings whose smallest hash places a suffix.
GRAM = 64
BLOCK_RUNS = 8192

RUNS = ArrayType(StructType().add("low", LongType()).add("first", IntegerType()).add("n", IntegerType()).add("whole", LongType()))
SPANS = ArrayType(StructType().add("digest", BinaryType()).add("first", IntegerType()).add("end", IntegerType()))
SPANS_ARROW = pa.struct([("digest", pa.binary()), ("first", pa.int32()), ("end", pa.int32())])
CUT = StructType().add("kept", BinaryType()).add("n_removed", LongType()).add("n_spans", LongType())
CUT_ARROW = pa.struct([("kept", pa.binary()), ("n_removed", pa.int64()), ("n_spans", pa.int64())])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every `width` neighbouring values."""
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    from_left = np.minimum.accumulate(rows, axis=1).ravel()
    from_right = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(from_right[:count], from_left[width - 1:width - 1 + count])


def text_runs(texts: pa.Array) -> tuple[np.ndarray, pa.StructArray]:
    """Runs of neighbouring suffixes whose smallest gram hash is that of the same gram, and where each
    text's runs begin. A run ends when its gram is passed, even if an equal one follows."""
    content, bounds = utf8_bytes(texts)
    sizes = np.maximum(0, np.diff(bounds) - MIN_LENGTH + 1)
    at = np.repeat(bounds[:-1] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    if not len(at):
        none = [pa.array([], t) for t in (pa.int64(), pa.int32(), pa.int32(), pa.int64())]
        return np.zeros(len(texts) + 1, np.int32), pa.StructArray.from_arrays(none, ["low", "first", "n", "whole"])
    values = content.astype(np.uint64) + np.uint64(1)
    grams = window_hashes(values, GRAM)
    low = sliding_minimum(grams, MIN_LENGTH - GRAM + 1)[at]
    text = np.repeat(np.arange(len(texts)), sizes)
    passed = grams[at[:-1]] == low[:-1]
    starts = np.flatnonzero(np.concatenate([[True], passed | (low[1:] != low[:-1]) | (text[1:] != text[:-1])]))
    counts = np.diff(np.append(starts, len(at)))
    whole = span_hashes(prefix_sums(values), at[starts], at[starts] + counts - 1 + MIN_LENGTH)
    runs = pa.StructArray.from_arrays([
        pa.array(low[starts].view(np.int64)), pa.array((at[starts] - bounds[text[starts]]).astype(np.int32)),
        pa.array(counts.astype(np.int32)), pa.array(whole.view(np.int64))], ["low", "first", "n", "whole"])
    return np.searchsorted(text[starts], np.arange(len(texts) + 1)).astype(np.int32), runs


@F.arrow_udf(RUNS)
def runs_of(texts: pa.Array) -> pa.Array:
    parts = [pa.ListArray.from_arrays(*text_runs(block)) for block in text_blocks(texts)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.struct([])))


@F.arrow_udf(ArrayType(LongType()))
def head_hashes(heads: pa.Array) -> pa.Array:
    """Hashes of the first MIN_LENGTH bytes of all suffixes that are long enough, for each string."""
    return pa.array([window_hashes(np.frombuffer(head, np.uint8).astype(np.uint64) + np.uint64(1), MIN_LENGTH).view(np.int64)
                     for head in heads.to_pylist()], pa.list_(pa.int64()))


def neighbours_alike(heads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For suffixes in order of position: whether the previous smaller position in the suffix array, and
    the next larger one, begin with the same MIN_LENGTH bytes."""
    order = np.argsort(heads, kind="stable")
    alike = heads[order[1:]] == heads[order[:-1]]
    earlier, later = np.zeros(len(heads), bool), np.zeros(len(heads), bool)
    earlier[order[1:]], later[order[:-1]] = alike, alike
    return earlier, later


def repeated_spans(keep_first: bool):
    """A function from blocks of runs (id, digest, first, n, head) to the repeated spans of bytes in them."""

    @F.arrow_udf(SPANS)
    def spans(blocks: pa.Array) -> pa.Array:
        found = []
        for block in blocks:
            runs = sorted(block.as_py(), key=lambda run: (run["id"], run["digest"], run["first"]))
            content, bounds = utf8_bytes(pa.array([run["head"] for run in runs], pa.binary()))
            sizes = np.diff(bounds) - MIN_LENGTH + 1
            ends = np.cumsum(sizes)
            at = np.repeat(bounds[:-1] - ends + sizes, sizes) + np.arange(ends[-1])
            earlier, later = neighbours_alike(window_hashes(content.astype(np.uint64) + np.uint64(1), MIN_LENGTH)[at])
            repeats = earlier if keep_first else earlier | later
            rows = []
            for run, size, end in zip(runs, sizes.tolist(), ends.tolist()):
                edges = np.flatnonzero(np.diff(repeats[end - size:end].view(np.int8), prepend=0, append=0)).tolist()
                rows += [{"digest": run["digest"], "first": run["first"] + a, "end": run["first"] + b - 1 + MIN_LENGTH}
                         for a, b in zip(edges[::2], edges[1::2])]
            found.append(rows)
        return pa.array(found, pa.list_(SPANS_ARROW))

    return spans


@F.arrow_udf(CUT)
def cut_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """What is left of each text without its spans, and the number of bytes and of separate stretches removed."""
    rows = []
    for text, cuts in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
        kept, at, removed, stretches, reached = [], 0, 0, 0, -1
        for first, end in sorted((cut["first"], cut["end"]) for cut in cuts or ()):
            stretches += first > reached
            kept.append(text[at:max(at, first)])
            removed += max(0, end - max(at, first))
            at = reached = max(at, end)
        rows.append({"kept": b"".join(kept) + (text or b"")[at:], "n_removed": removed, "n_spans": stretches})
    return pa.array(rows, CUT_ARROW)


def _whole_and_open_runs(texts: DataFrame, keep_first: bool) -> tuple[DataFrame, DataFrame]:
    """Spans (digest, first, end) of runs that repeat as a whole, and the runs that need suffix arrays."""
    runs = texts.select("id", "digest", F.inline("runs"))
    shape = F.struct("n", "whole")
    partners = runs.groupBy("low").agg(F.count("*").alias("found"), (F.min(shape) != F.max(shape)).alias("differ")).where("found > 1")
    runs = staged(runs.join(staged(partners.select("low", "differ"), "shared-hashes"), "low"), "shared-runs")
    kinds = staged(runs.groupBy("low", "n", "whole").agg(F.count("*").alias("copies"), F.min(F.struct("id", "digest", "first")).alias("rep"),
                                                         F.first("differ").alias("differ")), "distinct-runs")
    copied = runs.join(kinds.where("copies > 1").select("low", "n", "whole", "rep"), ["low", "n", "whole"])
    if keep_first:
        copied = copied.where(F.struct("id", "digest", "first") != F.col("rep"))
    return (copied.select("digest", "first", (F.col("first") + F.col("n") - 1 + MIN_LENGTH).alias("end")),
            kinds.where("differ").select("low", "n", "rep.*"))


def _spans_of_open_runs(texts: DataFrame, open_runs: DataFrame, keep_first: bool) -> DataFrame:
    """Repeated spans in runs whose partners differ from them somewhere."""
    wanted = open_runs.groupBy("digest", "id").agg(F.collect_list(F.struct("low", "first", "n")).alias("wanted"))
    contents = texts.groupBy("digest").agg(F.first("text").alias("text"))
    blocks = open_runs.groupBy("low").agg(F.ceil(F.count("*") / BLOCK_RUNS).alias("blocks"))
    runs = contents.join(staged(wanted, "wanted-runs"), "digest").select("digest", "id", F.encode("text", "utf-8").alias("bytes"), F.inline("wanted")).select(
        "digest", "id", "low", "first", "n", F.substring("bytes", F.col("first") + 1, F.col("n") - 1 + MIN_LENGTH).alias("head"))
    runs = staged(runs.join(staged(blocks, "run-blocks"), "low"), "open-runs")
    grouped = runs.where("blocks = 1").groupBy("low").agg(F.collect_list(F.struct("id", "digest", "first", "n", "head")).alias("block"))
    spans = grouped.select(F.inline(repeated_spans(keep_first)("block")))
    return spans.unionByName(_spans_of_frequent_runs(runs.where("blocks > 1"), keep_first))


def _spans_of_frequent_runs(runs: DataFrame, keep_first: bool) -> DataFrame:
    """The same for hashes with too many different runs for one task: the suffixes' heads are counted over
    the cluster instead of sorted in a block."""
    heads = staged(runs.select("id", "digest", "low", "first", F.posexplode(head_hashes("head")).alias("at", "head"))
                   .select("id", "digest", "low", (F.col("first") + F.col("at")).alias("first"), "head"), "frequent-heads")
    place = F.struct("id", "digest", "first")
    repeats = heads.groupBy("low", "head").agg(F.count("*").alias("n"), F.min(place).alias("rep")).where("n > 1")
    found = heads.join(staged(repeats.select("low", "head", "rep"), "repeated-heads"), ["low", "head"])
    if keep_first:
        found = found.where(place != F.col("rep"))
    return found.select("digest", "first", (F.col("first") + MIN_LENGTH).alias("end"))


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_first: bool = True) -> DataFrame:
    """One row per document: doc_id, n_bytes, kept (the remaining bytes), n_removed and n_spans (maximal
    removed stretches). With keep_first, the first occurrence of each repeated string stays."""
    smallest = -(1 << 63)
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(id_col).cast("long"), F.lit(smallest)).alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text")).withColumn("digest", F.unhex(F.md5("text")))
    scanned = staged(texts.select("digest", "id", runs_of("text").alias("runs")).where(F.size("runs") > 0), "text-runs")
    distinct = staged(scanned.groupBy("digest").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("runs").alias("runs")),
                      "distinct-texts")
    whole, open_runs = _whole_and_open_runs(distinct, keep_first)
    spans = whole.unionByName(_spans_of_open_runs(texts.select("digest", "text"), staged(open_runs, "differing-runs"), keep_first))
    found = spans.groupBy("digest").agg(F.collect_list(F.struct("first", "end")).alias("spans"))
    found = staged(distinct.select("digest", F.col("id").alias("first_id"), "copies").join(found, "digest", "left")
                   .where("copies > 1 or spans is not null"), "repeated-spans")
    everything = F.array(F.struct(F.lit(0).alias("first"), F.octet_length("text").alias("end")))
    copied = (F.col("copies") > 1) & (F.lit(not keep_first) | (F.col("id") != F.col("first_id")))
    cut = texts.join(found, "digest", "left").select("doc_id", "text", F.when(copied, everything).otherwise(F.col("spans")).alias("spans"))
    cut = cut.withColumn("cut", cut_spans(F.when(F.col("spans").isNotNull(), F.col("text")), "spans"))
    has = F.col("spans").isNotNull()
    return cut.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
                      F.when(has, F.col("cut.kept")).otherwise(F.encode("text", "utf-8")).alias("kept"),
                      F.when(has, F.col("cut.n_removed")).otherwise(0).cast("long").alias("n_removed"),
                      F.when(has, F.col("cut.n_spans")).otherwise(0).cast("long").alias("n_spans"))
