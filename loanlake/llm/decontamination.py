"""Benchmark decontamination with suffix arrays of the training text.

Each block of training documents gets a suffix array over its words: all suffixes that begin with enough words
of the benchmark's vocabulary, sorted. Every benchmark window is looked up there by binary search, which gives all
its verbatim occurrences and their places. Each place is then looked up among the benchmark's suffixes at twice the
depth, and again while everything agrees, which gives the longest verbatim match that begins there. Words are runs
of digits, ASCII letters in either case, and non-ASCII characters. A window is 13 consecutive words of an item, or
all words of a shorter item.

The benchmark is taken in blocks of bounded size, so that what each executor holds does not grow with
it. Null and empty texts have no words and are never contaminated; items without words match nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.llm.rolling import text_blocks, word_hashes
from loanlake.llm.staging import new_name, staged

WINDOW_WORDS = 13
#: A document is contaminated if benchmark windows cover at least one in so many of its words.
LEAST_SHARE = 20
BENCHMARK_BLOCK_BYTES = 32_000_000
#: Words that are compared at a time.
COMPARED_WORDS = 1 << 21

IS_WORD = np.zeros(256, bool)
IS_WORD[48:58] = IS_WORD[97:123] = IS_WORD[128:] = True

MATCHES = "struct<n_words:bigint,longest:bigint,spans:array<bigint>,items:array<string>>"
MATCHES_ARROW = pa.struct([("n_words", pa.int64()), ("longest", pa.int64()), ("spans", pa.list_(pa.int64())), ("items", pa.list_(pa.string()))])


class BenchmarkWindows:
    """The windows of a block of benchmark items, by length, with the items that hold them."""

    def __init__(self, items: list[tuple[str, str]]):
        self.items = np.array([item for item, _ in items], dtype=object)
        words, firsts = word_hashes(pa.array([text for _, text in items], pa.string()), IS_WORD)
        self.vocabulary = np.unique(words)
        counts = np.diff(firsts)
        self.words = np.insert(self.codes(words), firsts[1:], 0)  # a zero ends every item
        firsts = firsts + np.arange(len(firsts))
        self.by_length = []
        for length in np.unique(np.minimum(counts[counts > 0], WINDOW_WORDS)):
            chosen = np.flatnonzero(counts >= length if length == WINDOW_WORDS else counts == length)
            starts = np.concatenate([np.arange(firsts[i], firsts[i] + counts[i] - length + 1) for i in chosen])
            owner = np.repeat(chosen, counts[chosen] - length + 1)
            heads, where, which = np.unique(sort_keys(self.words, starts, length), return_index=True, return_inverse=True)
            pairs = np.unique(np.stack([which, owner], 1), axis=0)
            self.by_length.append((int(length), starts[where], np.searchsorted(pairs[:, 0], np.arange(len(heads) + 1)), pairs[:, 1]))

    def codes(self, words: np.ndarray) -> np.ndarray:
        """Numbers of the words in the benchmark's vocabulary, from 1; 0 for all others."""
        if not len(self.vocabulary):
            return np.zeros(len(words), ">u4")
        at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == words, at + 1, 0).astype(">u4")


def suffix_heads(codes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The first words of suffixes, a row each; zeros follow the last word."""
    at = starts[:, None] + np.arange(length)
    return np.where(at < len(codes), codes[np.minimum(at, len(codes) - 1)], 0).astype(">u4")


def sort_keys(codes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """The first words of suffixes as byte strings that sort like the words' numbers."""
    return suffix_heads(codes, starts, length).view(f"S{4 * length}").ravel()


def occurrences(codes: np.ndarray, windows: BenchmarkWindows) -> Iterator[tuple]:
    """For each window that occurs: first words of its matches, its length, and its items.

    The suffix array holds the suffixes whose first words are all in the vocabulary, as many as the shortest
    window has. It is sorted by as many words as the longest one has.
    """
    if not windows.by_length:
        return
    unknown = np.flatnonzero(np.append(codes, np.uint32(0)) == 0)
    known = unknown[np.searchsorted(unknown, np.arange(len(codes)))] - np.arange(len(codes))
    starts = np.flatnonzero(known >= windows.by_length[0][0])
    if not len(starts):
        return
    depth = windows.by_length[-1][0]
    suffixes = sort_keys(codes, starts, depth)
    order = np.argsort(suffixes, kind="stable")
    suffixes, starts = suffixes[order], starts[order]
    for length, firsts, item_starts, items in windows.by_length:
        heads = np.zeros((len(firsts), depth), ">u4")
        heads[:, :length] = suffix_heads(windows.words, firsts, length)
        low = np.searchsorted(suffixes, heads.view(suffixes.dtype).ravel(), "left")
        heads[:, length - 1] += 1  # the first suffix that no longer begins with the window
        high = np.searchsorted(suffixes, heads.view(suffixes.dtype).ravel(), "left")
        for window in np.flatnonzero(high > low):
            yield starts[low[window]:high[window]], length, items[item_starts[window]:item_starts[window + 1]]


def longest_matches(codes: np.ndarray, starts: np.ndarray, windows: BenchmarkWindows) -> np.ndarray:
    """Number of words from each start that agree with some suffix of a benchmark item."""
    found, depth = np.zeros(len(starts), np.int64), WINDOW_WORDS
    items, open_starts = np.flatnonzero(windows.words), np.arange(len(starts))
    while len(open_starts):
        depth *= 2
        further, kept = [], []
        suffixes = np.unique(np.concatenate([sort_keys(windows.words, part, depth) for part in parts_of(items, depth)]))
        heads = suffixes.view(">u4").reshape(len(suffixes), depth)
        for part in parts_of(open_starts, depth):
            wanted = suffix_heads(codes, starts[part], depth)
            after = np.searchsorted(suffixes, wanted.view(suffixes.dtype).ravel())
            for near in (np.maximum(after - 1, 0), np.minimum(after, len(suffixes) - 1)):
                agree = (heads[near] == wanted) & (wanted > 0)
                found[part] = np.maximum(found[part], np.where(agree.all(axis=1), depth, agree.argmin(axis=1)))
            further.append(part[found[part] == depth])
        open_starts = np.concatenate(further)
        if len(open_starts):  # only items that agree this far can agree further
            reached = np.unique(np.concatenate([sort_keys(codes, starts[part], depth) for part in parts_of(open_starts, depth)]))
            for part in parts_of(items, depth):
                keys = sort_keys(windows.words, part, depth)
                kept.append(part[reached[np.minimum(np.searchsorted(reached, keys), len(reached) - 1)] == keys])
            items = np.concatenate(kept)
    return found


def parts_of(values: np.ndarray, depth: int) -> list[np.ndarray]:
    """The values in parts whose suffixes have about COMPARED_WORDS words at a depth."""
    size = max(1, COMPARED_WORDS // depth)
    return [values[at:at + size] for at in range(0, len(values), size)]


def match_block(texts: pa.Array, windows: BenchmarkWindows, earlier: list[dict | None]) -> list[dict]:
    """Per text: its number of words, the longest match, the matched spans of words, and the items that matched."""
    words, firsts = word_hashes(texts, IS_WORD)
    ended = np.insert(windows.codes(words), firsts[1:], 0)  # a zero ends every text
    bounds = firsts + np.arange(len(firsts))
    change = np.zeros(len(ended) + 1, np.int64)
    found: dict[int, set[int]] = {}
    matched = np.zeros(len(ended), bool)
    for starts, length, items in occurrences(ended, windows):
        matched[starts] = True
        np.add.at(change, starts, 1)
        np.add.at(change, starts + length, -1)
        for text in np.unique(np.searchsorted(bounds, starts, "right") - 1).tolist():
            found.setdefault(text, set()).update(items.tolist())
    covered = np.cumsum(change) > 0
    starts = np.flatnonzero(matched)
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, np.searchsorted(bounds, starts, "right") - 1, longest_matches(ended, starts, windows))
    result = []
    for text, n_words in enumerate(np.diff(firsts).tolist()):
        before = earlier[text] or {"longest": 0, "spans": [], "items": []}
        row = {"n_words": n_words, "longest": max(before["longest"], int(longest[text])), "spans": before["spans"], "items": before["items"]}
        if text in found:
            hit = covered[bounds[text]:bounds[text] + n_words]
            for first, end in zip(row["spans"][::2], row["spans"][1::2]):
                hit[first:end] = True
            row["spans"] = np.flatnonzero(np.diff(hit.view(np.int8), prepend=0, append=0)).tolist()
            row["items"] = sorted({*row["items"], *windows.items[sorted(found[text])].tolist()})
        result.append(row)
    return result


def benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[str, str]]]:
    """The items in blocks of about BENCHMARK_BLOCK_BYTES, each small enough for every executor."""
    items = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("item"),
                             F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    n_blocks = 1 + size // BENCHMARK_BLOCK_BYTES
    for block in range(n_blocks):
        yield [tuple(row) for row in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(n_blocks)) == block).collect()]


def match_benchmark(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
                    item_text_col: str = "text", match_col: str = "benchmark_match") -> DataFrame:
    """The documents with one more column, match_col: n_words, longest (words of the longest verbatim match), spans
    (first and end word of each matched stretch, one after the other) and items (ids of the matching items as
    sorted strings). It replaces a column of that name.

    The longest match is told where a window matches; without any it is 0.
    """
    matched = docs.withColumn(match_col, F.lit(None).cast(MATCHES))
    for number, items in enumerate(benchmark_blocks(benchmark, item_id_col, item_text_col)):
        if number:
            matched = staged(matched, "decontamination")
        matched = matched.withColumn(match_col, _match_column(docs, items)(F.col(text_col), F.col(match_col)))
    return matched


def _match_column(docs: DataFrame, items: list[tuple[str, str]]):
    shared = docs.sparkSession.sparkContext.broadcast(BenchmarkWindows(items))

    @F.arrow_udf(MATCHES)
    def match(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows, done = [], 0
        for block in text_blocks(texts):
            rows += match_block(block, shared.value, earlier.slice(done, len(block)).to_pylist())
            done += len(block)
        return pa.array(rows, MATCHES_ARROW)

    return match


def hit_words(match: Column) -> Column:
    """Number of words in matched stretches: their ends less their starts."""
    return F.aggregate(F.transform(match["spans"], lambda word, i: F.when(i % 2 == 1, word).otherwise(-word)),
                       F.lit(0).cast("long"), lambda total, word: total + word)


def is_contaminated(match: Column) -> Column:
    return (hit_words(match) > 0) & (LEAST_SHARE * hit_words(match) >= match["n_words"])


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    match = new_name("benchmark_match", docs)
    return match_benchmark(docs, benchmark, match_col=match).where(~is_contaminated(F.col(match))).select(docs.columns)
