"""Rolling hashes of all windows in a long array at once, for use inside tasks."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

MULTIPLIER = 0x9E3779B97F4A7C15
#: Bytes of text that a task works on at a time; each needs some fifty bytes of memory.
BLOCK_BYTES = 1 << 19

#: Every byte, with the letters A to Z in lower case.
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[65:91] += 32


def _powers(base: int, size: int) -> np.ndarray:
    powers = np.ones(size, np.uint64)
    done = 1
    while done < size:
        more = min(done, size - done)
        powers[done:done + more] = powers[:more] * np.uint64(pow(base, done, 1 << 64))
        done += more
    return powers


@lru_cache(maxsize=1)
def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(MULTIPLIER, size), _powers(pow(MULTIPLIER, -1, 1 << 64), size)


def power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse, modulo 2**64, at least `size` of each. Only the tables
    for the usual blocks are kept."""
    if size <= BLOCK_BYTES + 1:
        return _power_tables(BLOCK_BYTES + 1)
    return _powers(MULTIPLIER, size), _powers(pow(MULTIPLIER, -1, 1 << 64), size)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums from which the hash of any window follows; one more than there are values."""
    powers, _ = power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers[:len(values)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the values from each start to its end."""
    _, inverse = power_tables(len(sums))
    return mixed((sums[ends] - sums[starts]) * inverse[starts])


def window_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all windows of one length, by first position; empty if there is none."""
    if len(values) < length:
        return np.zeros(0, np.uint64)
    sums = prefix_sums(values)
    _, inverse = power_tables(len(sums))
    return mixed((sums[length:] - sums[:-length]) * inverse[:len(values) - length + 1])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array of strings or binaries, and where each value starts; nulls are empty."""
    texts = texts.cast(pa.large_binary()) if len(texts) else pa.array([], pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    content = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.zeros(0, np.uint8)
    return content, bounds - bounds[0]


def release_memory() -> None:
    """Give back what Arrow keeps for later use."""
    pa.default_memory_pool().release_unused()


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES):
    """Consecutive parts of an array of strings with about so many bytes each; at least one string in each.

    After the last one, free memory goes back to the system: worker processes outlive their tasks, and an executor
    has several.
    """
    _, bounds = utf8_bytes(texts)
    first = 0
    while first < len(texts):
        stop = max(first + 1, int(np.searchsorted(bounds, bounds[first] + block_bytes, side="right")) - 1)
        yield texts.slice(first, stop - first)
        first = stop
    release_memory()


def word_hashes(texts: pa.Array, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, A to Z in lower case, and the number of the first word of each text and of
    the end. A word is a run of those bytes that is_word marks."""
    content, bounds = utf8_bytes(texts)
    content = LOWERED[content]
    in_word = is_word[content]
    edges = np.diff(in_word.view(np.int8), prepend=0, append=0)
    starts, ends = edges[:-1] == 1, edges[1:] == -1
    inner = bounds[(bounds > 0) & (bounds < len(content))]
    starts[inner], ends[inner - 1] = in_word[inner], in_word[inner - 1]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    hashes = span_hashes(prefix_sums(content.astype(np.uint64) + np.uint64(1)), starts, ends)
    return hashes, np.searchsorted(starts, bounds)
