"""Byte-level BPE encoding by a finite-state transducer that is made as it runs, and streaming decoding.

Two neighbouring tokens can stand in an encoding only if merging their joined bytes gives back the
same two tokens. So the merges compile into a transducer: its states are the tokens, and a state has
an arc to every token that can follow. Arcs are worked out when first needed and kept in a bounded
table. Reading takes the longest token first and looks ahead; where the next bytes leave no arc it
takes the last token back, which settles the choice after a few tokens.
"""

from __future__ import annotations

import base64
import codecs
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.rolling import MULTIPLIER, text_blocks, utf8_bytes

#: How the rank files expect text to be split into pieces.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Known arcs are kept in two to this power places.
ARC_BITS = 20
MAX_CACHED_WORDS = 200_000
LONGEST_CACHED_WORD = 64
DECODE_BLOCK = 4096

_split_pieces = regex.compile(SPLIT_PATTERN).findall
_space_run = regex.compile(r" [\s\x1c-\x1f]").search


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file: lines of base64 and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


def ship_rank_file(spark: SparkSession, path: str) -> str:
    """Send the vocabulary file to every executor; returns the name to open it by there."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


def words_of(text: str) -> list[str]:
    """The text in parts that can be split into pieces one by one.

    A piece never ends between a space and the visible character after it, nor spans that space's
    start, so texts without longer runs of white space can be cut before every space first.
    """
    if not text:
        return []
    if _space_run(text) or text[-1] == " " or "\0" in text:
        return _split_pieces(text)
    return text.replace(" ", "\0 ").lstrip("\0").split("\0")


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """For every code point: 1 for letters, 2 for numbers, 3 for white space, 0 for all others."""
    kinds, characters = np.zeros(0x110000, np.uint8), "".join(map(chr, range(0x110000)))
    for kind, pattern in enumerate((r"\p{L}+", r"\p{N}+", r"\s+"), 1):
        for run in regex.finditer(pattern, characters):
            kinds[run.start():run.end()] = kind
    return kinds


def piece_starts(characters: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Where the pieces of SPLIT_PATTERN begin in the code points of many texts; `first` marks where texts begin.

    A piece is a run of one kind of characters. The last white space before a visible character stands alone, or
    begins that character's piece if it is a space. Short English endings such as 's end after their letters.
    """
    kinds = character_kinds()[characters]
    blank = kinds == 3
    starts = first.copy()
    starts[1:] |= (kinds[1:] != kinds[:-1]) & (blank[1:] | (characters[:-1] != ord(" ")))
    starts[:-1] |= blank[:-1] & ~blank[1:] & ~first[1:]
    marks = np.flatnonzero(starts & (characters == ord("'")))
    ahead = np.concatenate([characters, [0, 0]])
    ahead_first = np.concatenate([first, [True, True]])
    one, two = ahead[marks + 1], ahead[marks + 2]
    short = np.isin(one, [ord(c) for c in "stmd"]) & ~ahead_first[marks + 1]
    long = np.isin(one << 8 | two, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")]) & ~(
        ahead_first[marks + 1] | ahead_first[marks + 2]) & (two < 128)
    starts[marks[short | long] + 1] = False
    after = np.concatenate([marks[short] + 2, marks[long] + 3])
    starts[after[after < len(starts)]] = True
    return starts


def pieces_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The UTF-8 bytes of all pieces of an array of texts, and the number of the first piece of each text and of the end."""
    content, bounds = utf8_bytes(texts)
    places = np.flatnonzero(content & 0xC0 != 0x80)
    characters = np.frombuffer(content.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    first = np.zeros(len(places), bool)
    first[np.searchsorted(places, bounds[:-1][np.diff(bounds) > 0])] = True
    starts = places[piece_starts(characters, first)] if len(places) else places
    offsets = np.append(starts, len(content))
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(content)])
    return pieces, np.searchsorted(starts, bounds)


def is_plain(word: str) -> bool:
    """Whether a word is a single piece because only letters of ASCII follow its first character, a letter or a space."""
    return word.isascii() and (word.isalpha() or word[0] == " " and word[1:].isalpha())


class Transducer:
    """States are the last written tokens; an arc reads a token's bytes and writes its id.

    Many pieces are read at once: each step tries one arc for every piece that is not finished. Tokens are numbered
    in the order of their ranks; -1 stands for no token, and for the state before the first one.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.tokens = sorted(ranks, key=ranks.__getitem__)
        self.ids = [str(ranks[token]) for token in self.tokens]
        self.numbers = numbers = {token: i for i, token in enumerate(self.tokens)}
        self.sizes = np.array([len(token) for token in self.tokens], np.int64)
        nodes, edges = {b"": 0}, []
        for token in self.tokens:
            for n in range(1, len(token) + 1):
                if token[:n] not in nodes:
                    nodes[token[:n]] = len(nodes)
                    edges.append(nodes[token[:n - 1]] << 8 | token[n - 1])
        #: A tree of all beginnings of tokens: edges (node and byte), where they lead, and the token at each node.
        self.edges = np.array([*edges, 1 << 62], np.int64)
        order = np.argsort(self.edges)
        self.edges, self.edge_ends = self.edges[order], order + 1
        self.node_tokens = np.fromiter((numbers.get(start, -1) for start in nodes), np.int64, len(nodes))
        #: The longest shorter token that begins each token.
        self.shorter = np.full(len(ranks), -1)
        pairs, made = array("q"), array("q")
        for i, token in enumerate(self.tokens):
            for n in range(1, len(token)):
                if (left := numbers.get(token[:n])) is not None:
                    self.shorter[i] = left
                    if (right := numbers.get(token[n:])) is not None:
                        pairs.append(left * len(ranks) + right)
                        made.append(i)
        #: All pairs of tokens that make a token together, and that token.
        self.pairs, self.made = np.array([*pairs, 1 << 62], np.int64), np.array([*made, len(ranks)], np.int64)
        order = np.argsort(self.pairs)
        self.pairs, self.made = self.pairs[order], self.made[order]
        #: The two tokens whose merge makes each token; -1 if there are none, -2 if not worked out yet.
        self.halves = np.where(self.sizes == 1, -1, -2)[:, None].repeat(2, axis=1)
        #: Known arcs: the number of an arc, and whether it is open in the lowest bit. Newer ones replace older ones.
        self.arcs = bytearray()

    def _halves(self, tokens: np.ndarray) -> np.ndarray:
        for i in np.unique(tokens[self.halves[tokens, 0] == -2]).tolist():
            token, none = self.tokens[i], len(self.tokens)
            parts = [token[n:n + 1] for n in range(len(token))]
            while len(parts) > 2:
                rank, at = min((self.numbers.get(a + b, none), n) for n, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == none:
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
            self.halves[i] = [self.numbers[part] for part in parts] if len(parts) == 2 else -1
        return self.halves[tokens]

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that two tokens make together; the number of tokens if there is none."""
        wanted = left * len(self.tokens) + right
        at = np.searchsorted(self.pairs, wanted)
        return np.where(self.pairs[at] == wanted, self.made[at], len(self.tokens))

    def _can_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging the joined bytes of two tokens ends in just these two. No left token: true
        if merging ever makes the right one.

        It does not if, at some time, the parts that face each other at the seam merge before the
        next merge on either side. The merges beside the seam are undone from the last to the first;
        of two equal candidates, the left one goes first.
        """
        known = (self.sizes[right] == 1) | (self._halves(right)[:, 0] >= 0)
        pairs = np.flatnonzero(known & (left >= 0))
        left, right = left[pairs], right[pairs]
        next_merge, seam_wins_tie = np.full(len(pairs), len(self.tokens)), np.zeros(len(pairs), bool)
        while len(pairs):
            across = self._merged(left, right)
            merges = (across < next_merge) | seam_wins_tie & (across == next_merge) & (across < len(self.tokens))
            known[pairs[merges]] = False
            left_rank, right_rank = (np.where(self.sizes[side] > 1, side, -1) for side in (left, right))
            next_merge, seam_wins_tie = np.maximum(left_rank, right_rank), left_rank <= right_rank
            left = np.where(seam_wins_tie, left, self._halves(left)[:, 1])
            right = np.where(seam_wins_tie, self._halves(right)[:, 0], right)
            more = ~merges & (next_merge >= 0)
            pairs, left, right, next_merge, seam_wins_tie = (x[more] for x in (pairs, left, right, next_merge, seam_wins_tie))
        return known

    def _open(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Whether there is an arc from each state to each token."""
        if not self.arcs:
            self.arcs = bytearray(8 << ARC_BITS)
        kept = np.frombuffer(self.arcs, np.uint64)
        arcs = ((states + 1) * len(self.tokens) + tokens + 1).astype(np.uint64)
        places = arcs * np.uint64(MULTIPLIER) >> np.uint64(64 - ARC_BITS)
        found = kept[places]
        new = np.flatnonzero(found >> np.uint64(1) != arcs)
        if len(new):
            _, first, which = np.unique(arcs[new], return_index=True, return_inverse=True)
            first = new[first]
            found[new] = (arcs[first] << np.uint64(1) | self._can_follow(states[first], tokens[first]))[which]
            kept[places[new]] = found[new]
        return (found & np.uint64(1)).astype(bool)

    def _longest(self, content: np.ndarray, at: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The longest token that begins at each place and does not reach over its end."""
        longest, rows, nodes = np.full(len(at), -1), np.arange(len(at)), np.zeros(len(at), np.int64)
        while len(rows):
            wanted = nodes << 8 | content[at]
            edges = np.searchsorted(self.edges, wanted)
            found = self.edges[edges] == wanted
            rows, nodes, at, ends = rows[found], self.edge_ends[edges[found]], at[found] + 1, ends[found]
            tokens = self.node_tokens[nodes]
            longest[rows[tokens >= 0]] = tokens[tokens >= 0]
            inside = at < ends
            rows, nodes, at, ends = rows[inside], nodes[inside], at[inside], ends[inside]
        return longest

    def read_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all pieces in order, and where those of each piece begin and the last ones end; pieces must
        not be empty.

        From each state the arc of the longest token is tried first. Where the bytes ahead leave no
        arc, the last token is taken back and its place is closed: a place is reached by one token
        only, so no place is tried twice.
        """
        content = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
        starts = np.concatenate([[0], ends[:-1]])
        # Of each place inside a piece: the token that ends there. Places count from 1 more for each piece before.
        shift = np.arange(len(pieces))
        last, closed = np.full(len(content) + len(pieces), -1), np.zeros(len(content) + len(pieces), bool)
        whole = np.fromiter((self.numbers.get(piece, -1) for piece in pieces), np.int64, len(pieces))
        last[(ends + shift)[whole >= 0]] = whole[whole >= 0]
        rows = np.flatnonzero(whole < 0)
        at, ends_of, shifts = starts[rows], ends[rows], shift[rows]
        tokens = self._longest(content, at, ends_of)
        while len(at):
            none = tokens < 0
            if none.any():  # take the last token back
                back = at[none] + shifts[none]
                closed[back] = True
                tokens[none] = last[back]
                at[none] -= self.sizes[tokens[none]]
            stops = at + self.sizes[tokens]
            good = ~closed[stops + shifts] & ~none
            tried = np.flatnonzero(good)
            good[tried] = self._open(last[at[tried] + shifts[tried]], tokens[tried])
            last[(stops + shifts)[good]] = tokens[good]
            at = np.where(good, stops, at)
            tokens = self.shorter[tokens]
            more = at < ends_of
            at, ends_of, shifts, tokens, good = at[more], ends_of[more], shifts[more], tokens[more], good[more]
            tokens[good] = self._longest(content, at[good], ends_of[good])
        written, rows, at = np.zeros(len(last), bool), np.arange(len(pieces)), ends + shift
        while len(rows):  # from the ends back over the tokens that were written
            written[at] = True
            at = at - self.sizes[last[at]]
            more = at > starts[rows] + rows
            rows, at = rows[more], at[more]
        return last[written], np.concatenate([[0], np.cumsum(written)[ends + shift]])

    def encode_pieces(self, pieces: list[bytes]) -> list[list[str]]:
        """Decimal ids of each piece; pieces must not be empty."""
        tokens, bounds = self.read_pieces(pieces)
        ids, bounds = [self.ids[token] for token in tokens.tolist()], bounds.tolist()
        return [ids[a:b] for a, b in zip(bounds, bounds[1:])]


class Codec:
    """Encodes whole texts to ids and decodes ids in a stream."""

    def __init__(self, ranks: dict[bytes, int]):
        self.transducer = Transducer(ranks)
        self.token_bytes = dict(zip(self.transducer.ids, self.transducer.tokens))
        self.recent_words: dict[str, str] = {}
        self.older_words: dict[str, str] = {}
        self.recent_counts: dict[bytes, int] = {}
        self.older_counts: dict[bytes, int] = {}

    def forget(self) -> None:
        """Give the memory of known words and arcs back when a task ends; its worker process lives on."""
        self.recent_words, self.older_words = {}, {}
        self.recent_counts, self.older_counts = {}, {}
        self.transducer.arcs = bytearray()
        pa.default_memory_pool().release_unused()

    def _learn(self, words: set[str]) -> list[str]:
        """Put the ids of words, which are split into pieces first, among the recent words. These are a cache of two
        generations: when the young one is full, it takes the place of the old one. Returns the new words."""
        if len(self.recent_words) >= MAX_CACHED_WORDS:
            self.older_words, self.recent_words = self.recent_words, {}
        recent, older = self.recent_words, self.older_words
        new = []
        for word in words.difference(recent):
            if word in older:
                recent[word] = older[word]
            else:
                new.append(word)
        pieces = [[word] if is_plain(word) else _split_pieces(word) for word in new]
        coded = iter(self.transducer.encode_pieces([piece.encode("utf-8") for split in pieces for piece in split]))
        for word, split in zip(new, pieces):
            recent[word] = ",".join(next(coded)) if len(split) == 1 else ",".join([i for _ in split for i in next(coded)])
        return new

    def encode_texts(self, texts: list[str]) -> list[str]:
        """Decimal ids of each text, joined by commas."""
        words = [words_of(text) for text in texts]
        new = self._learn(set().union(*words))
        ids = [",".join(map(self.recent_words.__getitem__, split)) for split in words]
        for word in new:
            if len(word) > LONGEST_CACHED_WORD:
                del self.recent_words[word]
        return ids

    def count_tokens(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; nulls have none. Counts of pieces are kept like the ids of words."""
        pieces, bounds = pieces_of(texts)
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.recent_counts) >= MAX_CACHED_WORDS:
            self.older_counts, self.recent_counts = self.recent_counts, {}
        recent, older = self.recent_counts, self.older_counts
        counts = list(map(recent.get, distinct))
        missing = [piece for piece, count in zip(distinct, counts) if count is None]
        found = {piece: older[piece] for piece in missing if piece in older}
        new = [piece for piece in missing if piece not in found]
        found.update(zip(new, np.diff(self.transducer.read_pieces(new)[1]).tolist()))
        recent.update((piece, count) for piece, count in found.items() if len(piece) <= LONGEST_CACHED_WORD)
        counts = [found[piece] if count is None else count for piece, count in zip(distinct, counts)]
        sums = np.zeros(len(pieces) + 1, np.int64)
        np.cumsum(np.array(counts, np.int64)[coded.indices.to_numpy()], out=sums[1:])
        return np.diff(sums[bounds])

    def encode(self, text: str) -> str:
        return self.encode_texts([text])[0]

    def decode(self, ids: str) -> Iterator[str]:
        """Text of comma-joined ids, block by block; a character may span tokens and blocks."""
        utf8 = codecs.getincrementaldecoder("utf-8")("replace")
        tokens = ids.split(",") if ids else []
        for start in range(0, len(tokens), DECODE_BLOCK):
            yield utf8.decode(b"".join(map(self.token_bytes.__getitem__, tokens[start:start + DECODE_BLOCK])))
        yield utf8.decode(b"", final=True)


_codecs: dict[str, Codec] = {}


def shipped_codec(name: str) -> Codec:
    """The codec of a shipped rank file, made once in each worker process."""
    if name not in _codecs:
        _codecs[name] = Codec(read_ranks(SparkFiles.get(name)))
    return _codecs[name]


CODED = pa.struct([("ids", pa.string()), ("decodes_to_text", pa.bool_()), ("decoded", pa.string())])


def coded_block(codec: Codec, texts: pa.Array, keep_decoded: bool) -> pa.Array:
    rows = []
    whole = [text or "" for text in texts.to_pylist()]
    for text, ids in zip(whole, codec.encode_texts(whole)):
        decoded = "".join(codec.decode(ids))
        rows.append((ids, decoded == text, decoded if keep_decoded else None))
    return pa.StructArray.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), CODED)], fields=list(CODED))


def encode_documents(docs: DataFrame, rank_file: str, text_col: str = "text", keep_decoded: bool = False) -> DataFrame:
    """The documents with more columns: ids, the decimal token ids joined by commas; n_tokens;
    decodes_to_text, whether the ids give the text again; and decoded, that text, if asked for.

    A null or empty text has no tokens. Columns of these names in the input are replaced.
    """
    name = ship_rank_file(docs.sparkSession, rank_file)

    @F.arrow_udf("ids string, decodes_to_text boolean, decoded string")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = shipped_codec(name)
        try:
            for texts in batches:  # block by block, so that few texts and results are in memory at a time
                for block in text_blocks(texts):
                    yield coded_block(codec, block, keep_decoded)
        finally:
            codec.forget()

    columns = {name: F.col("coded")[name] for name in ("ids", "decodes_to_text", *["decoded"] * keep_decoded)}
    return (docs.withColumn("coded", coded(F.col(text_col))).withColumns(columns).drop("coded")
            .withColumn("n_tokens", token_count(F.col("ids"))))


def token_count(ids: Column) -> Column:
    """Number of comma-joined ids."""
    return F.when(ids == "", F.lit(0)).otherwise(F.length(ids) - F.length(F.replace(ids, F.lit(","))) + 1).cast("long")
