"""Toxicity by tagging words: a linear-chain conditional random field marks the words of toxic spans.

Labels are known for whole documents only, so words are labelled first: a word of a toxic document is toxic if its
form or its beginning occurs mainly in toxic documents. The field learns from passages with such labels, sampled
over whole texts. It looks at a word's form, beginning and end, so it also recognises inflected and compound forms
that it never saw. Forward and backward sums over a document's whole chain give each word's probability; a logistic
curve, fitted on labelled documents, turns the strongest and the expected number of toxic words into the score.

A text that is null, empty or without words has no spans and the score of a clean document. Without labels of both
kinds every score is the share of toxic ones, or 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from loanlake.llm.rolling import LOWERED, prefix_sums, span_hashes, text_blocks, utf8_bytes
from loanlake.llm.staging import staged

FEATURE_BITS = 20
#: Bytes of a word's beginning that are features, beside the whole word and its last three bytes.
BEGINNINGS = (4, 5, 6)
#: A feature marks toxic words if it occurs in so many toxic documents, at least; if documents with it are toxic this
#: much more often than others; and if it follows many different words, as it would not in copies of a few documents.
MIN_TOXIC_DOCUMENTS = 6
MIN_TOXIC_PART = 0.01
MIN_TOXIC_SHARE = 0.95
MIN_VARIETY = 0.5
PASSAGE_WORDS = 64
#: Most labelled documents of either kind to learn from; most passages with toxic words, and most without, for the field.
MAX_LABELLED = 20_000
MAX_PASSAGES = 2000
FIT_ROUNDS = 40
SPAN_PROBABILITY = 0.5

_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*b"0123456789abcdefghijklmnopqrstuvwxyz'", *range(128, 256)]] = True


def words_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of all words (a row each), their first and end byte, and the number of each text's first word."""
    content, bounds = utf8_bytes(texts)
    lowered = np.full(len(content) + len(texts), 32, np.uint8)  # a space after every text keeps its last word apart
    lowered[np.arange(len(content)) + np.repeat(np.arange(len(texts)), np.diff(bounds))] = LOWERED[content]
    edges = np.diff(_IN_WORD[lowered].view(np.int8), prepend=0)
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    sums = prefix_sums(lowered.astype(np.uint64) + np.uint64(1))
    spans = [(starts, ends), (np.maximum(starts, ends - 3), ends), *((starts, np.minimum(starts + n, ends)) for n in BEGINNINGS)]
    features = np.stack([(span_hashes(sums, a, b) + np.uint64(kind)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - FEATURE_BITS)
                         for kind, (a, b) in enumerate(spans)], axis=1).astype(np.int32)
    firsts = np.searchsorted(starts, bounds + np.arange(len(texts) + 1))
    text_of = np.repeat(np.arange(len(texts)), np.diff(firsts))
    return features, starts - text_of, ends - text_of, firsts


class ChainModel:
    """Two states, clean and toxic: a weight for each feature of a toxic word, and one for each change of state."""

    def __init__(self):
        self.weights = np.zeros(1 << FEATURE_BITS, np.float32)
        self.bias = -3.0
        self.changes = np.zeros((2, 2))

    def _potentials(self, features: np.ndarray) -> np.ndarray:
        toxic = np.clip(self.weights[features].sum(axis=-1) + self.bias, -30, 30)
        return np.stack([np.exp(-toxic / 2), np.exp(toxic / 2)], axis=-1).astype(np.float64)

    def _one_way(self, potentials: np.ndarray, changes: np.ndarray, breaks: np.ndarray) -> np.ndarray:
        """Sums over all taggings of the words so far, by the last word's state, each word's two scaled to one.

        The chain is cut into rows that advance together, from both states at once; what enters a row is
        known when the rows before it are done. At a break the past counts no more.
        """
        n = len(potentials)
        width = max(1, int(np.sqrt(n)))
        rows = -(-n // width)
        padded = np.ones((rows * width, 2))
        padded[:n] = potentials
        new = np.zeros(rows * width, bool)
        new[:n] = breaks
        padded, new = padded.reshape(rows, width, 2), new.reshape(rows, width)
        sums, now = np.empty((rows, width, 2, 2)), np.broadcast_to(np.eye(2), (rows, 2, 2))
        for i in range(width):
            now = np.where(new[:, i, None, None], now.sum(axis=2, keepdims=True), now @ changes) * padded[:, i, None, :]
            now = now / now.sum(axis=(1, 2), keepdims=True)
            sums[:, i] = now
        entering, state = np.empty((rows, 2)), np.full(2, 0.5)
        for row in range(rows):
            entering[row] = state
            state = state @ sums[row, -1]
            state = state / state.sum()
        found = np.einsum("rs,rwst->rwt", entering, sums).reshape(-1, 2)[:n]
        return found / found.sum(axis=1, keepdims=True)

    def sums(self, features: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For every word and state: sums over the taggings up to the word, and over those after it."""
        potentials, changes = self._potentials(features), np.exp(self.changes)
        starts, ends = np.zeros(len(features), bool), np.zeros(len(features), bool)
        full = np.flatnonzero(np.diff(firsts))
        starts[firsts[full]], ends[firsts[full + 1] - 1] = True, True
        forward = self._one_way(potentials, changes, starts)
        return forward, self._one_way(potentials[::-1], changes.T, ends[::-1])[::-1] / potentials

    def toxic_probability(self, features: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Probability of every word to be toxic, given its whole text."""
        if not len(features):
            return np.zeros(0)
        forward, backward = self.sums(features, firsts)
        both = forward * backward
        return both[:, 1] / both.sum(axis=1)

    def fit(self, features: np.ndarray, toxic: np.ndarray) -> ChainModel:
        """Raise the likelihood of the labels of passages, all of one length, by steps scaled for each weight."""
        n, length = toxic.shape
        firsts = np.arange(0, n * length + 1, length)
        flat, wanted = features.reshape(n * length, -1), toxic.reshape(-1).astype(float)
        inner = np.arange(n * length - 1)
        inner = inner[(inner + 1) % length > 0]  # words followed by another one of their passage
        label = wanted.astype(int)
        seen = np.bincount(2 * label[inner] + label[inner + 1], minlength=4).reshape(2, 2)
        weight_scale, bias_scale, change_scale = np.full(len(self.weights), 1e-3, np.float32), 1e-3, np.full((2, 2), 1e-3)
        for _ in range(FIT_ROUNDS):
            forward, backward = self.sums(flat, firsts)
            both = forward * backward
            missing = wanted - both[:, 1] / both.sum(axis=1)
            later = self._potentials(flat[inner + 1]) * backward[inner + 1]
            pairs = forward[inner][:, :, None] * np.exp(self.changes) * later[:, None, :]
            slope = seen - (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0) - self.changes
            change_scale += slope ** 2
            self.changes = self.changes + 0.1 * slope / np.sqrt(change_scale)
            slope = np.bincount(flat.reshape(-1), np.repeat(missing, flat.shape[1]), minlength=len(self.weights)).astype(np.float32)
            slope -= np.float32(0.1) * self.weights
            weight_scale += slope ** 2
            self.weights += np.float32(0.5) * slope / np.sqrt(weight_scale)
            bias_scale += missing.sum() ** 2
            self.bias += 0.3 * missing.sum() / np.sqrt(bias_scale)
        return self


class ToxicityModel:
    """The field and the curve that gives a document's score."""

    def __init__(self, chain: ChainModel | None, base: float):
        self.chain, self.base, self.curve = chain, base, None

    def measures(self, probability: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Per text: one, the strongest toxic word and the expected number of toxic words (as a logarithm)."""
        table = np.zeros((len(firsts) - 1, 3))
        table[:, 0] = 1
        full = np.flatnonzero(np.diff(firsts))
        if len(full):
            table[full, 1] = np.maximum.reduceat(probability, firsts[full])
            likely = np.where(probability > 0.05, probability, 0)
            table[full, 2] = np.log1p(np.add.reduceat(likely, firsts[full]))
        return table

    def fit_curve(self, measures: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression by Newton's method."""
        self.curve = np.zeros(measures.shape[1])
        for _ in range(30):
            chance = 1 / (1 + np.exp(-np.clip(measures @ self.curve, -30, 30)))
            slope = measures.T @ (toxic - chance) - 0.1 * self.curve
            bend = (measures * (chance * (1 - chance))[:, None]).T @ measures + 0.1 * np.eye(len(self.curve))
            self.curve = self.curve + np.linalg.solve(bend, slope)

    def read(self, texts: pa.Array) -> Iterator[tuple[float, list[dict]]]:
        """Score and toxic spans of every text."""
        if self.chain is None:
            yield from ((self.base, []) for _ in range(len(texts)))
            return
        features, starts, ends, firsts = words_of(texts)
        probability = self.chain.toxic_probability(features, firsts)
        scores = 1 / (1 + np.exp(-np.clip(self.measures(probability, firsts) @ self.curve, -30, 30)))
        content, bounds = utf8_bytes(texts)
        characters = np.concatenate([[0], np.cumsum((content & 0xC0) != 0x80)])
        toxic = np.flatnonzero(probability >= SPAN_PROBABILITY)
        owners = np.searchsorted(firsts, toxic, side="right") - 1
        at = np.searchsorted(owners, np.arange(len(texts) + 1))
        for i, score in enumerate(scores):
            spans = []
            for word in toxic[at[i]:at[i + 1]]:
                start, end = (int(characters[x[word]] - characters[bounds[i]]) for x in (starts, ends))
                if spans and last == word - 1:
                    spans[-1]["end"], spans[-1]["probability"] = end, max(spans[-1]["probability"], float(probability[word]))
                else:
                    spans.append({"start": start, "end": end, "probability": float(probability[word])})
                last = word
            yield float(score), spans


def _per_batch(labelled: DataFrame, function, schema: str) -> DataFrame:
    """Apply a function of (texts, toxic) to blocks of labelled documents; it returns Arrow columns."""
    names = [field.split()[0] for field in schema.split(", ")]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for texts in text_blocks(batch.column("text")):
                toxic = batch.column("toxic").slice(first, len(texts)).to_numpy(zero_copy_only=False).astype(bool)
                first += len(texts)
                yield pa.RecordBatch.from_arrays(function(texts, toxic), names)

    return labelled.mapInArrow(blocks, schema)


def _feature_counts(texts: pa.Array, toxic: np.ndarray) -> list[pa.Array]:
    """In how many toxic and other texts each feature occurs, and the kinds of words before it in toxic ones, as bits."""
    features, *_, firsts = words_of(texts)
    text_of = np.repeat(np.arange(len(texts)), np.diff(firsts))
    pairs = np.unique(features.astype(np.int64) * len(texts) + text_of[:, None])
    found, at = np.unique(pairs // len(texts), return_inverse=True)
    in_toxic = np.bincount(at, toxic[pairs % len(texts)], minlength=len(found)).astype(np.int64)
    before = np.concatenate([[0], features[:-1, 0] % 64])[:len(features)]
    kinds = np.unique((features.astype(np.int64) * 64 + before[:, None])[toxic[text_of]])
    bits = np.zeros(len(found), np.int64)
    np.bitwise_or.at(bits, np.searchsorted(found, kinds // 64), np.int64(1) << kinds % 64)
    return [pa.array(found), pa.array(in_toxic), pa.array(np.bincount(at, minlength=len(found)) - in_toxic), pa.array(bits)]


def _passages(marks: np.ndarray, share: dict[bool, float]):
    """Draws passages of PASSAGE_WORDS words that follow each other: their features and labels.

    A toxic text's passages without a marked word are left out: they may be toxic in ways the labels miss.
    """
    def cut(texts: pa.Array, toxic: np.ndarray) -> list[pa.Array]:
        features, *_, firsts = words_of(texts)
        labels = marks[features].any(axis=1) & np.repeat(toxic, np.diff(firsts))
        starts = np.concatenate([np.arange(a, b - PASSAGE_WORDS + 1, PASSAGE_WORDS) for a, b in zip(firsts[:-1], firsts[1:])]).astype(int)
        rows = starts[:, None] + np.arange(PASSAGE_WORDS)
        marked, of_toxic = labels[rows].any(axis=1), np.repeat(toxic, np.diff(firsts))[starts]
        draw = features[rows].astype(np.uint64).sum(axis=(1, 2)) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
        kept = (marked == of_toxic) & (draw < np.where(marked, share[True], share[False]) * 2.0 ** 32)
        return [pa.array([f.tobytes() for f in features[rows[kept]]], pa.binary()),
                pa.array([x.tobytes() for x in labels[rows[kept]]], pa.binary()), pa.array(marked[kept])]
    return cut


def labelled_sample(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", toxic_col: str = "toxic") -> DataFrame:
    """The documents with labels 1 or 0, at most MAX_LABELLED of either, drawn by a hash of the id and stored."""
    drawn = [labels.where(F.col(toxic_col) == kind).select(id_col, toxic_col).orderBy(F.xxhash64(id_col)).limit(MAX_LABELLED)
             for kind in (0, 1)]
    return staged(docs.join(F.broadcast(drawn[0].unionByName(drawn[1])), id_col), "labelled-texts")


def fit_toxicity_model(labelled: DataFrame, text_col: str = "text", toxic_col: str = "toxic") -> ToxicityModel:
    """Learn from documents labelled 1 (toxic) or 0; other labels and texts without content are ignored.

    The input should be bounded, as `labelled_sample` makes it. Words are counted in all of it; passages are drawn by a
    hash, at most MAX_PASSAGES of either kind, equal ones once.
    """
    rows = labelled.where(F.col(toxic_col).isin(0, 1) & (F.length(text_col) > 0)).select(
        F.col(text_col).alias("text"), (F.col(toxic_col) == 1).alias("toxic"))
    totals = {row["toxic"]: row for row in rows.groupBy("toxic").agg(
        F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("bytes")).collect()}
    if len(totals) < 2:
        return ToxicityModel(None, float(True in totals))
    n_toxic, n_clean = totals[True]["n"], totals[False]["n"]

    counts = _per_batch(rows, _feature_counts, "feature bigint, toxic bigint, clean bigint, before bigint").groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"), F.bit_count(F.bit_or("before")).alias("variety"))
    rate = F.col("toxic") / n_toxic
    marking = ((F.col("toxic") >= max(MIN_TOXIC_DOCUMENTS, MIN_TOXIC_PART * n_toxic))
               & (rate / (rate + F.col("clean") / n_clean) >= MIN_TOXIC_SHARE)
               & (F.col("variety") >= MIN_VARIETY * 64 * (1 - F.exp(-F.col("toxic") / 64))))
    marks = np.zeros(1 << FEATURE_BITS, bool)
    marks[[row["feature"] for row in counts.where(marking).select("feature").collect()]] = True

    share = {kind: 4 * MAX_PASSAGES * 6 * PASSAGE_WORDS / row["bytes"] for kind, row in totals.items()}
    passages = _per_batch(rows, _passages(marks, share), "features binary, labels binary, marked boolean").dropDuplicates(["features"])
    drawn = [row for marked in (True, False) for row in passages.where(F.col("marked") == marked).limit(MAX_PASSAGES).collect()]
    if not drawn or not drawn[0]["marked"]:
        return ToxicityModel(None, n_toxic / (n_toxic + n_clean))
    features = np.stack([np.frombuffer(row["features"], np.int32).reshape(PASSAGE_WORDS, -1) for row in drawn])
    model = ToxicityModel(ChainModel().fit(features, np.stack([np.frombuffer(row["labels"], bool) for row in drawn])), 0.0)

    def measured(texts: pa.Array, toxic: np.ndarray) -> list[pa.Array]:
        features, *_, firsts = words_of(texts)
        table = model.measures(model.chain.toxic_probability(features, firsts), firsts)
        return [*map(pa.array, table.T), pa.array(toxic.astype(float))]

    measures = _per_batch(rows, measured, "one double, strongest double, expected double, toxic double").distinct()
    table = np.array([tuple(row) for row in measures.collect()])
    model.fit_curve(table[:, :-1], table[:, -1])
    return model


READING = StructType().add("score", DoubleType()).add(
    "spans", ArrayType(StructType().add("start", LongType()).add("end", LongType()).add("probability", DoubleType())))


def toxicity(docs: DataFrame, model: ToxicityModel, text: Column) -> Column:
    """A struct of score (0 to 1) and toxic spans (characters from start to end, with their probability)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(READING)
    def read(texts: pa.Array) -> pa.Array:
        rows = [{"score": score, "spans": spans} for block in text_blocks(texts) for score, spans in shared.value.read(block)]
        return pa.array(rows, pa.struct([("score", pa.float64()), ("spans", pa.list_(pa.struct(
            [("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())])))]))

    return read(text)
