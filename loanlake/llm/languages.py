"""Language identification in two steps: the family first, then the language within it.

Both steps let linear support vector machines vote, one for each pair of families or of languages in a
family. Texts are compared by the shares of their hashed byte trigrams, over their whole length. The
machines are fitted on a bounded sample of labelled texts and on short cuts of them, so that short texts
are recognised as well.

A null text, or one without any letter, is undetermined (`und`, score 0), and so is every text if there are
no labelled rows. Labels outside the table of families form a family of their own.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructType

from loanlake.llm.rolling import LOWERED, text_blocks, utf8_bytes
from loanlake.llm.staging import new_name

UNDETERMINED = "und"
#: ISO 639-1 codes of closely related languages.
FAMILIES = {
    "germanic": "en de nl sv da no nb nn is af fy lb yi",
    "romance": "fr es it pt ro ca gl oc",
    "slavic": "ru uk be pl cs sk sl hr sr bs bg mk",
    "uralic": "fi et hu",
    "turkic": "tr az kk uz ky tk tt",
    "indo-aryan": "hi ur bn pa gu mr ne si",
    "semitic": "ar he mt am",
}
TRIGRAM_BITS = 13
SAMPLE_PER_LANGUAGE = 250
#: Texts are learned from in so many cuts, spread over their whole length, of so many characters each.
SAMPLE_CUTS, CUT_CHARACTERS = 10, 200
CUTS = (1, 3, 12)
FIT_ROUNDS = 12
FIT_SCALE = 20.0
REGULARISATION = 1.0


def family_of(language: str) -> str:
    return next((family for family, members in FAMILIES.items() if language in members.split()), language)


def trigram_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashed codes of all byte trigrams, A to Z in lower case, and where each text starts.

    Two spaces follow every text, so that no trigram reaches into the next one; texts must not be empty.
    """
    content, bounds = utf8_bytes(texts)
    letters = np.concatenate([LOWERED[content], np.full(2, 32, np.uint8)]).astype(np.uint32)
    second, third, last = letters[1:-1].copy(), letters[2:].copy(), bounds[1:] - 1
    second[last] = third[last] = third[last - 1] = 32
    packed = letters[:-2] << np.uint32(16) | second << np.uint32(8) | third
    return packed * np.uint32(2654435769) >> np.uint32(32 - TRIGRAM_BITS), bounds


def trigram_shares(texts: list[str]) -> np.ndarray:
    codes, bounds = trigram_codes(pa.array(texts, pa.string()))
    shares = np.zeros((len(texts), 1 << TRIGRAM_BITS), np.float32)
    for row, first, end in zip(shares, bounds[:-1], bounds[1:]):
        row[:] = np.bincount(codes[first:end], minlength=len(row)) / (end - first)
    return shares


def fitted_machine(positive: np.ndarray, negative: np.ndarray) -> np.ndarray:
    """Weights of a linear support vector machine, by coordinate ascent on its dual."""
    rows = np.concatenate([positive, -negative]) * np.float32(FIT_SCALE)
    squares = np.einsum("ij,ij->i", rows, rows)
    weights, duals = np.zeros(rows.shape[1], np.float32), np.zeros(len(rows))
    random = np.random.default_rng(5)
    for _ in range(FIT_ROUNDS):
        for i in random.permutation(len(rows)):
            dual = min(max(duals[i] + (1 - rows[i] @ weights) / squares[i], 0.0), REGULARISATION)
            if dual != duals[i]:
                weights += np.float32(dual - duals[i]) * rows[i]
                duals[i] = dual
    return weights * np.float32(FIT_SCALE)


class LanguageModel:
    """Machines between families and between the languages of each family."""

    def __init__(self, samples: dict[str, list[str]]):
        shares = {language: trigram_shares(texts) for language, texts in sorted(samples.items())}
        self.families: dict[str, list[str]] = {}
        for language in shares:
            self.families.setdefault(family_of(language), []).append(language)
        merged = {family: np.concatenate([shares[x] for x in members]) for family, members in self.families.items()}
        self.pairs = [*combinations(merged, 2), *(pair for members in self.families.values() for pair in combinations(members, 2))]
        self.n_family_pairs = len(merged) * (len(merged) - 1) // 2
        machines = [fitted_machine(*((merged if i < self.n_family_pairs else shares)[x] for x in pair)) for i, pair in enumerate(self.pairs)]
        self.weights = np.stack(machines, axis=1) if machines else np.zeros((1 << TRIGRAM_BITS, 0), np.float32)

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Mean weight of each text's trigrams for every machine; texts must not be empty."""
        codes, bounds = trigram_codes(texts)
        sums = [np.add.reduceat(weights[codes].astype(np.float64), bounds[:-1]) for weights in self.weights.T]
        return np.stack(sums, axis=1) / np.diff(bounds)[:, None] if sums else np.zeros((len(texts), 0))

    def _vote(self, names: list[str], pairs: range, won: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The name with the most votes for each text, and its mean vote."""
        votes = {name: np.zeros(len(won)) for name in names}
        for i in pairs:
            votes[self.pairs[i][0]] += won[:, i]
            votes[self.pairs[i][1]] += 1 - won[:, i]
        table = np.stack(list(votes.values()), axis=1)
        return table.argmax(axis=1), table.max(axis=1) / max(1, len(names) - 1) if len(names) > 1 else np.ones(len(won))

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language and score of each text."""
        won = 1 / (1 + np.exp(-np.clip(3 * self.margins(texts), -50, 50)))
        names = list(self.families)
        family, family_score = self._vote(names, range(self.n_family_pairs), won)
        languages, scores = np.empty(len(won), object), np.zeros(len(won))
        first = self.n_family_pairs
        for number, name in enumerate(names):
            members = self.families[name]
            pairs = range(first, first + len(members) * (len(members) - 1) // 2)
            first = pairs.stop
            chosen = family == number
            language, score = self._vote(members, pairs, won)
            languages[chosen] = np.array(members, object)[language[chosen]]
            scores[chosen] = (family_score * score)[chosen]
        return languages, scores


def fit_language_model(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> LanguageModel | None:
    """Fit on about SAMPLE_PER_LANGUAGE texts of each label, drawn by a hash of the id; None without labels."""
    rows = labelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not counts:
        return None
    share = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, SAMPLE_PER_LANGUAGE / n))])
    drawn = F.pmod(F.xxhash64("id", "text"), F.lit(1 << 30)) / float(1 << 30) < F.element_at(share, F.col("lang"))
    step = F.length("text") / SAMPLE_CUTS
    cuts = F.transform(F.sequence(F.lit(0), F.lit(SAMPLE_CUTS - 1)), lambda i: F.substring("text", (i * step).cast("int") + 1, F.lit(CUT_CHARACTERS)))
    spread = F.when(step > CUT_CHARACTERS, F.array_join(cuts, " ")).otherwise(F.col("text"))
    samples: dict[str, list[str]] = {}
    for lang, text in rows.where(drawn).select("lang", spread).collect():
        words = text.split()
        cuts = [text, *(" ".join(words[len(words) // 2:][:n]) for n in CUTS)]
        samples.setdefault(lang, []).extend(cut for cut in cuts if cut)
    return LanguageModel(samples) if samples else None


PREDICTION = StructType().add("lang", StringType()).add("score", DoubleType())


def predicted_language(docs: DataFrame, model: LanguageModel | None, text: Column) -> Column:
    """A struct of lang and score for every text."""
    undetermined = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if model is None:
        return undetermined
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(PREDICTION)
    def predict(texts: pa.Array) -> pa.Array:
        parts = [shared.value.predict(block) for block in text_blocks(texts)]
        languages, scores = (np.concatenate(part) for part in zip(*parts)) if parts else ([], [])
        return pa.StructArray.from_arrays([pa.array(languages, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    has_letter = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    predict = predict.asNondeterministic()  # else Spark predicts again for every filter on the result
    return F.when(has_letter, predict(F.when(has_letter, text).otherwise(F.lit(" ")))).otherwise(undetermined)


def with_known_language(docs: DataFrame) -> DataFrame:
    """The documents whose language can be told, with their own columns; missing labels are filled in."""
    found = new_name("predicted_language", docs)
    predicted = docs.withColumn(found, predicted_language(docs, fit_language_model(docs), F.col("text")))
    return (predicted.where(F.col(found)["lang"] != UNDETERMINED)
            .withColumn("lang", F.coalesce("lang", F.col(found)["lang"])).select(docs.columns))
