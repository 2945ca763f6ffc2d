"""Secret scans: three known patterns, and a battery of randomness tests for everything else.

The battery takes every long token that could be encoded random bytes, infers its encoding, and
tests the hypothesis that its symbols are drawn evenly and independently: chi-squared uniformity
over the alphabet, runs above and below the alphabet's middle, and lag-one serial correlation.
Structured tokens (names, paths, counters) fail a test. How small a p-value must be to count is
set by the Benjamini-Hochberg procedure for each encoding and length class over all tokens of the
corpus, because short tokens fail by chance more often than long ones. Tokens that are not found
to be structured are reported as secrets.

A null or empty text has no spans. Positions count code points; ends are exclusive. Only SQL
functions touch the texts. Matches are worked on in blocks, so a text may hold any number of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.llm.staging import new_name, staged

ASSIGN = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
#: kind, pattern, and the group and length that a match needs.
KNOWN_KINDS = [("assign", ASSIGN, 2, 8), ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]{32,}", 0, 32)]
RANDOM_KIND = "random"
RANDOM_TOKEN = r"[A-Za-z0-9+/_-]{24,}"
#: encoding, what a token in it looks like, its alphabet. The first that fits is taken. All but base64 are
#: written in either case and tested in lower case.
ENCODINGS = [
    ("hex", r"^(?=.*[0-9])(?=.*[a-fA-F])([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    ("base32", r"^(?=.*[2-7])(?=.*[a-zA-Z])([a-z2-7]+|[A-Z2-7]+)$", "abcdefghijklmnopqrstuvwxyz234567"),
    ("base36", r"^(?=.*[0-9])(?=.*[a-zA-Z])([0-9a-z]+|[0-9A-Z]+)$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("base64", r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/_-]+$",
     "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
]
MASK = "[secret]"
FALSE_DISCOVERY_RATE = 0.01
P_STEPS_PER_DECADE = 10
MAX_P_STEP = 300
BLOCK_MATCHES = 256


def with_value(value: Column, function: Callable[[Column], Column]) -> Column:
    """function(value), where value is computed once."""
    return F.element_at(F.transform(F.array(value), function), 1)


def in_blocks(items: Column) -> Column:
    """An array cut into arrays of at most BLOCK_MATCHES items; a single empty one if there are none."""
    last = F.greatest(F.ceil(F.size(items) / BLOCK_MATCHES) - 1, F.lit(0))
    return F.transform(F.sequence(F.lit(0).cast("long"), last), lambda block: F.slice(
        items, (block * BLOCK_MATCHES + 1).cast("int"), F.lit(BLOCK_MATCHES)))


def scanned_blocks(items: Column, result: str, scan: Callable[[Column, Column], Column]) -> Column:
    """For each block of items: a struct of `at`, the place that is reached, and `found`, of the type `result`.

    scan(at, block) makes the struct from the place that the blocks before have reached.
    """
    def add(done: Column, block: Column) -> Column:
        return F.concat(done, F.array(scan(F.coalesce(F.get(done, F.size(done) - 1)["at"], F.lit(0)), block)))

    none = F.array().cast(f"array<struct<at:int,found:{result}>>")
    return with_value(items, lambda found: F.aggregate(in_blocks(found), none, add))


def matches_with_positions(text: Column, pattern: str) -> Column:
    """Array of (start, end, value) of the leftmost non-overlapping matches, in code points.

    The text between matches comes from splitting by the same pattern; lengths add up to positions.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    pairs = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(found)).alias("gap"), found.alias("value"))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + pair["gap"]
        end = begin + F.length(pair["value"])
        return F.struct(end.alias("at"), F.concat(state["found"], F.array(
            F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value")))).alias("found"))

    blocks = scanned_blocks(pairs, "array<struct<start:int,end:int,value:string>>", lambda at, block: F.aggregate(
        block, F.struct(at.alias("at"), none.alias("found")), add))
    return F.when(text.rlike(pattern), F.flatten(F.transform(blocks, lambda block: block["found"]))).otherwise(none)


def _known_spans(text: Column, order: int) -> Column:
    kind, pattern, group, least = KNOWN_KINDS[order]

    def long_enough(match: Column) -> Column:
        return F.length(F.regexp_extract(match["value"], pattern, group) if group else match["value"]) >= least

    return F.transform(F.filter(matches_with_positions(text, pattern), long_enough), lambda match: F.struct(
        match["start"].alias("start"), F.lit(order).alias("kind_order"), match["end"].alias("end"),
        F.lit(kind).alias("kind")))


def known_secret_spans(text: Column) -> Column:
    """Array of (start, kind_order, end, kind) of the known patterns, by start, then kind."""
    return F.array_sort(F.concat(*[_known_spans(text, order) for order in range(len(KNOWN_KINDS))]))


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of the standard normal, by a logistic approximation (error below 0.0002)."""
    return 1 / (1 + F.exp(1.5976 * z + 0.070565992 * z * z * z))


def uniformity_p(codes: Column, size: int) -> Column:
    """Chi-squared test that all symbols are equally likely (normal approximation with the exact
    variance, as tokens are short for their alphabet)."""
    n = F.size(codes)
    squares = F.aggregate(F.array_distinct(codes), F.lit(0.0), lambda total, c: total + F.pow(
        F.size(F.filter(codes, lambda x: x == c)).cast("double"), F.lit(2.0)))
    return _upper_tail((squares * size / n - n - (size - 1)) / F.sqrt(F.lit(2.0 * (size - 1)) * (n - 1) / n))


def runs_p(codes: Column, size: int) -> Column:
    """Wald-Wolfowitz test on the runs of symbols above and below the middle of the alphabet."""
    n = F.size(codes).cast("double")
    high = F.size(F.filter(codes, lambda c: c >= size // 2)).cast("double")
    runs = 1 + F.size(F.filter(F.sequence(F.lit(1), F.size(codes) - 1),
                               lambda i: (F.get(codes, i) >= size // 2) != (F.get(codes, i - 1) >= size // 2)))
    mean = 1 + 2 * high * (n - high) / n
    spread = (mean - 1) * (mean - 2) / (n - 1)
    return F.when(spread > 0, 2 * _upper_tail(F.abs(runs - mean) / F.sqrt(spread))).otherwise(F.lit(0.0))


def serial_correlation_p(codes: Column, size: int) -> Column:
    """Test that neighbouring symbols are uncorrelated."""
    n = F.size(codes).cast("double")
    middle = (size - 1) / 2
    spread = F.aggregate(codes, F.lit(0.0), lambda total, c: total + (c - middle) * (c - middle))
    lagged = F.aggregate(F.sequence(F.lit(1), F.size(codes) - 1), F.lit(0.0),
                         lambda total, i: total + (F.get(codes, i) - middle) * (F.get(codes, i - 1) - middle))
    return F.when(spread > 0, 2 * _upper_tail(F.abs(lagged / spread) * F.sqrt(n))).otherwise(F.lit(0.0))


def joint_p_step(token: Column, alphabet: str) -> Column:
    """Tenfold negative decimal logarithm of the three tests' joint p-value (Bonferroni), rounded down."""
    size = len(alphabet)
    codes = F.array(F.transform(F.split(token, ""), lambda symbol: F.position(symbol, F.lit(alphabet)) - 1))
    p = F.element_at(F.transform(codes, lambda c: F.least(
        F.lit(1.0), 3 * F.least(uniformity_p(c, size), runs_p(c, size), serial_correlation_p(c, size)))), 1)
    step = F.floor(-P_STEPS_PER_DECADE * F.log10(F.greatest(p, F.lit(1e-40))))
    return F.least(F.lit(MAX_P_STEP), step).cast("int")


def tested_tokens(text: Column, known: Column) -> Column:
    """Array of (start, end, stratum, p_step) of the tokens in an encoding, outside known spans.

    The stratum names the encoding and the length class.
    """
    meet = lambda a, start, end: (a["start"] < end) & (start < a["end"])

    def outside(known: Column, block: Column) -> Column:
        near = F.filter(known, lambda k: meet(k, F.get(block, 0)["start"], F.get(block, F.size(block) - 1)["end"]))
        return with_value(near, lambda spans: F.filter(block, lambda m: ~F.exists(spans, lambda k: meet(k, m["start"], m["end"]))))

    tokens = with_value(matches_with_positions(text, RANDOM_TOKEN), in_blocks)
    free = F.when(text.rlike(RANDOM_TOKEN), with_value(known, lambda known: F.flatten(F.transform(tokens, lambda block: outside(known, block)))))

    def tested(match: Column) -> Column:
        result = F.lit(None).cast("struct<start:int,end:int,stratum:string,p_step:int>")
        length_class = F.floor(2 * F.log2(F.length(match["value"]))).cast("string")
        for name, shape, alphabet in reversed(ENCODINGS):
            result = F.when(match["value"].rlike(shape), F.struct(
                match["start"].alias("start"), match["end"].alias("end"),
                F.concat(F.lit(f"{name}/"), length_class).alias("stratum"),
                joint_p_step(F.translate(match["value"], "-_", "+/") if name == "base64" else F.lower(match["value"]),
                             alphabet).alias("p_step"))).otherwise(result)
        return result

    none = F.array().cast("array<struct<start:int,end:int,stratum:string,p_step:int>>")
    return F.coalesce(F.filter(F.transform(free, tested), lambda t: t.isNotNull()), none)


def structured_from(tokens: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> dict[str, int]:
    """Per stratum, the p_step from which a token counts as structured (Benjamini-Hochberg).

    All tokens are counted by p_step; what reaches the driver is one number for each encoding and
    length class, of which there are a few dozen.
    """
    steps = tokens.groupBy("stratum", "p_step").agg(F.count("*").alias("n"))
    counts = steps.groupBy("stratum").agg(F.collect_list(F.struct("p_step", "n")).alias("steps"), F.sum("n").alias("m"))
    at_least = lambda step: F.aggregate(F.col("steps"), F.lit(0).cast("long"), lambda total, s: total + F.when(
        s["p_step"] >= step, s["n"]).otherwise(F.lit(0)))
    passes = F.filter(F.transform("steps", lambda s: s["p_step"]), lambda step: F.pow(
        F.lit(10.0), -step / P_STEPS_PER_DECADE) <= rate * at_least(step) / F.col("m"))
    rows = counts.select("stratum", F.coalesce(F.array_min(passes), F.lit(MAX_P_STEP + 1)).alias("from")).collect()
    return {row["stratum"]: row["from"] for row in rows}


def random_spans(tested: Column, limits: dict[str, int]) -> Column:
    """The tested tokens that are not structured, as (start, kind_order, end, kind)."""
    limit_of = F.create_map(*[F.lit(x) for pair in (limits or {"": 0}).items() for x in pair])
    return F.transform(F.filter(tested, lambda t: t["p_step"] < F.element_at(limit_of, t["stratum"])), lambda t: F.struct(
        t["start"].alias("start"), F.lit(len(KNOWN_KINDS)).alias("kind_order"), t["end"].alias("end"),
        F.lit(RANDOM_KIND).alias("kind")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, and the arrays known and random of (start, kind_order, end, kind).

    The texts are scanned once; the tests' results are stored, because the limits depend on all of them.
    """
    scanned = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    scanned = scanned.withColumn("known", known_secret_spans(F.col("text")))
    scanned = staged(scanned.select("doc_id", "known", tested_tokens(F.col("text"), F.col("known")).alias("tested")),
                     "secret-scan")
    limits = structured_from(scanned.select(F.inline("tested")))
    return scanned.select("doc_id", "known", random_spans(F.col("tested"), limits).alias("random"))


def masked_text(text: Column, spans: Column) -> Column:
    """The text with every stretch of spans (sorted by start) replaced by MASK."""
    def masked(at: Column, block: Column) -> Column:
        """The text from `at` to the end of the block's last span."""
        def add(part: Column, state: Column, span: Column) -> Column:
            between = F.concat(F.substring(part, state["at"] - at + 1, span["start"] - state["at"]), F.lit(MASK))
            return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(
                state["found"], F.when(span["start"] >= state["at"], between).otherwise(F.lit(""))).alias("found"))

        end = F.array_max(F.transform(block, lambda span: span["end"]))
        return with_value(F.substring(text, at + 1, F.greatest(end - at, F.lit(0))), lambda part: F.aggregate(
            block, F.struct(at.alias("at"), F.lit("").alias("found")), lambda state, span: add(part, state, span)))

    return with_value(scanned_blocks(spans, "string", masked), lambda blocks: F.concat(
        F.array_join(F.transform(blocks, lambda block: block["found"]), ""),
        F.substring(text, F.get(blocks, F.size(blocks) - 1)["at"] + 1, F.length(text))))


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All documents, with their own columns, and their secrets masked.

    The texts are read twice: once for the limits of the randomness tests, then to mask.
    """
    text, known = F.col(text_col), known_secret_spans(F.col(text_col))
    tested = docs.where(text.rlike(RANDOM_TOKEN)).select(F.inline(tested_tokens(text, known)))
    limits = structured_from(staged(tested, "tested-tokens"))
    known_col, all_col = new_name("known_secrets", docs), new_name("all_secrets", docs)
    found = docs.withColumn(known_col, known)
    found = found.withColumn(all_col, F.array_sort(F.concat(
        known_col, random_spans(tested_tokens(text, F.col(known_col)), limits))))
    masked = F.when(F.size(all_col) > 0, masked_text(text, F.col(all_col))).otherwise(text)
    return found.withColumn(text_col, masked).select(docs.columns)


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
