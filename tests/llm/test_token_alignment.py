"""Token alignment against plain loops over the tokens that the public libraries give."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from loanlake.llm import queries, token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]
# Invented texts: empty, repeated, with runs of white space, several scripts, and one that cannot be given back.
TEXTS = [None, "", " ", "Sorry, unbelievable tokenization!", "Sorry, unbelievable tokenization!", "  two  spaces \n\n a\tb ", "naïve café 日本語 😀 <|endoftext|> <s>",
         "low line ▁ lost", "x" * 300, "one two  three\n four five six seven eight " * 3]


def plain_alignment(text: str | None, a, b) -> tuple:
    unicode_of = {c: i for i, c in enumerate(byte_letters())}
    whole = b" " + (text or "").encode()
    a_tokens = [(i, bytes(unicode_of[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids] if text else []
    b_tokens = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i in (b.encode(text) if text else [])
                for p in [b.id_to_piece(i)]]
    if any(b"".join(t for _, t in side) != whole for side in (a_tokens, b_tokens)):
        return (0, 0, 0, [], "")
    spans = []
    for side in (a_tokens, b_tokens):
        at = 0
        spans.append([(i, at, at := at + len(t)) for i, t in side])
    links = [(i, j) for i, s, e in spans[0] for j, u, v in spans[1] if s < v and u < e]
    ends = sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]})
    groups = [[",".join(str(i) for i, _, e in side if low < e <= high) for side in spans] for low, high in zip([0, *ends], ends)]
    return (len(a_tokens), len(b_tokens), len(ends), links, ";".join("|".join(g) for g in groups))


def byte_letters() -> list[str]:
    """The letters by which byte-level vocabularies write the bytes: visible ones as they are, the others from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(i if i in visible else next(others)) for i in range(256)]


@pytest.mark.parametrize("characters", [1 << 20, 10])
def test_alignment_equals_plain_loops(spark, tmp_path, monkeypatch, characters):
    monkeypatch.setattr(token_alignment, "MERGE_CHARACTERS", characters)
    monkeypatch.setattr(token_alignment, "BATCH_CHARACTERS", 8 * characters)
    a = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=f"{FOLDER}/piece_bpe_32k.model")
    wanted = [plain_alignment(text, a, b) for text in TEXTS]
    support = Counter(pair for *_, links, _ in wanted for pair in set(links))
    best = {i: max(n for (x, _), n in support.items() if x == i) for i, _ in support}
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string").coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    found = {row.doc_id: tuple(row)[1:] for row in queries.align_tokenizers(spark, str(tmp_path)).collect()}
    assert found == {i: (n_a, n_b, n_groups, len(links), sum(support[p] == best[p[0]] for p in links), sum(support[p] for p in links),
                         hashlib.sha256(groups.encode()).hexdigest() if groups else "")
                     for i, (n_a, n_b, n_groups, links, groups) in enumerate(wanted)}


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.align_tokenizers(spark, str(tmp_path)).collect() == []
