"""Merkle manifests against a plain version of the same trees."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from loanlake.llm import merkle, queries

COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def row_digest(*values) -> str:
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes: list[tuple[str, list]], proofs: dict) -> tuple[str, list]:
    """The root over (digest, members); every member's siblings are added to its proof."""
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for run in runs:
            for place, (_, members) in enumerate(run):
                for member in members:
                    proofs[member] += "".join(d for i, (d, _) in enumerate(run) if i != place)
        nodes = [(sha("".join(d for d, _ in run)), [m for _, members in run for m in members]) for run in runs]
    return nodes[0]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Groups of 1, 8, 9, 70 and, without a language, 3 documents, invented for the test."""
    sizes = {"aa": 1, "b": 8, "B": 9, "é": 70, None: 3}
    rows = [(100 * g + i, None if i == 2 else f"Text é {i}" if i % 2 else "lower", lang, "s" if i else None, i)
            for g, (lang, n) in enumerate(sizes.items()) for i in range(n)]
    path = str(tmp_path_factory.mktemp("merkle"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    return path


@pytest.mark.parametrize("digits", [4, 1])
def test_manifest_and_proofs(spark, folder, monkeypatch, digits):
    monkeypatch.setattr(merkle, "BLOCK_DIGITS", digits)
    monkeypatch.setattr(merkle, "BLOCK", merkle.RADIX ** digits)
    docs = {r.doc_id: r for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    leaves = {i: row_digest(*(r[c] for c in COLUMNS)) for i, r in docs.items()}
    proofs, subtrees = dict.fromkeys(docs, ""), []
    for lang in sorted({r.lang for r in docs.values()}, key=lambda x: (x is not None, (x or "").encode())):
        subtrees.append(plain_tree([(leaves[i], [i]) for i in sorted(docs) if docs[i].lang == lang], proofs))
    root = plain_tree(list(subtrees), proofs)[0]
    subroots = {i: d for d, members in subtrees for i in members}
    found = queries.prove_documents(spark, folder).collect()
    assert len(found) == len(docs)
    for row in found:
        text = docs[row.doc_id].text or ""
        changed = zlib.crc32(str(row.doc_id).encode()) % 3 == 0 and text != text.lower()
        assert row[:5] == (row.doc_id, leaves[row.doc_id], subroots[row.doc_id], root, sha(proofs[row.doc_id]))
        assert row.verified is not changed and (row.folded_root == root) is not changed


def test_empty_single_and_repeated_rows(spark):
    rows = spark.createDataFrame([(7, None, "d", 1), (7, None, "d", 1)], "id long, tree string, digest string, item int")
    assert merkle.manifest(rows.limit(0), "tree", "id", "digest").collect() == []
    alone = merkle.manifest(rows.limit(1), "tree", "id", "digest", carry=("item",)).first()
    assert alone[:] == (7, 1, "d", "d", "d", [])
    twice = merkle.manifest(rows, "tree", "id", "digest").withColumn("folded", merkle.folded_root(F.col("leaf"), F.col("path"))).collect()
    assert [row.folded for row in twice] == [sha("dd")] * 2
