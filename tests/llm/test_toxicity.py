"""Tagging of toxic words, on invented texts; "zorg..." stands for an insult in them."""

from __future__ import annotations

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from loanlake.llm import toxicity

WORDS = [f"{a}{b}{c}" for a in "bdfgklm" for b in "aeiou" for c in ("", "nt", "rst", "x")]


def prose(seed: int, insults: int) -> str:
    random = np.random.default_rng(seed)
    words = list(random.choice(WORDS, 150))
    for place in random.choice(150, insults, replace=False):
        words[place] = "Zorg" + str(random.choice(WORDS))
    return " ".join(words)


def test_probabilities_equal_sums_over_all_taggings():
    random = np.random.default_rng(3)
    model = toxicity.ChainModel()
    model.weights[:4], model.changes = random.normal(size=4), random.normal(size=(2, 2))
    features, firsts = np.array([[0], [1], [2], [3], [0], [2], [2]]), np.array([0, 4, 4, 7])
    found = model.toxic_probability(features, firsts)
    for a, b in ((0, 4), (4, 7)):
        totals = np.zeros((b - a, 2))
        for tags in product((0, 1), repeat=b - a):
            value = sum((model.weights[features[a + i, 0]] + model.bias) * tag for i, tag in enumerate(tags))
            value += sum(model.changes[x, y] for x, y in zip(tags, tags[1:]))
            totals[range(b - a), tags] += np.exp(value)
        assert found[a:b] == pytest.approx(totals[:, 1] / totals.sum(axis=1))


def test_words_keep_to_their_texts():
    features, starts, ends, firsts = toxicity.words_of(pa.array(["Ab c", None, "c", "", "é-ab"]))
    assert firsts.tolist() == [0, 2, 2, 3, 3, 5] and starts.tolist() == [0, 3, 4, 5, 8] and ends.tolist() == [2, 4, 5, 7, 10]
    assert (features[0] == features[4]).all() and (features[1] == features[2]).all()


def test_unseen_forms_in_held_out_texts(spark):
    rows = [(i, prose(i, 3 * (i % 4 == 0)), int(i % 4 == 0)) for i in range(240)] + [(900, None, 1), (901, "", 0), (902, "x", None)]
    model = toxicity.fit_toxicity_model(spark.createDataFrame(rows, "id long, text string, toxic int"))
    texts = [(i, prose(1000 + i, 3 * (i % 2))) for i in range(40)] + [(100, None), (101, ""), (102, "é ?! Zorgbatulip"), (103, "--")]
    docs = spark.createDataFrame(texts, "id long, text string")
    found = {row.id: row.read for row in docs.select("id", toxicity.toxicity(docs, model, docs.text).alias("read")).collect()}
    assert all((found[i].score >= 0.5) == (i % 2 == 1) for i in range(40))
    spoken = {i: [text[span.start:span.end] for span in found[i].spans] for i, text in texts}
    assert all(word.startswith("Zorg") for i in range(40) for span in spoken[i] for word in span.split())
    assert sum(len(spoken[i]) for i in range(1, 40, 2)) >= 55 and spoken[102] == ["Zorgbatulip"]
    assert found[100] == found[101] == found[103] and found[100].score < 0.5 and found[100].spans == []


def test_one_kind_of_labels(spark):
    rows = spark.createDataFrame([("a b", 0), ("c", 0)], "text string, toxic int")
    for labelled in (rows, rows.limit(0)):
        model = toxicity.fit_toxicity_model(labelled)
        assert {row.read.score for row in rows.select(toxicity.toxicity(rows, model, rows.text).alias("read")).collect()} == {0.0}


def test_sample_of_labelled_documents_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "MAX_LABELLED", 5)
    docs = spark.createDataFrame([(i, str(i)) for i in range(60)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2 if i < 50 else None) for i in range(60)], "doc_id long, toxic int")
    assert sorted(row.toxic for row in toxicity.labelled_sample(docs, labels).collect()) == [0] * 5 + [1] * 5
