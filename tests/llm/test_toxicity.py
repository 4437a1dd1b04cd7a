import math
import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from firmatlas.llm.toxicity import ToxicityModel, fit_toxicity_model, hash_terms
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import as_dicts, index_by_key

LABEL_SCHEMA = "doc_id bigint, toxic int"

# Synthetic words. Each insult is toxic for one group and harmless for the other (XOR), which a linear model cannot express.
TOXICITY_LABELS = {
    ("snorf", "blues"): 1,
    ("glerb", "reds"): 1,
    ("snorf", "reds"): 0,
    ("glerb", "blues"): 0,
    ("", ""): 0,
}


@pytest.mark.parametrize(
    ("without_either", "shard_bytes"), [(4, 1 << 20), (0, 1 << 20), (0, 50_000)]
)
def test_learns_term_interactions_that_linear_weights_cannot_capture(
    spark, monkeypatch, without_either, shard_bytes
):
    monkeypatch.setattr("firmatlas.llm.toxicity.SHARD_BYTES", shard_bytes)
    rng = random.Random(0)
    pairs = rng.choices(
        list(TOXICITY_LABELS), weights=[1, 1, 1, 1, without_either], k=1_000
    )
    docs = documents(
        spark,
        (
            (n, f"{insult} {random_text(rng, 20)} {group.upper()}!")
            for n, (insult, group) in enumerate(pairs)
        ),
    )
    model = fit_toxicity_model(
        docs,
        spark.createDataFrame(
            [(n, TOXICITY_LABELS[pairs[n]]) for n in range(700)], LABEL_SCHEMA
        ),
    )

    def held_out_accuracy(candidate_model) -> float:
        predicted = index_by_key(candidate_model.score(docs), "doc_id", "predicted")
        return (
            sum(predicted[n] == TOXICITY_LABELS[pairs[n]] for n in range(700, 1_000))
            / 300
        )

    assert held_out_accuracy(model) > 0.98
    assert held_out_accuracy(replace(model, factors=0 * model.factors)) < 0.9


def test_margins_match_naive_pairwise_computation():
    text_rng = random.Random(2)
    rng = np.random.default_rng(2)
    features = hash_terms(
        pa.array([random_text(text_rng, size, 30) for size in (0, 1, 2, 10, 80)])
    )
    known_terms = np.unique(features.terms)[::2]
    factors = rng.normal(size=(len(known_terms), 3)) * (
        rng.random((len(known_terms), 1)) < 0.7
    )
    model = ToxicityModel(known_terms, -1.5, rng.normal(size=len(known_terms)), factors)
    for row, margin in enumerate(model.margins(model.known(features))[0]):
        _, terms, values, _ = features.where(features.rows == row)
        row_features = [
            (known_terms.tolist().index(term), value)
            for term, value in zip(terms, values)
            if term in known_terms
        ]
        interaction_sum = sum(
            x * y * factors[i] @ factors[j]
            for (i, x), (j, y) in combinations(row_features, 2)
        )
        linear_sum = sum(value * model.weights[index] for index, value in row_features)
        assert margin == pytest.approx(
            -1.5 + linear_sum + interaction_sum / math.sqrt(max(len(terms), 1))
        )


def test_trains_on_max_text_for_duplicate_doc_ids(spark):
    texts = [
        (n, text)
        for n in range(100)
        for text in (("zorg", "blip") if n % 2 else ("quux",))
    ]
    model = fit_toxicity_model(
        documents(spark, texts),
        spark.createDataFrame([(n, n % 2) for n in range(100)], LABEL_SCHEMA),
    )
    scores = index_by_key(
        model.score(documents(spark, [(1, "zorg"), (2, "blip"), (3, "")])),
        "text",
        "score",
    )
    assert scores["zorg"] > 0.9 > scores["blip"] == scores[""]


def test_scores_edge_case_rows_and_does_not_truncate_long_text(spark):
    rng = random.Random(1)
    examples = [
        (n, random_text(rng, 20, 50) + " snorf" * (n % 4 == 0)) for n in range(200)
    ]
    edge_cases = [(None, text) for text in EDGE_CASE_TEXTS] + [
        (201, None),
        (300, random_text(rng, 200_000, 50) + " Snorf."),
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (201, 0),
        (999, 1),
    ]
    docs = with_conflicting_columns(
        documents(spark, examples + examples[:5] + edge_cases),
        "score",
        "toxic",
        "terms",
    )
    model = fit_toxicity_model(
        docs,
        with_conflicting_columns(spark.createDataFrame(labels, LABEL_SCHEMA), "text"),
        sample_rows=150,
    )
    rows = as_dicts(model.score(docs))
    assert len(rows) == 205 + len(edge_cases)
    assert all(
        0 <= row["score"] <= 1
        and row["predicted"] == ("snorf" in str(row["text"]).lower())
        for row in rows
    )
    assert_conflicting_columns_preserved(rows)
    assert as_dicts(model.score(docs.limit(0))) == []


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_predicts_non_toxic_without_positive_labels(spark, labels):
    docs = documents(spark, [(1, "some text"), (2, None)], 1)
    scored = fit_toxicity_model(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA)
    ).score(docs)
    assert index_by_key(scored, "doc_id", "predicted") == {1: 0, 2: 0}
