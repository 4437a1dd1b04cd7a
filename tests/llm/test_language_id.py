import math
import random
import re
from collections import Counter
from string import ascii_lowercase

import numpy as np
import pytest

from firmatlas.llm.language_id import MulticlassSvm, fit_language_model
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.support import as_dicts, index_by_key

# Synthetic languages. Languages in the same family differ by only one syllable.
SYLLABLES = {
    "da": "sk en er og af",
    "no": "sk en er og av",
    "sv": "sk en er og och",
    "es": "ra de la os ción",
    "pt": "ra de la os ção",
    "xx": "ка ми то ры жу",
}


def random_text_in_language(
    rng: random.Random, language: str, num_words: int = 25
) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 3)))
        for _ in range(num_words)
    )


def test_distinguishes_languages_within_a_family(spark):
    rng = random.Random(0)
    rows = [
        (n, random_text_in_language(rng, lang), lang)
        for n, lang in enumerate(rng.choices([*SYLLABLES, *["da"] * 6], k=1_200))
    ]
    docs = documents(spark, rows)
    model = fit_language_model(docs.where("doc_id < 900"), sample_rows=300)
    assert {
        family: classifier.classes for family, classifier in model.languages.items()
    } == {
        "germanic": ["da", "no", "sv"],
        "romance": ["es", "pt"],
        "xx": ["xx"],
    }
    held_out = as_dicts(model.predict(docs.where("doc_id >= 900")))
    assert sum(row["lang_pred"] == row["lang"] for row in held_out) >= 0.98 * len(
        held_out
    )
    assert all(0 < row["score"] <= 1 for row in held_out)


def test_fits_one_svm_per_family_for_many_families_and_groups_language_variants(
    spark, monkeypatch
):
    rng = random.Random(2)
    labels = [f"q{n}" for n in range(40)] + ["q0-Latn", "PT_BR", "es-419"]
    for label in labels:
        monkeypatch.setitem(
            SYLLABLES,
            label,
            " ".join("".join(rng.sample(ascii_lowercase, 2)) for _ in range(5)),
        )
    docs = documents(
        spark,
        [
            (n, random_text_in_language(rng, label), label)
            for n, label in enumerate(labels * 20)
        ],
    )
    model = fit_language_model(docs.where("doc_id < 600"))
    assert model.families.weights.shape[1] == 41
    assert [model.languages[family].classes for family in ("q0", "romance")] == [
        ["q0", "q0-Latn"],
        ["PT_BR", "es-419"],
    ]
    held_out = as_dicts(model.predict(docs.where("doc_id >= 600")))
    assert (
        sum(row["lang_pred"] == row["lang"] for row in held_out)
        >= 0.98 * len(held_out)
        > 0
    )


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark):
    rng = random.Random(1)
    examples = [
        (None, random_text_in_language(rng, lang), lang) for lang in ["es", "sv"] * 20
    ]
    unusable_rows = [(1, None, "de"), (2, "", "de"), (3, "12 + 😀 ²", "de")]
    long_row = (
        4,
        f"{random_text_in_language(rng, 'es', 5_000)} {random_text_in_language(rng, 'sv', 100_000)}",
        None,
    )
    docs = with_conflicting_columns(
        documents(spark, [*examples, *examples, *unusable_rows, long_row]),
        "score",
        "draw",
        "values",
    )
    rows = as_dicts(fit_language_model(docs).predict(docs))
    expected = {1: "und", 2: "und", 3: "und", 4: "sv"}
    assert [row["lang_pred"] for row in rows] == [
        expected.get(row["doc_id"], row["lang"]) for row in rows
    ]
    assert {row["score"] for row in rows if row["lang_pred"] == "und"} == {0}
    assert_conflicting_columns_preserved(rows)


def test_model_fitted_on_empty_input_predicts_undetermined(spark):
    model = fit_language_model(documents(spark, []))
    assert index_by_key(
        model.predict(documents(spark, [(1, "text")], 1)), "doc_id", "lang_pred"
    ) == {1: "und"}
    assert as_dicts(model.predict(documents(spark, []))) == []


def plain_features(text: str) -> dict[int, float]:
    data = b" " + re.sub(rb"[^a-z\x80-\xff]", b" ", text.lower().encode()) + b"   "
    ngrams = [
        int.from_bytes(data[start : start + size], "little")
        for start in range(len(data) - 3)
        for size in (2, 3, 4)
    ]
    counts = Counter(ngram * 0x9E3779B1 % 2**32 >> 16 for ngram in ngrams)
    return {bucket: math.sqrt(count / len(ngrams)) for bucket, count in counts.items()}


def fit_reference_svm(examples: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Minimise half the squared L2 norm of the weights plus the squared hinge loss. Examples with sign 0 are ignored."""
    signed_examples = (examples * signs[:, None])[signs != 0]
    weights = np.zeros(examples.shape[1])
    learning_rate = 1 / (1 + 2 * len(signed_examples))
    for _ in range(1_000):
        weights -= learning_rate * (
            weights - 2 * np.maximum(1 - signed_examples @ weights, 0) @ signed_examples
        )
    return weights


def test_predictions_match_reference_svms_fitted_by_gradient_descent(spark):
    rng = random.Random(7)
    families = (["da", "no", "sv"], ["es", "pt"])
    labels = np.array([*families[0], *families[1]] * 12)
    texts = [random_text_in_language(rng, label) for label in labels]
    features = list(map(plain_features, texts))
    buckets = sorted(set().union(*features))
    vectors = np.array(
        [
            [doc_features.get(bucket, 0) for bucket in buckets]
            for doc_features in features
        ]
    )
    is_train = np.arange(60) < 40

    def compute_margins(
        positive_labels: list[str], negative_labels: list[str]
    ) -> np.ndarray:
        signs = np.isin(labels, positive_labels).astype(int) - np.isin(
            labels, negative_labels
        )
        return vectors @ fit_reference_svm(vectors, signs * is_train)

    family_margins = compute_margins(*families)
    min_margins = {
        a: np.min([compute_margins([a], [b]) for b in family if b != a], axis=0)
        for family in families
        for a in family
    }
    docs = documents(spark, zip(range(60), texts, labels.tolist()))
    rows = as_dicts(fit_language_model(docs.where("doc_id < 40")).predict(docs))
    assert len(rows) == 60
    for row in rows:
        doc_id = row["doc_id"]
        language = max(
            families[0 if family_margins[doc_id] > 0 else 1],
            key=lambda name: min_margins[name][doc_id],
        )
        score = math.prod(
            (1 + math.tanh(2 * margin)) / 2
            for margin in (abs(family_margins[doc_id]), min_margins[language][doc_id])
        )
        assert (row["lang_pred"], row["score"]) == (
            language,
            pytest.approx(score, abs=0.02),
        )


def test_breaks_ties_alphabetically():
    classifier = MulticlassSvm(["da", "no"], np.array([[1], [-1]]), np.zeros((4, 1)))
    assert classifier.winner((np.array([2]), np.array([1.0]))) == ("da", 0.5)
