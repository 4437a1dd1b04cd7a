"""Hierarchical language identification: predict the language family, then the language within that family.

Both stages use linear SVMs over hashed byte n-grams. Families are classified one-vs-rest, so model size is linear rather
than quadratic in the number of families. Languages within a family are classified one-vs-one: each classifier is trained
on just two related languages, so its weights capture their differences rather than the features they share.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.llm.frames import add_arrow_columns, as_string_column
from firmatlas.llm.words import as_strings

UNDETERMINED = "und"

# Maximum number of labelled training texts, split equally between languages.
SAMPLE_ROWS = 4_000

# ISO 639-1 codes by family. Any other code forms its own family, which includes its variants, e.g. zh-TW and zh-CN.
LANGUAGE_FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "indic": ("hi", "mr", "ne"),
    "malayic": ("id", "ms"),
    "turkic": ("az", "kk", "tr", "uz"),
}

_NUM_FEATURES = 1 << 16
_NGRAM_MASKS = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_LETTER_PATTERN = regex.compile(r"\p{L}")
_COST, _EPOCHS = 1.0, 8

# Feature indices and their values.
SparseVector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True, eq=False)
class MulticlassSvm:
    """A multiclass classifier with one binary linear SVM per column of ``weights``.

    ``sides`` is the class-by-classifier coding matrix: 1 for positive, -1 for negative and 0 for excluded.
    """

    classes: Sequence[str]
    sides: np.ndarray
    weights: np.ndarray

    def winner(self, vector: SparseVector) -> tuple[str, float]:
        """Return the class with the largest minimum margin, and a confidence score.

        If one class wins all of its binary comparisons, it is the one returned.
        """
        features, values = vector
        margins = values @ self.weights.take(features, axis=0)
        min_margins = (
            (self.sides * margins)
            .min(axis=1, where=self.sides != 0, initial=np.inf)
            .tolist()
        )
        return (
            self.classes[min_margins.index(max(min_margins))],
            (1 + np.tanh(2 * max(min_margins))) / 2,
        )


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """A language family classifier, plus one language classifier per family."""

    families: MulticlassSvm
    languages: Mapping[str, MulticlassSvm]

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its ``family`` and a ``score`` from 0 to 1, based only on the full ``text``.

        Texts that are null or contain no letters get 'und' and a score of 0, as do all texts if the model has no classes.
        Ties go to the label that sorts first. Rows are classified independently, and empty input gives empty output.
        """

        def predict_batch(texts: pa.Array) -> list:
            return list(zip(*map(self.identify, as_strings(texts))))

        return add_arrow_columns(
            docs,
            [as_string_column()],
            predict_batch,
            "lang_pred string, family string, score double",
        )

    def identify(self, text: str) -> tuple[str, str, float]:
        """Return the predicted language, family and score for a single text."""
        if not (self.languages and _LETTER_PATTERN.search(text)):
            return UNDETERMINED, UNDETERMINED, 0.0
        vector = _vectorize(text)
        family, family_confidence = self.families.winner(vector)
        language, language_confidence = self.languages[family].winner(vector)
        return language, family, family_confidence * language_confidence


def fit_language_model(
    docs: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Fit a model on at most ``sample_rows`` pairs of ``text`` and ``lang``, sampled by text hash.

    A label's family is looked up by its lowercased code before any '-' or '_'. Rows with a null label or no letters
    are ignored, and duplicates are counted once.
    """
    sample = add_arrow_columns(
        _sample_training_texts(docs, sample_rows),
        [F.col("text")],
        _vectorize_batch,
        "features binary, values binary",
    )
    training_table = (
        sample.drop("text").orderBy("draw", "lang").limit(sample_rows).toArrow()
    )
    packed_vectors = zip(
        training_table["features"].to_pylist(), training_table["values"].to_pylist()
    )
    vectors = [
        (np.frombuffer(features, np.uint16), np.frombuffer(values, np.float32))
        for features, values in packed_vectors
    ]

    examples = [
        (_get_language_family(lang, families), lang, vector)
        for lang, vector in zip(training_table["lang"].to_pylist(), vectors)
    ]
    family_classifier = _fit_multiclass_svm(
        [(family, vector) for family, _, vector in examples], _one_versus_rest
    )
    language_classifiers = {
        family_name: _fit_multiclass_svm(
            [
                (lang, vector)
                for family, lang, vector in examples
                if family == family_name
            ],
            _one_versus_one,
        )
        for family_name in family_classifier.classes
    }
    return LanguageModel(family_classifier, language_classifiers)


def _get_language_family(label: str, families: Mapping[str, Sequence[str]]) -> str:
    code = regex.split("[-_]", label)[0].lower()
    return next(
        (
            family
            for name in (label, code)
            for family, members in families.items()
            if name in members
        ),
        code,
    )


def _sample_training_texts(docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample about ``sample_size`` distinct labelled texts. ``draw`` approximates a text's hash rank in its language."""
    labelled_docs = (
        docs.select(as_string_column(), F.col("lang").cast("string"))
        .dropna()
        .where(F.col("text").rlike(r"\p{L}"))
    )
    lang_counts = labelled_docs.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("texts")
    )
    lang_counts = (
        lang_counts.orderBy(F.desc("texts"), "lang").limit(sample_size).collect()
    )
    count_by_lang = F.create_map(
        *(F.lit(value) for row in lang_counts for value in row)
    ).cast("map<string, bigint>")
    ranked_docs = labelled_docs.withColumn(
        "draw", (F.xxhash64("text") / 2.0**64 + 0.5) * count_by_lang[F.col("lang")]
    )
    return ranked_docs.where(
        F.col("draw") <= sample_size / max(len(lang_counts), 1)
    ).distinct()


def _vectorize(text: str) -> SparseVector:
    """Return a unit vector of the square roots of the relative frequencies of hashed byte 2-, 3- and 4-grams."""
    data = b" " + text.lower().encode().translate(_LETTERS_ONLY_TABLE) + b"   "
    four_grams = np.ndarray(len(data) - 3, "<u4", data, strides=1).copy()
    ngram_hashes = ((four_grams & _NGRAM_MASKS) * _GOLDEN_RATIO >> 16).ravel()
    features, counts = np.unique(ngram_hashes, return_counts=True)
    return features.astype(np.uint16), np.sqrt(
        counts / len(ngram_hashes), dtype=np.float32
    )


def _vectorize_batch(texts: pa.Array) -> list:
    return [
        [array.tobytes() for array in column]
        for column in zip(*map(_vectorize, as_strings(texts)))
    ]


def _one_versus_one(classes: int) -> np.ndarray:
    pairs = list(combinations(range(classes), 2))
    coding_matrix = np.zeros((classes, len(pairs)), np.int8)
    for column, pair in enumerate(pairs):
        coding_matrix[pair, column] = 1, -1
    return coding_matrix


def _one_versus_rest(classes: int) -> np.ndarray:
    return (
        2 * np.eye(classes, dtype=np.int8) - 1
        if classes > 2
        else _one_versus_one(classes)
    )


def _fit_multiclass_svm(
    examples: Sequence[tuple[str, SparseVector]],
    build_coding_matrix: Callable[[int], np.ndarray],
) -> MulticlassSvm:
    classes = sorted({label for label, _ in examples})
    coding_matrix = build_coding_matrix(len(classes))
    weights = np.zeros((_NUM_FEATURES, coding_matrix.shape[1]), np.float32)
    for column, signs in enumerate(coding_matrix.T.tolist()):
        sign_by_label = dict(zip(classes, signs))
        weights[:, column] = _fit_binary_svm(
            [
                (sign_by_label[label], *vector)
                for label, vector in examples
                if sign_by_label[label]
            ]
        )
    return MulticlassSvm(classes, coding_matrix, weights)


def _fit_binary_svm(
    examples: Sequence[tuple[int, np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss using dual coordinate descent (Hsieh et al., 2008)."""
    weights = np.zeros(_NUM_FEATURES)
    alphas = [0.0] * len(examples)
    regularization = 1 / (2 * _COST)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for i in rng.permutation(len(examples)):
            sign, features, values = examples[i]
            gradient = (
                sign * (weights[features] @ values) - 1 + regularization * alphas[i]
            )
            if step := max(-gradient / (1 + regularization), -alphas[i]):
                alphas[i] += step
                weights[features] += sign * step * values
    return weights
