"""Score toxicity with a factorization machine over hashed terms (Rendle, 2010).

Each term has a linear weight and a small latent vector, and each pair of terms in a text contributes the dot product of
their vectors. This lets the model learn that an insult and a group name are toxic together, even if neither is
predictive alone.

Training uses every term in the sample; regularization, rather than feature selection, keeps the model sparse. The
sample is partitioned into shards of bounded size, one task fits a model per shard, and the models are averaged (Mann
et al., 2009). Scoring takes a single pass with no shuffle.
"""

from dataclasses import dataclass
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmatlas.llm.arrays import changes, mix64
from firmatlas.llm.frames import add_arrow_columns, as_string_column
from firmatlas.llm.words import ALPHANUMERIC, as_strings, tokenize
from firmatlas.llm.workspace import Workspace

# Maximum number of labeled training documents, and the approximate bytes of training text per task.
SAMPLE_ROWS = 20_000
SHARD_BYTES = 8 << 20

# Width of a term hash in bits. Only terms with nonzero parameters are stored.
SLOT_BITS = 32

# Word prefixes of these byte lengths are also used as terms, so the model generalizes to unseen word forms.
STEM_BYTES = (4, 5, 7)

_FACTORS, _FACTOR_SPREAD = 4, 0.3
_EPOCHS, _BATCHES = 16, 8
_WEIGHT_STEP, _FACTOR_STEP = 1.0, 0.15
_WEIGHT_PENALTY, _FACTOR_PENALTY = 0.3, 10.0
_PRIOR_TEXTS = 40
_DROPOUT = 0.25
_FILTER_BITS = 20

# Sentinel ID that no real term has. It guarantees that every shard model has at least one row to carry its bias.
_NO_TERM_ID = -1
_MODEL_SCHEMA = (
    "shard int, bias double, term bigint, weight double, factors array<double>"
)


class Features(NamedTuple):
    """A sparse document-term matrix of log-scaled counts, with the number of distinct terms in each document."""

    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    sizes: np.ndarray

    def where(self, selector: np.ndarray) -> "Features":
        """Select entries by mask or index, leaving ``sizes`` unchanged."""
        return Features(
            self.rows[selector], self.terms[selector], self.values[selector], self.sizes
        )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """Sorted term hashes, each with a weight and a factor vector. Parameters of all other terms are zero."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least 0.5). Only ``text`` is read.

        Text with no known terms, including null or empty text, is scored from the bias alone. Linear weights are not
        length-normalized, so a word that is toxic on its own counts fully in a text of any length. Rows are scored
        independently, and an empty input produces an empty result.
        """

        def score_batch(texts: pa.Array) -> tuple:
            scores = _sigmoid(self.margins(self.known(hash_terms(texts)))[0])
            return scores, (scores >= 0.5).astype(np.int32)

        return add_arrow_columns(
            docs, [as_string_column()], score_batch, "score double, predicted int"
        )

    def known(self, features: Features) -> Features:
        """Drop out-of-vocabulary entries and map the remaining term hashes to indices into ``self.terms``.

        A bitmap over the low hash bits filters out most terms before the binary search.
        """
        bitmap = np.zeros(1 << _FILTER_BITS, bool)
        bitmap[self.terms % len(bitmap)] = True
        candidates = features.where(
            np.flatnonzero(bitmap[features.terms & len(bitmap) - 1])
        )
        indices = np.minimum(
            np.searchsorted(self.terms, candidates.terms), len(self.terms) - 1
        )
        return candidates._replace(terms=indices).where(
            self.terms[indices] == candidates.terms
        )

    def margins(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Return each document's log-odds and the weighted sum of its factor vectors.

        Pairwise interactions are computed as (square of the sum - sum of squares) / 2. They are divided by the square
        root of the document's term count so that noise accumulates no faster than in the linear component.
        """
        num_docs = len(features.sizes)
        squared_norms = np.einsum("ij,ij->i", self.factors, self.factors)
        linear = np.bincount(
            features.rows, self.weights[features.terms] * features.values, num_docs
        )
        rows, terms, values, sizes = features.where(
            np.flatnonzero(squared_norms[features.terms])
        )
        sum_by_doc = partial(np.bincount, rows, minlength=num_docs)
        factor_sums = np.array(
            [sum_by_doc(factor.take(terms) * values) for factor in self.factors.T]
        )
        interactions = (
            np.square(factor_sums).sum(axis=0)
            - sum_by_doc(squared_norms[terms] * np.square(values))
        ) / 2
        return (
            self.bias + linear + interactions / np.sqrt(np.maximum(sizes, 1)),
            factor_sums,
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> ToxicityModel:
    """Fit a model on at most ``sample_rows`` documents, sampled by hashing the ``doc_id`` in ``labels``.

    ``toxic`` is 0 or 1. Labels with a null in either column are ignored, and conflicting labels resolve to toxic.
    Documents with the same ID are deduplicated by keeping the lexicographically greatest text. If either class is
    missing, no terms are learned: every text scores below 0.5, unless all examples are toxic.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    sampled_labels = (
        doc_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_rows)
    )
    labeled_docs = docs.select("doc_id", as_string_column()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = labeled_docs.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    with Workspace(docs.sparkSession) as workspace:
        sample, metrics = workspace.measured_table(
            examples, bytes=F.sum(F.octet_length("text"))
        )
        num_shards = metrics["bytes"] // SHARD_BYTES + 1
        sharded = sample.withColumn(
            "shard", F.pmod(F.hash("doc_id"), F.lit(num_shards))
        )
        shard_models = (
            sharded.repartitionById(num_shards, "shard")
            .groupBy("shard")
            .applyInArrow(_fit_shard, _MODEL_SCHEMA)
        )
        return _average_models(shard_models.toArrow().sort_by("shard"))


def hash_terms(texts: pa.Array) -> Features:
    """Build hashed features from the lowercased words and their prefixes."""
    words = tokenize(
        [text.lower().encode() for text in as_strings(texts)], ALPHANUMERIC
    )
    word_rows = np.repeat(np.arange(len(texts)), words.counts)
    rows, hashes = [word_rows], [words.hashes()]
    for prefix_length in STEM_BYTES:
        longer_words = np.flatnonzero(words.stops - words.starts > prefix_length)
        rows.append(word_rows[longer_words])
        hashes.append(mix64(words.packed(words.starts[longer_words], prefix_length)))
    term_ids = (np.concatenate(hashes) >> np.uint64(64 - SLOT_BITS)).view(np.int64)
    row_term_keys, counts = np.unique(
        np.concatenate(rows) << SLOT_BITS | term_ids, return_counts=True
    )
    rows = row_term_keys >> SLOT_BITS
    return Features(
        rows,
        row_term_keys - (rows << SLOT_BITS),
        np.log2(1 + counts),
        np.bincount(rows, minlength=len(texts)),
    )


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))


class _TrainingBatch(NamedTuple):
    """A labeled mini-batch. ``features.terms`` indexes into ``terms``, which indexes into the shard's vocabulary."""

    terms: np.ndarray
    features: Features
    labels: np.ndarray


class _AdaGradOptimizer:
    """Minimize logistic loss with proximal AdaGrad.

    Toxic examples are rare, so three techniques limit overfitting: weight updates are scaled by each term's log-odds
    ratio (Wang and Manning, 2012), L1 and group lasso penalties zero out uninformative weights and factor vectors, and
    each step applies feature dropout.
    """

    def __init__(self, batches: list[_TrainingBatch], terms: int):
        self.rng = np.random.default_rng(0)
        labels = np.concatenate([batch.labels for batch in batches])
        self.texts, toxic_counts = np.zeros((2, terms))
        for term_indices, features, batch_labels in batches:
            self.texts[term_indices] += np.bincount(features.terms)
            toxic_counts[term_indices] += np.bincount(
                features.terms, batch_labels[features.rows]
            )
        base_rate = (labels.sum() + 0.5) / (len(labels) + 1.5)
        log_odds_ratios = _log_odds(
            (toxic_counts + _PRIOR_TEXTS * base_rate) / (self.texts + _PRIOR_TEXTS)
        ) - _log_odds(base_rate)
        self.bias = _log_odds(base_rate)
        self.weights = np.zeros(terms)
        self.scales = np.abs(log_odds_ratios) / 3
        self.factors = self.rng.normal(0, _FACTOR_SPREAD, (terms, _FACTORS))
        self.factors *= np.sqrt(self.texts / len(labels))[:, None]
        self.bias_square = 1.0
        self.weight_squares = np.ones(terms)
        self.factor_squares = np.ones(terms)

    def step(self, batch: _TrainingBatch, progress: float) -> None:
        """Update the parameters from one mini-batch.

        The factor penalty ramps up with ``progress`` so that interactions can be learned before factors are zeroed.
        """
        term_indices, features, labels = batch
        retained = features.where(
            np.flatnonzero(self.rng.random(len(features.rows), np.float32) > _DROPOUT)
        )
        weights = self.weights[term_indices]
        scales = self.scales[term_indices]
        factors = self.factors.take(term_indices, axis=0)
        margins, factor_sums = ToxicityModel(
            term_indices, self.bias, weights * scales, factors
        ).margins(retained)

        errors = _sigmoid(margins) - labels
        sum_by_term = partial(np.bincount, retained.terms, minlength=len(term_indices))
        scaled_errors = (errors / np.sqrt(np.maximum(retained.sizes, 1)))[
            retained.rows
        ] * retained.values
        weight_grad = sum_by_term(errors[retained.rows] * retained.values) * scales
        factor_grad = np.column_stack(
            [
                sum_by_term(factor_sum[retained.rows] * scaled_errors)
                for factor_sum in factor_sums
            ]
        )
        factor_grad = (
            factor_grad
            - factors * sum_by_term(scaled_errors * retained.values)[:, None]
        )

        self.bias_square += errors.sum() ** 2
        self.weight_squares[term_indices] += np.square(weight_grad)
        self.factor_squares[term_indices] += np.einsum(
            "ij,ij->i", factor_grad, factor_grad
        )
        weight_lr = _WEIGHT_STEP / np.sqrt(self.weight_squares[term_indices])
        factor_lr = _FACTOR_STEP / np.sqrt(self.factor_squares[term_indices])
        # Scale each term's penalties by the fraction of its documents that are in this batch.
        doc_fraction = np.bincount(features.terms) / self.texts[term_indices]
        self.bias -= _WEIGHT_STEP * errors.sum() / np.sqrt(self.bias_square)
        self.weights[term_indices] = _group_soft_threshold(
            (weights - weight_lr * weight_grad)[:, None],
            weight_lr * doc_fraction * _WEIGHT_PENALTY,
        )[:, 0]
        self.factors[term_indices] = _group_soft_threshold(
            factors - factor_lr[:, None] * factor_grad,
            factor_lr * doc_fraction * _FACTOR_PENALTY * progress**2,
        )


def _fit_shard(examples: pa.Table) -> pa.Table:
    """Fit a model on one shard and return a row for each term with nonzero parameters, plus the sentinel row."""
    examples, batches = examples.sort_by("doc_id"), []
    for batch_index in range(min(_BATCHES, len(examples))):
        batch_examples = examples.take(np.arange(batch_index, len(examples), _BATCHES))
        features = hash_terms(batch_examples["text"].combine_chunks())
        term_ids, term_indices = np.unique(features.terms, return_inverse=True)
        batches.append(
            _TrainingBatch(
                term_ids,
                features._replace(terms=term_indices),
                np.array(batch_examples["toxic"], float),
            )
        )
    terms = np.sort(
        np.concatenate([[_NO_TERM_ID], *(batch.terms for batch in batches)])
    )
    terms = terms[changes(terms)]
    batches = [
        batch._replace(terms=terms.searchsorted(batch.terms)) for batch in batches
    ]

    optimizer = _AdaGradOptimizer(batches, len(terms))
    for epoch, batch in product(range(_EPOCHS), batches):
        optimizer.step(batch, (epoch + 1) / _EPOCHS)
    active = np.flatnonzero(
        (optimizer.weights != 0)
        | optimizer.factors.any(axis=1)
        | (terms == _NO_TERM_ID)
    )
    shard_columns = {
        "shard": pa.repeat(examples["shard"][0], len(active)),
        "bias": np.full(len(active), optimizer.bias),
    }
    term_columns = {
        "term": terms[active],
        "weight": (optimizer.weights * optimizer.scales)[active],
        "factors": list(optimizer.factors[active]),
    }
    return pa.table(shard_columns | term_columns)


def _group_soft_threshold(vectors: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Shrink each vector's L2 norm by its threshold, stopping at zero."""
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    return vectors * (1 - thresholds / np.maximum(norms, thresholds))[:, None]


def _average_models(shard_models: pa.Table) -> ToxicityModel:
    """Build a model whose margins are the mean of the shard models' by averaging weights and concatenating factors."""
    if not len(shard_models):
        return ToxicityModel(
            np.empty(0, np.int64), -1.0, np.empty(0), np.empty((0, _FACTORS))
        )
    _, first_rows, shard_indices = np.unique(
        shard_models["shard"], return_index=True, return_inverse=True
    )
    terms, term_indices = np.unique(shard_models["term"], return_inverse=True)
    factors = np.zeros((len(terms), len(first_rows), _FACTORS))
    factors[term_indices, shard_indices] = np.array(
        shard_models["factors"].to_pylist()
    ) / np.sqrt(len(first_rows))
    bias = np.array(shard_models["bias"])[first_rows].mean()
    weights = np.bincount(term_indices, shard_models["weight"]) / len(first_rows)
    return ToxicityModel(terms, float(bias), weights, factors.reshape(len(terms), -1))
