"""Naive Bayes classifier that predicts an establishment's activity division from the words in its names.

The model is a DataFrame with one row per word, so it scales with the vocabulary and is never collected in full.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmatlas.errors import InputError
from firmatlas.functions.text import fold
from firmatlas.operators.joins import lookup

# Smoothing strength: the pseudo-count added to each word, distributed over the divisions according to their priors.
SHRINKAGE = 20.0

# Scores are fixed-point integers (millionths), so their sums do not depend on the order of addition.
_SCORE_SCALE = 1_000_000
# Sentinel token whose model row holds the prior scores.
_PRIOR_TOKEN = ""


def division() -> Column:
    """Return the first two digits of a well-formed activity code. There are at most a hundred divisions."""
    return F.when(
        F.col("cnae_principal").rlike(r"\A[0-9]{7}\z"),
        F.substring("cnae_principal", 1, 2),
    )


def _name_tokens() -> Column:
    names = fold(F.concat_ws(" ", "razao_social", "nome_fantasia"))
    return F.array_distinct(F.regexp_extract_all(names, F.lit(r"[\p{L}\p{N}]+"), 0))


def train(df: DataFrame) -> DataFrame:
    """Train a model on rows labelled with a ``division``. Returns each ``word`` with a map of ``scores`` by division.

    A score is the word's log-likelihood ratio against a division it never occurs in, so only observed (word, division)
    pairs need to be stored.
    """
    class_counts = dict(df.groupBy("division").count().collect())
    if not class_counts:
        raise InputError("there are no rows with an activity to learn from")
    total = sum(class_counts.values())
    priors = F.map_from_arrays(
        F.lit(list(class_counts)),
        F.lit([count / total for count in class_counts.values()]),
    )
    prior = priors[F.col("division")]
    score = F.when(F.col("word") == _PRIOR_TOKEN, F.log(prior)).otherwise(
        F.log1p(F.col("count") / (SHRINKAGE * prior))
    )
    return (
        df.select(
            "division",
            F.explode(F.array_append(_name_tokens(), _PRIOR_TOKEN)).alias("word"),
        )
        .groupBy("word", "division")
        .count()
        .select(
            "word", F.struct("division", F.floor(score * _SCORE_SCALE)).alias("entry")
        )
        .groupBy("word")
        .agg(F.map_from_entries(F.collect_list("entry")).alias("scores"))
    )


def get_prior_scores(model: DataFrame) -> dict[str, int]:
    """Return each division's prior score, most frequent division first."""
    scores = model.where(F.col("word") == _PRIOR_TOKEN).first().scores
    return dict(sorted(scores.items(), key=lambda entry: (-entry[1], entry[0])))


def predict(df: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``id``, ``division`` and ``predicted``. Names with no known word get the most frequent division."""
    prior_scores = F.from_json(
        F.lit(json.dumps(get_prior_scores(model))), "map<string, bigint>"
    )
    word_scores = lookup(
        df.select("id", "division", F.explode(_name_tokens()).alias("word")),
        model,
        "word",
        "inner",
    )
    # Explode the scores after repartitioning by id, so the shuffle carries one record per word. The extra record with
    # null scores contributes the prior.
    return (
        word_scores.unionByName(df.select("id", "division"), allowMissingColumns=True)
        .repartition("id")
        .select(
            "id",
            "division",
            F.explode(F.coalesce("scores", prior_scores)).alias("guess", "score"),
        )
        .groupBy("id", "division", "guess")
        .agg(F.sum("score").alias("score"))
        .groupBy("id", "division")
        .agg(F.min(F.struct(-F.col("score"), "guess"))["guess"].alias("predicted"))
    )
