"""Quality filtering with two heuristic rules and gradient-boosted trees over text statistics.

The trees are trained on a bounded labelled sample. Scoring is a single pass with no shuffle.
"""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast

from cartcast.llm.tables import bounded_sample, uniform
from cartcast.llm.tasks import text_column
from cartcast.llm.text_statistics import FEATURES, count_texts, feature_matrix
from cartcast.llm.trees import FlatTrees, TreeSettings, fit_trees
from cartcast.sources.tables import create_local_df

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_TRAINING_DOCS = 20_000

# Regardless of the labels, the score is non-decreasing in features marked 1 and non-increasing in
# features marked -1.
MONOTONE_CONSTRAINTS = {
    "words": 1,
    "letter_share": 1,
    "repeat_share": -1,
    "dup_line_share": -1,
    "symbol_share": -1,
    "capital_share": -1,
    "exclamations_per_word": -1,
}

_REPORTED_STATS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_RESULT_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in _REPORTED_STATS),
        "base_failed boolean",
        "kept boolean",
        "score double",
    ]
)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = MAX_TRAINING_DOCS,
    monotone_constraints: Mapping[str, int] = MONOTONE_CONSTRAINTS,
    settings: TreeSettings = TreeSettings(),
) -> FlatTrees:
    """Fit a model of ``labels.quality`` (0 or 1) on at most ``max_docs`` labelled documents.

    Null labels are ignored and multiple labels for the same id are averaged. With no labels, every
    score is 0.5, so only the heuristic rules reject documents.
    """
    valid_labels = labels.select("doc_id", "quality").dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(avg("quality").alias("quality"))
    sampled_labels = create_local_df(
        docs.sparkSession,
        bounded_sample(mean_labels, max_docs).collect(),
        mean_labels.schema,
    )
    features = text_column(
        lambda texts: feature_matrix(count_texts(texts)), "array<double>"
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", features.alias("features"))
        .groupBy("doc_id", "quality")
        .agg(F.min("features").alias("features"))
        .orderBy(uniform("doc_id"))
        .limit(max_docs)
        .collect()
    )
    return fit_trees(
        np.array([row.features for row in examples]).reshape(-1, len(FEATURES)),
        np.array([row.quality for row in examples]),
        [monotone_constraints.get(name, 0) for name in FEATURES],
        settings,
    )


def _quality_column(model: FlatTrees, min_score: float) -> Column:
    def score_batch(texts: list[bytes]):
        counts = count_texts(texts)
        n_words = counts["n_words"]
        n_repeat_words = counts["n_repeat_words"]
        failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        scores = model.predict(feature_matrix(counts))
        columns = [
            *(counts[name] for name in _REPORTED_STATS),
            failed,
            ~failed & (scores >= min_score),
        ]
        return zip(*(column.tolist() for column in [*columns, scores]))

    return text_column(score_batch, _RESULT_SCHEMA)


def score_quality(
    docs: DataFrame, model: FlatTrees, min_score: float = 0.5
) -> DataFrame:
    """Return text statistics, ``base_failed``, ``kept`` and the model ``score`` for each input row.

    A text fails the heuristic rules if it has fewer than 50 words (including null or empty text)
    or if more than half of its words are in repeated trigrams. Otherwise it is kept if its score is
    at least ``min_score``. Rows are scored independently, so duplicate rows get the same result.
    """
    return docs.select("doc_id", _quality_column(model, min_score).alias("v")).select(
        "doc_id", "v.*"
    )


def drop_low_quality(
    docs: DataFrame, model: FlatTrees, min_score: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``kept``, preserving all columns."""
    return docs.filter(_quality_column(model, min_score)["kept"])
