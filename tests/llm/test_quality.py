"""Tests for document statistics, trees with monotonic constraints and the quality filter."""

from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cartcast.llm import quality, queries
from cartcast.llm.tables import read_corpus_table
from cartcast.llm.text_statistics import count_texts
from cartcast.llm.trees import TreeSettings, fit_trees
from tests.compare import rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    read_rows,
    split_words,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(
            bool(split_words(line)) and line in lines[:n]
            for n, line in enumerate(lines)
        ),
        len(
            {
                n + k
                for n, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for k in range(3)
            }
        ),
    )


@given(st.text("ab é#\n\r\x1c\xa0"))
def test_counts_match_reference(text):
    counts = count_texts([text.encode()])
    assert tuple(counts[name][0] for name in COUNT_COLUMNS) == reference_counts(text)


def test_query_computes_counts_and_applies_base_rules(spark, corpus):
    actual = rows(
        queries.quality_verdicts(spark, corpus),
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept"
    )
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in read_rows(corpus)]
    assert [row[:6] for row in actual] == sort_rows(expected)
    for _, n_words, _, _, _, n_repeat_words, base_failed, is_kept in actual:
        assert base_failed == (n_words < 50 or 2 * n_repeat_words > n_words)
        assert not (base_failed and is_kept)


def test_model_predicts_held_out_labels(spark, medium_folder):
    docs_df, labels_df = (
        read_corpus_table(spark, medium_folder, name)
        for name in ("documents", "labels")
    )
    model = quality.fit_quality_model(
        docs_df, labels_df.filter("doc_id % 3 != 0"), max_docs=250
    )
    scored_df = quality.score_quality(docs_df, model).join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    )
    results = np.array(rows(scored_df.filter("NOT base_failed"), "quality", "kept"))
    assert results[results[:, 0] == 1, 1].mean() > 0.97
    assert results[results[:, 0] == 0, 1].mean() < 0.15


def test_applies_only_base_rules_without_labels(spark, empty_corpus):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    model = quality.fit_quality_model(
        docs_df, read_corpus_table(spark, empty_corpus, "labels")
    )
    filtered_df = quality.drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert {row.doc_id for row in filtered_df.collect()} == {
        6,
        None,
        0,
        -5,
        2**62,
        15,
        16,
        17,
    }


@pytest.mark.parametrize("directions", [(1, -1, 0), (-1, 0, 1)])
def test_monotonic_constraints_hold_on_non_monotonic_data(directions):
    rng = np.random.default_rng(1)
    features = rng.normal(size=(2000, 3))
    labels = np.sin(3 * features).sum(axis=1) + features[:, 0] * features[:, 2] > 0
    model = fit_trees(features, labels.astype(float), directions)
    for column, direction in enumerate(directions):
        grid = np.repeat(features[:50, None], 80, axis=1)
        grid[:, :, column] = np.linspace(-3, 3, 80)
        deltas = np.diff(model.predict(grid.reshape(-1, 3)).reshape(50, 80))
        assert (deltas.max() > 1e-12) == (direction >= 0)
        assert (deltas.min() < -1e-12) == (direction <= 0)


def test_vectorized_prediction_matches_tree_traversal():
    features = np.random.default_rng(2).normal(size=(300, 2))
    labels = features.prod(axis=1) > 0
    model = fit_trees(features, labels.astype(float), (0, 0), TreeSettings(trees=20))

    def get_leaf_value(row, node):
        while model.left[node] != node:
            node = model.left[node] + int(
                row[model.feature[node]] > model.threshold[node]
            )
        return model.value[node]

    margins = np.array(
        [sum(get_leaf_value(row, root) for root in model.roots) for row in features]
    )
    np.testing.assert_allclose(
        model.predict(features), 1 / (1 + np.exp(-model.prior - margins))
    )
    assert ((model.predict(features) > 0.5) == labels).mean() > 0.95
