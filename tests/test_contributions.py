"""Tests for per-feature score contributions, with a tree-traversal reference implementation."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from cartcast.cli import main
from cartcast.plans import learning
from tests.test_boosted_trees import (
    FEATURE_NAMES,
    predict_tree,
    leaf_numbers,
    logistic,
    rows_by_node,
)


def reference_contributions(tree, pdf):
    """Attribute each change in mean prediction along a row's decision path to the split feature."""
    contributions = pd.DataFrame(0.0, pdf.index, FEATURE_NAMES)
    pdf = pdf.assign(value=predict_tree(tree, pdf))
    if "nodes" not in tree:
        splits = list(zip(tree.features, tree.thresholds))
        parent_means = pdf.value.mean()
        for level, name in enumerate(tree.features, 1):
            means = pdf.groupby(leaf_numbers(splits[:level], pdf)).value.transform(
                "mean"
            )
            contributions[name], parent_means = (
                contributions[name] + means - parent_means,
                means,
            )
        return contributions

    node_rows = rows_by_node(tree, pdf)
    split_features = dict(zip(tree.nodes, tree.features))
    means = {
        node: np.average(rows.value, weights=rows.h) for node, rows in node_rows.items()
    }
    for node in tree.nodes[1:]:
        contributions.loc[node_rows[node].index, split_features[node // 2]] += (
            means[node] - means[node // 2]
        )
    return contributions


def test_empty_tables_return_no_contributions(spark, empty_folder):
    assert learning.score_contributions(spark, empty_folder).collect() == []
