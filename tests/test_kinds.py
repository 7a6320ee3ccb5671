"""Tests for histograms built from kinds (dictionary-encoded combinations of bin codes).

They must produce the same trees as histograms built from raw bin codes, with less work per row.
"""

from contextlib import closing
from dataclasses import replace
from unittest.mock import MagicMock

import numpy as np
import pytest
from pyspark.sql.functions import udf

from cartcast.models import boosting, gradient_passes, kinds
from cartcast.models.bins import MIN_THRESHOLD, Bins
from cartcast.models.histograms import JointHistogram
from cartcast.models.recipes import BOOSTERS
from cartcast.models.trees import NO_SPLIT, DepthwiseTree, SymmetricTree
from cartcast.sources.folders import exists, scratch_folder

FEATURE_CARDINALITIES = [7, 7, 7, 7, 300]
BINS = Bins([[MIN_THRESHOLD, *range(9)]] * 5)


def random_trees(depth):
    rng = np.random.default_rng(depth)
    depthwise = DepthwiseTree.unsplit(depth)
    for node in range(1, 1 << depth):
        if node == 1 or (
            depthwise.cut[node // 2] != NO_SPLIT and (depth == 6 or node % 5)
        ):
            split = rng.integers([len(FEATURE_CARDINALITIES), 6, 2])
            (
                depthwise.feature[node],
                depthwise.cut[node],
                depthwise.missing_right[node],
            ) = split
    splits = rng.integers([len(FEATURE_CARDINALITIES), 6, 2], size=(depth, 3)).T
    return depthwise, SymmetricTree(*map(tuple, splits), np.zeros(1 << depth))


@pytest.fixture
def matrix(spark):
    """Build a matrix with one order, two product and two pair features (one containing NaNs)."""
    keys = spark.range(4_000, numPartitions=2).selectExpr(
        "id DIV 20 order_id", "id % 31 product_id", "pmod(hash(id), 1000) noise"
    )
    return keys.selectExpr(
        "order_id",
        "product_id",
        "INT(order_id % 7 + product_id % 9 + noise % 10 + pmod(hash(noise), 9) > 15) y",
        "array(order_id % 7, product_id % 9, product_id DIV 4, noise DIV 100, "
        "IF(noise % 10 = 9, DOUBLE('NaN'), noise % 10)) features",
    )


def test_related_features_share_a_group():
    first, second = np.random.default_rng(0).integers(0, 900, (2, 20_000))
    codes = np.array(
        [first // 30, second // 30, first // 31, second // 31, first % 30, first * 0]
    )
    groups = kinds.group_related_features(codes, (5,), [30] * 6)
    assert sorted(map(sorted, groups)) == [[0, 2, 4], [1, 3]]


@pytest.mark.parametrize("steady", [(), (1, 3), (0, 1, 2, 3, 4)], ids=str)
@pytest.mark.parametrize("depth", [0, 1, 4, 6])
def test_kind_encoding_preserves_leaf_assignments_and_histograms(steady, depth):
    rng = np.random.default_rng(0)
    codes = np.stack(
        [rng.integers(0, size, 900, np.uint16) for size in FEATURE_CARDINALITIES]
    )
    codes[list(steady)] = codes[list(steady)][:, np.arange(900) // 30]
    groups = kinds.group_related_features(codes, steady, FEATURE_CARDINALITIES)
    halves = (
        {group: half[list(group)] for group in groups} for half in np.hsplit(codes, 2)
    )
    codebook = kinds.merge_codebooks(halves, FEATURE_CARDINALITIES)
    kind_ids, run_codes = kinds.encode_kinds(
        codes, codebook, steady, FEATURE_CARDINALITIES
    )
    for tree in random_trees(depth):
        assert np.isin(tree.leaves(codes), tree.leaf_numbers()).all()
        for leaves in (tree.leaf_numbers(), tree.leaf_numbers()[::-3]):
            routes = kinds.KindRoutes(tree, leaves, codebook, FEATURE_CARDINALITIES)
            leaf_masks = routes.reached(kind_ids, steady, run_codes)
            assert ((leaf_masks != 0) == np.isin(tree.leaves(codes), leaves)).all()
            by_kind = kinds.KindHistogram(
                codebook, steady, FEATURE_CARDINALITIES, len(leaves)
            )
            by_code = JointHistogram(FEATURE_CARDINALITIES, len(leaves), 900)
            for rows in (np.flatnonzero(leaf_masks), np.arange(0)):
                by_kind.add(
                    kind_ids,
                    run_codes,
                    rows,
                    kinds.bit_positions(leaf_masks[rows]),
                    rows + 1j,
                )
                by_code.add(codes, tree.places(codes, leaves)[1], rows, rows + 1j)
            assert (by_kind.by_feature() == by_code.by_feature()).all()


@pytest.mark.parametrize("name", BOOSTERS)
def test_large_fit_uses_kind_encoding_and_produces_same_trees(
    spark, matrix, monkeypatch, name
):
    initial_booster = boosting.Booster(
        replace(BOOSTERS[name], rounds=3), BINS, 4_000, 0.5
    )
    expected = boosting.fit_booster(matrix, initial_booster, MagicMock())

    folders = []

    def scratch_folder_spy(spark, purpose):
        folders.append(scratch_folder(spark, purpose))
        return folders[-1]

    monkeypatch.setattr(gradient_passes, "scratch_folder", scratch_folder_spy)
    monkeypatch.setattr(boosting, "MIN_KIND_ROWS", 4_000)
    monkeypatch.delattr(gradient_passes, "_histograms")
    actual = boosting.fit_booster(matrix, initial_booster, MagicMock())
    assert actual.losses == pytest.approx(expected.losses, rel=1e-12)
    for actual_tree, expected_tree in zip(actual.trees, expected.trees, strict=True):
        for actual_field, expected_field in zip(
            actual_tree, expected_tree, strict=True
        ):
            np.testing.assert_allclose(actual_field, expected_field, atol=1e-9)

    resumed = boosting.fit_booster(
        matrix, actual.with_rounds(2).with_rounds(3), MagicMock()
    )
    assert resumed.losses == actual.losses
    assert (resumed.trees[-1].values == actual.trees[-1].values).all()
    assert [exists(spark, folder) for folder in folders] == [False] * 4


def test_group_exceeding_max_kinds_is_split_without_losing_rows(matrix, monkeypatch):
    monkeypatch.setattr(kinds, "MAX_KINDS", 9)
    monkeypatch.setattr(
        gradient_passes, "qualified", lambda spark, path: f"hdfs://cluster{path}"
    )
    margins = boosting.Booster(BOOSTERS["plain"], BINS, 4_000, 0.5).margins
    with closing(gradient_passes.GradientPasses(matrix, BINS, margins)) as passes:
        expected = passes.histograms(
            SymmetricTree(), np.array([0]), seed=0, row_share=1
        )
        passes.use_kinds()
        passes._cached[-1].unpersist(True)
        actual = passes.histograms(SymmetricTree(), np.array([0]), seed=0, row_share=1)
        codebook, run_features, _ = passes._layout.value
    assert (sorted(codebook), run_features) == ([(1,), (2,), (3,), (4,)], (0,))
    assert (actual == expected).all()


def test_rows_are_binned_once_with_many_partitions(spark, matrix):
    counter = spark.sparkContext.accumulator(0)
    num_tasks = spark.sparkContext.defaultParallelism + 1

    @udf("int")
    def count_calls(label):
        counter.add(1)
        return label

    margins = boosting.Booster(BOOSTERS["plain"], BINS, 4_000, 0.5).margins
    instrumented_df = matrix.withColumn("y", count_calls("y"))
    gradient_passes.GradientPasses(instrumented_df, BINS, margins, num_tasks).close()
    assert counter.value == 4_000
