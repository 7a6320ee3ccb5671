"""Gradient-boosted tree classifiers whose scores are blended into the final prediction.

Both depthwise and symmetric boosters minimise logistic loss with Newton steps on histograms
aggregated across the cluster. Each tree depends only on the data, the settings, its index and the
preceding trees, so resuming from saved trees produces the same model as uninterrupted training.
"""

import itertools
import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import closing
from dataclasses import replace
from functools import cache, partial
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, count, desc, raise_error, row_number

from cartcast.functions.scores import LOG_LOSS_RANGE
from cartcast.models.bins import Bins, fit_bins
from cartcast.models.gradient_passes import GradientPasses, logistic, summed_log_loss
from cartcast.models.kinds import MAX_KIND_DEPTH
from cartcast.models.matrix import NO_TRAINING_DATA_MESSAGE, feature_array, task_count
from cartcast.models.recipes import BOOSTERS, BoosterSettings
from cartcast.models.tree_growth import grow_depthwise, grow_symmetric
from cartcast.models.trees import Tree
from cartcast.operators.features import FEATURES
from cartcast.operators.predictions import with_blend
from cartcast.operators.splits import SEED
from cartcast.session import run_concurrently
from cartcast.sources.tables import create_local_df

# Trees per stage. Each stage checkpoints the margins and computes the loss, and can then be saved.
STAGE_TREES = 10

# Below this row count, scheduling overhead dominates a pass, so encoding rows as kinds doesn't help.
MIN_KIND_ROWS = 1_000_000

_BATCHES_PER_STEP = 8


class Booster(NamedTuple):
    """The trees fitted so far, and the mean training log loss after each."""

    settings: BoosterSettings
    bins: Bins
    row_count: int
    positive_share: float
    trees: tuple[Tree, ...] = ()
    losses: tuple[float, ...] = ()

    @property
    def base_margin(self) -> float:
        """The initial margin of every row, before any tree is applied."""
        prior = float(np.clip(self.positive_share, *LOG_LOSS_RANGE))
        return math.log(prior / (1 - prior)) if self.settings.start_at_mean else 0.0

    @property
    def is_complete(self) -> bool:
        """Whether all configured boosting rounds have been trained."""
        return len(self.trees) == self.settings.rounds

    def stage_ends(self) -> list[int]:
        """Return the cumulative tree count at the end of each stage."""
        return [*range(STAGE_TREES, len(self.trees), STAGE_TREES), len(self.trees)]

    def with_rounds(self, rounds: int) -> Self:
        """Return a copy truncated to ``rounds`` trees, or configured to train up to that many."""
        settings = replace(self.settings, rounds=rounds)
        return self._replace(
            settings=settings, trees=self.trees[:rounds], losses=self.losses[:rounds]
        )

    def margins(self, codes: np.ndarray, trees: slice = slice(None)) -> np.ndarray:
        """Sum the outputs of the selected trees (all by default) for each binned row.

        The base margin is included only when the slice starts at the first tree.
        """
        margins = np.full(codes.shape[1], 0.0 if trees.start else self.base_margin)
        for tree in self.trees[trees]:
            margins += tree.values.take(tree.leaves(codes))
        return margins


# ``None`` marks a booster with no training data, which can only score an empty DataFrame.
Boosters = Mapping[str, Booster | None]


def _grow_tree(passes: GradientPasses, booster: Booster, tree_index: int) -> Tree:
    settings = booster.settings
    split_mask = booster.bins.cuts()
    feature_order = np.random.default_rng([SEED, tree_index]).permutation(
        len(split_mask)
    )
    split_mask[
        feature_order[max(1, round(settings.feature_share * len(split_mask))) :]
    ] = False
    histogram_fn = partial(
        passes.histograms, seed=tree_index, row_share=settings.row_share
    )
    return (grow_symmetric if settings.symmetric else grow_depthwise)(
        histogram_fn, split_mask, settings
    )


def _add_stage(passes: GradientPasses, booster: Booster) -> Booster:
    new_trees = []
    trees = [*booster.trees]
    losses = [*booster.losses]
    subsample = booster.settings.row_share
    for tree_index in range(len(trees), booster.settings.rounds):
        new_trees.append(_grow_tree(passes, booster, tree_index))
        passes.add(
            new_trees[-1], (tree_index + 1, subsample) if subsample < 1 else None
        )
        if (tree_index + 1) % STAGE_TREES == 0:
            break
    for tree, (loss, leaf_rows) in zip(new_trees, passes.settle(), strict=True):
        if booster.settings.symmetric:
            tree = tree._replace(
                values=np.where(leaf_rows, tree.values, 0), leaf_rows=leaf_rows
            )
        trees.append(tree)
        losses.append(loss / booster.row_count)
    return booster._replace(trees=tuple(trees), losses=tuple(losses))


def never_enough(booster: Booster) -> bool:
    """Always return False, which disables early stopping."""
    return False


def fit_booster(
    rows: DataFrame,
    booster: Booster,
    on_stage: Callable[[Booster], None],
    should_stop: Callable[[Booster], bool] = never_enough,
) -> Booster:
    """Train a booster's remaining trees. ``rows`` must be its original labelled model matrix."""
    num_tasks = task_count(rows.sparkSession, booster.row_count)
    with closing(
        GradientPasses(rows, booster.bins, booster.margins, num_tasks)
    ) as passes:
        if (
            booster.row_count >= MIN_KIND_ROWS
            and booster.settings.max_depth <= MAX_KIND_DEPTH
        ):
            passes.use_kinds()
        while not booster.is_complete:
            booster = _add_stage(passes, booster)
            on_stage(booster)
            if should_stop(booster):
                break
    return booster


def fit_boosters(
    train: DataFrame,
    specs: Mapping[str, BoosterSettings | Booster] = BOOSTERS,
    on_stage: Callable[[str, Booster], None] = lambda name, booster: None,
    should_stop: Callable[[Booster], bool] = never_enough,
) -> Boosters:
    """Fit boosters concurrently on a labelled model matrix. Materialize it first, as each reads it.

    Each spec is either the settings for a new booster or a partially trained booster to resume on
    the same data. A booster stops early if ``should_stop`` returns True after a stage.
    """
    if train.isEmpty():
        return dict.fromkeys(specs)
    get_bins = cache(partial(fit_bins, train))
    label_stats = train.agg(count("*"), avg("y")).first()
    initial_boosters = {
        name: (
            spec
            if isinstance(spec, Booster)
            else Booster(spec, get_bins(spec.max_bins), *label_stats)
        )
        for name, spec in specs.items()
    }

    def fit(name: str) -> Booster:
        return fit_booster(
            train, initial_boosters[name], partial(on_stage, name), should_stop
        )

    return dict(
        zip(specs, run_concurrently(train.sparkSession, fit, specs), strict=True)
    )


def _predict_probability(booster: Booster | None) -> Column:
    if booster is None:
        return raise_error(NO_TRAINING_DATA_MESSAGE).cast("double")

    @arrow_udf("double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        binned_batches = (
            booster.bins.codes(feature_array(features)) for features in batches
        )
        for chunk in itertools.batched(binned_batches, _BATCHES_PER_STEP):
            yield pa.array(logistic(booster.margins(np.hstack(chunk))))

    return predict("features")


def score_candidates(boosters: Boosters, matrix: DataFrame) -> DataFrame:
    """Replace ``features`` with each booster's ``<name>_score`` and their median ``prediction``."""
    scores = {
        f"{name}_score": _predict_probability(booster)
        for name, booster in boosters.items()
    }
    return with_blend(matrix.withColumns(scores).drop("features"), list(scores)).drop(
        "scores_used"
    )


def staged_log_losses(booster: Booster, eval_df: DataFrame) -> dict[int, float]:
    """Compute the evaluation log loss after every ten trees and the last tree, in a single pass."""
    ends = booster.stage_ends()

    def compute_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(
            pa.Table.from_batches, itertools.batched(batches, _BATCHES_PER_STEP)
        ):
            codes = booster.bins.codes(feature_array(batch["features"]))
            margins = 0
            losses = []
            for stage in map(slice, [0, *ends], ends):
                margins = margins + booster.margins(codes, stage)
                losses.append(summed_log_loss(margins, batch["y"].to_numpy()))
            yield pa.record_batch(
                {"trees": ends, "loss": losses, "rows": [len(batch)] * len(ends)}
            )

    schema = "trees long, loss double, rows long"
    losses_df = eval_df.select("y", "features").mapInArrow(compute_losses, schema)
    return dict(
        sorted(losses_df.groupBy("trees").agg(F.sum("loss") / F.sum("rows")).collect())
    )


def logloss_curve(spark: SparkSession, booster: Booster | None) -> DataFrame:
    """Return the training loss after every ten trees, with the baseline loss of predicting the mean."""
    points = []
    if booster is not None:
        class_priors = booster.positive_share, 1 - booster.positive_share
        entropy = sum(-prior * math.log(prior) for prior in class_priors if prior)
        points = [
            (rounds, booster.losses[rounds - 1], booster.row_count, entropy)
            for rounds in range(STAGE_TREES, len(booster.trees) + 1, STAGE_TREES)
        ]
    schema = "rounds int, logloss double, row_count long, base_logloss double"
    return create_local_df(spark, points, schema)


def _gain_shares(booster: Booster) -> list[float]:
    gains = np.zeros(len(booster.bins.thresholds))
    for tree in booster.trees:
        gains += np.bincount(tree.feature, np.maximum(tree.gain, 0), len(gains))
    return (gains / (gains.sum() or 1)).tolist()


def feature_importance(
    spark: SparkSession, boosters: Boosters, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return each feature's fraction of the total split gain per booster, ranked in ``place``."""
    records = [
        (name, feature, importance)
        for name, booster in boosters.items()
        if booster is not None
        for feature, importance in zip(features, _gain_shares(booster), strict=True)
    ]
    rank_window = Window.partitionBy("model").orderBy(desc("importance"), "feature")
    importance_df = create_local_df(
        spark, records, "model string, feature string, importance double"
    )
    return importance_df.withColumn("place", row_number().over(rank_window))
