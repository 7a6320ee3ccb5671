"""JSON-serialisable configuration of the boosters to fit and their input features."""

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame

from cartcast.models.matrix import model_matrix
from cartcast.operators.features import FEATURES

BOOSTING_ROUNDS = 300

# Depth is capped because histogram size doubles with each level.
MAX_DEPTH = 12


@dataclass(frozen=True)
class BoosterSettings:
    """Hyperparameters of one booster.

    ``max_bins`` caps the bins per feature. ``row_share`` and ``feature_share`` are the fractions of
    rows and features sampled per tree. ``l1`` and ``l2`` regularise the leaf values. A split needs
    a gain of at least ``split_penalty`` and a Hessian sum of at least ``min_leaf_weight`` in each
    child; ``symmetric`` trees use one split per level and ignore both limits. The base score is the
    mean label if ``start_at_mean`` is set, and 0.5 otherwise.
    """

    rounds: int = BOOSTING_ROUNDS
    learning_rate: float = 0.1
    max_depth: int = 6
    max_bins: int = 32
    row_share: float = 1.0
    feature_share: float = 1.0
    min_leaf_weight: float = 1.0
    split_penalty: float = 0.0
    l1: float = 0.0
    l2: float = 1.0
    symmetric: bool = False
    start_at_mean: bool = True

    def __post_init__(self) -> None:
        penalties = self.min_leaf_weight, self.split_penalty, self.l1, self.l2
        fractions = self.row_share, self.feature_share
        rules = {
            "rounds and max_bins must be positive": min(self.rounds, self.max_bins) > 0,
            f"max_depth must be from 1 to {MAX_DEPTH}": 1
            <= self.max_depth
            <= MAX_DEPTH,
            "shares must be above 0 and at most 1": 0 < min(fractions)
            and max(fractions) <= 1,
            "penalties and the leaf weight must not be negative": min(penalties) >= 0,
        }
        if violations := [rule for rule, is_valid in rules.items() if not is_valid]:
            raise ValueError(f"A booster's {'; '.join(violations)}")


# Default boosters, keyed by the name used for their scores and saved models.
BOOSTERS = {
    "plain": BoosterSettings(learning_rate=0.08, l2=3.0, symmetric=True),
    "subsampled": BoosterSettings(
        row_share=0.76,
        feature_share=0.95,
        min_leaf_weight=10.0,
        split_penalty=0.7,
        l1=0.00002,
        l2=10.0,
    ),
}


@dataclass(frozen=True)
class Recipe:
    """An ensemble's boosters and ordered input features. The prediction is the boosters' median.

    Missing values are passed to the trees as NaN if ``keep_missing``, and as sentinels otherwise.
    """

    boosters: Mapping[str, BoosterSettings] = field(default_factory=BOOSTERS.copy)
    features: tuple[str, ...] = FEATURES
    keep_missing: bool = True

    def matrix(self, candidates: DataFrame) -> DataFrame:
        """Build this recipe's model matrix from a feature table."""
        return model_matrix(candidates, self.features, self.keep_missing)

    def only(self, name: str) -> Self:
        """Return a copy containing only the named booster."""
        return replace(self, boosters={name: self.boosters[name]})

    def with_rounds(self, rounds: int) -> Self:
        """Return a copy with every booster set to the given number of boosting rounds."""
        boosters = {
            name: replace(settings, rounds=rounds)
            for name, settings in self.boosters.items()
        }
        return replace(self, boosters=boosters)

    def to_json(self) -> str:
        """Serialise the recipe in the format read by :meth:`from_json`."""
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> Self:
        """Parse ``{"features": [...], "boosters": {name: {...}}}``. Omitted keys use defaults."""
        config = json.loads(text)
        if "boosters" in config:
            config["boosters"] = {
                name: replace(BOOSTERS.get(name, BoosterSettings()), **overrides)
                for name, overrides in config["boosters"].items()
            }
        return cls(**config | {"features": tuple(config.get("features", FEATURES))})
