"""Job configuration and defaults."""

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Cutoffs:
    """Exclusive end dates of the order history used for training and scoring."""

    train: date = date(2013, 7, 4)
    score: date = date(2014, 1, 1)

    def __post_init__(self) -> None:
        if self.score < self.train:
            raise ValueError(
                f"scoring cutoff {self.score} precedes training cutoff {self.train}"
            )


@dataclass(frozen=True)
class FeatureOptions:
    """Options for computing customer features.

    Recency is measured relative to the day of year of ``recency_anchor`` (365 by default). Each
    code in ``genders`` gets an indicator column; 0 means unknown.
    """

    recency_anchor: date | None = None
    genders: tuple[int, ...] = (0, 1, 2)


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for the gradient-boosted trees."""

    rounds: int = 10
    max_depth: int = 6
    learning_rate: float = 0.1
    min_leaf_customers: int = 20
    bins: int = 32
    seed: int = 42


@dataclass(frozen=True)
class HoldoutConfig:
    """Percentage of training customers held out for model evaluation, and the split seed."""

    percent: int = 25
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 <= self.percent <= 100:
            raise ValueError(f"holdout of {self.percent} percent is not from 0 to 100")


CUTOFFS = Cutoffs()
FEATURE_OPTIONS = FeatureOptions()
BOOSTING = BoostingConfig()
HOLDOUT = HoldoutConfig()
