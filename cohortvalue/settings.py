"""Immutable feature and model settings. Use ``dataclasses.replace`` to create a modified copy."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from cohortvalue.columns import COUNTRY_PRIOR, EARLY_REVENUE

SEED = 314
CAP_QUANTILE = 0.99
# Payer probability threshold below which a user's predicted LTV is zero.
DEFAULT_GATE = 0.007
# Top-k% user cutoffs at which revenue capture is reported.
TOP_PERCENTS = (1, 5, 10, 20)
CALIBRATION_METHODS = ("none", "isotonic", "sigmoid")
# A user's active days are stored as a bitmask in a signed 64-bit integer.
MAX_LAST_DAY = 62


@dataclass(frozen=True)
class FeatureSpec:
    """Observation window and event vocabulary, which define the feature columns before any data is read."""

    last_day: int = 14
    day_intervals: tuple[tuple[int, int], ...] = (
        (1, 2),
        (3, 5),
        (6, 8),
        (9, 11),
        (12, 14),
    )
    # Subscription funnel events, and the event pairs used for co-occurrence features.
    events: tuple[str, ...] = (
        "auto_renew_off",
        "free_trial",
        "paywall",
        "refund",
        "renewal",
        "subscribe",
    )
    event_pairs: tuple[tuple[str, str], ...] = (
        ("subscribe", "renewal"),
        ("paywall", "refund"),
    )

    def __post_init__(self) -> None:
        if not 1 <= self.last_day <= MAX_LAST_DAY:
            raise ValueError(
                f"last_day must be between 1 and {MAX_LAST_DAY}, got {self.last_day}"
            )
        for first, last in self.day_intervals:
            if not 1 <= first <= last <= self.last_day:
                raise ValueError(
                    f"Day interval {first}-{last} does not lie within days 1-{self.last_day}"
                )
        undeclared_events = {
            event for pair in self.event_pairs for event in pair
        } - set(self.events)
        if undeclared_events:
            raise ValueError(
                f"Event pairs use undeclared events: {', '.join(sorted(undeclared_events))}"
            )

    @property
    def window_days(self) -> int:
        """Window length in days, including the signup day. A user is mature this many days after signup."""
        return self.last_day + 1

    @property
    def day_flags(self) -> dict[str, int]:
        return {f"day_{day}": day for day in range(1, self.window_days)}

    @property
    def day_counts(self) -> dict[str, tuple[int, int]]:
        intervals = {
            f"active_days_{first}_{last}": (first, last)
            for first, last in self.day_intervals
        }
        return {**intervals, self.total_days: (1, self.last_day)}

    @property
    def total_days(self) -> str:
        return f"total_active_days_{self.last_day}"

    @property
    def longest_streak(self) -> str:
        return f"max_consecutive_active_days_{self.last_day}"

    @property
    def event_flags(self) -> dict[str, tuple[str, ...]]:
        """Mapping from each flag column to the events that must all occur for it to be set."""
        groups = [(event,) for event in self.events] + list(self.event_pairs)
        return {"_".join(group): group for group in groups}

    @property
    def event_counts(self) -> dict[str, str]:
        """Mapping from each event name to its count column."""
        return {event: f"{event}_freq" for event in self.events}

    @property
    def engagement_features(self) -> tuple[str, ...]:
        return (*self.day_flags, *self.day_counts, self.longest_streak)

    @property
    def features(self) -> tuple[str, ...]:
        """All stored feature columns, in model input order."""
        return (
            *self.engagement_features,
            *self.event_flags,
            *self.event_counts.values(),
            EARLY_REVENUE,
        )


DEFAULT_SPEC = FeatureSpec()


@dataclass(frozen=True)
class SplitShares:
    """Train and validation fractions of the signup period (not of the user count). The remainder is the test split."""

    train: float = 0.7
    val: float = 0.15

    def __post_init__(self) -> None:
        if min(self.train, self.val) < 0 or self.train + self.val > 1:
            raise ValueError(
                f"Split shares must be non-negative and add up to at most 1, got {self}"
            )


@dataclass(frozen=True)
class TargetSettings:
    """Settings for transforming the label into the regression target.

    ``cap_quantile=None`` disables capping. With ``log``, the regressor is trained on ln(1 + target) and predictions
    are converted back to dollars. ``cap_on_train_only`` prevents validation and test labels from leaking into the cap.
    """

    cap_quantile: float | None = CAP_QUANTILE
    log: bool = False
    cap_on_train_only: bool = False


@dataclass(frozen=True)
class PriorSettings:
    """Settings for the country prior, a target encoding of the user's country.

    ``smoothing`` is the pseudo-count of users at the global mean added to each country. ``in_dollars=False`` averages
    the target on the regressor's training scale, which only differs for a log-transformed target.
    """

    smoothing: float = 0.0
    in_dollars: bool = True


@dataclass(frozen=True)
class TreeSettings:
    """Boosted ensemble hyperparameters. If set, ``patience`` stops training after that many trees without validation gain."""

    trees: int
    max_depth: int
    learning_rate: float = 0.05
    row_sample: float = 0.8
    column_sample: float = 0.8
    min_rows_per_leaf: int = 10
    max_bins: int = 256
    patience: int | None = None
    seed: int = SEED

    def __post_init__(self) -> None:
        if self.trees < 1 or (self.patience is not None and self.patience < 1):
            raise ValueError(
                f"trees and patience must be positive, got {self.trees} and {self.patience}"
            )


@dataclass(frozen=True)
class ModelSettings:
    """Full configuration of a two-stage LTV model. The defaults match production training.

    ``features=None`` uses all features in ``spec``. Set ``country_prior`` or ``gate`` to ``None`` to disable it.
    """

    spec: FeatureSpec = DEFAULT_SPEC
    features: tuple[str, ...] | None = None
    country_prior: PriorSettings | None = field(default_factory=PriorSettings)
    target: TargetSettings = field(default_factory=TargetSettings)
    split: SplitShares = field(default_factory=SplitShares)
    classifier: TreeSettings = field(
        default_factory=lambda: TreeSettings(trees=600, max_depth=5)
    )
    regressor: TreeSettings = field(
        default_factory=lambda: TreeSettings(trees=800, max_depth=6)
    )
    calibration: str = "isotonic"
    gate: float | None = DEFAULT_GATE

    def __post_init__(self) -> None:
        if self.calibration not in CALIBRATION_METHODS:
            raise ValueError(
                f"calibration must be one of {CALIBRATION_METHODS}, got {self.calibration!r}"
            )

    @property
    def stored_features(self) -> tuple[str, ...]:
        """Feature columns required in an input table."""
        return self.spec.features if self.features is None else self.features

    @property
    def inputs(self) -> tuple[str, ...]:
        """Model input columns, in order."""
        return (
            (*self.stored_features, COUNTRY_PRIOR)
            if self.country_prior
            else self.stored_features
        )

    def with_tree_limit(self, trees: int) -> ModelSettings:
        """Return a copy with at most ``trees`` trees per stage."""
        return replace(
            self,
            classifier=replace(
                self.classifier, trees=min(trees, self.classifier.trees)
            ),
            regressor=replace(self.regressor, trees=min(trees, self.regressor.trees)),
        )

    def updated(self, overrides: Mapping[str, Any]) -> ModelSettings:
        """Return a copy with parsed JSON overrides applied, e.g. ``{"gate": null, "classifier": {"trees": 100}}``."""
        defaults = ModelSettings()
        changes = {name: _lists_to_tuples(value) for name, value in overrides.items()}
        for name, value in changes.items():
            if isinstance(value, Mapping):
                changes[name] = replace(
                    getattr(self, name) or getattr(defaults, name), **value
                )
        return replace(self, **changes)


def _lists_to_tuples(value: Any) -> Any:
    if isinstance(value, Mapping):
        return {name: _lists_to_tuples(item) for name, item in value.items()}
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value


PRODUCTION_SETTINGS = ModelSettings()

# Baseline configuration for experiments: no event flags, a smoothed prior and early stopping.
EXPERIMENT_SETTINGS = ModelSettings(
    features=(
        *DEFAULT_SPEC.engagement_features,
        *DEFAULT_SPEC.event_counts.values(),
        EARLY_REVENUE,
    ),
    country_prior=PriorSettings(smoothing=10.0, in_dollars=False),
    classifier=TreeSettings(trees=800, max_depth=4, patience=50),
    regressor=TreeSettings(trees=500, max_depth=6, patience=50),
)
