"""Run configuration and model hyperparameters."""

from __future__ import annotations

import dataclasses
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, TypeVar

Group = TypeVar("Group")


@dataclass(frozen=True)
class Downtown:
    """The downtown bounding box and city centre, in degrees."""

    min_lat: float = 47.60
    max_lat: float = 47.66
    min_lon: float = -122.40
    max_lon: float = -122.275
    center_lat: float = 47.6254
    center_lon: float = -122.3355


@dataclass(frozen=True)
class Ridge:
    """Ridge hyperparameters; ``alpha`` scales the L2 penalty against the sum of squared errors."""

    alpha: float = 1.0


@dataclass(frozen=True)
class Forest:
    """Hyperparameters for a random forest with bootstrapping and no feature subsampling.

    Only ``depth`` caps tree size, so the number of leaves grows with the number of rows.
    """

    n_trees: int = 100
    depth: int = 12
    min_leaf_rows: int = 5
    n_bins: int = 32
    seed: int = 12


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted symmetric trees with squared error loss.

    Attributes:
        iterations: Number of trees.
        learning_rate: Shrinkage factor applied to each tree's contribution.
        n_candidates: Number of candidate splits sampled per tree level. Seasonal rows are
            near-duplicates, so an exhaustive split search would overfit to individual listings.
        trees_per_pass: Maximum number of trees started per pass over the data. Higher values need
            fewer passes, but choose splits from staler residuals.
    """

    iterations: int = 400
    depth: int = 6
    learning_rate: float = 0.05
    n_candidates: int = 36
    trees_per_pass: int = 16
    seed: int = 12


@dataclass(frozen=True)
class SearchSpace:
    """The feature counts to sweep and the random search grid for boosting hyperparameters.

    Attributes:
        patience: If set, stop a candidate early after this many consecutive trees fail to lower
            its fold's error. This makes its score slightly optimistic. The best candidate is
            always refitted without early stopping.
    """

    feature_counts: tuple[int, ...] = tuple(range(70, 86))
    depths: tuple[int, ...] = (4, 5, 6, 7, 8, 9, 10)
    learning_rates: tuple[float, ...] = (0.01, 0.02, 0.03, 0.04)
    iterations: tuple[int, ...] = (50, 100, 300, 600, 1000, 2000)
    n_draws: int = 10
    patience: int | None = None
    seed: int = 12


@dataclass(frozen=True)
class Settings:
    """Configuration for a run, excluding paths.

    Attributes:
        strict: Fail on unparseable values and calendar rule violations instead of reporting them.
        refresh_restaurants: Rebuild the restaurant table from the landed search responses.
        refresh_radius: Recompute radius features even if they are cached.
        latest_captures: Build model features from only the latest capture of each night.
        use_tuning: Train the price model with the features and hyperparameters chosen by tuning.
        split_seed: Salt for the hash that assigns listings to train, validation and test.
        n_folds: Number of cross-validation folds.
        outlier_deviations: Outlier cutoff for train prices, in standard deviations from the mean.
        summer_weeks: First and last ISO week of the high season.
        scrape_year: Reference year for computing host tenure.
        radius_km: Search radius around a listing for nearby restaurants.
        kept_categories: Number of neighbourhoods and zipcodes encoded as their own category.
        premium_price: Nightly price above which a listing is premium.
        kept_features: Number of top features, by importance, that the price model uses.
        scoring_model: The saved model used to score new listings: price_model or tuned_model.
    """

    strict: bool = False
    refresh_restaurants: bool = False
    refresh_radius: bool = False
    latest_captures: bool = False
    use_tuning: bool = False
    split_seed: int = 12
    n_folds: int = 5
    outlier_deviations: float = 3.0
    summer_weeks: tuple[int, int] = (23, 34)
    scrape_year: int = 2016
    radius_km: float = 5.0
    kept_categories: int = 5
    premium_price: float = 250.0
    kept_features: int = 74
    scoring_model: str = "price_model"
    downtown: Downtown = Downtown()
    ridge: Ridge = Ridge()
    forest: Forest = Forest()
    boosting: Boosting = Boosting()
    learning_curve: Boosting = Boosting(iterations=50, learning_rate=0.04)
    search: SearchSpace = SearchSpace()


DEFAULTS = Settings()

# The settings that a feature table depends on, besides the radius of its restaurant features.
FEATURE_SETTINGS = (
    "strict",
    "latest_captures",
    "split_seed",
    "outlier_deviations",
    "summer_weeks",
    "scrape_year",
    "kept_categories",
    "downtown",
)


def apply_overrides(settings: Group, overrides: Mapping[str, Any]) -> Group:
    """Return a copy of ``settings`` with JSON-style ``overrides`` applied recursively."""
    field_names = {field.name for field in dataclasses.fields(settings)}
    updates = {}
    for name, value in overrides.items():
        if name not in field_names:
            raise ValueError(
                f"Unknown setting {name!r}; choose from {sorted(field_names)}"
            )
        current = getattr(settings, name)
        if isinstance(value, Mapping) != dataclasses.is_dataclass(current):
            raise ValueError(
                f"Setting {name!r} cannot be {value!r}; it is now {current!r}"
            )
        if isinstance(value, Mapping):
            updates[name] = apply_overrides(current, value)
        else:
            updates[name] = tuple(value) if isinstance(value, list) else value
    return dataclasses.replace(settings, **updates)
