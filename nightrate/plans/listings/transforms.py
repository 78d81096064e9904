"""Transforms that clean, split and impute raw listings and remove price outliers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from nightrate.functions.parsing import parse_flag, money, percent
from nightrate.functions.sql import literal
from nightrate.operators.columns import (
    with_columns,
    drop_columns,
    select_columns,
    project,
    require_columns,
)
from nightrate.operators.imputation import FillValues, apply_fills, fit_fills
from nightrate.operators.outliers import Bounds, fit_bounds
from nightrate.operators.splitting import IS_TRAIN, SplitShares, assign_split
from nightrate.plans.listings import columns
from nightrate.runtime import run_concurrently
from nightrate.settings import Settings
from nightrate.sources.schemas import LISTINGS

IS_USABLE = (
    "host_since IS NOT NULL AND zipcode IS NOT NULL"
    f" AND zipcode != {literal(columns.MALFORMED_ZIPCODE)}"
)


def clean(listings: DataFrame) -> DataFrame:
    """Drop unusable listings and unused columns, and parse numeric values from strings.

    Zero bedrooms is treated as missing. Zero bathrooms is treated as missing only when bedrooms
    is also zero, because a room without its own bathroom is valid.
    """
    require_columns(listings, LISTINGS, "The listings table")
    return with_columns(
        drop_columns(listings.filter(IS_USABLE), columns.UNUSED_COLUMNS),
        **{name: parse_flag(name) for name in columns.FLAG_COLUMNS},
        **{name: money(name) for name in columns.MONEY_COLUMNS},
        **{name: percent(name) for name in columns.PERCENT_COLUMNS},
        bathrooms="IF(bathrooms = 0 AND bedrooms = 0, NULL, bathrooms)",
        bedrooms="nullif(bedrooms, 0)",
        neighbourhood=coalesce_neighbourhood("neighbourhood"),
        host_neighbourhood=coalesce_neighbourhood("host_neighbourhood"),
    )


def coalesce_neighbourhood(column: str) -> str:
    """Return a SQL expression that replaces a null neighbourhood with a placeholder."""
    return f"coalesce({column}, {literal(columns.MISSING_NEIGHBOURHOOD)})"


def find_unusable_listings(listings: DataFrame) -> DataFrame:
    """Return the listings that ``clean`` drops, each with the first matching reason."""
    return project(
        listings.filter(f"NOT ({IS_USABLE})"),
        "id",
        "host_since",
        "zipcode",
        reason="""CASE WHEN host_since IS NULL THEN 'no_host'
                       WHEN zipcode IS NULL THEN 'no_zipcode'
                       ELSE 'broken_zipcode' END""",
    )


def clean_and_split(
    listings: DataFrame, shares: SplitShares, settings: Settings
) -> DataFrame:
    """Clean the listings and add a ``split`` column."""
    return assign_split(clean(listings), "id", shares, settings.split_seed)


def fit_listing_fills(cleaned_df: DataFrame) -> FillValues:
    """Compute training means and modes for the imputed columns present in ``cleaned_df``."""
    mean_columns = [
        name for name in columns.MEAN_IMPUTED_COLUMNS if name in cleaned_df.columns
    ]
    mode_columns = [
        name for name in columns.MODE_IMPUTED_COLUMNS if name in cleaned_df.columns
    ]
    return (
        fit_fills(cleaned_df.filter(IS_TRAIN), mean_columns, mode_columns)
        if mean_columns or mode_columns
        else {}
    )


@dataclass(frozen=True)
class PreparedListings:
    """Cleaned and split listings, with fill values and price bounds fitted on the training set."""

    cleaned: DataFrame
    fills: FillValues
    bounds: Bounds

    @property
    def imputed(self) -> DataFrame:
        """All listings, with missing values imputed."""
        return apply_fills(self.cleaned, self.fills)

    @property
    def trimmed(self) -> DataFrame:
        """Imputed listings with price outliers removed from train only, to avoid biased metrics."""
        return self.imputed.filter(f"{self.bounds.contain('price')} OR NOT {IS_TRAIN}")

    @property
    def explored(self) -> DataFrame:
        """Training listings without price outliers. Exploratory analysis must use only these."""
        return self.imputed.filter(f"{self.bounds.contain('price')} AND {IS_TRAIN}")


def prepare_listings(
    listings: DataFrame,
    shares: SplitShares,
    settings: Settings,
    only: Sequence[str] | None = None,
) -> PreparedListings:
    """Clean and split raw listings, then fit fill values and price bounds on the training set.

    Outliers are included when fitting. If ``only`` is given, just those columns are selected
    and imputed, in addition to id, split and price.
    """
    cleaned_df = clean_and_split(listings, shares, settings)
    if only is not None:
        cleaned_df = select_columns(
            cleaned_df, dict.fromkeys(["id", "split", "price", *only])
        )
    fills, bounds = run_concurrently(
        listings.sparkSession,
        lambda: fit_listing_fills(cleaned_df),
        lambda: fit_bounds(
            cleaned_df.filter(IS_TRAIN), "price", settings.outlier_deviations
        ),
    )
    return PreparedListings(cleaned_df, fills, bounds)
