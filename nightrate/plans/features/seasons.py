"""Expand listings into seasonal rows so the model can learn summer and weekend price effects.

Seasonal prices are stored in three columns and exploded into rows as late as possible,
so intermediate joins process each listing only once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from nightrate.functions.sql import inline_structs, quoted, named_struct
from nightrate.operators.columns import project
from nightrate.operators.imputation import FillValues, fit_fills
from nightrate.operators.splitting import IS_TRAIN
from nightrate.plans.calendar.transforms import PERIODS, compute_listing_seasons
from nightrate.settings import Settings

# Listings are scraped on a winter weekday, so the listed price is used for the base period.
_SEASONAL_PERIODS = [name for name in PERIODS if name != "base"]

N_SEASONAL_ROWS = " + ".join(
    ["1", *(f"int(price_{name} IS NOT NULL)" for name in _SEASONAL_PERIODS)]
)


def attach_seasons(
    listings: DataFrame, calendar: DataFrame, settings: Settings
) -> DataFrame:
    """Add ``occupancy`` and the seasonal prices that differ from the listing's average."""
    seasons = project(
        compute_listing_seasons(calendar, settings.summer_weeks),
        "occupancy",
        id="listing_id",
        **{
            f"price_{name}": f"IF(varies_{name}, price_{name}, NULL)"
            for name in _SEASONAL_PERIODS
        },
    )
    return listings.join(seasons, "id", "left")


def fit_occupancy_fill(with_seasons: DataFrame) -> FillValues:
    """Compute the training set's mean occupancy as the fill value for listings with no calendar."""
    return fit_fills(with_seasons.filter(IS_TRAIN), mean=["occupancy"])


def expand_seasons(with_seasons: DataFrame) -> DataFrame:
    """Return a base row per listing plus one per seasonal price, with ``summer`` and ``weekend``."""
    price_columns = {name: f"price_{name}" for name in _SEASONAL_PERIODS} | {
        "base": "price"
    }
    period_structs = (
        named_struct(
            summer=str(summer), weekend=str(weekend), price=price_columns[name]
        )
        for name, (summer, weekend) in PERIODS.items()
    )
    passthrough = [
        quoted(name)
        for name in with_seasons.columns
        if name not in price_columns.values()
    ]
    expanded = with_seasons.selectExpr(*passthrough, inline_structs(period_structs))
    return expanded.filter("price IS NOT NULL OR summer + weekend = 0")


def expand_all_seasons(listings: DataFrame) -> DataFrame:
    """Expand each listing into one row per period for price prediction."""
    period_structs = (
        named_struct(summer=str(flags[0]), weekend=str(flags[1]))
        for flags in PERIODS.values()
    )
    return listings.selectExpr("*", inline_structs(period_structs))
