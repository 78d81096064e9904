"""Categorical encoding for listings, fitted on training rows only."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from nightrate.functions.categories import (
    indicator,
    group_other_categories,
    ordinal_encode,
)
from nightrate.functions.sql import literal, is_in
from nightrate.operators.columns import with_columns
from nightrate.operators.encoding import (
    Categories,
    collect_categories,
    get_top_values,
    value_counts,
)
from nightrate.operators.splitting import IS_TRAIN
from nightrate.plans.listings.columns import MISSING_NEIGHBOURHOOD, ORDINAL_SCALES

# Columns that are ordinal encoded, limited to their most frequent values, and
# one-hot encoded, respectively.
ORDINAL_COLUMNS = ("bed_type", *ORDINAL_SCALES)
LUMPED_COLUMNS = ("neighbourhood", "zipcode")
NOMINAL_COLUMNS = ("property_type", *LUMPED_COLUMNS, "room_type")

# The bed type encoded as 1, and the property types that are not grouped into "Other".
REAL_BED_TYPE = "Real Bed"
MAIN_PROPERTY_TYPES = ("Apartment", "House")


def get_top_train_values(seasonal_rows: DataFrame, top_n: int) -> DataFrame:
    """Return the most frequent neighbourhoods and zipcodes in the seasonal training rows."""
    return get_top_values(seasonal_rows.filter(IS_TRAIN), LUMPED_COLUMNS, top_n)


def fit_frequent_categories(seasonal_rows: DataFrame, top_n: int) -> Categories:
    """Collect the frequent neighbourhoods and zipcodes that ``recode`` retains."""
    return collect_categories(
        get_top_train_values(seasonal_rows, top_n), LUMPED_COLUMNS
    )


def recode(df: DataFrame, frequent_categories: Categories) -> DataFrame:
    """Encode the bed type and ordinal columns, and group infrequent categories as "other"."""
    return recode_with_conditions(
        df, {name: is_in(name, frequent_categories[name]) for name in LUMPED_COLUMNS}
    )


def recode_with_conditions(
    df: DataFrame, keep_conditions: Mapping[str, str]
) -> DataFrame:
    """Encode like ``recode``, using a SQL predicate per column to select the values to retain.

    A missing neighbourhood can count as one of the top categories, but always maps to "other".
    """
    has_neighbourhood = f"neighbourhood != {literal(MISSING_NEIGHBOURHOOD)}"
    return with_columns(
        df,
        bed_type=indicator("bed_type", REAL_BED_TYPE),
        **{name: ordinal_encode(name, scale) for name, scale in ORDINAL_SCALES.items()},
        property_type=group_other_categories(
            "property_type", MAIN_PROPERTY_TYPES, "Other"
        ),
        neighbourhood=f"IF({keep_conditions['neighbourhood']} AND {has_neighbourhood}, neighbourhood, 'other')",
        zipcode=f"IF({keep_conditions['zipcode']}, zipcode, 'other')",
    )


def get_train_categories(recoded: DataFrame) -> DataFrame:
    """Return the distinct categories in the recoded training rows, for one-hot encoding."""
    return value_counts(recoded.filter(IS_TRAIN), NOMINAL_COLUMNS).drop("n_rows")
