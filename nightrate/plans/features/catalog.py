"""Model feature definitions, feature ordering and vector assembly."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import DataFrame

from nightrate.functions.sql import all_not_null, null_column_names
from nightrate.models.layout import NO_CATEGORY, FeatureLayout
from nightrate.operators.columns import project
from nightrate.operators.encoding import (
    Categories,
    indicators,
    index_categories,
    one_hot_array,
)
from nightrate.plans.features.categories import ORDINAL_COLUMNS
from nightrate.plans.features.own import AMENITY_KEYWORDS
from nightrate.plans.listings import columns
from nightrate.plans.restaurants.transforms import RADIUS_FEATURES, ZIPCODE_FEATURES

ROW_KEY = ("id", "summer", "weekend")

# Derived features that are not in the source listings table, in vector order.
ENGINEERED_FEATURES = (
    *AMENITY_KEYWORDS,
    "occupancy",
    "weekend",
    "summer",
    "num_conf",
    "years_host",
    "same_neighbourhood",
    "is_downtown",
    "distance_to_downtown",
    *ZIPCODE_FEATURES,
    *RADIUS_FEATURES,
)
ENGINEERED_ROW_COLUMNS = tuple(
    dict.fromkeys([*ROW_KEY, "split", "price", *ENGINEERED_FEATURES])
)

ORIGINAL_NUMERIC_FEATURES = (
    *(name for name in columns.NUMERIC_COLUMNS if name != "price"),
    *ORDINAL_COLUMNS,
)
NUMERIC_FEATURES = (*ORIGINAL_NUMERIC_FEATURES, *ENGINEERED_FEATURES)
LISTING_NUMERIC_FEATURES = tuple(
    name for name in NUMERIC_FEATURES if name not in ROW_KEY
)

IS_COMPLETE = all_not_null(["price", *NUMERIC_FEATURES])


def get_feature_names(categories: Categories) -> tuple[str, ...]:
    """Return feature names in vector order: original features sorted by name, then engineered."""
    return (
        *sorted([*ORIGINAL_NUMERIC_FEATURES, *indicators(categories)]),
        *ENGINEERED_FEATURES,
    )


def get_feature_group(feature: str) -> str:
    """Classify a feature as ``engineered`` or ``original``; one-hot indicators are original."""
    return "engineered" if feature in ENGINEERED_FEATURES else "original"


def filter_original_features(features: Sequence[str]) -> list[str]:
    """Return the ``features`` that are not engineered."""
    return [name for name in features if name not in ENGINEERED_FEATURES]


def feature_vector(categories: Categories) -> str:
    """Build the SQL expression that assembles a row's features into an array."""
    indicator_map = indicators(categories)
    array_exprs = []
    sources = (
        indicator_map.get(name, (None, name)) for name in get_feature_names(categories)
    )
    for column, group in groupby(sources, key=lambda source: source[0]):
        values = [value for _, value in group]
        array_expr = (
            one_hot_array(column, values) if column else f"array({', '.join(values)})"
        )
        array_exprs.append(f"CAST({array_expr} AS ARRAY<DOUBLE>)")
    return f"concat({', '.join(array_exprs)})"


def assemble_vectors(df: DataFrame, categories: Categories) -> DataFrame:
    """Build ``label`` and ``features``, dropping rows with a null price or numeric feature."""
    vector_expr = feature_vector(categories)
    return project(
        df.filter(IS_COMPLETE), *ROW_KEY, "split", label="price", features=vector_expr
    )


def layout(categories: Categories) -> FeatureLayout:
    """Return the layout used by ``pack``: numeric features, then one entry per categorical column."""
    names = get_feature_names(categories)
    indicator_map = indicators(categories)
    packed_columns = [
        *NUMERIC_FEATURES,
        *(column for column, values in categories.items() if values),
    ]
    return FeatureLayout(
        names,
        tuple(
            packed_columns.index(
                indicator_map[name][0] if name in indicator_map else name
            )
            for name in names
        ),
        frozenset(slot for slot, name in enumerate(names) if name in indicator_map),
    )


def pack(
    df: DataFrame, categories: Categories, /, *passthrough: str, **derived: str
) -> DataFrame:
    """Select columns like ``project`` and add ``features`` in the compact model input format.

    Null numeric features are packed as 0, so the caller must filter out or flag those rows.
    """
    feature_slots = {
        name: slot for slot, name in enumerate(get_feature_names(categories))
    }
    packed_exprs = [f"coalesce(double({name}), 0D)" for name in NUMERIC_FEATURES]
    for column, values in categories.items():
        if values:
            category_slots = {
                value: feature_slots[name]
                for name, (_, value) in indicators({column: values}).items()
            }
            df = index_categories(df, column, category_slots, f"_{column}")
            packed_exprs.append(f"coalesce(double(_{column}), {NO_CATEGORY}D)")
    return project(
        df, *passthrough, **derived, features=f"array({', '.join(packed_exprs)})"
    )


def find_missing_values(
    df: DataFrame, keep: Sequence[str], numeric_columns: Sequence[str]
) -> DataFrame:
    """Return one row per null value in ``numeric_columns``, identified by ``column_name``."""
    # Filter first: checking a row for nulls is much cheaper than listing its null columns.
    incomplete_rows = df.filter(f"NOT ({all_not_null(numeric_columns)})")
    return project(
        incomplete_rows,
        *keep,
        column_name=f"explode({null_column_names(numeric_columns)})",
    )


def find_excluded_rows(df: DataFrame) -> DataFrame:
    """Return the rows that ``assemble_vectors`` drops, once per null numeric column."""
    return find_missing_values(df, [*ROW_KEY, "split"], ["price", *NUMERIC_FEATURES])
