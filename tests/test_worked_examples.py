"""Test jobs against hand-calculated values on a synthetic dataset."""

from __future__ import annotations

import hashlib
from itertools import count, islice

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from nightrate.plans.exploration import jobs as exploration
from nightrate.plans.features import jobs as features
from nightrate.plans.quality import jobs as quality
from tests.builders import (
    append_input_file,
    make_listing,
    make_calendar_row,
    make_restaurant,
)
from tests.compare import assert_rows_equal


def find_ids_in_buckets(buckets: range, n_ids: int) -> list[int]:
    """Return the first `n_ids` listing IDs that hash into the given split buckets (0-99)."""

    def get_bucket(listing_id: int) -> int:
        return int(hashlib.md5(f"12:{listing_id}".encode()).hexdigest()[:8], 16) % 100

    return list(islice((n for n in count(1) if get_bucket(n) in buckets), n_ids))


*USUAL, PALACE, NO_ZIPCODE = find_ids_in_buckets(range(64), 41)
LOFT, BOAT, HUT = USUAL[-3:]
[VALIDATED], [TESTED] = find_ids_in_buckets(range(64, 80), 1), find_ids_in_buckets(
    range(80, 100), 1
)
NEIGHBOURHOODS = [None] * 9 + ["a"] * 8 + ["b"] * 7 + ["c"] * 6 + ["e"] * 4 + ["d"] * 5


@pytest.fixture(scope="module")
def town(tmp_path_factory) -> str:
    """Write a dataset of 39 regular train listings (36 are $100 private rooms) and four edge cases."""
    overrides = {
        LOFT: {
            "property_type": "Loft",
            "room_type": "Entire home/apt",
            "price": "$300.00",
            "amenities": '{"Cable TV",Dishwasher,Carpet}',
            "host_verifications": "['email', 'phone']",
            "host_neighbourhood": "d",
            "bed_type": "Real Bed",
            "cancellation_policy": "flexible",
        },
        BOAT: {
            "property_type": "Boat",
            "price": "$250.00",
            "amenities": "{TV,TV}",
            "bathrooms": 0,
        },
        HUT: {"price": "$40.00", "latitude": -0.001, "bathrooms": 0, "bedrooms": 0},
    }
    listings = [
        make_listing(listing_id, neighbourhood=name, **overrides.get(listing_id, {}))
        for listing_id, name in zip(USUAL, NEIGHBOURHOODS, strict=True)
    ]
    listings += [
        make_listing(PALACE, price="$90,000.00", amenities="{Pool}"),
        make_listing(NO_ZIPCODE, zipcode=None, bedrooms=0, bathrooms=None),
        make_listing(
            VALIDATED,
            neighbourhood="unseen",
            zipcode="02002",
            last_scraped="2016-01-05",
        ),
        make_listing(TESTED, price="$90,000.00", neighbourhood="a", zipcode="03003"),
    ]
    prices = {"01-04": "$200", "01-09": "$220", "07-04": "$300", "07-09": "$360"}
    restaurants = [
        make_restaurant("Diner"),
        make_restaurant("Bistro", rating=3.0, prices=4),
    ]
    restaurants += [make_restaurant("Kiosk", rating=None, prices=1, zipcode="02002")]

    data_dir = tmp_path_factory.mktemp("town")
    append_input_file(
        data_dir,
        "calendar",
        [
            make_calendar_row(LOFT, f"2016-{day}", price)
            for day, price in prices.items()
        ],
    )
    append_input_file(
        data_dir, "restaurants", [*restaurants, make_restaurant("Cart", zipcode=None)]
    )
    return append_input_file(data_dir, "listings", listings)


def get_rows_by_ids(df, *ids: int) -> list[tuple]:
    rows_by_id = {row.id: row[1:] for row in df.collect()}
    return [rows_by_id[listing_id] for listing_id in ids]


def test_amenity_keywords_match_substrings(spark, town):
    rows = features.amenity_flags(spark, town).collect()
    actual = {
        (row.id, name) for row in rows for name in row.__fields__[1:] if row[name]
    }
    loft_flags = {(LOFT, name) for name in ("has_tv", "washer", "pet_allowed")}
    assert actual == {*loft_flags, (BOAT, "has_tv"), (PALACE, "has_pool")}


def test_host_neighbourhood_comparison_is_null_safe(spark, town):
    actual = get_rows_by_ids(features.host_features(spark, town), LOFT, BOAT, USUAL[0])
    assert actual == [(2, 5, 1), (1, 5, 0), (1, 5, 1)]


def test_null_neighbourhood_counts_as_top_category_but_maps_to_other(spark, town):
    encoded_df = features.encode_categories(spark, town)
    loft_row, *rows = get_rows_by_ids(encoded_df, LOFT, *USUAL, VALIDATED, TESTED)
    assert loft_row == ("train", 1, 4, 1, "Other", "d", "01001", "Entire home/apt")
    assert rows[-1] == ("test", 0, 4, 3, "House", "a", "other", "Private room")
    expected_neighbourhoods = [
        "other" if name in (None, "e") else name for name in NEIGHBOURHOODS
    ]
    assert [row[5] for row in rows] == [*expected_neighbourhoods, "other", "a"]


def test_zero_room_audit_and_distinct_values(spark, town):
    assert_rows_equal(
        quality.zero_room_audit(spark, town).drop("room_type", "accommodates"),
        [
            (BOAT, "bathrooms_zero", 0, 1, 250),
            (HUT, "both_zero", 0, 0, 40),
            (NO_ZIPCODE, "bedrooms_zero", None, 0, 100),
        ],
    )
    scrape_dates = [("last_scraped", "2016-01-04"), ("last_scraped", "2016-01-05")]
    assert_rows_equal(
        quality.distinct_values(spark, town),
        [*scrape_dates, ("room_type", "Private room")],
    )


def test_property_type_frequency_includes_seasonal_rows(spark, town):
    result_df = exploration.frequent_property_types(spark, town)
    assert_rows_equal(result_df, [("House", 37, 37 / 42), ("Loft", 4, 4 / 42)])


def test_amenity_vocabulary_and_price_gaps(spark, town):
    token_counts = [(token, 1) for token in ("Cable TV", "Dishwasher", "Carpet", "TV")]
    assert_rows_equal(
        exploration.amenity_vocabulary(spark, town), [*token_counts, ("", 37)]
    )
    price_gaps = exploration.amenity_price_gap(spark, town).collect()
    assert len(price_gaps) == 2 * 18
    assert_rows_equal(
        [row[1:] for row in price_gaps if row.amenity == "has_tv"],
        [("Entire home/apt", 1, 0, 300, None), ("Private room", 1, 37, 250, 3640 / 37)],
    )


def test_grid_cells_round_down_and_250_is_not_premium(spark, town):
    assert_rows_equal(
        exploration.geo_price_grid(spark, town)
        .filter("lon_cell = -12233")
        .drop("lon_cell"),
        [(4762, True, 1, 300), (4762, False, 37, 3850 / 37), (-1, False, 1, 40)],
    )


def test_seasonal_uplift(spark, town):
    assert_rows_equal(
        exploration.seasonal_uplift_by_zipcode(spark, town),
        [("01001", 1, 1.5, 1.1, 3.5)],
    )


def test_outliers_are_removed_only_from_train_split(spark, town):
    train_counts = {
        "raw": (41, 41),
        "cleaned": (40, 40),
        "trimmed": (39, 39),
        "seasonal": (42, 39),
    }
    expected = [(stage, "train", *counts) for stage, counts in train_counts.items()]
    expected += [
        (stage, split, 1, 1)
        for stage in train_counts
        for split in ("validation", "test")
    ]
    assert_rows_equal(quality.stage_row_counts(spark, town), expected)


def test_one_hot_encodes_high_cardinality_room_types(spark, tmp_path):
    ids = find_ids_in_buckets(range(64), 2_100)
    append_input_file(
        tmp_path, "listings", [make_listing(n, room_type=f"Kind {n}") for n in ids]
    )
    data_dir = append_input_file(tmp_path, "calendar", [])
    catalog_df = features.feature_catalog(spark, data_dir).filter(
        "startswith(feature, 'room_type_')"
    )
    assert_rows_equal(
        catalog_df.select("feature"), [(f"room_type_Kind {n}",) for n in ids]
    )
    encoded_rows = (
        features.one_hot_encode(spark, data_dir).filter(f"id = {ids[-1]}").collect()
    )
    assert len(encoded_rows) == 2_103
    assert {row.feature for row in encoded_rows if row.indicator} == {
        "property_type_House",
        "neighbourhood_other",
        "zipcode_01001",
        f"room_type_Kind {ids[-1]}",
    }


def test_approx_distinct_counts_are_within_five_percent(spark, tiny_data):
    table_names = ("listings", "calendar")
    tables = {
        name: pq.read_table(f"{tiny_data}/{name}.parquet") for name in table_names
    }
    actual = quality.approx_distinct_counts(spark, tiny_data).collect()
    assert len(actual) == sum(table.num_columns for table in tables.values())
    for name, column, n_non_null, estimate in actual:
        values = tables[name][column].drop_null()
        exact = len(pc.unique(values))
        assert n_non_null == len(values)
        assert abs(estimate - exact) <= (max(2, 0.05 * exact) if exact > 1 else 0)
