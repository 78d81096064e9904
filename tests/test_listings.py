from __future__ import annotations

from dataclasses import replace

import pytest

from nightrate.errors import DataQualityError, SchemaError
from nightrate.operators.splitting import TRAIN_TEST_SHARES, split_name
from nightrate.plans.listings.jobs import clean_listings
from nightrate.plans.listings.transforms import (
    clean,
    prepare_listings,
    find_unusable_listings,
)
from nightrate.plans.quality.jobs import invalid_listing_values
from nightrate.settings import DEFAULTS
from nightrate.sources.inputs import read_table
from nightrate.sources.workspace import Workspace
from tests.builders import append_input_file, make_listing, table
from tests.compare import assert_rows_equal, get_physical_plan

STRICT_CONFIG = replace(DEFAULTS, strict=True)


@pytest.fixture(scope="module")
def ids(spark) -> dict[str, list[int]]:
    """Return listing IDs grouped by train/test split."""
    split_expr = split_name("id", TRAIN_TEST_SHARES, DEFAULTS.split_seed)
    rows = spark.range(100).selectExpr("id", split_expr).collect()
    return {
        split: [listing_id for listing_id, row_split in rows if row_split == split]
        for split in TRAIN_TEST_SHARES
    }


def test_zero_room_counts_become_null_unless_only_bathrooms_is_zero(spark):
    room_counts = [(0, 0), (0, 1), (1, 0), (0, None)]
    listings = [
        make_listing(n, bathrooms=bath, bedrooms=bed)
        for n, (bath, bed) in enumerate(room_counts)
    ]
    cleaned_df = clean(table(spark, "listings", listings)).select(
        "id", "bathrooms", "bedrooms"
    )
    assert_rows_equal(
        cleaned_df, [(0, None, None), (1, 0, 1), (2, 1, None), (3, 0, None)]
    )


def test_listings_are_cleaned_or_rejected_with_reason(spark):
    zipcodes = [None, "99\n98122", "98\n98122", ""]
    rows = [make_listing(n, zipcode=zipcode) for n, zipcode in enumerate(zipcodes)]
    listings_df = table(
        spark, "listings", [*rows, make_listing(4, host_since=None, zipcode=None)]
    )
    assert_rows_equal(
        clean(listings_df).select("id", "neighbourhood"), [(2, "NA"), (3, "NA")]
    )
    expected_reasons = [(0, "no_zipcode"), (1, "broken_zipcode"), (4, "no_host")]
    assert_rows_equal(
        find_unusable_listings(listings_df).select("id", "reason"), expected_reasons
    )


def test_clean_raises_on_missing_column(spark):
    with pytest.raises(SchemaError, match="beds"):
        clean(table(spark, "listings", []).drop("beds"))


def test_clean_allows_predicate_pushdown_and_column_pruning(spark, tiny_data):
    plan = get_physical_plan(
        clean(read_table(spark, tiny_data, "listings")).select("id", "price")
    )
    assert "PushedFilters: [IsNotNull(host_since), IsNotNull(zipcode)" in plan
    assert (
        "ReadSchema: struct<id:bigint,host_since:string,zipcode:string,price:string>"
        in plan
    )


def test_invalid_values_are_reported_or_raise_in_strict_mode(spark, tmp_path):
    rows = [
        make_listing(1, price="free", host_response_time=""),
        make_listing(2, price=None),
    ]
    data_dir = append_input_file(tmp_path, "listings", rows)
    output_dir = str(tmp_path / "out")
    assert_rows_equal(
        clean_listings(spark, data_dir, output_dir).select("price"), [(None,), (None,)]
    )
    report_df = Workspace(spark, output_dir).table("reports/invalid_values").read()
    assert_rows_equal(report_df, [(1, "price", "free"), (1, "host_response_time", "")])

    for job in (clean_listings, invalid_listing_values):
        with pytest.raises(DataQualityError, match="free"):
            job(spark, data_dir, settings=STRICT_CONFIG)
    valid_data_dir = append_input_file(tmp_path / "sound", "listings", rows[1:])
    assert invalid_listing_values(spark, valid_data_dir, STRICT_CONFIG).count() == 0


def test_imputation_statistics_and_outlier_removal_use_only_train_split(spark, ids):
    outlier_id, unpriced_id, *inlier_ids = ids["train"][:22]
    expensive_id, null_values_id = ids["test"][:2]
    rows = [
        make_listing(listing_id, reviews_per_month=None) for listing_id in inlier_ids
    ] + [
        make_listing(outlier_id, price="$1,000.00", reviews_per_month=3.0),
        make_listing(unpriced_id, price=None, reviews_per_month=1.0),
        make_listing(expensive_id, price="$9,000.00", reviews_per_month=50.0),
        make_listing(null_values_id, price=None, reviews_per_month=None),
    ]
    prepared = prepare_listings(
        table(spark, "listings", rows),
        TRAIN_TEST_SHARES,
        DEFAULTS,
        ["reviews_per_month"],
    )
    expected_test_rows = [
        (expensive_id, "test", 9000.0, 50.0),
        (null_values_id, "test", None, 2.0),
    ]
    assert_rows_equal(
        prepared.trimmed,
        [(listing_id, "train", 100.0, 2.0) for listing_id in inlier_ids]
        + expected_test_rows,
    )
