"""Test that jobs on wide feature rows keep generated methods within the JVM's JIT size limit."""

from __future__ import annotations

import pytest

from nightrate.operators.splitting import TRAIN_TEST_SHARES
from nightrate.plans.features import catalog
from nightrate.plans.pricing.dataset import PipelineInputs
from nightrate.plans.restaurants.transforms import RestaurantEnricher
from nightrate.runtime import HUGE_METHOD_LIMIT_CONF
from nightrate.settings import DEFAULTS
from nightrate.sources.inputs import read_table
from nightrate.sources.workspace import Workspace
from tests.compare import assert_rows_equal, get_physical_plan


@pytest.mark.parametrize(("given", "expected"), [(None, "8000"), ("20000", "20000")])
def test_pipeline_sets_huge_method_limit_unless_already_configured(
    spark, tiny_data, given, expected
):
    session = spark.newSession()
    if given:
        session.conf.set(HUGE_METHOD_LIMIT_CONF, given)
    PipelineInputs(Workspace(session, None), tiny_data, DEFAULTS)
    assert session.conf.get(HUGE_METHOD_LIMIT_CONF) == expected


def test_feature_transform_sets_huge_method_limit_in_new_session(spark, tiny_data):
    feature_pipeline = (
        PipelineInputs(Workspace(spark, None), tiny_data, DEFAULTS)
        .feature_table(TRAIN_TEST_SHARES)
        .recipe
    )
    session = spark.newSession()
    enricher = RestaurantEnricher(
        read_table(session, tiny_data, "restaurants"), DEFAULTS.radius_km
    )
    feature_pipeline.transform(
        read_table(session, tiny_data, "new_listings"), enricher, DEFAULTS
    )
    assert session.conf.get(HUGE_METHOD_LIMIT_CONF) == "8000"


def test_find_missing_values_filters_rows_before_explode(spark):
    df = spark.range(3).selectExpr(
        "id", "nullif(id, 1) AS beds", "IF(id = 0, 1, NULL) AS rooms"
    )
    missing_df = catalog.find_missing_values(df, ["id"], ["beds", "rooms"])
    assert "Filter" in get_physical_plan(missing_df).partition("Generate")[2]
    assert_rows_equal(missing_df, [(1, "beds"), (1, "rooms"), (2, "rooms")])
