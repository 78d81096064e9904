"""Job that fits one model per market and compares it with the pooled model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nightrate.functions.aggregates import regression_metrics
from nightrate.models.grouped_ridge import GroupedRidge
from nightrate.models.regressors import fit
from nightrate.operators.columns import aggregate, project
from nightrate.operators.splitting import IS_TRAIN, TRAIN_VALIDATION_TEST_SHARES
from nightrate.plans.features.catalog import IS_COMPLETE, NUMERIC_FEATURES, ROW_KEY
from nightrate.plans.features.categories import NOMINAL_COLUMNS
from nightrate.plans.markets.features import MARKET_COLUMN, build_market_features
from nightrate.plans.pricing.dataset import Dataset, PipelineInputs
from nightrate.settings import DEFAULTS, Settings
from nightrate.sources.workspace import Workspace


def train_market_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit features and a ridge model per market, and compare metrics with the pooled ridge model.

    Each market's weights, fill values, price bounds and categories are saved to ``markets/models``,
    and its predictions to ``markets/validation_predictions``. Markets too small to fit or evaluate
    get null metrics. Listings without a market are used only by the pooled model.
    """
    workspace = Workspace(spark, output_dir)
    inputs = PipelineInputs(workspace, data_dir, settings)
    pooled_metrics = _score_pooled_model(inputs)

    features = build_market_features(inputs, TRAIN_VALIDATION_TEST_SHARES)
    complete_df = features.rows.filter(IS_COMPLETE)
    ridge = GroupedRidge(
        MARKET_COLUMN, "price", NUMERIC_FEATURES, NOMINAL_COLUMNS, settings.ridge.alpha
    )
    weights = ridge.fit(complete_df.filter(IS_TRAIN))
    models = workspace.save(
        "markets/models", features.recipes.join(weights, MARKET_COLUMN, "left")
    )
    predictions = ridge.predict(complete_df.filter("split = 'validation'"), models)
    saved_predictions = workspace.save(
        "markets/validation_predictions",
        predictions.select(MARKET_COLUMN, *ROW_KEY, "price", "prediction"),
    )

    report = inputs.listings.select(MARKET_COLUMN).dropna().distinct()
    market_metrics = aggregate(
        saved_predictions, MARKET_COLUMN, **regression_metrics("price", "prediction")
    )
    for df in (models, market_metrics, pooled_metrics):
        report = report.join(df, MARKET_COLUMN, "left")
    n_indicators = " + ".join(
        f"array_size(categories.{name})" for name in NOMINAL_COLUMNS
    )
    return project(
        report,
        MARKET_COLUMN,
        n_train="coalesce(n_train, 0)",
        n_rows="coalesce(n_rows, 0)",
        n_features=f"{len(NUMERIC_FEATURES)} + coalesce({n_indicators}, 0)",
        **{name: name for name in ("r2", "mae", "pooled_r2", "pooled_mae")},
    )


def _score_pooled_model(inputs: PipelineInputs) -> DataFrame:
    """Fit a single ridge model across all markets and return its validation metrics by market."""
    dataset = Dataset.of(
        inputs.feature_table(TRAIN_VALIDATION_TEST_SHARES), "validation"
    )
    predictions = fit(inputs.settings.ridge, dataset.train).predict(
        dataset.held_out.rows
    )
    predictions_with_market = predictions.join(
        inputs.listings.select("id", MARKET_COLUMN), "id"
    )
    metrics = regression_metrics("label", "prediction")
    return aggregate(
        predictions_with_market,
        MARKET_COLUMN,
        pooled_r2=metrics["r2"],
        pooled_mae=metrics["mae"],
    )
