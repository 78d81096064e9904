"""Test per-market models against a single-city run on each market's listings."""

from __future__ import annotations

import numpy as np
import pytest

from nightrate.models.grouped_ridge import GroupedRidge
from nightrate.plans.definitions import load_sql_definition
from nightrate.plans.markets.jobs import train_market_models
from nightrate.sources.workspace import Workspace
from tests.builders import append_input_file, make_df, make_listing, read_input_records
from tests.compare import run_duckdb_sql
from tests.ridge import scores, solve_ridge


def test_grouped_ridge_is_exact_across_partitions_and_arrow_batches(cramped_spark):
    session = cramped_spark.newSession()
    rng = np.random.default_rng(1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")
    towns = np.array(["large"] * 400 + ["small"] * 5 + ["single"])
    sizes = rng.normal(1e3, 1, len(towns))
    categories = rng.zipf(1.5, len(towns)) % 9
    prices = 3 * sizes + 10 * categories + rng.normal(size=len(towns))
    records = zip(
        towns,
        prices,
        sizes,
        (f"k{category}" if category else None for category in categories),
    )
    df = make_df(
        session, "town string, price double, size double, kind string", records
    )

    ridge = GroupedRidge("town", "price", ["size"], ["kind"], alpha=2.0)
    result_pdf = ridge.predict(df, ridge.fit(df.where("town != 'small'"))).toPandas()
    assert result_pdf[result_pdf.town == "small"].prediction.isna().all()
    features = np.c_[sizes, categories[:, None] == np.arange(1, 9)]
    for mask in (towns == "large", towns == "single"):
        intercept, weights = solve_ridge(features[mask], prices[mask], alpha=2.0)
        predictions = result_pdf.set_index("price").prediction[prices[mask]]
        assert predictions.tolist() == pytest.approx(
            intercept + features[mask] @ weights, abs=1e-8
        )


def compute_reference_ridge_scores(train_pdf, eval_pdf) -> tuple:
    if not len(train_pdf) or not len(eval_pdf):
        return None, None
    intercept, weights = solve_ridge(
        np.stack(train_pdf.features), train_pdf.label.to_numpy()
    )
    return scores(
        eval_pdf.label.to_numpy(), intercept + np.stack(eval_pdf.features) @ weights
    )[1:4:2]


def test_each_market_is_modelled_independently(spark, small_data, tmp_path):
    listings = read_input_records(small_data, "listings")
    for row in listings[:20]:
        row["market"] = None
    listings += [
        make_listing(1, market="Hamlet"),
        make_listing(2, market="Ghost town", zipcode=None),
    ]

    def make_data_dir(name: str, records: list[dict]) -> str:
        data_dir = append_input_file(tmp_path / name, "listings", records)
        for table in ("calendar", "restaurants"):
            (tmp_path / name / f"{table}.parquet").symlink_to(
                f"{small_data}/{table}.parquet"
            )
        return data_dir

    def load_splits(data_dir: str) -> tuple:
        pdf = run_duckdb_sql(
            load_sql_definition("experiment_rows"), data_dir
        ).to_pandas()
        return pdf[pdf.split == "train"], pdf[pdf.split == "validation"]

    data_dir = make_data_dir("all", listings)
    results_by_market = {
        row.market: row
        for row in train_market_models(spark, data_dir, f"{data_dir}/out").collect()
    }
    assert set(results_by_market) == {row["market"] for row in listings} - {None}
    pooled_train, pooled_validation = load_splits(data_dir)
    for index, (market, row) in enumerate(results_by_market.items()):
        market_listings = [record for record in listings if record["market"] == market]
        train, validation = load_splits(make_data_dir(str(index), market_listings))
        pooled_market_validation = pooled_validation[
            pooled_validation.id.isin([record["id"] for record in market_listings])
        ]
        sizes = (
            len(train),
            len(validation),
            len(train.features.iloc[0]) if len(train) else 67,
        )
        expected = (
            sizes
            + compute_reference_ridge_scores(train, validation)
            + compute_reference_ridge_scores(pooled_train, pooled_market_validation)
        )
        assert row[1:] == pytest.approx(expected, abs=1e-6), market

    models_df = (
        Workspace(spark, f"{data_dir}/out")
        .table("markets/models")
        .read()
        .where("n_train > 0")
    )
    assert {"weights", "fills", "price_bounds", "kept", "categories"} < set(
        models_df.columns
    )
    assert models_df.count() == sum(
        row.n_train > 0 for row in results_by_market.values()
    )
