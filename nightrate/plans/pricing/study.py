"""Model comparison, feature selection, tuning and refitting, evaluated on the validation split."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame

from nightrate.models import selection
from nightrate.models.regressors import (
    SCORE_SCHEMA,
    Method,
    Regressor,
    fit,
    fit_regressors,
)
from nightrate.plans.features.catalog import (
    find_excluded_rows,
    filter_original_features,
)
from nightrate.plans.pricing.dataset import Dataset, PipelineInputs
from nightrate.plans.pricing.price_model import TUNED_MODEL, PriceModel
from nightrate.plans.pricing.tuning import TuningResult, TuningStore
from nightrate.runtime import run_concurrently, map_concurrently, create_small_df
from nightrate.settings import Settings

# Models to compare, as (model type, feature set, number of top features or None for all).
Comparison = tuple[str, str, int | None]
COMPARISONS = (
    ("ridge", "original", 20),
    ("ridge", "original", None),
    ("ridge", "all", None),
    ("forest", "original", 20),
    ("forest", "original", None),
    ("forest", "all", None),
    ("forest", "all", 20),
    ("forest", "all", 60),
    ("boosting", "original", 20),
    ("boosting", "original", None),
    ("boosting", "all", None),
    ("boosting", "all", 20),
    ("boosting", "all", 70),
)

BEST_FEATURES = "tuning/best_features"
BEST_SETTING = "tuning/best_setting"

_SETTING_SCHEMA = "depth int, learning_rate double, iterations int"


class ModelExperiment:
    """Model selection steps for one dataset. Fitted models are cached and reused across steps."""

    def __init__(self, dataset: Dataset, settings: Settings):
        self.dataset = dataset
        self.settings = settings
        self._spark = dataset.train.rows.sparkSession
        self._models: dict[tuple[str, str], Regressor] = {}

    def features(self, feature_set: str) -> Sequence[str]:
        """Return the feature names in the ``original`` or ``all`` feature set."""
        names = self.dataset.train.names
        return {"original": filter_original_features(names), "all": names}[feature_set]

    def models(self, *model_keys: tuple[str, str]) -> list[Regressor]:
        """Return the model for each ``(kind, feature_set)`` key, fitting any not yet cached."""

        def fit_model(key: tuple[str, str]) -> Regressor:
            kind, feature_set = key
            return fit(
                self._method(kind), self.dataset.train, self.features(feature_set)
            )

        missing_keys = [
            key for key in dict.fromkeys(model_keys) if key not in self._models
        ]
        self._models.update(
            zip(missing_keys, map_concurrently(self._spark, fit_model, missing_keys))
        )
        return [self._models[key] for key in model_keys]

    def model(self, kind: str, feature_set: str = "all") -> Regressor:
        """Return the ``ridge``, ``forest`` or ``boosting`` model for one feature set."""
        return self.models((kind, feature_set))[0]

    def comparison(self) -> DataFrame:
        """Return validation metrics for ``COMPARISONS``. Ridge uses the forest's feature ranking."""

        def refit_on_top_features(kind: str) -> dict[Comparison, Regressor]:
            ranking_kind = "forest" if kind == "ridge" else kind
            configs = [
                (kind, name, top_k)
                for config_kind, name, top_k in COMPARISONS
                if config_kind == kind and top_k
            ]
            feature_subsets = [
                self.model(ranking_kind, name).top_features(top_k)
                for _, name, top_k in configs
            ]
            return dict(
                zip(
                    configs,
                    fit_regressors(
                        self._method(kind), self.dataset.train, feature_subsets
                    ),
                )
            )

        def evaluate(config: Comparison) -> dict:
            kind, feature_set, top_k = config
            regressor = (
                refitted_models[kind][config]
                if top_k
                else self.model(kind, feature_set)
            )
            return {
                "model": kind,
                "feature_set": f"{feature_set}_top{top_k}" if top_k else feature_set,
                "n_features": len(self.features(feature_set)[:top_k]),
                **regressor.score(self.dataset.held_out),
            }

        self.models(*((kind, feature_set) for kind, feature_set, _ in COMPARISONS))
        kinds = list(dict.fromkeys(kind for kind, *_ in COMPARISONS))
        refitted_models = dict(
            zip(kinds, map_concurrently(self._spark, refit_on_top_features, kinds))
        )
        records = map_concurrently(self._spark, evaluate, COMPARISONS)
        schema = f"model string, feature_set string, n_features int, {SCORE_SCHEMA}"
        return create_small_df(self._spark, records, schema)

    @cached_property
    def sweep(self) -> list[selection.SweepStep]:
        """The boosted model's validation metrics for each number of top features."""
        return selection.sweep_feature_counts(
            self.settings.boosting,
            self.dataset.train,
            self.dataset.held_out,
            self.model("boosting"),
            self.settings.search.feature_counts,
        )

    def sweep_table(self) -> DataFrame:
        """Return one row per sweep step, flagging the best one."""
        best_step = selection.best_step(self.sweep)
        records = (
            {
                "k": step.count,
                "n_features": len(step.features),
                "last_feature": step.features[-1],
                "is_best": step is best_step,
                **step.scores,
            }
            for step in self.sweep
        )
        metrics_schema = "n_rows bigint, r2 double, mae double"
        schema = f"k int, n_features int, last_feature string, {metrics_schema}, is_best boolean"
        return create_small_df(self._spark, records, schema)

    def best_features(self) -> DataFrame:
        """Return the features of the best sweep step with their ``rank``."""
        ranked_features = enumerate(selection.best_step(self.sweep).features, 1)
        records = ({"rank": rank, "feature": name} for rank, name in ranked_features)
        return create_small_df(self._spark, records, "rank int, feature string")

    def search(
        self, features: Sequence[str], record: TuningStore | None = None
    ) -> list[selection.Trial]:
        """Run a random search over boosting hyperparameters, cross-validated on the training set.

        If ``record`` is given, each completed trial is saved to it and stored trials are reused.
        """
        settings = self.settings
        search_config = self.settings.search
        candidates = selection.sample_hyperparameters(settings.boosting, search_config)
        cv_config = (settings.n_folds, sorted(features), search_config.patience)
        trials = (
            {trial.method: trial for trial in record.trials(cv_config)}
            if record
            else {}
        )
        pending = [params for params in candidates if params not in trials]
        for trial in selection.cross_validate_boosting(
            pending, self.dataset.train, *cv_config
        ):
            trials[trial.method] = trial
            if record:
                record.add_trial(trial, cv_config)
        return [trials[params] for params in candidates]

    def search_table(self, trials: Sequence[selection.Trial]) -> DataFrame:
        """Return one row per trial and fold with the fitted ``n_trees``, flagging the best trial."""
        best_trial = selection.best_trial(trials)
        records = (
            {
                **vars(trial.method),
                **fold_metrics,
                "fold": fold,
                "mean_r2": trial.mean_r2,
                "is_best": trial is best_trial,
            }
            for trial in trials
            for fold, fold_metrics in enumerate(trial.folds)
        )
        metrics_schema = (
            "n_trees int, n_rows bigint, r2 double, mean_r2 double, is_best boolean"
        )
        return create_small_df(
            self._spark, records, f"{_SETTING_SCHEMA}, fold int, {metrics_schema}"
        )

    def best_setting(self, trials: Sequence[selection.Trial]) -> DataFrame:
        """Return one row with the best hyperparameters and their ``mean_r2``."""
        best_trial = selection.best_trial(trials)
        record = {**vars(best_trial.method), "mean_r2": best_trial.mean_r2}
        return create_small_df(
            self._spark, [record], f"{_SETTING_SCHEMA}, mean_r2 double"
        )

    def tune(self, inputs: PipelineInputs) -> DataFrame:
        """Run all steps, save the reports and the best model, and return its metrics as one row.

        The tuning result is committed last, so a run is complete only once all outputs are saved.
        """
        workspace = inputs.workspace
        store = TuningStore(inputs)

        def select_and_fit_best_model() -> (
            tuple[selection.SweepStep, list[selection.Trial], Regressor]
        ):
            best_step = selection.best_step(self.sweep)
            trials = self.search(best_step.features, store)
            best_params = selection.best_trial(trials).method
            return (
                best_step,
                trials,
                fit(best_params, self.dataset.train, best_step.features),
            )

        # Both branches depend on this model, so fit it before running them concurrently.
        self.model("boosting")
        comparison, (best_step, trials, best_regressor) = run_concurrently(
            self._spark, self.comparison, select_and_fit_best_model
        )
        best_trial = selection.best_trial(trials)

        summary = {
            "k": best_step.count,
            **vars(best_trial.method),
            "cv_r2": best_trial.mean_r2,
        }
        summary |= best_regressor.score(self.dataset.held_out)
        schema = f"k int, {_SETTING_SCHEMA}, cv_r2 double, {SCORE_SCHEMA}"
        score_df = create_small_df(self._spark, [summary], schema)
        tuned_model = PriceModel(
            best_regressor, self.dataset.table.recipe, self.settings
        )
        run_concurrently(
            self._spark,
            lambda: tuned_model.save(workspace.versions(TUNED_MODEL)),
            lambda: workspace.report(
                "incomplete_rows", find_excluded_rows(self.dataset.table.rows)
            ),
            lambda: workspace.save("tuning/comparison", comparison),
            lambda: workspace.save("tuning/sweep", self.sweep_table()),
            lambda: workspace.save(BEST_FEATURES, self.best_features()),
            lambda: workspace.save(BEST_SETTING, self.best_setting(trials)),
            lambda: workspace.save("tuning/search", self.search_table(trials)),
            lambda: workspace.save("tuning/score", score_df),
        )
        store.finish(
            TuningResult(best_step.count, tuple(best_step.features), best_trial.method)
        )
        return score_df

    def _method(self, kind: str) -> Method:
        return getattr(self.settings, kind)
