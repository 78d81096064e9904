"""Persistence for completed tuning trials and the final tuning result."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from nightrate.models.selection import Trial
from nightrate.plans.pricing.dataset import PipelineInputs
from nightrate.settings import Boosting
from nightrate.sources import files
from nightrate.sources.tables import VersionStore, compute_tag


@dataclass(frozen=True)
class TuningResult:
    """The selected top ``k`` ``features``, by rank, and boosting hyperparameters (``method``)."""

    k: int
    features: tuple[str, ...]
    method: Boosting


class TuningStore:
    """Stores trials and results for one set of inputs. Entries for other inputs are never returned.

    Entries are written atomically, so features and hyperparameters always come from the same run.
    """

    def __init__(self, inputs: PipelineInputs):
        self._tag = inputs.tag
        self._trials = inputs.workspace.versions("tuning/trials")
        self._results = inputs.workspace.versions("tuning/results")

    def trials(self, cv_config: tuple) -> list[Trial]:
        """Return the trials run with the same ``cv_config``, such as features and fold count."""
        entries = _read(self._trials, compute_tag(self._tag, cv_config))
        return [Trial(Boosting(**entry["method"]), entry["folds"]) for entry in entries]

    def add_trial(self, trial: Trial, cv_config: tuple) -> None:
        _write(self._trials, compute_tag(self._tag, cv_config), asdict(trial))

    def result(self) -> TuningResult | None:
        """Return the result of the latest completed run, or ``None`` if there is none."""
        entries = _read(self._results, self._tag)
        if not entries:
            return None
        latest = entries[-1]
        return TuningResult(
            latest["k"], tuple(latest["features"]), Boosting(**latest["method"])
        )

    def finish(self, result: TuningResult) -> None:
        _write(self._results, self._tag, asdict(result))


def _read(versions: VersionStore, tag: str) -> list[dict]:
    paths = (f"{version.path}/entry.json" for version in versions.finished(tag))
    return [json.loads(files.read_text(versions.spark, path)) for path in paths]


def _write(versions: VersionStore, tag: str, entry: dict) -> None:
    with versions.writing(is_full=True, tag=tag) as version_dir:
        files.write_text(
            versions.spark, f"{version_dir}/entry.json", json.dumps(entry, indent=2)
        )
