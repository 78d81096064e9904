from __future__ import annotations

import inspect
from pathlib import Path

import pytest

from nightrate import cli
from nightrate.sources.workspace import Workspace


@pytest.fixture(autouse=True)
def existing_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "cluster_session", lambda name: spark)


def test_job_applies_setting_overrides_and_saves_result(spark, tiny_data, tmp_path):
    options = ["--output", str(tmp_path), "--save", "--set", "n_folds=2"]
    cli.main(["split_listings", tiny_data, *options])
    saved = Workspace(spark, str(tmp_path)).table("results/split_listings").read()
    assert {row.fold for row in saved.collect()} == {0, 1}


def test_strict_mode_failure_prints_error_and_exits_nonzero(tiny_data, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(["invalid_listing_values", tiny_data, "--set", "strict=true"])
    assert exc_info.value.code == 1
    assert "cannot be read" in capsys.readouterr().err


def test_nested_setting_override_preserves_other_defaults():
    settings = cli.parse_settings(["boosting.iterations=500", "summer_weeks=[49, 8]"])
    assert (settings.boosting.iterations, settings.boosting.depth) == (500, 6)
    assert settings.summer_weeks == (49, 8)


@pytest.mark.parametrize(
    "assignment", ["colour=1", "strict=yes", "strict.deep=1", "boosting=3"]
)
def test_rejects_invalid_setting(assignment):
    with pytest.raises(ValueError):
        cli.parse_settings([assignment])


def test_every_job_is_documented():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    for name, job in cli.discover_jobs().items():
        assert inspect.getdoc(job)
        assert f"`{name}`" in readme
