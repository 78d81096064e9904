from __future__ import annotations

from types import SimpleNamespace
from unittest import mock

import pytest

from nightrate.runtime import CHECKPOINT_DIR_CONF, map_concurrently, get_shared_dir
from nightrate.sources import tables
from nightrate.sources.tables import Table
from nightrate.sources.workspace import Workspace
from tests.builders import make_df
from tests.compare import assert_rows_equal, get_physical_plan


def pairs(spark, *rows):
    return make_df(spark, "key int, value int", rows)


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    previous_df = table.replace(pairs(spark, (1, 1)))

    with pytest.raises(InterruptedError), table.versions.writing(
        is_full=True
    ) as version_dir:
        pairs(spark, (2, 2)).write.parquet(version_dir)
        raise InterruptedError
    assert_rows_equal(Table(spark, str(tmp_path)).read(), [(1, 1)])

    assert_rows_equal(table.replace(pairs(spark, (3, 3))), [(3, 3)])
    assert_rows_equal(previous_df, [(1, 1)])


def test_tagged_append_is_idempotent(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for tag in ["batch-1", "batch-11", "batch-1"]:
        table.append(pairs(spark, (1, len(tag))), tag)
    assert_rows_equal(table.read(), [(1, 7), (1, 8)])


def test_upsert_keeps_latest_value_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_FACTOR", 2)
    table = Table(spark, str(tmp_path), key=["key"])
    table.replace(pairs(spark, (1, 5), (2, 5)), tag="basis")
    table.upsert(pairs(spark, (2, None), (3, 6)))
    assert_rows_equal(table.read(), [(1, 5), (2, None), (3, 6)])

    table.upsert(pairs(spark, (3, 1)))
    assert len(table.versions.current()) == 2
    assert_rows_equal(table.read(), [(1, 5), (2, None), (3, 1)])

    table.compact()
    [compacted_version] = table.versions.current()
    assert compacted_version.tag == "basis"
    assert_rows_equal(table.read(), [(1, 5), (2, None), (3, 1)])


def test_append_unseen_compacts_versions_and_skips_duplicate_writes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MERGE_FACTOR", 3)
    table = Table(spark, str(tmp_path))
    version_counts = []
    for key in range(10):
        table.append_unseen(pairs(spark, (key, 0), (None, 0)), ["key"])
        version_counts.append(len(table.versions.current()))
    assert version_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert_rows_equal(table.read(), [(key, 0) for key in [None, *range(10)]])

    latest_version = table.versions.latest()
    for max_listed_keys in (1, 1_000):
        monkeypatch.setattr(tables, "MAX_LISTED_KEYS", max_listed_keys)
        table.append_unseen(pairs(spark, (2, 1), (9, 1), (None, 1)), ["key"])
    assert table.versions.latest() == latest_version


def test_batch_key_lookup_uses_predicate_pushdown(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    with mock.patch.object(
        tables, "without_known", wraps=tables.without_known
    ) as lookup_spy:
        for key in (1, 2):
            table.append_unseen(pairs(spark, (key, 0)), ["key"])
    assert "PushedFilters: [Or(IsNull(key),EqualTo(key,2))]" in get_physical_plan(
        lookup_spy.call_args.args[1]
    )


def test_empty_table_preserves_columns(spark, tmp_path):
    Workspace(spark, str(tmp_path)).save("nothing", pairs(spark))
    assert Workspace(spark, str(tmp_path)).table("nothing").read().columns == [
        "key",
        "value",
    ]


def test_workspace_defaults_to_unique_path_in_shared_dir(spark):
    first, second = Workspace(spark), Workspace(spark)
    assert first.path != second.path
    assert first.path.startswith(get_shared_dir(spark))


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_map_concurrently_preserves_order_and_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("team", "pricing")
    actual = map_concurrently(
        spark, lambda n: (n, context.getLocalProperty("team")), range(12)
    )
    context.setLocalProperty("team", None)
    assert actual == [(n, "pricing") for n in range(12)]
