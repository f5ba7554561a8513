"""Tests for versioned tables and materialized intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pytest

from shelftally.sinks import stored_table
from shelftally.sinks.folders import Folder
from shelftally.sinks.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    materialize_with_cleanup,
    get_shared_folder,
)
from shelftally.sinks.stored_table import VersionedTable, list_superseded_folders
from tests.builders import Stopped, collect_rows, fail_after_updates, make_df


@pytest.fixture
def table(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "part bigint, value string", "part")
    table.replace(
        make_df(spark, part=[1, 2, 3], value=["a", "b", "c"]), progress={"first": 1}
    )
    return table


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "new"), "id bigint")
    assert not table.exists()
    assert (table.read().dtypes, table.read().count(), table.progress()) == (
        [("id", "bigint")],
        0,
        {},
    )


def test_replace_overwrites_only_affected_partitions(spark, table):
    before_df = table.read()
    table.replace(
        make_df(spark, part=[2, 4], value=["B", "D"]),
        partitions=["3"],
        progress={"second": 2},
    )
    assert sorted(collect_rows(table.read())) == [(1, "a"), (2, "B"), (4, "D")]
    assert collect_rows(table.read(["2", "3"])) == [(2, "B")]
    assert table.progress() == {"first": 1, "second": 2}
    assert sorted(collect_rows(before_df)) == [(1, "a"), (2, "b"), (3, "c")]


def test_uncommitted_update_is_not_visible(spark, table, tmp_path):
    with fail_after_updates(0), pytest.raises(Stopped):
        table.replace(make_df(spark, part=[1], value=["lost"]), progress={"first": 2})
    assert (collect_rows(table.read(["1"])), table.progress()) == (
        [(1, "a")],
        {"first": 1},
    )
    assert list_superseded_folders(spark, str(tmp_path)) == []

    table.replace(make_df(spark, part=[1], value=["kept"]))
    assert collect_rows(table.read(["1"])) == [(1, "kept")]
    assert list_superseded_folders(spark, str(tmp_path)) == [
        f"{tmp_path}/series=0000000/version=0000000002"
    ]


def test_latest_version_lookup_lists_only_last_series(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    with mock.patch.object(stored_table, "_VERSIONS_PER_SERIES", 2):
        for i in range(5):
            table.replace(make_df(spark, id=[i]))
        with mock.patch.object(
            Folder, "find", autospec=True, side_effect=Folder.find
        ) as mock_find:
            assert collect_rows(table.read()) == [(4,)]
    assert [call.args[1] for call in mock_find.call_args_list] == [
        "series=*",
        "series=0000002/version=*",
    ]


def test_publish_text_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.publish_text("note", "año")
    with pytest.raises(FileExistsError):
        folder.publish_text("note", "other")
    assert folder.read_text("note") == "año"


def test_materialize_writes_to_shared_folder(spark):
    shared_dir = Path(get_shared_folder(spark).removeprefix("file:"))
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        Path(file.removeprefix("file://")).is_relative_to(shared_dir) for file in files
    )


def test_shared_folder_must_be_configured_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(
                sparkContext=cluster_context, conf={CHECKPOINT_SETTING: "/shared"}
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))


def test_materialize_with_cleanup_deletes_intermediate_files(spark):
    intermediate_dfs = []

    def job():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    assert sorted(collect_rows(materialize_with_cleanup(spark, job))) == [(1,), (2,)]
    assert not any(
        Path(file.removeprefix("file://")).exists()
        for file in intermediate_dfs[0].inputFiles()
    )
    assert materialize(spark.range(3)).count() == 3
