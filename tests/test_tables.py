"""Tests for table consistency under failures, retries and many small writes."""

import random
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from starloom.runtime import Staging, materialize, get_shared_folder
from starloom.sources.commits import CommitLog
from starloom.sources.lake import folder_name
from starloom.sources.partitioned import PartitionedLog
from starloom.sources.tables import Table, create_table, scan_table, write_table
from tests.support.compare import assert_rows_equal, create_df
from tests.support.failures import inject_commit_failure

KEY_VALUE_SCHEMA = "k int, v string"


def test_write_resolves_columns_by_name_and_create_table_is_idempotent(spark, tmp_path):
    table = create_table(
        spark, str(tmp_path), StructType.fromDDL("k string, note string, v bigint")
    )
    assert table.read().count() == 0
    write_table(create_df(spark, [(1, "2"), (3, "many")], KEY_VALUE_SCHEMA), table)
    write_table(
        create_df(spark, [], KEY_VALUE_SCHEMA),
        create_table(spark, str(tmp_path), StructType.fromDDL("other int")),
    )
    assert_rows_equal(
        scan_table(spark, str(tmp_path)), [("1", None, 2), ("3", None, None)]
    )
    with pytest.raises(ValueError, match="share no column"):
        write_table(spark.range(1), table)


def test_writes_are_atomic_and_readers_have_snapshot_isolation(spark, tmp_path):
    table = Table(spark, str(tmp_path / "t")).replace(
        create_df(spark, [(1, "old")], KEY_VALUE_SCHEMA)
    )
    snapshot_df = table.read()
    with inject_commit_failure("t"), pytest.raises(OSError):
        table.replace(create_df(spark, [(2, "lost")], KEY_VALUE_SCHEMA))
    assert_rows_equal(table.read(), [(1, "old")])
    assert table.unused_folders() == []

    table.replace(create_df(spark, [(3, "new")], KEY_VALUE_SCHEMA))
    assert_rows_equal(
        snapshot_df.union(table.read(version=1)).union(table.read()),
        [(1, "old"), (1, "old"), (3, "new")],
    )
    assert len(table.unused_folders()) == 2


def test_conflicting_commit_is_rejected(spark, tmp_path):
    CommitLog(spark, str(tmp_path)).publish({"by": 1}, after=0)
    with pytest.raises(FileExistsError):
        CommitLog(spark, str(tmp_path)).publish({"by": 2}, after=0)
    assert CommitLog(spark, str(tmp_path)).latest() == (1, {"by": 1})


def test_merge_matches_reference_dict_across_retries_and_compaction(spark, tmp_path):
    rng = random.Random(1)
    expected = {key: f"{rng.random()}" for key in range(4)}
    table = Table(spark, str(tmp_path), sort_by=["k"], max_batches=3).append(
        create_df(spark, expected.items(), KEY_VALUE_SCHEMA)
    )
    for batch_id in range(5):
        *upserted_keys, deleted_key = rng.sample([None, *range(5)], 3)
        rows = [(key, f"batch {batch_id}") for key in upserted_keys]
        for _ in range(2):
            table.merge(
                create_df(spark, rows, KEY_VALUE_SCHEMA),
                ["k"],
                create_df(spark, [(deleted_key,)], "k int"),
                tag=str(batch_id),
            )
        expected.update(rows)
        expected.pop(deleted_key, None)
    assert_rows_equal(Table(spark, table.path).read(), expected.items())
    assert len(table.unused_folders()) == 4
    assert_rows_equal(
        spark.read.parquet(*table.compact().read().inputFiles()), expected.items()
    )


def test_merge_rejects_key_column_missing_from_table(spark, tmp_path):
    table = Table(spark, str(tmp_path)).append(
        create_df(spark, [(1, "a")], KEY_VALUE_SCHEMA)
    )
    with pytest.raises(ValueError, match="no columns"):
        table.merge(create_df(spark, [(1, "b")], "k int, other string"), ["other"])
    assert_rows_equal(table.read(), [(1, "a")])


def test_partitioned_log_hides_uncommitted_writes(spark, tmp_path):
    log = PartitionedLog(spark, str(tmp_path / "log"), "v")
    log.append(create_df(spark, [(1, "a/b"), (2, "007")], KEY_VALUE_SCHEMA), "first")
    with inject_commit_failure("log", after=1), pytest.raises(OSError):
        log.append(create_df(spark, [(3, "007")], KEY_VALUE_SCHEMA), "second")
    assert log.read().count() == 2
    for _ in range(2):
        log.append(create_df(spark, [(3, "007")], KEY_VALUE_SCHEMA), "second")
    assert_rows_equal(log.read(), [(1, "a/b"), (2, "007"), (3, "007")])


def test_partition_overwrite_preserves_other_partitions(spark, tmp_path):
    schema, (may, june, july) = "k int, month date", (
        date(2024, month, 1) for month in (5, 6, 7)
    )
    table = Table(spark, str(tmp_path), partition_by=["month"])
    table.replace(create_df(spark, [(1, may), (2, june), (3, july), (4, None)], schema))
    table.replace_where(
        create_df(spark, [(5, june)], schema), f"month >= DATE '{june}'"
    )
    table.merge(
        create_df(spark, [(5, july)], schema),
        ["k"],
        create_df(spark, [(1,)], "k int"),
        within="k >= 5",
    )
    assert_rows_equal(
        scan_table(spark, str(tmp_path)), [(1, may), (4, None), (5, july)]
    )


@pytest.mark.parametrize(
    "name", ["..", "../up", "_hidden", "a=b", "x" * 500, "é" * 100]
)
def test_folder_name_is_sanitized_to_single_non_hidden_path_segment(name):
    folder = folder_name(name)
    assert not set(folder) & set("/.=") and folder[0] != "_" and len(folder) <= 200


def test_temp_files_use_shared_folder_and_staging_cleans_up(spark):
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    assert all(
        shared_folder in path for path in materialize(spark.range(3)).inputFiles()
    )
    with Staging(spark) as staging:
        staged_file = Path(
            staging.keep(spark.range(3)).inputFiles()[0].removeprefix("file:")
        )
        assert staged_file.exists()
    assert not staged_file.exists()
