"""Tests for databases, keyed tables, running totals, locks and scratch space."""

import os
import random
import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from panewright.storage.database import BatchTable, Database
from panewright.storage.filesystem import StoragePath
from panewright.storage.keyed_table import (
    KeyedTable,
    RejectedUpdateError,
    TableSpec,
    load_table_spec,
)
from panewright.storage.lock import AlreadyRunningError, exclusive, get_machine_id
from panewright.storage.running_totals import RunningTotals
from panewright.storage.scratch import get_scratch_root, staging
from tests.support import assert_same_rows, list_data_files, create_df, reopen_database

SCHEMA = "id int, value string, month string"
MUTABLE_PARTITION_SPEC = TableSpec("things", ("id",), "month", "It's a table of things")
FIXED_PARTITION_SPEC = replace(MUTABLE_PARTITION_SPEC, partition_follows_key=True)
INITIAL_ROWS = [(1, "a", "01"), (2, "b", "01"), (3, "c", "02"), (4, "d", None)]


@pytest.fixture
def rows(spark):
    return lambda *values: create_df(spark, SCHEMA, values)


@pytest.fixture
def filled(database, rows):
    def create_populated_table(spec):
        table = KeyedTable(database, spec, rows().schema)
        table.merge(rows(*INITIAL_ROWS))
        return table

    return create_populated_table


@pytest.mark.parametrize(
    "spec", [MUTABLE_PARTITION_SPEC, FIXED_PARTITION_SPEC], ids=["moving", "fixed"]
)
def test_merge_upserts_without_rewriting_other_partitions(database, filled, rows, spec):
    table = filled(spec)
    files_before = list_data_files(database, "things/month=02")
    updates_df = rows((1, None, "01"), (5, "e", "03"), (6, "f", None)).select(
        "month", "value", "id"
    )
    for _ in range(2):
        table.merge(updates_df)
        assert_same_rows(
            table.read(),
            [(1, None, "01"), *INITIAL_ROWS[1:], (5, "e", "03"), (6, "f", None)],
        )
    assert files_before and list_data_files(database, "things/month=02") == files_before


def test_moved_rows_are_removed_from_old_partition_even_if_it_becomes_empty(
    database, filled, rows
):
    moved_rows = [(1, "a", "03"), (3, "c", "01"), (4, "d", "01")]
    filled(MUTABLE_PARTITION_SPEC).merge(rows(*moved_rows))
    assert_same_rows(
        reopen_database(database).read("things"), [*moved_rows, (2, "b", "01")]
    )


def test_merge_deletes_marked_keys(filled, rows):
    table = filled(FIXED_PARTITION_SPEC)
    table.merge(
        rows((1, "x", "01"), (3, "x", "02"), (9, "x", "09"), (4, None, None)),
        col("value") == "x",
    )
    assert_same_rows(table.read(), [(2, "b", "01"), (4, None, None)])


def test_invalid_updates_are_rejected_before_any_write(filled, rows):
    table = filled(MUTABLE_PARTITION_SPEC)
    valid_df = rows((1, "new", "01"))
    for invalid_df in (
        valid_df.union(rows((None, "x", "01"))),
        valid_df.union(rows((1, "x", "02"))),
        valid_df.withColumn("extra", lit(1)),
        valid_df.drop("value"),
        valid_df.withColumn("id", col("id").cast("bigint")),
    ):
        with pytest.raises(RejectedUpdateError):
            table.merge(invalid_df)
    assert_same_rows(table.read(), INITIAL_ROWS)


def test_older_version_does_not_overwrite_newer_version(filled, rows):
    table = filled(MUTABLE_PARTITION_SPEC)
    table.merge_versions(
        rows((2, "a", "05"), (1, "z", "06"), (1, "y", "07"), (3, None, "08")), ["value"]
    )
    assert_same_rows(table.read(), [(1, "z", "06"), *INITIAL_ROWS[1:]])


@pytest.mark.parametrize(
    "version", [(3, "z", "06"), (3, "zz", "07")], ids=["same", "newer"]
)
def test_merge_versions_completes_interrupted_partition_move(filled, rows, version):
    table = filled(MUTABLE_PARTITION_SPEC)
    table.overwrite(rows((3, "z", "06")))
    table.merge_versions(rows(version), ["value"])
    assert_same_rows(table.read().filter("id = 3"), [version])


@pytest.mark.parametrize(
    ("batch", "winners", "changed"),
    [
        ([], [], set()),
        ([(1, None, "05"), (4, "d", "06")], [], set()),
        ([(5, None, None)] * 2, [(5, None, None)], {None}),
        ([(5, "a", "05"), (5, "b", "06"), (3, "a", "07")], [(5, "b", "06")], {"06"}),
        ([(4, "e", "02")] * 2, [(4, "e", "02")], {None, "02"}),
        (
            [(3, "d", None), (5, "a", "02")],
            [(3, "d", None), (5, "a", "02")],
            {None, "02"},
        ),
        (
            [(3, "d", None), (4, "e", "02")],
            [(3, "d", None), (4, "e", "02")],
            {None, "02"},
        ),
    ],
    ids=[
        "empty",
        "null and equal",
        "new with nulls",
        "new and older",
        "emptying",
        "refilling",
        "swapping",
    ],
)
def test_merge_versions_reports_exactly_the_changed_partitions(
    filled, rows, batch, winners, changed
):
    table = filled(MUTABLE_PARTITION_SPEC)
    reported_partitions = []
    table.merge_versions(rows(*batch), ["value"], reported_partitions.append)
    assert reported_partitions == [changed]
    assert_same_rows(
        table.read(), {row[0]: row for row in INITIAL_ROWS + winners}.values()
    )


def test_random_merges_match_dict_reference_model(filled, rows):
    table, expected, rng = (
        filled(MUTABLE_PARTITION_SPEC),
        {row[0]: row for row in INITIAL_ROWS},
        random.Random(7),
    )
    for step in range(8):
        keys = rng.sample(range(7), 4)
        batch = [
            (
                key,
                f"{rng.choice('abxy')}{step}",
                rng.choice(["01", "02", "03", "04", None]),
            )
            for key in keys
        ]
        if step % 2:
            table.merge(rows(*batch), delete_where=col("value").startswith("x"))
            expected = {key: row for key, row in expected.items() if key not in keys}
            expected |= {row[0]: row for row in batch if not row[1].startswith("x")}
        else:
            table.merge_versions(rows(*batch), ["value"])
            expected |= {
                row[0]: row for row in batch if row[1] >= expected.get(row[0], row)[1]
            }
        assert_same_rows(table.read(), expected.values())


def test_batch_without_newer_versions_rewrites_no_files(database, filled, rows):
    table = filled(MUTABLE_PARTITION_SPEC)
    files_before = list_data_files(database)
    table.merge_versions(rows(*INITIAL_ROWS, (2, "a", "05")), ["value"])
    with pytest.raises(RejectedUpdateError, match="'id': None"):
        table.merge_versions(rows((1, "z", "01"), (None, "x", "01")), ["value"])
    assert list_data_files(database) == files_before


@pytest.mark.parametrize(
    "spec", [MUTABLE_PARTITION_SPEC, FIXED_PARTITION_SPEC], ids=["moving", "fixed"]
)
def test_crash_during_partition_swap_loses_no_data(database, filled, rows, spec):
    filled(spec)
    staging_folder = database.folder / "things/.spark-staging-1"
    staging_folder.make_folder()
    (database.folder / "things/month=01").move_to(staging_folder / "month=01")
    table = KeyedTable(reopen_database(database), spec, rows().schema)
    table.merge(rows((1, "new", "01")))
    assert_same_rows(table.read(), [(1, "new", "01"), *INITIAL_ROWS[1:]])


def test_orphaned_staging_files_are_not_restored_to_emptied_partition(
    filled, rows, tmp_path
):
    table = filled(FIXED_PARTITION_SPEC)
    shutil.copytree(
        tmp_path / "database/things/month=02",
        tmp_path / "database/things/.spark-staging-1/month=02",
    )
    table.replace_partitions(["02"], rows())
    table.merge(rows(INITIAL_ROWS[0]))
    assert_same_rows(table.read(), [*INITIAL_ROWS[:2], INITIAL_ROWS[3]])


def test_replace_partition(filled, rows):
    table = filled(FIXED_PARTITION_SPEC)
    table.replace_partitions(["01"], rows((2, "new", "01")))
    table.replace_partitions(["02"], rows())
    with pytest.raises(RejectedUpdateError):
        table.replace_partitions(["01"], rows((7, "elsewhere", "07")))
    assert_same_rows(table.read(), [(2, "new", "01"), (4, "d", None)])


@pytest.mark.parametrize("is_grouped", [False, True])
def test_replace_partitions_rejects_null_duplicate_or_out_of_partition_keys(
    filled, rows, is_grouped
):
    table = filled(FIXED_PARTITION_SPEC)
    for bad_row, message in [
        ((None, "x", "01"), "'id': None"),
        ((1, "x", None), "in 2 rows"),
        ((7, "x", "07"), "fall in"),
    ]:
        with pytest.raises(RejectedUpdateError, match=message):
            table.replace_partitions(
                ["01", None], rows((1, "new", "01"), bad_row), is_grouped
            )
    assert_same_rows(table.read(), INITIAL_ROWS)
    table.replace_partitions(["01", None], rows((5, None, None)), is_grouped)
    table.replace_partitions(["02"], rows(), is_grouped)
    assert_same_rows(table.read(), [(5, None, None)])


def test_tables_persist_after_catalog_reset(database, filled, rows):
    assert filled(MUTABLE_PARTITION_SPEC).created
    reopened_db = reopen_database(database)
    table = KeyedTable(reopened_db, MUTABLE_PARTITION_SPEC, rows().schema)
    assert (
        not table.created
        and load_table_spec(reopened_db, "things") == MUTABLE_PARTITION_SPEC
    )
    table.merge(rows((1, "new", "01")))
    assert_same_rows(table.read(), [(1, "new", "01"), *INITIAL_ROWS[1:]])
    with pytest.raises(ValueError, match="another key"):
        KeyedTable(
            reopened_db,
            replace(MUTABLE_PARTITION_SPEC, primary_keys=("value",)),
            rows().schema,
        )


def test_running_totals_count_each_run_once(spark, database):
    def make_increments(*values):
        return create_df(
            spark, "id int, month string, row_count bigint, x_sum double", values
        )

    table = RunningTotals(
        database,
        FIXED_PARTITION_SPEC,
        make_increments(),
        {"twice": 2 * col("x_sum")},
        "nightly",
    )
    table.add(
        make_increments((1, "01", 1, None), (2, "01", 1, 1.0), (None, None, 1, 1.0)),
        run=0,
    )
    second_run_rows = [(1, "01", 2, 5.0), (3, "02", 1, None), (None, None, 3, 1.0)]
    table.add(make_increments(second_run_rows[0]), run=1)
    table.add(make_increments(*second_run_rows), run=1)
    with pytest.raises(PySparkException, match="lower number"):
        table.add(make_increments(*second_run_rows), run=0)
    assert_same_rows(
        table.changes(1).select(
            "id", "row_count", "twice", "previous_row_count", "change_type"
        ),
        [
            (1, 3, 10.0, 1, "updated"),
            (2, 1, 2.0, None, "unchanged"),
            (3, 1, None, None, "inserted"),
            (None, 4, 4.0, 1, "updated"),
        ],
    )


def test_batch_writes_are_idempotent(database, rows):
    table = BatchTable(database, "batches", rows().schema, "")
    for batch_id in (0, 1, 1):
        assert_same_rows(
            table.write(rows(INITIAL_ROWS[batch_id]), batch_id),
            [INITIAL_ROWS[batch_id]],
        )
    assert table.read().count() == 2


def test_materialize_replaces_rows_schema_and_comment(spark, database, rows):
    database.materialize("data", rows(*INITIAL_ROWS), "first")
    database.materialize("data", spark.range(1, 10), "second's")
    assert_same_rows(
        spark.table(database.qualified("data")), [(n,) for n in range(1, 10)]
    )
    assert spark.catalog.getTable(database.qualified("data")).description == "second's"
    assert database.materialize("data", spark.range(0), "").count() == 0


def test_failed_rebuild_preserves_previous_table(spark, database):
    failing_df = spark.range(0, 100, 1, 4).selectExpr(
        "if(id < 99, id, raise_error('made to fail')) AS other"
    )
    for size in (10, 20, 30):
        database.materialize("data", spark.range(size), f"{size} rows")
        with pytest.raises(PySparkException, match="made to fail"):
            database.materialize("data", failing_df, "never")
        assert spark.table(database.qualified("data")).count() == size
        assert_same_rows(reopen_database(database).read("data"), zip(range(size)))
        assert database.describe("data")["comment"] == f"{size} rows"


def test_rebuild_can_read_its_own_table_and_is_visible_with_stale_catalog(
    spark, database, monkeypatch
):
    stored_df = database.materialize("data", spark.range(3), "")
    with monkeypatch.context() as patch:
        patch.setattr(Database, "_register", lambda *_: None)
        database.materialize("data", stored_df.selectExpr("id * 2 AS twice"), "")
    assert_same_rows(database.read("data").select("twice"), [(0,), (2,), (4,)])


def test_merge_columns_preserves_other_columns_and_partitions(spark, database, filled):
    table = filled(FIXED_PARTITION_SPEC)
    files_before = list_data_files(database, "things/month=02")
    for _ in range(2):
        table.merge_columns(
            create_df(
                spark, "id int, month string, size int", [(1, "01", 7), (9, "03", 8)]
            )
        )
        stored_df = (
            reopen_database(database)
            .read("things")
            .select("id", "value", "month", "size")
        )
        assert_same_rows(
            stored_df,
            [
                (1, "a", "01", 7),
                *((*row, None) for row in INITIAL_ROWS[1:]),
                (9, None, "03", 8),
            ],
        )
    assert (
        list_data_files(database, "things/month=02") == files_before
        and load_table_spec(database, "things") == MUTABLE_PARTITION_SPEC
    )


def test_externally_created_files_and_tables_are_not_overwritten(spark, database, rows):
    (database.folder / "taken/precious.txt").write_text("keep")
    with pytest.raises(FileExistsError):
        database.materialize("taken", rows(), "")
    assert (database.folder / "taken/precious.txt").read_text() == "keep"

    rows(*INITIAL_ROWS).write.partitionBy("month").saveAsTable(
        database.qualified("foreign")
    )
    with pytest.raises(ValueError):
        database.overwrite_partitions("foreign", rows(INITIAL_ROWS[0]))
    with pytest.raises(ValueError):
        database.materialize("foreign", rows(), "")
    assert database.read("foreign").count() == len(INITIAL_ROWS)


def test_externally_created_table_with_reused_name_is_not_overwritten(spark, database):
    for _ in range(2):
        database.materialize("data", spark.range(3), "")
    external_writer = spark.range(5).write.option(
        "path", (database.folder / "elsewhere").uri
    )
    external_writer.saveAsTable(reopen_database(database).qualified("data"))
    with pytest.raises(ValueError, match="rebuilt whole"):
        database.materialize("data", spark.range(1), "")
    assert database.read("data").count() == 5


def test_materialize_does_not_overwrite_keyed_table(database, filled, rows):
    table = filled(FIXED_PARTITION_SPEC)
    with pytest.raises(ValueError, match="rebuilt whole"):
        database.materialize(FIXED_PARTITION_SPEC.name, rows(), "")
    assert_same_rows(table.read(), INITIAL_ROWS)


def test_names_and_locations_are_validated(spark, database, tmp_path):
    with pytest.raises(ValueError):
        Database(spark, "a; DROP DATABASE b")
    with pytest.raises(ValueError):
        database.materialize("../up", spark.range(1), "")
    with pytest.raises(ValueError, match="already exists"):
        Database(spark, database.name, str(tmp_path / "elsewhere"))


def test_concurrent_appends_lose_no_records(spark, database):
    database.ensure("log", StructType.fromDDL("id bigint"), "")
    with ThreadPoolExecutor(6) as pool:
        list(
            pool.map(
                lambda n: database.append_records("log", spark.range(n, n + 1)),
                range(6),
            )
        )
    assert_same_rows(database.read("log"), [(n,) for n in range(6)])


def test_lock_is_exclusive_and_released_on_error(database):
    with pytest.raises(ZeroDivisionError), database.exclusive("job"):
        with pytest.raises(AlreadyRunningError), database.exclusive("job"):
            pass
        with database.exclusive("other_job"):
            raise ZeroDivisionError
    with database.exclusive("job"):
        pass


def test_lock_lease_is_renewed_while_held(spark, tmp_path):
    folder = StoragePath(spark, str(tmp_path))
    with exclusive(folder, lease_seconds=1.5):
        time.sleep(2)
        with pytest.raises(AlreadyRunningError), exclusive(folder, lease_seconds=1.5):
            pass


def test_stale_lock_files_are_ignored_but_not_deleted(spark, tmp_path):
    folder = StoragePath(spark, str(tmp_path))
    remote_lock_file = tmp_path / "another-host@1@run-1"
    remote_lock_file.touch()
    with pytest.raises(AlreadyRunningError), exclusive(folder):
        pass
    os.utime(remote_lock_file, (0, 0))
    if os.path.isdir("/proc/self"):
        (tmp_path / f"{get_machine_id()}@999999999@run-2").touch()
    with exclusive(folder):
        assert remote_lock_file.exists()


def test_staging_uses_the_configured_folder_and_cleans_up(spark):
    with staging(spark.range(3)) as staged_df:
        first_file = StoragePath(spark, staged_df.inputFiles()[0])
        assert (
            first_file.uri.startswith(get_scratch_root(spark).uri)
            and staged_df.count() == 3
        )
    assert not first_file.exists() and get_scratch_root(spark).exists()


def test_cluster_requires_shared_checkpoint_dir():
    cluster_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_spark)
