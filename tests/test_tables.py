"""Tests for warehouse tables, shared storage directories and session configuration."""

from datetime import date
from threading import Barrier
from types import SimpleNamespace

import pytest

from meterhouse import folders, session
from meterhouse.loading.compaction import compact
from meterhouse.operators.merge import MergeAudit, insert_new_rows, upsert
from meterhouse.session import (
    run_concurrently,
    configure_shuffle_partitions,
    create_small_dataframe,
    tune_session,
)
from meterhouse.sources.dataset import Dataset
from meterhouse.tables import Table
from tests.builders import (
    Stop,
    collect_multiset,
    list_data_files,
    clear_catalog,
    local_path,
    stop,
    values,
)

SCHEMA = "id int, note string, day date"
MONDAY = date(2020, 1, 6)
TUESDAY = date(2020, 1, 7)
ROWS = [(1, "a", MONDAY), (2, "b", MONDAY), (3, "c", TUESDAY), (None, "d", None)]


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table("notes", partition_by=["day"])
    table.replace(create_small_dataframe(spark, ROWS, SCHEMA))
    return table


def test_replace_overwrites_rows_and_schema(spark, warehouse, table):
    assert collect_multiset(warehouse.table("notes").replace(spark.range(2))) == {
        (0,): 1,
        (1,): 1,
    }


def failing_rows(spark):
    return spark.range(9, numPartitions=3).selectExpr(
        "if(id < 8, id, raise_error('No')) AS id"
    )


def test_replace_preserves_existing_rows_on_write_failure(spark, warehouse, table):
    original_files = list_data_files(table)
    with pytest.raises(Exception, match="USER_RAISED"):
        warehouse.table("notes").replace(failing_rows(spark))
    assert set(collect_multiset(table.read())) == set(ROWS)
    clear_catalog(warehouse)
    assert set(collect_multiset(table.read())) == set(ROWS)
    assert set(local_path(warehouse.folder).rglob("*.parquet")) == original_files


def test_replace_preserves_existing_rows_on_failure_before_swap(
    warehouse, table, monkeypatch
):
    for expected in (ROWS, ROWS[1:3]):
        with monkeypatch.context() as patch, pytest.raises(Stop):
            patch.setattr(Table, "unregister", stop)
            table.replace(table.read().limit(1))
        clear_catalog(warehouse)
        assert (set(collect_multiset(table.read())), table.row_count()) == (
            set(expected),
            len(expected),
        )
        table.replace(table.read().filter("id > 1"))


def test_failed_initial_replace_creates_no_table(spark, warehouse):
    table = warehouse.table("never")
    with pytest.raises(Exception, match="USER_RAISED"):
        table.replace(failing_rows(spark))
    assert not table.exists()
    table.ensure(spark.range(1).schema)
    assert table.row_count() == 0


def test_ensure_preserves_rows_from_previous_session(spark, warehouse, table):
    schema = table.read().schema
    clear_catalog(warehouse)
    table.ensure(schema)
    assert set(collect_multiset(table.read())) == set(ROWS)


def test_append_matches_columns_by_name_and_keeps_duplicates(spark, table):
    assert table.append(
        create_small_dataframe(spark, ROWS, SCHEMA).select("day", "note", "id")
    ) == len(ROWS)
    assert collect_multiset(table.read()) == dict.fromkeys(ROWS, 2)


def test_table_reports_schema_and_partitioning(table):
    expected_columns = {(1, "id", "int"), (2, "note", "string"), (3, "day", "date")}
    assert set(collect_multiset(table.describe())) == expected_columns
    assert "PARTITIONED BY (day)" in table.definition()


@pytest.mark.parametrize("name", ["", "..", "a/b", "a.b", "_hidden"])
def test_unsafe_table_name_is_rejected(warehouse, name):
    with pytest.raises(ValueError, match="Invalid name"):
        warehouse.table(name)


def test_replace_refuses_to_overwrite_non_table_directory(spark, warehouse):
    unrelated_file = local_path(warehouse.folder) / "letters" / "first.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.touch()
    with pytest.raises(ValueError, match="Refusing"):
        warehouse.table("letters").replace(spark.range(1))
    assert unrelated_file.exists()


def test_reading_missing_table_raises(warehouse):
    with pytest.raises(ValueError, match="no table"):
        warehouse.read("absent")


def test_insert_new_rows_keeps_batch_duplicates_and_is_null_safe(spark, table):
    batch = [
        (None, "known", MONDAY),
        (1, "known", None),
        (4, "new", None),
        (4, "new", None),
    ]
    batch = create_small_dataframe(spark, batch, SCHEMA)
    assert insert_new_rows(table, batch, ["id"]) == MergeAudit(4, 2, 6)
    assert insert_new_rows(table, batch, ["id"]) == MergeAudit(6, 0, 6)
    assert values(table.read(), "note") == ["a", "b", "c", "d", "new", "new"]


def test_merge_recovers_from_partial_commit(spark, warehouse, table, monkeypatch):
    def move_one_file_then_fail(_spark, source, target):
        file = next(local_path(source).rglob("*.parquet"))
        stop(file.rename(local_path(target) / file.relative_to(local_path(source))))

    batch_df = create_small_dataframe(
        spark, [(4, "new", MONDAY), (4, "new", TUESDAY)], SCHEMA
    )
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(folders, "move_data_files", move_one_file_then_fail)
        insert_new_rows(table, batch_df, ["id"])
    clear_catalog(warehouse)
    assert insert_new_rows(table, batch_df, ["id"]) == MergeAudit(6, 0, 6)
    assert values(table.read().filter("id = 4"), "day") == [MONDAY, TUESDAY]


def test_upsert_of_new_and_unchanged_rows_rewrites_no_files(spark, table):
    original_files = list_data_files(table)
    upsert(
        table, create_small_dataframe(spark, [*ROWS, (5, "e", MONDAY)], SCHEMA), ["id"]
    )
    assert values(table.read(), "note") == ["a", "b", "c", "d", "e"]
    assert original_files < list_data_files(table)


def test_compaction_rewrites_only_fragmented_partitions_and_recovers_from_failure(
    spark, table, monkeypatch
):
    for _ in range(2):
        table.append(create_small_dataframe(spark, [ROWS[0], ROWS[3]], SCHEMA))
    original_rows = collect_multiset(table.read())
    tuesday_files = {f for f in list_data_files(table) if str(TUESDAY) in str(f)}
    assert values(compact(table, target_bytes=1), "files_after") == [1, 3, 3]
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Table, "_overwrite", stop)
        compact(table)
    table.append(create_small_dataframe(spark, [ROWS[3]], SCHEMA))

    report = collect_multiset(compact(table), "day", "files_before", "files_after")
    assert set(report) == {(MONDAY, 1, 1), (TUESDAY, 1, 1), (None, 2, 1)}
    assert collect_multiset(table.read()) == {**original_rows, ROWS[3]: 4}
    assert tuesday_files < list_data_files(table) and len(list_data_files(table)) == 3


def test_upsert_does_not_rewrite_unaffected_partitions(spark, table):
    unaffected_partition = local_path(table.location) / f"day={TUESDAY}"
    original_files = set(unaffected_partition.iterdir())
    upsert(
        table,
        create_small_dataframe(spark, [(1, "A", MONDAY), (None, "D", None)], SCHEMA),
        ["id"],
    )
    assert values(table.read(), "note") == ["A", "D", "b", "c"]
    assert set(unaffected_partition.iterdir()) == original_files


def test_interrupted_upsert_loses_no_rows(spark, warehouse, table, monkeypatch):
    def delete_partition_files_then_fail(*_args, **_kwargs):
        for file in (local_path(table.location) / f"day={MONDAY}").iterdir():
            file.unlink()
        raise Stop

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Table, "_overwrite", delete_partition_files_then_fail)
        upsert(table, create_small_dataframe(spark, [(1, "A", MONDAY)], SCHEMA), ["id"])

    clear_catalog(warehouse)
    upsert(table, create_small_dataframe(spark, [(5, "e", MONDAY)], SCHEMA), ["id"])
    assert values(table.read(), "note") == ["A", "b", "c", "d", "e"]


def test_scratch_folder_is_under_checkpoint_dir_and_removed_on_error(spark):
    with pytest.raises(Stop), folders.scratch_folder(spark, "test") as scratch_dir:
        assert local_path(scratch_dir).parent == local_path(
            spark.conf.get("spark.checkpoint.dir")
        )
        raise Stop
    assert not folders.exists(spark, scratch_dir)


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_tune_session_preserves_explicit_config(spark):
    new_session = spark.newSession()
    new_session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    assert (
        tune_session(new_session).conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin")
        == "false"
    )
    assert new_session.conf.get("spark.sql.codegen.hugeMethodLimit") == "8000"


def test_shuffle_partitions_are_sized_per_job_unless_set_explicitly(spark):
    conf = (new_session := spark.newSession()).conf
    conf.unset(session.SHUFFLE_PARTITIONS_SETTING)
    cores = spark.sparkContext.defaultParallelism
    for input_bytes, expected_partitions in ((1, cores), (1 << 40, 16384), (1, cores)):
        configure_shuffle_partitions(
            new_session, lambda input_bytes=input_bytes: input_bytes
        )
        assert conf.get(session.SHUFFLE_PARTITIONS_SETTING) == str(expected_partitions)
    conf.set(session.SHUFFLE_PARTITIONS_SETTING, 777)
    configure_shuffle_partitions(new_session, lambda: 1 << 40)
    assert conf.get(session.SHUFFLE_PARTITIONS_SETTING) == "777"


def test_shuffle_partitions_scale_with_input_table_size(spark, datasets, monkeypatch):
    monkeypatch.setattr(session, "PARQUET_BYTES_PER_SHUFFLE_PARTITION", 1)
    dataset = Dataset(spark.newSession(), datasets["awkward"])
    dataset.spark.conf.unset(session.SHUFFLE_PARTITIONS_SETTING)
    for table_name in ("trip_file_lines", "product_responses"):
        input_bytes = local_path(dataset.path(table_name)).stat().st_size
        dataset.read("taxi_zone_lookup")
        assert dataset.spark.conf.get(session.SHUFFLE_PARTITIONS_SETTING) == str(
            input_bytes
        )


def test_concurrent_jobs_do_not_share_local_properties(spark):
    service_names = ["green", "yellow"]
    spark_context = spark.sparkContext
    barrier = Barrier(len(service_names), timeout=60)

    def job(service_name):
        spark_context.setLocalProperty("service", service_name)
        barrier.wait()
        return spark_context.getLocalProperty("service")

    assert run_concurrently(spark, job, service_names) == service_names
