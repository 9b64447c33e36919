"""Stored tables commit each batch exactly once, even if the writing job fails or is retried."""

import os
import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, concat, lit, xxhash64

from chalkline.jobs import updates
from chalkline.scratch import (
    get_checkpoint_root,
    materialize_and_clean_up,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from chalkline.sources.results import ResultFolder
from chalkline.sources.schemas import MissingColumnsError
from chalkline.stores import batches, sorted_files
from chalkline.stores.attempts import AttemptLog
from chalkline.stores.batches import BatchLog, KeyedTable
from tests.helpers import create_df, count_scanned_rows, to_sorted_tuples

SCHEMA = "id bigint, value string"


def test_uncommitted_write_is_invisible_and_can_be_retried(
    spark, tmp_path, monkeypatch, caplog
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    log = BatchLog(spark, f"{tmp_path}/log", SCHEMA)
    df = create_df(spark, [(1, "a"), (1, "a")], SCHEMA)
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(batches, "create_marker", raise_interrupt)
        log.append("monday", df)
    assert log.read().count() == 0
    assert [
        log.append(batch_id, df) for batch_id in ("monday", "monday", "tuesday")
    ] == [True, False, True]
    assert "monday" in caplog.text and "skipped" in caplog.text
    assert to_sorted_tuples(log.read()) == [(1, "a")] * 4


def test_reader_sees_batches_committed_after_first_read(spark, tmp_path):
    writer, reader = (BatchLog(spark, str(tmp_path), SCHEMA) for _ in range(2))
    for batch_ids, n_rows in ((["a"], 1), (["b", "c"], 3)):
        for batch_id in batch_ids:
            writer.append(batch_id, create_df(spark, [(1, batch_id)], SCHEMA))
        assert reader.read().count() == n_rows


def test_append_rejects_missing_columns_and_invalid_batch_id(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    with pytest.raises(MissingColumnsError, match="value"):
        log.append("monday", spark.range(1))
    with pytest.raises(ValueError, match="batch id"):
        log.append("../monday", create_df(spark, [], SCHEMA))


def test_upsert_keeps_latest_row_per_key_and_compacts_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batches, "_FAN_IN", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["id"])
    expected = {}
    for version, keys in enumerate([(1, 2, 3), (2,), (4, 2), (5,), (1,)]):
        table.upsert(
            version, create_df(spark, [(key, f"v{version}") for key in keys], SCHEMA)
        )
        expected |= {key: (key, f"v{version}", version) for key in keys}
        assert to_sorted_tuples(table.read()) == sorted(expected.values())
    assert len({os.path.dirname(path) for path in table.read().inputFiles()}) == 2
    assert to_sorted_tuples(
        table.read(matching=create_df(spark, [(3,), (3,), (9,)], "id bigint"))
    ) == [expected[3]]


def test_compaction_limits_directories_read_after_100_batches(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    for batch_id in range(100):
        log.append(batch_id, spark.range(batch_id, batch_id + 1, numPartitions=1))
    df = BatchLog(spark, str(tmp_path), "id bigint").read()
    assert to_sorted_tuples(df) == [(batch_id,) for batch_id in range(100)]
    assert len({os.path.dirname(path) for path in df.inputFiles()}) == 9


@pytest.mark.parametrize("key", ["id", "value"])
def test_key_lookup_scans_small_fraction_of_rows(spark, tmp_path, key):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, [key])
    for version, df in enumerate([spark.range(300_000), spark.range(0, 300_000, 7)]):
        table.upsert(version, df.withColumn("value", concat(lit("student "), "id")))
    lookup_rows = [
        (row_id, f"student {row_id}")
        for row_id in (0, 5, 70_000, 123_456, 299_998, 299_999)
    ]
    result_df = table.read(
        matching=create_df(spark, [*lookup_rows, (300_001, "new")], SCHEMA).select(key)
    )
    assert to_sorted_tuples(result_df) == [
        (*row, int(row[0] % 7 == 0)) for row in lookup_rows
    ]
    assert 0 < count_scanned_rows(result_df) < 0.03 * 300_000


def test_lookup_of_scattered_keys_returns_all_matches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sorted_files, "_WORTH_SKIPPING", 0)
    log = BatchLog(spark, str(tmp_path), "id bigint", "id")
    df = spark.range(9000).withColumn("id", xxhash64("id"))
    log.append(0, df)
    for keys_df in (
        df.where(col("id") % 25 == 0),
        df.where(col("id") % 2 == 0),
        df.limit(0),
    ):
        assert to_sorted_tuples(log.read(matching=keys_df)) == to_sorted_tuples(keys_df)


def test_sequence_numbers_continue_after_empty_batch(spark, awkward, tmp_path):
    log = AttemptLog(spark, str(tmp_path))
    attempts_df = awkward["interactions"].withColumnRenamed("seq", "arrival")
    for batch_id, size in enumerate((2, 0, 3)):
        log.append_in_order(batch_id, attempts_df.limit(size), ["arrival"])
    assert to_sorted_tuples(log.read(), ["seq"]) == [(1,), (2,), (3,), (4,), (5,)]


def test_sequence_numbers_start_at_one_in_empty_log(spark, awkward, tmp_path):
    log = AttemptLog(spark, str(tmp_path))
    log.append_in_order(
        "first",
        awkward["interactions"].withColumnRenamed("seq", "arrival"),
        ["arrival"],
    )
    assert to_sorted_tuples(log.read()) == [
        (seq, *row[1:])
        for seq, row in enumerate(to_sorted_tuples(awkward["interactions"]), 1)
    ]


@pytest.mark.parametrize("job", [updates.upsert_mastery, updates.merge_train_stats])
def test_merge_is_idempotent_and_incremental(spark, awkward_dir, tmp_path, job):
    store_dir = tmp_path / "store"
    incremental_dir = tmp_path / "new tables"
    shutil.copytree(
        awkward_dir,
        incremental_dir,
        ignore=shutil.ignore_patterns("answers.*", "interactions.*"),
    )
    first_result = to_sorted_tuples(job(spark, awkward_dir, str(store_dir), "monday"))
    assert (
        to_sorted_tuples(job(spark, str(incremental_dir), str(store_dir), "monday"))
        == first_result
    )
    changed_rows = [row for row in first_result if row[-1] not in ("kept", 0)]
    assert (
        spark.read.parquet(*map(str, store_dir.glob("*.monday.*"))).count()
        == len(changed_rows)
        < len(first_result)
    )
    assert (
        to_sorted_tuples(job(spark, str(incremental_dir), str(store_dir), "tuesday"))
        != first_result
    )


def test_practice_loop_is_idempotent(spark, awkward_dir, tmp_path):
    args = (spark, awkward_dir, f"{tmp_path}/log", "monday", f"{tmp_path}/out")
    assert to_sorted_tuples(updates.practice_loop(*args)) == to_sorted_tuples(
        updates.practice_loop(*args)
    )


def test_practice_loop_validates_question_bank_columns(spark, awkward, tmp_path):
    awkward["practice_actions"].write.parquet(f"{tmp_path}/practice_actions.parquet")
    awkward["question_bank"].drop("answer").write.parquet(
        f"{tmp_path}/question_bank.parquet"
    )
    with pytest.raises(MissingColumnsError, match="answer"):
        updates.practice_loop(
            spark, str(tmp_path), f"{tmp_path}/log", "monday", f"{tmp_path}/out"
        )


def test_materialize_writes_to_checkpoint_dir(spark):
    root = spark.conf.get("spark.checkpoint.dir")
    assert all(root in path for path in materialize(spark.range(3)).inputFiles())


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_scratch_scope_removes_only_its_own_directories(spark):
    outer_dir = create_scratch_folder(spark, "outside")
    with scratch_scope():
        inner_dir = create_scratch_folder(spark, "inside")
        assert os.path.isdir(inner_dir)
    assert os.path.isdir(outer_dir) and not os.path.exists(inner_dir)


def test_intermediate_tables_are_cleaned_up(spark, awkward_dir, tmp_path):
    root = get_checkpoint_root(spark)
    initial_count = len(os.listdir(root))
    updates.upsert_mastery(spark, awkward_dir, str(tmp_path), "monday")
    assert len(os.listdir(root)) == initial_count
    assert (
        materialize_and_clean_up(
            spark, lambda: materialize(materialize(spark.range(3)))
        ).count()
        == 3
    )
    assert len(os.listdir(root)) == initial_count + 1


def test_result_write_does_not_overwrite_unmanaged_directory(spark, tmp_path):
    (tmp_path / "metrics").mkdir()
    (tmp_path / "metrics" / "mine.txt").write_text("keep me")
    with pytest.raises(FileExistsError):
        ResultFolder(str(tmp_path)).csv("metrics", spark.range(1))
    assert (tmp_path / "metrics" / "mine.txt").exists()


@pytest.mark.parametrize("name", ["", ".", "..", "a/b"])
def test_result_path_must_be_direct_subdirectory(name):
    with pytest.raises(ValueError):
        ResultFolder("results").path(name)
