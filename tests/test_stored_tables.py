"""Tests for stored tables and scratch storage: interrupted writes, retries and cleanup."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from cartlake.operators import merge
from cartlake.operators.merge import compact, replace_rows_by_key, upsert
from cartlake.session import temporary_settings
from cartlake.sources.scratch import materialize, materialize_result, materialized
from cartlake.sources.table import StoredTable, UnfinishedTableError
from tests.support import assert_same_rows, data_files, make_df

SCHEMA = "key string, version int, part string"
ROWS = [("a", 1, "01"), ("b", 1, "02"), ("c", None, "03")]


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, str(tmp_path / "table"))
    stored_table.write(
        make_df(spark, SCHEMA, ROWS), partition_by="part", origin="first"
    )
    return stored_table


def test_read_preserves_partition_column_type(table):
    assert_same_rows(table.read(), ROWS)


def test_write_overwrites_all_partitions_even_in_dynamic_mode(spark, table):
    with temporary_settings(
        spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
    ):
        table.write(make_df(spark, SCHEMA, ROWS[:1]), partition_by="part")
    assert_same_rows(table.read(), ROWS[:1])


def test_failed_write_leaves_table_uncommitted(spark, table):
    with pytest.raises((Py4JJavaError, PySparkException)):
        table.write(
            spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull()),
            origin="first",
        )
    assert not table.is_current("first")
    with pytest.raises(UnfinishedTableError):
        table.read()


def test_failure_while_deleting_old_files_leaves_table_uncommitted(
    spark, table, monkeypatch
):
    def delete_one_file_and_fail(writer, path):
        Path(path, data_files(path).pop()).unlink()
        raise InterruptedError

    monkeypatch.setattr(DataFrameWriter, "parquet", delete_one_file_and_fail)
    with pytest.raises(InterruptedError):
        table.write(spark.range(1))
    with pytest.raises(UnfinishedTableError):
        table.read()


def test_reads_table_committed_by_external_spark_job(spark, tmp_path):
    make_df(spark, SCHEMA, ROWS).write.parquet(str(tmp_path / "foreign"))
    assert_same_rows(StoredTable(spark, str(tmp_path / "foreign")).read(), ROWS)


def test_is_current_requires_matching_origin_and_all_data_files(table):
    assert table.is_current("first")
    assert not table.is_current("second")
    Path(table.path, data_files(table.path).pop()).unlink()
    assert not table.is_current("first")


def test_upsert_applies_only_newer_versions_and_preserves_other_partitions(
    spark, table
):
    files_before = data_files(table.path)
    changes = [("a", 0, "09"), ("b", 2, "04"), ("c", 0, "03"), ("d", 1, "03")]
    upsert(table, make_df(spark, SCHEMA, changes), "key", ["version"])
    assert_same_rows(table.read(), [ROWS[0], *changes[1:]])
    assert data_files(table.path) == files_before

    compact(table)
    assert_same_rows(table.read_files(), [ROWS[0], *changes[1:]])
    assert table.changes.read().isEmpty()
    assert {file.parent.name for file in files_before & data_files(table.path)} == {
        "part=01"
    }


def test_upsert_does_not_read_base_files(spark, table):
    for file in data_files(table.path):
        Path(table.path, file).write_text("corrupted on purpose")
    for version in (2, 3):
        upsert(
            table, make_df(spark, SCHEMA, [("a", version, "01")]), "key", ["version"]
        )
    assert table.changes.read().count() == 2


def test_upsert_compacts_changes_at_size_threshold(spark, table, monkeypatch):
    monkeypatch.setattr(merge, "COMPACT_AT_BYTES", 0)
    upsert(table, make_df(spark, SCHEMA, [("a", 2, "01")]), "key", ["version"])
    assert_same_rows(table.read_files(), [("a", 2, "01"), *ROWS[1:]])
    assert table.is_current("first")


def test_append_creates_new_version_and_tolerates_truncated_manifest(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "foreign"))
    table = StoredTable(spark, str(tmp_path / "foreign"))
    versions = {table.version()}
    for note in "ab":
        table.append(spark.range(1).withColumn("note", F.lit(note)))
        versions.add(table.version())
        Path(table.path, "_receipt.json").write_text("")
    assert len(versions) == 3
    assert_same_rows(table.read(), [(0, None), (1, None), (0, "a"), (0, "b")])


def test_interrupted_merge_recovers_on_retry(spark, table, monkeypatch):
    def delete_partition_and_fail(self, folders):
        for file in Path(self.path, "part=01").iterdir():
            file.unlink()
        raise InterruptedError

    new_row_df = make_df(spark, SCHEMA, [("d", 1, "01")])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoredTable, "_publish_staged", delete_partition_and_fail)
        replace_rows_by_key(table, new_row_df.select("key"), new_row_df)
    with pytest.raises(UnfinishedTableError):
        table.read()

    replace_rows_by_key(table, new_row_df.select("key"), new_row_df)
    assert_same_rows(table.read(), [*ROWS, ("d", 1, "01")])


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_materialized_removes_only_its_own_scratch_table_on_exit(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_df = materialize(spark.range(2))
    paths_before = set(checkpoint_dir.iterdir())
    with materialized(spark.range(3)) as df:
        assert df.count() == 3
    assert set(checkpoint_dir.iterdir()) == paths_before
    assert existing_df.count() == 2


def test_materialize_result_keeps_output_and_removes_intermediates(spark):
    def double_rows(df, times):
        inner_df = materialize_result(double_rows, df, times - 1) if times > 1 else df
        return materialize(inner_df).union(inner_df)

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    input_df = materialize(spark.range(2))
    paths_before = set(checkpoint_dir.iterdir())
    assert materialize_result(double_rows, input_df, 2).count() == 8
    assert len(set(checkpoint_dir.iterdir()) ^ paths_before) == 1
