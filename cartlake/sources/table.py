"""A Parquet table with a commit protocol that detects incomplete writes."""

import logging
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from cartlake.operators.versions import apply_upserts
from cartlake.sources import files
from cartlake.sources.bucketing import Buckets

_log = logging.getLogger(__name__)

_COMMIT_MARKERS = ("_SUCCESS", "_spark_metadata")
_PARTITION_VALUE = re.compile(r"[0-9A-Za-z-]+")


class UnfinishedTableError(RuntimeError):
    """The table is missing, or the job that wrote it did not finish."""


@dataclass(frozen=True)
class StoredTable:
    """A directory of plain Parquet files, committed by writing a manifest (`_receipt.json`) last.

    The manifest stores the schema, size, origin (lineage) and a write ID that is regenerated on
    every change. Downstream tables record that ID to detect changes without listing files.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str

    def write(
        self, df: DataFrame, partition_by: str | None = None, origin: str = ""
    ) -> None:
        """Overwrite the table. `origin` identifies the inputs the data was derived from."""
        self._void_receipt()
        _overwrite_writer(df, partition_by).parquet(self.path)
        self._write_receipt(df.schema, origin=origin, partition_by=partition_by)
        _log.info("wrote %s", self.path)

    def write_bucketed(
        self, df: DataFrame, bucket_spec: Buckets, origin: str = ""
    ) -> None:
        """Like `write`, but bucketed so that joins on the bucket key avoid a shuffle."""
        self._void_receipt()
        bucket_spec.write(df, self.path)
        self._write_receipt(df.schema, origin=origin, buckets=bucket_spec)
        _log.info("wrote %s in %d buckets", self.path, bucket_spec.files)

    def append(self, df: DataFrame) -> None:
        """Append to an unpartitioned table, or create it. New columns are null in existing rows.

        Not atomic: the caller must be able to tell which rows an interrupted append wrote.
        """
        if self._is_foreign():
            self._write_receipt(self.read_files().schema)
        if not self.exists():
            self.write(df)
            return
        fields = {field.name: field for field in [*self._schema(), *df.schema]}
        self._amend(
            write_id=uuid4().hex, schema=StructType([*fields.values()]).jsonValue()
        )
        # A unique attempt ID stops the committer from picking up a killed job's leftover output.
        attempt_options = {"mapreduce.job.application.attempt.id": uuid4().int % 2**31}
        _compressed_writer(df).options(**attempt_options).parquet(
            self.path, mode="append"
        )
        self._amend(size=self.size())
        _log.info("added to %s", self.path)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append idempotently by creating or overwriting the partition for `batch_id`."""
        _overwrite_writer(df).parquet(f"{self.path}/batch={batch_id}")
        if self.exists():
            self._amend(write_id=uuid4().hex)
        else:
            self._write_receipt(df.schema)
        _log.info("wrote batch %d of %s", batch_id, self.path)

    def add_changes(
        self, changes: DataFrame, key: str, version_cols: Sequence[str]
    ) -> None:
        """Append upserts to the change log without scanning the table. They are merged on read."""
        self._amend(write_id=uuid4().hex, merge_by=[key, version_cols])
        self.changes.append(changes)

    @property
    def changes(self) -> "StoredTable":
        """The change log of upserts not yet compacted into the base files."""
        return StoredTable(self.spark, f"{self.path}/_changes")

    def merge_by(self) -> tuple[str, list[str]] | None:
        """Return the merge key and version columns, or None if there are no pending changes."""
        return self._receipt().get("merge_by") if self.changes.exists() else None

    def clear_changes(self) -> None:
        """Truncate the change log. Call only after compacting it into the base files."""
        self._amend(merge_by=None)
        self.changes.write(self.read_files().limit(0))

    def read(self) -> DataFrame:
        """Read the table with any pending changes applied."""
        base_df = self.read_files()
        merge_by = self.merge_by()
        return (
            apply_upserts(base_df, self.changes.read(), *merge_by)
            if merge_by
            else base_df
        )

    def read_files(self) -> DataFrame:
        """Read only the base files. Externally written tables need a Spark commit marker."""
        manifest = self._receipt()
        if not manifest and self._is_foreign():
            return self.spark.read.parquet(self.path)
        if not manifest or self._pending_partitions():
            raise UnfinishedTableError(
                f"{self.path} is missing or unfinished; run its job again"
            )
        schema = StructType.fromJson(manifest["schema"])
        if "buckets" in manifest:
            return Buckets(*manifest["buckets"]).read(self.spark, self.path, schema)
        return self.spark.read.schema(schema).parquet(self.path).select(schema.names)

    def exists(self) -> bool:
        """Return whether a `write` to this table has been committed."""
        return bool(self._receipt())

    def columns(self) -> list[str]:
        """Return the column names, or an empty list if the table is missing or incomplete."""
        if self.exists():
            return self._schema().names
        return self.read_files().columns if self._is_foreign() else []

    def version(self) -> str:
        """Return a version identifier that changes whenever the data changes."""
        return self._receipt().get("write_id") or files.fingerprint(
            self.spark, self.path
        )

    def origin(self) -> str | None:
        """Return the identifier of the table's inputs, or None if the table does not exist."""
        return self._receipt().get("origin")

    def record_origin(self, origin: str) -> None:
        """Mark the existing data as up to date with `origin` without rewriting it."""
        self._amend(origin=origin)

    def is_current(self, origin: str) -> bool:
        """Return whether the table was committed from `origin` and its size is unchanged."""
        manifest = self._receipt()
        return manifest.get("origin") == origin and manifest.get("size") == self.size()

    def size(self) -> int:
        """Return the size in bytes, excluding the manifest, change log and staging directory."""
        excluded = (self._receipt_path, self.changes.path, f"{self.path}/_staged")
        return files.size(self.spark, self.path) - sum(
            files.size(self.spark, p) for p in excluded
        )

    def applied(self) -> set[str]:
        """Return the feed parts applied since the last full overwrite."""
        return set(self._receipt().get("applied", []))

    def record_applied(self, parts: Iterable[str]) -> None:
        """Mark feed parts as applied so that later runs can skip them."""
        self._amend(applied=sorted(self.applied().union(parts)))

    def partition_column(self) -> str:
        """Return the name of the partition column."""
        column = self._receipt().get("partition_by")
        if not column:
            raise ValueError(f"{self.path} is not a finished, partitioned table")
        return column

    def replace_partitions(
        self, partition_values: Sequence[str], df: DataFrame
    ) -> None:
        """Overwrite the given partitions with `df`, leaving the others unchanged.

        Spark's partition overwrite is not atomic, and `df` usually derives from the partitions
        being replaced. The data is therefore staged first so `recover` can retry the overwrite.
        """
        column = self.partition_column()
        partition_dirs = [
            _partition_folder(column, value) for value in partition_values
        ]
        _overwrite_writer(df, column).parquet(self._staged_path)
        self._amend(write_id=uuid4().hex)
        files.write_json(self.spark, self._pending_path, partition_dirs)
        self.recover()

    def recover(self) -> None:
        """Complete the last staged partition overwrite if it is still pending."""
        if partition_dirs := self._pending_partitions():
            self._publish_staged(partition_dirs)
            self._amend(size=self.size())
            files.write_json(self.spark, self._pending_path, [])
            # Nothing is pending now, so clear the staged data to reclaim storage.
            _overwrite_writer(self.spark.range(0)).parquet(self._staged_path)
            _log.info("replaced %d partitions of %s", len(partition_dirs), self.path)

    def _publish_staged(self, partition_dirs: Sequence[str]) -> None:
        column = self.partition_column()
        staged_df = self.spark.read.schema(self._schema()).parquet(self._staged_path)
        writer = (
            _compressed_writer(staged_df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy(column).parquet(self.path)
        # Dynamic overwrite skips partitions with no new rows, so truncate those explicitly.
        for dirname in partition_dirs:
            if not files.exists(self.spark, f"{self._staged_path}/{dirname}"):
                _overwrite_writer(staged_df.drop(column).limit(0)).parquet(
                    f"{self.path}/{dirname}"
                )

    def _is_foreign(self) -> bool:
        markers_exist = (
            files.exists(self.spark, f"{self.path}/{name}") for name in _COMMIT_MARKERS
        )
        return any(markers_exist) and not files.exists(self.spark, self._receipt_path)

    def _void_receipt(self) -> None:
        # Spark deletes old files one by one and may be interrupted before it deletes the manifest.
        if self.exists():
            files.write_json(self.spark, self._receipt_path, {})

    def _write_receipt(self, schema: StructType, **metadata: object) -> None:
        manifest = {
            "schema": schema.jsonValue(),
            "write_id": uuid4().hex,
            "size": self.size(),
        }
        files.write_json(self.spark, self._receipt_path, manifest | metadata)

    def _amend(self, **metadata: object) -> None:
        if not (manifest := self._receipt()):
            raise UnfinishedTableError(
                f"{self.path} is missing or unfinished; run its job again"
            )
        # Write the backup and the primary in sequence so a crash can corrupt at most one.
        for path in (self._spare_receipt_path, self._receipt_path):
            files.write_json(self.spark, path, manifest | metadata)

    def _schema(self) -> StructType:
        return StructType.fromJson(self._receipt()["schema"])

    def _receipt(self) -> dict:
        manifest = files.read_json(self.spark, self._receipt_path)
        if manifest is None:
            manifest = files.read_json(self.spark, self._spare_receipt_path)
        return manifest or {}

    def _pending_partitions(self) -> list[str]:
        return files.read_json(self.spark, self._pending_path) or []

    @property
    def _receipt_path(self) -> str:
        return f"{self.path}/_receipt.json"

    @property
    def _spare_receipt_path(self) -> str:
        return f"{self.path}/_staged/receipt.json"

    @property
    def _pending_path(self) -> str:
        return f"{self.path}/_staged/partitions.json"

    @property
    def _staged_path(self) -> str:
        return f"{self.path}/_staged/rows"


def table_codec(spark: SparkSession) -> str:
    """Return the session's Parquet codec, or zstd since Snappy compresses string IDs poorly."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def _compressed_writer(df: DataFrame) -> DataFrameWriter:
    return df.write.option("compression", table_codec(df.sparkSession))


def _partition_folder(column: str, value: str) -> str:
    if not _PARTITION_VALUE.fullmatch(value or ""):
        raise ValueError(
            f"a value of {column} must be a plain folder name, not {value!r}"
        )
    return f"{column}={value}"


def _overwrite_writer(
    df: DataFrame, partition_by: str | None = None
) -> DataFrameWriter:
    if not partition_by:
        return _compressed_writer(df).mode("overwrite")
    # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    writer = _compressed_writer(df.hint("rebalance", partition_by)).partitionBy(
        partition_by
    )
    return writer.mode("overwrite").option("partitionOverwriteMode", "static")
