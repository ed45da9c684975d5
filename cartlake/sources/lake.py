"""Table storage locations: lake layers, the raw CSV folder and Parquet snapshots."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from cartlake.sources import files
from cartlake.sources.exports import read_export
from cartlake.sources.schemas import SCHEMAS, SOURCE_SCHEMAS
from cartlake.sources.table import StoredTable

_METADATA_COLUMNS = ("record_id", "updated_at", "update_id", "month_year")
_CSV_SUFFIX_GLOB = ".{csv,CSV}{,.gz,.bz2,.zst}"


class TableSource(Protocol):
    """A collection of named tables that a job can read."""

    spark: SparkSession

    def path(self, name: str) -> str:
        """Return the path or glob of the table's files."""

    def read(self, name: str) -> DataFrame:
        """Read the table as a DataFrame."""

    def version(self, name: str) -> str:
        """Return a version token that changes whenever the table does."""


@dataclass(frozen=True)
class RawFolder:
    """A folder of CSV exports.

    A table consists of the CSV files whose names contain the table's name and all files in the
    subfolder of exactly that name, unless `patterns` overrides this with a file name or glob.
    """

    spark: SparkSession
    folder: str
    patterns: Mapping[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        pattern = self.patterns.get(name, f"{{*{name}*{_CSV_SUFFIX_GLOB},{name}/*}}")
        return f"{self.folder}/{pattern}"

    def read(self, name: str) -> DataFrame:
        return read_export(self.spark, self.path(name), SCHEMAS[name])

    def version(self, name: str) -> str:
        return files.fingerprint(self.spark, self.path(name))


@dataclass(frozen=True)
class Snapshot:
    """A folder of Parquet exports named `raw_<table>.parquet`."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/raw_{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def version(self, name: str) -> str:
        return files.fingerprint(self.spark, self.path(name))


@dataclass(frozen=True)
class Layer:
    """A folder of stored tables."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def version(self, name: str) -> str:
        return self.table(name).version()

    def read_all(self, names: Iterable[str]) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in names}


class BronzeLayer(Layer):
    """The bronze layer, which drops ingestion metadata columns when reading source tables."""

    def read(self, name: str) -> DataFrame:
        df = super().read(name)
        return df.drop(*_METADATA_COLUMNS) if name in SOURCE_SCHEMAS else df


class Lake:
    """A lake's folder layout: raw exports, three layers, reports, quarantine and job state."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        raw_patterns: Mapping[str, str] | None = None,
    ) -> None:
        self.raw = RawFolder(spark, f"{folder}/0_raw", raw_patterns or {})
        self.bronze = BronzeLayer(spark, f"{folder}/1_bronze")
        self.silver = Layer(spark, f"{folder}/2_silver")
        self.gold = Layer(spark, f"{folder}/3_gold")
        self.reports = Layer(spark, f"{folder}/reports")
        self.quarantine = Layer(spark, f"{folder}/quarantine")
        self.state = Layer(spark, f"{folder}/state")
