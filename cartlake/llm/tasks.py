"""Helpers for running Python functions over Arrow batches on executors, in size-bounded chunks."""

import io
import os
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

import cartlake
from cartlake.sources import files
from cartlake.sources.scratch import make_scratch_folder

Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)

CHUNK_BYTES = 2 << 20
TEXT_COLUMN = "_text"
_PASSTHROUGH = "_kept"


@cache
def ship_library(spark: SparkSession) -> None:
    """Make this package importable on executors that do not have it installed."""
    sc = spark.sparkContext
    package_dir = Path(cartlake.__file__).parent
    if sc.master.partition("[")[0] == "local":
        paths = (str(package_dir.parent), sc.environment.get("PYTHONPATH"))
        sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
    elif (
        package_dir.is_dir()
    ):  # Otherwise it is a zip file already distributed by spark-submit.
        with zipfile.ZipFile(archive := io.BytesIO(), "w") as zip_file:
            for module in package_dir.rglob("*.py"):
                zip_file.writestr(
                    str(module.relative_to(package_dir.parent)), module.read_bytes()
                )
        folder = files.qualify_path(spark, make_scratch_folder(spark, "code"))
        files.write_bytes(
            spark, path := f"{folder}/{Path(folder).name}.zip", archive.getvalue()
        )
        sc.addPyFile(path)


def utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def decoded(texts: pa.Array) -> list[str]:
    """Decode UTF-8 values to strings, replacing invalid bytes with U+FFFD."""
    return [text.decode(errors="replace") for text in texts.to_pylist()]


@contextmanager
def returning_memory() -> Iterator[None]:
    """Release unused memory to the operating system when the context exits.

    Spark reuses Python workers, so each would otherwise retain its peak memory in all later stages.
    Inside the context Arrow shares NumPy's allocator, so each can reuse memory freed by the other.
    """
    default_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(default_pool)
        default_pool.release_unused()
        system_pool.release_unused()


def map_batches(
    rows: DataFrame,
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[Mapping[str, Any]]],
    schema: StructType | str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields mappings of column names to lists or arrays."""
    ship_library(rows.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with returning_memory():
            for columns in function(batch for batch in batches if batch.num_rows):
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return rows.mapInArrow(process_partition, spark_schema)


def map_texts(
    rows: DataFrame,
    text: Column | str,
    function: Callable[[pa.RecordBatch], Mapping[str, Any]],
    new_columns_ddl: str,
    keep: Sequence[str],
    input_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the `keep` columns plus the columns computed by `function`, one row per input row.

    `function` receives chunks of about `CHUNK_BYTES` of whole texts, as UTF-8 in `TEXT_COLUMN`,
    along with `input_cols`. Its output must match `new_columns_ddl`, and replaces any `keep` column
    of the same name. A text column that is also in `keep` is sent to Python only once.
    """
    new_schema = StructType.fromDDL(new_columns_ddl)
    passthrough = F.struct(
        *(
            _quote_identifier(name)
            for name in keep
            if name.lower() not in new_schema.names
        )
    )
    projected = rows.select(
        passthrough.alias(_PASSTHROUGH), utf8(text).alias(TEXT_COLUMN), *input_cols
    )
    passthrough_types = {
        field.name: field.dataType for field in projected.schema[_PASSTHROUGH].dataType
    }
    is_passthrough = (
        isinstance(text, str) and passthrough_types.get(text) == StringType()
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[Mapping[str, Any]]:
        chunks = (
            _iter_chunks_with_text_column(batches, text)
            if is_passthrough
            else iter_text_chunks(batches)
        )
        return (
            {_PASSTHROUGH: chunk[_PASSTHROUGH], **function(chunk)} for chunk in chunks
        )

    udf_input = projected.drop(TEXT_COLUMN) if is_passthrough else projected
    mapped = map_batches(
        udf_input,
        process_partition,
        StructType([projected.schema[_PASSTHROUGH], *new_schema]),
    )
    return mapped.select(f"{_PASSTHROUGH}.*", *new_schema.names)


def iter_text_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `CHUNK_BYTES` in `TEXT_COLUMN`."""
    for batch in batches:
        yield from split_by_size(batch, pc.binary_length(batch[TEXT_COLUMN]))


def split_by_size(rows: Rows, sizes: pa.Array) -> Iterator[Rows]:
    """Split an array or batch where the cumulative row size crosses a multiple of `CHUNK_BYTES`."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes.to_numpy()) // CHUNK_BYTES)) + 1
    return (rows[start:end] for start, end in pairwise([0, *boundaries, len(rows)]))


def get_offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n + 1 zero-based offsets and concatenated bytes of n string or binary values."""
    _, offsets, data = (values := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def _iter_chunks_with_text_column(
    batches: Iterator[pa.RecordBatch], name: str
) -> Iterator[pa.RecordBatch]:
    """Like `iter_text_chunks`, but derive `TEXT_COLUMN` from the passthrough column `name`."""
    for batch in batches:
        for chunk in split_by_size(
            batch, pc.binary_length(batch[_PASSTHROUGH].field(name)).fill_null(0)
        ):
            texts = chunk[_PASSTHROUGH].field(name).cast(pa.binary())
            yield chunk.append_column(TEXT_COLUMN, texts.fill_null(b""))


def _quote_identifier(name: str) -> str:
    """Quote a column name so that Spark treats dots and backticks literally."""
    return "`" + name.replace("`", "``") + "`"
