"""Small test corpora. All words, pages and addresses are synthetic."""

import random
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.sql_specs import sql_for
from tests.support import assert_same_rows, make_df

SYLLABLES = {
    "aa": "ka lo mi nu pe ra si to".split(),
    "bb": "sch ung eit ver ach ölz".split(),
    "cc": "да ко ми ну пе ра".split(),
}


def random_text(seed: int, num_words: int, language: str = "aa") -> str:
    """Generate random text in a synthetic language."""
    rng = random.Random(seed)
    syllable_counts = rng.choices(range(1, 6), k=num_words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=n)) for n in syllable_counts
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a (doc_id, text) DataFrame with sequential IDs starting at 0."""
    return make_df(spark, "doc_id long, text string", enumerate(texts))


def with_clashing_columns(df: DataFrame, names: str) -> DataFrame:
    """Add columns that collide with an operator's internal names, plus one that needs escaping."""
    return df.select(
        "*", *(F.lit("clash").alias(name) for name in [*names.split(), "a.`b"])
    )


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table from a sample directory as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def assert_matches_sql(
    spark: SparkSession, query: Callable, data_dir: str, table: str
) -> None:
    """Assert that a single-table query returns the same columns and rows as its reference SQL."""
    with duckdb.connect() as conn:
        conn.register(table, pq.read_table(Path(data_dir, f"{table}.parquet")))
        expected = conn.sql(sql_for(query))
        actual = query(spark, data_dir)
        assert actual.columns == expected.columns
        assert_same_rows(actual, expected.fetchall())
