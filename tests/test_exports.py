"""Tests that CSV exports are read losslessly and malformed input raises an error."""

import csv
import gzip
import io
import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from cartlake.session import temporary_settings
from cartlake.sources import csv_blocks
from cartlake.sources.exports import read_export, write_export
from cartlake.sources.lake import RawFolder
from cartlake.sources.schemas import SCHEMAS, SOURCE_SCHEMAS
from tests import awkward
from tests.support import assert_same_rows, final_plan, make_df, padded, write_csv

SELLER_HEADER = ",".join(SCHEMAS["sellers"].names)
SPARK_ERRORS = (Py4JJavaError, PySparkException)


@pytest.fixture(params=[1, 13], ids=["whole", "in blocks"])
def any_cut(spark, request):
    """Configure Spark to read files whole, or split an export of any size into about 13 blocks."""
    settings = {
        "spark.sql.files.minPartitionNum": str(request.param),
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with temporary_settings(spark, settings):
        yield


def adversarial_reviews(count: int) -> list[tuple]:
    """Generate synthetic reviews from character sequences likely to break a CSV parser."""
    rng = random.Random(3)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        "\t",
        " ",
        "#",
        "é",
        "😀",
        "null",
        "a",
    ]
    tokens += ["\n\n", "\0", "\ufeff", "\u2028"]

    def make_text() -> str:
        return "".join(rng.choices(tokens, k=rng.randint(1, 12)))

    return padded(
        "reviews",
        [(f"r{n}", "o1", n % 5, make_text(), make_text()) for n in range(count)],
    )


@pytest.mark.parametrize("name", SOURCE_SCHEMAS)
def test_round_trip(spark, tmp_path, name):
    path = str(tmp_path / name)
    rows = awkward.TABLES[name]
    write_export(make_df(spark, name, rows).repartition(3), path)
    assert_same_rows(read_export(spark, path, SCHEMAS[name]), padded(name, rows))


def test_round_trip_with_adversarial_text(spark, tmp_path, any_cut):
    path = str(tmp_path / "reviews")
    reviews = adversarial_reviews(3000)
    write_export(make_df(spark, "reviews", reviews).coalesce(1), path)
    assert_same_rows(read_export(spark, path, SCHEMAS["reviews"]), reviews)


def test_reads_external_files_with_different_line_endings(spark, tmp_path, any_cut):
    reviews = adversarial_reviews(600) + padded("reviews", awkward.REVIEWS)
    write_csv(tmp_path / "a.csv", "reviews", reviews[:200], "\n")
    write_csv(tmp_path / "b.csv", "reviews", reviews[200:], "\r\n")
    write_csv(tmp_path / "header only.csv", "reviews", [], "\r\n")
    (tmp_path / "empty.csv").touch()
    assert_same_rows(read_export(spark, str(tmp_path), SCHEMAS["reviews"]), reviews)


def test_only_empty_strings_become_null(spark, tmp_path, any_cut):
    content = f'\ufeff{SELLER_HEADER}\ns1,00042,"",  \n\n{SELLER_HEADER}'
    (tmp_path / "sellers.csv").write_text(content, encoding="utf-8")
    sellers = read_export(spark, str(tmp_path), SCHEMAS["sellers"])
    assert_same_rows(sellers, [("s1", "00042", None, "  "), SCHEMAS["sellers"].names])


def test_columns_are_resolved_from_each_file_header(spark, tmp_path, any_cut):
    (tmp_path / "a.csv").write_text(f"{SELLER_HEADER}\ns1,01,vale,AA\n")
    header = 'seller_state,"a, b",seller_city,"seller_id",seller_zip_code_prefix'
    (tmp_path / "b.csv").write_text(f'{header}\r\nBB,"left\nout",serra,s2,02\r\n')
    sellers = read_export(spark, str(tmp_path), SCHEMAS["sellers"])
    assert_same_rows(sellers, [("s1", "01", "vale", "AA"), ("s2", "02", "serra", "BB")])


def test_quote_inside_unquoted_field_is_literal(spark, tmp_path, any_cut):
    rng = random.Random(4)
    fields = ['d"oeste', 'x""', "plain", '"a\nb"', '",""\n"",\r\n"', '"\n"', '"c"']
    content = "".join(",".join(rng.choices(fields, k=4)) + "\n" for _ in range(400))
    (tmp_path / "sellers.csv").write_text(f"{SELLER_HEADER}\n{content}")
    sellers = read_export(spark, str(tmp_path), SCHEMAS["sellers"])
    assert_same_rows(sellers, csv.reader(io.StringIO(content, newline="")))


@pytest.mark.parametrize(
    "record",
    [
        "o1,first,boleto,1,2.5",
        "o1,1,boleto",
        'o1,1,"bo"leto,1,2',
        'o1,1,"open,1,2\no2,1,a,1,2',
    ],
)
def test_malformed_record_raises(spark, tmp_path, record, any_cut):
    (tmp_path / "payments.csv").write_text(
        f"{','.join(SCHEMAS['payments'].names)}\n{record}\n"
    )
    with pytest.raises(SPARK_ERRORS, match="malformed .*payments.csv"):
        read_export(spark, str(tmp_path), SCHEMAS["payments"]).collect()


def test_unclosed_quote_raises_without_buffering_whole_file(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_blocks, "MAX_RECORD_BYTES", 1000)
    (tmp_path / "sellers.csv").write_text(
        f'{SELLER_HEADER}\n"' + "s1,01,vale,AA\n" * 50_000
    )
    with pytest.raises(PySparkException, match="ValueError: malformed record"):
        read_export(spark, str(tmp_path), SCHEMAS["sellers"]).collect()


def test_missing_header_column_raises_before_reading_records(spark, tmp_path):
    write_csv(tmp_path / "a.csv", "sellers", awkward.SELLERS)
    (tmp_path / "b.csv").write_text(SELLER_HEADER.replace("seller_city", "Seller_City"))
    with pytest.raises(ValueError, match="b.csv lacks seller_city"):
        read_export(spark, str(tmp_path), SCHEMAS["sellers"])


def test_single_line_records_are_neither_shuffled_nor_sent_to_python(
    spark, tmp_path, any_cut
):
    write_csv(
        tmp_path / "sellers.csv", "sellers", [("s1", "01", 'a "b", c', "AA")] * 100
    )
    plan = final_plan(read_export(spark, str(tmp_path), SCHEMAS["sellers"]))
    assert "hashpartitioning" not in plan and "Arrow" not in plan


def test_reads_gzip_compressed_export(spark, tmp_path):
    csv_path = tmp_path / "reviews.csv"
    gz_path = tmp_path / "reviews.csv.gz"
    write_csv(csv_path, "reviews", adversarial_reviews(50), "\r\n")
    gz_path.write_bytes(gzip.compress(csv_path.read_bytes()))
    assert_same_rows(
        read_export(spark, str(gz_path), SCHEMAS["reviews"]), adversarial_reviews(50)
    )


def test_discovers_tables_by_name_or_pattern_and_ignores_unrelated_files(
    spark, tmp_path
):
    write_csv(tmp_path / "shop_sellers [2024].csv", "sellers", awkward.SELLERS[:2])
    write_csv(tmp_path / "sellers" / "part-0", "sellers", awkward.SELLERS[2:])
    for ignored_path in (
        "sellers.csv.bak",
        "sellers.csv~",
        "old_sellers/a.csv",
        "._sellers.csv",
    ):
        write_csv(tmp_path / ignored_path, "sellers", awkward.SELLERS)
    write_csv(tmp_path / "names.csv", "translation", awkward.TRANSLATION)
    raw = RawFolder(spark, str(tmp_path), {"translation": "names.csv"})

    assert_same_rows(raw.read("sellers"), awkward.SELLERS)
    assert_same_rows(raw.read("translation"), awkward.TRANSLATION)
    with pytest.raises(FileNotFoundError):
        raw.read("orders")
