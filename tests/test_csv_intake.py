"""Tests for CSV validation, loading and type inference. The malformed records are synthetic."""

import csv
import io
from collections import Counter

from cartlake.jobs import csv_intake, queries
from cartlake.sources.lake import Lake
from tests.awkward import at
from tests.support import assert_same_rows, expected_rows, make_df, write_file

LONG_TEXT = 'a "b",\r\n' * 20_000
LONG_FIELD = '"' + LONG_TEXT.replace('"', '""') + '"'

CASES = [
    ("loaded", "payments", 'o1,-007,"a,""b""",,10.50'),
    ("loaded", "payments", " ,2147483647,\\,,"),
    ("loaded", "geolocation", '01001,-23,"-46.5","",AA'),
    ("loaded", "reviews", f"r1,o1,5,,{LONG_FIELD},2024-02-29 23:59:59,"),
    ("bad_shape", "payments", None),
    ("bad_shape", "payments", ""),
    ("bad_shape", "sellers", "s1,01001,vale,AA"),
    ("bad_shape", "payments", "o1,1,boleto,1"),
    ("bad_shape", "payments", "o1,1,boleto,1,10,50"),
    ("bad_shape", "payments", 'o1,1,"boleto,1,2'),
    ("bad_shape", "payments", 'o1,1,bo"leto,1,2'),
    ("bad_shape", "payments", 'o1,1,"bo"leto,1,2'),
    ("bad_shape", "payments", 'o1,1, "boleto",1,2'),
    ("bad_value", "payments", "o1,2147483648,boleto,1,2"),
    ("bad_value", "payments", "o1, 1,boleto,1,2"),
    ("bad_value", "payments", "o1,+1,boleto,1,2"),
    ("bad_value", "payments", 'o1,"1\n",boleto,1,2'),
    ("bad_value", "payments", 'o1,1,boleto,1,"10,50"'),
    ("bad_value", "payments", "o1,1,boleto,1,1e3"),
    ("bad_value", "payments", ",1,boleto,1,2."),
    ("bad_value", "reviews", "r1,o1,5,,,2023-02-29 00:00:00,"),
    ("bad_value", "reviews", "r1,o1,5,,,2024-01-01 24:00:00,"),
    ("bad_value", "reviews", "r1,o1,5,,,2024-01-01,"),
    ("missing_key", "reviews", 'r1,"",5,,,,'),
    ("missing_key", "geolocation", ",1.5,2.5,vale,AA"),
]
RECORDS = [
    (record_id, "day.csv", table, text)
    for record_id, (_, table, text) in enumerate(CASES)
]


def test_validation_assigns_first_matching_verdict(spark):
    validated_df = csv_intake.validate_records(make_df(spark, "csv_records", RECORDS))
    expected = [(record_id, verdict) for record_id, (verdict, _, _) in enumerate(CASES)]
    assert_same_rows(validated_df.select("record_id", "verdict"), expected)


def test_records_are_stored_exactly_once_across_feed_appends_and_rewrites(
    spark, tmp_path
):
    feed_dir = tmp_path / "raw_csv_records.parquet"
    lake = Lake(spark, str(tmp_path / "store"))
    batches = [
        {"monday": RECORDS[::2]},
        {"tuesday": RECORDS[1::2]},
        {"monday": RECORDS[:3], "tuesday": RECORDS[3:]},
    ]
    for new_files in batches:
        for name, records in new_files.items():
            write_file(feed_dir / name, "csv_records", records)
        queries.csv_load_quarantine(spark, str(tmp_path), str(tmp_path / "store"))

    loaded = {
        "payments": [
            ("o1", -7, 'a,"b"', None, 10.5, 0),
            (" ", 2147483647, "\\", None, None, 1),
        ],
        "geolocation": [("01001", -23.0, -46.5, None, "AA", 2)],
        "reviews": [
            ("r1", "o1", 5, None, LONG_TEXT, at("2024-02-29 23:59:59"), None, 3)
        ],
    }
    for name, rows in loaded.items():
        assert_same_rows(lake.bronze.read(f"delivered_{name}"), rows)
    rejected = [
        (*record, case[0])
        for record, case in zip(RECORDS, CASES)
        if case[0] != "loaded"
    ]
    assert_same_rows(lake.quarantine.read("records"), rejected)


def test_parsed_fields_match_stdlib_csv_reader(spark, medium_dir):
    texts = dict(
        expected_rows("SELECT record_id, record_text FROM raw_csv_records", medium_dir)
    )
    validated_rows = queries.csv_load_quarantine(spark, medium_dir).collect()

    assert sorted(row.record_id for row in validated_rows) == sorted(texts)
    well_formed = [row for row in validated_rows if row.verdict != "bad_shape"]
    for row in well_formed:
        (fields,) = csv.reader(
            io.StringIO(texts[row.record_id], newline=""), strict=True
        )
        assert row.fields == [field or None for field in fields]

    record_counts = Counter(row.table_name for row in well_formed)
    for table, _, *type_counts, _ in queries.csv_type_inference(
        spark, medium_dir
    ).collect():
        assert sum(type_counts) == record_counts[table]


def test_infers_narrowest_type_that_fits_all_column_values(spark):
    texts = [
        "007,1,1,,2024-01-01 00:00:00,2024-01-01 00:00:00,1",
        f"-1,2147483648,{'9' * 19},,,2024-02-30 00:00:00,2024-01-01 00:00:00",
        "too,short",
    ]
    records_df = make_df(
        spark, "csv_records", [(1, "day.csv", "reviews", text) for text in texts]
    )
    expected = [
        ("review_id", 0, 2, 0, 0, 0, "int"),
        ("order_id", 0, 1, 1, 0, 0, "double"),
        ("review_score", 0, 1, 0, 0, 1, "string"),
        ("review_comment_title", 2, 0, 0, 0, 0, "string"),
        ("review_comment_message", 1, 0, 0, 1, 0, "timestamp"),
        ("review_creation_date", 0, 0, 0, 1, 1, "string"),
        ("review_answer_timestamp", 0, 1, 0, 1, 0, "string"),
    ]
    assert_same_rows(csv_intake.infer_types(records_df).drop("table_name"), expected)
