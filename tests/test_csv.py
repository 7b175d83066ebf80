"""Tests for CSV file and record parsing. Records are synthetic and many are deliberately invalid."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import col, explode, lit

from martwright import open_layer
from martwright.functions.csv_fields import MALFORMED_QUOTES, parse_field
from martwright.plans.load import load_raw_layer
from martwright.plans.stage import read_review_csv, stage_csv_files
from martwright.schema import (
    CATEGORIES,
    CSV_RECORDS,
    INTEGER,
    MONEY,
    PAYMENTS,
    RAW_TABLES,
    REVIEWS,
    SELLERS,
    TIMESTAMP_NTZ,
)
from martwright.session import run_concurrently
from martwright.sources import csv_files
from martwright.sources.csv_files import read_typed_csv, write_csv
from martwright.sources.staging import read_staged
from tests.deliveries import EDGE_CASE_TEXTS, csv_record
from tests.support import (
    assert_rows,
    at,
    parametrize_deliveries,
    session_settings,
    write_delivery,
)

LONG_TEXT = 'so "very" long,\n' * 20_000

FIELDS = {
    INTEGER: {
        "007": 7,
        "+1": 1,
        "-2147483648": -(2**31),
        **dict.fromkeys(["2147483648", "1.0", " 1", "1\n", "", "1e1", "٣"]),
    },
    MONEY: {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        ".5": Decimal("0.50"),
        "5.": Decimal("5.00"),
        "99999999.994": Decimal("99999999.99"),
        "0." + "4" * 60: Decimal("0.44"),
        **dict.fromkeys(["99999999.995", "9" * 60, "1e2", "1,5", ".", "NaN", ""]),
    },
    TIMESTAMP_NTZ: {
        "2024-02-29 23:59:59": at("2024-02-29 23:59:59"),
        "2023-03-12 00:30:00": at("2023-03-12 00:30:00"),
        **dict.fromkeys(
            ["2023-02-29 00:00:00", "2023-01-01 24:00:00", "2023-01-01 00:00:60"]
        ),
        **dict.fromkeys(["2023-01-01", "2023-1-1 00:00:00", "0000-01-01 00:00:00"]),
    },
}


@pytest.mark.parametrize("data_type", FIELDS, ids=str)
def test_parse_field_enforces_strict_formats(spark, data_type):
    input_df = spark.range(1).select(
        explode(lit(list(FIELDS[data_type]))).alias("text")
    )
    parsed_df = input_df.select("text", parse_field(col("text"), data_type))
    assert dict(parsed_df.collect()) == FIELDS[data_type]


@parametrize_deliveries("sample", "messy", "empty")
def test_csv_round_trip_preserves_values(spark, source, tmp_path):
    for table in RAW_TABLES:
        staged_df = read_staged(spark, source, table)
        path = str(tmp_path / table.name)
        write_csv(staged_df, path)
        assert_rows(read_typed_csv(spark, path, table.struct), staged_df.collect())


@pytest.mark.parametrize(
    "breaks", ["", "\r", "\r\n"], ids=["one line", "returns", "line feeds"]
)
def test_edge_case_text_round_trips_in_any_column(spark, tmp_path, breaks):
    all_texts = [
        *EDGE_CASE_TEXTS,
        "\n",
        "\r",
        "\r\r",
        ",",
        "\x00",
        "\x01",
        "\ufeffmark",
        "a",
        "b",
    ]
    texts = [
        None,
        *(text for text in all_texts if set(text) & set("\r\n") <= set(breaks)),
    ]
    rows = [(a, b) for a in texts for b in texts]
    input_df = spark.createDataFrame(rows, "a string, b string")
    write_csv(input_df, str(tmp_path / "texts"))
    assert_rows(read_typed_csv(spark, str(tmp_path / "texts"), input_df.schema), rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_reads_records_spanning_partition_boundaries(spark, tmp_path, line_end):
    rows = [(a, b) for a in EDGE_CASE_TEXTS for b in EDGE_CASE_TEXTS]
    rows.insert(100, (LONG_TEXT, "\n\n"))
    file = tmp_path / "names.csv"
    file.write_bytes(
        line_end.join(map(csv_record, [("a long\nheader", "b"), *rows])).encode()
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        assert_rows(read_typed_csv(spark, str(file), CATEGORIES.struct), rows)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
def test_fields_map_to_schema_by_position(spark, tmp_path, line_end):
    file = tmp_path / "sellers.csv"
    file.write_bytes(
        line_end.join(["w,x,y,z", 's1,01234,"",', "s2,,a\\,AA", ""]).encode()
    )
    sellers_df = read_typed_csv(spark, str(file), SELLERS.struct)
    assert_rows(sellers_df, [("s1", "01234", "", None), ("s2", None, "a\\", "AA")])


BAD_RECORDS = {
    "o,1,card,1,1.00,extra": "wrong_field_count",
    "o,1,card": "wrong_field_count",
    "": "wrong_field_count",
    "   ": "wrong_field_count",
    "o,one,card,1,1": "wrong_type:payment_sequential",
    'o,"",card,1,1': "wrong_type:payment_sequential",
    'o,1,"two\nlines",1,one': "wrong_type:payment_value",
    'o,1,"ca"rd,1,1': MALFORMED_QUOTES,
    'o,1,x"y"z,1,1': MALFORMED_QUOTES,
    '"o" ,1,card,1,1': MALFORMED_QUOTES,
    'o,1,5" disk\nlost line\n7" disk,1,1': MALFORMED_QUOTES,
    'o,1,"never closed,1,1': MALFORMED_QUOTES,
    'o,1,"closed\nbad"ly,1,1': MALFORMED_QUOTES,
    "o,1,bare\rreturn,1,1": MALFORMED_QUOTES,
}


@pytest.mark.parametrize(
    "kind", ["card", '"gift\ncard"'], ids=["one line", "two lines"]
)
def test_malformed_record_raises_with_file_and_line_number(spark, tmp_path, kind):
    valid_record = f"o,1,{kind},1,1.00\n"
    prefix = f"a,b,c,d,e\n{valid_record * 30}"
    error_line = prefix.count("\n") + 1
    cases = [
        (f"{prefix}{record}\n{valid_record}", error_line, reason)
        for record, reason in BAD_RECORDS.items()
    ]
    cases += [
        (f"\n{prefix}", 1, "wrong_field_count"),
        (prefix.replace("\n", "\r"), 1, MALFORMED_QUOTES),
    ]

    def check_case(index):
        text, line, reason = cases[index]
        file = tmp_path / f"{index}.csv"
        file.write_bytes(text.encode())
        with pytest.raises(ValueError, match=f"/{index}.csv, line {line}: {reason}$"):
            read_typed_csv(spark, str(file), PAYMENTS.struct)

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 200}):
        run_concurrently(spark, check_case, range(len(cases)))


@pytest.mark.parametrize(
    ("text", "most"), [("two\nlines", 2), ("holds\na,record\nitself", 600)]
)
def test_only_lines_near_multiline_record_are_shuffled(
    spark, tmp_path, monkeypatch, text, most
):
    rows = [(f"k{n}", text if n == 5000 else "one line") for n in range(10_000)]
    file = tmp_path / "names.csv"
    file.write_text("\n".join(map(csv_record, [("a", "b"), *rows])))
    shuffled_counts = []
    original_rejoined = csv_files._rejoined

    def rejoined_spy(lines):
        shuffled_counts.append(lines.count())
        return original_rejoined(lines)

    monkeypatch.setattr(csv_files, "_rejoined", rejoined_spy)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 10_000}):
        assert_rows(read_typed_csv(spark, str(file), CATEGORIES.struct), rows)
    assert 0 < sum(shuffled_counts) <= most


def write_csv_delivery(directory, files):
    records = [
        (file_name, table, record_no, text)
        for (file_name, table), texts in files.items()
        for record_no, text in enumerate(["any header", *texts], 1)
    ]
    return write_delivery(
        directory, {CSV_RECORDS: [(n, *row) for n, row in enumerate(records)]}
    )


def test_rejected_file_stages_no_rows(spark, tmp_path, target):
    invalid_records = {
        "s3,1,town": "wrong_field_count",
        "s3,123456,town,AA": "too_long:seller_zip_code_prefix",
        's3,1,to"wn,AA': "stray_or_unclosed_quote",
        's3,1,town,"AA': "stray_or_unclosed_quote",
    }
    source = write_csv_delivery(
        tmp_path / "delivery",
        {
            ("good.csv", "sellers_stg"): ['s1,00042,"",', 's1,00042,"",'],
            ("bad.csv", "sellers_stg"): ["s2,1,town,AA", *invalid_records],
            ("bare.csv", "orders_stg"): [],
            ("lost.csv", "elsewhere"): ["x"],
        },
    )
    assert_rows(
        stage_csv_files(spark, source, target),
        [
            ("good.csv", "sellers_stg", 2, 0, None, True, 2, 2),
            ("bad.csv", "sellers_stg", 5, 4, 3, False, 0, 0),
            ("bare.csv", "orders_stg", 0, 0, None, True, 0, 0),
            ("lost.csv", "elsewhere", 1, 1, 2, False, 0, 0),
        ],
    )
    staging_layer = open_layer(spark, target, "staging")
    assert_rows(staging_layer.read("sellers_stg"), [("s1", "00042", "", None)] * 2)
    rejected_df = staging_layer.read("rejected_records").select("record_text", "reason")
    assert dict(rejected_df.collect()) == {**invalid_records, "x": "unknown_table"}

    report_df = load_raw_layer(spark, f"{target}/staging", target)
    assert_rows(report_df.filter("staged_rows > 0"), [("sellers", 2, 1, 0, 0, 1)])


def test_read_review_csv_preserves_text_and_rejects_invalid_record(
    spark, tmp_path, target
):
    texts = [None, *EDGE_CASE_TEXTS, LONG_TEXT]
    records = [csv_record((None, "o1", 10, None, text, None, None)) for text in texts]
    records.append("r,o,x,,,,")
    source = write_csv_delivery(
        tmp_path / "delivery", {("r.csv", REVIEWS.staging_name): records}
    )
    reviews_df = read_review_csv(spark, source, target)
    assert_rows(
        reviews_df.select("record_no", "review_comment_message"), enumerate(texts, 2)
    )
    rejected_df = open_layer(spark, target, "staging").read("rejected_review_records")
    assert_rows(rejected_df.select("reason"), [("wrong_type:review_score",)])


def test_gzip_round_trip_preserves_rows(spark, tmp_path):
    rows = list(enumerate([*EDGE_CASE_TEXTS, LONG_TEXT]))
    input_df = spark.createDataFrame(rows, "number int, text string")
    write_csv(input_df, str(tmp_path / "texts"), gzip=True)
    assert {file.suffix for file in (tmp_path / "texts").glob("part-*")} == {".gz"}
    assert_rows(read_typed_csv(spark, str(tmp_path / "texts"), input_df.schema), rows)
