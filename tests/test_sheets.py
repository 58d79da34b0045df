"""Reading and profiling delivered sheets. The junk cells and notes here are made up for the tests."""

import csv
import io
import os
import random

import pandas as pd
import pytest

from riskloom import cli
from riskloom.operators import correlation, profiling, sheet_audit
from riskloom.plans import sheets as plans
from riskloom.schema import FEATURES, FIELDS, SHEET_CELLS, with_canonical_names
from riskloom.sources import csv_exports, sheets
from riskloom.sources.tables import read_accounts
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    get_physical_plan,
    make_input_table,
)

HEADER = ["", *map(str.upper, SHEET_CELLS)]

VALID_NUMBERS = {
    " 12 ": 12,
    "+5.": 5,
    "1e3": 1000,
    "-.5": -0.5,
    "7\t": 7,
    "\n8\r\n": 8,
    "25E-1": 2.5,
    "\x0b3\x0c": 3,
}
MALFORMED_NUMBERS = ["1d", "1f", "0x1F", "1,000", "1 2", "１２", "9\xa0", "1e", "4\x00"]
INVALID_NUMBERS = [
    None,
    "",
    " ",
    ".",
    "NaN",
    "inf",
    "-Infinity",
    "1e400",
    *MALFORMED_NUMBERS,
]


def test_parses_only_finite_decimal_numbers(spark):
    cases = [
        *VALID_NUMBERS.items(),
        *((text, None) for text in INVALID_NUMBERS),
        ("1" * 50_000 + "x", None),
    ]
    raw_df = make_input_table(
        spark,
        "sheet_rows",
        [{"line_no": n, "x1": text, "y": "0"} for n, (text, _) in enumerate(cases)],
    )
    parsed = collect_by_key(sheets.parse_customers(raw_df, ["line_no"]), "line_no")
    assert [parsed[n].limit_bal for n in range(len(cases))] == [
        value for _, value in cases
    ]


def test_integers_are_truncated_and_null_on_overflow(spark):
    cases = {
        "-2.9": (-2, -2),
        "2147483647.9": (2147483647, 2147483647),
        "2147483648": (2147483648, None),
        "9007199254740993": (9007199254740993, None),
        "9223372036854775808": (None, None),
        "1e400": (None, None),
    }
    raw_df = make_input_table(
        spark,
        "sheet_rows",
        [{"file_name": text, "id": text, "x5": text, "y": "1.7"} for text in cases],
    )
    parsed = sheets.parse_customers(raw_df, ["file_name"]).collect()
    assert {row.file_name: (row.id, row.age) for row in parsed} == cases
    assert {row.label for row in parsed} == {1}


def test_drops_unlabelled_rows_and_keeps_duplicates(spark):
    records = [{"id": "1", "y": "0"}] * 2 + [
        {"y": "1"},
        {"id": "2"},
        {"x1": "LIMIT_BAL", "y": "DEFAULT"},
    ]
    parsed_df = sheets.parse_customers(make_input_table(spark, "sheet_rows", records))
    assert parsed_df.select("id").orderBy("id").collect() == [(None,), (1,), (1,)]


def test_header_only_sheets_have_empty_profile(spark):
    raw_df = make_input_table(
        spark, "sheet_rows", [{"file_name": "a.csv", "line_no": 1, "x7": "LIMIT_BAL"}]
    )
    assert tuple(sheet_audit.overview(raw_df).first()) == (0, 0, 24, False, None)
    assert [row[1:] for row in sheet_audit.describe_text(raw_df).collect()] == [
        (0, 0, None, 0)
    ] * 24
    assert [tuple(row) for row in sheet_audit.column_dictionary(raw_df).collect()] == [
        ("X7", "LIMIT_BAL", 1)
    ]


def write_csv(path, header, records):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([header, *records])


def test_quoted_line_breaks_and_backslashes_do_not_shift_csv_records(spark, tmp_path):
    notes = [
        'see "above",\nand below',
        "ends in a backslash\\",
        'a\\"b\r\nc,\\',
        "#REF!",
    ]
    records = [[n, note, *range(22), n % 2] for n, note in enumerate(notes)]
    descriptive_header = [
        "ID",
        "LIMIT_BAL",
        *["NAME"] * 22,
        "default payment next month",
    ]
    write_csv(
        tmp_path / "a b+c%é.csv",
        HEADER,
        [descriptive_header, *records[:2], descriptive_header, *records[2:]],
    )
    write_csv(tmp_path / "named.csv", descriptive_header, [[9, 500, *range(22), 1]])

    parsed = collect_by_key(
        sheets.parse_customers(
            csv_exports.read_csv_sheets(spark, str(tmp_path)), ["file_name"]
        ),
        "id",
    )
    expected = {n: ("a b+c%é.csv", None, 21.0, n % 2) for n in range(4)} | {
        9: ("named.csv", 500.0, 21.0, 1)
    }
    assert {
        key: (row.file_name, row.limit_bal, row.pay_amt6, row.label)
        for key, row in parsed.items()
    } == expected


@pytest.fixture(params=[700, 2**27], ids=["in splits", "whole"])
def split_size(spark, request):
    spark.conf.set("spark.sql.files.maxPartitionBytes", request.param)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_unescaped_quotes_and_line_breaks_parse_identically_at_any_split_size(
    spark, cluster_plans, split_size, tmp_path
):
    cells = [
        "plain",
        '5" disk',
        'a "b" c',
        '"x, ""y"""',
        '"two\nlines\\"',
        '"\r\n"',
        '"' + '""\n\n1,"",3\n' * 90 + '"',
    ]
    rng = random.Random(1)
    lines = [
        ",".join([str(n), *rng.choices(cells, k=3), *["1"] * 20, rng.choice(cells[:6])])
        for n in range(40)
    ]
    body = "".join(line + rng.choice(["\n", "\r\n", "\n\n"]) for line in lines)
    (tmp_path / "sheet.csv").write_text(",".join(HEADER) + "\n" + body, newline="")

    actual = (
        csv_exports.read_csv_sheets(spark, str(tmp_path))
        .drop("file_name", "delivered_at")
        .collect()
    )
    records = filter(None, csv.reader(io.StringIO(body, newline="")))
    assert sorted(actual) == [
        (line_no, *record) for line_no, record in enumerate(records, 1)
    ]


def test_unterminated_quoted_field_fails_instead_of_dropping_records(
    spark, split_size, tmp_path
):
    lines = [",".join(HEADER), '1,"cut off' + ",0" * 23, *["2" + ",0" * 24] * 40]
    (tmp_path / "broken.csv").write_text("\n".join(lines))
    with pytest.raises(ValueError, match="broken.csv is never closed"):
        csv_exports.read_csv_sheets(spark, str(tmp_path))


def test_ingest_command_builds_profile_features_and_accounts_for_any_file_name(
    spark, tmp_path
):
    def make_record(customer_id, label):
        return [customer_id, *range(23), label]

    files = {
        "c.csv": [
            make_record(1, 0),
            make_record(2, 1),
            make_record(3, "n/a"),
            make_record("", 1),
        ],
        "_a.csv": [make_record(1, 1), make_record(4, 0), make_record(4, 7)],
        ".b.csv": [make_record(2, 0), make_record(5, 1)],
    }
    exports_dir = tmp_path / "exports"
    output_dir = tmp_path / "output"
    exports_dir.mkdir()
    (exports_dir / "_SUCCESS").touch()
    for day, (name, records) in enumerate(files.items(), 1):
        write_csv(exports_dir / name, HEADER, records)
        os.utime(exports_dir / name, (0, 86_400 * (day % 3)))
    cli.main(["ingest_csv_sheets", str(exports_dir), "--output", str(output_dir)])

    outcomes = {
        row[0]: row[1:]
        for row in spark.read.parquet(str(output_dir / "record_fates")).collect()
    }
    assert outcomes == {
        "c.csv": (4, 1, 1, 1, 0, 1, 1),
        "_a.csv": (3, 0, 0, 1, 1, 1, 1),
        ".b.csv": (2, 0, 0, 1, 0, 1, 1),
    }
    assert sorted(
        row.id
        for row in read_accounts(spark, str(output_dir / "from_sheets")).collect()
    ) == [1, 2, 5]
    assert pd.read_parquet(output_dir / "feature_table").shape == (8, 49)
    assert pd.read_parquet(output_dir / "profile/sheet_overview").n_rows.item() == 9


def test_csv_header_without_label_column_fails(spark, tmp_path):
    write_csv(tmp_path / "good.csv", HEADER, [range(25)])
    write_csv(tmp_path / "short.csv", HEADER[:-1], [range(24), HEADER])
    with pytest.raises(ValueError, match="short.csv"):
        csv_exports.read_csv_sheets(spark, str(tmp_path))


def test_header_is_first_non_blank_line_and_is_validated_before_quotes(
    spark, split_size, tmp_path
):
    header, record = ",".join(HEADER), "2" + ",0" * 24
    (tmp_path / "blank_first.csv").write_text(
        "\n".join(["", "\r", header.replace("Y", '"DEFAULT"'), *[record] * 40])
    )
    (tmp_path / "empty.csv").touch()
    assert csv_exports.read_csv_sheets(spark, str(tmp_path)).count() == 40

    (tmp_path / "late.csv").write_text("\n".join(["Y" + record, header, '1,"cut off']))
    with pytest.raises(ValueError, match="header of late.csv"):
        csv_exports.read_csv_sheets(spark, str(tmp_path))


def test_record_outcomes_count_null_duplicate_and_unlabelled_rows_in_two_scans(
    spark, tmp_path
):
    id_label_pairs = [
        ("1", "0"),
        ("1", "1"),
        (None, "1"),
        ("x", "0"),
        ("2", None),
        (None, None),
        ("3", "2"),
    ]
    records = [
        {"file_name": "a.csv", "line_no": n, "id": key, "y": y}
        for n, (key, y) in enumerate(id_label_pairs)
    ]
    make_input_table(
        spark, "sheet_rows", [*records, {"file_name": "b.csv", "line_no": 1}]
    ).write.parquet(f"{tmp_path}/rows")
    outcomes_df = sheets.record_fates(spark.read.parquet(f"{tmp_path}/rows"))
    assert get_physical_plan(outcomes_df).count("FileScan") == 2
    assert sorted(outcomes_df.collect()) == [
        ("a.csv", 7, 2, 2, 1, 1, 1, 1),
        ("b.csv", 1, 1, 0, 0, 0, 0, 0),
    ]


@pytest.mark.parametrize("labels", [[], [None, "n/a"], ["1", "1", None]])
def test_feature_job_counts_rows_during_write(spark, labels, tmp_path, monkeypatch):
    raw_df = make_input_table(spark, "sheet_rows", [{"y": label} for label in labels])
    raw_df.write.parquet(str(tmp_path / "sheet_rows.parquet"))
    monkeypatch.setattr(
        type(raw_df),
        "count",
        lambda _: pytest.fail("a table was read again to count it"),
    )
    plans.feature_table_build(spark, str(tmp_path), str(tmp_path))
    report = spark.read.parquet(str(tmp_path / "feature_table_report")).first()
    assert (report.input_rows, report.output_rows) == (len(labels), labels.count("1"))


def test_profiles_from_shared_summary_match_standalone_profiles(spark, tmp_path):
    rng = random.Random(3)
    cell_values = [None, "", *map(str, range(9)), "400"]
    records = [
        {column: rng.choice(cell_values) for column in SHEET_CELLS}
        | {"y": rng.choice("01?")}
        for _ in range(60)
    ]
    make_input_table(
        spark, "sheet_rows", [*records, *records[:9], {"y": "5"}]
    ).write.parquet(f"{tmp_path}/sheet_rows.parquet")
    plans.sheet_profile_report(spark, str(tmp_path), str(tmp_path))

    numeric_df = spark.read.parquet(f"{tmp_path}/profile/numeric_cells")
    labelled_df = numeric_df.withColumn("label", numeric_df.label.cast("int")).dropna(
        subset="label"
    )
    indicators_df = profiling.risk_indicators(labelled_df)
    standalone_profiles = {
        "box_stats": profiling.box_stats(indicators_df),
        "stats_by_label": profiling.stats_by_label(indicators_df),
        "label_correlation_rank": correlation.label_correlations(numeric_df, FIELDS),
        "anchor_correlation_rank": correlation.anchor_correlations(
            numeric_df, (*FIELDS, "label"), "limit_bal"
        ),
    }
    for name, expected_df in standalone_profiles.items():
        assert_same_rows(spark.read.parquet(f"{tmp_path}/profile/{name}"), expected_df)


def test_feature_job_fails_without_label_column(spark, tmp_path):
    make_input_table(spark, "sheet_rows", [{"id": "1"}]).drop("y").write.parquet(
        str(tmp_path / "sheet_rows.parquet")
    )
    with pytest.raises(ValueError, match="absent: y"):
        plans.feature_table_build(spark, str(tmp_path))


def test_feature_job_overwrites_table_and_reports_shape(spark, small_data, tmp_path):
    first_run = plans.feature_table_build(spark, small_data, str(tmp_path)).toArrow()
    assert_same_rows(
        plans.feature_table_build(spark, small_data, str(tmp_path)), first_run
    )
    report = spark.read.parquet(str(tmp_path / "feature_table_report")).first()
    assert report[1:] == (25, len(first_run), 49, list(FEATURES))


def test_profile_counts_unlabelled_rows_except_in_per_label_tables(
    spark, small_data, tmp_path
):
    label_profile = collect_by_key(
        plans.sheet_profile_report(spark, small_data, str(tmp_path)), "code"
    )["Y"]
    tables = {
        path.name: pd.read_parquet(path) for path in (tmp_path / "profile").iterdir()
    }
    assert (
        label_profile.n_missing > 0
        and tables["sheet_overview"].n_rows.item() == label_profile.n_rows
    )
    assert (
        tables["class_distribution"].n.sum()
        == label_profile.n_rows - label_profile.n_missing
    )
    expected_counts = {
        "correlation_matrix": 576,
        "label_correlation_rank": 23,
        "box_stats": 6,
        "density_by_label": 200,
    }
    assert {name: len(tables[name]) for name in expected_counts} == expected_counts


def test_column_codes_and_headers_map_to_canonical_names(spark):
    headers = (
        "Unnamed: 0",
        "LIMIT_BAL",
        "X6",
        "x30",
        "other",
        "default payment next month",
    )
    sheet_df = spark.range(1).selectExpr(*(f"1 AS `{header}`" for header in headers))
    assert with_canonical_names(sheet_df).columns == [
        "id",
        "limit_bal",
        "pay_0",
        "ever_severe_delq",
        "other",
        "label",
    ]


def test_read_accounts_accepts_column_codes_and_requires_label(spark, tmp_path):
    coded_df = spark.range(1).selectExpr("7 AS ID", "500 AS X1", "2.0D AS X6", "1 AS Y")
    coded_df.write.parquet(str(tmp_path / "coded/card_accounts.parquet"))
    account = read_accounts(spark, str(tmp_path / "coded")).first()
    assert (
        account.id,
        account.limit_bal,
        account.pay_0,
        account.age,
        account.label,
    ) == (7, 500, 2, None, 1)

    coded_df.drop("Y").write.parquet(str(tmp_path / "unlabelled/card_accounts.parquet"))
    with pytest.raises(ValueError, match="absent: label"):
        read_accounts(spark, str(tmp_path / "unlabelled"))
