"""Tests for reading and writing CSV. The malformed lines and edge-case strings are synthetic."""

import random
from datetime import date, datetime

import pytest

from starmart.model import INPUT_ORDER
from starmart.plans.cleaning import CsvOptions, clean_csv_paths, clean_history
from starmart.plans.importing import import_csv_paths, profile_import
from starmart.session import default_settings
from starmart.sources import csv_files, csv_lines
from tests.awkward import INF, NAN
from tests.compare import assert_rows, create_df


def test_arbitrary_strings_round_trip(spark, tmp_path):
    rng = random.Random(7)
    tokens = ['""', "\r\n", *'",\\\n\r \t#aé😀\ufeff\0']
    rows = [
        tuple("".join(rng.choices(tokens, k=k)) for k in (1, 2, 4, 7))
        for _ in range(3000)
    ]
    schema = "a string, b string, c string, d string"
    path = str(tmp_path / "out")
    csv_files.write_csv(create_df(spark, schema, rows), path)
    assert_rows(csv_files.read_written_csv(spark, path, schema), rows)


def test_export_writes_header_iso_dates_and_empty_missing_values(spark, tmp_path):
    schema = "card bigint, amt double, day date, note string"
    path = tmp_path / "out"
    rows = [(2**63 - 1, -INF, date(2020, 2, 29), "NA"), (None, NAN, None, "")]
    csv_files.write_csv(create_df(spark, schema, rows).coalesce(1), str(path))
    [file] = path.glob("*.csv")
    assert (
        file.read_text()
        == f"card,amt,day,note\n{2**63 - 1},-Infinity,2020-02-29,NA\n,,,\n"
    )
    assert_rows(
        csv_files.read_written_csv(spark, str(path), schema), [rows[0], (None,) * 4]
    )


def test_explicit_types_match_by_name_and_others_are_inferred(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text(
        ',at,note,amt,zip\n0,2020-03-08 02:30:00," a,""b""",1,007\n1,,NA,2.5,010\n'
    )
    df = csv_files.read_csv(spark, str(path), {"zip": "string"}, missing=["NA"])
    expected_types = ["bigint", "timestamp_ntz", "string", "double", "string"]
    assert df.dtypes == list(zip(["_c0", "at", "note", "amt", "zip"], expected_types))
    timestamp = datetime(2020, 3, 8, 2, 30)
    assert_rows(df, [(0, timestamp, ' a,"b"', 1.0, "007"), (1, None, None, 2.5, "010")])


@pytest.mark.parametrize("suffix", ["", "/*.csv"])
def test_directory_and_glob_reads_use_per_file_headers(spark, tmp_path, suffix):
    (tmp_path / "a [1].csv").write_text("merchant,category\nAcme,food\nZed,toys\n")
    (tmp_path / "b%20.csv").write_text("\ncategory,amt,merchant\ntravel,2.5,Kiosk\n")
    (tmp_path / "c.csv").write_text("merchant,category\nCafé,food\n")
    (tmp_path / "d.csv").write_text("")
    df = csv_files.read_csv(spark, f"{tmp_path}{suffix}", position="place")
    assert df.orderBy("place").select("merchant", "category", "amt").collect() == [
        ("Acme", "food", None),
        ("Zed", "toys", None),
        ("Kiosk", "travel", 2.5),
        ("Café", "food", None),
    ]


@pytest.mark.parametrize(
    "types", [None, {"amt": "double", "dob": "date", "card": "bigint"}]
)
def test_null_markers_apply_to_numeric_and_date_columns(spark, tmp_path, types):
    (tmp_path / "in.csv").write_text(
        f"amt,dob,card\nNA,2000-02-29,?\n1.5,NA,{2**63 - 1}\n"
    )
    df = csv_files.read_csv(spark, str(tmp_path), types, missing=["NA", "?"])
    assert_rows(df, [(None, date(2000, 2, 29), None), (1.5, None, 2**63 - 1)])


def test_read_csv_fails_fast_on_malformed_value(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text("day\nyesterday\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        csv_files.read_csv(spark, str(path), {"day": "date"}).collect()


def test_preserves_line_order_across_input_splits(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text("n\n" + "".join(f"{n}\n" for n in range(5000)))
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        df = csv_files.read_csv(spark, str(path), position="place")
        assert df.rdd.getNumPartitions() > 10
        assert [row.n for row in df.orderBy("place").collect()] == list(range(5000))
        lines_df = csv_lines.read_lines(spark, [str(path)]).select(
            "line_id", "raw_line"
        )
        assert_rows(lines_df, [(1, "n"), *[(n + 2, str(n)) for n in range(5000)]])


def test_split_fields_handles_very_long_lines(spark):
    lines_df = create_df(
        spark, "line string", [('"' + 'x""' * 100_000 + '"',), ('"",' * 100_000,)]
    )
    fields_df = lines_df.select(csv_lines.split_fields("line").alias("fields"))
    assert_rows(
        fields_df.selectExpr("size(fields)", "len(fields[0])"),
        [(1, 200_000), (100_001, 0)],
    )


def test_cleans_files_in_input_order_using_per_file_headers(spark, tmp_path):
    first_path = tmp_path / "z.csv"
    second_path = tmp_path / "a.csv"
    output_path = str(tmp_path / "out")
    first_path.write_text(
        ',trans_num,amt,channel\n0,t1,1.5,web\n\n1,t2,oops,web\n2,"t3,3\n3,t4\n'
    )
    second_path.write_bytes(b"\xef\xbb\xbfamt,trans_num,AMT\r\n9,t1,a\r\n2,t2,b\r\n")
    clean_csv_paths(spark, [str(second_path)], output_path)

    cleaned_df = clean_csv_paths(
        spark, [str(first_path), str(second_path)], output_path
    )

    valid_df = cleaned_df.select("trans_num", "amt", "extra_columns", "line_id")
    assert_rows(
        valid_df, [("t1", 1.5, [("channel", "web")], 2), ("t2", 2.0, [("AMT", "b")], 3)]
    )
    rejected_df = spark.read.parquet(f"{output_path}/rejected")
    assert_rows(
        rejected_df.selectExpr(
            "right(file_name, 5)", "line_id", "raw_line", "reason", "bad_columns"
        ),
        [
            ("z.csv", 4, "1,t2,oops,web", "bad_value", "amt"),
            ("z.csv", 5, '2,"t3,3', "quoting", None),
            ("z.csv", 6, "3,t4", "field_count", None),
        ],
    )


def test_output_schema_is_independent_of_unknown_column_count(spark, tmp_path):
    schemas = []
    for column_count in (3, 300):
        names, path = (
            ",".join(f"c{n}" for n in range(column_count)),
            tmp_path / f"{column_count}.csv",
        )
        path.write_text(f"trans_num,{names}\nt1,{names}\n")
        cleaned_df = clean_csv_paths(spark, [str(path)], str(tmp_path / "out"))
        assert cleaned_df.first().extra_columns == {
            name: name for name in names.split(",")
        }
        schemas.append(cleaned_df.schema)
    assert schemas[0] == schemas[1]


@pytest.fixture
def untidy_folder(tmp_path):
    (tmp_path / "in").mkdir()
    header = ",trans_num,amt,id"
    (tmp_path / "in/1.csv").write_text(
        f'{header}\n0,t1,-0,0.5\n{header}\n1,"t2\n2,t3,?,?\n'
    )
    (tmp_path / "in/2.csv").write_text(
        f"AMT,id,amt,trans_num,a.b\nNA,{10**17},0.0,t1,\n"
    )
    return str(tmp_path / "in")


def test_imports_directory_with_unknown_schema_in_order(spark, tmp_path, untidy_folder):
    imported_df = import_csv_paths(
        spark, [untidy_folder], str(tmp_path / "out"), missing=["?"]
    )
    assert [row.trans_num for row in imported_df.orderBy(*INPUT_ORDER).collect()] == [
        "t1",
        "t3",
        "t1",
    ]
    assert_rows(
        profile_import(imported_df),
        [
            (1, "", "bigint", 2, 1, 2),
            (2, "trans_num", "string", 3, 0, 2),
            (3, "amt", "double", 2, 1, 1),
            (4, "id", "string", 2, 1, 2),
            (5, "AMT", "string", 1, 2, 1),
            (6, "a.b", "string", 0, 3, 0),
        ],
    )
    rejected_df = spark.read.parquet(str(tmp_path / "out/rejected"))
    assert_rows(
        rejected_df.selectExpr("right(file_name, 5)", "line_id", "reason"),
        [("1.csv", 3, "repeated_header"), ("1.csv", 4, "quoting")],
    )


def test_clean_history_quarantines_malformed_lines(spark, tmp_path, untidy_folder):
    options = CsvOptions(missing=("?",), set_aside=str(tmp_path / "aside"))
    cleaned_df = clean_history(spark, [untidy_folder], str(tmp_path / "out"), options)
    valid_df = cleaned_df.selectExpr("trans_num", "amt", "extra_columns['id']")
    assert_rows(valid_df, [("t1", 0.0, "0.5"), ("t3", None, None)])
    assert_rows(
        spark.read.parquet(options.set_aside).select("input", "line_id"),
        [(1, 3), (1, 4)],
    )
