from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from starmart.errors import MissingColumnError, ReconciliationError
from starmart.model import INPUT_ORDER
from starmart.plans import cleaning, star, validation
from tests.compare import assert_rows
from tests.examples import write_history


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("star")


@pytest.fixture(scope="module")
def history(folder):
    return write_history(folder)


@pytest.fixture(scope="module")
def exported(spark, folder, history):
    cleaning.clean_history(spark, history, str(folder / "cleaned"))
    return star.export_star(spark, str(folder / "cleaned"), str(folder / "export"))


def test_dimension_keys_and_attributes_come_from_first_occurrence(exported):
    merchants = [(1, "Zed, Inc", "travel"), (2, "Acme", "food"), (3, "Acme", "travel")]
    assert_rows(exported.merchant, [*merchants, (4, None, "food")])
    assert_rows(
        exported.customer.select("customer_id", "cc_num", "street"),
        [(1, 900, "9 New St"), (2, 100, "1 Oak St"), (3, None, "3 Elm St")],
    )


def test_date_dimension_covers_full_years_of_deduplicated_rows(exported):
    date_range_df = exported.date.agg(
        count("*"), F.min("full_date"), F.max("full_date")
    )
    assert_rows(date_range_df, [(1096, date(2019, 1, 1), date(2021, 12, 31))])


def test_facts_have_dimension_keys_and_time_of_day(exported):
    assert_rows(
        exported.transactions.select(*star.FACT_COLUMNS[:5]),
        [
            ("t1", 1, 1, 20201231, "23:59:59"),
            ("t2", 2, 2, 20210101, "00:00:00"),
            ("t3", 1, 3, 20200229, "12:00:00"),
            ("t4", 1, 2, 20191230, "07:05:09"),
            ("t5", 3, 4, 20200308, "02:30:00"),
            ("t6", 3, 4, 20200704, "10:00:00"),
        ],
    )


def test_exports_have_expected_column_order(folder, exported):
    expected_headers = {
        "date": "full_date,date_id,year,quarter,month,month_name,week,day,day_name",
        "merchant": "merchant_id,merchant_name,category",
        "customer": "customer_id,cc_num,first,last,gender,dob,job,street,city,state,zip",
        "transactions": ",".join(star.FACT_COLUMNS),
    }
    for table_name, header in expected_headers.items():
        files = list((folder / "export" / table_name).glob("*.csv"))
        assert {file.read_text().splitlines()[0] for file in files} == {header}


def test_export_read_as_strings_has_only_expected_violations(spark, folder, exported):
    violations_df = validation.count_all_violations(
        star.read_export(spark, str(folder / "export"))
    )
    assert_rows(
        violations_df.where("violations > 0"),
        [
            ("customer", "cc_num", "not_null", 1),
            ("merchant", "merchant_name", "not_null", 1),
        ],
    )


def test_clean_history_preserves_unknown_columns_and_input_order(
    spark, history, tmp_path
):
    extra_column_path = str(tmp_path / "wider")
    spark.read.parquet(history[1]).withColumn(
        "sales.channel", lit("web")
    ).write.parquet(extra_column_path)
    cleaning.clean_history(
        spark, [history[0], extra_column_path], str(tmp_path / "out")
    )
    saved_df = spark.read.parquet(str(tmp_path / "out"))
    assert "row_no" not in saved_df.columns
    rows = (
        saved_df.orderBy(*INPUT_ORDER).select("trans_num", "`sales.channel`").collect()
    )
    assert rows == [(f"t{n}", "web" if n > 3 else None) for n in range(1, 7)]


def test_builds_star_schema_from_csv_and_parquet_with_extra_columns(
    spark, history, tmp_path
):
    csv_path = tmp_path / "extra.csv"
    csv_path.write_text(
        'trans_num,merchant,merchant_id\nt9,"Two\nlines",77\nt1,Late copy,78\n'
    )
    options = cleaning.CsvOptions(multiline=True)
    combined_df = cleaning.read_history(spark, [history[0], str(csv_path)], options)
    star_schema = star.build_minimal_star(cleaning.clean(combined_df))
    enriched_df = star.with_dimensions(
        star_schema.transactions, star_schema, merchant=["merchant_name"]
    )
    assert_rows(
        enriched_df.select("trans_num", "merchant_id", "merchant_name"),
        [
            ("t1", 1, "Zed, Inc"),
            ("t2", 2, "Acme"),
            ("t3", 3, "Acme"),
            ("t9", 4, "Two\nlines"),
        ],
    )


@pytest.mark.parametrize("column", ["trans_num", "row_no"])
def test_missing_required_column_error_identifies_input(spark, history, column):
    first_df, second_df = map(spark.read.parquet, history)
    with pytest.raises(MissingColumnError, match=f"input 2 of 2 lacks .*{column}"):
        cleaning.combine([first_df, second_df.drop(column)])


def test_reconciliation_fails_on_missing_fact_row(spark, history, exported):
    combined_df = cleaning.combine([spark.read.parquet(path) for path in history])
    incomplete_star = exported._replace(
        transactions=exported.transactions.where("trans_num != 't3'")
    )
    with pytest.raises(ReconciliationError, match="travel"):
        star.reconcile(combined_df, incomplete_star)
