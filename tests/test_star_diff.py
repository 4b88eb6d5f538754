"""Tests for diffing star schema builds that may be invalid. Cards and merchants are synthetic."""

import pytest

from starmart.model import StarSchema
from starmart.plans.star_diff import diff_stars
from tests.compare import assert_rows, create_df, get_physical_plan

NAN = float("nan")


@pytest.fixture(scope="module")
def builds(spark, tmp_path_factory):
    schemas = [
        "date_id int",
        "customer_id bigint, cc_num bigint",
        "merchant_id bigint, merchant_name string, category string",
        "trans_num string, customer_id bigint, merchant_id bigint, amt double",
    ]

    def write_star(*tables):
        build_dir = tmp_path_factory.mktemp("build")
        for name, schema, rows in zip(StarSchema._fields, schemas, tables):
            create_df(spark, schema, rows).write.parquet(str(build_dir / name))
        return StarSchema(
            *[spark.read.parquet(str(build_dir / name)) for name in StarSchema._fields]
        )

    # Each trans_num with its (customer_id, merchant_id, amt) in the old and new builds.
    facts = [
        ("same", (3, 3, 0.0), (3, 3, -0.0)),
        ("no amount", (3, 3, NAN), (3, 3, None)),
        (None, (1, 1, 1.0), (2, 2, 1.0)),
        ("same ids", (1, 1, 1.0), (1, 1, None)),
        ("orphan", (8, 8, 1.0), (9, None, 1.0)),
        ("no card", (None, 3, 1.0), (3, 3, 1.0)),
        ("shared id", (2, 3, 1.0), (4, 3, 1.0)),
        ("twice", (3, 3, 1.0), (3, 3, 1.0)),
        ("twice", (3, 3, 2.0), (3, 3, 2.0)),
    ]
    old_star = write_star(
        [],
        [(1, 100), (2, 200), (3, None)],
        [(1, "Acme", "food"), (2, "Acme", None), (3, None, "food")],
        [(key, *values) for key, values, _ in facts],
    )
    new_star = write_star(
        [(20200101,)],
        [(2, 100), (1, 200), (3, None), (4, 200), (4, 400)],
        [(2, "Acme", "food"), (1, "Acme", None), (3, None, "food")],
        [(key, *values) for key, _, values in facts],
    )
    return old_star, new_star


def test_diff_compares_by_natural_key_with_null_orphan_and_duplicate_ids(builds):
    assert_rows(
        diff_stars(*builds).drop("old_values", "new_values"),
        [
            ("date", "20200101", None, "added", None),
            ("customer", "100", None, "renumbered", None),
            *[("customer", "200", None, "renumbered", None)] * 2,
            ("customer", "400", None, "added", None),
            ("merchant", "Acme", "food", "renumbered", None),
            ("merchant", "Acme", None, "renumbered", None),
            ("transactions", None, None, "renumbered", None),
            (
                "transactions",
                "same ids",
                None,
                "changed",
                "amt,customer_id,merchant_id",
            ),
            ("transactions", "orphan", None, "renumbered", None),
            ("transactions", "no card", None, "renumbered", None),
            ("transactions", "shared id", None, "renumbered", None),
            ("transactions", "shared id", None, "changed", "customer_id"),
            *[("transactions", "twice", None, "changed", "amt")] * 2,
        ],
    )


def test_diff_plan_projects_transactions_once_per_build(builds):
    assert get_physical_plan(diff_stars(*builds)).count("struct(trans_num,") == 2
