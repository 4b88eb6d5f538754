"""Test every operator on edge-case rows whose extra columns collide with internal column names."""

import pytest
from pyspark.sql.functions import expr, lit

from starmart.errors import MissingColumnError
from starmart.llm import (
    bpe,
    html_text,
    minhash,
    mixing,
    quality,
    repeated_spans,
    sharding,
    simhash,
    toxicity,
    url_filter,
)
from starmart.llm.frames import AliasedFrame
from tests.compare import create_df, collect_sorted_rows
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_edge_case_documents

_INTERNAL_COLUMN_NAMES = (
    """id key row size offset origin valid runs rare ids bytes cut first_spans hash tie
fit measured words _slice _order _rank _key_0 _given_0 a.b""".split()
)
_BYTE_VOCABULARY = bpe.Vocabulary({bytes([byte]): byte for byte in range(256)})


def _apply_url_rules(docs):
    rules = create_df(docs.sparkSession, "host string, path string, verdict string", [])
    return url_filter.apply_url_rules(docs, url_filter.compile_rules(rules), url="text")


_OPERATORS_BY_OUTPUT_COLUMN = {
    "score": lambda docs: toxicity.score(docs, toxicity.fit(docs.limit(2), docs, 0.1)),
    "removed_spans": repeated_spans.remove_repeated_spans,
    "decoded": lambda docs: bpe.decode(
        bpe.encode(docs, _BYTE_VOCABULARY), _BYTE_VOCABULARY
    ),
    "epoch": lambda docs: mixing.plan_mix(docs, {"a": 1, None: 1}).documents(),
    "failures": quality.build_ledger,
    "verdict": _apply_url_rules,
    "slot": lambda docs: sharding.assign_shards(docs, 3),
    "fingerprint": minhash.with_fingerprints,
}
_FILTERS = [
    simhash.drop_near_duplicates,
    quality.keep_good,
    lambda docs: html_text.extract_main_text(docs, html="text"),
]


def _assert_preserves_columns(operator, docs):
    result = operator(
        docs.withColumns({name: lit(name) for name in _INTERNAL_COLUMN_NAMES})
    )
    rows = result.toArrow().select(_INTERNAL_COLUMN_NAMES).to_pylist()
    assert rows and all(list(row.values()) == _INTERNAL_COLUMN_NAMES for row in rows)
    return result


@pytest.mark.parametrize("name", _OPERATORS_BY_OUTPUT_COLUMN)
def test_overwrites_only_columns_matching_an_output_name(spark, name):
    docs = create_df(spark, DOCUMENTS_SCHEMA, make_edge_case_documents()).withColumn(
        name.upper(), lit("old")
    )
    result = _assert_preserves_columns(_OPERATORS_BY_OUTPUT_COLUMN[name], docs)
    assert name in result.columns and name.upper() not in result.columns


@pytest.mark.parametrize("operator", _FILTERS)
def test_filters_preserve_input_columns(spark, operator):
    docs = create_df(spark, DOCUMENTS_SCHEMA, make_edge_case_documents()).withColumn(
        "tags", expr("map('a', 1)")
    )
    assert set(_assert_preserves_columns(operator, docs).columns) == {
        *docs.columns,
        *_INTERNAL_COLUMN_NAMES,
    }


def test_preserves_columns_with_duplicate_names(spark):
    docs = spark.sql("SELECT 1 AS x, 'a b' AS text, 2 AS x")
    assert collect_sorted_rows(quality.build_ledger(docs))[0][:4] == (1, "a b", 2, 2)


def test_missing_column_error_includes_column_name(spark):
    with pytest.raises(MissingColumnError, match="body"):
        AliasedFrame(spark.range(1), text="body")
