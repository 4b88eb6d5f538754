from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.compare import create_df, collect_sorted_rows
from tests.faults import losing_shuffles
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_document,
    make_edge_case_documents,
    generate_prose,
    write_tables,
)


def test_pipeline_applies_every_stage(spark, vocabulary, tmp_path):
    passage = generate_prose("shared", sentences=6)
    texts = {
        0: f"{generate_prose(0, 30)}\n{passage}",
        1: generate_prose(1, 36),
        2: generate_prose(2, 12),
    }
    rows = [
        make_document(0, texts[0], "a"),
        make_document(1, f"{texts[1]}\n{passage}", "a"),
        make_document(2, texts[2], "b"),
        make_document(3, texts[0].lower(), "a"),
        make_document(4, "Too short.", "c"),
        make_document(5, generate_prose(5).upper(), "c"),
        make_document(6, passage, "c"),
    ]
    result = corpus_pipeline.run(
        spark, write_tables(tmp_path, documents=rows)
    ).collect()
    tokens_by_id = {rank: token for token, rank in vocabulary.ranks.items()}
    for row in result:
        assert (
            b"".join(map(tokens_by_id.get, row.token_ids)).decode() == texts[row.doc_id]
        )
        assert row.round_trip and row.n_tokens == len(row.token_ids)
    assert Counter(row.source for row in result) == {"a": 1, "b": 3}


def test_empty_corpus_produces_empty_output(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).isEmpty()


@pytest.mark.parametrize("name, function", corpus_pipeline.PIPELINE_STAGES)
def test_stage_handles_edge_case_rows_and_extra_columns(spark, name, function):
    docs = create_df(spark, DOCUMENTS_SCHEMA, make_edge_case_documents())
    extra_columns = [
        "failures",
        "fingerprint",
        "removed_sentences",
        "slot",
        "token_ids",
    ]
    result = function(
        spark, docs.withColumns(dict.fromkeys(extra_columns, lit("x"))), ""
    )
    rows = result.collect()
    if name == "byte_bpe":
        assert [row.round_trip for row in rows] == [True] * len(
            make_edge_case_documents()
        )
    else:
        assert rows and result.dtypes == docs.dtypes
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )


@pytest.mark.parametrize("name, function", corpus_pipeline.PIPELINE_STAGES[1:4])
def test_stage_is_deterministic_under_shuffle_data_loss(spark, name, function):
    rows = [
        make_document(
            n, f"{generate_prose(n % 40)}\n{generate_prose(n % 3)}", "aab"[n % 3]
        )
        for n in range(150)
    ]
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows)
    expected = collect_sorted_rows(function(spark, docs, ""))
    with losing_shuffles(spark):
        assert (
            collect_sorted_rows(function(spark, docs.repartition(5, "doc_id"), ""))
            == expected
        )
