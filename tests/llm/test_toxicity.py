"""Tests for the toxicity classifier. Nonsense words stand in for real insults."""

import os
import zlib
from pathlib import Path

import numpy as np
import pytest

from starmart.llm import queries, toxicity
from tests.compare import collect_sorted_rows
from tests.llm.corpus import generate_prose, read_rows, create_texts_df, write_tables

_TOXIC_WORDS = ["zorp", "quxx", "blarg"]


def _make_text(number):
    insults = f" You {_TOXIC_WORDS[number % 3]}, you {_TOXIC_WORDS[number % 2]}!"
    return generate_prose(number, sentences=4) + insults * (number % 5 == 0)


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(spark):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(data_dir, "labels")}
    rows = queries.toxicity_scores(spark, data_dir).where("held_out").collect()
    toxic_doc_predictions = [
        row.predicted for row in rows if labels.get(row.doc_id) == 1
    ]
    clean_doc_predictions = [
        row.predicted for row in rows if labels.get(row.doc_id) == 0
    ]
    assert (
        np.mean(toxic_doc_predictions) > 0.9 and np.mean(clean_doc_predictions) < 0.02
    )


def test_detects_toxic_texts_in_unlabelled_data(spark):
    docs = create_texts_df(spark, map(_make_text, range(1000)))
    positives_df = docs.where("doc_id % 5 = 0 AND doc_id < 300")
    model = toxicity.fit(positives_df, docs, 0.2, max_unlabelled=600)
    rows = toxicity.score(docs, model).collect()
    assert all((row.score > 0.3) == (row.doc_id % 5 == 0) for row in rows)
    assert model == toxicity.fit(
        positives_df, docs.repartition(7), 0.2, max_unlabelled=600
    )
    assert (
        model.probability((generate_prose(1, 2000) + " zorp quxx" * 300).encode()) > 0.3
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    def compute_scores(held_out_label):
        held_out = [zlib.crc32(str(n).encode()) % 4 == 2 for n in range(200)]
        data_dir = write_tables(
            tmp_path_factory.mktemp("labels"),
            documents=[(n, _make_text(n), None, None, None) for n in range(200)],
            labels=[
                (n, held_out_label if held_out[n] else int(n % 5 == 0))
                for n in range(200)
            ],
        )
        rows = collect_sorted_rows(queries.toxicity_scores(spark, data_dir))
        assert all(row[1] == held_out[row[0]] for row in rows)
        return rows

    assert compute_scores(0) == compute_scores(1)


def test_every_row_gets_a_score(spark, corpus_dir):
    rows = queries.toxicity_scores(spark, corpus_dir).collect()
    assert len(rows) == len(read_rows(corpus_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )


def test_score_falls_back_to_prior_without_positive_examples(spark):
    model = toxicity.fit(
        create_texts_df(spark, []), create_texts_df(spark, ["a", None]), 0.2
    )
    assert model.probability(b"a") == pytest.approx(0.2)


def test_duplicate_texts_do_not_bias_prior(spark):
    docs = create_texts_df(spark, ["a", "b", "c", None, *["zorp"] * 100])
    audit_df = docs.selectExpr("doc_id", "text = 'zorp' AS toxic")
    assert toxicity.estimate_prior(docs, audit_df) == (1 + 1) / (4 + 2)
    assert toxicity.estimate_prior(docs, audit_df.limit(0)) == 0.5


def test_negative_risk_reverses_gradients():
    is_toxic = np.array([True, False, False])
    baseline_grads = toxicity.compute_risk_gradients(np.zeros(3), is_toxic, 0.3)
    overfit_grads = toxicity.compute_risk_gradients(
        np.array([5.0, -5.0, -5.0]), is_toxic, 0.3
    )
    assert np.sign(baseline_grads).tolist() == [-1, 1, 1] and np.sign(
        overfit_grads
    ).tolist() == [1, -1, -1]
