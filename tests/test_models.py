"""Tests that evaluate the ML models on held-out data."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from starmart.errors import NoTrainingDataError
from starmart.operators.joins import unmatched
from starmart.operators.ordering import keep_first
from starmart.plans import classifier
from starmart.queries import fraud, reports
from starmart.queries.dataset import Dataset
from tests.awkward import write_tables
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    connect,
    create_df,
    collect_sorted_rows,
)


def _pairwise_roc_auc(labelled_scores):
    positive_scores, negative_scores = (
        np.array([s for label, s in labelled_scores if label == target])
        for target in (1, 0)
    )
    return np.mean(
        np.sign(positive_scores[:, None] - negative_scores[None, :]) / 2 + 0.5
    )


def test_classifier_achieves_and_reports_high_holdout_auc(spark, sample_dir):
    scored_df = fraud.fraud_classifier(spark, sample_dir)
    test_df = Dataset(spark, sample_dir).table("txn_test")
    assert_rows(
        scored_df.drop("score"),
        collect_sorted_rows(test_df.select("row_no", "trans_num", "is_fraud")),
    )
    auc = _pairwise_roc_auc(collect_sorted_rows(scored_df.select("is_fraud", "score")))
    assert auc >= 0.85
    assert scored_df.schema["score"].metadata["area_under_roc"] == pytest.approx(auc)


def test_training_rows_are_deduplicated_labelled_and_not_held_out(spark):
    rows = [
        (1, "a", 1),
        (2, "a", 0),
        (3, "b", 2),
        (4, "b", 0),
        (5, None, 0),
        (6, "c", 0),
    ]
    train_df = create_df(spark, "row_no int, trans_num string, is_fraud int", rows)
    holdout_df = create_df(spark, "trans_num string", [("c",), (None,)])
    assert_rows(classifier.select_training_rows(train_df, holdout_df), [(1, "a", 1)])


@pytest.mark.parametrize("labels", ["0, 1", "0"])
def test_scores_invalid_rows_without_label_column(spark, awkward_dir, tmp_path, labels):
    train_df, test_df = Dataset(spark, awkward_dir).tables("txn_train", "txn_test")
    model_path = str(tmp_path / "model")
    classifier.train_model(
        train_df.where(f"is_fraud IN ({labels})"), model_path, trees=3, depth=3
    )
    scores = collect_sorted_rows(
        classifier.score(test_df.drop("is_fraud"), model_path, "row_no")
    )
    assert len(scores) == test_df.count()
    assert all(0 <= score <= 1 for _, score in scores)


def test_empty_training_set_fails_training_and_yields_neutral_scores(
    spark, tmp_path, caplog
):
    data_dir = write_tables(tmp_path, {"txn_test": [{"row_no": 1}]})
    with pytest.raises(NoTrainingDataError):
        classifier.train_model(
            Dataset(spark, data_dir).table("txn_train"), str(tmp_path / "model")
        )
    assert_rows(fraud.fraud_classifier(spark, data_dir), [(1, None, None, 0.5)])
    assert "no labelled transactions" in caplog.text


def test_unsupervised_anomaly_scores_detect_fraud(spark, sample_dir):
    # In the sample data, corrected labels on resent messages are unrelated to behaviour.
    feed_df, existing_df = Dataset(spark, sample_dir).tables(
        "txn_feed", "wh_transactions"
    )
    deduplicated_df = keep_first(feed_df, ["trans_num"], ["feed_no"])
    new_df = unmatched(deduplicated_df, existing_df, {"trans_num": "transaction_id"})
    scored_df = fraud.transaction_anomaly_scores(spark, sample_dir)
    for messages_df, min_auc in ((new_df, 0.85), (feed_df.distinct(), 0.7)):
        labelled_df = scored_df.join(messages_df, "feed_no").select(
            "is_fraud", "anomaly_score"
        )
        assert _pairwise_roc_auc(collect_sorted_rows(labelled_df)) >= min_auc


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_every_transaction_gets_one_finite_anomaly_score(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    scored_df = fraud.transaction_anomaly_scores(spark, data_dir)
    first_messages_sql = """
        SELECT min(feed_no) AS feed_no FROM txn_feed GROUP BY trans_num
        UNION SELECT feed_no FROM txn_feed WHERE trans_num IS NULL
    """
    finite_scores_df = scored_df.where(col("anomaly_score").between(0, 100))
    assert_matches_sql(finite_scores_df.select("feed_no"), first_messages_sql, data_dir)


def test_segments_form_compact_non_empty_clusters(spark, sample_dir):
    customers = np.array(
        collect_sorted_rows(reports.customer_segments(spark, sample_dir))
    )
    _, txn_count, avg_amount, merchant_count, segment = customers.T
    features = np.column_stack(
        [np.log1p(txn_count), np.log1p(avg_amount), merchant_count / txn_count]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segment) == set(range(5))
    centroids = np.array(
        [features[segment == segment_id].mean(axis=0) for segment_id in range(5)]
    )
    squared_distances = ((features[:, None] - centroids[None, :]) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == segment) >= 0.95
    assert ((features - centroids[segment.astype(int)]) ** 2).sum() <= 0.55 * (
        features**2
    ).sum()


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_every_customer_with_transactions_gets_a_segment(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    sql = """
        SELECT customer_id, count(*), avg(abs(amt)), count(DISTINCT merchant_id)
        FROM wh_transactions WHERE customer_id IS NOT NULL GROUP BY ALL
    """
    segments_df = reports.customer_segments(spark, data_dir).where(
        "segment BETWEEN 0 AND 4"
    )
    with connect(data_dir) as conn:
        assert_rows(segments_df.drop("segment"), conn.sql(sql).fetchall())
