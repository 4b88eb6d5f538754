"""Fraud detection queries based on card activity, the purchase graph and ML models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from starmart.errors import NoTrainingDataError
from starmart.operators.ordering import keep_first
from starmart.plans import (
    anomalies,
    backtest,
    card_activity,
    classifier,
    networks,
    reports,
)
from starmart.queries.dataset import Dataset
from starmart.scratch import checkpoint, scratch_folder

_log = logging.getLogger(__name__)


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's rolling one-hour and one-day counts and spend at every transaction."""
    return card_activity.compute_velocity(Dataset(spark, data_dir).cleaned())


def impossible_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag consecutive transactions on a card that imply an impossible travel speed."""
    return card_activity.impossible_travel(Dataset(spark, data_dir).cleaned())


def repeat_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate charges with different transaction numbers."""
    return card_activity.repeat_charges(Dataset(spark, data_dir).cleaned())


def fraud_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each card's fraudulent transactions into episodes, with duration, scope and loss."""
    return card_activity.fraud_episodes(Dataset(spark, data_dir).cleaned())


def backtest_fraud_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest alert rules on labeled history: false positives, detected fraud and later losses."""
    alerts_path = f"{scratch_folder(spark, 'backtest')}/alerts"
    return backtest.backtest(Dataset(spark, data_dir).cleaned(), alerts_path)


def common_purchase_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants where several cards were used shortly before their first fraud."""
    return card_activity.common_purchase_points(Dataset(spark, data_dir).cleaned())


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions whose amount is unusually high for the customer."""
    return reports.amount_outliers(Dataset(spark, data_dir).table("wh_transactions"))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer identities across cards, address changes and name changes."""
    return networks.resolve_identities(Dataset(spark, data_dir).table("wh_customer"))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers and merchants connected by fraudulent transactions."""
    return networks.fraud_rings(Dataset(spark, data_dir).table("wh_transactions"))


def merchant_risk_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score merchants by propagating risk from defrauded customers through the purchase graph."""
    return networks.score_merchant_risk(
        Dataset(spark, data_dir).table("wh_transactions")
    )


def fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fraud classifier on the training set and score every row of the test set.

    The test ROC AUC is logged and stored in the `score` column's metadata. If there are no
    training rows, no model is trained and every row scores 0.5.
    """
    train_df, test_df = Dataset(spark, data_dir).tables("txn_train", "txn_test")
    model_path = f"{scratch_folder(spark, 'fraud')}/model"
    passthrough_columns = ["row_no", "trans_num", "is_fraud"]
    try:
        classifier.train_model(
            classifier.select_training_rows(train_df, test_df), model_path
        )
    except NoTrainingDataError as error:
        _log.warning("every score is 0.5, because %s", error)
        return test_df.select(*passthrough_columns, lit(0.5).alias("score"))
    scored_df = checkpoint(classifier.score(test_df, model_path, *passthrough_columns))
    auc = classifier.area_under_roc(scored_df)
    _log.info("area under the ROC curve on the test file: %s", auc)
    return scored_df.withMetadata("score", {"area_under_roc": auc})


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores for feed transactions with an unsupervised model of the history.

    Each transaction is scored on its first message. Messages with a null transaction number are
    treated as separate transactions.
    """
    dataset = Dataset(spark, data_dir)
    feed_df = dataset.table("txn_feed").withColumn(
        "alone", expr("nvl2(trans_num, NULL, feed_no)")
    )
    deduplicated_df = keep_first(feed_df, ["trans_num", "alone"], ["feed_no"])
    scratch_dir = scratch_folder(spark, "habits")
    return anomalies.score_anomalies(
        dataset.cleaned(), deduplicated_df, scratch_dir, "feed_no", "trans_num"
    )
