"""Random forest fraud classifier based on each transaction's deviation from baseline behaviour."""

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit

from starmart import storage
from starmart.errors import NoTrainingDataError
from starmart.operators.joins import unmatched
from starmart.operators.ordering import keep_first
from starmart.plans.habits import FEATURE_COLUMNS, Habits, extract_base_features
from starmart.scratch import stage

# Sentinel below every real feature value, so that a tree can split off missing values.
_MISSING_FEATURE_VALUE = -1000.0
_SCORE_DIGITS = 6


def select_training_rows(train_df: DataFrame, holdout_df: DataFrame) -> DataFrame:
    """Return the first row of each training transaction, if labelled and not in the holdout set."""
    deduplicated_df = keep_first(
        train_df.where("trans_num IS NOT NULL"), ["trans_num"], ["row_no"]
    )
    holdout_keys_df = holdout_df.select("trans_num").distinct()
    return unmatched(
        deduplicated_df.where("is_fraud IN (0, 1)"), holdout_keys_df, ["trans_num"]
    )


def train_model(
    labelled_df: DataFrame, model_path: str, trees: int = 30, depth: int = 6
) -> None:
    """Learn habits and a forest from labelled transactions, and save both at `model_path`."""
    base_features_df = stage(extract_base_features(labelled_df, "is_fraud"))
    if base_features_df.isEmpty():
        raise NoTrainingDataError("there are no labelled transactions to learn from")
    classifier = RandomForestClassifier(
        labelCol="is_fraud",
        numTrees=trees,
        maxDepth=depth,
        minInstancesPerNode=3,
        seed=7,
    )
    with storage.replacing(labelled_df.sparkSession, model_path) as staging_path:
        train_df = _with_features(
            base_features_df, Habits.learn(base_features_df, f"{staging_path}/habits")
        )
        # Declaring both classes avoids a scan, and yields two probabilities even with no fraud rows.
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
        classifier.fit(train_df.withMetadata("is_fraud", label_metadata)).save(
            f"{staging_path}/forest"
        )


def score(
    transactions_df: DataFrame, model_path: str, *passthrough_cols: str
) -> DataFrame:
    """Return `passthrough_cols` and the saved model's `score` (0 to 1) for all rows, valid or not."""
    baselines = Habits.load(transactions_df.sparkSession, f"{model_path}/habits")
    model = RandomForestClassificationModel.load(f"{model_path}/forest")
    scored_df = model.transform(
        _with_features(
            extract_base_features(transactions_df, *passthrough_cols), baselines
        )
    )
    fraud_probability = F.round(vector_to_array(col("probability"))[1], _SCORE_DIGITS)
    return scored_df.select(*passthrough_cols, fraud_probability.alias("score"))


def area_under_roc(scored_df: DataFrame) -> float | None:
    """Compute ROC AUC, counting ties as half. Return None unless both classes are present.

    Scores from 0 to 1 are rounded to six decimal places, which bounds the number of rows to sort.
    """
    score_counts_df = scored_df.groupBy(
        F.round("score", _SCORE_DIGITS).alias("score")
    ).agg(
        expr("double(count_if(is_fraud = 1)) AS frauds"),
        expr("double(count_if(is_fraud = 0)) AS honest"),
    )
    negatives_below = F.sum("honest").over(Window.orderBy("score")) - col("honest") / 2
    auc = expr("try_divide(sum(frauds * beaten), sum(frauds) * sum(honest))")
    return score_counts_df.withColumn("beaten", negatives_below).agg(auc).first()[0]


def _with_features(base_features_df: DataFrame, baselines: Habits) -> DataFrame:
    feature_array = array(
        *[coalesce(name, lit(_MISSING_FEATURE_VALUE)) for name in FEATURE_COLUMNS]
    )
    features_df = baselines.describe(base_features_df).withColumn(
        "features", array_to_vector(feature_array)
    )
    return features_df.withMetadata(
        "features", {"ml_attr": {"num_attrs": len(FEATURE_COLUMNS)}}
    )
