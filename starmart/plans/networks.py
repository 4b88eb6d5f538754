"""Graph analysis of customers and merchants: identity resolution, fraud rings and merchant risk."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, struct, to_json, when

from starmart.functions.columns import all_not_null
from starmart.functions.numbers import sum_money
from starmart.functions.text import lower_trim
from starmart.operators.graph import group_by_shared_keys, personalized_pagerank
from starmart.operators.joins import flag_matched, lookup
from starmart.scratch import checkpoint

# Two customers are the same person if they match on every column of any one rule.
IDENTITY_RULES = (
    ("cc_num",),
    ("first_name", "last_name", "dob"),
    ("dob", "street", "zip"),
)


def resolve_identities(customer_df: DataFrame) -> DataFrame:
    """Assign each customer a `person_id`: the lowest id transitively linked by `IDENTITY_RULES`.

    Matching ignores case and leading or trailing spaces. Null and blank values never match.
    """
    normalized_df = customer_df.withColumns(
        {
            name: lower_trim(name)
            for name, dtype in customer_df.dtypes
            if dtype == "string"
        }
    )
    match_keys = [
        when(all_not_null(*rule), to_json(struct(*rule))) for rule in IDENTITY_RULES
    ]
    match_keys_df = normalized_df.select(
        "customer_id", explode(array(*match_keys)).alias("identity")
    ).dropna()
    components_df = group_by_shared_keys(
        checkpoint(match_keys_df), "customer_id", ["identity"]
    )
    return lookup(
        customer_df.select("customer_id"), components_df, ["customer_id"]
    ).selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS person_id",
        "coalesce(group_size, 1) AS group_size",
    )


def fraud_rings(transactions_df: DataFrame) -> DataFrame:
    """Return customers and merchants connected by fraudulent transactions, with per-ring totals.

    Each ring is a connected component, identified by its lowest customer id.
    """
    edges_df = checkpoint(
        _filter_linked_transactions(transactions_df)
        .where("is_fraud")
        .groupBy("customer_id", "merchant_id")
        .agg(F.sum("amt").alias("amt"))
    )
    components_df = group_by_shared_keys(edges_df, "customer_id", ["merchant_id"])
    members_df = checkpoint(
        lookup(edges_df, components_df, ["customer_id"])
        .selectExpr(
            "coalesce(group_id, customer_id) AS ring_id",
            """stack(2, 'customer', customer_id, amt, 'merchant', merchant_id, NULL)
               AS (member_type, member_id, amt)""",
        )
        .groupBy("member_type", "member_id", "ring_id")
        .agg(F.sum("amt").alias("amt"))
    )
    ring_totals_df = members_df.groupBy("ring_id").agg(
        expr("count_if(member_type = 'customer')").alias("ring_customers"),
        expr("count_if(member_type = 'merchant')").alias("ring_merchants"),
        sum_money("amt").alias("ring_amt"),
    )
    return lookup(members_df.drop("amt"), ring_totals_df, ["ring_id"])


def score_merchant_risk(
    transactions_df: DataFrame,
    num_iterations: int = 10,
    reset_probability: float = 0.15,
) -> DataFrame:
    """Score merchant risk with personalized PageRank, seeded from defrauded customers.

    The scores sum to 1, or are all 0 if no customer was defrauded.
    """
    purchases_df = _filter_linked_transactions(transactions_df)
    victims_df = checkpoint(
        purchases_df.where("is_fraud").select("customer_id").distinct()
    )
    seed_weight = 1 / max(victims_df.count(), 1)
    pairs_df = purchases_df.select("customer_id", "merchant_id").distinct()
    edges_df = flag_matched(pairs_df, victims_df, ["customer_id"], "is_victim").select(
        "customer_id", "merchant_id", when(col("is_victim"), seed_weight).otherwise(0.0)
    )
    scores_df = personalized_pagerank(
        edges_df.toDF("source", "target", "base"), num_iterations, reset_probability
    )
    return scores_df.toDF("merchant_id", "customers", "risk")


def _filter_linked_transactions(transactions_df: DataFrame) -> DataFrame:
    return transactions_df.where(all_not_null("customer_id", "merchant_id"))
