import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import expr

from starmart.llm import quality, queries
from tests.compare import assert_matches_sql, assert_rows, create_df, get_physical_plan
from tests.llm.corpus import generate_prose, create_texts_df

_LINES = [generate_prose(seed, sentences=1) for seed in range(10)]

# Synthetic low-quality texts, keyed by the rule each one must fail.
_LOW_QUALITY_TEXTS = {
    "too_short": generate_prose(1, sentences=7, words=7),
    "repeated_phrases": generate_prose(1) + " buy it now" * 40,
    "many_symbols": generate_prose(1).replace(". ", " | # "),
    "odd_word_length": generate_prose(1) + " " + "z" * 2000,
    "repeated_lines": "\n".join(_LINES + ["Menu"] * 7),
    "shouting": generate_prose(1).upper(),
    "few_letters": generate_prose(1) + " " + " ".join(map(str, range(1000, 1100))),
    "no_stop_words": generate_prose(1, sentences=80, words=1),
    "bullet_list": "\n".join(f" • {line}" for line in _LINES),
    "cut_off_lines": "\n".join(f"{line}.. " for line in _LINES),
}


def test_ledger_matches_reference_sql(spark, corpus_dir):
    sql = queries.read_query_sql("quality_ledger")
    assert_matches_sql(queries.quality_ledger(spark, corpus_dir), sql, corpus_dir)


def test_metrics_match_hand_computed_values():
    metrics = quality.measure("é b c é b c\n\nx <y>\n \nx <y>\n \nx <y> ".encode())
    assert metrics[:5] == (12, 18, 6, 1, 12)
    assert quality.measure(b"a a a a b").n_repeat_words == 4
    assert not any(quality.measure(b""))


def test_each_rule_sets_its_own_bit(spark):
    texts = [_LOW_QUALITY_TEXTS[rule.name] for rule in quality.RULES] + [
        generate_prose(1, sentences=5, words=10)
    ]
    ledger = quality.build_ledger(create_texts_df(spark, texts)).select(
        "doc_id", "failures"
    )
    assert_rows(ledger, [*enumerate(1 << rule.bit for rule in quality.RULES), (10, 0)])


def test_policies_apply_to_saved_ledger_without_text(spark, tmp_path):
    docs = create_texts_df(
        spark, [generate_prose(1), _LOW_QUALITY_TEXTS["shouting"], None]
    )
    quality.build_ledger(docs).drop("text").write.parquet(f"{tmp_path}/ledger")
    ledger = spark.read.parquet(f"{tmp_path}/ledger")
    for policy, expected_ids in (
        (quality.BASE_POLICY, [0, 1]),
        (quality.PROSE_POLICY, [0]),
    ):
        accepted_df = (
            quality.apply_policy(ledger, policy)
            .where("kept")
            .select("doc_id", "policy")
        )
        assert_rows(accepted_df, [(doc_id, policy.version) for doc_id in expected_ids])


def test_policy_raises_when_ledger_is_missing_a_rule(spark):
    ledger = quality.build_ledger(
        create_texts_df(spark, ["a"]), quality.BASE_POLICY.rules
    )
    with pytest.raises(SparkRuntimeException, match="lacks a rule"):
        quality.apply_policy(ledger, quality.PROSE_POLICY).collect()


def test_ablations_match_hand_computed_values(spark):
    rows = [(failures, 15, 10) for failures in (0, 1, 1, 9, 3, 3)]
    ledger = create_df(spark, "failures bigint, evaluated bigint, n_words bigint", rows)
    assert_rows(
        quality.compute_ablations(ledger, quality.Policy("three", quality.RULES[:3])),
        [
            ("too_short", 5, 3, 30, 0),
            ("repeated_phrases", 2, 0, 0, 1),
            ("many_symbols", 0, 0, 0, None),
        ],
    )
    assert quality.compute_ablations(ledger.limit(0)).isEmpty()


def test_filter_decisions_match_quality_labels(spark, sample_dir):
    ledger = queries.quality_ledger(spark, sample_dir).where("n_words >= 50")
    labelled_df = ledger.join(queries.read_table(spark, sample_dir, "labels"), "doc_id")
    pass_rates = dict(
        labelled_df.groupBy("quality").agg(expr("avg(int(kept))")).collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.05


def test_filter_evaluates_udf_once_without_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        quality.keep_good(queries.read_table(spark, sample_dir, "documents"))
    )
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
