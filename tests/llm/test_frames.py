from pyspark.sql.functions import spark_partition_id

from starmart.llm import quality
from starmart.llm.frames import spread
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpus import create_texts_df


def test_single_partition_input_is_repartitioned_across_all_cores(spark):
    df = spark.range(0, 1000, numPartitions=1)
    num_partitions = spread(df).select(spark_partition_id()).distinct().count()
    assert num_partitions == spark.sparkContext.defaultParallelism
    assert collect_sorted_rows(spread(df)) == collect_sorted_rows(df)


def test_input_with_enough_partitions_is_not_shuffled(spark):
    df = spark.range(0, 1000, numPartitions=spark.sparkContext.defaultParallelism)
    assert "Exchange" not in get_physical_plan(spread(df))


def test_quality_udf_runs_once_after_repartitioning(spark):
    plan = get_physical_plan(
        quality.keep_good(create_texts_df(spark, ["a", "b"]).repartition(4))
    )
    assert plan.count("ArrowEvalPython") == 1
    assert plan.index("ArrowEvalPython") < plan.index("Exchange")
