import random

from starmart.operators import graph
from tests.compare import assert_rows, create_df


def test_connected_components_converge_quickly_on_long_chain_and_hub(
    spark, monkeypatch
):
    chain = random.Random(5).sample(range(-500, 500), 600)
    edges = [
        (node, f"link{i + offset}") for i, node in enumerate(chain) for offset in (0, 1)
    ]
    edges += [(node, "hub") for node in range(1000, 1300)] * 2
    edges += [(2000, "alone"), (2001, None), (2002, None)]
    merge_calls = []
    original_merge = graph._merge_nodes
    monkeypatch.setattr(
        graph,
        "_merge_nodes",
        lambda *args: merge_calls.append(1) or original_merge(*args),
    )

    edges_df = create_df(spark, "member bigint, key string", edges)
    components_df = graph.group_by_shared_keys(edges_df, "member", ["key"])

    expected = [(node, min(chain), 600) for node in chain]
    assert_rows(
        components_df, expected + [(node, 1000, 300) for node in range(1000, 1300)]
    )
    assert len(merge_calls) <= 14
