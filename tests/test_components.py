import random

import pytest

from rollbook.operators import components
from rollbook.operators.components import connected_components, build_shared_key_edges
from tests.support.compare import assert_same_rows


def compute_expected_components(edges):
    component_by_node = {}
    for a, b in edges:
        if a != b:
            merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
            component_by_node.update(dict.fromkeys(merged, merged))
    return [(node, min(members)) for node, members in component_by_node.items()]


@pytest.mark.parametrize("edges_per_merge", [20, 10_000])
def test_finds_components_of_chain_star_and_random_graphs(
    spark, many_partitions, monkeypatch, edges_per_merge
):
    monkeypatch.setattr(components, "EDGES_PER_MERGE", edges_per_merge)
    rng = random.Random(3)
    edges = [(f"chain{n:03}", f"chain{n + 1:03}") for n in range(300)]
    edges += [("hub", f"leaf{n}") for n in range(300)]
    edges += [(str(rng.randrange(500)), str(rng.randrange(500))) for _ in range(300)]
    edges += [("loop", "loop"), ("", "😀"), ("😀", ""), ("\uffff", "😀")]
    edges_df = spark.createDataFrame(edges, "a string, b string").repartition(8)
    assert_same_rows(connected_components(edges_df), compute_expected_components(edges))


def test_small_graph_is_merged_per_partition_then_contracted(spark, monkeypatch):
    partition_counts = []
    merge_locally = components._merge_locally

    def merge_spy(edges_df):
        partition_counts.append(edges_df.rdd.getNumPartitions())
        return merge_locally(edges_df)

    monkeypatch.setattr(components, "_merge_locally", merge_spy)
    chain_df = spark.range(0, 1000, 1, 8).selectExpr("id AS a", "id + 1 AS b")
    assert_same_rows(
        connected_components(chain_df), [(node, 0) for node in range(1001)]
    )
    assert partition_counts[0] == 8 and len(partition_counts) == 2


def test_empty_graph_has_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_shared_key_edge_count_is_linear_in_node_count(spark):
    node_keys_df = spark.range(5000).selectExpr(
        "string(id) AS node", "if(id < 4000, 'hot', NULL) AS key"
    )
    assert build_shared_key_edges(node_keys_df).count() == 3999
