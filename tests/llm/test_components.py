import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from starsieve.llm.components import connected_components, edges_to_memberships
from starsieve.sources.tables import create_small_table
from tests.llm.support import find_connected_components, collect_tuples


@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20))))
def test_edges_to_memberships_labels_components_by_min_node(edges):
    nodes, groups = edges_to_memberships(*np.array(edges, np.int64).reshape(-1, 2).T)
    expected = find_connected_components(sum(edges, ()), edges)
    assert dict(zip(nodes, groups)) == {
        node: min(members) for node, members in expected.items()
    }


def test_connected_components_handles_chain_star_and_random_edges_across_blocks(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(600)]
    edges += [(5000, leaf) for leaf in range(1000, 1400)]
    edges += [(rng.randrange(-900, -1), rng.randrange(-900, -1)) for _ in range(400)]
    memberships = [(node, right) for left, right in edges for node in (left, right)]
    df = create_small_table(spark, memberships, "node long, group long")

    actual = collect_tuples(connected_components(df, rows_per_block=400))
    group_by_node = dict(actual)
    expected = find_connected_components(sum(edges, ()), edges)
    assert len(actual) == len(expected)
    for node, members in expected.items():
        assert (
            group_by_node[node] == group_by_node[min(members)]
            and group_by_node[node] in members
        )
