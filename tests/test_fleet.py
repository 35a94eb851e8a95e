"""Tests for neighbouring receivers and connected components."""

from random import Random

import pytest
from skyproof.operators.components import connected_components
from skyproof.sources.tables import create_inline_table
from tests.support import make_input_df


def make_receivers_df(spark, *positions):
    rows = [
        {"receiver_id": n, "lat": lat, "lon": lon}
        for n, (lat, lon) in enumerate(positions, 1)
    ]
    return make_input_df(spark, "receivers", rows)


def test_connected_components_handles_long_chains_and_large_stars(spark):
    node_ids = Random(2).sample(range(1000), 400)
    chain = node_ids[:250]
    star = node_ids[250:390]
    isolated_nodes = node_ids[390:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        (chain[1], chain[0]),
    ]
    assignments = connected_components(
        create_inline_table(spark, zip(node_ids), "node INT"),
        create_inline_table(spark, edges, "a INT, b INT"),
    ).toPandas()
    components = sorted(map(sorted, assignments.groupby("component").node.agg(list)))
    assert components == sorted(
        [sorted(chain), sorted(star), *([node] for node in isolated_nodes)]
    )
