"""Tests alarm explanations against a row-by-row traversal of the stored trees."""

from collections import defaultdict

import numpy as np
import pytest

from skyproof.plans.scoring import jobs
from skyproof.sources.tables import get_latest_release, read_table
from tests.awkward_data import write_awkward_tables, write_empty_tables
from tests.support import sample_dir


def trace_decision_path(nodes, tree_no, inputs):
    path = [nodes[tree_no, 0]]
    while (node := path[-1]).left_no != -1:
        goes_left = inputs[node.feature_no] <= node.split_value
        path.append(nodes[tree_no, node.left_no if goes_left else node.right_no])
    return path


@pytest.mark.parametrize("awkward", [False, True])
def test_contributions_match_mean_leaf_value_changes_along_decision_paths(
    spark, tmp_path, awkward
):
    data_dir = write_awkward_tables(tmp_path) if awkward else sample_dir("sf0.001")
    release = get_latest_release(spark, data_dir)
    nodes_df = read_table(spark, data_dir, "boost_nodes").filter(
        f"bundle_id = {release.bundle_id}"
    )
    nodes = {(node.tree_no, node.node_no): node for node in nodes_df.collect()}
    roots = [node for node in nodes.values() if node.node_no == 0]
    paths, leaf_values_by_node = {}, defaultdict(list)
    for row_id, inputs in jobs.feature_matrix(spark, data_dir).collect():
        paths[row_id] = [
            trace_decision_path(nodes, root.tree_no, inputs) for root in roots
        ]
        for path in paths[row_id]:
            for node in path:
                leaf_values_by_node[node.node_id].append(path[-1].leaf_value)
    node_means = {
        node_id: np.mean(values) for node_id, values in leaf_values_by_node.items()
    }

    explanations = jobs.explain_alarms(spark, data_dir).collect()
    flagged = jobs.ensemble_scores(spark, data_dir).filter("flagged = 1").collect()
    assert (
        sorted(row.row_id for row in explanations)
        == sorted(row.row_id for row in flagged)
        != []
    )
    for row in explanations:
        contributions = np.zeros(len(release.feature_names))
        for path in paths[row.row_id]:
            for node, child in zip(path, path[1:]):
                contributions[node.feature_no] += (
                    node_means[child.node_id] - node_means[node.node_id]
                )
        assert row.contributions == pytest.approx(contributions, abs=1e-9)
        assert row.base_margin == pytest.approx(
            sum(node_means[root.node_id] for root in roots)
        )
        assert row.base_margin + sum(row.contributions) == pytest.approx(
            row.margin, abs=1e-9
        )
        assert row.top_feature == release.feature_names[contributions.round(9).argmax()]


def test_explain_alarms_returns_no_rows_for_empty_input(spark, tmp_path):
    assert jobs.explain_alarms(spark, write_empty_tables(tmp_path)).count() == 0
