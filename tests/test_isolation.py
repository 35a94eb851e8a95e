"""Tests that isolation forest nodes satisfy the split invariants and anomalies score lowest."""

import numpy as np
import pytest

from skyproof.columns import MODEL_INPUTS
from skyproof.models import isolation, trees
from skyproof.operators import features
from skyproof.plans.training.jobs import isolation_forest_fit, novelty_detection
from skyproof.sources.tables import read_table
from tests.awkward_data import write_awkward_tables
from tests.support import reference_roc_auc, sample_dir


def points(spark, n_rows):
    columns = ("id AS row_id", "0 AS spoofed", "sin(id) AS x", "cos(3 * id) AS y")
    return spark.range(n_rows).selectExpr(*columns)


def test_expected_path_lengths():
    lengths = [isolation.expected_path_length(n_samples) for n_samples in (1, 2, 256)]
    assert lengths == pytest.approx([0, 1, 10.244771])


def test_all_nodes_satisfy_split_invariants(spark, tmp_path):
    data_dir = write_awkward_tables(tmp_path)
    features_df, _ = features.fit_features(read_table(spark, data_dir, "train_obs"))
    inputs = {
        row[0]: row[1:] for row in features_df.select("row_id", *MODEL_INPUTS).collect()
    }
    nodes = {node[:2]: node for node in isolation_forest_fit(spark, data_dir).collect()}
    assert [nodes[tree_no, 0].n_samples for tree_no in range(1, 101)] == [256] * 100
    for node in nodes.values():
        values = np.array([inputs[row_id] for row_id in node.sample_ids])
        assert (
            node.sample_ids == sorted(set(node.sample_ids))
            and len(values) == node.n_samples
        )
        if node.node_depth == 8 or (values == values[0]).all():
            assert (node.left_no, node.right_no, node.feature, node.split_value) == (
                None,
            ) * 4
            continue
        left_mask = values[:, MODEL_INPUTS.index(node.feature)] <= node.split_value
        for child_no, mask in ((node.left_no, left_mask), (node.right_no, ~left_mask)):
            child = nodes[node.tree_no, child_no]
            assert child.node_depth == node.node_depth + 1
            assert child.sample_ids == np.array(node.sample_ids)[mask].tolist() != []


def test_novelty_detection_finds_spoofed_readings_without_labels(spark):
    data_dir = sample_dir("sf0.01")
    scores = novelty_detection(spark, data_dir).toPandas()
    labels = (
        read_table(spark, data_dir, "train_obs").select("row_id", "spoofed").toPandas()
    )
    train_scores = scores[scores.data_set == "train"].merge(labels)
    assert set(scores.data_set) == {"train", "test"}
    assert (scores.outlier == (scores.anomaly < -0.5)).all()
    assert reference_roc_auc(train_scores.spoofed, -train_scores.anomaly) >= 0.7
