"""Tests for saving, loading and validating model bundles."""

import json
import math
import shutil
from dataclasses import replace

import pytest

from skyproof.models import trees
from skyproof.models.bundle import Bundle, IncompleteBundleError, load_latest_bundle
from skyproof.operators import features
from skyproof.sources.tables import read_table
from tests.support import sample_dir, write_tables


@pytest.fixture(scope="module")
def bundle(spark):
    return load_latest_bundle(spark, sample_dir("sf0.001"))


@pytest.fixture(scope="module")
def saved(spark, bundle, tmp_path_factory):
    bundle_dir = tmp_path_factory.mktemp("saved") / "bundle"
    bundle.save(spark, str(bundle_dir))
    return bundle_dir


@pytest.mark.parametrize("limit", [None, math.inf])
def test_null_or_infinite_phase_limit_round_trips(spark, bundle, tmp_path, limit):
    replace(bundle, phase_limit=limit).save(spark, str(tmp_path / "bundle"))
    assert Bundle.load(spark, str(tmp_path / "bundle")).phase_limit == limit


def test_save_does_not_overwrite_existing_bundle(spark, bundle, saved):
    with pytest.raises(FileExistsError):
        bundle.save(spark, str(saved))


@pytest.mark.parametrize(
    "lost", ["bundle.json", "boost_nodes", "forest_nodes", "*.parquet"]
)
def test_rejects_bundle_with_missing_files(spark, saved, tmp_path, lost):
    bundle_copy = shutil.copytree(
        saved, tmp_path / "copy", ignore=shutil.ignore_patterns(lost)
    )
    with pytest.raises(IncompleteBundleError):
        Bundle.load(spark, str(bundle_copy))


def test_rejects_bundle_with_missing_threshold(spark, saved, tmp_path):
    bundle_copy = shutil.copytree(
        saved, tmp_path / "copy", ignore=shutil.ignore_patterns("*.crc")
    )
    metadata = json.loads((bundle_copy / "bundle.json").read_text())
    del metadata["decision_threshold"]
    (bundle_copy / "bundle.json").write_text(json.dumps(metadata))
    with pytest.raises(IncompleteBundleError, match="decision_threshold"):
        Bundle.load(spark, str(bundle_copy))


def test_rejects_tree_with_missing_node(bundle):
    nodes = trees.trees_to_nodes(bundle.boosted_trees[:2])
    with pytest.raises(ValueError, match="Tree 2 is not whole"):
        trees.trees_from_nodes(nodes[:-1], lambda leaf, _: leaf.leaf_value)


def test_rejects_models_exceeding_max_nodes(spark, monkeypatch):
    monkeypatch.setattr(trees, "MAX_NODES", 100)
    with pytest.raises(ValueError, match="more than 100 nodes"):
        load_latest_bundle(spark, sample_dir("sf0.001"))


def test_load_latest_bundle_raises_without_releases(spark, tmp_path):
    with pytest.raises(ValueError, match="no released detector"):
        load_latest_bundle(spark, write_tables(tmp_path))
