"""Tests for the command-line interface."""

import shutil

import pytest

from skyproof.cli import main
from tests.support import sample_dir


def test_list_prints_job_descriptions(capsys):
    main(["list"])
    assert (
        "roc_auc: The exact area under the ROC curve."
        in capsys.readouterr().out.splitlines()
    )


def test_run_writes_job_output_and_result(spark, tmp_path):
    output_dir = str(tmp_path / "map")
    result_dir = str(tmp_path / "result")
    data_dir = sample_dir("sf0.001")
    main(
        [
            "run",
            "threat_map",
            "--data",
            data_dir,
            "--output",
            output_dir,
            "--result",
            result_dir,
        ]
    )
    assert (
        spark.read.parquet(output_dir).count()
        == spark.read.parquet(result_dir).count()
        > 0
    )


def test_stream_catch_up_processes_available_input(spark, tmp_path):
    data_dir = sample_dir("sf0.001")
    feed_dir = tmp_path / "feed"
    output_dir = tmp_path / "job"
    feed_dir.mkdir()
    shutil.copy(f"{data_dir}/score_archive.parquet", feed_dir)
    path_args = [f"--feed={feed_dir}", f"--output={output_dir}", f"--data={data_dir}"]
    main(["stream", "threat_feed", *path_args, "--catch-up"])
    assert list(output_dir.glob("threats/*/windows/*/*.parquet"))


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["run", "roc_auc", "--data=x", "--output=y"], "stores nothing"),
        (["stream", "verdicts", "--feed=x", "--output=y"], "needs --data"),
    ],
)
def test_rejects_invalid_job_options(arguments, message):
    with pytest.raises(SystemExit, match=message):
        main(arguments)
