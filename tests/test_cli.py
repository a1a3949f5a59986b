"""Tests that each CLI subcommand runs its job and that invalid input prints an error without a stack trace."""

import pytest

from postlens.cli import main
from postlens.sources.archive import unpack_archive
from postlens.sources.tables import read_table

POSTS = "--posts {data}/labelled_posts.parquet"

# Maps each command to a path it must create in its output directory.
COMMANDS = {
    "normalise-files --exports {inputs}/exports": "labelled_posts.csv",
    "normalise-tables --tables {data}": "labelled_posts.parquet",
    "merge --tables {data} --load-name first": "posts/load_no=0",
    f"train {POSTS} --learners logistic": "model_results.json",
    f"train-drafts {POSTS} --learner logistic": "draft_model/model.json",
    f"report {POSTS} --score-log {{data}}/score_log.parquet": "model_results.json",
    f"explain {POSTS} --model {{data}} --sample-size 50": "feature_importance.json",
    f"dependence {POSTS} --model {{data}} --features post_hour:platform total_views": "dependence_points",
    f"drift {POSTS} --tables {{data}} --requests {{data}}/draft_requests.parquet": "feature_drift",
    "score --requests {data}/draft_requests.parquet --model {data}": "responses",
    "run --exports {inputs}/exports --stage normalise": "normalise/stage_counts",
    "stream-files --exports {inputs}/exports --max-files 8": "posts/batch_id=1",
    "stream-trending --landing {inputs}/trending_videos --threshold 100": "videos",
    "stream-drafts --landing {inputs}/draft_requests --model {data}": "responses",
    "stream-traffic --landing {inputs}/draft_requests --model {data}": "traffic",
    f"stream-metrics --landing {{inputs}}/score_log {POSTS}": "metrics",
}


@pytest.fixture(scope="module")
def inputs(spark, tiny_data, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    unpack_archive(
        read_table(spark, tiny_data, "export_files"), str(input_dir / "exports")
    )
    for table_name in ("trending_videos", "draft_requests", "score_log"):
        read_table(spark, tiny_data, table_name).write.parquet(
            str(input_dir / table_name)
        )
    return input_dir


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.split()[0])
def test_subcommand_writes_expected_output(tiny_data, inputs, tmp_path, command):
    args = [token.format(data=tiny_data, inputs=inputs) for token in command.split()]
    assert main([*args, "--output", str(tmp_path)]) == 0
    assert (tmp_path / COMMANDS[command]).exists()


def test_missing_input_prints_one_line_error(spark, tmp_path, capsys):
    assert (
        main(
            ["train", "--posts", str(tmp_path / "posts.csv"), "--output", str(tmp_path)]
        )
        == 1
    )
    assert (
        capsys.readouterr().err
        == f"postlens: No labelled post table at {tmp_path}/posts.csv.\n"
    )
