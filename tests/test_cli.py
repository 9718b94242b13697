"""Test the command-line interface."""

import pytest

from tallyloom.cli import main
from tallyloom.plans.catalog import all_queries
from tests.rows import goal, write_tables


def test_help_lists_every_query(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(all_queries()) <= set(capsys.readouterr().out.split())


def test_query_parameters_are_accepted_as_cli_options(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, match_events=[goal(1, season="2020", away_team="Rovers")]
    )
    args = ["league_table", data_dir, "--competition", "League", "--season", "2020"]
    main(args)
    assert "Rovers" in capsys.readouterr().out
    main([*args, "--save", f"{tmp_path}/table"])
    assert spark.read.parquet(f"{tmp_path}/table").count() == 2


def test_missing_input_exits_with_one_line_error(spark, tmp_path):
    with pytest.raises(SystemExit, match="match_events.parquet"):
        main(["match_results", str(tmp_path)])


def test_ml_experiments_accepts_custom_random_forest_options(
    spark, small_dir, tmp_path
):
    options = [
        "--cases",
        "weekday:humidity+hour",
        "--num-trees",
        "2",
        "--max-depth",
        "1",
    ]
    main(
        [
            "ml_experiments",
            small_dir,
            *options,
            "--seed",
            "7",
            "--save",
            f"{tmp_path}/scores",
        ]
    )
    (scores,) = spark.read.parquet(f"{tmp_path}/scores").collect()
    assert (
        scores[:2] == ("weekday", "humidity+hour")
        and scores.pct_within_2 >= scores.pct_correct
    )
