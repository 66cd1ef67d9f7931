"""Tests for the command-line interface."""

from functools import wraps
from unittest.mock import Mock

import pytest

from tests.support import assert_same_rows
from tonnecast import cli
from tonnecast.plans import exploration


@pytest.mark.parametrize(
    "arguments", [[], *([name] for name in cli.discover_jobs())], ids=str
)
def test_help_prints_usage(capsys, arguments):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*arguments, "--help"])
    assert "usage: tonnecast" in capsys.readouterr().out


def test_save_to_writes_full_report(spark, awkward_data, tmp_path):
    cli.main(
        [
            "customer_series",
            awkward_data,
            "--ids",
            "1",
            "77",
            "--save-to",
            str(tmp_path / "out"),
        ]
    )
    expected_df = exploration.customer_series(spark, awkward_data).filter(
        "customer_id IN (1, 77)"
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "out")), expected_df)


@pytest.mark.usefixtures("spark")
def test_runs_experiment_from_cli_options(awkward_data, tmp_path, capsys):
    options = [
        "--output",
        str(tmp_path),
        "--experiment",
        "june",
        "--method",
        "last",
        "--origin",
        "201906",
    ]
    cli.main(["run_experiment", awkward_data, *options])
    assert "2019-08-01" in capsys.readouterr().out
    assert (tmp_path / "june" / "naive_last.csv" / "_SUCCESS").exists()


@pytest.mark.parametrize(
    ("job", "options", "expected"),
    [
        (
            "run_experiment",
            "--cohort large --sigma 0.2 --seed 7",
            {"cohort": "large", "sigma": 0.2, "seed": 7},
        ),
        ("basket_series", "--ids 4 5", {"ids": [4, 5]}),
        (
            "product_selection_report",
            "--ids 4 --categories Tea",
            {"ids": [4], "categories": ["Tea"]},
        ),
        (
            "auto_leaderboard",
            "--metric mase --windows 3 --trees 9",
            {"metric": "mase", "windows": 3, "trees": 9},
        ),
        (
            "auto_forecast_quantiles",
            "--candidates theta --depth 2",
            {"candidates": ["theta"], "depth": 2},
        ),
        ("ideal_world_job", "--sigma 0.1 --restart", {"sigma": 0.1, "restart": True}),
        ("forecast_fixed_order_arima", "--order 2 1 0", {"order": [2, 1, 0]}),
        (
            "forecast_deliveries",
            "--sales-file a.gz --targets-file b",
            {"sales_file": "a.gz", "targets_file": "b"},
        ),
    ],
)
def test_options_are_passed_to_job(monkeypatch, job, options, expected):
    original_job = cli.discover_jobs()[job]
    captured_kwargs = {}

    @wraps(original_job)
    def record_call(spark, **kwargs):
        captured_kwargs.update(kwargs)
        return Mock()

    monkeypatch.setattr(f"{original_job.__module__}.{job}", record_call)
    monkeypatch.setattr(cli, "get_session", Mock())
    cli.main([job, "folder", *options.split()])
    assert {name: captured_kwargs[name] for name in expected} == expected
