"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from kerbline import cli
from kerbline.catalog import JOBS
from kerbline.dashboard.selection import Between


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)


def test_help_lists_all_jobs():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in JOBS)


def test_parses_range_filter():
    filters = '{"year": {"from": 2020, "to": 2024}, "hour": [8, 17]}'
    args = cli.build_parser().parse_args(
        ["ad_hoc_measure_query", "in", "--filters", filters]
    )
    assert args.filters == {"year": Between(2020, 2024), "hour": [8, 17]}


def test_prints_or_saves_result(spark, files, tmp_path, capsys):
    files.whole_crash(road_name="O'HARA")
    files.whole_crash(node_id="101", severity="1")
    source = files.write(tmp_path / "in")
    output = str(tmp_path / "saved")
    assert cli.main(["road_name_search", source, "--text", "o'H"]) == 0
    stdout = capsys.readouterr().out
    assert "O'HARA ROAD" in stdout and "QUILL" not in stdout
    assert (
        cli.main(
            ["ksi_crash_count", source, "--years", "[2021, 2021]", "--save", output]
        )
        == 0
    )
    assert spark.read.parquet(output).first().ksi_crashes == 1
