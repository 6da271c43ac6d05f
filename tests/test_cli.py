"""Tests for the command-line interface."""

import json

import pytest

from cartilha.cli import main
from tests.builders import make_student, write_extracts

STUDENTS = [make_student(1, 700.0, 2023), make_student(1), make_student(2, None)]


def test_loads_programme_config_from_file(spark, tmp_path, capsys):
    config_path = tmp_path / "programme.json"
    config_path.write_text(
        json.dumps({"base_year": 2024, "current_year": 2025, "stream_years": [2026]})
    )
    extracts_dir = write_extracts(tmp_path, alunos=STUDENTS)
    assert (
        main(
            [
                "--programme",
                str(config_path),
                "report",
                "risk_transitions",
                "--input",
                extracts_dir,
            ]
        )
        == 0
    )
    assert "status_2025" in capsys.readouterr().out


def test_help_lists_reports(capsys):
    with pytest.raises(SystemExit):
        main(["report", "--help"])
    assert "school_scorecard" in capsys.readouterr().out
