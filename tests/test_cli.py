import json

import pytest

from quotemill.cli import main


def run_cli(*args):
    main([str(arg) for arg in args])


@pytest.fixture
def settings_file(tmp_path):
    path = tmp_path / "settings.json"
    path.write_text(
        json.dumps(
            {"moving_averages": [[3, 1]], "ewmas": [], "returns": [], "rolling": []}
        )
    )
    return path


def test_invalid_settings_fail_before_job_starts(settings_file, capsys):
    settings_file.write_text('{"fill": "nearest"}')
    with pytest.raises(SystemExit):
        run_cli("features", "unused", "--panel", "unused", "--settings", settings_file)
    assert "unknown fill method 'nearest'" in capsys.readouterr().err


def test_missing_input_path_exits_with_error_message(spark, tmp_path):
    with pytest.raises(SystemExit, match="does not exist"):
        run_cli("ingest", tmp_path / "nowhere", tmp_path / "panel")
