from __future__ import annotations

import pytest

from keyloom import __main__ as command_line


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)


def test_job_writes_output_tables_and_result(spark, sample_dir, tmp_path):
    output_dir = str(tmp_path / "out")
    result_dir = str(tmp_path / "result")
    command_line.main(
        [
            "payload_validation",
            sample_dir,
            "--output",
            output_dir,
            "--result",
            result_dir,
        ]
    )
    assert (tmp_path / "out" / "payload_quarantine").exists()
    assert spark.read.parquet(result_dir).count() > 0


@pytest.mark.parametrize(
    ("job", "view"),
    [
        ("client_flat_view", "client_view"),
        ("one_event_type_view", "event_physical_exam_view"),
    ],
)
def test_publishes_views_to_given_namespace(spark, sample_dir, job, view):
    command_line.main([job, sample_dir, "--namespace", "reports"])
    assert spark.table(f"reports.{view}").count() > 0


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["--help"], "event_type_views: Publish"),
        (["no_such_job", "data"], "there is no job"),
        (["observation_rows", "data", "--namespace", "reports"], "takes no namespace"),
    ],
)
def test_prints_help_and_usage_errors(capsys, arguments, message):
    with pytest.raises(SystemExit):
        command_line.main(arguments)
    assert message in "".join(capsys.readouterr())
