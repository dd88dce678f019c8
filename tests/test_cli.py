"""CLI tests that run commands in sequence on a synthetic survey, as a scheduler would."""

from pathlib import Path

import pytest

from emberwatch import cli
from emberwatch.commands import COMMANDS
from emberwatch.sources.lake import Lake


@pytest.fixture
def run(spark, lake, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command: str, status: int = 0, **options: object) -> str:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        assert cli.main([command, f"--lake={lake.folder}", *flags]) == status
        return "".join(capsys.readouterr())

    return run_command


def test_every_command_prints_help(capsys):
    for command in COMMANDS:
        with pytest.raises(SystemExit):
            cli.main([command.__name__.replace("_", "-"), "--help"])
        assert "--lake" in capsys.readouterr().out


def test_failed_command_prints_error_and_exits_nonzero(run):
    assert "no model named 'burnout_model'" in run("score-workforce", status=1)
    assert "decile_table" in run("query", status=1, name="unheard_of")


def test_end_to_end_from_survey_csv_to_saved_predictions(
    spark, lake, awkward_folder, run, tmp_path: Path
):
    bucket_dir, batches_dir, scored_dir = (
        tmp_path / name for name in ("bucket", "batches", "scored")
    )
    bucket_dir.mkdir()
    lines = (
        f"{employee_id},{30 + employee_id},{int(employee_id > 25)}\n"
        for employee_id in range(40)
    )
    (bucket_dir / "wave.csv").write_text(
        "EmployeeID,WorkHoursPerWeek,BurnoutRisk\n" + "".join(lines)
    )
    assert "gold_rows=40" in run(
        "run-medallion", bucket=bucket_dir, object_name="wave.csv"
    )
    assert "written_rows=40" in run("load-silver", mode="latest")
    assert "40 rows saved" in run("export-snapshot", folder=tmp_path / "snapshot")
    assert "false" in run("query", name="training_readiness", output="readiness")
    assert "trainable: boolean" in run("show", table="readiness")

    for name in ("model_versions", "model_weights", "topic_messages"):
        lake.copy_from(Lake(spark, awkward_folder), name)
    assert "40 predictions" in run("score-workforce")
    written_count = run(
        "ingest-topic", subscription=tmp_path / "ingest", folder=batches_dir
    ).split()[0]
    for count in (written_count, 0):
        assert f"{count} lines" in run(
            "predict-files", input_folder=batches_dir, output_folder=scored_dir
        )
        assert f"saved_rows={count}," in run("save-predictions", folder=scored_dir)
    assert "mean_probability" in run("update-monitor", view="hourly")
