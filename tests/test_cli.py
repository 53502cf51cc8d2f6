"""CLI tests that run against the shared test SparkSession."""

from __future__ import annotations

import pytest

from tablewright import cli
from tablewright.storage import unique_name
from tests.awkward_tables import make_flight_line


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda **_: spark)


def test_help_lists_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["run", "--help"])
    help_words = capsys.readouterr().out.split()
    assert "order_family" in help_words and "replay_posts" not in help_words


def test_job_accepts_options_and_writes_output(spark, awkward_dir, tmp_path, capsys):
    output_path = str(tmp_path / "top")
    cli.main(
        [
            "run",
            "worst_delays_top",
            "--data",
            awkward_dir,
            "--count",
            "3",
            "--output",
            output_path,
            "--explain",
        ]
    )
    assert spark.read.parquet(output_path).count() == 3
    assert "Shuffles: 0" in capsys.readouterr().out


def test_flights_are_loaded_compacted_described_and_queried(tmp_path, capsys):
    (tmp_path / "legs.txt").write_text(make_flight_line())
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "my tables"),
        "--namespace",
        unique_name("cli"),
    ]
    for _ in range(2):
        cli.main(["load-flights", str(tmp_path / "legs.txt"), "legs", *warehouse_args])
    cli.main(["compact", "legs", *warehouse_args])
    cli.main(["describe", "legs", *warehouse_args])
    cli.main(
        [
            "sql",
            "SELECT 'found ' || count(*) FROM legs WHERE origin = ?",
            "AAA",
            *warehouse_args,
        ]
    )
    stdout = capsys.readouterr().out
    assert all(
        text in stdout
        for text in ("files_before=2, files_after=1", "arrdelayslot", "found 2")
    )


def test_imports_csv_and_reports_storage(tmp_path, capsys):
    (tmp_path / "rows.csv").write_text("amount\n1.5\nNA\n")
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "tables"),
        "--namespace",
        unique_name("cli"),
    ]
    cli.main(
        [
            "import-csv",
            str(tmp_path / "rows.csv"),
            "sales",
            "--null-token",
            "NA",
            *warehouse_args,
        ]
    )
    cli.main(["storage", *warehouse_args])
    stdout = capsys.readouterr().out
    assert "double" in stdout and "sales_rejects" in stdout
