"""Tests for the command-line interface."""

import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rollvault import cli
from rollvault.catalog import JOBS, summary
from tests.support.campus import TA_ID


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_every_job_has_help(capsys):
    for arguments in (["--help"], *([name, "--help"] for name in JOBS)):
        with pytest.raises(SystemExit, match="0"):
            cli.main(arguments)
    assert "--min-rows" in capsys.readouterr().out


def test_documented_jobs_match_catalog():
    text = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")
    documented_jobs = re.findall(r"^\| `(\w+)` \| (.*) \|$", text, re.MULTILINE)
    assert documented_jobs == [
        (name, summary(job).replace("``", "`")) for name, job in JOBS.items()
    ]


def test_import_reads_rows_from_parquet(campus, tmp_path, capsys):
    pq.write_table(
        pa.table({"line": [1], "course_name": ["Seminar"]}), tmp_path / "new.parquet"
    )
    options = [
        "--table",
        "course",
        "--rows",
        str(tmp_path / "new.parquet"),
        "--label",
        "spring",
    ]
    assert cli.main(["import_records", campus().path, *options]) == 0
    assert re.search(r"loaded\| +5\| +Seminar", capsys.readouterr().out)


def test_passes_options_to_job_and_writes_output(campus, tmp_path, store_dir, capsys):
    output = str(tmp_path / "averages")
    options = ["--store", store_dir, "--min-rows", "1", "--output", output]
    assert cli.main(["safe_course_averages", campus().path, *options]) == 0
    assert sorted(pq.read_table(output)["course_id"].to_pylist()) == [1, 2]
    assert "Published version 1" in capsys.readouterr().out


def test_streaming_job_uses_checkpoint_dir(campus, tmp_path):
    assert (
        cli.main(
            [
                "stream_safe_averages",
                campus().path,
                "--checkpoint-dir",
                str(tmp_path / "state"),
            ]
        )
        == 0
    )
    assert (tmp_path / "state" / "commits" / "0").exists()


def test_protected_read_requires_user_and_authorizes_by_stored_role(campus, capsys):
    data = campus()
    with pytest.raises(SystemExit, match="2"):
        cli.main(["list_accounts", data.path])
    assert cli.main(["list_accounts", data.path, "--as-user", str(TA_ID)]) == 1
    assert "Access denied" in capsys.readouterr().err
    assert cli.main(["search_public_courses", data.path, "--texts", "COURSE 3"]) == 0
    assert "Course 3" in capsys.readouterr().out
