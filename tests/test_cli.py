"""The command-line entry point lists and runs jobs."""

import os

import pytest

from helpers import folder
from mapaudit.__main__ import available_jobs, main
from mapaudit.plans import runs
from mapaudit.sources.tables import read_pbf_files


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "midway_junctions" in listed and "streaming_census" in listed
    assert sorted(listed) == sorted(available_jobs())


def test_runs_a_job_to_parquet(spark, tmp_path):
    out = str(tmp_path / "census")
    assert main(["dataset_census", folder("sf0.001"), "--out", out]) == 0
    row = spark.read.parquet(out).collect()[0]
    assert row.entities == row.nodes + row.ways + row.relations


def test_runs_a_writing_job_on_extract_files(spark, tmp_path):
    for row in read_pbf_files(spark, folder("sf0.001")).collect():
        path = tmp_path / "files" / row.path.lstrip("/")
        os.makedirs(path.parent, exist_ok=True)
        path.write_bytes(row.content)
    lines, out = str(tmp_path / "lines"), str(tmp_path / "out")
    assert main(["midway_junction_export", str(tmp_path / "files"), "--files", "--write-to", lines, "--out", out]) == 0
    expected = sorted(r.line for r in runs.midway_junction_export(spark, folder("sf0.001")).collect())
    assert expected and sorted(r.value for r in spark.read.text(lines).collect()) == expected
    assert sorted(r.line for r in spark.read.parquet(out).collect()) == expected


@pytest.mark.parametrize("arguments", [["midway_junctions", "x", "--files"], ["frame_bboxes", "x", "--files", "--write-to", "y"],
                                       ["midway_junction_export", "x", "--write-to", "y"]])
def test_refuses_what_a_job_cannot_do(spark, arguments):
    with pytest.raises(SystemExit):
        main(arguments)
