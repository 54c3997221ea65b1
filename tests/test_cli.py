"""The command-line runner lists and runs jobs."""

import os

import pyarrow.parquet as pq

from sluice.__main__ import jobs, main


def test_every_job_is_listed():
    names = jobs()
    for expected in ("daily_op_summary", "ingest_op_log", "infer_schema", "upsert_set", "tag_users", "topic_scan"):
        assert expected in names


def test_runs_a_job_to_parquet(spark, sf01, tmp_path):
    out = str(tmp_path / "summary")
    assert main(["group_max", sf01, "--out", out]) == 0
    table = pq.read_table(out)
    assert table.column_names == ["branch", "max_level"] and table.num_rows > 0
    assert os.path.isdir(out)
