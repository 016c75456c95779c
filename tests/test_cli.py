"""The command line runs a job and writes its result."""

from __future__ import annotations

import os
import subprocess
import sys

from adspark.jobs import JOB_NAMES, job

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def test_every_job_name_resolves():
    assert len(JOB_NAMES) == len(set(JOB_NAMES))
    for name in JOB_NAMES:
        assert callable(job(name)), name


def test_cli_writes_a_report(sf0001, tmp_path):
    out = tmp_path / "report"
    cmd = [sys.executable, "-m", "adspark", "kpi_by_region", sf0001, "--out", str(out), "--master", "local[2]",
           "--conf", "spark.ui.enabled=false", "--conf", f"adspark.output.dir={tmp_path / 'store'}"]
    done = subprocess.run(cmd, cwd=REPO, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(name.endswith(".parquet") for name in os.listdir(out))


def test_cli_passes_job_parameters(sf0001, tmp_path):
    out = tmp_path / "adhoc"
    cmd = [sys.executable, "-m", "adspark", "adhoc_sql_over_log", sf0001, "--out", str(out), "--format", "json",
           "--param", "sql=select count(*) as n from log", "--master", "local[2]",
           "--conf", f"adspark.output.dir={tmp_path / 'store'}"]
    done = subprocess.run(cmd, cwd=REPO, capture_output=True, text=True, timeout=600)
    assert done.returncode == 0, done.stderr[-2000:]
    text = "".join(p.read_text() for p in out.glob("*.json"))
    assert '"n":1000' in text
