"""Sessions on a plain Spark installation, without settings from outside."""

import os
import subprocess
import sys

import pytest

PROGRAM = """
import sys
from guildhall import build_session, jobs
folder, checkpoint = sys.argv[1:]
spark = build_session(master="local[2]", shuffle_partitions=2, checkpoint_dir=checkpoint or None)
assert jobs.open_balances(spark, folder).count() > 0
print("rows", jobs.admitted_roster(spark, folder).count())
"""


@pytest.mark.parametrize("named", [False, True])
def test_jobs_run_in_a_bare_process(tmp_path, small_dir, named):
    (tmp_path / "conf").mkdir()
    shared = str(tmp_path / "shared") if named else ""
    done = subprocess.run(
        [sys.executable, "-c", PROGRAM, small_dir, shared], capture_output=True, text=True, timeout=300,
        env={**os.environ, "SPARK_CONF_DIR": str(tmp_path / "conf"), "PYTHONPATH": os.getcwd(), "TMPDIR": str(tmp_path)})
    assert "rows" in done.stdout, done.stderr[-2000:]
    assert os.path.isdir(shared) == named
