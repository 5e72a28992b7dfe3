"""Check that a process cleans up only its own scratch tables in the shared directory."""

import subprocess
import sys
from pathlib import Path

import streamlens

APPLICATION_SCRIPT = """
import sys
from streamlens.session import build_session
from streamlens.sources.staging import keep

spark = build_session("scratch", "local[1]", {"spark.checkpoint.dir": sys.argv[1]})
print(keep(spark.range(3)).inputFiles()[0])
spark.stop()
"""


def test_process_removes_only_its_own_scratch_tables_on_exit(tmp_path):
    other_process_table = tmp_path / "scratch-of-another-process" / "table"
    other_process_table.parent.mkdir()
    other_process_table.write_text("still in use")

    command = [sys.executable, "-c", APPLICATION_SCRIPT, str(tmp_path)]
    package_root = Path(streamlens.__file__).parents[1]
    stdout = subprocess.run(
        command,
        cwd=package_root,
        check=True,
        capture_output=True,
        text=True,
        timeout=300,
    ).stdout

    assert f"{tmp_path}/scratch-" in stdout
    assert list(tmp_path.glob("scratch-*")) == [other_process_table.parent]
    assert other_process_table.read_text() == "still in use"
