import subprocess
import sys
from itertools import count

import pytest
from pyspark import Broadcast
from pyspark.serializers import CloudPickleSerializer

UNPICKLE_WITHOUT_PACKAGE_SCRIPT = """
import pathlib, pickle, sys
sys.modules["streamlens"] = None
for path in pathlib.Path().iterdir():
    pickle.loads(path.read_bytes())
"""


@pytest.fixture(scope="package", autouse=True)
def task_code_needs_no_installed_package(tmp_path_factory):
    """Capture all code these tests send to executors and check that it unpickles without streamlens installed."""
    pickle_dir = tmp_path_factory.mktemp("task-code")
    file_ids = count()
    original_dumps = CloudPickleSerializer.dumps

    def serialize_and_capture(serializer, obj):
        pickled = original_dumps(serializer, obj)
        # Large closures are pickled first, and then again as a broadcast handle.
        if not isinstance(obj, Broadcast):
            (pickle_dir / str(next(file_ids))).write_bytes(pickled)
        return pickled

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(CloudPickleSerializer, "dumps", serialize_and_capture)
        yield
    subprocess.run(
        [sys.executable, "-c", UNPICKLE_WITHOUT_PACKAGE_SCRIPT],
        cwd=pickle_dir,
        check=True,
    )
