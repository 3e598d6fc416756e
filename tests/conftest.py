import os
import tempfile

import pytest

from viewdelta.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="viewdelta-tests-")
    session = build_session("local[4]", app_name="viewdelta-tests", shuffle_partitions=4, extra={
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.viewdelta.output.dir": os.path.join(scratch, "outputs"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
