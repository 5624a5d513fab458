import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from wattline.session import build_session

    session = build_session(
        "wattline-tests", master="local[4]", shuffle_partitions=8,
        **{"spark.ui.showConsoleProgress": "false", "spark.sql.adaptive.enabled": "true"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wattline-ckpt-"))
    yield session


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)
