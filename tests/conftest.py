import os
import tempfile

import pytest

from tablekit.session import build_session


@pytest.fixture(scope="session")
def spark():
    # A session zone other than UTC: results over naive timestamps must not depend on it.
    session = build_session("local[4]", app="tablekit-tests", shuffle_partitions=8,
                            extra={"spark.sql.session.timeZone": "America/New_York"})
    if not session.conf.get("spark.checkpoint.dir", None) and session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tablekit-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
