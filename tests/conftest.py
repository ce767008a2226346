import os

import pytest

from roadpulse.session import build_session

DATA_DIR = os.environ["TEST_DATA_DIR"]


def scale_dir(name: str) -> str:
    return os.path.join(DATA_DIR, name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    work = tmp_path_factory.mktemp("work")
    session = build_session("roadpulse-tests", master="local[4]", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": str(work / "checkpoints")})
    session.sparkContext.setCheckpointDir(str(work / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return scale_dir("sf0.001")
