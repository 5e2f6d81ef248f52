import os
import tempfile
from pathlib import Path

import pytest

from reviewlens.session import local_session


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="reviewlens-tests-")
    session = local_session(
        4,
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": f"{scratch}/checkpoints",
        },
    )
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return str(data_root() / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    odd = data_root().parent / "odd" if not (data_root() / "odd").exists() else data_root() / "odd"
    return str(odd)


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="reviewlens-run-")
