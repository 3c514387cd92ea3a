import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))

session = __import__("orderlens.session", fromlist=["local_session", "ensure_checkpoint_dir"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    s = session.local_session(cores=4, shuffle_partitions=8, app="orderlens-tests")
    session.ensure_checkpoint_dir(s, lambda: str(tmp_path_factory.mktemp("checkpoints")))
    yield s


@pytest.fixture(scope="session")
def data_root():
    root = os.environ["TEST_DATA_DIR"]
    return root.rstrip("/")
