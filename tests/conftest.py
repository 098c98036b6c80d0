import os
import sys

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
for path in (ROOT, os.path.dirname(os.path.abspath(__file__))):
    if path not in sys.path:
        sys.path.insert(0, path)
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from tributary.session import build_session
    s = build_session("local[*]", shuffle_partitions=8,
                      checkpoint=str(tmp_path_factory.mktemp("checkpoints")))
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def records(spark):
    """Build a record frame from (key, value, partition, offset, timestamp) tuples."""
    from datetime import datetime, timezone

    from tributary.sources.records import RECORD_SCHEMA

    def make(rows):
        fixed = []
        for key, value, partition, offset, ts in rows:
            if isinstance(ts, str):
                ts = datetime.fromisoformat(ts).replace(tzinfo=timezone.utc)
            fixed.append((key, value, partition, offset, ts))
        return spark.createDataFrame(fixed, RECORD_SCHEMA)
    return make


def at(i: int) -> str:
    """Log time of the i-th record in a test log: one second apart."""
    return f"2026-02-01T00:{i // 60:02d}:{i % 60:02d}"


def undo_last_commit(checkpoint: str) -> None:
    """As after a crash between writing a batch and recording it: the batch runs again."""
    last = max(int(name) for name in os.listdir(f"{checkpoint}/commits") if name.isdigit())
    for name in (f"{last}", f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")
