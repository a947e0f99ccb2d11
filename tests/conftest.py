import os
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def tables(scale: str) -> str:
    """Folder of one scale of the test tables (``sf0.001``, ``sf0.01``, ``sf0.1``) or the ``odd`` copy."""
    path = os.path.join(DATA_ROOT, scale)
    if not os.path.isdir(path):
        pytest.skip(f"no test tables at {path}")
    return path


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from eventloom.session import build_session

    spark = build_session(
        app_name="eventloom-tests",
        master="local[*]",
        **{
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    if not spark.sparkContext.getCheckpointDir() and not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("checkpoints")))
    spark.sparkContext.setLogLevel("ERROR")
    yield spark
    spark.stop()
