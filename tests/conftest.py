import os
import tempfile
import time

import duckdb
import pytest

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ("character_snapshots", "ranking_pages", "world_snapshots", "identity_overrides")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


def odd_dir() -> str:
    """Small copy of the tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def spark():
    from lifeline.session import build_session
    extra = {"spark.driver.memory": "4g", "spark.ui.showConsoleProgress": "false",
             "spark.sql.execution.arrow.pyspark.enabled": "true"}
    # Tests run locally, so a local folder stands in for the shared one.
    extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="lifeline-ckpt-")
    s = build_session(master="local[4]", app_name="lifeline-tests", shuffle_partitions=8,
                      extra=extra)
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return odd_dir()


def duck_for(base_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con
