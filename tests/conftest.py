import os
import tempfile

import duckdb
import pytest

from cauce.session import build_session

TABLES = ("athletes", "run_log", "swim_log", "receipt_files", "game_catalog", "game_sales", "pets", "houses",
          "wine_samples", "press_runs", "grey_images", "audio_clips")


def data_root() -> str:
    # The folder holding sf0.001, sf0.01 and sf0.1 must be given explicitly.
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app="cauce-tests", shuffle_partitions=8)
    try:
        session.sparkContext.getCheckpointDir() or session.sparkContext.setCheckpointDir(
            tempfile.mkdtemp(prefix="cauce-test-ckpt-"))
    except Exception:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cauce-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def small_dir():
    return f"{data_root()}/sf0.001"


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"create view {t} as select * from read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_for(sf_dir)
