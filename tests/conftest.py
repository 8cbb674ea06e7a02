import os
import tempfile

import pytest

from frostline.session import build_session


def _data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", app_name="frostline-tests", shuffle_partitions=8,
                            extra={"spark.driver.memory": "4g",
                                   "spark.sql.warehouse.dir": tempfile.mkdtemp(prefix="warehouse-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(_data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(_data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(_data_root(), "odd")


@pytest.fixture(scope="session")
def duck(sf_dir):
    from frostline.testing import duckdb_views

    return duckdb_views(sf_dir)


@pytest.fixture(scope="session")
def duck_odd(odd_dir):
    from frostline.testing import duckdb_views

    return duckdb_views(odd_dir)
