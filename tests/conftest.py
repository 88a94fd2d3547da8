import os

import pytest

from termtally.session import build_session


@pytest.fixture(scope="session")
def spark():
    assert os.environ.get("TEST_DATA_DIR"), "set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1"
    session = build_session("local[8]", app_name="termtally-tests", shuffle_partitions=8,
                            conf={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
