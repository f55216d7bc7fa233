from __future__ import annotations

import pytest

from shoplens.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("shoplens-tests", master="local[8]",
                            conf={"spark.sql.shuffle.partitions": "8",
                                  "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()
