import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from tableprep.session import local_session
    warehouse = tmp_path_factory.mktemp("warehouse")
    session = local_session(4, shuffle_partitions=4,
                            extra={"spark.sql.warehouse.dir": str(warehouse), "spark.driver.memory": "4g"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def workspace(spark, tmp_path):
    from tableprep.workspace import Workspace
    return Workspace(spark, str(tmp_path / "ws"))
