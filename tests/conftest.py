import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from spendlens.session import build_session
from spendlens.sources import versioned
from tests.helpers import as_if_huge
from tests.odd_tables import generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "4",
        # AQE would otherwise coalesce small inputs into one partition, hiding bugs at partition boundaries.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        # Use a non-UTC time zone to expose unintended timestamp conversions.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("spendlens-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["sample", "odd", "empty"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["sample", "odd"])
def filled_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def at_scale(spark):
    with as_if_huge(spark):
        yield


@pytest.fixture
def stop_at_commit(monkeypatch):
    """Return a context manager that fails a job after it writes a version of the given table, but before the commit."""
    create_file = versioned.create_file

    @contextmanager
    def inject_commit_failure(table_name):
        def create_file_or_fail(spark, path, text):
            if f"/{table_name}/" in path:
                raise OSError("stopped by the test")
            create_file(spark, path, text)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(versioned, "create_file", create_file_or_fail)
            yield

    return inject_commit_failure
