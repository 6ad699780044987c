import os
from pathlib import Path

import pytest

from seriesmart.session import create_session, settings
from tests.awkward_data import edge_case_tables
from tests.support import MANY_TASKS_SETTINGS, SKEW_SETTINGS, write_tables


@pytest.fixture(scope="session")
def spark():
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


class _DataDirs(dict):
    def __missing__(self, name: str):
        pytest.skip(f"TEST_DATA_DIR has no {name} tables")


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory):
    """Map dataset names to input directories: external, edge-case and empty datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    data_root = Path(os.environ["TEST_DATA_DIR"])
    dirs = _DataDirs(
        {"odd": str(data_root / "odd")} if (data_root / "odd").is_dir() else {}
    )
    dirs |= {
        "small": str(data_root / "sf0.001"),
        "medium": str(data_root / "sf0.01"),
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }
    return dirs


@pytest.fixture
def split_groups(spark):
    with settings(spark, SKEW_SETTINGS):
        yield


@pytest.fixture
def many_tasks(spark):
    with settings(spark, MANY_TASKS_SETTINGS):
        yield
