import os
from pathlib import Path

import pytest

from modelkiln.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import add_file


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "modelkiln-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Keep small inputs in multiple partitions so that groups are actually split.
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            # A half-hour offset with daylight saving time exposes code that does not use UTC.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def dirty(data_root, small) -> str:
    """Return the path of the dataset with extra nulls and duplicates, falling back to ``small``."""
    dirty_dir = data_root / "odd"
    return str(dirty_dir) if dirty_dir.is_dir() else small


@pytest.fixture(scope="session", params=["dirty", "odd", "empty"])
def data_dir(request, spark, dirty, tmp_path_factory) -> str:
    """Parametrize tests over the dirty, synthetic edge-case and empty datasets."""
    if request.param == "dirty":
        return dirty
    tmp_dir = tmp_path_factory.mktemp(request.param)
    for name, rows in generate_edge_case_tables(seed=1).items():
        add_file(tmp_dir, name, rows if request.param == "odd" else [])
    return str(tmp_dir)
