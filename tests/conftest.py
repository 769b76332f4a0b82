import os
import sys
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.brute.world import ReferenceRegistry
from tests.village import VILLAGE, write_tables
from wayleave.queries import catalogue
from wayleave.session import build_spark_session
from wayleave.sources.store import Store


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a non-UTC zone, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Shanghai",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    session = build_spark_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def make_tables(data_dir, tmp_path_factory):
    """Return a factory that writes rows to a directory of input tables. Omitted tables are empty by default."""

    def write_input_tables(tables: dict, on_top: bool = False) -> str:
        return write_tables(
            tmp_path_factory.mktemp("tables"), tables, data_dir / "sf0.001", on_top
        )

    return write_input_tables


@pytest.fixture(scope="session")
def village(make_tables) -> str:
    """Return an input directory containing only the hand-built village dataset."""
    return make_tables(VILLAGE)


@pytest.fixture(scope="session")
def village_world(village) -> ReferenceRegistry:
    return ReferenceRegistry.read(village)


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="module")
def background():
    """Yield a thread pool for independent Spark jobs. Single-threaded query planning dominates on small inputs."""
    pool = ThreadPoolExecutor(4)
    original_interval = sys.getswitchinterval()
    # Switch threads more often, or the brute-force reference would hold the GIL between any two JVM calls.
    sys.setswitchinterval(0.0001)
    yield pool
    pool.shutdown(cancel_futures=True)
    sys.setswitchinterval(original_interval)


@pytest.fixture(scope="module")
def selected_names(request) -> list[str]:
    """Return the distinct `name` parameters of the tests selected to run in the requesting module."""
    tests = (
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    )
    return list(
        dict.fromkeys(
            test.callspec.params["name"]
            for test in tests
            if "name" in test.callspec.params
        )
    )


@pytest.fixture(scope="module")
def results(spark, folder, background, selected_names):
    """Run the module's queries concurrently on its `folder` and return futures of Arrow tables, keyed by name."""

    def run_query(name: str):
        return catalogue()[name](spark, folder).toArrow()

    return {name: background.submit(run_query, name) for name in selected_names}
