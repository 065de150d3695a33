import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.helpers import FAST_JVM_OPTIONS, setting, write_tables
from tests.odd_data import generate_edge_case_rows
from tickloom.operators.slices import SLICE_ROWS_CONF
from tickloom.session import build_session
from tickloom.sources import live_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": FAST_JVM_OPTIONS,
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use an unusual UTC offset to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_shared_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 2
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return _get_shared_data_dir("sf0.001")


@pytest.fixture(scope="session")
def tables() -> str:
    return _get_shared_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_tables(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture
def small_slices(spark: SparkSession) -> Iterator[None]:
    """Split small inputs into many slices to simulate a large input."""
    with setting(spark, SLICE_ROWS_CONF, "5"):
        yield


@pytest.fixture(params=["whole", "sliced"])
def any_slicing(request: pytest.FixtureRequest) -> None:
    """Run a test both with and without slicing."""
    if request.param == "sliced":
        request.getfixturevalue("small_slices")


@pytest.fixture
def quick_folds(monkeypatch: pytest.MonkeyPatch) -> None:
    """Compact live tables every second batch so that short tests exercise compaction."""
    monkeypatch.setattr(live_table, "FOLD_LAYERS", 2)
