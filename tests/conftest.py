import os
from pathlib import Path

import pytest

from filingdesk.session import build_session
from tests import odd_tables
from tests.support import TINY_LIMITS


@pytest.fixture(scope="session")
def spark():
    """Provide a local SparkSession that retries a failed task once, to mimic cluster retries."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # A time zone with DST exposes results that wrongly depend on the session time zone.
            "spark.sql.session.timeZone": "America/Santiago",
            "spark.driver.memory": "8g",
            # Short jobs run faster without the JVM's optimizing JIT compiler.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.codegen.cache.maxEntries": "5000",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def small_groups_count_as_large():
    """Lower the size thresholds so that small inputs exercise the slicing and salting paths."""
    with pytest.MonkeyPatch.context() as patch:
        for (module, name), value in TINY_LIMITS.items():
            patch.setattr(module, name, value)
        yield


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})
