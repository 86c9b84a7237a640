import os
import uuid
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from reelwise.session import (
    BROADCAST_ROWS,
    JOIN_SLICE_ROWS,
    PAIR_SLICE_ROWS,
    build_session,
)
from reelwise.sources.database import Database
from reelwise.sources.tables import Tables
from tests.odd_tables import write_edge_case_tables

# Compilation and connection overhead dominates thousands of tiny jobs; these settings halve it.
TEST_SESSION_SETTINGS = {
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.python.unix.domain.socket.enabled": "true",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

RATINGS_CSV = """userId,movieId,rating,timestamp
1,10,10.0,1000
1,20,9.5,1001
1,99,4.50,1002
5000000000,10,4,1003
"""
MOVIES_CSV = """movieId,title,genres
10,Paper Moonrise (1995),Comedy
20,"Harbor, The (1995)",Drama
30,,Drama
"""


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    folder = tmp_path_factory.mktemp("spark")
    session = build_session(
        "reelwise-tests",
        "local[*]",
        {
            **TEST_SESSION_SETTINGS,
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.warehouse.dir": str(folder / "warehouse"),
            "spark.reelwise.tableBuckets": "4",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone or on Arrow batch boundaries.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of the sample tables", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample(spark, data_root) -> Tables:
    """Return the mid-sized (sf0.01) sample tables."""
    return Tables(spark, f"{data_root}/sf0.01")


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory) -> Tables:
    """Return small tables of edge-case rows."""
    folder = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(folder)
    return Tables(spark, str(folder))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_values = {}

    def set_conf(key: str, value: object) -> None:
        original_values.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def tight_limits(configure) -> None:
    """Lower the size thresholds so that small tables use the query plans meant for large ones."""
    configure(BROADCAST_ROWS.setting, 20)
    configure(JOIN_SLICE_ROWS.setting, 30)
    configure(PAIR_SLICE_ROWS.setting, 4)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture(params=["within limits", "beyond limits"])
def either_plan(request) -> None:
    """Run a test once with the default limits and once with `tight_limits`."""
    if request.param == "beyond limits":
        request.getfixturevalue("tight_limits")


@pytest.fixture
def database(spark) -> Database:
    return Database.embedded(spark, uuid.uuid4().hex)


@pytest.fixture
def files(tmp_path) -> tuple[str, str]:
    """Write small ratings and movies CSV files and return their paths."""
    (tmp_path / "ratings.csv").write_text(RATINGS_CSV)
    (tmp_path / "movies.csv").write_text(MOVIES_CSV)
    return str(tmp_path / "ratings.csv"), str(tmp_path / "movies.csv")
