import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from countermill.plans.workspace import Workspace
from countermill.session import configure
from tests import awkward
from tests.support import write_archive

# The tests run many tiny jobs, so reduce the overhead of JIT compilation and of the subprocesses
# that Hadoop's local file system spawns to set permissions.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    " -Djdk.lang.Process.launchMechanism=VFORK"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.lightweightPlanChangeValidation", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.shuffle.partitions", "3")
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(base_dir / "shared"))
    return configure(session)


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables() -> dict[str, list[dict]]:
    return awkward.generate_tables()


@pytest.fixture(scope="session")
def awkward_archive(tmp_path_factory, awkward_tables) -> str:
    return write_archive(tmp_path_factory.mktemp("awkward"), **awkward_tables)


@pytest.fixture
def work(spark, awkward_archive) -> Iterator[Workspace]:
    """A workspace for the edge-case archive, with a fresh directory and database."""
    workspace = Workspace(spark, awkward_archive)
    yield workspace
    workspace.drop()


@pytest.fixture
def sheet(tmp_path) -> str:
    """The path of a formula sheet that defines the sum and the ratio of counters 1 and 2."""
    path = tmp_path / "sheet.csv"
    path.write_text(
        '"kpi_id","kpi_name","formula","raw_formula"\n'
        '"10","total","SUM(Counter_1)+SUM(Counter_2)", "1 + 2"\n'
        '"20","ratio","MIN(Counter_1)/MAX(Counter_2)", "1 / 2"\n'
    )
    return str(path)


@pytest.fixture
def inbox(tmp_path) -> Path:
    """An empty landing directory."""
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    return landing_dir
