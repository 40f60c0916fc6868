from contextlib import ExitStack

import pytest
from pyspark.sql import DataFrame, SparkSession

from rollbook import regions
from rollbook.operators import limits
from rollbook.session import build_session, changed_settings
from rollbook.sources.tables import InputTables
from rollbook.sources.warehouse import Warehouse
from tests import awkward
from tests.support import get_shared_data_dir, write_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m -Xms2g",
        # Tests that count shuffled rows look up all stages of their jobs, including skipped ones.
        "spark.ui.retainedStages": "100000",
        # Use a zone far from UTC to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Manila",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> InputTables:
    return InputTables(
        spark, write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())
    )


@pytest.fixture(params=["awkward", "shared"])
def any_tables(request, spark, awkward_tables) -> InputTables:
    return (
        awkward_tables
        if request.param == "awkward"
        else InputTables(spark, get_shared_data_dir("sf0.01"))
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def aliases(spark) -> DataFrame:
    return regions.default_aliases(spark)


@pytest.fixture(scope="session")
def islands(spark) -> DataFrame:
    return regions.default_islands(spark)


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))


@pytest.fixture
def large_scale(monkeypatch, settings) -> None:
    """Force the large-table code paths on small inputs: disable broadcasts and split groups across tasks."""
    monkeypatch.setattr(limits, "ONE_TASK_ROWS", 3)
    monkeypatch.setattr(limits, "ONE_TASK_BYTES", -1)
    monkeypatch.setattr(limits, "BROADCAST_BYTES", -1)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
        }
    )
