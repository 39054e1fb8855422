import os

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from reelwise.limits import CONF_PREFIX
from tests import odd_tables
from tests.support import SCHEMAS, get_executed_plan, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session that exposes code assuming a UTC time zone or that workers can import the package."""
    settings = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Pacific/Auckland",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = SparkSession.builder.master("local[4]").config(map=settings).getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for one test. Keyword arguments set size limits."""
    overridden_keys = []

    def apply_overrides(settings=None, **limits):
        for key, value in {
            **(settings or {}),
            **{CONF_PREFIX + name: limit for name, limit in limits.items()},
        }.items():
            overridden_keys.append(key)
            spark.conf.set(key, str(value))

    yield apply_overrides
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def no_broadcast(configure):
    """Disable automatic broadcast joins and lower the hot key threshold to simulate large, skewed tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": -1}, hot_key_rows=20)


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the plan of every DataFrame written to Parquet during the test, including intermediate tables."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def record_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    return plans


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), **dict.fromkeys(SCHEMAS, ()))
