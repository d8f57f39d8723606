"""Fixtures for the shared Spark session and the three test data directories."""

import os
from collections.abc import Callable, Iterator
from contextlib import chdir, contextmanager

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from floodrate.session import build_session
from tests import awkward
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.master": "local[4]",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
    }
    # Start Spark outside the repository so that, as on a cluster, Python workers cannot import the package.
    with chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("floodrate-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configured(spark: SparkSession):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_conf(settings: dict[str, object]) -> Iterator[None]:
        original_settings = {name: spark.conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_settings.items():
                spark.conf.set(name, value)

    return override_conf


@pytest.fixture
def plans_run(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch, configured
) -> Iterator[list]:
    """Capture the physical plan of each action in a test, with auto-broadcast disabled to simulate large tables."""
    plans, df_class = [], type(spark.range(0))

    def capture_plan(action: Callable, get_df: Callable) -> Callable:
        def wrapper(self, *args, **kwargs):
            plan = get_df(self)._jdf.queryExecution().executedPlan()
            plans.append(
                plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
            )
            return action(self, *args, **kwargs)

        return wrapper

    for name in ("checkpoint", "collect", "count", "isEmpty"):
        monkeypatch.setattr(
            df_class, name, capture_plan(getattr(df_class, name), lambda df: df)
        )
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        capture_plan(DataFrameWriter.parquet, lambda writer: writer._df),
    )
    with configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 2000,
        }
    ):
        yield plans


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of small tables with many nulls, ties, boundary values, duplicates and skewed keys."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def any_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)
