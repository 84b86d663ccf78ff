"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path
from threading import Event, Thread

import pytest
from pyspark.sql import DataFrameWriter

from tests.building import SHOP_CSV, session_settings
from tests.comparing import assert_scalable_plan
from tests.odd_tables import write_edge_case_tables
from tillroll.operators.baskets import TILE_SIZE_SETTING
from tillroll.operators.prepare import add_time_and_total
from tillroll.session import build_session
from tillroll.sources.csv_exports import read_exports


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "tillroll tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving time to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            # One test simulates shuffle output loss far more often than it would occur on a real cluster.
            "spark.stage.maxConsecutiveAttempts": "100",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
        },
    )
    yield session
    session.stop()


@pytest.fixture
def split_up(spark):
    """Force large-scale code paths on small data: multiple range partitions, tiled baskets, no broadcast joins."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        TILE_SIZE_SETTING: "5",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def checked_plans(monkeypatch):
    """Assert that every Parquet write in the test has a scalable plan, including intermediate tables."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_scalable_plan(writer._df)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", check_and_write)


@pytest.fixture
def losing_shuffles(spark):
    """Repeatedly mark all shuffle output as lost, with exponential backoff so that every job eventually finishes."""
    spark_env = spark.sparkContext._jsc.sc().env()
    stop_event = Event()

    def drop_shuffle_outputs() -> None:
        interval_seconds = 0.3
        while not stop_event.wait(interval_seconds):
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            interval_seconds *= 1.15

    fault_injector = Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    yield
    stop_event.set()
    fault_injector.join()


@pytest.fixture(scope="session")
def small_tables():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_tables():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), keep_rows=False)


@pytest.fixture(scope="session")
def shop_csv(tmp_path_factory):
    path = tmp_path_factory.mktemp("shop") / "export.csv"
    path.write_text(SHOP_CSV)
    return str(path)


@pytest.fixture(scope="session")
def shop(spark, shop_csv):
    """Return typed invoice lines for a sample shop small enough to verify by hand."""
    return add_time_and_total(read_exports(spark, shop_csv).cache())
