import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests import naive
from tremorlake.plans.warehouse import Warehouse
from tremorlake.session import build_session, configured
from tremorlake.sources.dataset import table_path


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Create a Spark session with a large UTC offset, since results must not depend on the time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.session.timeZone": "Pacific/Chatham",
        "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
        "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def settings(spark) -> Iterator[Callable[[dict[str, str]], None]]:
    """Yield a function that overrides Spark SQL settings for the duration of a test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(configured(spark, overrides))


@pytest.fixture
def stages(spark) -> Iterator[Callable[[], list]]:
    """Yield a function that returns metrics for the Spark stages this test has run since the previous call."""
    sc = spark.sparkContext
    job_tag = uuid.uuid4().hex
    seen_stage_ids = set()

    def get_new_stage_metrics() -> list:
        jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
        jvm_sc.listenerBus().waitUntilEmpty()
        jobs = [
            tracker.getJobInfo(job_id)
            for job_id in jvm_sc.statusTracker().getJobIdsForTag(job_tag)
        ]
        new_stage_ids = {
            stage_id for job in jobs for stage_id in job.stageIds
        } - seen_stage_ids
        seen_stage_ids.update(new_stage_ids)
        return [
            jvm_sc.statusStore().lastStageAttempt(stage_id)
            for stage_id in new_stage_ids
            if tracker.getStageInfo(stage_id)
        ]

    sc.addJobTag(job_tag)
    yield get_new_stage_metrics
    sc.removeJobTag(job_tag)


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the input table directory: ``TEST_DATASET`` (default sf0.01) under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.01")
    return str(
        Path(os.environ["TEST_DATA_DIR"], os.environ.get("TEST_DATASET", "sf0.01"))
    )


@pytest.fixture(scope="session")
def table(data_dir) -> Callable[[str], list[dict]]:
    """Return a cached function that reads an input table without Spark."""
    return cache(lambda name: pq.read_table(table_path(data_dir, name)).to_pylist())


@pytest.fixture(scope="session")
def table_layers(table) -> tuple[naive.Layer, naive.Layer]:
    return naive.Layer(table("country_shapes")), naive.Layer(table("region_shapes"))


@pytest.fixture(scope="session")
def file_layers(table) -> tuple[naive.Layer, naive.Layer]:
    files = {row["file_name"]: row["content"] for row in table("boundary_files")}
    countries = naive.shapefile_features(files["countries.shp"], files["countries.dbf"])
    return naive.Layer(countries), naive.Layer(
        naive.geojson_features(files["regions.geojson"])
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
