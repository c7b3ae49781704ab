from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pytest
from pyspark.sql import Row, SparkSession

from seqgrid.jobs.catalog import all_jobs
from seqgrid.plans.slices import SLICE_ROWS_SETTING, get_slice_rows
from seqgrid.plans.tiles import TILE_SIDE_SETTING
from seqgrid.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "seqgrid tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            # This zone has a DST transition within the test data, which exposes any time zone dependence.
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def job_rows(spark: SparkSession) -> Callable[[str, str], list[Row]]:
    """Return a function that runs a job and collects its rows, cached by job, data directory and slice size."""
    collect_cached = cache(
        lambda name, data_dir, _: all_jobs()[name](spark, data_dir).collect()
    )
    return lambda name, data_dir: collect_cached(name, data_dir, get_slice_rows(spark))


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Reduce the slice and tile sizes so that small inputs trigger the skew-handling plans."""
    with settings(spark, {SLICE_ROWS_SETTING: "30", TILE_SIDE_SETTING: "8"}):
        yield


@pytest.fixture(params=["whole", "sliced"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Parametrize a test over the default and skew-handling plans."""
    if request.param == "sliced":
        request.getfixturevalue("tiny_slices")


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case data directories."""
    return request.getfixturevalue(f"{request.param}_dir")
