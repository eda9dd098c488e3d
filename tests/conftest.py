"""One local Spark session for all tests, and the folders of sample tables."""

import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from inspect import signature
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, SparkSession

from panelcast import build_session
from panelcast.settings import MAX_CONCURRENCY, Limit

pytest.register_assert_rewrite("tests.comparing")


class JobRun(NamedTuple):
    result: Callable[[], DataFrame]
    out_dir: str


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def set_limit(spark) -> Iterator[Callable[[Limit, int], None]]:
    """Lowers a size limit for one test, so that a small table takes the path of a huge one."""
    changed = []

    def change(limit: Limit, value: int) -> None:
        changed.append(limit.key)
        spark.conf.set(limit.key, str(value))

    yield change
    for key in changed:
        spark.conf.unset(key)


@pytest.fixture
def side_by_side(set_limit) -> None:
    """Gives a test that is not about the trainer the same trees without a Spark job per level."""
    set_limit(MAX_CONCURRENCY, 1)


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def run_together(spark, tmp_path_factory) -> Callable[[Iterable[Callable], str], dict]:
    """Runs independent jobs side by side, since each alone leaves most cores idle.

    Gives each job's ``JobRun``. A job that failed raises only when its result is asked for.
    """

    def run(jobs: Iterable[Callable], data_dir: str) -> dict[Callable, JobRun]:
        runs = {}
        with ThreadPoolExecutor(4) as pool:
            for job in jobs:
                out_dir = str(tmp_path_factory.mktemp(job.__name__))
                stores = (
                    {"out_dir": out_dir}
                    if "out_dir" in signature(job).parameters
                    else {}
                )
                runs[job] = JobRun(
                    pool.submit(job, spark, data_dir, **stores).result, out_dir
                )
        return runs

    return run
