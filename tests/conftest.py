import os
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from passagework.models.embedding import HashingModel
from passagework.plans.ingest import IngestSettings
from passagework.session import get_local_session
from passagework.sources.collection import Collection
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    overrides = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        # A large, fractional-hour UTC offset exposes any dependence on the session time zone.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        # Tests are short, so favor fast JIT warm-up over peak performance.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Retry failed tasks once to mimic cluster behavior.
        "spark.master": "local[8,2]",
    }
    session = get_local_session(4, "4g", **overrides)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write(output_dir)
    return str(output_dir)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def running_queries(request, spark):
    """Run a test module's queries concurrently, since a single query leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        futures = {}
        for test in request.session.items:
            if test.module is request.module and "result" in test.fixturenames:
                query, fixture_name = (
                    test.callspec.params[name] for name in ("query", "data_dir")
                )
                data_dir = request.getfixturevalue(fixture_name)
                futures[query, data_dir] = pool.submit(
                    _run_and_checkpoint, query, spark, data_dir
                )
        yield futures
        pool.shutdown(cancel_futures=True)


def _run_and_checkpoint(query, spark, data_dir):
    return query(spark, data_dir).checkpoint()


@pytest.fixture
def result(running_queries, query, data_dir):
    """Return the output of the test's parametrized ``query`` for each input dataset."""
    return running_queries[query, data_dir].result()


@pytest.fixture
def collection(spark, tmp_path) -> Collection:
    return Collection(spark, str(tmp_path / "collection"), dimension=2)


@pytest.fixture
def settings() -> IngestSettings:
    return IngestSettings(HashingModel(2))
