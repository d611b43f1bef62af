from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tallyline.operators import skew
from tallyline.sources import files
from tests.awkward import write_edge_case_tables
from tests.support import SimulatedCrash, local_session


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return local_session()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(
    configure: Callable[[str, object], None], monkeypatch: pytest.MonkeyPatch
) -> None:
    """Force small inputs through the large-scale code paths: many tasks, shuffle joins and salted hot keys."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(skew, "ROWS_PER_SLICE", 20)


@pytest.fixture
def stop_before(monkeypatch: pytest.MonkeyPatch) -> Callable[[str], None]:
    """Simulate a single crash just before publishing a marker file whose path contains the given substring."""
    original_publish = files.publish_json
    crash_points = []

    def publish_or_crash(spark: SparkSession, path: str, content: object) -> None:
        if crash_points and crash_points[0] in path:
            raise SimulatedCrash(crash_points.pop())
        original_publish(spark, path, content)

    monkeypatch.setattr(files, "publish_json", publish_or_crash)
    return crash_points.append
