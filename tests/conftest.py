from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tablemend.session import build_session
from tests import awkward_tables
from tests.helpers import use_large_table_plans


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    # Use a time zone with DST to expose timestamps that get shifted by session time zone conversion.
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of the patient tables at the smallest scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Directory of small patient tables with edge-case values and hot keys."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward_tables.write(data_dir, schemas_from=sample_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def learnable_dir(sample_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Like ``awkward_dir``, but with condition labels that can be predicted from the features."""
    data_dir = tmp_path_factory.mktemp("learnable")
    awkward_tables.write_learnable_dataset(data_dir, schemas_from=sample_dir)
    return str(data_dir)


@pytest.fixture
def large_table_plans(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force the execution plans intended for very large tables."""
    use_large_table_plans(monkeypatch)


@pytest.fixture(params=["small", "large"])
def either_plan(
    request: pytest.FixtureRequest, monkeypatch: pytest.MonkeyPatch
) -> None:
    """Run a test once with the small-table plans and once with the large-table plans."""
    if request.param == "large":
        use_large_table_plans(monkeypatch)
