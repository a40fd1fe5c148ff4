"""Shared fixtures: the Spark session and the exports used for end-to-end plan tests."""

from __future__ import annotations

import contextlib
import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from geomarts.operators import skew
from geomarts.session import local_session
from geomarts.sources import versioned
from tests.exports import write_awkward_export, write_empty_export

DERIVED_EXPORTS = {"awkward": write_awkward_export, "empty": write_empty_export}
CLUSTER_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--export",
        action="append",
        help="run whole plans on this export: awkward (default), empty, or a sample such as sf0.01",
    )
    parser.addoption(
        "--low-limits", action="store_true", help="treat small keys as hot"
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "export" in metafunc.fixturenames:
        names = metafunc.config.getoption("--export", None) or ["awkward"]
        metafunc.parametrize("export", names, indirect=True, scope="session")


@pytest.fixture(scope="session", autouse=True)
def spark() -> SparkSession:
    """Create a Spark session in a non-UTC time zone to expose time-zone-dependent results."""
    session = local_session(settings={"spark.sql.session.timeZone": "America/New_York"})
    session.sparkContext.setLogLevel("ERROR")
    return session


@contextlib.contextmanager
def _cluster_settings(spark: SparkSession) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in CLUSTER_SETTINGS}
    for name, value in CLUSTER_SETTINGS.items():
        spark.conf.set(name, value)
    yield
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_on_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and auto-broadcast joins so small data runs like large data."""
    with _cluster_settings(spark):
        yield


@pytest.fixture(scope="session")
def limits(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """With ``--low-limits``, whole plans take the paths that are meant for hot keys."""
    if not request.config.getoption("--low-limits", False):
        yield
        return
    with pytest.MonkeyPatch.context() as patch, _cluster_settings(spark):
        patch.setattr(skew, "LOOKUP_SLICE_ROWS", 30)
        patch.setattr(skew, "PAIR_SLICE_ROWS", 4)
        patch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
        patch.setattr(versioned, "MAX_FOLDERS", 2)
        yield


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample exports."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def export(
    request: pytest.FixtureRequest, samples: Path, tmp_path_factory, limits
) -> str:
    """Return the directory of the export selected with ``--export``."""
    if request.param not in DERIVED_EXPORTS:
        return str(samples / request.param)
    export_dir = tmp_path_factory.mktemp(request.param)
    DERIVED_EXPORTS[request.param](samples / "sf0.001", export_dir)
    return str(export_dir)
