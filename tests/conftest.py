import os
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from slotcast.session import configure_session
from tests.awkward import generate_edge_case_rows
from tests.support import LARGE_SCALE_SETTINGS, settings, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local SparkSession that retries a failed task once, to mimic cluster retries."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "1000")
        .config("spark.checkpoint.dir", str(temp_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.executorEnv.PYTHONPATH", str(Path(__file__).parents[1]))
        # Use a time zone with DST to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return configure_session(session)


@pytest.fixture(scope="session")
def sample_source():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory):
    return write_source(tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory):
    tables = (
        "seg",
        "nudge_text",
        "stb_model",
        "exposure",
        "exposure_slot_attr",
        "system_setting",
    )
    return write_source(tmp_path_factory.mktemp("empty"), **dict.fromkeys(tables, ()))


@pytest.fixture
def at_scale(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(params=["sample", "awkward", "empty"])
def any_source(request):
    """Parametrize over all three sources. The edge-case source uses large-scale query plans."""
    if request.param == "awkward":
        request.getfixturevalue("at_scale")
    return request.getfixturevalue(f"{request.param}_source")


@pytest.fixture
def source_of(tmp_path):
    """Return a factory that writes the given rows to a new source directory."""
    counter = count()
    return lambda **rows: write_source(tmp_path / f"source-{next(counter)}", **rows)
