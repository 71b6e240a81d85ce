import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from reelfold.plans import joins, sizes
from reelfold.session import build_session
from tests import made_up


def pytest_addoption(parser):
    parser.addoption(
        "--thorough", action="store_true", help="run every job on four kinds of input"
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        thorough = metafunc.config.getoption("thorough", default=False)
        datasets = (
            ["rough", "supplied", "empty", "as_if_large"] if thorough else ["rough"]
        )
        metafunc.parametrize("tables", datasets, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "3",
        # A half-hour offset and daylight saving time expose results that depend on the time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        # Test queries are too short to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Skipping checksum files halves the number of `chmod` processes spawned per write.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Callable[[str], str]:
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    return made_up.write_tables(
        tmp_path_factory.mktemp("rough"), **made_up.generate_dirty_tables(seed=1)
    )


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure, monkeypatch) -> None:
    """Force the large-input code paths: no broadcast joins, salted keys and multiple partitions."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    monkeypatch.setattr(sizes, "NEGLIGIBLE_BYTES", 0)
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "MIN_SAMPLED_ROWS", 3)


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})

    def capture_plan(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def written_plans(plan_of, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written during the test."""
    plans = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer, df):
        plans.append(plan_of(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    return plans


@pytest.fixture
def tables(request, data_dir, rough_dir, tmp_path) -> str:
    """Return a folder of input tables: the dirty dataset, plus three others with `--thorough`."""
    if request.param == "supplied":
        return data_dir("sf0.001")
    if request.param == "empty":
        return made_up.write_tables(tmp_path / "empty")
    if request.param == "as_if_large":
        request.getfixturevalue("as_if_large")
        return made_up.write_tables(
            tmp_path / "rough", **made_up.generate_dirty_tables(seed=2)
        )
    return rough_dir
