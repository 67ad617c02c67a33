import os
from pathlib import Path

import pytest
from comeback.session import build_session
from tests import shops

EDGE_CASE_SHOP = "built-in"


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="data folder to check the queries on, absolute or below TEST_DATA_DIR (repeatable)",
    )


def pytest_generate_tests(metafunc):
    if "shop" in metafunc.fixturenames:
        samples = (
            ["sf0.001"] if metafunc.definition.get_closest_marker("sample") else []
        )
        data_dirs = metafunc.config.getoption("tables") or [EDGE_CASE_SHOP, *samples]
        metafunc.parametrize("shop", data_dirs, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            # Tests run thousands of short-lived plans, so the optimising JIT is not worth its cost.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "3",
            # Results must not depend on the time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return shops.write_tables(
        tmp_path_factory.mktemp("odd_shop"), **shops.edge_case_tables()
    )


@pytest.fixture(scope="session")
def loyal_shop(tmp_path_factory):
    return shops.write_tables(
        tmp_path_factory.mktemp("loyal"), order_lines=shops.make_repurchase_lines()
    )


@pytest.fixture
def shop(request):
    if request.param == EDGE_CASE_SHOP:
        return request.getfixturevalue("odd_shop")
    return str(request.getfixturevalue("data_root") / request.param)


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of a test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
