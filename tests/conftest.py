import pytest

from segue import build_session
from tests import odd_rows
from tests.support import write_data_dir


@pytest.fixture(scope="session", autouse=True)
def spark():
    session = build_session(
        "segue-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-Xms2g -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained(spark):
    """A session with a non-UTC time zone and broadcast joins disabled, so every join takes its large-data path."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    return session


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("odd"), **odd_rows.tables())


@pytest.fixture(scope="session")
def no_corpus_dir(spark, tmp_path_factory):
    """A data directory populated only with query playlists."""
    return write_data_dir(
        tmp_path_factory.mktemp("no_corpus"),
        query_playlists=odd_rows.tables()["query_playlists"],
    )
