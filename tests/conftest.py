import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from planchet.session import build_session
from planchet.sources.folders import HadoopFolder
from tests.awkward import awkward_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark-warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("local[*]", settings)


@pytest.fixture(scope="session")
def scattered(spark):
    """Return a session that simulates cluster-scale execution on small tables: multiple partitions, no broadcast joins.

    Its time zone observes daylight saving time, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "job output")


@pytest.fixture
def crash_before_publishing(monkeypatch):
    """Return a context manager that injects and expects a crash between writing a commit's files and its manifest."""
    original_publish = HadoopFolder.publish_text

    @contextmanager
    def crash_at_commit(commit):
        def failing_publish(folder, name, text):
            if int(Path(name).stem) == commit:
                raise InterruptedError(name)
            original_publish(folder, name, text)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(HadoopFolder, "publish_text", failing_publish)
            yield

    return crash_at_commit
