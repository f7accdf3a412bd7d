import os
from pathlib import Path

import pytest

from tallyline.operators import batches, folds, graph, history
from tests import made_up
from tests.support import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture(scope="session")
def small_tables():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_tables():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), made_up.awkward_tables()
    )


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tiny_slices(monkeypatch):
    """Lower the skew thresholds so that a few dozen rows exercise the hot-key code paths."""
    monkeypatch.setattr(history, "MIN_SLICE_ROWS", 4)
    monkeypatch.setattr(graph, "MIN_HUB_LINKS", 4)
    monkeypatch.setattr(folds, "HEAD_RUNS", 3)
    monkeypatch.setattr(folds, "PAIRWISE_TAIL", 30)
    monkeypatch.setattr(folds, "HOT_KEY_VALUES", 20)
    monkeypatch.setattr(folds, "CHUNK_VALUES", 4)


@pytest.fixture
def tiny_blocks(spark, monkeypatch):
    """Shrink the Arrow batch and block sizes so that even short histories span several batches."""
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    monkeypatch.setattr(batches, "BLOCK_ROWS", 14)
    spark.conf.set(conf_key, 7)
    yield
    spark.conf.unset(conf_key)
