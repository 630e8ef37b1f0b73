from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from stationstats.sources.storage import CHECKPOINT_DIR_KEY


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("stationstats-tests")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR_KEY, None):
        folder = str(tmp_path_factory.mktemp("checkpoints"))
        session.conf.set(CHECKPOINT_DIR_KEY, folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def test_data_dir() -> Path:
    folder = os.environ.get("TEST_DATA_DIR")
    if not folder:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(folder)


@pytest.fixture
def fresh_dir(tmp_path) -> Path:
    return tmp_path


def write_files(folder: Path, files: dict[str, str]) -> list[str]:
    """Write text files and return their paths, in the given order."""
    folder.mkdir(parents=True, exist_ok=True)
    paths = []
    for name, text in files.items():
        path = folder / name
        if name.endswith(".gz"):
            import gzip

            with gzip.open(path, "wt", encoding="utf-8") as handle:
                handle.write(text)
        else:
            path.write_text(text, encoding="utf-8")
        paths.append(str(path))
    return paths


def read_lines(folder: Path) -> list[str]:
    """The lines of a report folder, part files in name order."""
    out = []
    for part in sorted(folder.glob("part-*")):
        out.extend(part.read_text(encoding="utf-8").splitlines())
    return out
