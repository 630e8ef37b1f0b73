"""A report job that loses a task part-way still publishes the right report once."""

from __future__ import annotations

import os
import subprocess
import sys
import textwrap
from pathlib import Path

ROOT = Path(__file__).resolve().parents[1]

SCRIPT = textwrap.dedent(
    """
    import sys
    from pyspark import TaskContext
    from pyspark.sql import SparkSession
    from stationstats.plans.jobs import means_report_from_lines

    out, flaky = sys.argv[1], sys.argv[2] == "flaky"
    spark = (
        SparkSession.builder.master("local[2,4]")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "3")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    rows = [("by_year/1990.csv", f"S{i % 7},19900101,{'TMIN' if i % 3 else 'TMAX'},{i - 40}") for i in range(120)]
    rows += [("by_year/1990.csv", "S1,19900102,TMAX,bad")]
    lines = spark.createDataFrame(rows, "path string, line string").repartition(3)

    def lose_first_attempt(batches):
        context = TaskContext.get()
        if context.partitionId() == 0 and context.attemptNumber() == 0:
            raise RuntimeError("made-up task loss for the test")
        yield from batches

    if flaky:
        lines = lines.mapInPandas(lose_first_attempt, lines.schema)
    means_report_from_lines(lines, out, on_malformed="drop", partitions=2)
    spark.stop()
    """
)


def _run(out: Path, mode: str) -> list[str]:
    env = dict(os.environ, PYTHONPATH=str(ROOT))
    subprocess.run([sys.executable, "-c", SCRIPT, str(out), mode], check=True, env=env, timeout=300,
                   stdout=subprocess.DEVNULL, stderr=subprocess.DEVNULL)
    lines = []
    for part in sorted(out.glob("part-*")):
        lines.extend(part.read_text().splitlines())
    return lines


def test_lost_task_is_recomputed_and_the_report_published_once(fresh_dir):
    clean = _run(fresh_dir / "clean", "clean")
    retried = _run(fresh_dir / "retried", "flaky")
    assert retried == clean and len(clean) == 7
    assert sorted(p.name for p in fresh_dir.iterdir()) == ["clean", "retried"]
