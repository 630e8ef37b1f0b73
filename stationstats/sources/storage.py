"""Where jobs write, and how they publish a finished result.

Outputs are written beside their final location under a fresh staging name and
moved into place only when the write has finished, so a failed or stopped run
leaves no partial report or table behind. File system calls go through the
session's Hadoop configuration, so the same code works on local disks, HDFS
and object stores.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path``."""
    fs, hadoop_path = _hadoop_path(spark, path)
    return bool(fs.exists(hadoop_path))


def list_folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty when it does not exist."""
    fs, hadoop_path = _hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hadoop_path)]


def is_finished(spark: SparkSession, folder: str) -> bool:
    """True when the write of an output folder has been committed."""
    return path_exists(spark, f"{folder}/_SUCCESS")


def _rename(spark: SparkSession, source: str, target: str) -> None:
    fs, source_path = _hadoop_path(spark, source)
    _, target_path = _hadoop_path(spark, target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def _remove_staging(spark: SparkSession, staging: str) -> None:
    """Remove a staging folder that this module created in the current run."""
    fs, hadoop_path = _hadoop_path(spark, staging)
    if fs.exists(hadoop_path):
        fs.delete(hadoop_path, True)


def work_dir(spark: SparkSession) -> str:
    """The shared folder for this session's intermediate and scratch results.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session that
    has none gets a fresh private folder; a cluster session without one is an
    error, because a machine-local folder is not visible to other executors.
    """
    configured = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getConf().get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured:
        return configured.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_DIR_KEY} to a folder on shared storage")
    folder = tempfile.mkdtemp(prefix="stationstats-")
    spark.conf.set(CHECKPOINT_DIR_KEY, folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder for one run's output under :func:`work_dir`."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def _set_aside(spark: SparkSession, path: str) -> str:
    """Move an existing folder to ``<path>.replaced-<timestamp>`` and return that name."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    previous = f"{path}.replaced-{stamp}"
    _rename(spark, path, previous)
    return previous


def publish(spark: SparkSession, output: str, write, mode: str = "errorifexists") -> str | None:
    """Run ``write(staging_path)`` and move the result to ``output`` when it succeeds.

    With ``mode="errorifexists"`` an existing ``output`` is refused before any
    work starts and left unchanged. With ``mode="overwrite"`` the finished
    result replaces it; the previous folder is kept beside it as
    ``<output>.replaced-<timestamp>`` and that name is returned. Either way
    nothing appears at ``output`` unless the write completed, and the staging
    folder is removed if the write fails.
    """
    if mode not in ("errorifexists", "overwrite"):
        raise ValueError(f"mode must be 'errorifexists' or 'overwrite', not {mode!r}")
    output = output.rstrip("/")
    if mode == "errorifexists" and path_exists(spark, output):
        raise FileExistsError(f"[PATH_ALREADY_EXISTS] output folder {output} already exists")
    staging = f"{output}._staging-{uuid.uuid4().hex}"
    try:
        write(staging)
    except BaseException:
        _remove_staging(spark, staging)
        raise
    previous = None
    if path_exists(spark, output):
        if mode == "errorifexists":
            _remove_staging(spark, staging)
            raise FileExistsError(f"[PATH_ALREADY_EXISTS] output folder {output} already exists")
        previous = _set_aside(spark, output)
    _rename(spark, staging, output)
    return previous


MARKERS = "_applied"


def current_version(spark: SparkSession, table: str) -> str | None:
    """The folder that holds the table at ``table``, or ``None`` when there is none.

    That is ``table`` itself, except after a run that stopped between moving
    the old version aside and the new one in: then it is the newest version
    that was set aside.
    """
    table = table.rstrip("/")
    if path_exists(spark, table):
        return table
    parent, slash, name = table.rpartition("/")
    folder = parent + slash or "."
    aside = [x for x in list_folder_names(spark, folder) if x.startswith(f"{name}.replaced-")]
    return parent + slash + max(aside) if aside else None


def read_table(spark: SparkSession, table: str, fmt: str = "parquet") -> DataFrame:
    """The current version of a table that :func:`replace_table` keeps."""
    return spark.read.format(fmt).load(current_version(spark, table) or table)


def applied_markers(spark: SparkSession, table: str) -> list[str]:
    """Names of the batches recorded as applied in the current version of the table at ``table``."""
    version = current_version(spark, table)
    return list_folder_names(spark, f"{version}/{MARKERS}") if version else []


def _write_markers(spark: SparkSession, folder: str, names: list[str]) -> None:
    fs, _ = _hadoop_path(spark, folder)
    for name in names:
        _, marker = _hadoop_path(spark, f"{folder}/{MARKERS}/{name}")
        fs.create(marker, True).close()


def replace_table(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    markers: list[str] | None = None,
    partition_by: list[str] | None = None,
) -> str | None:
    """Write ``df`` as the new content of the table folder at ``path``.

    The new version is written to a staging folder first; only when that write
    has completed is it moved to ``path``. An existing version is kept beside it
    as ``<path>.replaced-<timestamp>`` for rollback, and its location is
    returned (``None`` when there was none). A run that stops early leaves the
    table as it was.

    ``markers`` names empty files written into ``<path>/_applied/`` with the new
    version, so they appear and disappear together with the data (readers skip
    folders starting with ``_``). ``partition_by`` lays the table out in one
    folder per value of those columns, so filters on them skip whole folders.
    """
    spark = df.sparkSession
    path = path.rstrip("/")
    staging = f"{path}._staging-{uuid.uuid4().hex}"
    try:
        writer = df.write.format(fmt).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(staging)
        if markers:
            _write_markers(spark, staging, markers)
    except BaseException:
        _remove_staging(spark, staging)
        raise
    previous = _set_aside(spark, path) if path_exists(spark, path) else None
    _rename(spark, staging, path)
    return previous
