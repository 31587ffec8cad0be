"""Shared working storage: where jobs stage intermediate tables.

Jobs that must cut lineage (to fix values such as arrival ids, or to survive
lost executors without recomputing a long plan) write a table under the
cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``.  That
setting is read from the session; only a local session that has none gets a
fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
import weakref
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for staged tables and streaming checkpoints.

    Uses ``spark.checkpoint.dir`` when the session names one.  A local-mode
    session without it gets a fresh temporary folder, which is then recorded in
    the session so that later calls agree.  A cluster session without it is an
    error: executors cannot share a machine-local folder.
    """
    root = spark.conf.get(CHECKPOINT_SETTING, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_SETTING} must name a folder shared by all executors"
        )
    root = tempfile.mkdtemp(prefix="proxylog-checkpoint-")
    spark.conf.set(CHECKPOINT_SETTING, root)
    return root


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    """Set ``key`` to ``value`` in the session, for the duration."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


# Folders this process staged, and so may remove again, by the frame reading them.
_STAGED: weakref.WeakKeyDictionary = weakref.WeakKeyDictionary()


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    Everything computed from the returned frame reads these fixed rows, so two
    actions over it see the same values and a lost executor re-reads files
    instead of recomputing the upstream plan.  Jobs call :func:`discard` once
    nothing reads the staged rows any more.
    """
    spark = df.sparkSession
    path = scratch_path(spark, f"stage-{name}")
    df.write.parquet(path)
    staged = spark.read.parquet(path)
    _STAGED[staged] = path
    return staged


def staged_path(frame: DataFrame) -> str:
    """Where :func:`stage` wrote the rows of ``frame``."""
    return _STAGED[frame]


def discard(*frames: DataFrame) -> None:
    """Remove the folders behind frames returned by :func:`stage` in this process.

    Frames that were not staged here are left alone, so only folders this run
    made itself are ever removed.
    """
    for frame in frames:
        path = _STAGED.pop(frame, None)
        if path is None:
            continue
        spark = frame.sparkSession
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(jvm_path, True)
