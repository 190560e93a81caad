"""Scratch space on storage shared by all executors.

Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tastesync.files import Folder

logger = logging.getLogger(__name__)


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_get_checkpoint_root(spark)}/{name}-{uuid4().hex}"


def keep(df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    """Write a job's persistent output to ``<out_dir>/<name>`` and read it back.

    The path must not exist yet. Without ``out_dir``, the output goes to a new directory on shared
    storage. The path is logged.
    """
    spark = df.sparkSession
    path = f"{out_dir}/{name}" if out_dir else new_scratch_path(spark, name)
    df.write.parquet(path)
    logger.info("wrote %s", path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and store it as a reliable checkpoint.

    This is faster than ``materialize``, especially for vectors, but the planner still relies on a
    size estimate. Do not use it for results that are larger than their inputs and might be broadcast.
    """
    root = _get_checkpoint_root(df.sparkSession)
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return df.checkpoint()


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a Parquet table on shared storage and read it back.

    This truncates the lineage, isolates the result from later changes to its sources and gives the
    planner its actual size. The table is read through ``spark``, which defaults to the session of
    ``df``. It is deleted when the application, or the enclosing ``temporary_tables`` block, exits.
    """
    return _ScratchFolder(spark or df.sparkSession).fill(df)


class Generations:
    """Checkpoints for an iterative job, where each state derives from and replaces the previous one."""

    def __init__(self):
        self._current: _ScratchFolder | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` and delete the table returned by the previous call."""
        previous, self._current = self._current, _ScratchFolder(df.sparkSession)
        state = self._current.fill(df)
        if previous:
            previous.remove()
        return state


@contextmanager
def temporary_tables() -> Iterator[None]:
    """On exit, delete the tables that ``materialize`` created within this block."""
    folders: list[_ScratchFolder] = []
    token = _scoped_folders.set(folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in folders:
            folder.remove()


class _ScratchFolder(Folder):
    """A directory with a unique generated name. This package never deletes any other kind."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_path(spark, "intermediate"))

    def fill(self, df: DataFrame) -> DataFrame:
        # Without dictionary encoding, writes are faster and file size better reflects in-memory size.
        df.write.option("parquet.enable.dictionary", "false").parquet(self.path)
        scoped_folders = _scoped_folders.get()
        if scoped_folders is None:
            self._file_system.deleteOnExit(self._hadoop_path)
        else:
            scoped_folders.append(self)
        return self.spark.read.schema(df.schema).parquet(self.path)

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path, True)


_scoped_folders: ContextVar[list[_ScratchFolder] | None] = ContextVar(
    "made", default=None
)


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint directory. In local mode, create a temporary one if none is set."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tastesync-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")
