"""Shared scratch storage, reliable checkpoints and small-file I/O on any Hadoop file system."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_ROW_WISE_PLAN_NODES = ("Project", "Filter")
_SCAN_PLAN_NODES = (
    "LogicalRelation",
    "LogicalRDD",
    "LocalRelation",
    "InMemoryRelation",
    "Range",
)
_scratch_paths: ContextVar[list[str]] = ContextVar("stashes")


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory, preferring ``spark.checkpoint.dir``. Only local mode may leave it unset."""
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or active_dir
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="fitloom-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return qualify_path(
        spark, f"{get_checkpoint_folder(spark)}/fitloom/{prefix}-{uuid.uuid4().hex}"
    )


def pin(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage and truncate its lineage. The result survives executor loss."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def ensure_materialized(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` so it is cheap to reread, unless its plan is only a scan with projections and filters."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in _ROW_WISE_PLAN_NODES:
        plan = plan.child()
    return df if plan.nodeName() in _SCAN_PLAN_NODES else pin(df)


def stash(df: DataFrame, reader_session: SparkSession | None = None) -> DataFrame:
    """Checkpoint ``df`` as Parquet: slower to write than ``pin``, but much faster to count, filter or partially read.

    The result is bound to ``reader_session``, which defaults to the session of ``df``.
    """
    path = new_scratch_path(df.sparkSession, "stash")
    df.write.parquet(path)
    _scratch_paths.get([]).append(path)
    return (reader_session or df.sparkSession).read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that ``stash`` created in the ``with`` block. Write all results before exiting."""
    created_paths = []
    token = _scratch_paths.set(created_paths)
    try:
        yield
    finally:
        _scratch_paths.reset(token)
        for path in created_paths:
            fs, hadoop_path = _resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with its file system scheme."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def make_new_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` and return its qualified path. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        raise FileExistsError(folder)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file to a temporary path and rename it once complete. Fail if ``path`` already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    if not fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
