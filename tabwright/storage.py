"""Storage for intermediate results that tolerates executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

# Size limits for results that ``materialise`` embeds in the query plan as a local relation.
MAX_LOCAL_ROWS = 10_000
PIN_BYTES = 16 * 1024 * 1024

_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``.

    A single-machine session without that setting gets a temporary folder. A cluster must set it,
    because its machines do not share their disks.
    """
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not configured_dir and not sc.master.startswith("local"):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach"
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tabwright-"))
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a path or glob pattern matches anything, on any file system that Spark can read."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) or len(fs.globStatus(hadoop_path) or ()) > 0


def find_first_data_file(spark: SparkSession, path: str) -> str | None:
    """Return the name of the first data file found recursively under a path or glob. Skips hidden files, like Spark."""
    fs, hadoop_path = _get_fs_and_path(spark, path)

    def iter_data_files(status: JavaObject) -> Iterator[str]:
        if status.isFile():
            yield status.getPath().getName()
            return
        children = fs.listStatusIterator(status.getPath())
        while children.hasNext():
            name = (child := children.next()).getPath().getName()
            if "=" in name or not name.startswith(("_", ".")):
                yield from iter_data_files(child)

    return next(
        (
            name
            for status in fs.globStatus(hadoop_path) or ()
            for name in iter_data_files(status)
        ),
        None,
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and its parent directories if the file does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def copy_folder(spark: SparkSession, source: str, target: str) -> None:
    """Copy a directory to a new path, within or across file systems."""
    copy = spark._jvm.org.apache.hadoop.fs.FileUtil.copy
    copy(
        *_get_fs_and_path(spark, source),
        *_get_fs_and_path(spark, target),
        False,
        spark._jsc.hadoopConfiguration(),
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory and return it with its lineage truncated."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def as_parquet(
    df: DataFrame, read_as: Mapping[str, DataType] | None = None
) -> DataFrame:
    """Like ``checkpoint``, but write Parquet so that later scans benefit from column pruning.

    ``read_as`` overrides column types with others that have the same physical layout, such as a vector for its struct.
    """
    path = new_scratch_path(df.sparkSession, "table")
    renamed_df = df.toDF(*(f"c{index}" for index in range(len(df.columns))))
    renamed_df.write.parquet(path)
    dtypes = ((read_as or {}).get(field.name, field.dataType) for field in df.schema)
    schema = StructType(
        [
            StructField(field.name, dtype, True, field.metadata)
            for field, dtype in zip(renamed_df.schema, dtypes)
        ]
    )
    return df.sparkSession.read.schema(schema).parquet(path).toDF(*df.columns)


def materialise(df: DataFrame, grows: bool = False) -> DataFrame:
    """Materialise a summary DataFrame so that it can be reused without recomputation.

    A result within ``MAX_LOCAL_ROWS`` and ``PIN_BYTES`` becomes a local relation (``isLocal()``), which the
    join and ranking operators treat as guaranteed to be small. A larger one is checkpointed and stays
    distributed. Set ``grows`` if the result scales with the input: it is then checkpointed before the
    size check, so exceeding the limits wastes no work.
    """
    if df.isLocal():
        return df
    if grows:
        df = checkpoint(df)
    head = df.limit(MAX_LOCAL_ROWS + 1).toArrow()
    if head.num_rows <= MAX_LOCAL_ROWS and head.nbytes <= PIN_BYTES:
        return df.sparkSession.createDataFrame(head, df.schema)
    return df if grows else checkpoint(df)


def read_materialised(spark: SparkSession, path: str) -> DataFrame:
    """Read and materialise a Parquet directory. No rows are collected if its size on disk exceeds ``PIN_BYTES``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    df = spark.read.parquet(path)
    return (
        materialise(df)
        if fs.getContentSummary(hadoop_path).getLength() <= PIN_BYTES
        else as_parquet(df)
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects, since PySpark has no file system API of its own."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
