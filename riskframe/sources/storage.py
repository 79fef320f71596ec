"""Helpers for the cluster's shared directory and for small-file I/O on any Hadoop file system."""

import logging
import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from riskframe.errors import InputError
from riskframe.session import is_single_machine, map_concurrently

log = logging.getLogger(__name__)

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_setup_lock = threading.Lock()
_scoped_scratch_dirs: ContextVar[list | None] = ContextVar(
    "made_in_scope", default=None
)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, and use it as Spark's checkpoint directory if none is set.

    The path comes from the session's `spark.checkpoint.dir`. Only a single-machine session may leave
    that unset, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    with _setup_lock:
        shared_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        if not shared_dir:
            if not is_single_machine(spark):
                raise InputError(
                    f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
                )
            shared_dir = tempfile.mkdtemp(prefix="riskframe-")
            spark.conf.set(CHECKPOINT_DIR_SETTING, shared_dir)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_unique_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def create_scratch_dir(spark: SparkSession, name: str) -> str:
    """Create a scratch directory under the shared directory and return its fully qualified URI.

    It is deleted when the application ends, or on exit from an enclosing `temporary_tables` block.
    """
    fs, hadoop_path = _resolve_hadoop_path(
        spark, create_dir(spark, new_unique_path(spark, name))
    )
    if (scratch_dirs := _scoped_scratch_dirs.get()) is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scratch_dirs.append((fs, hadoop_path))
    return hadoop_path.toString()


def create_dir(spark: SparkSession, path: str) -> str:
    """Create a directory, failing if it already exists, and return its fully qualified URI."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if fs.exists(hadoop_path):
        raise InputError(f"the output folder already exists: {path}")
    fs.mkdirs(hadoop_path)
    return hadoop_path.toString()


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, so that it resolves identically on every node."""
    return _resolve_hadoop_path(spark, path)[1].toString()


def materialize(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Compute a DataFrame once, write it to a scratch directory and read it back.

    The result survives executor loss, has no lineage, and has accurate size statistics: a join broadcasts
    it only if it is small, and otherwise shuffles with adaptive skew handling. If `partition_by` is set,
    the files are partitioned by that column so that filters on it benefit from partition pruning.
    """
    output_df = df.hint("rebalance", partition_by) if partition_by else df
    return write_table(
        output_df, f"{create_scratch_dir(df.sparkSession, name)}/table", partition_by
    )


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Delete the scratch directories and tables created inside the block when it exits."""
    scratch_dirs: list = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for fs, hadoop_path in scratch_dirs:
            fs.delete(hadoop_path, True)


@contextmanager
def naming_missing_paths() -> Iterator[None]:
    """Convert Spark's PATH_NOT_FOUND error into an `InputError` that names the missing path."""
    try:
        yield
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise InputError(
            f"the input path does not exist: {error.getMessageParameters()['path']}"
        ) from None


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or directory."""
    with naming_missing_paths():
        return spark.read.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame as Parquet and read it back. The path must not already exist."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_tables(tables: Mapping[str, DataFrame], folder: str) -> None:
    """Write the tables concurrently, each to its own new subdirectory."""
    spark = next(iter(tables.values())).sparkSession
    map_concurrently(
        spark, lambda name: write_table(tables[name], f"{folder}/{name}"), tables
    )
    log.info("wrote %s to %s", ", ".join(tables), folder)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the `path` of each input file of a DataFrame, including empty files, from Spark's file index."""
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    java_dataset = spark._jsparkSession.createDataset(
        paths, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(java_dataset.toDF(), spark).toDF("path")


def move_into(spark: SparkSession, path: str, folder: str) -> None:
    """Atomically move a file or directory into a directory on the same file system."""
    (fs, target), source = (
        _resolve_hadoop_path(spark, folder),
        _resolve_hadoop_path(spark, path)[1],
    )
    fs.mkdirs(target)
    if not fs.rename(source, target.suffix(f"/{source.getName()}")):
        raise OSError(f"cannot move {path} into {folder}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create or overwrite a small text file, so readers never see a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf()).rename(
        temp_path, hadoop_path, options
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Return the contents of a small text file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)
