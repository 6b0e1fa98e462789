"""Utilities for the cluster's shared file system. None of them delete data."""

import re
import tempfile
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_PARALLEL_REQUESTS = 32


def get_checkpoint_folder(spark: SparkSession) -> str:
    """This application's place for checkpoints, under the session's ``spark.checkpoint.dir``.

    Only a local session may leave that unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get(CHECKPOINT_DIR_KEY, None)
        if folder is None and not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(folder or tempfile.mkdtemp(prefix="stockpot-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the checkpoint folder."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_not_exists(spark: SparkSession, folder: str) -> None:
    """Raise ``FileExistsError`` if ``folder`` exists."""
    if exists(spark, folder):
        raise FileExistsError(
            f"{folder} exists already; ask to overwrite it or name another"
        )


def list_child_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in ``folder`` that match a glob, or ``[]`` if it does not exist."""
    matches = _glob(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(status.getPath().getName() for status in matches)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat ``path`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create ``folder`` and any missing parents."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {folder}")


def move(spark: SparkSession, folder: str, target: str) -> None:
    """Rename ``folder`` to ``target``, which must not exist."""
    require_not_exists(spark, target)
    fs, destination = _get_filesystem_and_path(spark, target)
    fs.mkdirs(destination.getParent())
    if not fs.rename(_get_filesystem_and_path(spark, folder)[1], destination):
        raise OSError(f"cannot move {folder} to {target}")


def replace_folder(
    spark: SparkSession, staging_path: str, folder: str, keep_as: str
) -> None:
    """Move ``staging_path`` to ``folder``, backing up any existing folder as ``keep_as``."""
    if exists(spark, folder):
        move(spark, folder, keep_as)
    move(spark, staging_path, folder)


def hidden_sibling_path(spark: SparkSession, folder: str, suffix: str) -> str:
    """Return the sibling path ``_<name>.<suffix>``, which readers of the parent folder skip."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    hadoop_path = fs.makeQualified(hadoop_path)
    return f"{hadoop_path.getParent().toString().rstrip('/')}/_{hadoop_path.getName()}.{suffix}"


def list_hidden_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the hidden paths under ``pattern`` that Spark's readers skip, excluding ``_SUCCESS``."""
    hidden_paths = []
    while _glob(spark, f"{pattern}/*"):
        hidden_paths += [
            status.getPath().toString() for status in _glob(spark, f"{pattern}/[_.]*")
        ]
        pattern += "/[^_.]*"
    return [path for path in hidden_paths if not path.endswith("/_SUCCESS")]


def read_first_bytes(
    spark: SparkSession, paths: list[str], max_bytes: int
) -> list[bytes]:
    """Read up to ``max_bytes`` from the start of each file, decompressing by file extension."""
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    codec_factory = spark._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
        hadoop_conf
    )

    def read_prefix(path: str) -> bytes:
        fs, hadoop_path = _get_filesystem_and_path(spark, path)
        codec = codec_factory.getCodec(hadoop_path)
        raw_stream = fs.open(hadoop_path)
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            return bytes(stream.readNBytes(max_bytes))

    with ThreadPoolExecutor(_PARALLEL_REQUESTS) as pool:
        return list(pool.map(read_prefix, paths))


def _glob(spark: SparkSession, pattern: str):
    fs, glob_path = _get_filesystem_and_path(spark, pattern)
    return fs.globStatus(glob_path) or []


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
