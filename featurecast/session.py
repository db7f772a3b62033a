"""Session helpers: shared work folders and checkpointing.

Jobs that must cut lineage or keep intermediate tables write under the shared
folder that the cluster names in ``spark.checkpoint.dir``.  The folder is read
from the session; a job never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Write options of stored tables; version 2 keeps sorted whole numbers as differences.
COMPACT = {"compression": "zstd", "parquet.writer.version": "v2"}


def shared_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session."""
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that checkpoint or keep "
            "intermediate tables need a shared folder visible to every executor"
        )
    return base.rstrip("/")


def new_work_path(spark: SparkSession, name: str) -> str:
    """Return a fresh, unique folder path under the shared folder.

    The folder is not created here; Spark creates it on first write.
    """
    return f"{shared_dir(spark)}/featurecast/{name}-{uuid.uuid4().hex}"


def ship_with_tasks(module_name: str) -> None:
    """Pickle a module's functions by value so executors need not install it.

    Modules whose functions run inside Python workers (``mapInPandas``,
    ``applyInPandas``, state functions) call this at import time, which lets
    the library run on a cluster where only the driver has it installed.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create ``path`` (and parents) on its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.mkdirs(hadoop_path)


def is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder on its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern on its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [str(status.getPath()) for status in fs.globStatus(hadoop_path) or []]


def rename_path(spark: SparkSession, source: str, target: str) -> bool:
    """Rename ``source`` to ``target``, which must not exist yet."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(source)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.rename(hadoop_path, jvm.org.apache.hadoop.fs.Path(target)))
