"""Locations the engine writes to, and small file-system checks.

Working folders (stream checkpoints, staged results) live under the shared
folder the cluster names in ``spark.checkpoint.dir``, so that a lost executor
or a restarted driver finds them again. Nothing here uses a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for checkpoints and working data that driver and executors share.

    It is the one that ``spark.checkpoint.dir`` names. A session without that
    setting uses ``_checkpoints`` in its warehouse folder, and registers it as
    the session's checkpoint folder.
    """
    location = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not location:
        location = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(location)
    return location.rstrip("/")


def staged(df: DataFrame, label: str, *folders: str) -> DataFrame:
    """``df`` written once as a table in the shared folder, and read back.

    ``folders`` names columns whose values get a folder each, so that a filter on them reads no other.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    The table stays for as long as the caller's results may be read.
    """
    location = new_work_dir(df.sparkSession, label)
    df.write.partitionBy(*folders).parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared checkpoint folder, unique to this run."""
    return f"{shared_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def _hadoop_path(spark: SparkSession, location: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(location)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, path


def path_exists(spark: SparkSession, location: str) -> bool:
    """True when a file or folder exists at ``location`` (any Hadoop file system)."""
    fs, path = _hadoop_path(spark, location)
    return bool(fs.exists(path))


def count_data_files(spark: SparkSession, location: str) -> int:
    """Number of data files that Spark wrote right into the folder ``location``; 0 when there is none."""
    fs, path = _hadoop_path(spark, f"{location}/part-*")
    return len(fs.globStatus(path) or [])


def write_marker(spark: SparkSession, location: str, text: str = "") -> None:
    """Create (or replace) a small marker file."""
    fs, path = _hadoop_path(spark, location)
    out = fs.create(path, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_small_text(spark: SparkSession, location: str) -> str:
    """Read a small text file written by Spark or by ``write_marker``."""
    fs, path = _hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        jvm = spark.sparkContext._jvm
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def remove_own_dir(spark: SparkSession, location: str) -> None:
    """Delete a working folder this run made with ``new_work_dir``."""
    fs, path = _hadoop_path(spark, location)
    fs.delete(path, True)


def is_dir(spark: SparkSession, location: str) -> bool:
    """True when ``location`` is a folder."""
    fs, path = _hadoop_path(spark, location)
    return bool(fs.exists(path)) and bool(fs.getFileStatus(path).isDirectory())
