"""Where jobs write their tables, and how.

Output goes under a folder every executor can reach: the session setting
`spark.crashlens.outputDir` when given, else a `crashlens` folder inside the
cluster's checkpoint folder (`spark.checkpoint.dir`).  Tables are written as
Parquet and replaced on a rerun; results are read back from the written files,
which also cuts the lineage of the plan that produced them.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_SETTING = "spark.crashlens.outputDir"


def shared_dir(spark: SparkSession) -> str:
    """The checkpoint folder the cluster names, as set on the session.

    A session running in local mode without one gets a fresh temporary folder
    (everything runs on one machine there); on a cluster the setting is required.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if d:
        return d
    d = sc.getConf().get("spark.checkpoint.dir", None)
    if d:
        return d
    if sc.master.startswith("local"):
        d = tempfile.mkdtemp(prefix="crashlens-checkpoints-")
        sc.setCheckpointDir(d)
        return sc.getCheckpointDir() or d
    raise RuntimeError(
        "no shared folder: set spark.checkpoint.dir (or call setCheckpointDir) "
        "to a folder all executors can reach"
    )


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether `path` exists, on whatever file system the cluster uses."""
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p)


def path_is_file(spark: SparkSession, path: str) -> bool:
    """Whether `path` is a single file (rather than a folder of files)."""
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under `path` (empty when it does not exist)."""
    p, fs = _hadoop_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run (scratch data only)."""
    p, fs = _hadoop_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's intermediate tables, under the shared folder."""
    return os.path.join(shared_dir(spark), "scratch", f"{name}-{uuid.uuid4().hex}")


def output_root(spark: SparkSession) -> str:
    """Where results and progress stay: the same folder for every application with the same settings.

    Spark gives each application a folder of its own under the checkpoint
    folder, so the configured folder itself is used.
    """
    d = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if d:
        return d
    return os.path.join(spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or shared_dir(spark), "crashlens")


def output_path(spark: SparkSession, *parts: str) -> str:
    return os.path.join(output_root(spark), *parts)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write `df` as a Parquet table at `path`, replacing what a previous run wrote.

    Jobs call it only for their own result tables under the output folder,
    whose contents a rerun is meant to replace.
    """
    w = df.write.mode("overwrite").format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)


def publish(df: DataFrame, name: str, spark: SparkSession | None = None, source: str | None = None) -> DataFrame:
    """Write a job's result as table `name` and return the table as written.

    `source` names the extract the result came from (see `Extract.tag`), so
    results of different extracts live side by side; a rerun on the same
    extract replaces its table.
    """
    spark = spark or df.sparkSession
    path = output_path(spark, name, source) if source else output_path(spark, name)
    write_table(df, path)
    return spark.read.parquet(path)
