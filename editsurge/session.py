"""Session helpers: a local session for tools and tests, and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "editsurge") -> SparkSession:
    """Create (or reuse) a local session configured the way the library expects.

    UTC session time, AQE on, UI off. On a cluster, build the session with the cluster's
    own settings instead; the library never depends on anything set here except that
    a checkpoint folder is set when it is missing.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def hadoop_path(spark: SparkSession, path: str):
    """The Hadoop file system that serves ``path``, and the path qualified with it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(p)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the store that Spark itself would read it from."""
    fs, p = hadoop_path(spark, path)
    return fs.exists(p)


def table_version(spark: SparkSession, *paths: str) -> str:
    """The names, sizes and times of all files of some tables: it changes when a table is written anew."""
    found = []
    for path in paths:
        fs, p = hadoop_path(spark, path)
        files = fs.listFiles(p, True)
        while files.hasNext():
            f = files.next()
            found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return "\n".join(sorted(found))


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, landed tables and saved models, as a full URI.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). A local session
    that names none gets a fresh folder; any other master must name a shared one, since
    executors cannot see a folder of the machine that plans the job.
    """
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="editsurge-"))
        path = sc.getCheckpointDir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return hadoop_path(spark, path)[1].toString().rstrip("/")


def fresh_dir(spark: SparkSession, kind: str) -> str:
    """A new, unique sub-folder name of the work root for one run of one job."""
    return f"{work_root(spark)}/{kind}/{uuid.uuid4().hex}"


def stable_dir(spark: SparkSession, kind: str, key: str) -> str:
    """A folder of the work root that is the same for the same key, for reusable artefacts."""
    return f"{work_root(spark)}/{kind}/{key}"


def materialize(df, kind: str):
    """Write ``df`` as a Parquet table in a fresh folder of the work root and read it back.

    Cuts the lineage (and the plan the optimizer has to reason about) of a table that is
    read many times, such as a training set inside a model search; a lost executor then
    re-reads the table instead of recomputing its whole history.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, kind)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
