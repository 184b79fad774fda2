"""Session helpers: a sensible local session and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session configured like the cluster jobs expect.

    AQE stays on so joins and shuffles are re-planned from runtime sizes; the
    web UI stays off. ``checkpoint_dir`` is only applied when the session has
    none yet.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("textcrate")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    spark = builder.getOrCreate()
    if checkpoint_dir and not shared_dir(spark, required=False):
        use_checkpoint_dir(spark, checkpoint_dir)
    return spark


def use_checkpoint_dir(spark: SparkSession, path: str) -> None:
    """Point the session's checkpoint folder at ``path`` (only where unset).

    ``spark.checkpoint.dir`` is a static setting, so the folder is recorded on
    the SparkContext, where ``shared_dir`` finds it.
    """
    spark.sparkContext.setCheckpointDir(path)


def shared_dir(spark: SparkSession, required: bool = True) -> str | None:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and streaming checkpoints below it so that a lost
    executor never takes data with it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path and required:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a shared folder for "
                "their tables and checkpoints")
        # A local master has one machine, so its disk is the shared storage.
        path = tempfile.mkdtemp(prefix="textcrate-")
        use_checkpoint_dir(spark, path)
    if path and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it as a Parquet table below the shared
    folder and return the table read back, which cuts the lineage.

    Used for narrow or small intermediate tables that several branches of a
    plan read (rank buckets, counts, the rows being split). Without it, each
    branch prunes columns differently, the branches' exchanges cannot be
    reused, and the source would be scanned and shuffled once per branch.
    A written table is computed exactly once (a reliable RDD checkpoint of an
    unpersisted plan computes it twice), and a lost executor costs a re-read
    of durable files, not a recompute.
    """
    spark = df.sparkSession
    path = job_dir(spark, "materialized")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _table_place(spark: SparkSession, path: str) -> tuple[str, bool]:
    """Where the table ``path`` stands or is to be written, and whether it is
    finished (``_SUCCESS``). A folder that a stopped run left unfinished stays
    untouched; a numbered one beside it is used."""
    at, n = path, 1
    while path_exists(spark, at) and not path_exists(spark, f"{at}/_SUCCESS"):
        n += 1
        at = f"{path}_{n}"
    return at, path_exists(spark, at)


def saved_table(df: DataFrame, path: str) -> DataFrame:
    """``df`` written once as a Parquet table under ``path``; a rerun finds the
    finished table and reads it."""
    at, finished = _table_place(df.sparkSession, path)
    if not finished:
        df.write.mode("errorifexists").parquet(at)
    return df.sparkSession.read.schema(df.schema).parquet(at)


def built_table(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """As :func:`saved_table`, for a table that is costly to plan, such as the
    predictions of a model still to be fitted: ``build`` is called only if no
    finished table stands under ``path``."""
    at, finished = _table_place(spark, path)
    return spark.read.parquet(at) if finished else saved_table(build(), path)


def finished_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Folders that match ``pattern`` and whose write was committed, sorted."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(f.getPath().getParent().toString() for f in found or [])


def job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared folder."""
    return f"{shared_dir(spark).rstrip('/')}/textcrate/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (possibly distributed) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def ship_by_value(module) -> None:
    """Serialise ``module``'s functions by value when they are sent to Python
    workers, so executors need not have this package installed."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)
