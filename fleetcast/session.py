"""Spark session helpers and the shared working folder.

Jobs that write intermediate tables or cut lineage use the folder named by
``spark.checkpoint.dir``.  On a cluster that setting must point at shared
storage; only a local session may fall back to a fresh private folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    master: str = "local[8]",
    app_name: str = "fleetcast",
    shuffle_partitions: int = 8,
    driver_memory: str = "16g",
) -> SparkSession:
    """Create (or return) a session configured for the planning jobs."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", driver_memory)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """Return a path under the session's shared working folder.

    The folder is read from ``spark.checkpoint.dir``.  When it is unset and
    the session is local, a new private folder is created once and recorded
    in the session, so that later calls and ``DataFrame.checkpoint`` agree.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir() or spark.conf.get(_CHECKPOINT_KEY, None)
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder before running "
                "the planning jobs on a cluster"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetcast-"))
        base = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return os.path.join(base, *parts) if parts else base


#: Names this process's folder of stage copies.
_RUN = uuid.uuid4().hex


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this process has written."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def remove_stage_copies(spark: SparkSession) -> None:
    """Delete all copies that ``cut_lineage`` made in this process.

    Call it when the results are written: tables not written yet may still read them.
    """
    remove_folder(spark, shared_dir(spark, "stages", _RUN))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder and return it read back.

    One write job, then a scan: later stages start from the written files,
    so a lost executor never forces the recomputation of earlier rounds, and
    nondeterministic columns (row numbers) keep the values written.
    """
    spark = df.sparkSession
    path = shared_dir(spark, "stages", _RUN, uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.parquet(path)
