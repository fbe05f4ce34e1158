"""Session settings and the shared work folder.

Jobs that must write intermediate or output data without a caller-given path
(checkpoints that cut lineage, export runs started from a query name) use the
cluster's shared checkpoint folder, ``spark.checkpoint.dir``. It is read from the
session; only a local session without one gets a private folder, as tests need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Settings the jobs are designed for (Spark's defaults): adaptive execution re-plans
# joins at run time, splits skewed shuffle partitions and merges small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, creating a private one only for local sessions."""
    sc = spark.sparkContext
    configured = sc.getConf().get(CHECKPOINT_DIR_CONF, None)
    if not configured:
        try:
            configured = spark.conf.get(CHECKPOINT_DIR_CONF)
        except Exception:
            configured = None
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder every executor can reach; "
            "jobs keep checkpoints and export runs there"
        )
    local = tempfile.mkdtemp(prefix="eventmill-")
    spark.conf.set(CHECKPOINT_DIR_CONF, local)
    sc.setCheckpointDir(local)
    return local


def work_dir(spark: SparkSession, name: str) -> str:
    """A not yet existing folder for one run of job ``name``, under the shared checkpoint folder.

    It goes when the session's JVM ends normally.
    """
    folder = f"{checkpoint_dir(spark)}/eventmill/{name}-{uuid.uuid4().hex}"
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    store.mkdirs(path)
    store.deleteOnExit(path)
    return f"{folder}/data"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back.

    The table outlives lost executors, cuts the lineage, and lets several later steps
    read a result that is costly or must not change between reads.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
