"""Session settings and the shared work folder.

Jobs that cut lineage or keep stored tables write under the folder the
cluster names in ``spark.checkpoint.dir``; it must be shared storage that
survives the loss of an executor.
"""

from __future__ import annotations

import hashlib
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

# Settings the operators rely on; the caller owns the session, so these
# are applied only by ``configure``.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    # Streams remember every id they have seen, which can outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from the SparkContext or from ``spark.checkpoint.dir``.  When
    neither is set a cluster session raises, since a machine-local folder
    would not survive the loss of an executor; a local-mode session gets
    a fresh temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    conf = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if not conf:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
        # A single-machine session (tests, notebooks) has no executors to
        # lose, so a fresh local folder is as good as shared storage.
        conf = tempfile.mkdtemp(prefix="farpoint-checkpoint-")
    sc.setCheckpointDir(conf)
    return sc.getCheckpointDir() or conf


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder."""
    base = checkpoint_dir(spark).rstrip("/")
    return "/".join([base, "farpoint", *parts])


def run_path(spark: SparkSession, name: str) -> str:
    """A folder of its own for the output of one run of job ``name``, so that
    runs on other input or with other parameters leave it alone."""
    return work_path(spark, name, uuid4().hex)


def store_path(spark: SparkSession, name: str, source: str) -> str:
    """A stored-table folder for job ``name`` fed from input ``source``:
    distinct inputs never share a stored table, and later sessions find it again.

    It lies in the folder that ``spark.farpoint.store.dir`` names, else in the
    one of ``spark.checkpoint.dir`` itself: the folder that Spark makes in
    there has another name in each session.
    """
    digest = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    base = spark.conf.get("spark.farpoint.store.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        return work_path(spark, name, digest)
    return "/".join([base.rstrip("/"), "farpoint", name, digest])


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a folder of its own on shared storage and read it
    back, so that later steps start from files that outlive any executor."""
    path = run_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
