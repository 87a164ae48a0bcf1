"""Session settings and the shared scratch folder.

Jobs that write intermediate tables, exports or streaming checkpoints put them
under the folder named by `spark.checkpoint.dir`.  On a cluster that setting
points at shared storage every executor can reach.  Only when it is unset (a
laptop or a test) does the library create a local folder and register it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins from
# measured sizes, coalesces small shuffle partitions and splits skewed ones;
# streaming state (one entry per user/song pair for some jobs) lives in
# RocksDB on local disk rather than in executor memory, with changelog
# checkpoints so each micro-batch uploads only what changed.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "playlens") -> SparkSession:
    """A session with the recommended settings, for local runs and tests."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: `spark.checkpoint.dir`.

    When the session names none and runs on a local master, a local folder is
    created and registered as the checkpoint directory; on a cluster the
    setting is required, since a machine-local folder would split the files
    across machines.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder on shared storage that every "
            "executor can reach (for example --conf spark.checkpoint.dir=hdfs:///tmp/playlens)"
        )
    local = tempfile.mkdtemp(prefix="playlens-")
    spark.sparkContext.setCheckpointDir(local)
    return local


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing path under the scratch root for one run."""
    root = scratch_root(spark)
    return f"{root}/{purpose}-{uuid.uuid4().hex}"

