"""Session helpers: a configured session for scripts and tests, and the shared
checkpoint folder used to cut long lineages."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = "local[*]", app_name: str = "cardwise",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings every operator assumes (UTC,
    adaptive execution). With ``master=None`` the master comes from the launcher
    (``spark-submit`` or the cluster's defaults)."""
    builder = SparkSession.builder.appName(app_name)
    if master is not None:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the folder the session already names (``spark.checkpoint.dir`` or one
    set on the context). Without one, a session whose executors run in this
    process uses a folder beside its SQL warehouse; a cluster needs a folder that
    all its machines share, so there the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local[") and sc.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def cut_lineage(df):
    """Materialise ``df`` reliably in the shared checkpoint folder and return it
    with a short lineage, so that iterative plans and in-place rewrites stay cheap
    and survive lost executors.

    A reliable checkpoint writes its data in a second job after the first one
    computes it; persisting for the duration lets the writing job read the
    computed blocks instead of running the plan again.
    """
    checkpoint_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def cluster_settings(input_bytes: int, total_cores: int, partition_bytes: int = 256 << 20,
                     broadcast_bytes: int = 64 << 20) -> dict[str, str]:
    """Settings that keep partitions within executor memory at a given scale.

    Shuffle partitions are the larger of three waves over the cores and one
    partition per ``partition_bytes`` of input, so a 100 TB scan gets about
    400,000 partitions of 256 MB; adaptive execution then merges small ones
    toward the same size and splits skewed ones. Broadcasts stay under
    ``broadcast_bytes``, measured at run time.
    """
    partitions = max(3 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(broadcast_bytes),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(broadcast_bytes),
    }
