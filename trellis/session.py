"""Session helpers shared by the command line, the tests and the timing script."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every trellis session wants: adaptive execution re-plans joins and shuffle
#: partition counts from real sizes, splits skewed join partitions, and times are
#: interpreted without a zone (the raw exports carry device-local wall clock times).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[8]",
    app_name: str = "trellis",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with trellis defaults.

    On a cluster the master and resource settings come from ``spark-submit``; this helper
    is for local runs and tests.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    value = spark.sparkContext.getCheckpointDir()
    if value:
        return value
    return spark.conf.get("spark.checkpoint.dir", None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The folder for checkpoints, set from ``spark.checkpoint.dir``.

    A local session without that setting gets a folder below its warehouse; on a cluster the
    setting is required, because executors cannot read each other's disks.
    """
    current = checkpoint_dir(spark)
    if not current:
        if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        current = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(current)
    return current


def checkpointed(rows: DataFrame) -> DataFrame:
    """``rows`` written once to the checkpoint folder and read back from there.

    For rows that several results are made from. The folder is shared, so what was computed
    survives lost executors.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint(eager=True)


def saved(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpointed`, but as Parquet.

    That takes a fraction of the space, readers load only the columns they use, and joins know
    the size. Rows come back in any order and partitioning.
    """
    path = f"{ensure_checkpoint_dir(rows.sparkSession)}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
