"""Working tables in the cluster's shared checkpoint folder.

An operator with several passes writes what later passes need as Parquet, so a lost
executor costs the tasks it ran, never the passes before.
"""

from __future__ import annotations

import gc
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``.

    A local session without that setting gets a temporary folder; on a cluster the
    setting is required, because executors cannot read each other's disks.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir") or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="trellis-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


class Workspace:
    """Tables of one run, in a new folder below the shared one."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
        self._made: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a table of this run and return it read back."""
        path = f"{self.root}/{name}"
        df.write.parquet(path)
        self._made.add(name)
        schema = df.schema
        del df
        self._collect()
        return self.spark.read.schema(schema).parquet(path)

    def _collect(self) -> None:
        gc.collect()
        self.spark._jvm.System.gc()

    def release(self) -> None:
        """Let Spark delete the shuffle files of finished passes before the next large one.

        It does so soon after both Python and the JVM have collected what referred to them.
        """
        for _ in range(2):
            self._collect()
            time.sleep(1)

    def drop(self, *names: str) -> None:
        """Delete tables that this run wrote and nothing reads any more."""
        for name in names:
            if name in self._made:
                path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
                path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
                self._made.discard(name)
