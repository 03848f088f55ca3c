"""Where jobs keep what they write, and how big a side may be to broadcast.

Written tables and checkpoints go under the shared folder the cluster names in
``spark.checkpoint.dir``; every run takes a fresh, uniquely named subfolder, so
concurrent or repeated runs never touch each other's files. A folder of our
own is only chosen when the setting is absent and Spark runs in local mode.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Largest dimension, in rows, that a join may broadcast to every executor.
# Three 8-byte columns at this bound are well under 100 MB.
BROADCAST_ROW_LIMIT = 2_000_000


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a new local folder where the
    setting is absent and Spark runs in local mode. The session keeps the
    choice, so later calls return the same folder."""
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not (spark.sparkContext.master or "").startswith("local["):
            raise RuntimeError(
                f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lookback-"))
        root = spark.sparkContext.getCheckpointDir()
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared root for one run of ``name``."""
    return os.path.join(shared_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def checkpointed(spark: SparkSession, df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` once as Parquet to a new folder under the shared root and
    return it read back: the lineage is cut, later passes read columnar files,
    and a lost executor re-reads files instead of recomputing the inputs.

    (``Dataset.checkpoint`` would compute the plan twice, once to count and
    once to save, unless the data were also cached.) Column metadata, such as
    the feature vector's category attributes, travels in the Parquet schema."""
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_bounded(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> tuple[DataFrame, bool]:
    """Count ``df`` and mark it for broadcast only if it has at most
    ``row_limit`` rows. Beyond the bound it stays a shuffled join side, and
    adaptive execution may still split skewed partitions on the other side."""
    small = df.count() <= row_limit
    return (F.broadcast(df) if small else df), small


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether something is stored at ``path``, on whatever file system."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)
