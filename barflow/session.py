"""Session settings and the shared working folder.

Jobs that persist intermediate tables (models, checkpoints, stream state)
write under the folder the cluster names in ``spark.checkpoint.dir``. That
folder must be shared storage on a cluster; a local default is created only
when running with a local master and the setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "barflow", **conf: str) -> SparkSession:
    """A session with the settings every barflow job assumes."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediates.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set and the master is local, a fresh local folder is created
    and registered; on a cluster an unset value is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            root = root.rsplit("/", 1)[0]
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="barflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """A path under the checkpoint root; with fresh, a new unique folder name."""
    suffix = f"{name}-{uuid.uuid4().hex[:12]}" if fresh else name
    return f"{checkpoint_root(spark)}/barflow/{suffix}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write df to a new folder of shared storage and read it back.

    The result depends on no executor and no earlier stage, and Spark knows its true size when it
    chooses how to join it.
    """
    path = work_path(df.sparkSession, name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
