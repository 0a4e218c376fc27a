"""Session settings and the shared working folder.

Jobs that write tables (staging, dimensions, the fact, lake files, stream
checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared by all executors, so lineage
cut by a written table survives the loss of any executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every pulsemart job relies on: UTC for the few zone-aware
#: functions, adaptive execution for partition sizing and skewed joins.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", app_name: str = "pulsemart",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with pulsemart's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shuffle_partitions_for(input_bytes: int, target_bytes: int = 128 * 1024 * 1024,
                           minimum: int = 8) -> int:
    """Initial shuffle partition count for an input of ``input_bytes``.

    Adaptive execution coalesces small partitions but cannot split a shuffle
    that starts too coarse, so start from about one partition per
    ``target_bytes`` of input and let it merge.
    """
    return max(minimum, -(-input_bytes // target_bytes))


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime settings pulsemart relies on in an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder; a
    cluster session without one is an error, because a machine-local folder
    is not visible to other executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: pulsemart needs a folder that "
                "every executor can reach for its tables and checkpoints")
        root = tempfile.mkdtemp(prefix="pulsemart-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder for one run of a job, unique so reruns never collide."""
    return f"{work_root(spark)}/pulsemart/{name}-{uuid.uuid4().hex[:12]}"
