"""Session helpers: building a session and locating the checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every forumlens job relies on: UTC time so window bounds fall on
# whole UTC minutes, AQE for runtime re-planning (partition coalescing and
# skew-join splitting), and Arrow for the few pandas-backed operators.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "forumlens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, as configured on the session.

    Iterative operators cut their lineage with tables written under
    ``spark.checkpoint.dir``. On a cluster the folder must be visible to every
    executor, so the library never invents one there and raises instead. A
    single-machine session (``local`` master) without the setting gets a
    fresh temporary folder, since its one machine is the whole cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        configured = tempfile.mkdtemp(prefix="forumlens-checkpoints-")
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; iterative operators need a shared "
            "checkpoint folder visible to all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` under the checkpoint folder and return it read back.

    Used by iterative operators once per round, so a lost executor recomputes
    at most one round and the plan does not grow with the number of rounds.
    The rows are written once as a Parquet table (one job) in a fresh folder
    of the shared checkpoint folder; the returned frame scans that table.
    """
    return cut_lineage_counted(df, count=False)[0]


def cut_lineage_counted(df: DataFrame, count: bool = True) -> tuple[DataFrame, int | None]:
    """``cut_lineage`` that also returns the number of rows written.

    The count comes from the Parquet footers of the written table, so it
    costs no extra pass over the data.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/forumlens-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    back = spark.read.schema(df.schema).parquet(path)
    return back, (back.count() if count else None)
